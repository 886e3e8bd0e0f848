"""Readers and loaders: history tables, the landing drop folder, the seed, the API."""
