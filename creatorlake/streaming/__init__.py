"""Structured Streaming jobs over the append-only history and the usage log."""
