"""Column-level helpers: JSON access, ISO 8601 parsing, text normalisation."""
