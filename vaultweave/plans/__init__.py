"""Model metadata and the vault that uses it to load and read tables."""
