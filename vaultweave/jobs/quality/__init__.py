"""Data quality and profiling jobs for the sources and the vault."""
