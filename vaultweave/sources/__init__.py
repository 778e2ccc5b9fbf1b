"""I/O for source tables and their deliveries, landed files and stored vault tables."""
