"""Jobs that stage sources, generate keys and ingest landing files."""
