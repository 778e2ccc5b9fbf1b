"""Jobs that load and maintain the raw vault."""
