"""Jobs that read the vault: business views, history tables, reports and derived relationships."""
