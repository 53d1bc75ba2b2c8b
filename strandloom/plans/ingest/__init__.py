"""Jobs that ingest input files into validated tables."""
