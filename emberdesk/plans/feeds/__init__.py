"""Jobs that ingest fire feeds into the hotspot table and monitor their data quality."""
