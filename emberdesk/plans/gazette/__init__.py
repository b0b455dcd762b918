"""Ingest the official gazette and parse it into publications and acts."""
