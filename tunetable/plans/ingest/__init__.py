"""Ingest raw JSON exports into the seven catalog tables."""
