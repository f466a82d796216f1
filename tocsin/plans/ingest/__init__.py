"""Ingestion of CSV exports into the topic."""
