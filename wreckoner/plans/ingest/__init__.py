"""Ingest raw CSV files into typed tables: loading, type inference, quarantine and merging."""
