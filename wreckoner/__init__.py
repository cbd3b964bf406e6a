"""Road-crash analytics on Spark: ingest, validate and query police reports."""

__version__ = "0.1.0"
