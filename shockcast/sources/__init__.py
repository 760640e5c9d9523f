"""Scans and sinks: declared schemas, table readers, ingest jobs and the table store."""
