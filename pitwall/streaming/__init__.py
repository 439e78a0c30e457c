"""Incremental ingest of lap files as they arrive."""
