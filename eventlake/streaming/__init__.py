"""Structured Streaming jobs: bronze ingest, revision upsert, running KPIs, payload archive."""
