"""Structured Streaming jobs: ingest, archive, deduplication and live KPIs."""
