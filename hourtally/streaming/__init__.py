"""Structured Streaming jobs: ingest, live hourly report, event-hour report, sessions."""
