"""Structured Streaming jobs: telemetry ingest, live monitoring, alert cooldown, live risk."""
