"""Structured Streaming jobs: standing file ingest, change consumption and the gated refresh."""
