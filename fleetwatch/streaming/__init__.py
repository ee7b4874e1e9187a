"""Structured Streaming jobs: continuous ingest of raw reading lines and
the hourly forecast detector."""
