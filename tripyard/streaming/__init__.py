"""Structured Streaming jobs: trip files loaded as they arrive, and running demand counts."""
