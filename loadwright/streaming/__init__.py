"""Structured Streaming jobs: upserts, invalid values and per-file counts as export lines arrive."""
