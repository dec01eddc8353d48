"""Structured Streaming jobs: continuous summaries, ingest, archive and upserts."""
