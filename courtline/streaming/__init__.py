"""Structured Streaming jobs: payload ingest and team form kept current as
rows land, late and repeated rows included."""
