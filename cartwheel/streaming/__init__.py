"""Structured Streaming versions of the mart, dedup, upsert and quarantine jobs."""
