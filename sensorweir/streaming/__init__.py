"""Structured Streaming queries that ingest readings and incrementally update result tables."""
