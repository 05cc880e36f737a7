"""Data sources: stored tables, message topics, table replays and file listings."""
