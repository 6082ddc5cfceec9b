"""Structured Streaming ingestion of the game log: replay-free append,
late-aware daily runs, and keyed upsert of the current game-side table."""
