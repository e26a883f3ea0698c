"""Structured Streaming jobs: replayed sources, keyed upserts, ordered per-batch state, timers."""
