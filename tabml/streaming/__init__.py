"""Structured Streaming jobs: the scoring request log and arriving passenger batches."""
