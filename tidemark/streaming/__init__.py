"""Structured Streaming jobs, and batch backfills that reproduce their final results."""
