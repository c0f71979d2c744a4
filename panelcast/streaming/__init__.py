"""Structured Streaming jobs: tick ingestion, final five-minute bins, and stores kept current.

All sinks are exactly-once: file sinks with checkpoints, or ``foreachBatch``
writes that are idempotent per batch id, so a restart from the checkpoint
neither loses nor repeats rows.
"""
