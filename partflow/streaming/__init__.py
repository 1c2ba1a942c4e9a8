"""Structured Streaming jobs that incrementally update stored tables.

No job sets a watermark, so late data is never dropped. Commits are keyed by batch ID, which makes
replaying a batch after a restart idempotent.
"""
