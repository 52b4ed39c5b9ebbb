"""Structured Streaming jobs over the subscriber change feed.

Each job reads the feed as a file stream with its declared schema and keeps
its result in an exactly-once sink: the streaming checkpoint records progress
and operator state, and every micro-batch commits its output under its batch
id, so a batch replayed after a stop or failure is recognised and skipped.
"""
