"""Streaming jobs that incrementally update a table. Late rows are never dropped."""
