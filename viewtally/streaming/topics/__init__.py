"""Streaming jobs that copy a topic to files: the audit archive and the consumer group reader."""
