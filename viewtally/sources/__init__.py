"""Data sources: stored tables, ordered table replays, the Kafka broker and its schema registry."""
