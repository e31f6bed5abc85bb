"""Output sinks: write-once text folders, keyed tables and size-limited files."""
