"""Maintenance jobs for collected output files: dead-letter handling, compaction and retention."""
