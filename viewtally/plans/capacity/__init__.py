"""Capacity planning for state, partitions and workers, based on observed traffic."""
