"""Audience reports: traffic by location, page popularity and navigation paths."""
