"""Window counts computed from stored events, and reports on published counts."""
