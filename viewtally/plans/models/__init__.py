"""Models trained on traffic data and metrics."""
