"""Service levels and alerts derived from traffic data and monitoring samples."""
