"""Event-time page-view counting on Apache Spark, with monitoring and maintenance jobs."""

__version__ = "0.1.0"
