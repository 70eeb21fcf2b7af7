"""Video content analytics on Apache Spark: ingestion, filtering, metrics, ranking and data quality checks."""

__version__ = "0.1.0"
