"""Trade ingestion, window metrics, reports and anomaly detection on Apache Spark."""

__version__ = "0.2.0"
