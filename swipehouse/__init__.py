"""Payment-card transaction warehouse, usage reports and analytics on Apache Spark."""

__version__ = "0.1.0"
