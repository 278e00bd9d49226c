"""Motor insurance analytics on Apache Spark, from raw CSV files to KPIs and models."""

__version__ = "0.1.0"
