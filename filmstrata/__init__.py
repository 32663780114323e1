"""A PySpark medallion warehouse (bronze, silver, gold) for movie, rating and streaming-catalog data."""

__version__ = "0.2.0"
