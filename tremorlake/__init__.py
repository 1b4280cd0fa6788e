"""Load, clean, geocode and analyse earthquake reports on Apache Spark."""

__version__ = "0.1.0"
