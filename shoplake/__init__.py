"""Spark-native validation, loading and analysis of a small online shop's data."""

__version__ = "0.1.0"
