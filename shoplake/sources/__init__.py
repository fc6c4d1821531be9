"""Readers for the raw feed (Parquet) and for the feed's CSV files."""
