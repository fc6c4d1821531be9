"""Scalar and aggregate column expressions built from Spark's own functions."""
