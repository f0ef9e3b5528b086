"""Structured Streaming versions of the report loader and the charge aggregations."""
