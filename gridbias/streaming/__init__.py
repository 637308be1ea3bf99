"""Structured Streaming jobs that keep the collection, silver and the metrics current."""
