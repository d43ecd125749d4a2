"""Queries for point-in-time retrieval from the feature store."""
