"""Queries that validate incoming batches and load or update feature store tables."""
