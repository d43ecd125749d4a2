"""Queries that run the streaming jobs over historical data."""
