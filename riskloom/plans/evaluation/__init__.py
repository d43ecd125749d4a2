"""Queries that evaluate risk scores against known outcomes."""
