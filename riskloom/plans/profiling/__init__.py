"""Queries that profile the raw tables before a feature build."""
