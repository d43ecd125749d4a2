"""Queries that clean, encode, add row numbers to and union raw tables."""
