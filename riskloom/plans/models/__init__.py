"""Queries that prepare model inputs, train models and score with them."""
