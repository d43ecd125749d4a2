"""Batch jobs. Each takes inputs and output locations, writes its results and reports on them."""
