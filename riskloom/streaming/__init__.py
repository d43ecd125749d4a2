"""Streaming versions of the batch jobs that use the same operators and produce the same results."""
