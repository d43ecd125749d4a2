"""Queries that build applicant features."""
