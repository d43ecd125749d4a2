"""Readers and writers for Parquet, CSV, delivered feature files and updatable tables."""
