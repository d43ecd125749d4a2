"""Applicant feature engineering: build a feature group from each raw table and join the results."""
