"""Profile the raw tables and audit the relationships between them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.features.application import (
    get_numeric_features,
    filter_valid_applications,
    nullify_placeholder_dates,
)
from riskloom.features.audit import (
    COVERAGE_FLAGS,
    audit_history_keys,
    compute_history_coverage,
)
from riskloom.features.history import get_card_measure_columns
from riskloom.operators.profile import approx_distinct_counts, compare_profiles, profile
from riskloom.operators.stack import append_by_name
from riskloom.sources.raw_tables import ALL_TABLES, HISTORY_TABLES, TRAINING_TABLES
from riskloom.sources.tables import read_table, read_tables


def raw_table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the shape, column types and non-null counts of the seven raw tables."""
    tables = read_tables(spark, data_dir, TRAINING_TABLES)
    return append_by_name(
        {name: profile(df) for name, df in tables.items()}, "table_name"
    )


def history_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate, unlinked and orphaned rows, and the most frequent key, per history table."""
    return audit_history_keys(read_tables(spark, data_dir, ALL_TABLES))


def history_coverage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report applicant counts and default rates by presence in the five history tables."""
    tables = read_tables(
        spark, data_dir, ["application_train", *COVERAGE_FLAGS.values()]
    )
    return compute_history_coverage(tables["application_train"], tables)


def train_test_profile_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the profile of each numeric column between the train and test applications."""
    tables = read_tables(spark, data_dir, ["application_train", "application_test"])
    train, test = map(nullify_placeholder_dates, tables.values())
    return compare_profiles(train, test, get_numeric_features(train))


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct values in every column of the history tables."""
    tables = read_tables(spark, data_dir, HISTORY_TABLES)
    estimates = {name: approx_distinct_counts(df) for name, df in tables.items()}
    return append_by_name(estimates, "table_name")
