"""Evaluate risk scores against known outcomes. Lower external scores indicate higher risk."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.features.application import (
    EXTERNAL_SCORES,
    get_numeric_features,
    nullify_placeholder_dates,
)
from riskloom.ml.splits import SPLIT_COLUMN, split_in_order
from riskloom.sources.raw_tables import APPLICANT_KEY, LABEL
from riskloom.sources.tables import read_table


def _read_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "application_train")
