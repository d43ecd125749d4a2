"""Prepare model inputs, train default-risk models, and score with them."""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from riskloom.features.application import EXTERNAL_SCORES, get_numeric_features
from riskloom.functions.sqltext import to_double_sql, quote
from riskloom.jobs.end_to_end import EndToEndJob
from riskloom.jobs.score import score_files, score_store
from riskloom.ml.logistic import fit_logistic
from riskloom.ml.matrix import FeatureMatrix
from riskloom.ml.scaling import Scaler, prepare_matrix
from riskloom.ml.splits import SPLIT_COLUMN, filter_labelled, split_by_hash
from riskloom.operators.columns import melt, melted_name
from riskloom.plans.calendar import (
    LOAD_TIME,
    SCORING_CUTOFF,
    SCORING_TIME,
    TRAINING_CUTOFF,
)
from riskloom.sources.raw_tables import (
    ALL_TABLES,
    APPLICANT_KEY,
    LABEL,
    TRAINING_TABLES,
)
from riskloom.sources.scratch import (
    materialize,
    create_scratch_database,
    create_scratch_folder,
)
from riskloom.sources.tables import create_local_df, read_table, read_tables
from riskloom.store.definitions import APPLICANT_SNAPSHOTS, DELIVERY_LAYOUT
from riskloom.store.retrieval import retrieve_entities


def _fit_application_scaler(spark: SparkSession, data_dir: str) -> Scaler:
    applications = read_table(spark, data_dir, "application_train")
    labelled = filter_labelled(applications, LABEL)
    return Scaler.fit(FeatureMatrix.of(labelled, get_numeric_features(labelled)))


def fitted_feature_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each numeric application column's imputation value and bounds, as saved for scoring."""
    path = f"{create_scratch_folder(spark)}/scaler.json"
    _fit_application_scaler(spark, data_dir).save(spark, path)
    return Scaler.load(spark, path).describe(spark)


def scoring_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the training scaler to the test set, returning one row per applicant and feature."""
    scaler = _fit_application_scaler(spark, data_dir)
    matrix = scaler.transform(read_table(spark, data_dir, "application_test"))
    unpivoted = melt(matrix, map(quote, scaler.features), [APPLICANT_KEY])
    feature = melted_name(scaler.features).alias("feature")
    return unpivoted.select(APPLICANT_KEY, feature, col("value").alias("scaled"))


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split labelled applicants deterministically into train, validation and test sets."""
    applications = read_table(spark, data_dir, "application_train").select(
        APPLICANT_KEY, LABEL
    )
    return split_by_hash(filter_labelled(applications, LABEL), APPLICANT_KEY)


def logistic_baseline_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a ridge logistic regression on the three external scores and age; return its weights."""
    raw_exprs = {name: to_double_sql(name) for name in EXTERNAL_SCORES}
    raw_exprs |= {"age": f"{to_double_sql('days_birth')} / -25000", "intercept": "1D"}
    feature_exprs = (
        f"least(greatest(coalesce({expr}, 0.5D), 0D), 1D) AS {name}"
        for name, expr in raw_exprs.items()
    )
    labelled = filter_labelled(read_table(spark, data_dir, "application_train"), LABEL)
    weights = fit_logistic(
        labelled.selectExpr(LABEL, *feature_exprs),
        list(raw_exprs),
        LABEL,
        penalty=0.0005,
    )
    return create_local_df(spark, weights.items(), "term string, weight double")


def raw_to_scores_through_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end pipeline, from raw tables to saved predictions for new applicants."""
    tables = read_tables(spark, data_dir, ALL_TABLES)
    store_table = f"{create_scratch_database(spark)}.applicants"
    return EndToEndJob(
        spark, tables, store_table, LOAD_TIME, create_scratch_folder(spark)
    ).run()
