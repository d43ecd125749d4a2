"""Batch scoring with a saved network. Writes a CSV of applicant id and probability of default."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from riskloom.jobs.load_store import validate_feature_files
from riskloom.jobs.retrieve import fetch_entities
from riskloom.ml.network_model import NetworkModel
from riskloom.sources.csv import write_csv
from riskloom.sources.feature_files import FileLayout
from riskloom.sources.raw_tables import APPLICANT_KEY, LABEL
from riskloom.sources.tables import write_parquet
from riskloom.store.views import FeatureView

PREDICTION_SCHEMA = f"{APPLICANT_KEY} bigint, {LABEL} double"


def score_rows(
    model_dir: str, df: DataFrame, keep_columns: Sequence[str], output_dir: str
) -> DataFrame:
    """Score ``df``, overwriting ``predictions`` (CSV) and ``scores`` (with ``keep_columns``)."""
    model = NetworkModel.load(df.sparkSession, model_dir)
    scores_df = write_parquet(
        model.score(df, LABEL).select(*keep_columns, LABEL), f"{output_dir}/scores"
    )
    write_csv(scores_df.select(APPLICANT_KEY, LABEL), f"{output_dir}/predictions")
    return scores_df


def score_files(
    model_dir: str, lines: DataFrame, output_dir: str, layout: FileLayout | None = None
) -> DataFrame:
    """Score the test feature files, quarantining invalid lines in ``output_dir``."""
    valid_df = validate_feature_files(
        lines.filter("source_type = 'test'"), output_dir, layout
    )
    return score_rows(model_dir, valid_df, ["line_id", APPLICANT_KEY], output_dir)


def score_store(
    model_dir: str,
    view: FeatureView,
    store_df: DataFrame,
    cutoff: datetime,
    lookup_time: datetime,
    output_dir: str,
) -> DataFrame:
    """Score the applicants stored after ``cutoff`` using their features as of ``lookup_time``.

    ``output_dir/retrieval.json`` reports how many have no features and so all get the same score.
    """
    features_df = fetch_entities(
        view, store_df, lookup_time, output_dir, stored_after=cutoff
    )
    return score_rows(
        model_dir, features_df, [APPLICANT_KEY, "feature_timestamp"], output_dir
    )
