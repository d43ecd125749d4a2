"""Streaming inference for incoming applications."""

from __future__ import annotations

from pyspark.sql import DataFrame

from riskloom.features.application import nullify_placeholder_dates
from riskloom.ml.network_model import NetworkModel
from riskloom.sources.raw_tables import APPLICANT_KEY, LABEL
from riskloom.streaming.job import StreamJob, append_to_parquet


def score_applications(
    applications: DataFrame, model_folder: str, folder: str
) -> StreamJob:
    """Append each application's default probability from the saved model. The job is stateless."""
    model = NetworkModel.load(applications.sparkSession, model_folder)
    predictions = model.score(nullify_placeholder_dates(applications), LABEL)
    return append_to_parquet(predictions.select(APPLICANT_KEY, LABEL), folder)
