"""Resumable, staged pipeline from raw tables through the feature store to predictions."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime, timedelta
from functools import partial
from itertools import dropwhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from riskloom.features.application import SOURCE_COLUMN
from riskloom.functions.clock import EventClock, timestamp_literal
from riskloom.jobs.build_features import (
    Tables,
    feature_table,
    fit_builder,
    stack_applications,
)
from riskloom.jobs.load_store import EVENT_CLOCKS, load_rows
from riskloom.jobs.reporting import ShapeReport
from riskloom.jobs.score import PREDICTION_SCHEMA, score_store
from riskloom.jobs.train_network import train_from_store
from riskloom.ml.network_training import NetworkSettings
from riskloom.operators.stack import append_by_name
from riskloom.runtime import run_concurrently
from riskloom.sources import files
from riskloom.sources.csv import read_csv, write_csv
from riskloom.sources.feature_files import SOURCE_TYPES
from riskloom.sources.raw_tables import APPLICANT_KEY
from riskloom.sources.scratch import checkpoint, materialize
from riskloom.store.definitions import APPLICANT_TTL
from riskloom.store.views import CREATED_TIME, EVENT_TIME, FeatureView

log = logging.getLogger(__name__)

STAGES = ("build_features", "load_store", "train", "score")
_DONE = "_DONE"


@dataclass(frozen=True)
class EndToEndJob:
    """A pipeline run, identified by its ``folder``. Stages share only their persisted outputs."""

    spark: SparkSession
    tables: Tables
    store_table: str
    load_time: datetime
    folder: str
    settings: NetworkSettings = NetworkSettings()
    clocks: Mapping[str, EventClock] = field(default_factory=EVENT_CLOCKS.copy)
    lifetime: timedelta = APPLICANT_TTL

    def run(self) -> DataFrame:
        """Run the pipeline from the first incomplete stage and return the saved predictions."""
        completed = files.list_folders_with_marker(
            self.spark, f"{self.folder}/stages", _DONE
        )
        for stage in dropwhile(completed.__contains__, STAGES):
            log.info("starting stage %s", stage)
            getattr(self, stage)()
            files.mark(self.spark, f"{self.folder}/stages/{stage}", _DONE)
        predictions_path = f"{self.folder}/predictions"
        return read_csv(
            self.spark, predictions_path, StructType.fromDDL(PREDICTION_SCHEMA)
        )

    def build_features(self) -> None:
        """Fit on the training applications, and aggregate history once for both train and test."""
        tables_to_check = ("application_train", "application_test")
        builder = fit_builder(
            self.tables, self.tables["application_train"], tables_to_check
        )
        builder.save(self.spark, f"{self.folder}/builder.json")
        applications_df, _ = stack_applications(self.tables)
        report = ShapeReport()
        features_df = checkpoint(
            feature_table(builder, applications_df, self.tables, report)
        )
        report.shapes()
        schema = features_df.drop(SOURCE_COLUMN).schema.jsonValue()
        files.write_json(self.spark, f"{self.folder}/features/schema.json", schema)

        def export_split(source: str) -> None:
            split_df = features_df.filter(col(SOURCE_COLUMN) == source).drop(
                SOURCE_COLUMN
            )
            write_csv(split_df, f"{self.folder}/features/{source}")

        run_concurrently(
            self.spark, (partial(export_split, source) for source in SOURCE_TYPES)
        )

    def load_store(self) -> None:
        """Overwrite the store table, dating train rows before the load time and test rows after."""
        features_dir = f"{self.folder}/features"
        schema = StructType.fromJson(
            files.read_json(self.spark, f"{features_dir}/schema.json")
        )
        splits = {
            name: read_csv(self.spark, f"{features_dir}/{name}", schema)
            for name in SOURCE_TYPES
        }
        features_df = append_by_name(splits, "source_type")
        keys_df = materialize(features_df.select("source_type", APPLICANT_KEY))
        load_args = (self.store_table, self.load_time, self.clocks)
        load_rows(
            features_df,
            APPLICANT_KEY,
            *load_args,
            lifetime=self.lifetime,
            same_rows_as=keys_df,
        )

    def train(self) -> None:
        """Train on the rows available as of the load time."""
        view, store_df, load_time, _ = self._store()
        train_from_store(
            view, store_df, load_time, load_time, f"{self.folder}/model", self.settings
        )

    def score(self) -> None:
        """Score the test rows as of the latest event time."""
        view, store_df, load_time, max_event_time = self._store()
        test_df = store_df.filter(col(EVENT_TIME) > timestamp_literal(load_time))
        score_store(
            f"{self.folder}/model",
            view,
            test_df,
            load_time,
            max_event_time,
            self.folder,
        )

    def _store(self) -> tuple[FeatureView, DataFrame, datetime, datetime]:
        """Return the store's feature view, table, load time and latest event time."""
        store_df = self.spark.table(self.store_table)
        load_time, max_event_time = store_df.agg(
            F.max(CREATED_TIME), F.max(EVENT_TIME)
        ).first()
        if load_time is None:
            raise ValueError(f"the store table {self.store_table} is empty")
        view = FeatureView.from_table(
            "applicants", store_df, [APPLICANT_KEY], self.lifetime
        )
        return view, store_df, load_time, max_event_time
