"""Command-line interface with one subcommand per job.

The master, catalog and ``spark.checkpoint.dir`` settings are read from the standard Spark
configuration.
"""

from __future__ import annotations

import logging
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Sequence
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.clock import EventClock
from riskloom.functions.sqltext import naive_utc
from riskloom.jobs import build_features, load_store, score, train_network, train_trees
from riskloom.jobs.end_to_end import EndToEndJob
from riskloom.jobs.ingest import ingest_raw_csv
from riskloom.jobs.retrieve import export_service, export_training_set
from riskloom.ml.boosting import MAX_DEPTH, METRICS, Stopping, TreeSettings
from riskloom.ml.network_training import NetworkSettings
from riskloom.ml.search import SearchPlan
from riskloom.operators.encode import MAX_CATEGORIES
from riskloom.sources.feature_files import read_feature_lines
from riskloom.sources.raw_tables import (
    ALL_TABLES,
    APPLICANT_KEY,
    HISTORY_TABLES,
    TRAINING_TABLES,
    read_raw_tables,
)
from riskloom.sources.scratch import materialize
from riskloom.store.definitions import APPLICANT_TTL
from riskloom.store.history import backfill
from riskloom.store.maintenance import ServingTable, VersionTable, load_by_event_date
from riskloom.store.retrieval import FeatureStore
from riskloom.store.views import FeatureService, FeatureView, Source


def _parse_time(text: str) -> datetime:
    return naive_utc(
        datetime.now(UTC) if text == "now" else datetime.fromisoformat(text)
    )


def _parse_days(text: str) -> timedelta:
    return timedelta(days=float(text))


def _parse_table_path(text: str) -> tuple[str, str]:
    name, _, path = text.partition("=")
    if name not in ALL_TABLES or not path:
        raise ArgumentTypeError(f"need TABLE=PATH with one of {', '.join(ALL_TABLES)}")
    return name, path


# An option without a default is required.
_OPTIONS = {
    "input": {"help": "folder that holds each raw table as NAME.parquet or NAME.csv"},
    "format": {
        "choices": ("parquet", "csv"),
        "default": "parquet",
        "help": "of the raw tables",
    },
    "debug-rows": {
        "type": int,
        "default": None,
        "help": "use only each table's first rows",
    },
    "csv": {
        "type": _parse_table_path,
        "nargs": "+",
        "help": "TABLE=PATH of a CSV file or folder",
    },
    "multi-line": {
        "nargs": "*",
        "default": None,
        "help": "CSV tables with line breaks in text",
    },
    "max-categories": {
        "type": int,
        "default": MAX_CATEGORIES,
        "help": "indicators for a table",
    },
    "builder": {"help": "the builder.json that build-features wrote"},
    "train": {"help": "path of the training feature files"},
    "test": {"help": "path of the test feature files"},
    "parquet": {"help": "path of the Parquet data"},
    "table": {"help": "name of the store table"},
    "view": {"help": "path of the feature view's JSON file"},
    "name": {"default": "applicants", "help": "name of the feature view"},
    "lookups": {"help": "SQL that gives the view's keys and an event_timestamp"},
    "service": {"help": "path of the feature service's JSON file"},
    "entities": {
        "help": "entity rows: a SELECT statement, a Parquet path or a table name"
    },
    "time-column": {
        "default": "event_timestamp",
        "help": "the entity rows' time, zoned or UTC",
    },
    "features": {
        "nargs": "+",
        "default": None,
        "help": "VIEW:FIELD names; by default all",
    },
    "model": {"help": "folder of the saved model"},
    "output": {"help": "folder for the results; a rerun replaces them"},
    "folder": {"help": "folder of the table to update"},
    "label": {"help": "name of the delivery, in letters, digits, _ and -"},
    "first": {"type": date.fromisoformat, "help": "first date of the range"},
    "last": {"type": date.fromisoformat, "help": "last date of the range"},
    "until": {"type": _parse_time, "default": "now", "help": "ISO time in UTC"},
    "load-time": {"type": _parse_time, "default": "now", "help": "ISO time in UTC"},
    "lookup-time": {"type": _parse_time, "default": "now", "help": "ISO time in UTC"},
    "cutoff": {
        "type": _parse_time,
        "help": "event time that divides training from scoring rows",
    },
    "months-back": {
        "type": int,
        "default": 2,
        "help": "offset of the training rows' event times",
    },
    "months-ahead": {
        "type": int,
        "default": 24,
        "help": "offset of the test rows' event times",
    },
    "step-seconds": {
        "type": float,
        "default": 10,
        "help": "time between consecutive rows",
    },
    "lifetime-days": {
        "type": _parse_days,
        "default": APPLICANT_TTL,
        "help": "how long a row is served",
    },
    "hidden": {
        "type": int,
        "nargs": "+",
        "default": NetworkSettings.hidden,
        "help": "widths",
    },
    "epochs": {
        "type": int,
        "default": NetworkSettings.epochs,
        "help": "passes over the rows",
    },
    "shards": {
        "type": int,
        "default": NetworkSettings.shards,
        "help": "tasks that train at once",
    },
    "batch-size": {
        "type": int,
        "default": NetworkSettings.batch_size,
        "help": "rows per step",
    },
    "depth": {
        "type": int,
        "default": TreeSettings.max_depth,
        "help": f"at most {MAX_DEPTH}",
    },
    "max-depth": {
        "type": int,
        "default": SearchPlan.max_depth,
        "help": "deepest trees to try",
    },
    "learning-rate": {
        "type": float,
        "default": TreeSettings.learning_rate,
        "help": "of the trees",
    },
    "metric": {
        "choices": METRICS,
        "default": Stopping.metric,
        "help": "for early stopping",
    },
    "patience": {
        "type": int,
        "default": Stopping.patience,
        "help": "rounds to wait for a gain",
    },
    "max-rounds": {
        "type": int,
        "default": Stopping.max_rounds,
        "help": "most trees to grow",
    },
    "trials": {
        "type": int,
        "default": SearchPlan.trials_per_wave,
        "help": "run side by side",
    },
    "waves": {
        "type": int,
        "default": SearchPlan.waves,
        "help": "above 1 the search adapts",
    },
}


def _load_raw_tables(
    spark: SparkSession, args: Namespace, names: Sequence[str]
) -> dict[str, DataFrame]:
    tables = read_raw_tables(spark, args.input, names, args.format, args.multi_line)
    if args.debug_rows is None:
        return tables
    return {name: materialize(df.limit(args.debug_rows)) for name, df in tables.items()}


def _load_feature_lines(
    spark: SparkSession, args: Namespace, *source_types: str
) -> DataFrame:
    return read_feature_lines(
        spark, {name: getattr(args, name) for name in source_types}
    )


def _store(spark: SparkSession, args: Namespace) -> tuple[FeatureView, DataFrame]:
    table = spark.table(args.table)
    return (
        FeatureView.from_table(
            "applicants", table, [APPLICANT_KEY], args.lifetime_days
        ),
        table,
    )


def _build_network_settings(args: Namespace) -> NetworkSettings:
    params = {
        "epochs": args.epochs,
        "shards": args.shards,
        "batch_size": args.batch_size,
    }
    return NetworkSettings(hidden=tuple(args.hidden), **params)


def _build_early_stopping(args: Namespace) -> Stopping:
    return Stopping(args.max_rounds, args.patience, args.metric)


def _build_tree_settings(args: Namespace) -> tuple[TreeSettings, Stopping]:
    return TreeSettings(args.learning_rate, args.depth), _build_early_stopping(args)


def _build_event_clocks(args: Namespace) -> dict[str, EventClock]:
    step = timedelta(seconds=args.step_seconds)
    return {
        "train": EventClock(-step, -args.months_back),
        "test": EventClock(step, args.months_ahead),
    }


def _ingest_csv(spark: SparkSession, args: Namespace) -> None:
    """Load raw tables from exported CSV into typed Parquet tables, with control totals."""
    ingest_raw_csv(spark, dict(args.csv), args.output, args.multi_line)


def _build_features(spark: SparkSession, args: Namespace) -> None:
    """Aggregate the raw tables into one wide CSV row per training applicant."""
    tables = _load_raw_tables(spark, args, TRAINING_TABLES)
    build_features.build_training_features(tables, args.output, args.max_categories)


def _build_scoring_features(spark: SparkSession, args: Namespace) -> None:
    """Build features for new applicants with the saved builder, without refitting."""
    tables = _load_raw_tables(spark, args, ["application_test", *HISTORY_TABLES])
    build_features.build_scoring_features(tables, args.builder, args.output)


def _load_store(spark: SparkSession, args: Namespace) -> None:
    """Load train and test feature files into a store table, quarantining invalid lines."""
    lines = _load_feature_lines(spark, args, "train", "test")
    time_options = {"clocks": _build_event_clocks(args), "lifetime": args.lifetime_days}
    load_store.load_feature_files(
        lines, args.table, args.load_time, args.output, **time_options
    )


def _rebuild_view(spark: SparkSession, args: Namespace) -> None:
    """Infer the feature view from feature files and save it."""
    load_store.rebuild_view(
        _load_feature_lines(spark, args, "train", "test"), args.name, args.view
    )


def _copy_table(spark: SparkSession, args: Namespace) -> None:
    """Copy Parquet data into a managed table."""
    load_store.copy_to_table(spark, args.parquet, args.table)


def _retrieve(spark: SparkSession, args: Namespace) -> None:
    """Export lookup rows with their point-in-time feature values."""
    view = FeatureView.load(spark, args.view)
    store = FeatureStore(spark, [(view, spark.table(args.table))])
    export_training_set(store, args.lookups, args.features or [view.name], args.output)


def _export_service(spark: SparkSession, args: Namespace) -> None:
    """Export entity rows with features from the views of a saved feature service."""
    is_query = args.entities.split()[0].upper() in ("SELECT", "WITH")
    entities = args.entities if is_query else Source(args.entities).read(spark)
    service = FeatureService.load(spark, args.service)
    export_service(spark, service, entities, args.output, args.time_column)


def _merge_batch(spark: SparkSession, args: Namespace) -> None:
    """Merge a batch into the version table, skipping it if its label was already applied."""
    table = VersionTable(spark, args.folder, FeatureView.load(spark, args.view))
    table.merge(table.view.bind(spark.read.parquet(args.parquet)), args.label)


def _reload_date_partitions(spark: SparkSession, args: Namespace) -> None:
    """Load a batch into a table, rewriting only the affected event-date partitions."""
    view = FeatureView.load(spark, args.view)
    load_by_event_date(view, view.bind(spark.read.parquet(args.parquet)), args.folder)


def _refresh_serving_table(spark: SparkSession, args: Namespace) -> None:
    """Refresh the serving table with the latest row per entity as of the given time."""
    table = ServingTable(spark, args.folder, FeatureView.load(spark, args.view))
    table.advance(table.view.bind(spark.table(args.table)), args.until)


def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill daily snapshots of every entity's features, as of midnight, over a date range."""
    view = FeatureView.load(spark, args.view)
    backfill(
        view, view.bind(spark.table(args.table)), args.first, args.last, args.folder
    )


def _train_from_files(spark: SparkSession, args: Namespace) -> None:
    """Train the neural network on feature files."""
    train_network.train_from_files(
        _load_feature_lines(spark, args, "train"),
        args.model,
        _build_network_settings(args),
    )


def _train_from_store(spark: SparkSession, args: Namespace) -> None:
    """Train the neural network on stored applicants with event times before the cutoff."""
    times = (args.cutoff, args.lookup_time)
    train_network.train_from_store(
        *_store(spark, args), *times, args.model, _build_network_settings(args)
    )


def _retrain(spark: SparkSession, args: Namespace) -> None:
    """Rebuild all features from the raw tables and retrain the neural network."""
    tables = _load_raw_tables(spark, args, ALL_TABLES)
    train_network.retrain_from_raw(
        tables, args.output, args.model, _build_network_settings(args)
    )


def _score_files(spark: SparkSession, args: Namespace) -> None:
    """Score feature files with a saved neural network."""
    score.score_files(args.model, _load_feature_lines(spark, args, "test"), args.output)


def _score_store(spark: SparkSession, args: Namespace) -> None:
    """Score stored applicants with event times after the cutoff using a saved neural network."""
    score.score_store(
        args.model, *_store(spark, args), args.cutoff, args.lookup_time, args.output
    )


def _train_trees(spark: SparkSession, args: Namespace) -> None:
    """Train boosted trees on feature files, with early stopping."""
    train_df = train_network.training_file_rows(
        _load_feature_lines(spark, args, "train"), args.model
    )
    train_trees.train_trees(
        train_df, ["line_id", APPLICANT_KEY], args.model, *_build_tree_settings(args)
    )


def _train_trees_from_raw(spark: SparkSession, args: Namespace) -> None:
    """Build all features from the raw tables and train boosted trees on them."""
    tables = _load_raw_tables(spark, args, TRAINING_TABLES)
    train_trees.train_trees_from_raw(tables, args.model, *_build_tree_settings(args))


def _tune_trees(spark: SparkSession, args: Namespace) -> None:
    """Tune boosted-tree hyperparameters and save the best model."""
    train_df = train_network.training_file_rows(
        _load_feature_lines(spark, args, "train"), args.model
    )
    plan = SearchPlan(
        trials_per_wave=args.trials, waves=args.waves, max_depth=args.max_depth
    )
    train_trees.tune_trees(train_df, args.model, plan, _build_early_stopping(args))


def _run_all(spark: SparkSession, args: Namespace) -> None:
    """Run the build, load, train and score stages, resuming any run in the output directory."""
    tables = _load_raw_tables(spark, args, ALL_TABLES)
    settings = (
        _build_network_settings(args),
        _build_event_clocks(args),
        args.lifetime_days,
    )
    EndToEndJob(spark, tables, args.table, args.load_time, args.output, *settings).run()


_RAW_OPTIONS = "input format multi-line debug-rows"
_CLOCK_OPTIONS = "load-time months-back months-ahead step-seconds lifetime-days"
_LOOKUP_OPTIONS = "table cutoff lookup-time lifetime-days"
_NETWORK_OPTIONS = "hidden epochs shards batch-size"
_EARLY_STOPPING_OPTIONS = "max-rounds patience metric"
_TREE_OPTIONS = f"model depth learning-rate {_EARLY_STOPPING_OPTIONS}"
_COMMANDS = {
    "ingest-csv": (_ingest_csv, "csv multi-line output"),
    "build-features": (_build_features, f"{_RAW_OPTIONS} max-categories output"),
    "build-scoring-features": (
        _build_scoring_features,
        f"{_RAW_OPTIONS} builder output",
    ),
    "load-store": (_load_store, f"train test table output {_CLOCK_OPTIONS}"),
    "rebuild-view": (_rebuild_view, "train test view name"),
    "copy-table": (_copy_table, "parquet table"),
    "retrieve": (_retrieve, "view table lookups features output"),
    "export-service": (_export_service, "service entities time-column output"),
    "merge-delivery": (_merge_batch, "view parquet label folder"),
    "reload-dates": (_reload_date_partitions, "view parquet folder"),
    "advance-serving": (_refresh_serving_table, "view table until folder"),
    "backfill": (_backfill, "view table first last folder"),
    "train-from-files": (_train_from_files, f"train model {_NETWORK_OPTIONS}"),
    "train-from-store": (
        _train_from_store,
        f"{_LOOKUP_OPTIONS} model {_NETWORK_OPTIONS}",
    ),
    "retrain": (_retrain, f"{_RAW_OPTIONS} output model {_NETWORK_OPTIONS}"),
    "score-files": (_score_files, "model test output"),
    "score-store": (_score_store, f"model {_LOOKUP_OPTIONS} output"),
    "train-trees": (_train_trees, f"train {_TREE_OPTIONS}"),
    "train-trees-from-raw": (_train_trees_from_raw, f"{_RAW_OPTIONS} {_TREE_OPTIONS}"),
    "tune-trees": (
        _tune_trees,
        f"train model trials waves max-depth {_EARLY_STOPPING_OPTIONS}",
    ),
    "run-all": (
        _run_all,
        f"{_RAW_OPTIONS} table output {_CLOCK_OPTIONS} {_NETWORK_OPTIONS}",
    ),
}


def build_parser() -> ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = ArgumentParser(
        prog="riskloom", description="Feature, store and model jobs on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in options.split():
            settings = _OPTIONS[option]
            subparser.add_argument(
                f"--{option}", required="default" not in settings, **settings
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse arguments, configure logging and run the selected subcommand."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("riskloom").setLevel(logging.INFO)
    args.run(SparkSession.builder.appName("riskloom").getOrCreate(), args)
