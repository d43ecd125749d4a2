"""Point-in-time feature retrieval queries against the feature store."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from riskloom.features.application import filter_valid_applications
from riskloom.jobs.load_store import load_rows
from riskloom.jobs.retrieve import export_service, export_training_set
from riskloom.operators.clean import filter_keys, filter_segment
from riskloom.operators.columns import normalize_columns
from riskloom.plans.calendar import (
    LOAD_TIME,
    SCORING_CUTOFF,
    TRAINING_CUTOFF,
    WEEK_ENDS,
)
from riskloom.sources.raw_tables import APPLICANT_KEY, LABEL, TRAINING_TABLES
from riskloom.sources.scratch import create_scratch_database, create_scratch_folder
from riskloom.sources.tables import read_table, read_tables, table_path, write_parquet
from riskloom.store.definitions import (
    APPLICANT_SNAPSHOTS,
    APPLICANT_TTL,
    DRIVER_HOURLY_STATS,
    SERVICES,
)
from riskloom.store.history import backfill, validity_intervals
from riskloom.store.reconciliation import reconcile
from riskloom.store.retrieval import FeatureStore, coverage_report, retrieve_as_known
from riskloom.store.views import (
    EVENT_TIME,
    NO_EXPIRY,
    FeatureService,
    FeatureView,
    Source,
)

FEATURE_TIME = "feature_timestamp"
# These flags are encoded as Y/N in the application data and as 1/0 in the feature store.
OWNERSHIP_FLAGS = ("flag_own_car", "flag_own_realty")


def open_store(spark: SparkSession, data_dir: str, *views: FeatureView) -> FeatureStore:
    """Create a feature store whose views are backed by the same-named tables in ``data_dir``."""
    tables = read_tables(spark, data_dir, [view.name for view in views])
    return FeatureStore(spark, zip(views, tables.values()), SERVICES)


def _read_driver_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "entity_lookups").drop(APPLICANT_KEY)


def driver_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a training set with a point-in-time join of labelled lookups to driver features."""
    features = [f"driver_hourly_stats:{name}" for name in DRIVER_HOURLY_STATS.fields]
    store = open_store(spark, data_dir, DRIVER_HOURLY_STATS)
    lookups = _read_driver_lookups(spark, data_dir)
    return export_training_set(
        store, lookups, features, create_scratch_folder(spark), FEATURE_TIME
    )


def driver_batch_inference_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrieve the latest driver features for all lookups as of a single timestamp."""
    store = open_store(spark, data_dir, DRIVER_HOURLY_STATS)
    lookups = _read_driver_lookups(spark, data_dir)
    return store.retrieve(
        lookups, "driver_activity", at=WEEK_ENDS[-1], feature_time=FEATURE_TIME
    )


def applicant_service_retrieval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrieve all service features a year later for applicants predating the training cutoff."""
    entity_sql = f"""
        SELECT DISTINCT sk_id_curr FROM applicant_snapshots
        WHERE event_timestamp < TIMESTAMP_NTZ '{TRAINING_CUTOFF}'"""
    store = open_store(spark, data_dir, APPLICANT_SNAPSHOTS)
    return store.retrieve(
        entity_sql, "applicant_details", at=SCORING_CUTOFF, feature_time=FEATURE_TIME
    )


def two_view_feature_retrieval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrieve both driver and loan applicant features for each lookup."""
    lookups = read_table(spark, data_dir, "entity_lookups")
    entity_df = lookups.select("lookup_id", "driver_id", APPLICANT_KEY, EVENT_TIME)
    store = open_store(spark, data_dir, DRIVER_HOURLY_STATS, APPLICANT_SNAPSHOTS)
    return store.retrieve(entity_df, "driver_credit")


def feature_service_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each purchase with the user's latest click (7-day TTL) and latest order."""
    click_view = FeatureView(
        name="click",
        keys=("user_id",),
        fields={"event_id": "Int64", "value": "Float64"},
        ttl=timedelta(days=7),
        source=Source(
            table_path(data_dir, "events"), "ts", None, where="event_type = 'click'"
        ),
    )
    order_view = FeatureView(
        name="order",
        keys=("user_id",),
        fields={
            "o_orderkey": "Int64",
            "o_totalprice": "Float64",
            "o_orderstatus": "String",
        },
        ttl=NO_EXPIRY,
        source=Source(
            table_path(data_dir, "orders"), "o_orderdate", None, keys=("o_custkey",)
        ),
    )
    scratch_dir = create_scratch_folder(spark)
    features = ("click:value", "order:o_totalprice", "order:o_orderstatus")
    FeatureService((click_view, order_view), features).save(
        spark, f"{scratch_dir}/service.json"
    )
    utc_ts_expr = "timestamp_micros(timestampdiff(MICROSECOND, TIMESTAMP_NTZ '1970-01-01', ts)) AS ts"
    purchases = read_table(spark, data_dir, "events").filter("event_type = 'purchase'")
    entity_df = purchases.selectExpr("event_id", "user_id", utc_ts_expr)
    service = FeatureService.load(spark, f"{scratch_dir}/service.json")
    return export_service(spark, service, entity_df, scratch_dir, time_column="ts")


def store_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile served applicant features against the source applications, per field."""
    applications = read_table(spark, data_dir, "application_train")
    snapshots = read_table(spark, data_dir, "applicant_snapshots")
    encoded_flags = {
        name: expr(f"decode({name}, 'Y', 1, 'N', 0)") for name in OWNERSHIP_FLAGS
    }
    report = reconcile(
        applications.withColumns(encoded_flags),
        snapshots,
        APPLICANT_SNAPSHOTS,
        SCORING_CUTOFF,
    )
    return report.withColumnRenamed("entities", "applicants")


def features_known_at_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrieve the features available at lookup time and flag results changed by a later load."""
    lookups = _read_driver_lookups(spark, data_dir).select(
        "lookup_id", "driver_id", EVENT_TIME
    )
    driver_stats = read_table(spark, data_dir, "driver_hourly_stats")
    return retrieve_as_known(lookups, DRIVER_HOURLY_STATS, driver_stats).drop(
        "driver_id", EVENT_TIME
    )


def retrieval_coverage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hit counts, feature age and miss reasons for driver feature lookups."""
    driver_stats = read_table(spark, data_dir, "driver_hourly_stats")
    return coverage_report(
        _read_driver_lookups(spark, data_dir),
        DRIVER_HOURLY_STATS,
        driver_stats,
        "driver",
    )


def driver_daily_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill seven weeks of driver features as of each midnight, partitioned by date."""
    driver_stats = read_table(spark, data_dir, "driver_hourly_stats")
    start_date = date(2021, 3, 16)
    end_date = date(2021, 5, 3)
    path = f"{create_scratch_folder(spark)}/daily"
    return backfill(DRIVER_HOURLY_STATS, driver_stats, start_date, end_date, path)


def feature_validity_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the validity interval for each version of an applicant's features."""
    snapshots = read_table(spark, data_dir, "applicant_snapshots")
    return validity_intervals(APPLICANT_SNAPSHOTS, snapshots)


def applicant_key_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all snapshots for applicants with a written-off or sold credit."""
    snapshots, bureau = read_tables(
        spark, data_dir, ["applicant_snapshots", "bureau"]
    ).values()
    bad_or_sold_credits = filter_segment(bureau, "credit_active", ["Bad debt", "Sold"])
    return filter_keys(snapshots, APPLICANT_KEY, bad_or_sold_credits)
