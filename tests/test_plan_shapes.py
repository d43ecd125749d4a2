"""Tests for the physical plan properties needed to scale to large inputs."""

import re
from dataclasses import replace

import pytest

from riskloom.plans.features import queries as features
from riskloom.plans.preparation import queries as preparation
from riskloom.plans.retrieval import queries as retrieval
from riskloom.sources.scratch import materialize
from riskloom.store.maintenance import EVENT_DATE, load_by_event_date
from riskloom.store.retrieval import FeatureStore
from tests.readings import VIEW, day, lookups, make_readings
from tests.support import count_scans, physical_plan, settings

LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.maxMetadataStringLength": "9999",
}


@pytest.fixture(autouse=True)
def large_inputs(spark):
    with settings(spark, LARGE_TABLE_CONF):
        yield


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (features.application_features, 0),
        (features.previous_application_features, 1),
        (features.credit_card_features, 1),
        (features.installment_recency_features, 1),
        (features.installment_features, 2),
        (features.bureau_features, 3),
    ],
)
def test_feature_queries_run_in_jvm_with_expected_shuffle_count(
    spark, sample, query, shuffles
):
    plan = physical_plan(query(spark, sample))
    assert len(re.findall(r"\bExchange", plan)) == shuffles
    assert not re.search("Python|Cartesian|NestedLoop|Expand", plan)


@pytest.mark.parametrize(
    "query",
    [
        preparation.payment_sequence_numbers,
        retrieval.two_view_feature_retrieval,
        features.payment_history_at_decision,
    ],
)
def test_ordered_queries_avoid_single_partition_and_cartesian_joins(
    spark, sample, query
):
    assert not re.search(
        "SinglePartition|Cartesian|NestedLoop", physical_plan(query(spark, sample))
    )


@pytest.mark.parametrize(
    ("query", "scans"),
    [
        (features.application_features, {"application_train": 3}),
        (
            retrieval.driver_training_set,
            {"entity_lookups": 3, "driver_hourly_stats": 3},
        ),
    ],
)
def test_queries_have_expected_scan_counts(spark, sample, tmp_path, query, scans):
    folder = tmp_path / "tables"
    folder.symlink_to(sample)
    assert (
        count_scans(spark, lambda: query(spark, str(folder)).collect(), str(folder))
        == scans
    )


def test_row_numbering_prunes_unused_columns(spark, sample):
    plan = physical_plan(preparation.sql_event_time_view(spark, sample))
    assert (
        max(
            schema.count(":") for schema in re.findall("ReadSchema: struct<(.*)>", plan)
        )
        == 4
    )


def test_small_lookup_pushes_down_key_and_time_filters(spark):
    store = FeatureStore(
        spark, [(VIEW, materialize(make_readings(spark, [(1, 1, 1, 1.0)])))]
    )
    plan = physical_plan(store.retrieve(lookups(spark, [(1, 9), (2, 9)]), ["readings"]))
    assert "In(key, [1,2])" in plan
    assert "GreaterThanOrEqual(event_timestamp,2021-03-22T00:00)" in plan


@pytest.mark.parametrize("at", [None, day(20)])
def test_lookups_prune_date_partitions_outside_ttl(spark, tmp_path, at):
    view = replace(VIEW, date_column=EVENT_DATE)
    folder = tmp_path / "table"
    load_by_event_date(
        view, make_readings(spark, [(1, 1, 1, 1.0), (1, 13, 13, 2.0)]), str(folder)
    )
    store = FeatureStore(spark, [(view, spark.read.parquet(str(folder)))])
    retrieved_df = store.retrieve(lookups(spark, [(1, 20)]), ["readings"], at=at)
    assert re.search(
        r"PartitionFilters: [^\]]*>= 2021-04-02", physical_plan(retrieved_df)
    )
    assert retrieved_df.first().value == 2.0
