"""Tests for rollups, encoders and incremental rollups."""

import json
from math import inf, nan

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import count

from riskloom.features.incremental import IncrementalRollup
from riskloom.operators.rollup import rollup, build_count_aggregate, build_aggregates
from riskloom.sources.commits import KeyedTable
from riskloom.sources.tables import create_local_df
from tests.support import Stop, assert_rows, pandas_to_rows, inject_failure

STATISTICS = ["min", "max", "mean", "sum", "var", "std", "nunique", "size"]


@pytest.fixture(scope="module")
def children():
    rng = np.random.default_rng(1)
    values = pd.Series(rng.integers(0, 9, 300) / 4).mask(rng.random(300) < 0.5)
    states = rng.choice(["open", "done", None], 300)
    return pd.DataFrame({"key": rng.integers(0, 90, 300), "x": values, "state": states})


def _create_child_df(spark, children):
    return create_local_df(
        spark, pandas_to_rows(children), "key long, x double, state string"
    ).repartition(5)


def test_statistics_match_pandas(spark, children):
    result_df = rollup(
        _create_child_df(spark, children), "key", build_aggregates({"x": STATISTICS})
    )
    assert_rows(
        result_df,
        pandas_to_rows(children.groupby("key").x.agg(STATISTICS).reset_index()),
    )


def test_conditional_rollup_matches_left_join_to_filtered_rollup(spark, children):
    df = _create_child_df(spark, children)
    spec = {"x": STATISTICS}
    is_open = "state = 'open'"
    conditional_df = rollup(
        df,
        "key",
        build_aggregates(spec, "o", is_open),
        build_count_aggregate("o", is_open),
    )
    filtered_df = rollup(
        df.where(is_open),
        "key",
        build_aggregates(spec, "o"),
        build_count_aggregate("o"),
    )
    assert_rows(
        conditional_df,
        df.select("key").distinct().join(filtered_df, "key", "left").collect(),
    )


def test_rollup_handles_infinities_null_keys_and_column_aggregates(spark):
    rows = [(1, inf), (1, 1.0), (2, inf), (2, -inf), (3, nan), (None, 1.0)]
    df = create_local_df(spark, rows, "key long, x double")
    spec = {"x": ["max", "mean", "sum", "var"]}
    assert_rows(
        rollup(df, "key", build_aggregates(spec), {"rows": count("*")}),
        [
            (1, inf, inf, inf, None, 2),
            (2, inf, None, None, None, 2),
            (3, None, None, 0.0, None, 1),
        ],
    )


def test_constant_values_have_exactly_zero_variance_across_partitions(spark):
    df = spark.range(5000, numPartitions=7).selectExpr(
        "id % 97 AS key", "id % 97 * 0.1D AS x"
    )
    stats_df = rollup(df, "key", build_aggregates({"x": ["var", "std"]})).drop("key")
    assert stats_df.distinct().collect() == [(0.0, 0.0)]


def test_unknown_statistic_is_rejected():
    with pytest.raises(ValueError, match="unknown statistic 'mode'"):
        build_aggregates({"x": ["mode"]})


def test_distinct_count_excludes_nan_and_null(spark, tmp_path):
    rows = [(1, 1.0, "NaN"), (1, nan, "a"), (1, None, None)]
    df = create_local_df(spark, rows, "key long, x double, s string")
    spec = {"x": ["nunique"]}
    assert_rows(
        rollup(df, "key", build_aggregates(spec | {"s": ["nunique"]})), [(1, 1, 2)]
    )
    incremental = IncrementalRollup(spark, str(tmp_path), "key", spec)
    incremental.apply(df, "all")
    assert incremental.read().first().x_nunique == 1


def _create_incremental_rollup(spark, path):
    return IncrementalRollup(spark, str(path), "key", {"x": STATISTICS[:-1]})


def _collect_batch_rollup(df):
    return rollup(
        df, "key", build_count_aggregate(""), build_aggregates({"x": STATISTICS[:-1]})
    ).collect()


def test_batches_are_applied_exactly_once_after_failure(spark, children, tmp_path):
    first_df, second_df, third_df = (
        _create_child_df(spark, children[start::3]) for start in range(3)
    )
    _create_incremental_rollup(spark, tmp_path).apply(first_df, "first")
    with inject_failure(KeyedTable, "merge"), pytest.raises(Stop):
        _create_incremental_rollup(spark, tmp_path).apply(second_df, "second")
    assert_rows(
        _create_incremental_rollup(spark, tmp_path).read(),
        _collect_batch_rollup(first_df),
    )

    resumed_rollup = _create_incremental_rollup(spark, tmp_path)
    for batch_df, batch_id in [
        (third_df, "third"),
        (second_df, "second"),
        (first_df, "first"),
    ]:
        resumed_rollup.apply(batch_df, batch_id)
    assert_rows(
        resumed_rollup.read(), _collect_batch_rollup(_create_child_df(spark, children))
    )


def test_incremental_stddev_is_numerically_stable_for_large_values(spark, tmp_path):
    incremental = _create_incremental_rollup(spark, tmp_path)
    for offset in (1, 2, 3):
        incremental.apply(
            create_local_df(spark, [(1, 1e9 + offset)], "key long, x double"),
            str(offset),
        )
    assert incremental.read().first().x_std == pytest.approx(1.0, abs=1e-9)
