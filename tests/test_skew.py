"""Tests that ordered operators and joins give exact results and split hot keys across tasks."""

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql.functions import lead, row_number, spark_partition_id

from riskloom.operators.asof import as_of_join
from riskloom.operators.joins import lookup_join
from riskloom.operators.sequence import add_next_value, add_sequence, add_unique_id
from riskloom.operators.slices import SLICE, SkewSlices
from riskloom.sources.scratch import materialize
from riskloom.sources.tables import create_local_df, with_row_position_hash
from tests.support import assert_rows, settings

NUM_ROWS = 30_000
UNCOALESCED_SHUFFLE_CONF = {
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a skewed DataFrame where key 7 and the null key each hold a third of the rows."""
    return spark.range(NUM_ROWS, numPartitions=32).selectExpr(
        "id",
        "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id % 500 END AS key",
        """CASE id % 101 WHEN 0 THEN NULL WHEN 1 THEN double('nan') WHEN 2 THEN double('inf')
           ELSE hash(id) % 1000 / 8 END AS x""",
    )


def _get_max_partition_size(df):
    return (
        df.withColumn("task", spark_partition_id()).toPandas().task.value_counts().max()
    )


@pytest.mark.parametrize("tasks", ["8", "400"])
def test_slices_split_only_hot_keys_and_preserve_order(spark, skewed, tasks):
    with settings(spark, {"spark.sql.shuffle.partitions": tasks}):
        slices = SkewSlices.fit(skewed, ["key"], ["x", "id"])
    pdf = slices.assign(skewed).orderBy("key", "x", "id").toPandas()
    assert pdf[SLICE].is_monotonic_increasing
    slices_per_key = pdf.fillna({"key": -1}).groupby("key")[SLICE].nunique()
    assert set(slices_per_key[slices_per_key > 1].index) == {-1, 7}
    assert pdf.groupby(["key", SLICE], dropna=False).size().max() < NUM_ROWS / 50


@pytest.mark.parametrize("partition_by", [[], ["key"]])
def test_sequence_matches_row_number(skewed, partition_by):
    window = Window.partitionBy(*partition_by).orderBy("x", "id")
    expected = skewed.withColumn("n", row_number().over(window) - 1).collect()
    assert_rows(
        add_sequence(skewed, "n", ["x", "id"], partition_by=partition_by, start=0),
        expected,
    )


def test_sequence_orders_text_by_code_point(spark):
    texts = [
        f"{prefix}{n}"
        for prefix in ("", "Z", "a", '"\\', "é", "｟", "😀")
        for n in range(40)
    ]
    numbered_df = add_sequence(
        create_local_df(spark, zip(texts), "`a.b` string"), "n", ["a.b"]
    )
    assert_rows(numbered_df, [(text, n) for n, text in enumerate(sorted(texts), 1)])


def test_sequence_distributes_duplicate_rows_across_partitions(spark):
    duplicates_df = with_row_position_hash(
        materialize(spark.range(NUM_ROWS).selectExpr("1 AS x")), "address"
    )
    with settings(spark, UNCOALESCED_SHUFFLE_CONF):
        numbered_df = add_sequence(duplicates_df, "n", ["x", "address"]).select("n")
        assert _get_max_partition_size(numbered_df) < NUM_ROWS / 6
    assert sorted(n for (n,) in numbered_df.collect()) == list(range(1, NUM_ROWS + 1))


def test_add_unique_id_preserves_input_rows(skewed):
    result_df = add_unique_id(skewed.drop("id"), "row_id")
    assert (
        result_df.where("row_id >= 0").select("row_id").distinct().count() == NUM_ROWS
    )
    assert result_df.drop("row_id").exceptAll(skewed.drop("id")).isEmpty()


def test_next_value_matches_lead(skewed):
    expected_df = skewed.withColumn(
        "next", lead("id").over(Window.partitionBy("key").orderBy("id"))
    )
    assert_rows(add_next_value(skewed, "next", "id", ["key"]), expected_df.collect())


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_join_matches_unsalted_join_and_distributes_hot_keys(spark, skewed, how):
    lookup_df = skewed.where("key < 300").groupBy("key").count()
    with settings(spark, UNCOALESCED_SHUFFLE_CONF):
        unsalted_df = skewed.join(lookup_df, "key", how)
        salted_df = lookup_join(skewed, lookup_df, ["key"], how)
        assert (
            _get_max_partition_size(unsalted_df)
            >= NUM_ROWS / 3
            > 2 * _get_max_partition_size(salted_df)
        )
        assert_rows(salted_df, unsalted_df.collect())


def test_hot_keys_match_across_integer_widths(skewed):
    lookup_df = create_local_df(
        skewed.sparkSession, [(7, "found")], "key int, value string"
    )
    joined_df = lookup_join(skewed, lookup_df, ["key"], "inner")
    assert joined_df.count() == skewed.where("key = 7").count()


@pytest.mark.parametrize("seed", range(4))
def test_as_of_join_matches_brute_force(spark, seed):
    rng = np.random.default_rng(seed)

    def generate_rows(count, times):
        keys = rng.choice([1, 1, 1, 2, 2, None, *range(3, 7)], count)
        return zip(
            keys, rng.choice([None, *times], count), rng.permutation(count).tolist()
        )

    # Low version counts leave many slices without a version; half the lookups share one timestamp.
    versions = list(generate_rows([10, 40, 400, 2000][seed], range(100)))
    lookups = list(generate_rows(1500, [*range(-5, 105), *[50] * 100]))

    def get_expected_value(key, time):
        if key is None or time is None:
            return None
        candidates = (
            v
            for k, since, v in versions
            if k == key and since is not None and since <= time
        )
        return max(candidates, default=None)

    joined_df = as_of_join(
        create_local_df(spark, lookups, "key long, time long, id long").repartition(7),
        create_local_df(
            spark, versions, "key long, since long, value long"
        ).repartition(3),
        *(["key"], "time", "since"),
    )
    assert_rows(
        joined_df,
        [(key, time, id_, get_expected_value(key, time)) for key, time, id_ in lookups],
    )


def test_as_of_join_distributes_identical_lookups(spark, skewed):
    lookups_df = skewed.selectExpr("key", "100L AS time")
    versions_df = skewed.selectExpr("key", "id % 200 AS since", "id")
    with settings(spark, UNCOALESCED_SHUFFLE_CONF):
        assert (
            _get_max_partition_size(
                as_of_join(lookups_df, versions_df, ["key"], "time", "since")
            )
            < NUM_ROWS / 5
        )


@pytest.mark.parametrize(
    "operator",
    [
        lambda df: add_sequence(df, "n", ["x", "id"], partition_by=["key"]),
        lambda df: lookup_join(df, df.groupBy("key").count(), ["key"]),
        lambda df: as_of_join(
            df, df.toDF("since", "key", "value"), ["key"], "id", "since"
        ),
    ],
    ids=["sequence", "lookup_join", "as_of_join"],
)
def test_results_are_unchanged_after_shuffle_output_loss(spark, skewed, operator):
    sc = spark.sparkContext
    with settings(spark, UNCOALESCED_SHUFFLE_CONF):
        result_df = operator(skewed.repartition("id"))
        partition_ids = range(result_df.rdd.getNumPartitions())
        rows_before_loss = sc.runJob(result_df.rdd, iter, partition_ids[::2])
        # Simulate executor loss: drop its shuffle output so the remaining tasks must recompute it.
        spark_env = sc._jsc.sc().env()
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        assert_rows(
            result_df,
            rows_before_loss + sc.runJob(result_df.rdd, iter, partition_ids[1::2]),
        )
