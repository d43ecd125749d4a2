"""Tests for CSV I/O, delivered feature files, scratch directories and incremental table writes."""

from collections import Counter
from datetime import date, datetime
from math import inf
from pathlib import Path
from unittest import mock

import hypothesis
import pandas as pd
import pytest
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id

from riskloom.sources import dated_tables, files
from riskloom.sources.commits import CommitLog, KeyedTable
from riskloom.sources.csv import read_csv, read_csv_columns, write_csv
from riskloom.sources.raw_tables import read_raw_tables
from riskloom.sources.scratch import checkpoint_root, create_scratch_folder
from riskloom.sources.tables import create_local_df
from tests.support import Stop, assert_rows, settings, inject_failure

_TEXT = st.none() | st.text() | st.text('",\\\r\n \t#N')
_CSV_ROW = st.tuples(
    _TEXT,
    st.none() | st.floats(allow_nan=False),
    st.none() | st.integers(-(2**63), 2**63 - 1),
    st.none() | st.datetimes(datetime(1900, 1, 1)),
    _TEXT,
)


@hypothesis.settings(max_examples=12, deadline=None, derandomize=True, database=None)
@hypothesis.given(st.lists(_CSV_ROW, min_size=15, max_size=40))
def test_csv_round_trip_is_exact(spark, rows):
    df = create_local_df(
        spark, rows, "a string, x double, n long, at timestamp_ntz, b string"
    )
    result_df = write_csv(df.coalesce(1), f"{create_scratch_folder(spark)}/csv")
    assert [tuple(row) for row in result_df.collect()] == rows


def test_csv_schema_inference_treats_infinity_as_numeric(spark, tmp_path):
    (tmp_path / "t.csv").write_bytes(b"ID,Ratio\r\n1,inf\r\n2,\r\n3,-inf\r\n")
    assert_rows(read_csv(spark, str(tmp_path)), [(1, inf), (2, None), (3, -inf)])


def test_csv_columns_are_matched_to_schema_by_name(spark, tmp_path):
    (tmp_path / "t.csv").write_text("Extra,X,ID\nfoo,1.5,7\n")
    schema = create_local_df(spark, [], "id long, x double").schema
    assert_rows(read_csv_columns(spark, str(tmp_path), schema), [(7, 1.5)])
    with pytest.raises(ValueError, match="lacks the columns: y, z"):
        read_csv_columns(spark, str(tmp_path), schema.add("y", "long").add("z", "long"))


def _read_balances(spark, folder, lines, **options):
    (folder / "bureau_balance.csv").write_text(
        "STATUS,MONTHS_BALANCE,SK_ID_BUREAU\n" + lines
    )
    return read_raw_tables(
        spark, str(folder), ["bureau_balance"], "csv", **options
    ).popitem()[1]


def test_single_raw_csv_with_strings_is_read_in_multiple_partitions(spark, tmp_path):
    lines = "".join(f'"C, ""paid""",-{n}.0,{n}\n' for n in range(500))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        df = _read_balances(spark, tmp_path, lines)
        assert df.rdd.getNumPartitions() > 4
        assert_rows(df, [(n, -n, 'C, "paid"') for n in range(500)])


def test_raw_csv_preserves_large_ids_nulls_and_line_breaks(spark, tmp_path):
    lines = f',,{2**62 + 1}.0\n" a\\\nb",12.0,2\n'
    expected = [(2**62 + 1, None, None), (2, 12, " a\\\nb")]
    assert_rows(_read_balances(spark, tmp_path, lines), expected)
    assert_rows(
        _read_balances(spark, tmp_path, lines, multi_line=["bureau_balance"]), expected
    )


# Synthetic records that are deliberately malformed.
@pytest.mark.parametrize(
    "line", ["C,12.5,1", "C,3000000000,1", "C,1", "C,1,2,3", '"a\nb",1,2']
)
def test_malformed_raw_record_raises_on_read(spark, tmp_path, line):
    df = _read_balances(spark, tmp_path, f"C,1,1\n{line}\n", multi_line=[])
    with pytest.raises(Exception, match="not a whole number|MALFORMED"):
        df.select("months_balance").collect()


@pytest.fixture
def tiny_splits(spark):
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "300"}):
        yield


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_large_multiline_csv_is_split_into_partitions(
    spark, tmp_path, tiny_splits, line_end
):
    texts = [
        "plain",
        'a\n"b"\n\nc',
        "\r\n",
        "1,x,y\n" * 150,
        ' "\uffff\r',
        "n,a,b",
        "\n",
    ]
    rows = [(n, texts[n % 7], texts[n // 7]) for n in range(49)]
    for name, file_rows in (
        ("first.csv", rows[:30]),
        ("second.csv", rows[30:]),
        ("none.csv", []),
    ):
        pdf = pd.DataFrame(file_rows, columns=["n", "a", 'the\n"b"'])
        pdf.to_csv(tmp_path / name, index=False, lineterminator=line_end)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        inferred_df = read_csv(spark, str(tmp_path))
        partition_sizes = inferred_df.groupBy(spark_partition_id()).count().collect()
    assert max(size for _, size in partition_sizes) < 15
    assert inferred_df.dtypes == [("n", "int"), ("a", "string"), ('the\n"b"', "string")]
    assert (
        sorted(map(tuple, read_csv(spark, str(tmp_path), inferred_df.schema).collect()))
        == rows
    )


@hypothesis.settings(max_examples=4, deadline=None, derandomize=True, database=None)
@hypothesis.given(st.lists(_CSV_ROW, min_size=15, max_size=40))
def test_splitting_csv_preserves_values(spark, rows):
    rows = [*rows, ("\n" * 400, inf, 0, None, "")]
    path = f"{create_scratch_folder(spark)}/csv"
    df = create_local_df(
        spark, rows, "a string, x double, n long, at timestamp_ntz, b string"
    )
    write_csv(df.coalesce(1), path)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "300"}):
        assert Counter(
            map(tuple, read_csv(spark, path, df.schema).collect())
        ) == Counter(rows)


# Synthetic files that are deliberately malformed.
@pytest.mark.parametrize(
    ("header", "last", "complaint"),
    [
        ("n,a", '1,"open', "never closed"),
        ("a,n", "1,x", "header"),
        ("n,a", "1,x,y", "MALFORMED"),
    ],
)
def test_malformed_large_csv_raises_on_read(
    spark, tmp_path, tiny_splits, header, last, complaint
):
    (tmp_path / "t.csv").write_text("\n".join([header, *['1,"a\nb"'] * 100, last]))
    with pytest.raises(Exception, match=complaint):
        read_csv(
            spark, str(tmp_path), create_local_df(spark, [], "n int, a string").schema
        ).collect()


@pytest.mark.parametrize(("text", "copies"), [("a", 99), ("a\nb", 1), ("a\nb", 99)])
def test_unnamed_index_column_is_dropped(spark, tmp_path, tiny_splits, text, copies):
    pd.DataFrame({"A": [text] * copies, "N": 7.0}).to_csv(tmp_path / "t.csv")
    schema = create_local_df(spark, [], "n int, a string").schema
    assert_rows(read_csv_columns(spark, str(tmp_path), schema), [(7, text)] * copies)


def test_scratch_folder_is_under_configured_checkpoint_dir(spark):
    assert create_scratch_folder(spark).startswith(checkpoint_root(spark))
    cluster_spark = mock.Mock()
    cluster_spark.conf.get.return_value = "hdfs://shared/checkpoints"
    assert checkpoint_root(cluster_spark) == "hdfs://shared/checkpoints"


def test_checkpoint_root_has_no_local_fallback_on_cluster():
    cluster_spark = mock.Mock()
    cluster_spark.sparkContext.master = "yarn"
    cluster_spark.conf.get.return_value = (
        cluster_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        checkpoint_root(cluster_spark)


def test_commits_are_atomic_and_idempotent(spark, tmp_path):
    log = CommitLog(spark, str(tmp_path))
    log.append(spark.range(1), "first")
    with inject_failure(files, "mark"), pytest.raises(Stop):
        log.append(spark.range(1, 2), "second")
    assert_rows(log.read(), [(0,)])
    for _ in range(2):
        log.append(spark.range(1, 2), "second")
    assert_rows(log.read(), [(0,), (1,)])
    with pytest.raises(ValueError, match="a label may hold only"):
        log.append(spark.range(1), "../elsewhere")


def test_upserts_write_only_changed_rows_until_compaction(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"], max_changes=2)
    expected = {}
    upserts = [
        {1: "a", 2: "b", 3: "c"},
        {2: None},
        {2: "d", 4: "e"},
        {1: "f"},
        {4: None},
    ]
    for batch_id, changes in enumerate(upserts):
        table.upsert(
            create_local_df(spark, changes.items(), "key long, value string"),
            str(batch_id),
        )
        expected |= changes
        assert_rows(table.read(), expected.items())
    assert [commit.kind for commit in table.log.live_commits()] == ["snapshot", "rows"]
    assert table.labels() == list("01234")
    assert table.log.read_label("4").count() == 1


def _create_dated_df(spark, rows):
    return create_local_df(
        spark, [(x, date(2021, 1, day)) for x, day in rows], "x long, day date"
    )


def _get_parquet_mtimes(folder):
    return {path.name: path.stat().st_mtime_ns for path in folder.glob("*.parquet")}


def test_overwrite_dates_preserves_other_partitions(spark, tmp_path):
    dated_tables.overwrite_dates(
        _create_dated_df(spark, [(1, 1), (2, 2), (3, 3)]), str(tmp_path), "day"
    )
    original_mtimes = _get_parquet_mtimes(tmp_path / "day=2021-01-01")
    rerun_dates = [date(2021, 1, day) for day in (2, 3, 4)]
    dated_tables.overwrite_dates(
        _create_dated_df(spark, [(9, 2)]), str(tmp_path), "day", rerun_dates
    )
    assert_rows(
        spark.read.parquet(str(tmp_path)),
        _create_dated_df(spark, [(1, 1), (9, 2)]).collect(),
    )
    assert _get_parquet_mtimes(tmp_path / "day=2021-01-01") == original_mtimes


def test_retry_after_interrupted_partition_overwrite_loses_no_rows(spark, tmp_path):
    folder = tmp_path / "table"
    initial_df = _create_dated_df(spark, [(1, 1), (2, 2), (2, 2)])
    late_df = _create_dated_df(spark, [(None, 2), (5, 3)])
    dated_tables.add_distinct_rows(initial_df, str(folder), "day")
    original_mtimes = _get_parquet_mtimes(folder / "day=2021-01-01")
    with inject_failure(dated_tables, "overwrite_dates"), pytest.raises(Stop):
        dated_tables.add_distinct_rows(late_df, str(folder), "day")
    # Simulate the worst case: a partition's old rows are deleted but its new rows are not written.
    initial_df.drop("day").limit(0).write.mode("overwrite").parquet(
        str(folder / "day=2021-01-02")
    )

    for _ in range(2):
        affected_dates = dated_tables.add_distinct_rows(late_df, str(folder), "day")
    assert affected_dates == [date(2021, 1, 2), date(2021, 1, 3)]
    assert_rows(
        spark.read.parquet(str(folder)), initial_df.union(late_df).distinct().collect()
    )
    assert _get_parquet_mtimes(folder / "day=2021-01-01") == original_mtimes
