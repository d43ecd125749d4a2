"""Tests for column operations, row filters, key validation and unions."""

from math import inf, nan

import numpy as np
import pandas as pd
import pytest
from pyspark.errors import AnalysisException

from riskloom.operators import clean, columns
from riskloom.operators.stack import append_by_name, union_all
from riskloom.sources.tables import create_local_df
from tests.support import assert_rows


def test_exclude_value_keeps_nulls(spark):
    df = create_local_df(spark, [("XNA",), (None,), ("F",), ("xna",)], "gender string")
    assert_rows(clean.exclude_value(df, "gender", "XNA"), [(None,), ("F",), ("xna",)])


def test_sentinels_and_nans_become_null_and_types_are_preserved(spark):
    df = create_local_df(
        spark, [(365243, nan, nan), (0, inf, 365243.0)], "a int, b float, c double"
    )
    cleaned = clean.sentinel_to_null(clean.nan_to_null(df), ["a", "c"], 365243)
    assert cleaned.dtypes == df.dtypes
    assert_rows(cleaned, [(None, None, None), (0, inf, None)])


def test_drop_incomplete_keeps_empty_strings_and_infinity(spark):
    df = create_local_df(
        spark, [("", inf), ("a", nan), (None, 1.0)], "text string, x double"
    )
    assert_rows(clean.drop_incomplete(df), [("", inf)])
    assert clean.drop_incomplete(df, ["x"]).count() == 2


def test_filter_keys_accepts_dataframe_or_literals(spark):
    df = create_local_df(spark, [(1,), (1,), (2,), (None,)], "id long")
    keys_df = create_local_df(spark, [(1,), (1,), (3,), (None,)], "id long")
    assert_rows(clean.filter_keys(df, "id", keys_df), [(1,), (1,)])
    assert_rows(clean.filter_keys(df, "id", [2, 3]), [(2,)])
    assert_rows(clean.filter_keys(df, "id", []), [])


@pytest.mark.parametrize("ids", [[1, 2, 2], [1, None]])
def test_require_unique_rejects_duplicates_and_nulls(spark, ids):
    with pytest.raises(ValueError, match="people has null or repeated values of id"):
        clean.require_unique(
            create_local_df(spark, zip(ids), "id long"), "id", "people"
        )


def test_column_names_are_normalized_and_deduplicated(spark):
    df = spark.range(1).selectExpr("1 AS `A b`", "'inf' AS `a-b`", "3 AS `É.x`")
    actual = columns.cast_columns(columns.normalize_columns(df), {"a_b_2": "double"})
    assert actual.first().asDict() == {"a_b": 1, "a_b_2": inf, "e.x": 3}


def test_pack_struct_round_trips_wide_tables_and_skips_narrow_tables(spark):
    wide_df = spark.range(2).selectExpr(
        "id", *(f"id + {n} AS `c.{n}`" for n in range(40))
    )
    packed = columns.pack_struct(wide_df, ["id"], "rest")
    assert packed.columns == ["id", "rest"]
    assert columns.unpack_structs(packed, ["rest"]).collect() == wide_df.collect()
    assert columns.pack_struct(
        wide_df.select("id", "`c.0`"), ["id"], "rest"
    ).columns == ["id", "c.0"]


def test_unions_resolve_columns_by_name(spark):
    left_df = create_local_df(spark, [(1, 2)], "a int, b int")
    right_df = create_local_df(spark, [(3,)], "b int")
    assert_rows(
        append_by_name({"x": left_df, "y": right_df}, "from"),
        [("x", 1, 2), ("y", None, 3)],
    )
    assert_rows(union_all([left_df, left_df.select("b", "a")]), [(1, 2), (1, 2)])
    with pytest.raises(AnalysisException):
        union_all([left_df, right_df])
