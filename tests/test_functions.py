"""Tests for name normalization, SQL escaping, column arithmetic and event timestamps."""

from datetime import date, datetime, timedelta
from math import inf, nan

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from riskloom.functions.arithmetic import (
    difference,
    positive_part,
    ratio,
    smoothed_ratio,
)
from riskloom.functions.clock import EventClock
from riskloom.functions.names import (
    find_name_collisions,
    normalize_name,
    deduplicate_names,
)
from riskloom.functions.sqltext import literal, quote
from riskloom.sources.tables import create_local_df
from tests.support import assert_rows


@pytest.mark.parametrize(
    ("raw", "stored"),
    [
        ("Overdraft (agreed)_MEAN", "overdraft_agreed__mean"),
        ("Pied-à-terre", "pied_a_terre"),
        ("a ,;:{}()/=-+\t\nb", "a_b"),
        ("Type 1.5", "type_1.5"),
        ("日本", ""),
    ],
)
def test_normalize_name(raw, stored):
    assert normalize_name(raw) == stored


def test_deduplication_suffixes_avoid_existing_and_reserved_names():
    assert deduplicate_names(["a", "A", "a_2", "b"], reserved=["b"]) == [
        "a",
        "A_3",
        "a_2",
        "b_2",
    ]


@given(st.lists(st.text("aA_2", max_size=4)))
def test_deduplicated_names_are_unique_ignoring_case(names):
    assert len({name.lower() for name in deduplicate_names(names)}) == len(names)


def test_name_collisions_report_raw_names():
    assert find_name_collisions(["A b", "a-b", "c"]) == {"a_b": ["A b", "a-b"]}


def test_literals_and_identifiers_round_trip_through_sql_parser(spark):
    values = [
        *(
            "",
            "it's",
            "back\\slash",
            "${system:user.name}",
            "line\nbreak",
            "é😀",
            "'; DROP --",
        ),
        *(None, True, -(2**63) + 1, 0.1, 1e-300, -inf),
        *(
            date(2021, 3, 28),
            datetime(2021, 3, 28, 2, 30, 0, 1),
            timedelta(days=-3650, seconds=1),
        ),
    ]
    names = [f"a.`{index} b" for index in range(len(values))]
    df = spark.range(1).selectExpr(
        *(f"{literal(v)} AS {quote(n)}" for v, n in zip(values, names))
    )
    assert df.first().asDict() == dict(zip(names, values))


def test_arithmetic_edge_cases(spark):
    cases = [
        # a, b, a/b, a/b (null if b is zero), a/(1+b), a-b, positive part of a-b
        (6.0, 2.0, 3.0, 3.0, 2.0, 4.0, 4.0),
        (1.0, 0.0, inf, None, 1.0, 1.0, 1.0),
        (-1.0, -0.0, -inf, None, -1.0, -1.0, 0.0),
        (0.0, 0.0, None, None, 0.0, 0.0, 0.0),
        (2.0, -1.0, -2.0, -2.0, inf, 3.0, 3.0),
        (inf, inf, None, None, None, None, 0.0),
        (nan, 1.0, None, None, None, None, 0.0),
        (1.0, None, None, None, None, None, 0.0),
    ]
    df = create_local_df(spark, [case[:2] for case in cases], "a double, b double")
    actual = df.select(
        *(
            "a",
            "b",
            ratio("a", "b"),
            ratio("a", "b", zero_is_null=True),
            smoothed_ratio("a", "b"),
        ),
        *(difference("a", "b"), positive_part("a", "b")),
    )
    assert_rows(actual, cases)


def test_event_clock_offsets_by_calendar_months_and_ignores_session_timezone(spark):
    clock = EventClock(timedelta(hours=-1), offset_months=-2)
    event_times = spark.range(1, 4).select(
        clock.event_time(datetime(2021, 5, 28, 4, 30), col("id"))
    )
    assert_rows(event_times, [(datetime(2021, 3, 28, hour, 30),) for hour in (3, 2, 1)])
