"""Captures are matched against the list entries active at fetch time. All URLs are fictional."""

import random
import re
from datetime import UTC, date, datetime, timedelta

from pyspark.sql.functions import lit

from riskloom.llm.url_lists import ACTIONS, apply_url_lists, build_validity_intervals
from riskloom.sources.tables import create_local_df
from tests.support import assert_rows, physical_plan

ENTRIES_SCHEMA = (
    "list_name string, rule string, action string, listed_on date, expires_on date"
)
CAPTURES_SCHEMA = "id long, url string, fetched_at timestamp_ntz"


def _day(offset):
    return None if offset is None else date(2024, 1, 1) + timedelta(offset)


def _entries(spark, rows):
    return create_local_df(
        spark, [(*row[:3], _day(row[3]), _day(row[4])) for row in rows], ENTRIES_SCHEMA
    )


def _make_captures(spark, rows):
    fetch_times = (
        None if day is None else datetime(2024, 1, 1) + timedelta(day)
        for _, day in rows
    )
    return create_local_df(
        spark,
        zip(range(len(rows)), (url for url, _ in rows), fetch_times),
        CAPTURES_SCHEMA,
    )


def test_builds_validity_intervals_from_entries(spark):
    entries = [
        *[("l", "A.test.", "block", 1, None)] * 2,
        ("l", "a.test", "remove", 5, None),
        ("l", "https://a.test/", "block", 8, 10),
        ("l", "a.test", "block", 8, 9),
        ("l", "a.test", "allow", 8, None),
        (None, "b.test/x/", "allow", 3, None),
        ("l", "expired.test", "block", 3, 3),
        *[("l", None, "block", 1, None), ("l", "/x", "block", 1, None)],
        *[("l", "c.test", "block", None, None), ("l", "c.test", None, 1, None)],
    ]
    expected = [("l", "a.test", "block", 1, 5), ("l", "a.test", "block", 8, 10)]
    expected.append(("", "b.test/x", "allow", 3, None))
    assert_rows(
        build_validity_intervals(_entries(spark, entries)),
        _entries(spark, expected).collect(),
    )


def test_url_matching_time_boundaries_and_edge_cases(spark):
    entries = [("l", "bad.test", "block", 2, 6), ("l", "bad.test/ok", "allow", 4, None)]
    cases = [
        ("http://bad.test/", 1.999, False),
        *[("http://bad.test/", 2, True)] * 2,
        ("http://bad.test/", 5.999, True),
        ("http://bad.test/", 6, False),
        ("HTTPS://user@WWW.Bad.Test.:8080?q=/ok#/ok", 4, True),
        ("bad.test/ok/page", 3, True),
        ("bad.test//ok/page", 4, False),
        ("bad.test/okay", 4, True),
        ("http://notbad.test/bad.test", 4, False),
        ("http://bad.test@good.test/", 4, False),
        (f"http://{'a.' * 20_000}bad.test{'/b' * 20_000}", 4, True),
        *[("http://bad.test/", None, False), (None, 4, False), ("", 4, False)],
    ]
    conflicting_columns = dict.fromkeys(
        ["site", "day", "entry", "capture", "rule", "Blocked"], lit("own")
    )
    captures = _make_captures(spark, [case[:2] for case in cases]).withColumns(
        conflicting_columns
    )
    actual = apply_url_lists(captures, _entries(spark, entries))
    expected = [(n, "own", blocked) for n, (_, _, blocked) in enumerate(cases)]
    assert_rows(actual.select("id", "site", "blocked"), expected)
    assert not re.search("Python|Arrow|NestedLoop|Cartesian", physical_plan(actual))


def test_timezone_aware_fetch_time_uses_utc_date(spark):
    fetch_times = [
        datetime(2024, 1, 1, 23, 30, tzinfo=UTC),
        datetime(2024, 1, 2, tzinfo=UTC),
    ]
    captures = create_local_df(
        spark,
        [(n, "a.test", t) for n, t in enumerate(fetch_times)],
        CAPTURES_SCHEMA[:-4],
    )
    entries = _entries(spark, [("l", "a.test", "block", 1, None)]).drop("expires_on")
    assert_rows(
        apply_url_lists(captures, entries).select("id", "blocked"),
        [(0, False), (1, True)],
    )


def test_empty_tables(spark):
    captures = _make_captures(spark, [("a.test", 1)])
    entries = _entries(spark, [("l", "a.test", "block", 0, None)])
    assert apply_url_lists(captures.limit(0), entries).isEmpty()
    unmatched = apply_url_lists(captures, entries.limit(0))
    assert_rows(unmatched.select("blocked", "rule"), [(False, None)])


def test_matched_rules_agree_with_per_capture_replay(spark):
    rng = random.Random(0)

    def random_url_parts():
        host = [
            *rng.choices("ab", k=rng.randint(0, 2)),
            rng.choice(["hot", "hot", "x"]),
            "test",
        ]
        return tuple(host), tuple(rng.choices("pq", k=rng.randint(0, 2)))

    def format_url(host, path):
        return "/".join([".".join(host), *path])

    entries = [
        (
            rng.choice("lm"),
            random_url_parts(),
            rng.choice(ACTIONS),
            day,
            rng.choice([None, day + 3]),
        )
        for day in rng.choices(range(30), k=150)
    ]
    captures = [(random_url_parts(), rng.uniform(-2, 35)) for _ in range(1_500)]

    def resolve_rule(host, path, fetch_time):
        latest_entries = {}
        for entry in sorted(
            entries, key=lambda e: (e[3], ACTIONS.index(e[2]), e[4] is None)
        ):
            if entry[3] <= fetch_time:
                latest_entries[entry[:2]] = entry
        active_matches = [
            (len(labels), len(segments), action, name, format_url(labels, segments))
            for name, (labels, segments), action, _, expiry in latest_entries.values()
            if (host[-len(labels) :], path[: len(segments)]) == (labels, segments)
            if action != "remove" and (expiry is None or fetch_time < expiry)
        ]
        return max(active_matches, default=[None] * 5)[2:]

    actual = apply_url_lists(
        _make_captures(
            spark,
            [
                (f"https://{format_url(*url_parts)}", fetch_time)
                for url_parts, fetch_time in captures
            ],
        ),
        _entries(
            spark,
            [
                (name, format_url(*url_parts), *rest)
                for name, url_parts, *rest in entries
            ],
        ),
    )
    expected = [
        (n, *resolve_rule(*url_parts, fetch_time))
        for n, (url_parts, fetch_time) in enumerate(captures)
    ]
    assert_rows(actual.select("id", "action", "list_name", "rule"), expected)
