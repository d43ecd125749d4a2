"""Tests for feature views, point-in-time retrieval and feature store table maintenance."""

from dataclasses import replace
from datetime import UTC, timedelta
from math import inf, nan

import pandas as pd
import pytest

from riskloom.operators import asof
from riskloom.sources.tables import create_local_df
from riskloom.store.history import daily_features, validity_intervals
from riskloom.store.maintenance import ServingTable, VersionTable
from riskloom.store.reconciliation import reconcile
from riskloom.store.retrieval import (
    FeatureStore,
    coverage_report,
    count_entity_outcomes,
    retrieve_as_known,
    retrieve_entities,
)
from riskloom.store.views import FeatureView, Source
from tests.readings import VIEW, day, lookups, make_readings
from tests.support import assert_rows, settings

HISTORY = [
    (1, 1, 1, 10.0),
    (1, 5, 5, 22.0),
    (1, 5, 6, 21.0),
    (1, 18, 18, 30.0),
    (1, 20, 20, None),
]


@pytest.fixture
def store(spark):
    source_df = make_readings(spark, [*HISTORY, (None, 1, 1, 1.0), (1, None, 1, 1.0)])
    return FeatureStore(spark, [(VIEW, source_df)], {"everything": ["readings"]})


@pytest.mark.parametrize(("pushed", "broadcast"), [(100, 100), (0, 100), (0, 0)])
def test_retrieval_is_point_in_time_correct(
    spark, store, monkeypatch, pushed, broadcast
):
    monkeypatch.setattr(asof, "MAX_PUSHED_KEYS", pushed)
    monkeypatch.setattr(asof, "MAX_BROADCAST_KEYS", broadcast)
    cases = {
        "nothing yet": (1, 0, None),
        "the event time itself counts": (1, 1, 10.0),
        "the later load wins": (1, 7, 21.0),
        "an equal lookup gets its own row": (1, 7, 21.0),
        "the end of the lifetime counts": (1, 12, 21.0),
        "expired": (1, 12.001, None),
        "a null is not filled from an older row": (1, 21, None),
        "unknown key": (2, 7, None),
        "null key": (None, 1, None),
        "null time": (1, None, None),
    }
    lookup_df = lookups(spark, [(key, time) for key, time, _ in cases.values()])
    actual = [
        row.value for row in sorted(store.retrieve(lookup_df, "everything").collect())
    ]
    assert dict(zip(cases, actual, strict=True)) == {
        name: c[2] for name, c in cases.items()
    }


def test_lookups_at_min_and_max_dates_return_null(store):
    timestamps = "TIMESTAMP_NTZ '0001-01-01', TIMESTAMP_NTZ '9999-12-31', TIMESTAMP_NTZ '2021-03-22'"
    lookup_sql = f"SELECT 1L AS key, explode(array({timestamps})) AS event_timestamp"
    assert_rows(
        store.retrieve(lookup_sql, "everything").select("value"),
        [(None,), (None,), (10.0,)],
    )


@pytest.mark.parametrize(
    "session_zone", ["UTC", "Europe/Berlin", "America/Los_Angeles"]
)
@pytest.mark.parametrize(
    ("lookup_zone", "source_zone"), [("UTC", None), (None, "Asia/Tokyo"), (None, None)]
)
def test_time_zones_do_not_leak_future_data(
    spark, session_zone, lookup_zone, source_zone
):
    def make_timestamps(times, zone):
        # Berlin's clocks skip from 02:00 to 03:00 on this day (DST transition).
        return pd.to_datetime([f"2021-03-28 {time}Z" for time in times]).tz_convert(
            zone
        )

    timestamps = make_timestamps(["01:00", "02:00", "03:00", "04:00"], source_zone)
    data = {
        "key": 1,
        "event_timestamp": timestamps,
        "created": timestamps,
        "value": [1.0, 2.0, 3.0, 4.0],
    }
    lookup_pdf = pd.DataFrame(
        {"key": 1, "event_timestamp": make_timestamps(["02:30"], lookup_zone)}
    )
    lookup_time = day(8) + timedelta(hours=2.5)
    with settings(spark, {"spark.sql.session.timeZone": session_zone}):
        source_df = create_local_df(spark, pd.DataFrame(data))
        store = FeatureStore(spark, [(VIEW, source_df)])
        lookup_time_utc = lookup_time.replace(tzinfo=UTC)
        assert_rows(store.retrieve(lookup_pdf, ["readings"]), [(1, lookup_time, 2.0)])
        assert_rows(
            store.retrieve(lookup_pdf, ["readings"], at=lookup_time_utc),
            [(1, lookup_time, 2.0)],
        )
        assert retrieve_entities(VIEW, source_df, lookup_time_utc).first().value == 2.0
        assert (
            retrieve_as_known(create_local_df(spark, lookup_pdf), VIEW, source_df)
            .first()
            .value
            == 2.0
        )


def test_source_validation_error_lists_missing_columns(spark):
    view = replace(
        VIEW, fields={"size": "Int32"}, source=Source(None, "at", "loaded", ("who",))
    )
    with pytest.raises(ValueError, match="lacks the columns: who, at, loaded, size"):
        FeatureStore(spark, [(view, make_readings(spark, []))])


def test_coverage_report_classifies_lookup_misses(spark):
    lookup_rows = [(1, 0), (1, 6), (1, 6.5), (1, 13), (2, 6), (None, 6), (1, None)]
    report_df = coverage_report(
        lookups(spark, lookup_rows), VIEW, make_readings(spark, HISTORY)
    )
    expected = [("too_early", -1, 1, 1), ("served", 1, 2, 1), ("expired", 8, 1, 1)]
    assert_rows(
        report_df, [*expected, ("unknown_key", -1, 1, 1), ("invalid", -1, 2, 1)]
    )


def test_reconcile_assigns_first_matching_outcome(spark):
    pairs = [(inf, inf), (nan, None), (1.0, nan), (None, 1.0), (1.0, 3.5), (2.0, 1.0)]
    source_df = create_local_df(
        spark, enumerate([*(a for a, _ in pairs), 1.0]), "key long, value double"
    )
    stored_df = make_readings(
        spark, [*((n, 9, 9, b) for n, (_, b) in enumerate(pairs)), (6, 1, 1, 1.0)]
    )
    expected = [("equal", 2, 0, None), ("lost", 1, 2, None), ("added", 1, 3, None)]
    expected += [("changed", 2, 4, 2.5), ("not_served", 1, 6, None)]
    assert_rows(reconcile(source_df, stored_df, VIEW, day(10)).drop("field"), expected)


def test_unrequested_fields_still_break_ties(spark):
    view = replace(VIEW, fields={"value": "Float64", "extra": "Float64"})
    tied_df = make_readings(spark, [(1, 1, 1, value) for value in (None, inf, nan)])
    source_df = tied_df.selectExpr("*", "IF(isnan(value), 1D, 2D) AS extra")
    store = FeatureStore(spark, [(view, source_df)])
    assert (
        store.retrieve(lookups(spark, [(1, 2)]), ["readings:extra"]).first().extra
        == 1.0
    )


def test_sql_lookups_with_shared_timestamp_and_full_feature_names(store):
    result_df = store.retrieve(
        "SELECT DISTINCT key FROM readings", "everything", at=day(7), full_names=True
    )
    assert result_df.columns == ["key", "event_timestamp", "readings__value"]
    assert_rows(result_df, [(1, day(7), 21.0), (None, day(7), None)])


@pytest.mark.parametrize(
    ("sql", "features", "message"),
    [
        (
            "SELECT 1",
            ["readings:size", "other:value"],
            "features: readings:size, other:value",
        ),
        ("SELECT 1", "nothing", "unknown feature service"),
        ("SELECT 1 AS key", "everything", "lacks the columns: event_timestamp"),
        ("SELECT * FROM readings", "everything", "would occur twice"),
    ],
)
def test_bad_requests_are_rejected(store, sql, features, message):
    with pytest.raises(ValueError, match=message):
        store.retrieve(sql, features)


def test_entity_cutoff_is_independent_of_lookup_time(spark):
    source_df = make_readings(spark, [*HISTORY, (2, 2, 2, 5.0), (3, 17, 17, 6.0)])
    before_cutoff_df = retrieve_entities(
        VIEW, source_df, day(19), stored_before=day(17)
    )
    assert_rows(before_cutoff_df, [(1, day(18), 30.0), (2, None, None)])
    assert count_entity_outcomes(VIEW, source_df, day(10)) == {
        "served": 1,
        "expired": 1,
        "too_early": 1,
    }
    assert_rows(
        retrieve_entities(VIEW, source_df, day(7), stored_after=day(17)),
        [(1, day(5), 21.0)],
    )


def test_correction_is_not_visible_before_its_load_time(spark):
    as_known_df = retrieve_as_known(
        lookups(spark, [(1, 5.5), (1, 6)]), VIEW, make_readings(spark, HISTORY)
    )
    assert_rows(
        as_known_df.select("id", "value", "changed_later"),
        [(0, 22.0, True), (1, 21.0, False)],
    )


def test_validity_intervals_and_backfill_match_retrieval(spark, store):
    source_df = make_readings(spark, HISTORY)
    lookup_df = lookups(spark, [(1, time) for time in range(30)])
    retrieved_df = store.retrieve(lookup_df, "everything", feature_time="found").where(
        "found IS NOT NULL"
    )
    expected = retrieved_df.selectExpr(
        "date(event_timestamp)", "found", "value"
    ).collect()

    joined_df = lookup_df.join(validity_intervals(VIEW, source_df), "key")
    matched_df = joined_df.where("event_timestamp BETWEEN valid_from AND valid_through")
    assert_rows(
        matched_df.selectExpr("date(event_timestamp)", "valid_from", "value"), expected
    )
    assert_rows(
        daily_features(VIEW, source_df, day(0).date(), day(29).date()).drop("key"),
        expected,
    )


def test_inferred_view_round_trips_through_json(spark, tmp_path):
    inferred_view = FeatureView.from_table(
        "readings", make_readings(spark, []), ["key"], timedelta(days=7)
    )
    inferred_view.save(spark, str(tmp_path / "view.json"))
    assert FeatureView.load(spark, str(tmp_path / "view.json")) == inferred_view == VIEW


def test_conform_casts_types_and_reports_all_missing_fields(spark):
    source_df = make_readings(spark, [(1, 1, 1, value) for value in (1e300, nan, 0.5)])
    float32_df = replace(VIEW, fields={"value": "Float32"}).conform(source_df)
    assert_rows(float32_df.select("value"), [(inf,), (None,), (0.5,)])
    with pytest.raises(ValueError, match="lacks the columns: a, b"):
        replace(VIEW, fields={"a": "Int32", "b": "Int32"}).conform(source_df)
    with pytest.raises(ValueError, match="unsupported types"):
        replace(VIEW, fields={"value": "Decimal"})


@pytest.mark.parametrize("order", ["ab", "baab"])
def test_merge_is_order_independent_and_idempotent(spark, tmp_path, order):
    batches = {
        "a": [(1, 1, 2, 11.0), (3, 1, 2, 30.0), (4, None, 2, 0.0)],
        "b": [(1, 1, 3, None), (3, 1, 3, 31.0)],
    }
    table = VersionTable(spark, str(tmp_path), VIEW)
    table.merge(make_readings(spark, [(1, 1, 1, 10.0), (2, 1, 1, 20.0)]), "first")
    for batch_id, name in enumerate(order):
        table.merge(make_readings(spark, batches[name]), f"{name}{batch_id}")
    stored_df = table.read().select("key", "value", "change")
    assert_rows(
        stored_df, [(1, None, "updated"), (2, 20.0, "kept"), (3, 31.0, "inserted")]
    )
    assert_rows(table.set_aside.read().select("key").distinct(), [(4,)])


def test_serving_table_advances_from_previous_run_end(spark, tmp_path):
    source_df = make_readings(spark, [*HISTORY, (2, 2, 2, 5.0)])
    for end_day in (5, 5, 19, 5):
        ServingTable(spark, str(tmp_path), VIEW).advance(source_df, day(end_day))
    table = ServingTable(spark, str(tmp_path), VIEW)
    assert table.run_ends() == [day(5), day(19)]
    assert_rows(table.read().select("key", "value", "run"), [(1, 30.0, 2), (2, 5.0, 1)])
