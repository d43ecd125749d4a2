"""Tests that streaming jobs resume without data loss or duplicates, even after mid-batch failures."""

from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from riskloom.features.history import build_installment_features
from riskloom.sources import files
from riskloom.sources.commits import CommitLog
from riskloom.sources.dated_tables import DatePartitionedTable
from riskloom.sources.scratch import checkpoint_root
from riskloom.sources.tables import read_table, table_path
from riskloom.streaming.aggregates import (
    LIVE_PAYMENT_SPEC,
    daily_statistics,
    live_payment_features,
    serve_latest,
)
from riskloom.streaming.bounded_wait import BoundedWaitRetrieval
from riskloom.streaming.ingest import append_new_versions
from riskloom.streaming.job import for_each_batch
from riskloom.streaming.replay import replay, replay_in_order
from riskloom.streaming.retrieval import (
    enrich_lookups,
    maintain_training_set,
    select_side,
)
from tests.readings import VIEW, day, lookups, make_readings
from tests.support import assert_rows, inject_failure


class FileStreamSource:
    """A directory that tests append Parquet files to and jobs read as a streaming source."""

    def __init__(self, folder, template_df):
        folder.mkdir()
        self.folder, self.like = str(folder), template_df

    def deliver(self, df):
        df.coalesce(1).write.mode("append").parquet(self.folder)

    def stream(self, **options):
        reader = self.like.sparkSession.readStream.options(**options)
        return reader.schema(self.like.schema).parquet(self.folder)


@pytest.fixture
def features(spark, tmp_path):
    return FileStreamSource(tmp_path / "features", make_readings(spark, []))


@pytest.fixture
def requests(spark, tmp_path):
    return FileStreamSource(tmp_path / "requests", lookups(spark, []))


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "job")


def _collect_micro_batches(stream, folder, agg_exprs):
    summaries = []
    job = for_each_batch(
        stream,
        folder,
        lambda batch_df, _: summaries.append(batch_df.selectExpr(*agg_exprs).first()),
        list,
    )
    job.run()
    return summaries


def test_replay_emits_all_rows_across_multiple_batches(spark, data_dir, folder):
    path = table_path(data_dir, "entity_lookups")
    batch_sizes = [
        size
        for (size,) in _collect_micro_batches(replay(spark, path), folder, ["count(1)"])
    ]
    assert len(batch_sizes) > 1
    assert sum(batch_sizes) == spark.read.parquet(path).count()


def test_ordered_replay_emits_batches_in_event_time_order(spark, hostile, folder):
    stream = replay_in_order(
        read_table(spark, hostile, "entity_lookups"), "event_timestamp"
    )
    time_ranges = _collect_micro_batches(
        stream, folder, ["min(event_timestamp)", "max(event_timestamp)"]
    )
    timestamps = [ts for time_range in time_ranges for ts in time_range]
    assert len(time_ranges) == 3
    assert timestamps == sorted(timestamps)


@pytest.mark.parametrize(
    "moment", [("mark", 0), ("move", 1)], ids=["staging", "publishing"]
)
def test_ingestion_deduplicates_across_restarts(spark, features, folder, moment):
    original = (1, 1, 1, 1.0)
    correction = (1, 1, 2, 3.0)
    undated = (1, None, 1, 4.0)
    job = append_new_versions(features.stream(), VIEW, folder)
    features.deliver(make_readings(spark, [original, original, (1, 900, 900, 2.0)]))
    job.run()
    features.deliver(make_readings(spark, [original, correction, undated]))
    with inject_failure(files, *moment), pytest.raises(StreamingQueryException):
        job.run()
    features.deliver(make_readings(spark, [correction]))
    stored_df = job.run()
    assert_rows(stored_df.select("value"), [(1.0,), (2.0,), (3.0,)])
    assert_rows(spark.read.parquet(f"{folder}/rows"), stored_df.collect())
    assert_rows(
        spark.read.parquet(f"{folder}/set_aside"),
        make_readings(spark, [undated]).collect(),
    )


def test_streaming_payment_features_match_batch_after_restart(
    spark, sample, tmp_path, folder
):
    payments_df = read_table(spark, sample, "installments_payments")
    source = FileStreamSource(tmp_path / "payments", payments_df)
    job = live_payment_features(source.stream(), folder)
    source.deliver(payments_df.filter("sk_id_prev % 2 = 0"))
    job.run()
    source.deliver(payments_df.filter("sk_id_prev % 2 = 1"))
    with inject_failure(files, "mark"), pytest.raises(StreamingQueryException):
        job.run()
    live_df = job.run()
    assert_rows(
        live_df,
        build_installment_features(payments_df, LIVE_PAYMENT_SPEC)
        .select(live_df.columns)
        .collect(),
    )


def test_late_row_does_not_overwrite_newer_record(spark, features, folder):
    for rows in ([(1, 5, 5, None), (2, 1, 1, 1.0)], [(1, 4, 9, 9.0), (2, 1, 2, 0.0)]):
        features.deliver(make_readings(spark, rows))
        served_df = serve_latest(features.stream(), VIEW, folder).run()
    assert_rows(
        served_df.select("key", "value", "expires_at"),
        [(1, None, day(12)), (2, 0.0, day(8))],
    )


@pytest.mark.parametrize(
    "moment", [(files, "mark"), (CommitLog, "live_commits")], ids=["before", "after"]
)
def test_failure_before_or_after_upsert_does_not_double_count(
    spark, features, folder, moment
):
    def run():
        return daily_statistics(
            features.stream(), VIEW, {"total": "sum(value)"}, folder
        ).run()

    features.deliver(make_readings(spark, [(1, 1, 1, 1.0), (1, 2, 2, 2.0)]))
    run()
    features.deliver(make_readings(spark, [(1, 1.5, 9, 10.0)]))
    with inject_failure(*moment), pytest.raises(StreamingQueryException):
        run()
    run()
    features.deliver(make_readings(spark, [(1, 1.25, 9, 100.0)]))
    assert_rows(
        run().select("readings", "last_event", "total"),
        [(3, day(1.5), 111.0), (1, day(2), 2.0)],
    )


def test_enrichment_emits_each_lookup_exactly_once(spark, requests, folder):
    def run():
        return enrich_lookups(
            requests.stream(), VIEW, make_readings(spark, [(1, 1, 1, 1.0)]), folder
        ).run()

    requests.deliver(lookups(spark, [(1, 2), (None, 2)]))
    run()
    requests.deliver(lookups(spark, [(1, 0)], first_id=2))
    with inject_failure(files, "mark"), pytest.raises(StreamingQueryException):
        run()
    assert_rows(run().select("id", "value"), [(0, 1.0), (1, None), (2, None)])


def test_late_features_update_only_affected_training_rows(
    spark, requests, features, folder
):
    def run():
        job = maintain_training_set(
            requests.stream(), "id", features.stream(), VIEW, folder
        )
        return job.run().select("id", "value")

    requests.deliver(lookups(spark, [(1, 3), (1, 6), (2, 6)]))
    assert_rows(run(), [(0, None), (1, None), (2, None)])
    features.deliver(make_readings(spark, [(1, 1, 1, 1.0), (1, 5, 5, 5.0)]))
    assert_rows(run(), [(0, 1.0), (1, 5.0), (2, None)])

    features.deliver(make_readings(spark, [(1, 1, 9, None)]))
    requests.deliver(lookups(spark, [(1, 12)], first_id=3))
    existing_files = set(Path(folder).glob("rows/event_date=*/*.parquet"))
    with inject_failure(DatePartitionedTable, "_publish", after_calls=1), pytest.raises(
        StreamingQueryException
    ):
        run()
    assert_rows(run(), [(0, None), (1, 5.0), (2, None), (3, 5.0)])
    new_files = set(Path(folder).glob("rows/event_date=*/*.parquet")) - existing_files
    assert_rows(spark.read.parquet(*map(str, new_files)).select("id"), [(0,), (3,)])


def test_training_set_update_cost_does_not_grow_with_history(
    spark, features, folder, monkeypatch
):
    input_file_counts = []
    original_read = DatePartitionedTable.read

    def spy_read(table, dates=None):
        df = original_read(table, dates)
        input_file_counts.append(len(df.inputFiles()))
        return df

    for day_offset in range(0, 120, 3):
        features.deliver(
            make_readings(spark, [(1, day_offset, day_offset, float(day_offset))])
        )
    feature_stream = features.stream(maxFilesPerTrigger=1)
    lookup_stream = feature_stream.selectExpr(
        "bigint(value) AS id", "key", "event_timestamp"
    )
    initial_scratch_entries = files.glob_names(spark, f"{checkpoint_root(spark)}/*")
    monkeypatch.setattr(DatePartitionedTable, "read", spy_read)
    training_df = maintain_training_set(
        lookup_stream, "id", feature_stream, VIEW, folder
    ).run()
    assert_rows(
        training_df.select("id", "value"), [(n, float(n)) for n in range(0, 120, 3)]
    )
    # The seven-day TTL spans three date partitions. Only the final result reads every partition.
    assert (max(input_file_counts[:-1]), input_file_counts[-1]) == (3, 40)
    assert (
        files.glob_names(spark, f"{checkpoint_root(spark)}/*")
        == initial_scratch_entries
    )
    assert (
        len(
            list(Path(folder).glob("*/_staging/*/"))
            + list(Path(folder).glob("work/*/"))
        )
        == 4
    )


def test_bounded_wait_emits_exactly_once_and_evicts_old_state(
    spark, requests, features, folder
):
    wait, no_lag = timedelta(days=1), timedelta(0)
    retrieval = BoundedWaitRetrieval(
        spark, VIEW, wait, folder, max_lag=no_lag, quorum=1
    )

    def run():
        job = retrieval.job(requests.stream(), features.stream())
        return job.run().select("id", "status", "value")

    features.deliver(
        make_readings(spark, [(1, 1, 1, 1.0), (1, 2, 2, 2.0), (2, 1, 1, 9.0)])
    )
    requests.deliver(lookups(spark, [(1, 3), (1, None)]))
    expected = [(1, "no_features", None)]
    assert_rows(run(), expected)

    on_time = (1, 2.5, 3.5, 3.0)
    late = (1, 3, 4.5, 4.0)
    features.deliver(
        make_readings(
            spark, [on_time, late, (1, 17, 17, 5.0), (1, 18, 18, 6.0), (3, 20, 20, 7.0)]
        )
    )
    requests.deliver(lookups(spark, [(1, 20)], first_id=2))
    with inject_failure(CommitLog, "replace"), pytest.raises(StreamingQueryException):
        run()
    expected.append((0, "served", 3.0))
    assert_rows(run(), expected)
    assert_rows(retrieval.late_features.read().select("value"), [(4.0,)])
    assert_rows(
        select_side(retrieval.carried.read(), "feature").select("value"),
        [(6.0,), (7.0,)],
    )

    requests.deliver(lookups(spark, [(1, 18.5)], first_id=3))
    expected.append((3, "too_late", None))
    assert_rows(run(), expected)
    for _ in range(2):
        drained_df = retrieval.drain().select("id", "status", "value")
    assert_rows(drained_df, [*expected, (2, "served", 6.0)])


def test_far_future_timestamps_do_not_end_wait_early(spark, requests, features, folder):
    retrieval = BoundedWaitRetrieval(spark, VIEW, timedelta(days=1), folder)
    job = retrieval.job(requests.stream(), features.stream())
    late_row = (7, 1, 500, 0.0)
    clock_skew_row = (8, 500, 500, 0.0)
    future_rows = [(key, 300_000, 300_000, 0.0) for key in range(4)]
    features.deliver(
        make_readings(spark, [(1, 1, 1, 1.0), late_row, clock_skew_row, *future_rows])
    )
    requests.deliver(lookups(spark, [(1, 3)]))
    assert job.run().isEmpty()
    features.deliver(
        make_readings(
            spark, [(1, 2.5, 3.5, 2.0), *((key, 5, 5, 5.0) for key in range(3))]
        )
    )
    assert_rows(job.run().select("status", "value"), [("served", 2.0)])
    assert retrieval.late_features.read().count() == 5


def test_state_stays_bounded_when_lookup_stream_is_idle(
    spark, requests, features, folder
):
    retrieval = BoundedWaitRetrieval(spark, VIEW, timedelta(days=1), folder)
    job = retrieval.job(requests.stream(), features.stream())
    state_sizes = []
    for start_day in (0, 10, 20):
        rows = [
            (key, n, n, float(n))
            for key in range(3)
            for n in range(start_day, start_day + 10)
        ]
        features.deliver(make_readings(spark, rows))
        job.run()
        state_sizes.append(retrieval.carried.read().count())
    assert state_sizes == [9, 9, 9]
    requests.deliver(lookups(spark, [(1, 26.5), (1, 27.5)]))
    assert_rows(
        job.run().select("status", "value"), [("too_late", None), ("served", 27.0)]
    )


def test_state_stays_bounded_when_feature_stream_is_idle(
    spark, requests, features, folder
):
    one_day = timedelta(days=1)
    retrieval = BoundedWaitRetrieval(spark, VIEW, one_day, folder, max_stall=one_day)
    job = retrieval.job(requests.stream(), features.stream())
    state_sizes = []
    features.deliver(make_readings(spark, [(1, 0, 0, 5.0)]))
    for start_day in (0, 10, 20):
        lookup_rows = [
            (key, n) for n in range(start_day, start_day + 10) for key in range(3)
        ]
        requests.deliver(
            lookups(spark, [*lookup_rows, (0, 300_000)], first_id=10 * start_day)
        )
        result_df = job.run()
        state_sizes.append(select_side(retrieval.carried.read(), "lookup").count())
    assert state_sizes == [9, 9, 9]
    counts_df = result_df.groupBy("status", "value").count()
    assert_rows(counts_df, [("timed_out", 5.0, 8), ("timed_out", None, 76)])

    features.deliver(
        make_readings(spark, [(key, n, n, 7.0) for key in range(3) for n in (26, 31)])
    )
    assert_rows(job.run().filter("status = 'served'").select("value"), [(7.0,)] * 9)
    assert job.output().select("id").distinct().count() == job.output().count() == 93
