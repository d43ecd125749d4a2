"""Streaming jobs and sinks with exactly-once output across restarts."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from riskloom.sources.commits import KeyedTable

BatchHandler = Callable[[DataFrame, str], None]

# State grows with the number of entities, so store it in RocksDB instead of on the executor heap.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


@dataclass(frozen=True)
class StreamJob:
    """A configured streaming query. Reusing the same ``folder`` resumes from its checkpoint."""

    spark: SparkSession
    writer: DataStreamWriter
    folder: str
    output: Callable[[], DataFrame]

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start with a trigger ``interval`` (e.g. ``"1 minute"``), or ``availableNow`` if unset."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = self.writer.option("checkpointLocation", f"{self.folder}/checkpoint")
        with _temporary_conf_defaults(self.spark, _STATE_DEFAULTS):
            return writer.trigger(**trigger).start()

    def run(self) -> DataFrame:
        """Process all available input and return the current output."""
        self.start().awaitTermination()
        return self.output()


def append_to_parquet(
    df: DataFrame, folder: str, partition_by: Sequence[str] = ()
) -> StreamJob:
    """Append a stream to the Parquet table ``folder/rows``. Its log commits batches atomically."""
    spark, path = df.sparkSession, f"{folder}/rows"
    writer = (
        df.writeStream.format("parquet").option("path", path).partitionBy(*partition_by)
    )
    return StreamJob(
        spark, writer, folder, lambda: spark.read.schema(df.schema).parquet(path)
    )


def for_each_batch(
    df: DataFrame,
    folder: str,
    handler: BatchHandler,
    read_output: Callable[[], DataFrame],
) -> StreamJob:
    """Call ``handler`` with each micro-batch and a label that is stable across retries."""
    writer = df.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, batch_id: handler(batch_df, f"batch-{batch_id}")
    )
    return StreamJob(df.sparkSession, writer, folder, read_output)


def skip_batch(batch_df: DataFrame) -> None:
    """Send an already written batch to the noop sink. Spark saves state only if the batch runs."""
    batch_df.write.format("noop").mode("append").save()


def upsert_aggregate(
    aggregate_df: DataFrame, keys: Sequence[str], folder: str
) -> StreamJob:
    """Upsert the groups updated by each micro-batch into the keyed table ``folder/rows``."""
    table = KeyedTable(aggregate_df.sparkSession, f"{folder}/rows", keys)

    def upsert_batch(batch_df: DataFrame, label: str) -> None:
        if label in table.labels():
            skip_batch(batch_df)
        else:
            table.upsert(batch_df, label)

    return for_each_batch(aggregate_df, folder, upsert_batch, table.read)
