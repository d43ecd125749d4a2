"""Date-partitioned Parquet tables that support overwriting individual partitions."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import collect_set

from riskloom.sources import files
from riskloom.sources.tables import create_local_df


def overwrite_dates(
    df: DataFrame, path: str, partition_col: str, dates: Iterable[date] = ()
) -> None:
    """Overwrite the date partitions present in ``df``, leaving other partitions untouched.

    Partitions listed in ``dates`` that have no rows in ``df`` are truncated. Rebalancing coalesces
    small partitions into a few tasks and splits skewed partitions across many.
    """
    observation = Observation()
    observed_df = df.hint("rebalance", partition_col).observe(
        observation, collect_set(partition_col).alias("dates")
    )
    writer = observed_df.write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.partitionBy(partition_col).parquet(path)
    for day in set(dates) - set(observation.get["dates"]):
        partition_dir = f"{path}/{partition_col}={day}"
        if files.exists(df.sparkSession, partition_dir):
            df.drop(partition_col).limit(0).write.mode("overwrite").parquet(
                partition_dir
            )


def distinct_dates(df: DataFrame, partition_col: str) -> list[date]:
    """Collect the sorted distinct dates in ``df``, one value per table partition."""
    dates = [day for (day,) in df.select(partition_col).distinct().collect()]
    if None in dates:
        raise ValueError(f"rows without {partition_col} cannot be stored by date")
    return sorted(dates)


class DatePartitionedTable:
    """A plain Parquet table with the schema of ``template_df``, updated by date partition.

    Partition overwrites are not atomic, so new data is first written to a hidden staging directory.
    If a run is interrupted while publishing, reopening the table completes the publish.
    """

    def __init__(self, template_df: DataFrame, path: str, partition_col: str):
        self.spark = template_df.sparkSession
        self.schema = template_df.schema
        self.path, self.column = path, partition_col
        # This marker file is non-empty while staged rows are waiting to be published.
        self._pending = f"{path}/_staging/_PENDING"
        if files.exists(self.spark, self._pending) and files.read_bytes(
            self.spark, self._pending
        ):
            self._publish()

    def dates(self) -> list[date]:
        """Return the dates of the existing partitions."""
        dir_names = files.glob_names(self.spark, f"{self.path}/{self.column}=*")
        return [date.fromisoformat(name.partition("=")[2]) for name in dir_names]

    def read(self, dates: Iterable[date] | None = None) -> DataFrame:
        """Read the partitions for ``dates`` (default: all) without listing or opening others."""
        existing_dates = self.dates()
        selected_dates = (
            existing_dates
            if dates is None
            else sorted(set(existing_dates) & set(dates))
        )
        if not selected_dates:
            return create_local_df(self.spark, [], self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(
            *(f"{self.path}/{self.column}={day}" for day in selected_dates)
        )

    def rewrite(self, rows: DataFrame) -> None:
        """Overwrite the partitions present in ``rows``, which may be derived from this table."""
        rows.write.mode("overwrite").parquet(f"{self.path}/_staging/rows")
        files.write_bytes(self.spark, self._pending, b"pending")
        self._publish()

    def _publish(self) -> None:
        staged_df = self.spark.read.schema(self.schema).parquet(
            f"{self.path}/_staging/rows"
        )
        overwrite_dates(staged_df, self.path, self.column)
        files.write_bytes(self.spark, self._pending, b"")


def add_distinct_rows(rows: DataFrame, path: str, partition_col: str) -> list[date]:
    """Add ``rows`` to the table, deduplicate the affected partitions and return their dates."""
    table = DatePartitionedTable(rows, path, partition_col)
    affected_dates = distinct_dates(rows, partition_col)
    if affected_dates:
        table.rewrite(rows.unionByName(table.read(affected_dates)).distinct())
    return affected_dates
