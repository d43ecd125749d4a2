"""Load feature files into the offline store and infer their feature view."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count_if,
    lit,
    raise_error,
    when,
)

from riskloom.functions.clock import EventClock, interval_literal, timestamp_literal
from riskloom.functions.names import find_name_collisions, normalize_name
from riskloom.jobs.reporting import TableShape
from riskloom.operators.columns import pack_struct, unpack_structs
from riskloom.operators.sequence import add_sequence
from riskloom.runtime import run_concurrently
from riskloom.sources.feature_files import (
    FileLayout,
    check_headers,
    infer_field_types,
    screen_lines,
    sound_lines,
)
from riskloom.sources.tables import create_local_df, save_table, write_parquet
from riskloom.store.definitions import APPLICANT_TTL, RATIO_FEATURES
from riskloom.store.views import CREATED_TIME, EVENT_TIME, FeatureView

log = logging.getLogger(__name__)

# Feature files have no timestamps. Training rows get past event times and test rows get future
# ones, so that an event-time cutoff separates them.
EVENT_CLOCKS = {
    "train": EventClock(step=timedelta(seconds=-10), offset_months=-2),
    "test": EventClock(step=timedelta(seconds=10), offset_months=24),
}

_SPARK_TO_FIELD_TYPE = {
    "int": "Int32",
    "bigint": "Int64",
    "double": "Float32",
    "string": "String",
}


@dataclass(frozen=True)
class StoreLoadResult:
    """A saved store table, with its shape per source type and overall (``all``)."""

    table: DataFrame
    shapes: Mapping[str, TableShape]


def load_rows(
    df: DataFrame,
    order_by: str,
    table: str,
    load_time: datetime,
    clocks: Mapping[str, EventClock] = EVENT_CLOCKS,
    *,
    lifetime: timedelta | None = APPLICANT_TTL,
    same_rows_as: DataFrame | None = None,
) -> StoreLoadResult:
    """Overwrite the managed ``table`` with ``df``, adding load and event timestamps.

    Rows are numbered by ``order_by`` within each ``source_type``, and that type's clock derives
    their event times. A type without a clock fails the load. ``source_type`` and ``line_id`` are
    not stored. ``same_rows_as`` is passed to ``add_sequence``.

    If any row would already be older than the TTL (``lifetime``), the load fails before modifying
    the table. Pass ``lifetime=None`` to skip this check.
    """
    if lifetime is not None:
        _validate_within_ttl(
            df if same_rows_as is None else same_rows_as, load_time, clocks, lifetime
        )
    packed_df = pack_struct(df, ["source_type", order_by], "_features")
    numbered_df = add_sequence(
        packed_df,
        "_number",
        [order_by],
        partition_by=["source_type"],
        same_rows_as=same_rows_as,
    )
    source = col("source_type")
    row_number = col("_number")
    event_times = [
        when(source == name, c.event_time(load_time, row_number))
        for name, c in clocks.items()
    ]
    no_clock_error = raise_error(
        concat_ws(" ", lit("no event clock for source type"), source)
    )
    timestamps = {
        CREATED_TIME: timestamp_literal(load_time),
        EVENT_TIME: coalesce(*event_times, no_clock_error),
    }
    observation = Observation()
    timestamped_df = numbered_df.withColumns(timestamps).observe(
        observation, *(count_if(source == name).alias(name) for name in clocks)
    )
    output_df = unpack_structs(timestamped_df, ["_features"]).drop(
        "_number", "source_type", "line_id"
    )
    saved_df = save_table(output_df, table)
    row_counts = observation.get | {"all": sum(observation.get.values())}
    shapes = {
        name: TableShape(count, len(saved_df.columns))
        for name, count in row_counts.items()
    }
    log.info("loaded %s: %s", table, shapes)
    return StoreLoadResult(saved_df, shapes)


def _validate_within_ttl(
    df: DataFrame,
    load_time: datetime,
    clocks: Mapping[str, EventClock],
    lifetime: timedelta,
) -> None:
    counts = {name: count_if(col("source_type") == name) for name in clocks}
    ttl_violations = (
        when(
            clocks[name].greatest_age(load_time, count) > interval_literal(lifetime),
            count,
        )
        for name, count in counts.items()
    )
    for name, count in zip(clocks, df.agg(*ttl_violations).first()):
        if count:
            raise ValueError(
                f"the event times of {count} {name} rows would outrun the lifetime of {lifetime};"
                " choose a smaller step or a longer lifetime"
            )


def validate_feature_files(
    lines: DataFrame, folder: str, layout: FileLayout | None
) -> DataFrame:
    """Write validation reports to ``folder`` and return the valid lines as typed rows.

    ``folder/lines`` holds the accepted and rejected lines, and ``folder/headers`` reports which
    files have a header that differs from ``layout``. If no layout is given, it is inferred from
    the first header. Unless the layout is ``positional``, a header mismatch fails the job, since
    values could be loaded into the wrong columns.
    """
    layout = layout or FileLayout.of_lines(lines)

    def validate_headers() -> None:
        headers_df = write_parquet(check_headers(lines, layout), f"{folder}/headers")
        mismatched_files = [
            row.file_name for row in headers_df.filter("header != 'same'").take(5)
        ]
        message = f"unexpected headers, as in {mismatched_files}; {folder}/headers lists all files"
        if mismatched_files and not layout.positional:
            raise ValueError(message)
        if mismatched_files:
            log.warning(message)

    steps = (validate_headers, lambda: screen_lines(lines, layout, f"{folder}/lines"))
    return run_concurrently(lines.sparkSession, steps)[-1].accepted


def load_feature_files(
    lines: DataFrame,
    table: str,
    load_time: datetime,
    folder: str,
    *,
    layout: FileLayout | None = None,
    clocks: Mapping[str, EventClock] = EVENT_CLOCKS,
    lifetime: timedelta | None = APPLICANT_TTL,
) -> StoreLoadResult:
    """Load the train and test files into ``table``, quarantining rejected lines in ``folder``."""
    valid_df = validate_feature_files(lines, folder, layout)
    return load_rows(valid_df, "line_id", table, load_time, clocks, lifetime=lifetime)


def rebuild_view(
    lines: DataFrame, name: str, path: str, layout: FileLayout | None = None
) -> DataFrame:
    """Infer a feature view from the files' header and values, and save it to ``path``.

    Returns one row per field: its ``position`` in the files, raw and normalised names, and
    ``dtype``.
    """
    layout = layout or FileLayout.of_lines(lines)
    raw_names = layout.raw_names[layout.index_fields + 1 :]
    for field_name, colliding_names in find_name_collisions(raw_names).items():
        log.warning(
            "%s all become %s; the view numbers them", colliding_names, field_name
        )

    inferred = infer_field_types(sound_lines(lines, layout), layout).collect()
    types = {row.position: _SPARK_TO_FIELD_TYPE[row.inferred_type] for row in inferred}
    fields = []
    for position, raw_name in enumerate(raw_names, layout.index_fields + 2):
        field_name = normalize_name(raw_name)
        dtype = (
            "Float32" if field_name in RATIO_FEATURES else types.get(position, "String")
        )
        fields.append((position, raw_name, field_name, dtype))

    entity_key, *columns = layout.columns
    feature_types = {column: dtype for column, (*_, dtype) in zip(columns, fields)}
    FeatureView(name, (entity_key,), feature_types, APPLICANT_TTL).save(
        lines.sparkSession, path
    )
    schema = "position int, raw_name string, field_name string, dtype string"
    return create_local_df(lines.sparkSession, fields, schema)


def copy_to_table(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Overwrite the managed ``table`` with the Parquet data at ``path``; read it back by name."""
    save_table(spark.read.parquet(path), table)
    return spark.sql("SELECT * FROM IDENTIFIER(:table)", {"table": table})
