"""Shared test helpers: Spark session setup, DataFrame assertions and adversarial sample data."""

from __future__ import annotations

import math
import os
import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from itertools import count
from pathlib import Path
from unittest import mock

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from riskloom.sources.raw_tables import ALL_TABLES

STORE_TABLES = (
    "feature_file_lines",
    "applicant_snapshots",
    "driver_hourly_stats",
    "entity_lookups",
)
TABLES = (*ALL_TABLES, *STORE_TABLES, "customer", "orders", "lineitem", "events")


def sample_dir(scale_factor: str) -> str:
    """Return the sample data directory for a scale factor, such as ``sf0.01``."""
    return f"{os.environ['TEST_DATA_DIR']}/{scale_factor}"


def start_session(tmp_dir: Path) -> SparkSession:
    """Start a local Spark session in a time zone with DST, which must not affect any result."""
    spark = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "Europe/Berlin")
        .config("spark.sql.warehouse.dir", str(tmp_dir / "warehouse"))
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).to_view(path.stem)
    return connection


@contextmanager
def settings(spark: SparkSession, changes: Mapping[str, str]) -> Iterator[None]:
    """Override Spark session settings, restoring the original values on exit."""
    original_conf = {key: spark.conf.get(key) for key in changes}
    try:
        for key, value in changes.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


@contextmanager
def submit_selected_actions(
    request: pytest.FixtureRequest, actions: Mapping[str, Callable]
) -> Iterator[dict[str, Future]]:
    """Submit each action whose name appears in the name of a selected test in the module.

    Actions run concurrently because a single action leaves most cores idle.
    """
    test_names = [
        item.name for item in request.session.items if item.module is request.module
    ]
    selected = [
        name for name in actions if any(name in test_name for test_name in test_names)
    ]
    pool = ThreadPoolExecutor(4)
    try:
        yield {name: pool.submit(actions[name]) for name in selected}
    finally:
        pool.shutdown(cancel_futures=True)


class Stop(Exception):
    """Raised to simulate a killed job."""


def inject_failure(
    target: object, name: str, after_calls: int = 0
) -> AbstractContextManager:
    """Patch the function ``name`` on ``target`` to raise ``Stop`` after ``after_calls`` calls."""
    original = getattr(target, name)
    call_counter = count()

    def call_or_raise(*args, **kwargs):
        if next(call_counter) >= after_calls:
            raise Stop(name)
        return original(*args, **kwargs)

    return mock.patch.object(target, name, call_or_raise)


def pandas_to_rows(pdf: pd.DataFrame) -> list[tuple]:
    """Convert a pandas DataFrame to tuples of plain Python values, replacing NaN with None."""
    return list(
        pdf.astype(object).where(pdf.notna(), None).itertuples(index=False, name=None)
    )


def _sort_key(row: Sequence) -> tuple:
    """Order by non-float values first, so floating-point error cannot reorder keyed rows."""
    exact = [
        "" if value is None or isinstance(value, float) else repr(value)
        for value in row
    ]
    rounded = [
        f"{value + 0.0:.6e}" if isinstance(value, float) else "" for value in row
    ]
    return exact, rounded


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return type(left) is type(right) and left == right


def assert_rows(actual: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that ``actual`` has the expected rows, in any order, with a float tolerance of 1e-9."""
    actual_rows = sorted(actual.collect(), key=_sort_key)
    expected_rows = sorted(expected, key=_sort_key)
    assert len(actual_rows) == len(expected_rows)
    for row, expected_row in zip(actual_rows, expected_rows):
        column_values = zip(actual.columns, row, expected_row, strict=True)
        mismatches = {
            name: (a, b) for name, a, b in column_values if not _values_equal(a, b)
        }
        assert not mismatches, f"in the row that starts with {tuple(row[:3])}"


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``actual`` has the same schema and rows as the result of ``sql`` in DuckDB."""
    spark_types = {"INTEGER": "int", "VARCHAR": "string", "TIMESTAMP": "timestamp_ntz"}
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        types = [
            spark_types.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        assert actual.dtypes == list(zip(expected.columns, types))
        assert_rows(actual, expected.fetchall())


def pairwise_auc(labels: pd.Series, scores: pd.Series) -> float:
    """Compute ROC AUC by comparing every positive-negative pair."""
    positives = scores[labels == 1].to_numpy()
    negatives = scores[labels == 0].to_numpy()
    return float(
        np.mean(
            (positives[:, None] > negatives) + (positives[:, None] == negatives) / 2
        )
    )


def physical_plan(df: DataFrame) -> str:
    """Return the physical plan of ``df`` as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def count_scans(
    spark: SparkSession, action: Callable[[], object], directory: str
) -> Counter[str]:
    """Run ``action``, then count file scans per table in ``directory`` across all executed plans."""
    action()
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    store = spark._jsparkSession.sharedState().statusStore()
    scans = Counter()
    executions = store.executionsList()
    for execution_index in range(executions.size()):
        execution = executions.apply(execution_index)
        if directory in execution.physicalPlanDescription():
            nodes = store.planGraph(execution.executionId()).allNodes()
            for node_index in range(nodes.size()):
                scans.update(
                    re.findall(
                        rf"^FileScan .*{directory}/(\w+)",
                        nodes.apply(node_index).desc(),
                    )
                )
    return scans


# Non-null key columns that identify a row or a group of duplicates.
_KEY_COLUMNS = {
    "application_train": ["sk_id_curr"],
    "application_test": ["sk_id_curr"],
    "bureau": ["sk_id_bureau"],
    "previous_application": ["sk_id_prev"],
    "feature_file_lines": ["line_id"],
    "applicant_snapshots": ["sk_id_curr", "created", "event_timestamp"],
    "entity_lookups": ["lookup_id"],
    "customer": ["c_custkey"],
    "orders": ["o_orderkey"],
}
_TABLES_ALLOWING_DUPLICATES = {
    "bureau",
    "applicant_snapshots",
    *(set(TABLES) - set(_KEY_COLUMNS)),
}
_NON_NULL_COLUMNS = {"sk_id_bureau", "sk_id_prev", "l_orderkey", "event_id"}
_SKEWED_COLUMNS = {
    "sk_id_curr",
    "sk_id_bureau",
    "driver_id",
    "o_custkey",
    "organization_type",
}

# Synthetic edge-case strings and deliberately malformed CSV fields.
_EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "nan",
    "XNA",
    "a.b`c",
    "it's \\ ${x}",
    'one,\r\n"two"',
    "Ünï😀",
    "｟",
]
_EDGE_CASE_FIELDS = [
    "",
    "inf",
    "-inf",
    "1e999",
    "1E5",
    "+1",
    "1.",
    "nan",
    " 1",
    "1\n",
    "٣",
    "1,2",
    "9" * 19,
]


def _edge_case_values(dtype: pa.DataType) -> list:
    if pa.types.is_floating(dtype):
        return [None, math.nan, math.inf, -math.inf, 0.0, -1.0]
    if pa.types.is_int32(dtype):
        return [None, 0, -1, 365243, 2**31 - 1, -(2**31)]
    return _EDGE_CASE_TEXTS if pa.types.is_string(dtype) else [None]


def _corrupt_lines(rows: list[dict], rng: np.random.Generator) -> None:
    for row in rows:
        if row["line_no"] > 0 and rng.random() < 0.25:
            fields = row["line_text"].split(",")
            fields[rng.integers(len(fields))] = _EDGE_CASE_FIELDS[
                rng.integers(len(_EDGE_CASE_FIELDS))
            ]
            row["line_text"] = ",".join(fields)


def _corrupt_column(
    rows: list[dict], field: pa.Field, rng: np.random.Generator
) -> None:
    edge_cases = _edge_case_values(field.type)
    hot_key = next(row[field.name] for row in rows if row[field.name] is not None)
    for row, random_value in zip(rows, rng.random(len(rows))):
        if random_value < 0.04 and field.name not in _NON_NULL_COLUMNS:
            row[field.name] = edge_cases[rng.integers(len(edge_cases))]
        elif random_value > 2 / 3 and field.name in _SKEWED_COLUMNS:
            row[field.name] = hot_key


def write_adversarial_copy(source_dir: str, target_dir: Path) -> None:
    """Copy the tables, injecting data quality issues while preserving key constraints.

    Values are replaced with nulls, NaNs, infinities, extremes or edge-case strings. Skewed columns
    get a hot key in a third of the rows, one row is heavily duplicated where duplicates are
    allowed, and the rows are shuffled across several files.
    """
    rng = np.random.default_rng(7)
    for name in TABLES:
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        rows, key_columns = table.to_pylist(), _KEY_COLUMNS.get(name, [])
        if name == "feature_file_lines":
            _corrupt_lines(rows, rng)
        else:
            for field in table.schema:
                if field.name not in key_columns:
                    _corrupt_column(rows, field, rng)
        if key_columns:
            rows = list(
                {tuple(row[key] for key in key_columns): row for row in rows}.values()
            )
        if name in _TABLES_ALLOWING_DUPLICATES:
            rows += rows[:50] + [rows[len(rows) // 2]] * (len(rows) // 4)
        corrupted = pa.Table.from_pylist(rows, table.schema)
        (target_dir / f"{name}.parquet").mkdir()
        for part, indices in enumerate(np.array_split(rng.permutation(len(rows)), 4)):
            pq.write_table(
                corrupted.take(indices),
                target_dir / f"{name}.parquet" / f"{part}.parquet",
            )
