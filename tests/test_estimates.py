"""Approximate and nondeterministic queries meet their documented error bounds and guarantees."""

from math import ceil, floor

import pandas as pd
import pytest
from riskloom.plans.preparation.queries import unique_row_ids
from riskloom.plans.profiling import queries
from riskloom.sources.raw_tables import HISTORY_TABLES
from riskloom.sources.tables import table_path
from tests.support import assert_matches_sql


def _read_table(data_dir, name):
    return pd.read_parquet(table_path(data_dir, name))


def _assert_near_quantile(estimate, values, probability, relative_error):
    sorted_values = sorted(values.dropna())
    if not sorted_values:
        assert estimate is None
        return
    min_rank = max(1, floor((probability - relative_error) * len(sorted_values)))
    max_rank = min(
        len(sorted_values), ceil((probability + relative_error) * len(sorted_values))
    )
    assert sorted_values[min_rank - 1] <= estimate <= sorted_values[max_rank - 1]


def test_approx_distinct_profile(spark, data_dir):
    tables = {name: _read_table(data_dir, name) for name in HISTORY_TABLES}
    rows = queries.approx_distinct_profile(spark, data_dir).collect()
    assert len(rows) == sum(len(table.columns) for table in tables.values())
    for table, column, non_null_count, estimate in rows:
        assert non_null_count == tables[table][column].count()
        assert estimate == pytest.approx(
            tables[table][column].nunique(), rel=0.05, abs=2
        )


def test_unique_row_ids(spark, data_dir):
    df = unique_row_ids(spark, data_dir)
    assert df.select("row_id").distinct().count() == df.count()
    assert_matches_sql(df.drop("row_id"), "FROM bureau_balance", data_dir)
