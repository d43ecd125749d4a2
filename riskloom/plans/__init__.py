"""Predefined queries over a directory of the lender's tables.

Each ``queries`` module defines functions that take ``(spark, data_dir)``, apply the library's
operators and jobs to the tables at ``data_dir/NAME.parquet`` and return one DataFrame. All writes
go to a scratch directory or database; call the job directly to choose the output location.

The ``.sql`` files next to the modules define the expected results in plain DuckDB SQL. The tests
compare each query against its reference SQL.
"""

from __future__ import annotations

import re
from importlib import resources

_SQL_INCLUDE_PATTERN = re.compile(r"@(\w+)/(\w+)")


def load_expected_sql(area: str, name: str) -> str:
    """Load ``area/name.sql``, recursively inlining each ``@area/name`` reference as a subquery."""
    sql = (resources.files(__name__) / area / f"{name}.sql").read_text(encoding="utf-8")
    return _SQL_INCLUDE_PATTERN.sub(
        lambda match: f"({load_expected_sql(*match.groups())})", sql
    )
