"""Row and column counts collected during a job's write, without extra passes over the data."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import expr

log = logging.getLogger(__name__)


class TableShape(NamedTuple):
    """The row and column counts of a table."""

    rows: int
    columns: int


def _get_observed_row_count(observation: Observation) -> int:
    # Spark prunes an empty join side from the plan. Its observed metrics are then a row with no
    # fields, which PySpark cannot convert.
    return observation.get["rows"] if observation._jo.getRow().size() else 0


class ShapeReport:
    """Collects the shapes of the DataFrames used by a single Spark action."""

    def __init__(self) -> None:
        self._watched: dict[str, tuple[Observation, int]] = {}

    def watch(self, name: str, df: DataFrame) -> DataFrame:
        """Return ``df`` with a row count observation attached."""
        observation = Observation()
        self._watched[name] = (observation, len(df.columns))
        return df.observe(observation, expr("count(1) AS rows"))

    def shapes(self) -> dict[str, TableShape]:
        """Log and return the shapes. Call this after the action has run."""
        shapes = {
            name: TableShape(_get_observed_row_count(observation), column_count)
            for name, (observation, column_count) in self._watched.items()
        }
        for name, shape in shapes.items():
            log.info("%s: %d rows, %d columns", name, *shape)
        return shapes
