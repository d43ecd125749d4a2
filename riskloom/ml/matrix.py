"""Assembly of feature columns into a single array column for model input."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from riskloom.functions.sqltext import quote
from riskloom.operators.columns import require_columns, with_expressions

INPUTS_COLUMN = "inputs"


@dataclass(frozen=True)
class FeatureMatrix:
    """A DataFrame with its raw ``features`` assembled, in order, into the ``INPUTS_COLUMN`` array.

    Training makes many passes over the data, and one array column is several times cheaper to read,
    shuffle and pass to a task than hundreds of separate columns.
    """

    rows: DataFrame
    features: tuple[str, ...]

    @classmethod
    def of(cls, df: DataFrame, feature_cols: Sequence[str]) -> FeatureMatrix:
        """Assemble ``feature_cols`` into an array, preserving the other columns of ``df``."""
        require_columns(df, feature_cols, "the feature table")
        casts_sql = ", ".join(f"CAST({quote(name)} AS DOUBLE)" for name in feature_cols)
        return cls(
            with_expressions(df, {INPUTS_COLUMN: f"array({casts_sql})"}, feature_cols),
            tuple(feature_cols),
        )

    def map(self, transform: Callable[..., DataFrame], *args: object) -> FeatureMatrix:
        """Apply ``transform(rows, *args)`` and return a new matrix with the same features."""
        return FeatureMatrix(transform(self.rows, *args), self.features)


def to_numpy(inputs: pa.Array) -> np.ndarray:
    """Convert an Arrow batch of ``INPUTS_COLUMN`` to a 2D NumPy array, with nulls as NaN."""
    return inputs.flatten().to_numpy(zero_copy_only=False).reshape(len(inputs), -1)
