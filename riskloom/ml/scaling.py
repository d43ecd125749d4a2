"""Feature preprocessing: mean imputation, clipping and min-max scaling to the training range."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from riskloom.functions.sqltext import literal, to_double_sql, nan_to_null_sql
from riskloom.ml.matrix import INPUTS_COLUMN, FeatureMatrix, to_numpy
from riskloom.ml.splits import SPLIT_COLUMN, is_labelled, filter_labelled
from riskloom.operators.columns import (
    attach_column_names,
    require_columns,
    with_expressions,
)
from riskloom.sources import files
from riskloom.sources.tables import create_local_df

# Ratio features can be infinite, so clip them to a finite range.
CLIP_RANGE = (-1e11, 1e11)


class FeatureStats(NamedTuple):
    """Summary statistics for one feature, computed on the training rows."""

    feature: str
    present: int
    missing: int
    fill: float
    low: float
    high: float


@dataclass(frozen=True)
class Scaler:
    """A min-max scaler, fitted on training rows only and applied unchanged at scoring time.

    A value is imputed if missing, clipped, and mapped to ``(x - low) / (high - low)``, or to 0 if
    the feature was constant. Results are always finite, and lie in [0, 1] for the training rows.
    """

    scales: tuple[FeatureStats, ...]
    clip_range: tuple[float, float] = CLIP_RANGE

    @classmethod
    def fit(cls, matrix: FeatureMatrix) -> Scaler:
        """Compute statistics for all features in one pass. Undefined statistics default to 0."""

        def clip(value: float | None) -> float:
            return min(max(value or 0.0, CLIP_RANGE[0]), CLIP_RANGE[1])

        feature_stats = []
        for row in sorted(_summary(matrix).collect()):
            low, high = clip(row.low), clip(row.high)
            # Rounding can push the mean of nearly equal values just outside their range.
            fill_value = min(max(clip(row.mean), low), high)
            feature_stats.append(
                FeatureStats(
                    row.feature, row.present, row.missing, fill_value, low, high
                )
            )
        return cls(tuple(feature_stats))

    @classmethod
    def from_dict(cls, data: Mapping) -> Scaler:
        """Deserialize a scaler from the output of ``dataclasses.asdict``."""
        return cls(
            tuple(FeatureStats(*s) for s in data["scales"]), tuple(data["clip_range"])
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Scaler:
        """Read a saved scaler."""
        return cls.from_dict(files.read_json(spark, path))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the scaler as one JSON file."""
        files.write_json(spark, path, asdict(self))

    @property
    def features(self) -> list[str]:
        """The feature names, in model input order."""
        return [stats.feature for stats in self.scales]

    def describe(self, spark: SparkSession) -> DataFrame:
        """Return the fitted statistics as a DataFrame with one row per feature."""
        schema = "feature string, present long, missing long, fill double, low double, high double"
        return create_local_df(spark, self.scales, schema).selectExpr(
            "*", "low = high AS is_constant"
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace each feature column with its scaled values."""
        require_columns(df, self.features, "the table to scale")
        return with_expressions(
            df, {stats.feature: self._scaled(stats) for stats in self.scales}
        )

    def vector(self) -> Column:
        """Return a column that assembles the scaled features into a Spark ML vector."""
        return array_to_vector(
            expr(f"array({', '.join(map(self._scaled, self.scales))})")
        )

    def apply(self, inputs: np.ndarray) -> np.ndarray:
        """Scale a NumPy array of raw inputs within a task, treating NaN as missing."""
        fill_values, low, high = np.array(
            [(s.fill, s.low, s.high) for s in self.scales]
        ).T
        clipped = np.where(np.isnan(inputs), fill_values, inputs).clip(*self.clip_range)
        return (clipped - low) / np.where(low == high, np.inf, high - low)

    def _scaled(self, stats: FeatureStats) -> str:
        if stats.low == stats.high:
            return "0D"
        clip_min, clip_max = map(literal, self.clip_range)
        imputed_expr = (
            f"coalesce({to_double_sql(stats.feature)}, {literal(stats.fill)})"
        )
        clipped_expr = f"least(greatest({imputed_expr}, {clip_min}), {clip_max})"
        return f"({clipped_expr} - {literal(stats.low)}) / {literal(stats.high - stats.low)}"


def _summary(matrix: FeatureMatrix) -> DataFrame:
    """Compute ``present``, ``missing``, ``mean``, ``low`` and ``high`` for each ``feature``."""

    def summarize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            inputs = to_numpy(batch[INPUTS_COLUMN])
            missing_counts = np.isnan(inputs).sum(axis=0)
            with np.errstate(invalid="ignore", over="ignore"):
                sums = np.nansum(inputs, axis=0)
            yield pa.record_batch(
                {
                    "column_index": np.arange(len(sums), dtype=np.int32),
                    "present": len(inputs) - missing_counts,
                    "missing": missing_counts,
                    "total": sums,
                    "low": np.fmin.reduce(inputs),
                    "high": np.fmax.reduce(inputs),
                }
            )

    schema = "column_index int, present long, missing long, total double, low double, high double"
    stats_df = (
        matrix.rows.select(INPUTS_COLUMN)
        .mapInArrow(summarize_batches, schema)
        .groupBy("column_index")
        .agg(
            expr("sum(present) AS present"),
            expr("sum(missing) AS missing"),
            expr(f"{nan_to_null_sql('try_divide(sum(total), sum(present))')} AS mean"),
            expr(f"min({nan_to_null_sql('low')}) AS low"),
            expr(f"max({nan_to_null_sql('high')}) AS high"),
        )
    )
    return attach_column_names(stats_df, matrix.features, "feature").fillna(
        0, ["present", "missing"]
    )


def prepare_matrix(
    df: DataFrame, features: Sequence[str], label: str
) -> tuple[Scaler, DataFrame]:
    """Fit a scaler on the labelled rows and replace the feature columns with a ``features`` vector.

    Also adds a ``split`` column, set to ``train`` for labelled rows and ``score`` otherwise.
    """
    scaler = Scaler.fit(FeatureMatrix.of(filter_labelled(df, label), features))
    split_expr = expr(f"IF({is_labelled(label)}, 'train', 'score')")
    return scaler, df.withColumns(
        {SPLIT_COLUMN: split_expr, "features": scaler.vector()}
    ).drop(*features)
