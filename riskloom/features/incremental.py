"""Incrementally update a rollup from new batches without rescanning historical rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.sqltext import to_double_sql, quote, nan_to_null_sql
from riskloom.operators.clean import drop_incomplete
from riskloom.operators.joins import assemble
from riskloom.operators.rollup import AggregationSpec, feature_name, rollup
from riskloom.sources.commits import CommitLog, KeyedTable

# Partial aggregates per column: count, sum, min, max and sum of squared deviations from the mean.
_PARTIAL_AGG_EXPRS = {
    "n": "count({x})",
    "total": "sum({x})",
    "low": "min({x})",
    "high": "max({x})",
    "squares": "var_pop({x}) * count({x})",
}

# Merges at most two states: the stored state and the incoming batch's. The pairwise update of Chan,
# Golub and LeVeque avoids the catastrophic cancellation of a naive sum of squares.
_MERGE_EXPRS = {
    "n": "sum({n})",
    "total": "sum({total})",
    "low": "min({low})",
    "high": "max({high})",
    "squares": (
        "sum({squares}) + pow(max(try_divide({total}, {n})) - min(try_divide({total}, {n})), 2)"
        " * try_divide(min({n}), sum({n})) * max({n})"
    ),
}

_VARIANCE_EXPR = "try_divide({squares}, {n} - 1) * IF({low} = {high}, 0D, 1D)"
_FINALIZE_EXPRS = {
    "min": "{low}",
    "max": "{high}",
    "mean": "try_divide({total}, {n})",
    "sum": "coalesce({total}, 0D)",
    "var": _VARIANCE_EXPR,
    "std": f"sqrt({_VARIANCE_EXPR})",
}


def _get_state_columns(column: str) -> dict[str, str]:
    return {field: quote(f"{column}_{field}") for field in _PARTIAL_AGG_EXPRS}


class IncrementalRollup:
    """Persisted per-key aggregation state for computing a spec's statistics and ``PREFIX_count``.

    After any sequence of batches, the result equals a single ``rollup`` over all their rows. For
    ``nunique``, the distinct key-value pairs seen so far are stored in a separate table.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: str,
        spec: AggregationSpec,
        prefix: str = "",
    ):
        unsupported = {stat for stats in spec.values() for stat in stats} - {
            *_FINALIZE_EXPRS,
            "nunique",
        }
        if unsupported:
            raise ValueError(
                f"cannot maintain the statistics: {', '.join(sorted(unsupported))}"
            )
        self.key = key
        self.spec = spec
        self.prefix = prefix
        self.state = KeyedTable(spark, f"{path}/state", [key])
        self._measures = [
            column
            for column, stats in spec.items()
            if set(stats) & set(_FINALIZE_EXPRS)
        ]
        self._seen_values = {
            column: CommitLog(spark, f"{path}/values/{column}")
            for column, stats in spec.items()
            if "nunique" in stats
        }

    def apply(self, batch_df: DataFrame, label: str) -> None:
        """Merge a batch into the state, skipping it if its label was already applied."""
        if label in self.state.labels():
            return
        partial_aggs = {"rows": "count(1)"}
        merge_aggs = {"rows": "sum(rows)"}
        for column in self._measures:
            for field in _PARTIAL_AGG_EXPRS:
                partial_aggs[f"{column}_{field}"] = _PARTIAL_AGG_EXPRS[field].format(
                    x=to_double_sql(column)
                )
                merge_aggs[f"{column}_{field}"] = _MERGE_EXPRS[field].format(
                    **_get_state_columns(column)
                )
        for column in self._seen_values:
            merge_aggs[f"{column}_distinct"] = (
                f"coalesce(sum({quote(f'{column}_distinct')}), 0)"
            )

        new_value_counts = [
            self._count_new_values(batch_df, c, label) for c in self._seen_values
        ]
        batch_state = assemble(
            rollup(batch_df, self.key, partial_aggs), new_value_counts, self.key
        )
        self.state.merge(
            batch_state, label, lambda states: rollup(states, self.key, merge_aggs)
        )

    def read(self) -> DataFrame:
        """Return the current statistics, one row per key."""
        features = {feature_name(self.prefix, "count"): "rows"}
        for column, stats in self.spec.items():
            for stat in stats:
                features[feature_name(self.prefix, column, stat)] = (
                    quote(f"{column}_distinct")
                    if stat == "nunique"
                    else nan_to_null_sql(
                        _FINALIZE_EXPRS[stat].format(**_get_state_columns(column))
                    )
                )
        select_exprs = (f"{expr} AS {quote(name)}" for name, expr in features.items())
        return self.state.read().selectExpr(quote(self.key), *select_exprs)

    def _count_new_values(
        self, batch_df: DataFrame, column: str, label: str
    ) -> DataFrame:
        """Record the key-value pairs not seen in any applied batch and count them per key."""
        commit_log = self._seen_values[column]
        applied_labels = self.state.labels()
        # A run may fail after writing its pairs but before merging its state. Tagging pairs with
        # the batch's position in the state history excludes these orphaned commits.
        valid_labels = {f"{index}-{name}" for index, name in enumerate(applied_labels)}
        applied_commits = [
            commit for commit in commit_log.commits() if commit.label in valid_labels
        ]
        pairs = drop_incomplete(
            batch_df.select(quote(self.key), quote(column))
        ).distinct()
        if applied_commits:
            pairs = pairs.join(
                commit_log.read(applied_commits), [self.key, column], "left_anti"
            )
        commit_log.append(pairs, f"{len(applied_labels)}-{label}")
        new_pairs = commit_log.read_label(f"{len(applied_labels)}-{label}")
        return rollup(new_pairs, self.key, {f"{column}_distinct": "count(1)"})
