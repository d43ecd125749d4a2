"""Equi-joins to tables that hold one row per key."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, explode, lit, sequence, when

from riskloom.operators.columns import pack_struct, unpack_structs
from riskloom.operators.slices import SkewSlices, row_salt

_SALT = "_salt"


def assemble(base_df: DataFrame, blocks: Iterable[DataFrame], key: str) -> DataFrame:
    """Left-join per-key blocks to ``base_df``; a block's columns are null for unmatched keys.

    Assumes the join key is unique or nearly unique in ``base_df``. Blocks that were grouped by
    ``key`` are already partitioned by it, so only ``base_df`` is shuffled.
    """
    dfs_by_name = {f"_block{index}": df for index, df in enumerate([base_df, *blocks])}
    packed_dfs = (pack_struct(df, [key], name) for name, df in dfs_by_name.items())
    return unpack_structs(
        reduce(lambda left, right: left.join(right, key, "left"), packed_dfs),
        list(dfs_by_name),
    )


def lookup_join(
    facts_df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    spread_like: DataFrame | None = None,
) -> DataFrame:
    """Join ``facts_df``, which may be skewed on any key (even null), to a table unique on ``keys``.

    Adaptive query execution cannot split a skewed join whose other side is an aggregate, so hot
    keys are salted here: their lookup rows are replicated in proportion to key frequency, and their
    fact rows are distributed across the replicas. Without hot keys this is a plain join. If
    ``facts_df`` is expensive to compute, pass a cheaper DataFrame with the same hot keys as
    ``spread_like``.
    """
    if how not in ("left", "inner", "left_semi", "left_anti"):
        raise ValueError(f"a lookup join cannot be of type {how}")
    slices = SkewSlices.fit(facts_df if spread_like is None else spread_like, keys)
    if not slices.hot_groups:
        return facts_df.join(lookup_df, list(keys), how)
    num_salts = _replication_factor(slices)
    salted_df = facts_df.withColumn(_SALT, row_salt(facts_df) % num_salts)
    replicated_df = lookup_df.withColumn(
        _SALT, explode(sequence(lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_df, [*keys, _SALT], how).drop(_SALT)


def _replication_factor(slices: SkewSlices) -> Column:
    """Return the slice count of a row's key, rounded up to a power of two to limit branches."""
    groups_by_factor = defaultdict(list)
    for group, num_slices in slices.hot_groups.items():
        groups_by_factor[1 << (num_slices - 1).bit_length()].append(group)
    branches = [
        when(slices.in_groups(groups), factor)
        for factor, groups in groups_by_factor.items()
    ]
    return coalesce(*branches, lit(1))
