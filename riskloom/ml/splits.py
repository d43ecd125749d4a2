"""Assign rows to training, validation, test and scoring sets using a ``split`` column."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from riskloom.functions.sqltext import literal, quote
from riskloom.operators.sequence import add_sequence

SPLIT_COLUMN = "split"
_HASH_RANGE = 2**53


def is_labelled(label: str) -> str:
    """Return a SQL predicate that matches rows whose label is 0 or 1."""
    return f"{quote(label)} IN (0, 1)"


def filter_labelled(df: DataFrame, label: str) -> DataFrame:
    """Keep the rows whose label is 0 or 1."""
    return df.filter(is_labelled(label))


def filter_split(df: DataFrame, split_name: str) -> DataFrame:
    """Keep the rows in the given split."""
    return df.filter(f"{SPLIT_COLUMN} = {literal(split_name)}")


def split_by_hash(
    df: DataFrame,
    key: str,
    *,
    test: float = 0.25,
    validation: float = 0.075,
    seed: int = 42,
) -> DataFrame:
    """Assign rows to ``test`` or ``validation`` with the given probabilities, else to ``train``.

    The assignment depends only on the key and the seed, so it is stable under repartitioning and
    appends, and rows with the same key are always in the same split.
    """
    hash_fraction = (
        f"pmod(xxhash64({seed}L, {quote(key)}), {_HASH_RANGE}) / {_HASH_RANGE}"
    )
    split_expr = f"""CASE WHEN {hash_fraction} < {literal(test)} THEN 'test'
        WHEN {hash_fraction} < {literal(test + validation)} THEN 'validation' ELSE 'train' END"""
    return df.withColumn(SPLIT_COLUMN, expr(split_expr))


def split_in_order(
    df: DataFrame, label: str, order_by: str, validation: Fraction = Fraction(1, 10)
) -> DataFrame:
    """Hold out the last labelled rows for ``validation`` and assign unlabelled rows to ``score``.

    ``order_by`` must be unique among labelled rows. Only that column is ranked, to find the
    ``train`` cutoff; the full rows are never shuffled.
    """
    keys_df = filter_labelled(df, label).select(quote(order_by))
    num_train_rows = int(keys_df.count() * (1 - validation))
    cutoff_rows = (
        add_sequence(keys_df, "_place", [order_by])
        .filter(f"_place = {num_train_rows}")
        .collect()
    )
    is_train = (
        f"{quote(order_by)} <= {literal(cutoff_rows[0][order_by])}"
        if cutoff_rows
        else "false"
    )
    split_expr = (
        f"IF({is_labelled(label)}, IF({is_train}, 'train', 'validation'), 'score')"
    )
    return df.withColumn(SPLIT_COLUMN, expr(split_expr))
