"""Coverage and referential integrity checks to run on the history tables before a feature build."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from riskloom.operators.profile import audit_foreign_key
from riskloom.operators.stack import append_by_name, union_all
from riskloom.sources.raw_tables import APPLICANT_KEY, CREDIT_KEY, HISTORY_TABLES, LABEL

COVERAGE_FLAGS = {
    "has_bureau": "bureau",
    "has_previous": "previous_application",
    "has_pos": "pos_cash_balance",
    "has_installments": "installments_payments",
    "has_card": "credit_card_balance",
}


def compute_history_coverage(
    applications: DataFrame, history_tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Return applicant counts and default rates for each observed combination of history tables.

    Unioning and grouping the keys of all tables takes one shuffle instead of five joins.
    """
    key_dfs = [applications.select(APPLICANT_KEY, LABEL)]
    key_dfs += [
        history_tables[table].select(APPLICANT_KEY) for table in COVERAGE_FLAGS.values()
    ]
    flags = ["applied", *COVERAGE_FLAGS]
    per_applicant = (
        append_by_name(dict(zip(flags, key_dfs)), "origin")
        .groupBy(APPLICANT_KEY)
        .agg(
            expr(f"max(IF({LABEL} IN (0, 1), {LABEL}, NULL)) AS outcome"),
            *(expr(f"bool_or(origin = '{flag}') AS {flag}") for flag in flags),
        )
    )
    return (
        per_applicant.filter("applied")
        .groupBy(*COVERAGE_FLAGS)
        .agg(
            expr("count(1) AS applicants"),
            expr("count(outcome) AS labelled"),
            expr("avg(outcome) AS default_rate"),
        )
    )


def audit_history_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Report key skew and the rows a build would drop or double-count, per history table."""
    application_tables = ("application_train", "application_test")
    applicants = union_all(
        tables[name].select(APPLICANT_KEY) for name in application_tables
    )

    def audit_table(name: str) -> DataFrame:
        if name == "bureau_balance":
            return audit_foreign_key(tables[name], CREDIT_KEY, tables["bureau"])
        return audit_foreign_key(tables[name], APPLICANT_KEY, applicants)

    return append_by_name(
        {name: audit_table(name) for name in HISTORY_TABLES}, "table_name"
    )
