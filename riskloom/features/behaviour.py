"""Repayment and exposure features that supplement the standard feature groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from riskloom.features.history import with_payment_measures
from riskloom.functions.arithmetic import ratio
from riskloom.functions.sqltext import to_double_sql, nan_to_null_sql
from riskloom.operators.clean import drop_incomplete, nan_to_null
from riskloom.operators.joins import assemble, lookup_join
from riskloom.operators.rollup import (
    category_shares,
    rollup,
    build_count_aggregate,
    build_aggregates,
)
from riskloom.operators.sequence import get_latest_rows
from riskloom.sources.raw_tables import APPLICANT_KEY, CREDIT_KEY, LOAN_KEY

RECENCY_SPEC = {
    "dpd": ("max", "mean"),
    "amt_payment": ("sum",),
    "amt_instalment": ("sum",),
}


def aggregate_loan_repayment(
    previous_applications: DataFrame, payments: DataFrame
) -> DataFrame:
    """Aggregate repayment per loan, then per applicant, weighting long and short loans equally."""
    per_loan = rollup(
        with_payment_measures(payments),
        LOAN_KEY,
        {
            "payments": "count(1)",
            "dpd_max": "max(dpd)",
            "late_share": "count_if(dpd > 0) / count(1)",
            "paid": f"coalesce(sum({to_double_sql('amt_payment')}), 0D)",
        },
    )
    return rollup(
        assemble(
            previous_applications.select(LOAN_KEY, APPLICANT_KEY), [per_loan], LOAN_KEY
        ),
        APPLICANT_KEY,
        {"applications": "count(1)", "loans_with_payments": "count(payments)"},
        build_aggregates(
            {"payments": ("mean",), "dpd_max": ("mean",), "late_share": ("mean", "max")}
        ),
        {"paid_sum": nan_to_null_sql("sum(paid)")},
    )


def aggregate_recent_payments(
    payments: DataFrame, windows: Sequence[int] = (180, 365, 730)
) -> DataFrame:
    """Build per-applicant ``lastD_*`` features from instalments due in each ``D``-day lookback."""
    aggregates = []
    for days in windows:
        prefix = f"last{days}"
        condition = f"days_instalment BETWEEN {-days} AND 0"
        aggregates += [
            build_count_aggregate(prefix, condition),
            build_aggregates(RECENCY_SPEC, prefix, condition),
        ]
    return rollup(with_payment_measures(payments), APPLICANT_KEY, *aggregates)


def aggregate_payments_before_decision(
    previous_applications: DataFrame, payments: DataFrame, recent_days: int = 365
) -> DataFrame:
    """Aggregate an applicant's payments as of the day before each previous application's decision.

    Payments and decisions are pre-aggregated to one row per applicant and day before computing
    running totals. This limits each window partition to one row per day, even for skewed keys.
    """
    decisions = previous_applications.selectExpr(
        LOAN_KEY, APPLICANT_KEY, "CAST(days_decision AS BIGINT) AS day"
    )
    payment_events = with_payment_measures(payments).selectExpr(
        APPLICANT_KEY, "CAST(days_entry_payment AS BIGINT) AS day", "dpd"
    )
    events = payment_events.unionByName(
        decisions.drop(LOAN_KEY), allowMissingColumns=True
    )
    events_by_day = drop_incomplete(events, [APPLICANT_KEY, "day"]).groupBy(
        APPLICANT_KEY, "day"
    )
    daily_stats = events_by_day.agg(
        expr("count(dpd) AS paid"),
        expr("count_if(dpd > 0) AS late"),
        expr("max(dpd) AS worst"),
        expr("sum(dpd) AS days_late"),
        expr("bool_or(dpd IS NULL) AS decided"),
    )
    applicant_window = Window.partitionBy(APPLICANT_KEY).orderBy("day")
    prior_window = applicant_window.rangeBetween(Window.unboundedPreceding, -1)
    pre_lookback_window = applicant_window.rangeBetween(
        Window.unboundedPreceding, -recent_days - 1
    )
    running_totals = daily_stats.withColumns(
        {
            "payments": F.sum("paid").over(prior_window),
            "late_payments": F.sum("late").over(prior_window),
            "old_payments": F.sum("paid").over(pre_lookback_window),
            "dpd_max": F.max("worst").over(prior_window),
            "dpd_sum": F.sum("days_late").over(prior_window),
        }
    )
    return lookup_join(
        decisions, running_totals.filter("decided"), [APPLICANT_KEY, "day"]
    ).selectExpr(
        LOAN_KEY,
        APPLICANT_KEY,
        "coalesce(payments, 0) AS payments",
        "coalesce(late_payments, 0) AS late_payments",
        "coalesce(payments, 0) - coalesce(old_payments, 0) AS recent_payments",
        "CAST(dpd_max AS BIGINT) AS dpd_max",
        "try_divide(dpd_sum, payments) AS dpd_mean",
    )


def compute_card_exposure(statements: DataFrame) -> DataFrame:
    """Compute balance, limit and utilisation per applicant from each card's latest statement."""
    order_cols = ["months_balance", "amt_balance", "amt_credit_limit_actual"]
    valid_df = drop_incomplete(statements, [APPLICANT_KEY, "months_balance"])
    card_balances = nan_to_null(valid_df.select(APPLICANT_KEY, LOAN_KEY, *order_cols))
    totals = rollup(
        get_latest_rows(card_balances, [APPLICANT_KEY, LOAN_KEY], order_cols),
        APPLICANT_KEY,
        {
            "cards": "count(1)",
            "latest_month": "max(months_balance)",
            "balance": nan_to_null_sql("coalesce(sum(amt_balance), 0D)"),
            "credit_limit": nan_to_null_sql(
                "coalesce(sum(amt_credit_limit_actual), 0D)"
            ),
        },
    )
    return totals.withColumn("utilisation", ratio("balance", "credit_limit"))


def compute_bureau_shares(bureau: DataFrame, balances: DataFrame) -> DataFrame:
    """Compute bureau category shares in long format, which supports any cardinality.

    Monthly ``status`` shares are computed per credit first, so credits are weighted equally.
    """
    credit_counts = bureau.groupBy(CREDIT_KEY, APPLICANT_KEY).agg(
        expr("count(1) AS copies")
    )
    per_credit = category_shares(balances, CREDIT_KEY, ["status"])
    status_shares = category_shares(
        per_credit.withColumnRenamed("category", "status").join(
            credit_counts, CREDIT_KEY
        ),
        APPLICANT_KEY,
        ["status"],
        weight="share * copies",
        spread_like=bureau,
    )
    return category_shares(bureau, APPLICANT_KEY).unionByName(status_shares)
