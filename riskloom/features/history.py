"""Per-applicant feature groups, one for each type of credit history.

Each feature group is a single grouped aggregation over its table. Segments such as "active credits
only" use conditional aggregates to avoid additional scans.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame

from riskloom.functions.arithmetic import difference, positive_part, ratio
from riskloom.operators.clean import nan_to_null, sentinel_to_null
from riskloom.operators.columns import numeric_columns
from riskloom.operators.encode import MAX_CATEGORIES, Vocabulary
from riskloom.operators.rollup import (
    build_indicator_aggregates,
    rollup,
    build_count_aggregate,
    build_segment_aggregates,
    build_aggregates,
    with_rollup,
)
from riskloom.runtime import run_concurrently
from riskloom.sources.raw_tables import (
    APPLICANT_KEY,
    CREDIT_KEY,
    LOAN_KEY,
    MISSING_DATE_SENTINEL,
)

Vocabularies = Mapping[str, Vocabulary]

# Official status values per table. Each always gets an indicator column with its canonical name.
DECLARED_STATUSES = {
    "bureau": {"credit_active": ("Active", "Bad debt", "Closed", "Sold")},
    "bureau_balance": {"status": ("0", "1", "2", "3", "4", "5", "C", "X")},
    "previous_application": {
        "name_contract_status": ("Approved", "Canceled", "Refused", "Unused offer")
    },
    "pos_cash_balance": {
        "name_contract_status": (
            "Active",
            "Amortized debt",
            "Approved",
            "Canceled",
            "Completed",
            "Demand",
            "Returned to the store",
            "Signed",
            "XNA",
        )
    },
    "credit_card_balance": {
        "name_contract_status": (
            "Active",
            "Approved",
            "Completed",
            "Demand",
            "Refused",
            "Sent proposal",
            "Signed",
        )
    },
}

# Aggregation specs for each feature group, and the segments they are computed over.
MONTHLY_STATUS_SPEC = {"months_balance": ("min", "max", "size")}
BUREAU_SPEC = {
    "days_credit": ("mean", "var"),
    "days_credit_enddate": ("mean",),
    "days_credit_update": ("mean",),
    "credit_day_overdue": ("mean",),
    "amt_credit_max_overdue": ("mean",),
    "amt_credit_sum": ("mean", "sum"),
    "amt_credit_sum_debt": ("mean", "sum"),
    "amt_credit_sum_overdue": ("mean",),
    "amt_credit_sum_limit": ("mean", "sum"),
    "amt_annuity": ("max", "mean"),
    "cnt_credit_prolong": ("sum",),
    "months_balance_min": ("min",),
    "months_balance_max": ("max",),
    "months_balance_size": ("mean", "sum"),
}
BUREAU_SEGMENTS = {
    "buro": None,
    "active": "credit_active = 'Active'",
    "closed": "credit_active = 'Closed'",
}
PREVIOUS_SPEC = {
    "amt_annuity": ("max", "mean"),
    "amt_application": ("max", "mean"),
    "amt_credit": ("max", "mean"),
    "app_credit_perc": ("max", "mean"),
    "amt_down_payment": ("max", "mean"),
    "amt_goods_price": ("max", "mean"),
    "hour_appr_process_start": ("max", "mean"),
    "rate_down_payment": ("max", "mean"),
    "days_decision": ("max", "mean"),
    "cnt_payment": ("mean", "sum"),
}
PREVIOUS_SEGMENTS = {
    "prev": None,
    "approved": "name_contract_status = 'Approved'",
    "refused": "name_contract_status = 'Refused'",
}
POS_CASH_SPEC = {
    "months_balance": ("max", "mean", "size"),
    "sk_dpd": ("max", "mean"),
    "sk_dpd_def": ("max", "mean"),
}
INSTALLMENT_SPEC = {
    "num_instalment_version": ("nunique",),
    "dpd": ("max", "mean", "sum", "min", "std"),
    "dbd": ("max", "mean", "sum", "min", "std"),
    "payment_perc": ("max", "mean", "var", "min", "std"),
    "payment_diff": ("max", "mean", "var", "min", "std"),
    "amt_instalment": ("max", "mean", "sum", "min", "std"),
    "amt_payment": ("min", "max", "mean", "sum", "std"),
    "days_entry_payment": ("max", "mean", "sum", "std"),
}
CARD_STATISTICS = ("max", "mean", "sum", "var")

PREVIOUS_DAY_COLUMNS = (
    "days_first_drawing",
    "days_first_due",
    "days_last_due_1st_version",
    "days_last_due",
    "days_termination",
)


def fit_vocabularies(
    tables: Mapping[str, DataFrame],
    *,
    null_indicator: bool = True,
    max_categories: int = MAX_CATEGORIES,
) -> dict[str, Vocabulary]:
    """Fit a vocabulary for each of the given history tables that has categorical columns."""
    names = [name for name in DECLARED_STATUSES if name in tables]
    fit = partial(
        Vocabulary.fit, null_indicator=null_indicator, max_categories=max_categories
    )
    tasks = (
        partial(fit, tables[name], declared=DECLARED_STATUSES[name]) for name in names
    )
    return dict(zip(names, run_concurrently(tables[names[0]].sparkSession, tasks)))


def build_bureau_features(
    bureau: DataFrame, balances: DataFrame, vocabularies: Vocabularies
) -> DataFrame:
    """Build ``buro_*``, ``active_*`` and ``closed_*`` features from credits at other lenders.

    Monthly statuses are aggregated per credit first, so old and new credits are weighted equally.
    """
    status_shares = build_indicator_aggregates(vocabularies["bureau_balance"])
    credits = with_rollup(
        bureau,
        balances,
        CREDIT_KEY,
        build_aggregates(MONTHLY_STATUS_SPEC),
        status_shares,
    )
    return rollup(
        credits,
        APPLICANT_KEY,
        build_segment_aggregates(BUREAU_SPEC, BUREAU_SEGMENTS),
        build_indicator_aggregates(vocabularies["bureau"], "buro"),
        build_aggregates(dict.fromkeys(status_shares, ("mean",)), "buro"),
    )


def clean_previous_days(previous_applications: DataFrame) -> DataFrame:
    """Replace NaNs and missing-date sentinels in previous applications with null."""
    return sentinel_to_null(
        nan_to_null(previous_applications), PREVIOUS_DAY_COLUMNS, MISSING_DATE_SENTINEL
    )


def with_application_credit_ratio(previous_applications: DataFrame) -> DataFrame:
    """Add ``app_credit_perc``, the ratio of the requested amount to the granted amount."""
    return previous_applications.withColumn(
        "app_credit_perc", ratio("amt_application", "amt_credit")
    )


def build_previous_application_features(
    previous_applications: DataFrame, vocabularies: Vocabularies
) -> DataFrame:
    """Aggregate past applications to this lender into ``prev_*``, ``approved_*``, ``refused_*``."""
    return rollup(
        with_application_credit_ratio(previous_applications),
        APPLICANT_KEY,
        build_segment_aggregates(PREVIOUS_SPEC, PREVIOUS_SEGMENTS),
        build_indicator_aggregates(vocabularies["previous_application"], "prev"),
    )


def build_pos_cash_features(
    balances: DataFrame, vocabularies: Vocabularies
) -> DataFrame:
    """Build ``pos_*`` recency, delinquency and status features for point-of-sale and cash loans."""
    shares = build_indicator_aggregates(vocabularies["pos_cash_balance"], "pos")
    return rollup(
        balances,
        APPLICANT_KEY,
        build_aggregates(POS_CASH_SPEC, "pos"),
        shares,
        build_count_aggregate("pos"),
    )


def with_payment_measures(payments: DataFrame) -> DataFrame:
    """Add the payment ratio, shortfall, days past due (dpd) and days before due (dbd)."""
    return payments.withColumns(
        {
            "payment_perc": ratio("amt_payment", "amt_instalment"),
            "payment_diff": difference("amt_instalment", "amt_payment"),
            "dpd": positive_part("days_entry_payment", "days_instalment"),
            "dbd": positive_part("days_instalment", "days_entry_payment"),
        }
    )


def build_installment_features(
    payments: DataFrame, spec: Mapping = INSTALLMENT_SPEC
) -> DataFrame:
    """Build ``instal_*`` features for the completeness and timeliness of instalment payments."""
    measures = with_payment_measures(payments)
    return rollup(
        measures,
        APPLICANT_KEY,
        build_aggregates(spec, "instal"),
        build_count_aggregate("instal"),
    )


def get_card_measure_columns(statements: DataFrame) -> list[str]:
    """Return the numeric card statement columns, excluding the keys."""
    return numeric_columns(statements, exclude=(APPLICANT_KEY, LOAN_KEY))


def build_credit_card_features(
    statements: DataFrame, vocabularies: Vocabularies
) -> DataFrame:
    """Build ``cc_*`` features by applying ``CARD_STATISTICS`` to every card measure and status."""
    return rollup(
        statements,
        APPLICANT_KEY,
        build_aggregates(
            dict.fromkeys(get_card_measure_columns(statements), CARD_STATISTICS), "cc"
        ),
        build_indicator_aggregates(
            vocabularies["credit_card_balance"], "cc", CARD_STATISTICS
        ),
        build_count_aggregate("cc"),
    )
