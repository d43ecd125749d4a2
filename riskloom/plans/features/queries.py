"""Applicant features: the wide table, its individual feature blocks, and additional rollups."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from riskloom.features import behaviour, history
from riskloom.features.application import (
    EXTERNAL_SCORES,
    BINARY_COLUMNS,
    ApplicationEncoder,
)
from riskloom.features.incremental import IncrementalRollup
from riskloom.functions.names import normalize_name
from riskloom.operators.columns import matching_columns, stack_column_groups
from riskloom.operators.joins import assemble
from riskloom.operators.rollup import (
    category_shares,
    rollup,
    build_count_aggregate,
    build_aggregates,
)
from riskloom.sources.raw_tables import (
    ALL_TABLES,
    APPLICANT_KEY,
    LABEL,
    TRAINING_TABLES,
)
from riskloom.sources.scratch import create_scratch_folder
from riskloom.sources.tables import read_table, read_tables

HEADLINE_FEATURES = """
    new_credit_to_annuity_ratio
    buro_days_credit_mean buro_days_credit_var buro_amt_credit_sum_debt_sum buro_amt_annuity_max
    buro_months_balance_min_min buro_months_balance_max_max buro_months_balance_size_sum
    active_amt_credit_sum_sum active_months_balance_size_mean
    closed_days_credit_var closed_amt_credit_sum_sum
    prev_amt_annuity_mean prev_app_credit_perc_max prev_cnt_payment_sum
    approved_amt_credit_max approved_days_decision_mean
    refused_app_credit_perc_mean refused_cnt_payment_sum
    pos_months_balance_max pos_sk_dpd_mean pos_count
    instal_num_instalment_version_nunique instal_dpd_max instal_dbd_std instal_payment_perc_mean
    instal_payment_perc_var instal_payment_diff_min instal_amt_payment_sum instal_count
    cc_amt_balance_mean cc_amt_balance_var cc_amt_drawings_atm_current_sum cc_sk_dpd_max cc_count
""".split()

DERIVED_FORM_FEATURES = """
    new_credit_to_annuity_ratio new_credit_to_goods_ratio new_doc_ind_kurt new_live_ind_sum
    new_inc_per_chld new_inc_by_org new_employ_to_birth_ratio new_annuity_to_income_ratio
    new_sources_prod new_ext_sources_mean new_scores_std new_car_to_birth_ratio
    new_car_to_employ_ratio new_phone_to_birth_ratio new_phone_to_birth_ratio_employer
    new_credit_to_income_ratio
""".split()


def _declared_indicators(table: str) -> list[str]:
    """Return the indicator names for a history table's declared statuses and for missing status."""
    ((column, statuses),) = history.DECLARED_STATUSES[table].items()
    return [normalize_name(f"{column}_{status}") for status in (*statuses, "nan")]


def _unpivot_segments(
    features: DataFrame,
    spec: Mapping[str, Sequence[str]],
    segments: Sequence[str],
    status_column: str,
    share_columns: Sequence[str],
) -> DataFrame:
    """Unpivot a feature block to one row per applicant and segment.

    The first segment covers all rows and carries the share columns; the others each cover a status.
    """
    overall_segment = segments[0]
    column_groups = {
        segment: {
            **{name: f"{segment}_{name}" for name in build_aggregates(spec)},
            **{
                name: (
                    f"{overall_segment}_{name}" if segment == overall_segment else None
                )
                for name in share_columns
            },
            "weight": (
                None
                if segment == overall_segment
                else f"{overall_segment}_{status_column}_{segment}_mean"
            ),
        }
        for segment in segments
    }
    unpivoted = stack_column_groups(features, [APPLICANT_KEY], "segment", column_groups)
    return unpivoted.filter("weight IS NULL OR weight > 0").drop("weight")


def application_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned and encoded application columns with the 16 derived features."""
    applications = read_table(spark, data_dir, "application_train")
    features = ApplicationEncoder.fit(applications).transform(applications)
    return features.select(
        *(APPLICANT_KEY, LABEL, *BINARY_COLUMNS, "cnt_children"),
        *("amt_income_total", "amt_credit", "amt_annuity", "amt_goods_price"),
        *("days_birth", "days_employed", "own_car_age", *EXTERNAL_SCORES),
        *("days_last_phone_change", "flag_document_3", *DERIVED_FORM_FEATURES),
    )


def bureau_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate credits at other lenders per applicant and segment: all, active and closed."""
    tables = read_tables(spark, data_dir, ["bureau", "bureau_balance"])
    features = history.build_bureau_features(
        *tables.values(), history.fit_vocabularies(tables)
    )
    share_columns = [f"{name}_mean" for name in _declared_indicators("bureau")]
    share_columns += [
        f"{name}_mean_mean" for name in _declared_indicators("bureau_balance")
    ]
    segments = list(history.BUREAU_SEGMENTS)
    return _unpivot_segments(
        features, history.BUREAU_SPEC, segments, "credit_active", share_columns
    )


def previous_application_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate previous applications per applicant and segment: all, approved and refused."""
    tables = read_tables(spark, data_dir, ["previous_application"])
    features = history.build_previous_application_features(
        *tables.values(), history.fit_vocabularies(tables)
    )
    share_columns = [
        f"{name}_mean" for name in _declared_indicators("previous_application")
    ]
    spec = history.PREVIOUS_SPEC
    segments = list(history.PREVIOUS_SEGMENTS)
    return _unpivot_segments(
        features, spec, segments, "name_contract_status", share_columns
    )


def pos_cash_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recency, days past due and status shares of each applicant's POS and cash loans."""
    tables = read_tables(spark, data_dir, ["pos_cash_balance"])
    features = history.build_pos_cash_features(
        *tables.values(), history.fit_vocabularies(tables)
    )
    share_columns = (
        f"pos_{name}_mean" for name in _declared_indicators("pos_cash_balance")
    )
    return features.select(
        APPLICANT_KEY,
        *build_aggregates(history.POS_CASH_SPEC, "pos"),
        *share_columns,
        "pos_count",
    )


def installment_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate payment ratio, shortfall, days past due and days before due per applicant."""
    return history.build_installment_features(
        read_table(spark, data_dir, "installments_payments")
    )


def credit_card_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate card measures and statuses per applicant and statistic: max, mean, sum, variance."""
    statements = read_table(spark, data_dir, "credit_card_balance")
    vocabularies = history.fit_vocabularies({"credit_card_balance": statements})
    columns = [
        *history.get_card_measure_columns(statements),
        *_declared_indicators("credit_card_balance"),
    ]
    column_groups = {
        statistic: {
            **{f"cc_{c}": f"cc_{c}_{statistic}" for c in columns},
            "cc_count": "cc_count",
        }
        for statistic in history.CARD_STATISTICS
    }
    features = history.build_credit_card_features(statements, vocabularies)
    return stack_column_groups(features, [APPLICANT_KEY], "statistic", column_groups)


def customer_order_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the nested, segmented rollup to the TPC-H schema: line items to orders to customers."""
    table_names = ["customer", "orders", "lineitem"]
    customers, orders, line_items = read_tables(spark, data_dir, table_names).values()
    quantities = line_items.withColumnRenamed("l_quantity", "quantity")
    per_order = rollup(
        quantities.withColumnRenamed("l_orderkey", "o_orderkey"),
        "o_orderkey",
        {"lines": "count(1)"},
        build_aggregates({"quantity": ["mean"]}),
    )
    enriched_orders = assemble(orders, [per_order], "o_orderkey").withColumnsRenamed(
        {"o_custkey": "c_custkey", "o_totalprice": "totalprice"}
    )
    spec = {
        "totalprice": ["mean", "sum", "var"],
        "lines": ["sum"],
        "quantity_mean": ["mean"],
    }
    segments = {
        "ord": None,
        "open": "o_orderstatus = 'O'",
        "done": "o_orderstatus = 'F'",
    }
    per_customer = rollup(
        enriched_orders,
        "c_custkey",
        *(
            build_count_aggregate(prefix, where) | build_aggregates(spec, prefix, where)
            for prefix, where in segments.items()
        ),
        {"ord_open_share": f"count_if({segments['open']}) / count(1)"},
    )
    return assemble(customers.select("c_custkey"), [per_customer], "c_custkey")


def previous_category_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each applicant's share of previous applications per observed category."""
    return category_shares(
        read_table(spark, data_dir, "previous_application"), APPLICANT_KEY
    )


def bureau_category_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each applicant's shares by credit status, currency, type and monthly status."""
    tables = read_tables(spark, data_dir, ["bureau", "bureau_balance"])
    return behaviour.compute_bureau_shares(*tables.values())


def loan_repayment_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate payments per loan, then loans per applicant."""
    tables = read_tables(
        spark, data_dir, ["previous_application", "installments_payments"]
    )
    return behaviour.aggregate_loan_repayment(*tables.values())


def installment_recency_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute payment features over lookback windows of six months, one year and two years."""
    return behaviour.aggregate_recent_payments(
        read_table(spark, data_dir, "installments_payments")
    )


def payment_history_at_decision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the applicant's payment history as of each previous application's decision date."""
    tables = read_tables(
        spark, data_dir, ["previous_application", "installments_payments"]
    )
    return behaviour.aggregate_payments_before_decision(*tables.values())


def current_card_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each applicant's card balance, limit and utilisation from the latest statements."""
    return behaviour.compute_card_exposure(
        read_table(spark, data_dir, "credit_card_balance")
    )


def incremental_installment_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored payment features after an initial load and two monthly increments."""
    payments = history.with_payment_measures(
        read_table(spark, data_dir, "installments_payments")
    )
    spec = {
        "num_instalment_version": ["nunique"],
        "dpd": ["max", "mean", "sum"],
        "amt_payment": ["min", "max", "mean", "sum", "std"],
    }
    batch_filters = {
        "first-load": "days_entry_payment IS NULL OR days_entry_payment <= -60",
        "month-before-last": "days_entry_payment BETWEEN -59 AND -30",
        "last-month": "days_entry_payment > -30",
    }
    incremental_rollup = IncrementalRollup(
        spark, create_scratch_folder(spark), APPLICANT_KEY, spec, "instal"
    )
    for batch_id, predicate in batch_filters.items():
        incremental_rollup.apply(payments.filter(predicate), batch_id)
    return incremental_rollup.read()
