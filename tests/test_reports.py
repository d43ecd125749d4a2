"""Tests for behaviour features, audits and reports against hand-calculated results."""

from math import inf, nan

from riskloom.features import audit, behaviour
from riskloom.operators.profile import compare_profiles, control_totals
from riskloom.sources.raw_tables import HISTORY_TABLES
from riskloom.sources.tables import create_local_df
from tests.support import assert_rows


def _make_payments(spark):
    """Create instalments for loan 10 (4 days late, early, unpaid) and loan 11 (10 days late)."""
    rows = [
        (10, 1, -500, -496, 100.0, 100.0),
        (10, 1, -200, -205, 100.0, 60.0),
        (10, 1, -30, None, 100.0, None),
        (11, 1, -100, -90, 50.0, 50.0),
    ]
    schema = (
        "sk_id_prev long, sk_id_curr long, days_instalment int, days_entry_payment int,"
        " amt_instalment double, amt_payment double"
    )
    return create_local_df(spark, rows, schema)


def _create_previous_applications(spark):
    rows = [(10, 1, -600), (11, 1, -131), (12, 1, -90), (13, 1, -89), (14, 2, -5)]
    return create_local_df(
        spark, rows, "sk_id_prev long, sk_id_curr long, days_decision int"
    )


def test_loans_are_weighted_equally_regardless_of_length(spark):
    repayment_df = behaviour.aggregate_loan_repayment(
        _create_previous_applications(spark), _make_payments(spark)
    )
    assert_rows(
        repayment_df, [(1, 4, 2, 2.0, 7.0, 2 / 3, 1.0, 210.0), (2, 1, 0, *[None] * 5)]
    )


def test_recent_payments_are_windowed_by_due_date(spark):
    recent_df = behaviour.aggregate_recent_payments(
        _make_payments(spark), windows=(29, 30, 200)
    )
    last30 = (1, 0.0, 0.0, 0.0, 100.0)
    last200 = (3, 10.0, 10 / 3, 110.0, 250.0)
    assert_rows(recent_df, [(1, *[None] * 5, *last30, *last200)])


def test_payment_history_includes_only_payments_before_decision_date(spark):
    history_df = behaviour.aggregate_payments_before_decision(
        _create_previous_applications(spark), _make_payments(spark)
    )
    no_history = (0, 0, 0, None, None)
    expected = [
        (11, 1, 2, 1, 2, 4, 2.0),
        (12, 1, 2, 1, 1, 4, 2.0),
        (13, 1, 3, 2, 2, 10, 14 / 3),
    ]
    assert_rows(history_df, [(10, 1, *no_history), *expected, (14, 2, *no_history)])


def test_card_exposure_uses_latest_statement_per_card(spark):
    rows = [
        (1, 10, -2, 900.0, 1000.0),
        (1, 10, -1, 100.0, 1000.0),
        (1, 11, -7, 200.0, nan),
    ]
    rows += [(1, 11, None, 5.0, 5.0), (2, 12, -3, 50.0, 0.0)]
    schema = (
        "sk_id_curr long, sk_id_prev long, months_balance int, amt_balance double,"
        " amt_credit_limit_actual double"
    )
    exposure_df = behaviour.compute_card_exposure(create_local_df(spark, rows, schema))
    assert_rows(
        exposure_df, [(1, 2, -1, 300.0, 1000.0, 0.3), (2, 1, -3, 50.0, 0.0, inf)]
    )


def test_monthly_status_shares_are_computed_per_credit_before_averaging(spark):
    credit_rows = [(10, 1, "Active"), (11, 1, "Active"), (12, 1, None)]
    bureau_df = create_local_df(
        spark, credit_rows, "sk_id_bureau long, sk_id_curr long, state string"
    )
    balance_rows = [(10, "0"), (10, "0"), (10, "0"), (10, "C"), (11, "C")]
    balances_df = create_local_df(
        spark, balance_rows, "sk_id_bureau long, status string"
    )
    expected = [("state", "Active", 2 / 3), ("state", "nan", 1 / 3)]
    expected += [("status", "0", 3 / 8), ("status", "C", 5 / 8)]
    assert_rows(
        behaviour.compute_bureau_shares(bureau_df, balances_df).drop("sk_id_curr"),
        expected,
    )


def _create_related_tables(spark):
    applications_df = create_local_df(
        spark, [(1, 1), (2, 0), (3, 1), (4, None)], "sk_id_curr long, target int"
    )
    bureau_rows = [(1, 10), (1, 10), (1, 11), (9, 12), (None, 13)]
    bureau_df = create_local_df(
        spark, bureau_rows, "sk_id_curr long, sk_id_bureau long"
    )
    tables = dict.fromkeys(HISTORY_TABLES, bureau_df.limit(0))
    tables["bureau_balance"] = create_local_df(
        spark, zip([99, 10]), "sk_id_bureau long"
    )
    return tables | {
        "application_train": applications_df,
        "application_test": applications_df,
        "bureau": bureau_df,
    }


def test_coverage_groups_applicants_by_available_history(spark):
    tables = _create_related_tables(spark)
    coverage_df = audit.compute_history_coverage(tables["application_train"], tables)
    assert_rows(
        coverage_df, [(True, *[False] * 4, 1, 1, 1.0), (*[False] * 5, 3, 2, 0.5)]
    )


def test_audit_counts_duplicate_null_and_orphan_keys(spark):
    expected = {name: (0, 0, 0, 0, 0, None, 0) for name in HISTORY_TABLES}
    expected |= {
        "bureau": (5, 1, 1, 1, 2, 1, 3),
        "bureau_balance": (2, 0, 0, 1, 2, 10, 1),
    }
    audit_df = audit.audit_history_keys(_create_related_tables(spark))
    assert_rows(audit_df, [(name, *metrics) for name, metrics in expected.items()])


def test_profile_comparison_counts_values_outside_training_range(spark):
    train_df = create_local_df(spark, zip([1.0, 3.0, nan, None]), "x double")
    test_df = create_local_df(spark, zip([0.0, 3.0, 4.0, 5.0, None]), "x double")
    assert_rows(
        compare_profiles(train_df, test_df, ["x"]), [("x", 0.5, 0.2, 2.0, 3.0, 1, 2)]
    )


def test_control_totals_sum_finite_absolute_values_and_count_code_points(spark):
    rows = [(-2.0, "é😀"), (inf, None), (nan, " "), (3.0, "")]
    df = create_local_df(spark, rows, "x double, s string")
    numeric_totals = (4, 3, -2.0, inf, 5.0, None)
    string_totals = (4, 3, None, None, None, 3)
    assert_rows(
        control_totals(df),
        [("x", "double", *numeric_totals), ("s", "string", *string_totals)],
    )
