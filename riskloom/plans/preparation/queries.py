"""Prepare the raw tables: cleaning, encoding, row numbering and unions."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from riskloom.features.application import (
    SOURCE_COLUMN,
    get_categorical_columns,
    filter_valid_applications,
)
from riskloom.features.history import (
    PREVIOUS_DAY_COLUMNS,
    clean_previous_days,
    with_application_credit_ratio,
)
from riskloom.functions.arithmetic import ratio
from riskloom.functions.clock import EventClock
from riskloom.functions.sqltext import literal, quote_all
from riskloom.operators.clean import drop_incomplete, nan_to_null
from riskloom.operators.columns import text_columns
from riskloom.operators.sequence import add_sequence, add_unique_id, head
from riskloom.plans.calendar import LOAD_TIME
from riskloom.sources.csv import write_csv
from riskloom.sources.raw_tables import APPLICANT_KEY, LOAN_KEY, TRAINING_TABLES
from riskloom.sources.scratch import create_scratch_folder
from riskloom.sources.tables import (
    read_table,
    read_tables,
    sql_query,
    with_row_position_hash,
    write_parquet,
)

PREVIEW_ROWS = 10_000

MAIN_FORM_COLUMNS = """
    sk_id_curr target name_contract_type code_gender flag_own_car flag_own_realty cnt_children
    amt_income_total amt_credit amt_annuity amt_goods_price name_type_suite name_income_type
    name_education_type name_family_status name_housing_type days_birth days_employed own_car_age
    occupation_type weekday_appr_process_start organization_type ext_source_1 ext_source_2
    ext_source_3 fondkapremont_mode housetype_mode totalarea_mode wallsmaterial_mode
    emergencystate_mode days_last_phone_change flag_document_3 amt_req_credit_bureau_year
""".split()


def complete_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the applications that have no missing values in any column."""
    applications = read_table(spark, data_dir, "application_train")
    return drop_incomplete(applications).select(*MAIN_FORM_COLUMNS)


def previous_days_cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five day columns of previous applications, with sentinel values set to null."""
    previous = read_table(spark, data_dir, "previous_application")
    return clean_previous_days(previous).select(
        LOAN_KEY, APPLICANT_KEY, *PREVIOUS_DAY_COLUMNS
    )


def csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip previous applications through CSV, including a ratio that can be infinite."""
    previous = with_application_credit_ratio(
        nan_to_null(read_table(spark, data_dir, "previous_application"))
    )
    return write_csv(previous, f"{create_scratch_folder(spark)}/previous_application")


def payment_sequence_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number all payments consecutively, with event times that decrease by one second per row."""
    payments = read_table(spark, data_dir, "installments_payments")
    order_by = [
        *(APPLICANT_KEY, LOAN_KEY, "num_instalment_number", "num_instalment_version"),
        *("days_instalment", "days_entry_payment", "amt_instalment", "amt_payment"),
    ]
    # Break ties with the row position hash, so large sets of duplicates are spread across tasks.
    numbered = add_sequence(
        with_row_position_hash(payments, "address"), "seq", [*order_by, "address"]
    )
    event_time = EventClock(timedelta(seconds=-1)).event_time(LOAD_TIME, col("seq"))
    return numbered.select(
        "seq", *payments.columns, event_time.alias("event_timestamp")
    )


def unique_row_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a unique row ID to the monthly bureau balances, which have no primary key."""
    return add_unique_id(read_table(spark, data_dir, "bureau_balance"), "row_id")


def debug_first_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the first 10,000 monthly POS and cash loan balances in key order."""
    order_by = [
        APPLICANT_KEY,
        LOAN_KEY,
        "months_balance",
        "name_contract_status",
        "sk_dpd",
        "sk_dpd_def",
    ]
    return head(read_table(spark, data_dir, "pos_cash_balance"), PREVIEW_ROWS, order_by)


def sql_event_time_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive event times from row numbers using SQL over a view of the numbered applications."""
    applications = read_table(spark, data_dir, "application_train")
    query = f"""
        SELECT row_index, sk_id_curr, target, code_gender, amt_income_total,
               CAST({literal(LOAD_TIME)} AS DATE) AS created_date,
               {literal(LOAD_TIME)} - INTERVAL 1 MINUTE * row_index AS event_timestamp
        FROM numbered_applications"""
    numbered = add_sequence(applications, "row_index", [APPLICANT_KEY], start=0)
    return sql_query(spark, query, numbered_applications=numbered)
