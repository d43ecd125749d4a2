"""Schemas and Parquet/CSV readers for the lender's raw tables."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from riskloom.operators.columns import require_columns
from riskloom.runtime import run_concurrently
from riskloom.sources.csv import read_csv_columns
from riskloom.sources.tables import read_tables

APPLICANT_KEY = "sk_id_curr"
CREDIT_KEY = "sk_id_bureau"
LOAN_KEY = "sk_id_prev"
LABEL = "target"

# Sentinel value for a missing date in the day-offset columns.
MISSING_DATE_SENTINEL = 365243

HISTORY_TABLES = (
    "bureau",
    "bureau_balance",
    "previous_application",
    "pos_cash_balance",
    "installments_payments",
    "credit_card_balance",
)
TRAINING_TABLES = ("application_train", *HISTORY_TABLES)
ALL_TABLES = ("application_train", "application_test", *HISTORY_TABLES)

_ID = LongType()
_INT = IntegerType()
_REAL = DoubleType()
_TEXT = StringType()

_BUILDING_MEASURES = (
    "apartments basementarea years_beginexpluatation years_build commonarea elevators entrances"
    " floorsmax floorsmin landarea livingapartments livingarea nonlivingapartments nonlivingarea"
).split()
_ENQUIRY_PERIODS = ("hour", "day", "week", "mon", "qrt", "year")


def _schema(*column_groups: tuple[DataType, str]) -> StructType:
    """Build a schema from (data type, space-separated column names) pairs."""
    return StructType(
        [
            StructField(name, dtype)
            for dtype, names in column_groups
            for name in names.split()
        ]
    )


_APPLICATION = _schema(
    (_ID, APPLICANT_KEY),
    (_INT, LABEL),
    (_TEXT, "name_contract_type code_gender flag_own_car flag_own_realty"),
    (_INT, "cnt_children"),
    (_REAL, "amt_income_total amt_credit amt_annuity amt_goods_price"),
    (_TEXT, "name_type_suite name_income_type name_education_type name_family_status"),
    (_TEXT, "name_housing_type"),
    (_REAL, "region_population_relative"),
    (_INT, "days_birth days_employed"),
    (_REAL, "days_registration"),
    (_INT, "days_id_publish"),
    (_REAL, "own_car_age"),
    (
        _INT,
        "flag_mobil flag_emp_phone flag_work_phone flag_cont_mobile flag_phone flag_email",
    ),
    (_TEXT, "occupation_type"),
    (_REAL, "cnt_fam_members"),
    (_INT, "region_rating_client region_rating_client_w_city"),
    (_TEXT, "weekday_appr_process_start"),
    (_INT, "hour_appr_process_start"),
    (
        _INT,
        "reg_region_not_live_region reg_region_not_work_region live_region_not_work_region",
    ),
    (_INT, "reg_city_not_live_city reg_city_not_work_city live_city_not_work_city"),
    (_TEXT, "organization_type"),
    (_REAL, "ext_source_1 ext_source_2 ext_source_3"),
    *(
        (_REAL, f"{name}_{stat}")
        for stat in ("avg", "mode", "medi")
        for name in _BUILDING_MEASURES
    ),
    (_TEXT, "fondkapremont_mode housetype_mode"),
    (_REAL, "totalarea_mode"),
    (_TEXT, "wallsmaterial_mode emergencystate_mode"),
    (_REAL, "obs_30_cnt_social_circle def_30_cnt_social_circle"),
    (_REAL, "obs_60_cnt_social_circle def_60_cnt_social_circle days_last_phone_change"),
    *((_INT, f"flag_document_{number}") for number in range(2, 22)),
    *((_REAL, f"amt_req_credit_bureau_{period}") for period in _ENQUIRY_PERIODS),
)

SCHEMAS = {
    "application_train": _APPLICATION,
    "application_test": StructType(
        [field for field in _APPLICATION if field.name != LABEL]
    ),
    "bureau": _schema(
        (_ID, f"{CREDIT_KEY} {APPLICANT_KEY}"),
        (_TEXT, "credit_active credit_currency"),
        (_INT, "days_credit credit_day_overdue"),
        (_REAL, "days_credit_enddate amt_credit_max_overdue"),
        (_INT, "cnt_credit_prolong"),
        (
            _REAL,
            "amt_credit_sum amt_credit_sum_debt amt_credit_sum_limit amt_credit_sum_overdue",
        ),
        (_TEXT, "credit_type"),
        (_INT, "days_credit_update"),
        (_REAL, "amt_annuity"),
    ),
    "bureau_balance": _schema(
        (_ID, CREDIT_KEY), (_INT, "months_balance"), (_TEXT, "status")
    ),
    "previous_application": _schema(
        (_ID, f"{LOAN_KEY} {APPLICANT_KEY}"),
        (_TEXT, "name_contract_type name_contract_status code_reject_reason"),
        (
            _REAL,
            "amt_annuity amt_application amt_credit amt_down_payment amt_goods_price",
        ),
        (_INT, "hour_appr_process_start"),
        (_REAL, "rate_down_payment"),
        (_INT, "days_decision"),
        (_REAL, "cnt_payment"),
        (
            _TEXT,
            "weekday_appr_process_start flag_last_appl_per_contract name_cash_loan_purpose",
        ),
        (
            _TEXT,
            "name_payment_type name_type_suite name_client_type name_goods_category",
        ),
        (_TEXT, "name_portfolio name_product_type channel_type name_seller_industry"),
        (_TEXT, "name_yield_group product_combination"),
        (
            _REAL,
            "days_first_drawing days_first_due days_last_due_1st_version days_last_due",
        ),
        (_REAL, "days_termination"),
    ),
    "pos_cash_balance": _schema(
        (_ID, f"{LOAN_KEY} {APPLICANT_KEY}"),
        (_INT, "months_balance"),
        (_TEXT, "name_contract_status"),
        (_INT, "sk_dpd sk_dpd_def"),
    ),
    "installments_payments": _schema(
        (_ID, f"{LOAN_KEY} {APPLICANT_KEY}"),
        (
            _INT,
            "num_instalment_version num_instalment_number days_instalment days_entry_payment",
        ),
        (_REAL, "amt_instalment amt_payment"),
    ),
    "credit_card_balance": _schema(
        (_ID, f"{LOAN_KEY} {APPLICANT_KEY}"),
        (_INT, "months_balance"),
        (_REAL, "amt_balance amt_credit_limit_actual amt_drawings_atm_current"),
        (
            _REAL,
            "amt_drawings_current amt_drawings_other_current amt_drawings_pos_current",
        ),
        (
            _REAL,
            "amt_inst_min_regularity amt_payment_current amt_payment_total_current",
        ),
        (_REAL, "amt_receivable_principal amt_recivable amt_total_receivable"),
        (
            _REAL,
            "cnt_drawings_atm_current cnt_drawings_current cnt_drawings_other_current",
        ),
        (_REAL, "cnt_drawings_pos_current cnt_instalment_mature_cum"),
        (_TEXT, "name_contract_status"),
        (_INT, "sk_dpd sk_dpd_def"),
    ),
}


def read_raw_csv(
    spark: SparkSession,
    paths: Mapping[str, str],
    multi_line: Collection[str] | None = None,
) -> dict[str, DataFrame]:
    """Read ``{table: CSV file or directory}`` with the declared schemas.

    ``multi_line`` lists the tables with embedded line breaks, avoiding a scan to detect them.
    Large files are split across tasks, which requires a shuffle for multiline tables.
    """

    def read_csv_table(name: str) -> DataFrame:
        is_multiline = None if multi_line is None else name in multi_line
        return read_csv_columns(spark, paths[name], SCHEMAS[name], is_multiline)

    return dict(
        zip(
            paths,
            run_concurrently(spark, (partial(read_csv_table, name) for name in paths)),
        )
    )


def read_raw_tables(
    spark: SparkSession,
    folder: str,
    names: Sequence[str],
    file_format: str = "parquet",
    multi_line: Collection[str] | None = None,
) -> dict[str, DataFrame]:
    """Read each table in ``names`` from ``NAME.parquet``, or ``NAME.csv`` via ``read_raw_csv``."""
    if file_format == "parquet":
        return read_tables(spark, folder, names)
    if file_format != "csv":
        raise ValueError(f"raw tables are parquet or csv, not {file_format}")
    return read_raw_csv(
        spark, {name: f"{folder}/{name}.csv" for name in names}, multi_line
    )


def require_raw_tables(tables: Mapping[str, DataFrame], names: Sequence[str]) -> None:
    """Raise an error if a table in ``names`` is missing or lacks any of its declared columns."""
    missing_tables = [name for name in names if name not in tables]
    if missing_tables:
        raise ValueError(f"missing input tables: {', '.join(missing_tables)}")
    for name in names:
        require_columns(tables[name], SCHEMAS[name].names, name)
