"""Features derived from the loan application table."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from riskloom.functions.arithmetic import ratio, smoothed_ratio
from riskloom.functions.sqltext import literal, quote
from riskloom.operators.clean import exclude_value, nan_to_null, sentinel_to_null
from riskloom.operators.columns import (
    matching_columns,
    numeric_columns,
    text_columns,
    with_expressions,
)
from riskloom.operators.encode import (
    MAX_CATEGORIES,
    Vocabulary,
    apply_codes,
    codes_of,
    first_appearances,
    one_hot,
    with_mapped,
)
from riskloom.operators.quantiles import group_median
from riskloom.operators.rowwise import with_row_statistics
from riskloom.runtime import run_concurrently
from riskloom.sources.raw_tables import APPLICANT_KEY, LABEL, MISSING_DATE_SENTINEL
from riskloom.sources.scratch import materialize

# Distinguishes training from new applications after a union. Not a model feature.
SOURCE_COLUMN = "source"

BINARY_COLUMNS = ("code_gender", "flag_own_car", "flag_own_realty")
EXTERNAL_SCORES = ("ext_source_1", "ext_source_2", "ext_source_3")
CONTACT_FLAGS = (
    "flag_mobil",
    "flag_emp_phone",
    "flag_work_phone",
    "flag_cont_mobile",
    "flag_phone",
    "flag_email",
)
KEPT_DOCUMENT_FLAG = "flag_document_3"


def filter_valid_applications(applications: DataFrame) -> DataFrame:
    """Drop the few applications whose gender is ``XNA`` (not available)."""
    return exclude_value(applications, "code_gender", "XNA")


def nullify_placeholder_dates(applications: DataFrame) -> DataFrame:
    """Replace the missing-date sentinel in ``days_employed`` with null."""
    return sentinel_to_null(applications, ["days_employed"], MISSING_DATE_SENTINEL)


def get_numeric_features(applications: DataFrame) -> list[str]:
    """Return the numeric feature columns, excluding the applicant key and the label."""
    return numeric_columns(applications, exclude=(APPLICANT_KEY, LABEL))


def get_categorical_columns(applications: DataFrame) -> list[str]:
    """Return the string columns to one-hot encode. Binary columns are label-encoded instead."""
    return text_columns(applications, exclude=(SOURCE_COLUMN, *BINARY_COLUMNS))


def _build_ratio_features() -> dict[str, Column]:
    return {
        "new_credit_to_annuity_ratio": ratio("amt_credit", "amt_annuity"),
        "new_credit_to_goods_ratio": ratio("amt_credit", "amt_goods_price"),
        "new_inc_per_chld": smoothed_ratio("amt_income_total", "cnt_children"),
        "new_employ_to_birth_ratio": ratio("days_employed", "days_birth"),
        "new_annuity_to_income_ratio": smoothed_ratio(
            "amt_annuity", "amt_income_total"
        ),
        "new_car_to_birth_ratio": ratio("own_car_age", "days_birth"),
        "new_car_to_employ_ratio": ratio("own_car_age", "days_employed"),
        "new_phone_to_birth_ratio": ratio("days_last_phone_change", "days_birth"),
        "new_phone_to_birth_ratio_employer": ratio(
            "days_last_phone_change", "days_employed"
        ),
        "new_credit_to_income_ratio": ratio("amt_credit", "amt_income_total"),
    }


@dataclass(frozen=True)
class ApplicationEncoder:
    """Encodings and statistics fitted on training applications. Applying them needs no shuffle."""

    codes: Mapping[str, list[str]]
    vocabulary: Vocabulary
    income_by_organization: Mapping[str, float]
    typical_score_spread: float | None

    @classmethod
    def fit(
        cls, applications: DataFrame, max_categories: int = MAX_CATEGORIES
    ) -> ApplicationEncoder:
        """Fit category encodings, median incomes and the mean external-score standard deviation.

        The medians take one pass over the applications, and everything else shares a second pass.
        """
        valid_df = filter_valid_applications(applications)
        spark = applications.sparkSession
        categorical_cols = get_categorical_columns(valid_df)
        string_cols = [*BINARY_COLUMNS, *categorical_cols]
        score_std_df = with_row_statistics(
            valid_df.select(APPLICANT_KEY, *map(quote, string_cols), *EXTERNAL_SCORES),
            {"spread": ("std", EXTERNAL_SCORES)},
        ).withColumn("spreads", expr("int(spread IS NOT NULL)"))

        def fit_encodings() -> list:
            category_stats = materialize(
                first_appearances(
                    score_std_df, string_cols, APPLICANT_KEY, ["spread", "spreads"]
                )
            )
            tasks = (
                category_stats.filter(col("column_name").isin(*BINARY_COLUMNS)).collect,
                lambda: Vocabulary.fit(
                    valid_df,
                    categorical_cols,
                    max_categories=max_categories,
                    seen=category_stats,
                ),
            )
            return run_concurrently(spark, tasks)

        def compute_median_incomes() -> dict[str, float]:
            medians = group_median(valid_df, "organization_type", "amt_income_total")
            rows = medians.filter("median IS NOT NULL").collect()
            return {row.organization_type: row.median for row in sorted(rows)}

        (binary_stats, vocabulary), incomes = run_concurrently(
            spark, (fit_encodings, compute_median_incomes)
        )
        # The groups of any single column, including null, count each application exactly once.
        std_rows = [
            row
            for row in binary_stats
            if row.column_name == string_cols[0] and row.spreads
        ]
        count = sum(row.spreads for row in std_rows)
        mean_std = (
            sum(sorted(row.spread for row in std_rows)) / count if count else None
        )
        return cls(
            codes_of(binary_stats, BINARY_COLUMNS), vocabulary, incomes, mean_std
        )

    @classmethod
    def from_dict(cls, data: Mapping) -> ApplicationEncoder:
        """Deserialize an encoder from the output of ``dataclasses.asdict``."""
        return cls(**{**data, "vocabulary": Vocabulary.from_dict(data["vocabulary"])})

    def transform(
        self, applications: DataFrame, unseen_count_col: str | None = None
    ) -> DataFrame:
        """Clean applications, add the 16 ``new_*`` features and encode the categorical columns.

        ``unseen_count_col`` names an extra column counting each row's categories unseen in training.
        """
        cleaned_df = nullify_placeholder_dates(
            nan_to_null(filter_valid_applications(applications))
        )
        document_cols = matching_columns(cleaned_df.columns, "flag_document_")
        derived_df = with_row_statistics(
            cleaned_df.withColumns(_build_ratio_features()),
            {
                "new_doc_ind_kurt": ("kurtosis", document_cols),
                "new_live_ind_sum": ("sum", CONTACT_FLAGS),
                "new_sources_prod": ("product", EXTERNAL_SCORES),
                "new_ext_sources_mean": ("mean", EXTERNAL_SCORES),
                "new_scores_std": ("std", EXTERNAL_SCORES),
            },
        )
        incomes = self.income_by_organization
        features_df = with_expressions(
            with_mapped(
                derived_df, "organization_type", incomes, "new_inc_by_org", "double"
            ),
            {
                "new_live_ind_sum": "CAST(new_live_ind_sum AS BIGINT)",
                "new_scores_std": f"coalesce(new_scores_std, {literal(self.typical_score_spread)})",
            },
            drop=set(document_cols) - {KEPT_DOCUMENT_FLAG},
        )
        return one_hot(
            apply_codes(features_df, self.codes), self.vocabulary, unseen_count_col
        )
