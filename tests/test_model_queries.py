"""Tests that model queries score the expected rows and meet a single external score baseline."""

from math import exp

import numpy as np
import pytest
from riskloom.plans import load_expected_sql
from riskloom.plans.models import queries
from riskloom.sources.tables import read_table
from tests.support import connect_duckdb, pairwise_auc, sample_dir

ACCEPTED_ROWS_SQL = f"({load_expected_sql('loading', 'accepted_rows')})"
VALID_APPLICANT_FILTER = "code_gender IS DISTINCT FROM 'XNA'"


def _stored_features_sql(condition, lookup_time):
    return f"""(
        SELECT sk_id_curr, target, ext_source_2, event_timestamp AS found
        FROM (SELECT DISTINCT sk_id_curr FROM applicant_snapshots WHERE event_timestamp {condition})
        LEFT JOIN (FROM applicant_snapshots WHERE event_timestamp
                   BETWEEN TIMESTAMP '{lookup_time}' - INTERVAL 3650 DAY AND '{lookup_time}') USING (sk_id_curr)
        QUALIFY row_number() OVER (PARTITION BY sk_id_curr ORDER BY found DESC, created DESC) = 1
    )"""


@pytest.fixture(scope="module")
def large():
    """Return the path to a sample large enough to evaluate the holdout splits."""
    return sample_dir("sf0.1")


def _join_to_inputs(result_df, data_dir, source, join_key):
    """Join the result to its input rows, asserting that their keys match one-to-one."""
    with connect_duckdb(data_dir) as connection:
        input_pdf = connection.sql(f"FROM {source}").df()
    scores_pdf = result_df.toPandas()
    assert sorted(scores_pdf[join_key]) == sorted(input_pdf[join_key])
    return scores_pdf.merge(
        input_pdf, on=join_key, suffixes=("", "_input")
    ).sort_values(join_key)


def _assert_auc_meets_baseline(pdf):
    assert pdf.probability.between(0, 1).all()
    eval_splits = [
        split
        for name, split in pdf.groupby("split")
        if name != "score" and len(split) >= 500
    ]
    assert eval_splits
    for split in eval_splits:
        baseline_auc = pairwise_auc(split.target, 1 - split.ext_source_2.fillna(0.5))
        assert pairwise_auc(split.target, split.probability) >= baseline_auc - 0.02
        assert split.probability.mean() == pytest.approx(split.target.mean(), abs=0.1)


def _assert_last_tenth_is_validation(pdf):
    is_labelled = pdf.target_input.isin([0, 1])
    train_count = 9 * is_labelled.sum() // 10
    validation_count = is_labelled.sum() - train_count
    assert (
        list(pdf.split[is_labelled])
        == ["train"] * train_count + ["validation"] * validation_count
    )
    assert set(pdf.split[~is_labelled]) <= {"score"}


def _assert_plausible(pdf):
    assert len(pdf) >= 500
    assert pdf.target.between(0, 1).all()
    assert 0 < pdf.target.mean() < 0.2
    assert pdf.target.corr(pdf.ext_source_2) < 0


def test_holdout_split(spark, data_dir):
    labelled_source = "application_train WHERE target IN (0, 1)"
    pdf = _join_to_inputs(
        queries.holdout_split(spark, data_dir), data_dir, labelled_source, "sk_id_curr"
    )
    for name, fraction in {"test": 0.25, "validation": 0.075}.items():
        tolerance = 4 * np.sqrt(len(pdf) * fraction * (1 - fraction))
        assert (pdf.split == name).sum() == pytest.approx(
            len(pdf) * fraction, abs=tolerance
        )


def test_logistic_baseline_fit(spark, data_dir):
    weights = dict(queries.logistic_baseline_fit(spark, data_dir).collect())
    with connect_duckdb(data_dir) as connection:
        pdf = connection.sql(
            "SELECT *, days_birth / -25000 AS age, 1 AS intercept"
            " FROM application_train WHERE target IN (0, 1)"
        ).df()
    inputs = pdf[list(weights)].fillna(0.5).clip(0, 1).to_numpy()
    coefficients = np.array(list(weights.values()))
    errors = 1 / (1 + np.exp(-inputs @ coefficients)) - pdf.target.to_numpy()
    assert errors @ inputs / len(pdf) + 0.001 * coefficients == pytest.approx(
        np.zeros(5), abs=1e-10
    )
