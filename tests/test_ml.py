"""Tests for scaling, splits, metrics and model training on synthetic data with a known signal."""

import tracemalloc
from dataclasses import replace
from math import exp, inf, log, nan

import numpy as np
import pandas as pd
import pytest

from riskloom.ml import network_training
from riskloom.ml.logistic import fit_logistic
from riskloom.ml.matrix import FeatureMatrix
from riskloom.ml.network import Network
from riskloom.ml.network_model import NetworkModel
from riskloom.ml.network_training import NetworkSettings, NetworkTrainer
from riskloom.ml.scaling import FeatureStats, Scaler
from riskloom.ml.splits import filter_split, split_by_hash, split_in_order
from riskloom.sources.scratch import materialize
from riskloom.sources.tables import create_local_df
from tests.support import pairwise_auc, pandas_to_rows

FEATURES = ["a", "b", "noise"]
SMALL_NETWORK = NetworkSettings(
    hidden=(32, 16), dropout=0.1, learning_rate=0.02, shards=4
)


@pytest.fixture(scope="module")
def planted(spark):
    """Synthetic data with an XNOR signal in ``a`` and ``b`` that a linear model cannot fit."""
    rng = np.random.default_rng(3)
    pdf = pd.DataFrame(rng.random((6000, 3)), columns=FEATURES)
    probability = np.where((pdf.a > 0.4) == (pdf.b > 0.4), 0.85, 0.05)
    pdf["y"] = (rng.random(len(pdf)) < probability).astype(int)
    pdf["noise"] = pdf.noise.mask(pdf.noise < 0.2).mask(pdf.noise > 0.99, inf)
    schema = "id long, a double, b double, noise double, y int"
    return materialize(
        split_by_hash(
            create_local_df(spark, pandas_to_rows(pdf.reset_index()), schema), "id"
        )
    )


def _held_out_auc(scores_df):
    test_pdf = filter_split(scores_df, "test").toPandas()
    return pairwise_auc(test_pdf.y, test_pdf.probability)


def test_scaler_imputes_then_clips_then_scales(spark, tmp_path):
    schema = "plain double, infinite double, both double, constant double, empty double"
    rows = [
        (1.0, 0.0, inf, 0.1, None),
        (3.0, inf, -inf, 0.1, nan),
        (nan, None, None, None, None),
    ]
    train_df = create_local_df(spark, rows, schema)
    Scaler.fit(FeatureMatrix.of(train_df, train_df.columns)).save(
        spark, str(tmp_path / "scaler.json")
    )
    scaler = Scaler.load(spark, str(tmp_path / "scaler.json"))

    rows.append((5.0, -inf, 5e10, 7.0, 7.0))
    expected = [
        (0, 0, 1, 0, 0),
        (1, 1, 0, 0, 0),
        (0.5, 1, 0.5, 0, 0),
        (2, -1, 0.75, 0, 0),
    ]
    assert scaler.transform(create_local_df(spark, rows, schema)).collect() == expected
    np.testing.assert_array_equal(scaler.apply(np.array(rows, dtype=float)), expected)


def test_hash_split_has_expected_proportions_and_stable_assignments(spark):
    all_splits = dict(split_by_hash(spark.range(20_000), "id").collect())
    proportions = pd.Series(all_splits).value_counts(normalize=True).to_dict()
    assert proportions == pytest.approx(
        {"train": 0.675, "test": 0.25, "validation": 0.075}, abs=0.01
    )
    subset_splits = dict(
        split_by_hash(spark.range(0, 20_000, 7).repartition(5), "id").collect()
    )
    assert subset_splits.items() <= all_splits.items()


@pytest.mark.parametrize(
    ("labelled", "training"), [(0, 0), (1, 0), (10, 9), (19, 17), (200, 180)]
)
def test_ordered_split_holds_out_last_tenth(spark, labelled, training):
    df = spark.range(labelled + 2).selectExpr(
        "id", "CASE id WHEN 0 THEN NULL WHEN 1 THEN 2 ELSE id % 2 END AS y"
    )
    splits = [row.split for row in sorted(split_in_order(df, "y", "id").collect())]
    assert splits == ["score"] * 2 + ["train"] * training + ["validation"] * (
        labelled - training
    )


@pytest.mark.parametrize("label", ["y", "int(a > 0.5)"], ids=["noisy", "separable"])
def test_logistic_fit_converges_to_zero_gradient(planted, label):
    df = planted.selectExpr("a", "b", "1D AS one", f"{label} AS y")
    weights = np.array(
        list(fit_logistic(df, ["a", "b", "one"], "y", penalty=0.0005).values())
    )
    *columns, labels = df.toPandas().to_numpy().T
    errors = 1 / (1 + np.exp(-weights @ columns)) - labels
    assert np.mean(columns * errors, axis=1) + 0.001 * weights == pytest.approx(
        0, abs=1e-10
    )


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = Network.blank((3, 5, 4, 3), np.float64)
    network.parameters[:] = rng.normal(size=network.parameters.size)
    inputs = rng.normal(size=(9, 3))
    labels = rng.integers(0, 2, 9)

    def evaluate(delta):
        perturbed_network = Network(network.widths, network.parameters + delta)
        return perturbed_network.backpropagate(
            inputs, labels, 0.3, np.random.default_rng(1)
        )

    deltas = 1e-6 * np.eye(network.parameters.size)
    numerical_gradient = [
        (evaluate(delta)[0] - evaluate(-delta)[0]) / 2e-6 for delta in deltas
    ]
    np.testing.assert_allclose(evaluate(0)[1], numerical_gradient, atol=1e-6)


def test_network_learns_and_scores_match_after_reload_and_repartition(
    spark, planted, tmp_path
):
    model = NetworkModel.fit(
        FeatureMatrix.of(filter_split(planted, "train"), FEATURES), "y", SMALL_NETWORK
    )
    assert _held_out_auc(model.score(planted)) > 0.85
    model.save(spark, str(tmp_path))
    loaded_model = NetworkModel.load(spark, str(tmp_path))
    rescored_df = loaded_model.score(planted.repartition(13))
    assert sorted(rescored_df.collect()) == sorted(model.score(planted).collect())
    with pytest.raises(ValueError, match="lacks the columns: noise"):
        loaded_model.score(planted.drop("noise"))


def test_network_learns_over_multiple_rounds_with_executor_side_averaging(
    planted, monkeypatch
):
    monkeypatch.setattr(network_training, "AVERAGING_FAN_IN", 2)
    matrix = FeatureMatrix.of(filter_split(planted, "train"), FEATURES)
    model = NetworkModel.fit(matrix, "y", replace(SMALL_NETWORK, shard_rows=400))
    assert _held_out_auc(model.score(planted)) > 0.85


@pytest.mark.parametrize(
    ("rows", "shards", "shard_rows", "steps"),
    [(120, 4, 9_999, 3), (6_000, 20, 9_999, 30), (6_000, 2, 1_000, 300)],
)
def test_epoch_is_one_pass_with_one_task_per_shard(
    planted, rows, shards, shard_rows, steps
):
    settings = replace(
        SMALL_NETWORK, batch_size=10, shards=shards, shard_rows=shard_rows
    )
    trainer = NetworkTrainer(
        FeatureMatrix.of(planted.limit(rows), FEATURES), "y", settings
    )
    trainer.run_epoch()
    assert trainer.steps == steps


def test_training_rounds_do_not_collect_parameters_to_driver(planted):
    settings = replace(SMALL_NETWORK, hidden=(500, 500), shards=2, shard_rows=40)
    trainer = NetworkTrainer(
        FeatureMatrix.of(planted.limit(240), FEATURES), "y", settings
    )
    tracemalloc.start()
    try:
        trainer.run_epoch()
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert trainer.steps == 6
    assert peak_bytes < trainer.network().parameters.nbytes


def test_inputs_are_not_rescaled_each_epoch(planted):
    trainer = NetworkTrainer(FeatureMatrix.of(planted, FEATURES), "y", SMALL_NETWORK)
    scaler, trainer.scaler = trainer.scaler, None
    for _ in range(SMALL_NETWORK.epochs):
        trainer.run_epoch()
    assert _held_out_auc(NetworkModel(scaler, trainer.network()).score(planted)) > 0.85


def test_batch_norm_statistics_use_rows_from_all_rounds(planted):
    settings = replace(SMALL_NETWORK, shards=2, shard_rows=500)
    trainer = NetworkTrainer(FeatureMatrix.of(planted, FEATURES), "y", settings)
    actual = trainer.network()
    expected = Network(actual.widths, actual.parameters.astype(float))
    expected.measure_statistics(
        trainer.scaler.apply(planted.toPandas()[FEATURES].to_numpy())
    )
    np.testing.assert_allclose(
        actual.parameters, expected.parameters, rtol=1e-3, atol=1e-10
    )


def test_fixed_weights_give_expected_scores_within_and_beyond_training_range(spark):
    network = Network.blank((1, 2, 1))
    hidden1, hidden2, output = network.layers
    hidden1.weights[:], hidden1.bias[:], hidden1.slope[:] = [[1, -1]], [0, 1], 0.5
    hidden2.weights[:], hidden2.mean[:], hidden2.variance[:] = [[1], [1]], 1, 3.999
    hidden2.scale[:], hidden2.shift[:], output.weights[:], output.bias[:] = (
        4,
        1,
        0.5,
        -1,
    )
    # The inputs scale to 1, 3 and 5, giving sums of 1, 2 and 3, which normalise to 1, 3 and 5.
    model = NetworkModel(Scaler((FeatureStats("x", 2, 0, 5.0, 0.0, 10.0),)), network)
    scores = (
        model.score(create_local_df(spark, zip([10, 30, 50]), "x int"))
        .toPandas()
        .probability
    )
    assert list(scores) == pytest.approx(
        [1 / (1 + exp(-logit)) for logit in (-0.5, 0.5, 1.5)]
    )


def test_training_without_labels_fails(planted):
    with pytest.raises(ValueError, match="no labelled rows"):
        NetworkModel.fit(FeatureMatrix.of(planted.limit(0), FEATURES), "y")
