"""The recurrent network computes correct gradients and detects toxic words anywhere in a text."""

import random
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from riskloom.llm.labelled import LabelledSample, collect_labelled_sample
from riskloom.llm.queries import toxicity_scores
from riskloom.llm.recurrent import ForwardPass, init_weights
from riskloom.llm.toxicity import (
    ToxicityModel,
    ToxicitySettings,
    fit_toxicity,
    score_toxicity,
)
from riskloom.llm.word_features import WordTable
from riskloom.sources.tables import create_local_df, read_table
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text
from tests.support import assert_rows, pairwise_auc, sample_dir

LABELS_SCHEMA = "doc_id long, toxic int"
SMALL_WINDOW_SETTINGS = ToxicitySettings(window_words=32, stride_words=24)
# Synthetic insults with a common stem.
INSULTS = ["grumk", "grumker", "grumkish", "grumks"]


def _generate_toxic_text(seed, insults=INSULTS):
    rng = random.Random(seed)
    words = generate_text(seed, 60).split()
    for _ in range(3):
        words.insert(rng.randrange(len(words)), rng.choice(insults))
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_text(n, 60) if n % 4 else _generate_toxic_text(n))
        for n in range(240)
    ]
    labels = create_local_df(
        spark, [(n, int(n % 4 == 0)) for n, _ in rows], LABELS_SCHEMA
    )
    return fit_toxicity(documents(spark, rows), labels, settings=SMALL_WINDOW_SETTINGS)


@pytest.fixture
def network():
    rng = np.random.default_rng(0)
    weights = {
        name: rng.normal(size=w.shape) for name, w in init_weights(3, 2, rng).items()
    }
    return weights, rng.normal(size=(5, 3, 4)), np.arange(5)[:, None] < [5, 3, 1, 4]


def test_gradients_match_finite_differences(network):
    weights, inputs, mask = network
    logit_grads = np.array([1.0, -2.0, 0.5, 3.0])
    weight_grads, input_grads = ForwardPass(weights, inputs, mask).gradients(
        logit_grads
    )
    for values, grads in [
        (inputs, input_grads),
        *((weights[name], weight_grads[name]) for name in weights),
    ]:
        for index in np.ndindex(values.shape):
            outputs = []
            for step in (1e-6, -2e-6, 1e-6):
                values[index] += step
                outputs.append(ForwardPass(weights, inputs, mask).logits @ logit_grads)
            assert grads[index] == pytest.approx(
                (outputs[0] - outputs[1]) / 2e-6, abs=1e-6
            )


def test_logits_ignore_padding_and_depend_on_input_order(network):
    weights, inputs, mask = network
    padded_logits = ForwardPass(weights, inputs, mask).logits
    assert ForwardPass(weights, inputs[:3], mask[:3]).logits[1] == pytest.approx(
        padded_logits[1]
    )
    assert ForwardPass(weights, inputs[::-1], mask).logits[0] != pytest.approx(
        padded_logits[0]
    )


def test_generalizes_to_unseen_texts_and_inflections(model):
    toxic_texts = [
        _generate_toxic_text(n, ["GRUMKING!", "grumkery"]) for n in range(500, 540)
    ]
    assert model.scores(pa.array(toxic_texts)).min() > 0.3
    assert (
        model.scores(
            pa.array([generate_text(n, n - 499) for n in range(500, 640)])
        ).max()
        < 0.3
    )


def test_learns_rare_out_of_vocabulary_insult():
    # Two synthetic words that share no letters with the generated text; only the first is an insult.
    rare_words = pa.array(["xqwy", "hjck"])
    texts = [
        (
            f"{generate_text(n, 20)} {rare_words[n % 2]}"
            if n < 10
            else generate_text(n, 20)
        )
        for n in range(200)
    ]
    fitted = ToxicityModel.train(
        LabelledSample(pa.array(texts), 1 - np.arange(200) % 2),
        SMALL_WINDOW_SETTINGS,
        odds=1,
    )
    hashes, _ = next(WordTable.of(rare_words).hashed_features())
    assert not np.isin(hashes, fitted.vocabulary).any()
    toxic_score, clean_score = fitted.scores(rare_words)
    assert toxic_score > clean_score + 0.1


@pytest.mark.parametrize("place", [0, 23, 32, 9_000, 20_000])
def test_detects_toxic_span_anywhere_in_long_text(model, place):
    words = generate_text(7, 20_000).split()
    words_with_insults = [*words[:place], *INSULTS[:2], *words[place:]]
    clean_score, toxic_score = model.scores(
        pa.array([" ".join(words), " ".join(words_with_insults)])
    )
    assert clean_score < 0.3 < toxic_score


def test_reloaded_model_gives_same_scores_on_edge_cases(
    spark, model, small_blocks, tmp_path
):
    model.save(spark, str(tmp_path / "model.npz"))
    loaded = ToxicityModel.load(spark, str(tmp_path / "model.npz"))
    rows = [*EDGE_CASE_ROWS, (1, _generate_toxic_text(900))]
    scored = score_toxicity(documents(spark, rows), loaded).toPandas()
    expected = model.scores(pa.array([text or "" for _, text in rows]))
    assert sorted(scored.score) == pytest.approx(sorted(expected), abs=1e-5)
    assert list(expected[:3]) == [0, 0, 0]
    assert list(scored.doc_id[scored.predicted == 1]) == [1]
    assert score_toxicity(documents(spark, []), loaded).isEmpty()


@pytest.mark.parametrize(
    "labels", [[], [(1, 0)], [(2, 1)], [(1, None), (None, 1)]], ids=str
)
def test_predicts_non_toxic_without_toxic_training_text(spark, labels):
    docs = documents(spark, [(1, generate_text(1)), (2, None)])
    fitted = fit_toxicity(
        docs,
        create_local_df(spark, labels, LABELS_SCHEMA),
        settings=SMALL_WINDOW_SETTINGS,
    )
    assert_rows(score_toxicity(docs, fitted).select("predicted"), [(0,), (0,)])


def test_labelled_sample_respects_limits_and_is_independent_of_partitioning(spark):
    rows = [
        (0, generate_text(0, 9_000)),
        *((n, generate_text(n, 20)) for n in range(1, 200)),
    ]
    labels = create_local_df(
        spark, [(n, int(n < 8)) for n, _ in rows] * 2, LABELS_SCHEMA
    )
    baseline, repartitioned, byte_limited = (
        collect_labelled_sample(
            documents(spark, rows, partitions), labels, "toxic", 40, max_bytes
        )
        for partitions, max_bytes in ((1, 9_000), (5, 9_000), (1, 1_000))
    )
    assert baseline.texts == repartitioned.texts and set(baseline.texts.tolist()) < set(
        dict(rows).values()
    )
    assert np.bincount(baseline.labels).tolist() == [20, 7]
    assert 800 < len("".join(byte_limited.texts.tolist()).encode()) <= 1_000


def test_false_positive_rate_is_low_when_both_classes_are_downsampled(spark):
    # The texts are independent of their labels, so the only signal is the 5% toxic class prior.
    rows = [(n, generate_text(n, 20)) for n in range(1_000)]
    labels = create_local_df(
        spark, [(n, int(n % 20 == 0)) for n, _ in rows], LABELS_SCHEMA
    )
    settings = replace(
        SMALL_WINDOW_SETTINGS, max_documents=80, epochs=1, steps_per_epoch=15
    )
    fitted = fit_toxicity(documents(spark, rows), labels, settings=settings)
    scores = fitted.scores(
        pa.array([generate_text(n, 20) for n in range(1_000, 1_200)])
    )
    assert (scores >= 0.3).mean() < 0.02


def test_output_bias_reflects_prior_odds_of_all_labelled_documents(spark):
    rows = [
        (n, generate_text(n, 60) if n % 10 else _generate_toxic_text(n))
        for n in range(300)
    ]
    docs = documents(spark, rows)
    label_rows = [(n, int(n % 10 == 0)) for n, _ in rows]
    labels = create_local_df(
        spark,
        [*label_rows, (0, 0), (0, 1), (1, None), (None, 1), (999, 1)],
        LABELS_SCHEMA,
    )
    settings = replace(SMALL_WINDOW_SETTINGS, max_documents=40, epochs=1)
    sample = collect_labelled_sample(
        docs, labels, "toxic", settings.max_documents, settings.max_bytes
    )
    assert np.bincount(sample.labels).tolist() == [20, 20]
    balanced_bias = ToxicityModel.train(sample, settings, odds=1).weights["output_bias"]
    fitted_bias = fit_toxicity(docs, labels, settings=settings).weights["output_bias"]
    assert fitted_bias - balanced_bias == pytest.approx(np.log(30 / 270), abs=1e-5)


def test_held_out_accuracy_on_sample_data(spark):
    labels = read_table(spark, sample_dir("sf0.1"), "labels")
    scored = (
        toxicity_scores(spark, sample_dir("sf0.1")).join(labels, "doc_id").toPandas()
    )
    held_out = scored[scored.held_out]
    assert 0.2 < len(held_out) / len(scored) < 0.3
    # Some low-quality documents are labelled toxic but no longer contain any toxic words.
    high_quality = held_out[held_out.quality == 1]
    assert pairwise_auc(high_quality.toxic, high_quality.score) > 0.995
    assert held_out.predicted[held_out.toxic == 1].mean() > 0.93
    assert held_out.predicted[held_out.toxic == 0].mean() < 0.02
