"""Test quality statistics against reference counts, and the line model against brute force."""

from collections import Counter
from itertools import pairwise, product

import numpy as np
import pandas as pd
import pytest

from riskloom.llm.crf import LinearChainCRF
from riskloom.llm.quality_rules import (
    UNTRAINED_LINE_MODEL,
    fit_line_model,
    evaluate_document_quality,
)
from riskloom.llm.queries import line_quality
from riskloom.sources.tables import create_local_df, read_table
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text, words_of
from tests.support import assert_rows, sample_dir

BASE_COLUMNS = (
    "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
)


def _reference_statistics(doc_id, text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    ngrams = [tuple(words[n : n + 8]) for n in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            n + k
            for n, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for k in range(8)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 20 or 100 * n_repeat_words > 30 * len(words)
    n_dup_lines = len(lines) - len(set(lines))
    return (
        doc_id,
        len(words),
        len("".join(words)),
        n_symbols,
        n_dup_lines,
        n_repeat_words,
        failed,
    )


def _path_score(model, features, labels):
    return features @ model.weights @ labels + sum(
        model.transitions[p] for p in pairwise(labels)
    )


def test_statistics_match_reference(spark, small_blocks):
    passage = generate_text(50, 9)
    four_words = "a b c d"
    texts = [
        f"{generate_text(n, 3 * n)} {passage}\n#<é>\n{passage}\n#<é>" for n in range(30)
    ]
    # Matching n-grams that cross document boundaries or occur in separate documents are not repeats.
    rows = [*enumerate([*texts, *[four_words] * 9, *[passage] * 9]), *EDGE_CASE_ROWS]
    expected = [_reference_statistics(*row) for row in rows]
    assert_rows(
        evaluate_document_quality(documents(spark, rows, 1)).select(BASE_COLUMNS),
        expected,
    )
    assert_rows(
        evaluate_document_quality(documents(spark, EDGE_CASE_ROWS[:3], 3)).select(
            "kept"
        ),
        [(False,)] * 3,
    )
    assert evaluate_document_quality(documents(spark, [])).isEmpty()


@pytest.mark.parametrize("seed", range(20))
def test_viterbi_matches_brute_force(seed):
    rng = np.random.default_rng(seed)
    model = LinearChainCRF(rng.normal(size=3), rng.normal(size=(2, 2)))
    features = rng.normal(size=(16, 3))
    bounds = np.array([0, 0, 1, 9, 16])
    decoded = model.decode(features, bounds)
    for start, end in pairwise(bounds):
        paths = product((0, 1), repeat=end - start)
        best_path = max(
            paths, key=lambda labels: _path_score(model, features[start:end], labels)
        )
        assert tuple(decoded[start:end]) == best_path


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(3, 5, 2))
    labels = rng.integers(0, 2, (3, 5))
    params = rng.normal(size=6)

    def loss(values):
        model = LinearChainCRF(values[:2], values[2:].reshape(2, 2))
        total = 0
        for sequence, true_labels in zip(features, labels):
            scores = [
                _path_score(model, sequence, path) for path in product((0, 1), repeat=5)
            ]
            total += np.logaddexp.reduce(scores) - _path_score(
                model, sequence, true_labels
            )
        return total

    actual = LinearChainCRF(params[:2], params[2:].reshape(2, 2)).gradients(
        features, labels
    )
    expected = [
        (loss(params + step) - loss(params - step)) / 2e-6 for step in 1e-6 * np.eye(6)
    ]
    np.testing.assert_allclose(
        [*actual["weights"], *actual["transitions"].flat], expected, atol=1e-6
    )


def test_filters_documents_by_content_share(spark):
    # Synthetic page boilerplate.
    menu = "Home | Shop | Sign in"
    footer = "Copyright 2020 Nobody. All rights reserved."
    body = generate_text(1, 40).replace("\n", " ")
    links = "\n".join(
        f"{word} | page{n} | more{n}"
        for n, word in enumerate(generate_text(2, 30).split())
    )
    rows = [(1, f"{menu}\n\n{body}\n{footer}"), (2, f"{body}\n{links}")]
    article, listing = sorted(
        evaluate_document_quality(documents(spark, rows)).collect()
    )
    assert (article.kept, article.boilerplate_lines) == (True, [0, 3])
    assert article.content_share == len(body.replace(" ", "")) / article.word_chars
    assert (listing.base_failed, listing.kept) == (False, False)


def test_training_overrides_default_weights(spark):
    # In this synthetic corpus, the uppercase documents are labelled high quality.
    rows = [
        (n, generate_text(n).upper() if n % 2 else generate_text(n)) for n in range(400)
    ]
    labels = create_local_df(
        spark, [(n, n % 2) for n in range(300)], "doc_id long, quality int"
    )
    docs = documents(spark, rows)
    held_out = evaluate_document_quality(
        docs.where("doc_id >= 300"), fit_line_model(docs, labels)
    )
    assert_rows(
        held_out.select("doc_id", "kept"), [(n, n % 2 == 1) for n in range(300, 400)]
    )
    assert fit_line_model(docs, labels.where("quality = 1")) is UNTRAINED_LINE_MODEL
    assert fit_line_model(docs.limit(0), labels) is UNTRAINED_LINE_MODEL


def test_training_on_blank_texts_leaves_weights_unchanged(spark):
    labels = create_local_df(spark, [(1, 0), (2, 1)], "doc_id long, quality int")
    model = fit_line_model(documents(spark, [(1, None), (2, " ")]), labels)
    np.testing.assert_array_equal(model.weights, UNTRAINED_LINE_MODEL.weights)


def test_held_out_predictions_match_labels(spark):
    docs, labels = (
        read_table(spark, sample_dir("sf0.1"), t) for t in ("documents", "labels")
    )
    model = fit_line_model(docs, labels.where("doc_id % 2 = 0"))
    evaluated = (
        evaluate_document_quality(docs.where("doc_id % 2 = 1"), model)
        .join(labels, "doc_id")
        .toPandas()
    )
    evaluated = evaluated[~evaluated.base_failed]
    assert evaluated.kept[evaluated.quality == 1].mean() > 0.99
    assert evaluated.kept[evaluated.quality == 0].mean() < 0.02


def test_sample_statistics_match_reference(spark, sample):
    docs = pd.read_parquet(f"{sample}/documents.parquet")
    assert_rows(
        line_quality(spark, sample).select(BASE_COLUMNS),
        map(_reference_statistics, docs.doc_id, docs.text),
    )
