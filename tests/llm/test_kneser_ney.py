"""Test sharded Kneser-Ney perplexities against a recursive in-memory reference implementation."""

import math
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import expr, lit

from riskloom.llm import labelled
from riskloom.llm.kneser_ney import KneserNeyModel, NgramSettings
from riskloom.llm.perplexity_filter import evaluate_perplexity_filter
from riskloom.llm.queries import perplexity_quality
from riskloom.llm.smoothing import FALLBACK_DISCOUNTS, ContextShard, ModelSummary
from riskloom.sources.tables import read_table
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text, words_of
from tests.support import assert_rows, sample_dir

TRUSTED = [*((n, generate_text(n, 300)) for n in range(30)), *EDGE_CASE_ROWS[:10]]


class ReferenceKneserNey:
    """Interpolated modified Kneser-Ney, with the three special tokens represented as integers."""

    START, END, UNKNOWN = range(3)

    def __init__(self, texts, settings):
        self.known = {word for text in texts for word in self.plain_words(text)}
        self.order = settings.order
        counts = Counter(ngram for text in texts for ngram in self.ngrams(text))
        self.followers = defaultdict(dict)
        self.discounts = {}
        for length in range(self.order, 0, -1):
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            self.discounts[length] = self.estimate(Counter(counts.values()))
            counts = Counter(ngram[1:] for ngram in counts)

    @staticmethod
    def plain_words(text):
        return [
            word.replace("İ", "i").lower().strip(".,;:\"'()") for word in words_of(text)
        ]

    @staticmethod
    def estimate(n):
        if not all(n[count] for count in (1, 2, 3, 4)):
            return FALLBACK_DISCOUNTS
        discounts = [
            c - (c + 1) * n[1] / (n[1] + 2 * n[2]) * n[c + 1] / n[c] for c in (1, 2, 3)
        ]
        return [0, *discounts] if min(discounts) > 0 else FALLBACK_DISCOUNTS

    def ngrams(self, text):
        words = [
            word if word in self.known else self.UNKNOWN
            for word in self.plain_words(text)
        ]
        padded = [*[self.START] * (self.order - 1), *words, self.END]
        return [tuple(padded[n : n + self.order]) for n in range(len(words) + 1)]

    def probability(self, ngram):
        if not ngram:
            return 1 / (len(self.known) + 2)
        followers = self.followers.get(ngram[:-1])
        discounts = self.discounts[len(ngram)]
        if not followers:
            return self.probability(ngram[1:])
        count = followers.get(ngram[-1], 0)
        backoff_mass = sum(discounts[min(c, 3)] for c in followers.values())
        discounted_count = count - discounts[min(count, 3)]
        return (discounted_count + backoff_mass * self.probability(ngram[1:])) / sum(
            followers.values()
        )

    def perplexity(self, texts):
        counts = Counter(ngram for text in texts for ngram in self.ngrams(text))
        nll = -sum(
            count * math.log(self.probability(ngram)) for ngram, count in counts.items()
        )
        return math.exp(nll / counts.total())


@pytest.fixture(scope="module")
def model(spark):
    return KneserNeyModel.fit(documents(spark, TRUSTED))


@pytest.mark.parametrize(
    "settings",
    [
        NgramSettings(2, 100, 1_500),
        NgramSettings(3, 60, 700),
        NgramSettings(4, 400, 2_000),
    ],
    ids=str,
)
def test_perplexities_match_reference(spark, small_blocks, settings):
    rows = [*((n, generate_text(n, 80)) for n in range(25, 40)), *EDGE_CASE_ROWS]
    reference = ReferenceKneserNey([text for _, text in TRUSTED], settings)
    context = reference.ngrams(generate_text(1))[5][:-1]
    vocabulary = [*reference.known, ReferenceKneserNey.END, ReferenceKneserNey.UNKNOWN]
    assert sum(
        reference.probability((*context, word)) for word in vocabulary
    ) == pytest.approx(1)

    fitted = KneserNeyModel.fit(documents(spark, TRUSTED), settings)
    actual = fitted.perplexities(documents(spark, rows)).select("doc_id", "perplexity")
    expected = {
        n: reference.perplexity(t for doc_id, t in rows if doc_id == n)
        for n in dict(rows)
    }
    assert fitted.sharding.shards > 4
    assert dict(actual.collect()) == pytest.approx(expected, rel=1e-5)


def test_perplexity_is_independent_of_sharding_and_pass_count(spark, model):
    docs = documents(
        spark,
        [
            (2**62, generate_text(7, 90)),
            (-5, generate_text(99, 90) + " unheard of"),
            *EDGE_CASE_ROWS,
        ],
    )
    all_rare_model = KneserNeyModel.fit(
        documents(spark, TRUSTED), NgramSettings(3, 3, 9_000)
    )
    expected = dict(model.perplexities(docs).drop("n_predicted").collect())
    actual = dict(
        all_rare_model.perplexities(docs, passes=1).drop("n_predicted").collect()
    )
    assert len(all_rare_model.sharding.rare_shards) > 1
    assert actual == pytest.approx(expected, rel=1e-5)


def test_skewed_context_is_scored_across_multiple_tasks(spark, small_blocks):
    rows = [(n, "la " * 300 + generate_text(n, 300)) for n in range(30)]
    settings = NgramSettings(words_per_shard=2_000)
    fitted = KneserNeyModel.fit(documents(spark, rows), settings)
    reference = ReferenceKneserNey(dict(rows).values(), settings)
    assert fitted.load.max() == 299
    scored = fitted.perplexities(documents(spark, rows[:9]), words_per_task=500)
    actual = dict(scored.drop("n_predicted").collect())
    assert actual == pytest.approx(
        {n: reference.perplexity([t]) for n, t in rows[:9]}, rel=1e-5
    )


def test_shard_memory_per_ngram_is_bounded():
    num_ngrams = 300_000
    unit_counts = np.ones(60_000, np.int64)
    ngrams = np.random.default_rng(0).integers(
        3, len(unit_counts), (3, num_ngrams), np.uint64
    )
    discounts = np.array([FALLBACK_DISCOUNTS] * 4)
    shard = ContextShard(
        ModelSummary(discounts, unit_counts, unit_counts, unit_counts / 2, np.ones(5))
    )
    tracemalloc.start()
    try:
        shard.add(ngrams, np.ones(num_ngrams, np.int64))
        seen, unseen = (
            shard.interpolate(queries[:, :999])[0] for queries in (ngrams, ngrams[::-1])
        )
        allocated_bytes, _ = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert seen.min() > 0.25 and unseen.max() < 1e-4
    assert allocated_bytes < 50 * num_ngrams


def test_filter_keeps_lowest_perplexity_fraction_per_language(spark, model):
    # Perplexity increases with the number of trailing out-of-vocabulary words.
    rows = [(n, generate_text(500) + " qqq" * n) for n in range(30)] + [
        (n, "") for n in range(30, 35)
    ]
    languages = expr("get(array('aa', 'bb', NULL, 'tied'), int(doc_id / 10))")
    docs = documents(spark, rows * 2).withColumn("lang", languages)
    evaluated = evaluate_perplexity_filter(docs, model, kept_share=0.7)
    assert_rows(evaluated.select("doc_id", "kept"), [(n, n % 10 < 7) for n, _ in rows])
    assert evaluated.where("kept != (perplexity <= threshold)").isEmpty()


def test_handles_empty_input(spark, model):
    empty_df = documents(spark, []).withColumn("lang", lit("aa"))
    assert evaluate_perplexity_filter(empty_df, model).isEmpty()
    empty_model_scores = KneserNeyModel.fit(empty_df).perplexities(
        documents(spark, EDGE_CASE_ROWS)
    )
    assert empty_model_scores.select("perplexity").distinct().count() == 1


@pytest.mark.parametrize("limit", [0, 10])
def test_filters_documents_by_id_with_and_without_broadcast(spark, monkeypatch, limit):
    monkeypatch.setattr(labelled, "MAX_BROADCAST_IDS", limit)
    ids_df = documents(spark, [(1, ""), (1, ""), (None, ""), (77, "")])
    actual = labelled.filter_documents_by_id(documents(spark, TRUSTED), ids_df)
    assert_rows(actual.select("doc_id"), [(1,)])


def test_filter_keeps_good_held_out_documents_and_drops_most_junk(spark):
    docs, labels = (
        read_table(spark, sample_dir("sf0.1"), t) for t in ("documents", "labels")
    )
    training_docs = labelled.filter_documents_by_id(
        docs, labels.where("quality = 1 AND doc_id % 2 = 0")
    )
    evaluated = evaluate_perplexity_filter(
        docs.where("doc_id % 2 = 1"), KneserNeyModel.fit(training_docs)
    )
    retention_rates = (
        evaluated.join(labels, "doc_id").toPandas().groupby("quality").kept.mean()
    )
    assert retention_rates[1] > 0.99 and retention_rates[0] < 0.4


def test_filter_keeps_90_percent_of_sample_per_language(spark, sample):
    evaluated = perplexity_quality(spark, sample).toPandas()
    assert evaluated.groupby("lang").kept.mean().between(0.9, 0.91).all()
