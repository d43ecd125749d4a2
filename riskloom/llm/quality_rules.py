"""Filter documents using basic text statistics and line-level boilerplate detection."""

from __future__ import annotations

import string
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from riskloom.llm import ragged
from riskloom.llm.crf import LinearChainCRF
from riskloom.llm.labelled import collect_labelled_sample
from riskloom.llm.texts import (
    BLOCK_BYTES,
    build_byte_mask,
    map_texts,
    factorize,
    split_words,
    to_arrow_strings,
    get_utf8_buffers,
)

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 8
# Legal and site navigation phrases, and the maximum line length (in words) to check for them.
BOILERPLATE_PATTERN = (
    "all rights reserved|copyright|©|licensed under|privacy policy|terms of (use|service)"
    "|cookies|sign in|log in|subscribe|click here|skip to|read more"
)
_MAX_BOILERPLATE_WORDS = 20
# Line features and their initial weights; positive weights favour content over boilerplate.
LINE_FEATURES = {
    "constant": 0.0,
    "log_words": 0.6,
    "ends_sentence": 1.5,
    "capital_share": -4.0,
    "symbol_density": -5.0,
    "letterless_word_share": -4.0,
    "stutter_share": -6.0,
    "repeated_share": -1.0,
    "repeats_earlier_line": -1.0,
    "notice": -6.0,
}
UNTRAINED_LINE_MODEL = LinearChainCRF(
    np.array(list(LINE_FEATURES.values())), np.array([[0.5, -0.5], [-0.5, 0.5]])
)

_REPORT_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,"
    " base_failed boolean, kept boolean, content_share double, boilerplate_lines array<int>"
)
_LINES_PER_RUN, _LINES_PER_CHAIN = 6, 32


@dataclass(frozen=True)
class QualityRules:
    """Thresholds a document must meet to pass the quality filter."""

    min_words: int = 20
    max_repeat_percent: int = 30
    min_content_share: float = 0.5


def quality_report(
    text: Column | str,
    model: LinearChainCRF = UNTRAINED_LINE_MODEL,
    rules: QualityRules = QualityRules(),
) -> Column:
    """Return a struct column with text statistics and the quality filter result.

    ``n_words``, ``word_chars`` (code points in words) and ``n_symbols`` (characters in ``SYMBOLS``)
    are plain counts. ``n_dup_lines`` counts non-blank lines that duplicate an earlier line, and
    ``n_repeat_words`` counts words covered by repeated n-grams of length ``REPEAT_WINDOW``.
    ``base_failed`` is true if there are too few words or too many repeated words.

    ``model`` labels the sequence of non-blank lines as content or boilerplate.
    ``boilerplate_lines`` holds the zero-based boilerplate line numbers (counting blank lines), and
    ``content_share`` is the fraction of ``word_chars`` in content lines. ``kept`` is true if the
    base checks pass and this fraction meets the threshold. Null or blank text has all-zero
    statistics and fails.
    """
    return map_texts(
        partial(_compute_reports, model=model, rules=rules),
        text,
        f"struct<{_REPORT_SCHEMA}>",
    )


def evaluate_document_quality(
    docs: DataFrame,
    model: LinearChainCRF = UNTRAINED_LINE_MODEL,
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Return ``doc_id`` and the ``quality_report`` fields for every row, without a shuffle."""
    reports = docs.select(
        "doc_id", quality_report("text", model, rules).alias("report")
    )
    return reports.select("doc_id", "report.*")


def fit_line_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_documents: int = 2_000,
    max_bytes: int = 8 << 20,
) -> LinearChainCRF:
    """Fit the line model on a bounded sample of documents that are labelled good (1) or bad (0).

    Lines inherit their document's label. Lines found in multiple documents are uninformative and
    are excluded. Short runs of lines are shuffled into chains so the model sees transitions between
    content and boilerplate. Returns the untrained model unless the sample contains both classes.
    """
    texts, doc_labels = collect_labelled_sample(
        docs, labels, label_col, max_documents, max_bytes
    )
    if len(set(doc_labels)) < 2:
        return UNTRAINED_LINE_MODEL
    features, doc_index_batches, contents = [], [], []
    for batch_slice in ragged.iter_batch_slices(
        get_utf8_buffers(texts)[1], BLOCK_BYTES
    ):
        lines = _LineStats(texts[batch_slice])
        features.append(lines.features())
        doc_index_batches.append(
            batch_slice.start + ragged.offsets_to_segment_ids(lines.bounds)
        )
        contents.append(lines.contents)
    doc_indices, (line_codes, _) = np.concatenate(doc_index_batches), factorize(
        pa.concat_arrays(contents)
    )
    doc_frequency = np.bincount(
        np.unique(line_codes * len(texts) + doc_indices) // len(texts)
    )
    train_indices = np.flatnonzero(doc_frequency[line_codes] == 1)
    runs = train_indices[
        : len(train_indices) - len(train_indices) % _LINES_PER_RUN
    ].reshape(-1, _LINES_PER_RUN)
    shuffled = np.random.default_rng(0).permutation(runs).ravel()
    chains = shuffled[: len(shuffled) - len(shuffled) % _LINES_PER_CHAIN]
    chains = chains.reshape(-1, _LINES_PER_CHAIN)
    return UNTRAINED_LINE_MODEL.fit(
        np.concatenate(features)[chains], doc_labels[doc_indices[chains]]
    )


def _compute_reports(
    texts: pa.Array, model: LinearChainCRF, rules: QualityRules
) -> pa.StructArray:
    lines = _LineStats(texts)
    is_content = model.decode(lines.features(), lines.bounds)
    sum_per_text = partial(ragged.segment_sum, bounds=lines.bounds)
    n_words, n_chars, n_repeats = map(
        sum_per_text, (lines.words, lines.characters, lines.repeats)
    )
    failed = (n_words < rules.min_words) | (
        100 * n_repeats > rules.max_repeat_percent * n_words
    )
    content_share = sum_per_text(lines.characters * is_content) / np.maximum(n_chars, 1)
    boilerplate = pa.ListArray.from_arrays(
        ragged.lengths_to_offsets(sum_per_text(~is_content)),
        lines.numbers[~is_content].astype(np.int32),
    )
    fields = {
        "n_words": n_words,
        "word_chars": n_chars,
        "n_symbols": sum_per_text(lines.symbols),
        "n_dup_lines": sum_per_text(lines.is_copy),
        "n_repeat_words": n_repeats,
        "base_failed": failed,
        "kept": ~failed & (content_share >= rules.min_content_share),
        "content_share": content_share,
        "boilerplate_lines": boilerplate,
    }
    return pa.record_batch(fields).to_struct_array()


class _LineStats:
    """Statistics for each non-blank line in a text block; ``bounds`` holds the per-text offsets."""

    def __init__(self, texts: pa.Array) -> None:
        line_lists = pc.split_pattern(texts, "\n")
        text_offsets = line_lists.offsets.to_numpy()
        all_lines = line_lists.flatten()
        words = split_words(all_lines)
        nonblank_indices = np.flatnonzero(np.diff(words.bounds))
        self.bounds = np.searchsorted(nonblank_indices, text_offsets)
        text_indices = ragged.offsets_to_segment_ids(self.bounds)
        self.numbers = nonblank_indices - text_offsets[text_indices]
        self.contents = all_lines.take(nonblank_indices)
        self.is_copy = _is_duplicate(
            _factorize_pairs(text_indices, factorize(self.contents)[0])
        )

        self._word_bounds = np.append(words.bounds[nonblank_indices], len(words.values))
        self._word_numbers, vocabulary = factorize(words.values)
        self._spellings, self._spelling_bounds = get_utf8_buffers(vocabulary)
        self.words = np.diff(self._word_bounds)
        self.characters = self._per_line(
            self._count([*range(0x80), *range(0xC0, 0x100)])
        )
        self.symbols = self._per_line(self._count(SYMBOLS))
        is_repeated = _in_repeated_window(
            self._word_numbers, np.repeat(text_indices, self.words)
        )
        self.repeats = ragged.segment_sum(is_repeated, self._word_bounds)

    def features(self) -> np.ndarray:
        """Compute the ``LINE_FEATURES`` matrix, with one row per line."""
        vocabulary = to_arrow_strings(self._spellings, self._spelling_bounds)
        last_words = vocabulary.take(self._word_numbers[self._word_bounds[1:] - 1])
        letter_counts = self._count(
            [*string.ascii_letters.encode(), *range(0xC3, 0x100)]
        )
        symbol_counts = self.symbols + self._per_line(self._count(b"!{}[]=\\^~"))
        repeats_previous = np.diff(self._word_numbers, prepend=-1) == 0
        is_notice = self.words <= _MAX_BOILERPLATE_WORDS
        is_notice[is_notice] = pc.match_substring_regex(
            self.contents.filter(is_notice), f"(?i){BOILERPLATE_PATTERN}"
        )
        columns = {
            "constant": np.ones(len(self.words)),
            "log_words": np.log(self.words),
            "ends_sentence": pc.match_substring_regex(last_words, "[.!?…。][\"')”»]?$"),
            "capital_share": self._per_line(
                self._count(string.ascii_uppercase.encode())
            )
            / self.characters,
            "symbol_density": np.minimum(1, 5 * symbol_counts / self.characters),
            "letterless_word_share": self._per_line(letter_counts == 0) / self.words,
            "stutter_share": ragged.segment_sum(repeats_previous, self._word_bounds)
            / self.words,
            "repeated_share": self.repeats / self.words,
            "repeats_earlier_line": self.is_copy,
            "notice": is_notice,
        }
        return np.column_stack(
            [np.asarray(columns[name], float) for name in LINE_FEATURES]
        )

    def _count(self, byte_values: bytes | list[int]) -> np.ndarray:
        """Count the bytes in each distinct word that match ``byte_values``."""
        return ragged.segment_sum(
            build_byte_mask(byte_values)[self._spellings], self._spelling_bounds
        )

    def _per_line(self, vocab_values: np.ndarray) -> np.ndarray:
        return ragged.segment_sum(vocab_values[self._word_numbers], self._word_bounds)


def _factorize_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return factorize(left << 32 | right)[0]


def _is_duplicate(codes: np.ndarray) -> np.ndarray:
    """Flag codes that occurred earlier. Codes must be assigned in order of first appearance."""
    return np.diff(np.maximum.accumulate(codes), prepend=-1) == 0


def _in_repeated_window(word_codes: np.ndarray, text_indices: np.ndarray) -> np.ndarray:
    """Flag words covered by an n-gram that occurs more than once in the same text.

    N-grams get collision-free codes by prefix doubling. Words are factorized per text, so an n-gram
    that crosses a text boundary never matches another.
    """
    ngram_codes = _factorize_pairs(text_indices, word_codes)
    for width in (1 << step for step in range(REPEAT_WINDOW.bit_length() - 1)):
        ngram_codes = _factorize_pairs(ngram_codes[:-width], ngram_codes[width:])
    starts = np.flatnonzero(np.bincount(ngram_codes)[ngram_codes] > 1)
    is_repeated = np.zeros(len(word_codes), bool)
    for offset in range(REPEAT_WINDOW):
        is_repeated[starts + offset] = True
    return is_repeated
