"""A sharded, interpolated modified Kneser-Ney language model over a corpus's full vocabulary.

Only the discounts and a few statistics per frequent word are collected or broadcast. All other
counts stay in a sharded table. To score documents, their n-grams are shuffled to their context
shards and joined with the counts of every order. N-grams that end in a rare word are then routed
to that word's shard. The partial scores are aggregated per document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    exp,
    explode,
    expr,
    from_json,
    get,
    lit,
    nullif,
    sequence,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import LongType, StructField, StructType

from riskloom.llm import ragged
from riskloom.llm.ngram_shards import (
    ID_BITS,
    RARE,
    START,
    NgramPartitioner,
    WordCodes,
    merge_counts,
    count_distinct_ngrams,
    drain,
    extract_word_ids,
    hash_ngrams,
    pack_ints,
    pack_counts,
    pack_ngrams,
    split,
    unpack_ints,
    unpack_counts,
    unpack_ngrams,
)
from riskloom.llm.smoothing import (
    ContextShard,
    RareWordShard,
    ModelSummary,
    get_discount,
    estimate_discounts,
    compute_count_of_counts,
)
from riskloom.llm.texts import select_id_and_text, iter_text_blocks
from riskloom.operators.stack import union_all
from riskloom.sources.scratch import materialize

WORDS_PER_TASK = 16_000_000
PASSES = 2
# Surprisals are summed in fixed-point units, so the result does not depend on summation order.
_NATS_PER_UNIT = 2.0**-20
_MAX_BATCH_BYTES = 8 << 20
_DOCUMENTS_PER_BUCKET = 100_000
# Represents a null doc_id inside bundles.
_NULL_ID_SENTINEL = -(2**63)
_BUNDLE_SHUFFLE_CONF = {
    # Delete a query's shuffle files when it ends instead of waiting for garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Bundles are large rows, and both the JVM and the Python worker hold a batch in memory.
    "spark.sql.execution.arrow.maxBytesPerBatch": "2m",
}

_COUNTS_SCHEMA = "shard int, ids binary, hashes binary, counts binary"
_MERGED_SCHEMA = f"{_COUNTS_SCHEMA}, order int, last_reader int, total long, spectra array<array<long>>"
_MESSAGE_SCHEMA = f"{_COUNTS_SCHEMA}, salt long, doc_ids binary, values binary"
_SCORE_COLUMNS = ("n_predicted", "surprisal")
_SCORE_SCHEMA = StructType(
    [StructField(name, LongType()) for name in ("doc_id", *_SCORE_COLUMNS)]
)


@dataclass(frozen=True)
class NgramSettings:
    """The n-gram order, frequent-word vocabulary size and number of training words per shard.

    The last two only control how the counts are stored and do not affect perplexity.
    """

    order: int = 3
    frequent_words: int = 1 << ID_BITS
    words_per_shard: int = 2_000_000

    def __post_init__(self) -> None:
        if not (
            2 <= self.order <= 64 // ID_BITS
            and 3 <= self.frequent_words <= 1 << ID_BITS
        ):
            raise ValueError(
                "the order must be 2 to 4, and the frequent words 3 to 65,536"
            )


@dataclass(frozen=True)
class KneserNeyModel:
    """A trained Kneser-Ney language model.

    ``counts`` holds each shard's n-gram counts and the bigram continuation counts used for backoff.
    ``load`` is the mean number of n-grams per training document that map to each shard.
    """

    order: int
    codes: WordCodes
    sharding: NgramPartitioner
    counts: DataFrame
    summary: ModelSummary
    load: np.ndarray

    @classmethod
    def fit(
        cls, train_docs: DataFrame, settings: NgramSettings = NgramSettings()
    ) -> KneserNeyModel:
        """Fit the model on every n-gram in the training documents, without pruning rare words.

        Words are lower-cased and stripped of common leading and trailing punctuation. With no
        training text, all documents get the same perplexity. Training documents get a much lower
        perplexity than comparable unseen ones because the model has seen their n-grams.
        """
        order = settings.order
        texts = select_id_and_text(train_docs).select("text")
        with _bundle_shuffle_conf(train_docs.sparkSession):
            codes = WordCodes.fit(texts, settings.frequent_words)
            sharding = NgramPartitioner(codes, settings.words_per_shard)
            bundles = _map_rows(
                texts, partial(_count_ngrams, codes, sharding, order), _COUNTS_SCHEMA
            )
            counts = bigrams = _merge_shard_counts(bundles, sharding, order)
            if order > 2:
                bundles = _map_rows(
                    counts, partial(_count_bigram_contexts, sharding), _COUNTS_SCHEMA
                )
                bigrams = _merge_shard_counts(bundles, sharding, 2)
                counts = counts.union(bigrams)

            count_of_counts = np.zeros((order + 1, 5))
            load = np.zeros(sharding.rare_shards.stop)
            for row in counts.select("shard", "order", "total", "spectra").collect():
                count_of_counts[row.order - np.arange(len(row.spectra))] += row.spectra
                load[row.shard] += row.total * (row.order == order)
            load[sharding.rare_shards] = codes.counts[RARE] / len(sharding.rare_shards)
            summary = _build_model_summary(
                bigrams, len(codes.counts), sharding, count_of_counts
            )
        return cls(
            order, codes, sharding, counts, summary, load / max(codes.counts[START], 1)
        )

    def perplexities(
        self,
        docs: DataFrame,
        words_per_task: int = WORDS_PER_TASK,
        passes: int = PASSES,
    ) -> DataFrame:
        """Return ``n_predicted`` (words plus the end token) and ``perplexity`` per ``doc_id``.

        Empty or null text is scored on the end token alone. Rows with the same id, including null,
        are scored together, so duplicating a row does not change its perplexity.

        A shard expected to receive more than ``words_per_task`` lookups, because of corpus size or
        context skew, is replicated across as many tasks as needed. The documents are scanned up to
        ``passes`` times, each time for a subset of the shards, so only that subset's requests are
        on disk at once. Neither setting affects the result.
        """
        if passes < 1:
            raise ValueError("scoring needs at least one pass")
        texts = select_id_and_text(docs).withColumn(
            "doc_id", coalesce("doc_id", lit(_NULL_ID_SENTINEL))
        )
        num_rows = docs.count()
        replica_counts = (self.load * num_rows // words_per_task + 1).astype(np.int64)
        shards = range(self.sharding.shards)
        buckets = num_rows // _DOCUMENTS_PER_BUCKET + 1
        # Adjacent shards get similarly sized requests, so round-robin assignment balances passes.
        shard_groups = [shards[start::passes] for start in shards[:passes]]
        with _bundle_shuffle_conf(docs.sparkSession):
            scores = [
                materialize(self._sums(texts, replica_counts, group, buckets))
                for group in shard_groups
            ]
        return _aggregate_document_scores(union_all(scores)).select(
            nullif("doc_id", lit(_NULL_ID_SENTINEL)).alias("doc_id"),
            "n_predicted",
            exp(col("surprisal") / col("n_predicted") * _NATS_PER_UNIT).alias(
                "perplexity"
            ),
        )

    def _sums(
        self, texts: DataFrame, replica_counts: np.ndarray, shards: range, buckets: int
    ) -> DataFrame:
        """Sum each document's surprisal over the n-grams whose contexts map to ``shards``."""
        build_requests = partial(
            _build_lookup_requests, self.codes, self.sharding, self.order, shards
        )
        by_context = self._join(
            _map_rows(texts, build_requests, _MESSAGE_SCHEMA), replica_counts, shards
        )
        score_requests = partial(_answer, self.summary, self.sharding, self.order)
        responses = _map_rows(by_context, score_requests, _MESSAGE_SCHEMA)
        by_rare_word = self._join(responses, replica_counts, self.sharding.rare_shards)
        scores = _map_rows(
            by_rare_word,
            partial(_resolve_rare_word_requests, self.summary, buckets),
            _MESSAGE_SCHEMA,
        )
        return scores.repartitionById(buckets, "shard").mapInArrow(
            _aggregate_bucket_scores, _SCORE_SCHEMA
        )

    def _join(
        self, messages: DataFrame, replica_counts: np.ndarray, shards: range
    ) -> DataFrame:
        """Co-partition counts and messages by shard replica, with the counts sorted first."""

        def lookup_by_shard(values: np.ndarray) -> Column:
            array_col = from_json(lit(str(values.tolist())), "array<long>")
            return get(
                array_col, expr(f"int((shard - {shards.start}) DIV {shards.step})")
            )

        replicas = lookup_by_shard(replica_counts[shards])
        first_partition = lookup_by_shard(
            ragged.lengths_to_offsets(replica_counts[shards])
        )
        readers_expr = (
            f"sequence(greatest(shard, {shards[0]}), least(last_reader, {shards[-1]}))"
        )
        salted_counts = (
            self.counts.where(f"last_reader >= {shards[0]} AND shard <= {shards[-1]}")
            .withColumn("shard", explode(expr(readers_expr)))
            .where(f"(shard - {shards.start}) % {shards.step} = 0")
            .withColumn("salt", explode(sequence(lit(0), replicas - 1)))
            .select("shard", "salt", "order", "ids", "hashes", "counts")
        )
        partition_id = (first_partition + col("salt") % replicas).cast("int")
        return (
            messages.unionByName(salted_counts, allowMissingColumns=True)
            .repartitionById(int(replica_counts[shards].sum()), partition_id)
            .sortWithinPartitions(asc_nulls_last("order"))
        )


@contextmanager
def _bundle_shuffle_conf(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply Spark settings that limit the disk and memory used by bundle shuffles."""
    original_conf = {name: spark.conf.get(name) for name in _BUNDLE_SHUFFLE_CONF}
    try:
        for name, value in _BUNDLE_SHUFFLE_CONF.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    return (
        batch.slice(i, 1).to_pylist()[0] for batch in batches for i in range(len(batch))
    )


def _batch_rows(rows: Iterable[dict]) -> Iterator[list[dict]]:
    batch, batch_bytes = [], 0
    for row in rows:
        batch.append(row)
        batch_bytes += sum(
            len(value) for value in row.values() if isinstance(value, bytes)
        )
        if batch_bytes >= _MAX_BATCH_BYTES:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch


def _map_rows(df: DataFrame, func: Callable, schema_ddl: str) -> DataFrame:
    """Apply ``mapInArrow`` with a function that yields large rows as dictionaries."""
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Workers are reused, and NumPy cannot use memory that Arrow retains from an earlier task.
        pa.default_memory_pool().release_unused()
        return (pa.RecordBatch.from_pylist([row], schema) for row in func(batches))

    return df.mapInArrow(map_partition, schema_ddl)


def _compute_higher_order_counts(
    ngrams: np.ndarray, counts: np.ndarray
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return a shard's counts and continuation counts down to trigrams, which are shard-local."""
    counts_by_order = [(ngrams, counts)]
    while len(counts_by_order[-1][0]) > 3:
        counts_by_order.append(count_distinct_ngrams(counts_by_order[-1][0][1:]))
    return counts_by_order


def _bundle_counts_by_shard(
    sharding: NgramPartitioner, ngrams: np.ndarray, counts: np.ndarray
) -> Iterator[dict]:
    """Yield one bundle of counts per shard. A bigram of two rare words goes to each word's shard."""
    indices = np.arange(len(counts))
    shards = sharding.by_context(ngrams)
    if len(ngrams) == 2:
        first_is_rare, last_is_rare = extract_word_ids(ngrams) == RARE
        in_context_shard = first_is_rare | ~last_is_rare
        indices = np.append(indices[in_context_shard], indices[last_is_rare])
        shards = np.append(
            shards[in_context_shard], sharding.by_rare_word(ngrams)[last_is_rare]
        )
    for shard, positions in split(shards):
        selected = indices[positions]
        yield {
            "shard": shard,
            **pack_counts(ngrams.take(selected, axis=1), counts[selected]),
        }


def _count_ngrams(
    codes: WordCodes,
    sharding: NgramPartitioner,
    order: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[dict]:
    for block in iter_text_blocks(batches):
        ngrams, _ = codes.ngrams(block["text"], order)
        yield from _bundle_counts_by_shard(sharding, *count_distinct_ngrams(ngrams))


def _count_bigram_contexts(
    sharding: NgramPartitioner, batches: Iterator[pa.RecordBatch]
) -> Iterator[dict]:
    for row in _iter_rows(batches):
        trigrams, _ = _compute_higher_order_counts(*unpack_counts(row, row["order"]))[
            -1
        ]
        yield from _bundle_counts_by_shard(
            sharding, *count_distinct_ngrams(trigrams[1:])
        )


def _merge_shard_counts(
    bundles: DataFrame, sharding: NgramPartitioner, order: int
) -> DataFrame:
    """Merge each shard's bundles and materialize the counts with their summary statistics."""

    def build_row(
        shard: int, last_reader: int, ngrams: np.ndarray, counts: np.ndarray
    ) -> dict:
        if shard in sharding.rare_shards:
            counts_by_order = [
                counts[extract_word_ids(ngrams[0]) != RARE],
                count_distinct_ngrams(ngrams[1:])[1],
            ]
        else:
            counts_by_order = [
                values for _, values in _compute_higher_order_counts(ngrams, counts)
            ]
        return {
            "shard": shard,
            **pack_counts(ngrams, counts),
            "order": order,
            "last_reader": last_reader,
            "total": counts.sum(),
            "spectra": list(map(compute_count_of_counts, counts_by_order)),
        }

    def merge_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for shard, rows in groupby(_iter_rows(batches), itemgetter("shard")):
            ngrams, counts = merge_counts(rows, order)
            if order > 2 or shard in sharding.rare_shards:
                yield build_row(shard, shard, ngrams, counts)
                continue
            for last_reader, indices in split(sharding.last_readers(ngrams, shard)):
                yield build_row(
                    shard, last_reader, ngrams.take(indices, axis=1), counts[indices]
                )

    by_shard = bundles.repartitionById(sharding.rare_shards.stop, "shard")
    return materialize(_map_rows(by_shard, merge_shard, _MERGED_SCHEMA))


def _build_model_summary(
    bigrams: DataFrame,
    num_ids: int,
    sharding: NgramPartitioner,
    count_of_counts: np.ndarray,
) -> ModelSummary:
    """Estimate the discounts and aggregate the statistics for each word id across all shards."""
    discounts = np.array(
        [estimate_discounts(histogram) for histogram in count_of_counts]
    )
    stat_columns = ["preceded", "total", "freed"]

    def compute_word_stats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for row in _iter_rows(batches):
            ngrams, counts = unpack_counts(row, 2)
            first, second = extract_word_ids(ngrams)
            counted_in_shard = (second != RARE) | (row["shard"] in sharding.rare_shards)
            counts = counts * (first != RARE)
            terms = (
                (second, counted_in_shard),
                (first, counts),
                (first, get_discount(counts, discounts[2])),
            )
            sums = np.array(
                [np.bincount(word_ids, weights, num_ids) for word_ids, weights in terms]
            )
            seen_ids = np.flatnonzero(sums.any(axis=0))
            yield pa.record_batch([seen_ids, *sums[:, seen_ids]], ["id", *stat_columns])

    partial_stats = bigrams.mapInArrow(
        compute_word_stats, "id long, preceded double, total double, freed double"
    )
    seen_ids, *sums = (
        column.to_numpy()
        for column in partial_stats.groupBy("id").sum(*stat_columns).toArrow()
    )
    continuation_counts, totals, discount_mass = stats = np.zeros(
        (len(stat_columns), num_ids)
    )
    stats[:, seen_ids] = sums
    continuation_counts = continuation_counts.astype(np.int64)
    # The per-shard continuation counts cover only rare words, so add the frequent words here.
    unigram_histogram = count_of_counts[1] + compute_count_of_counts(
        np.delete(continuation_counts, RARE)
    )
    discounts[1] = estimate_discounts(unigram_histogram)
    return ModelSummary(
        discounts, continuation_counts, totals, discount_mass, unigram_histogram
    )


def _build_lookup_requests(
    codes: WordCodes,
    sharding: NgramPartitioner,
    order: int,
    shards: range,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[dict]:
    """Yield a request with n-grams and their document ids per text block and shard in ``shards``."""
    shard_mask = np.isin(np.arange(sharding.shards), shards)
    for block in iter_text_blocks(batches):
        ngrams, offsets = codes.ngrams(block["text"], order)
        doc_ids = block["doc_id"].to_numpy()
        ngram_doc_ids = np.repeat(doc_ids, np.diff(offsets))
        salt = crc32(doc_ids)
        shard_ids = sharding.by_context(ngrams)
        indices = np.flatnonzero(shard_mask[shard_ids])
        for shard, positions in split(shard_ids[indices]):
            yield {
                "shard": shard,
                "salt": salt,
                **_encode_request(ngrams, ngram_doc_ids, indices[positions]),
            }


def _encode_request(
    ngrams: np.ndarray, doc_ids: np.ndarray, indices: np.ndarray
) -> dict[str, bytes]:
    """Pack the n-grams at ``indices`` with their run-length encoded document ids."""
    run_offsets = ragged.find_run_offsets(doc_ids[indices])
    return {
        **pack_ngrams(ngrams.take(indices, axis=1)),
        "doc_ids": pack_ints(np.diff(doc_ids[indices[run_offsets[:-1]]], prepend=0)),
        "counts": pack_ints(np.diff(run_offsets)),
    }


def _decode_document_counts(message: dict) -> tuple[np.ndarray, np.ndarray]:
    return np.cumsum(unpack_ints(message["doc_ids"])), unpack_ints(message["counts"])


def _sum_surprisals(factors: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    units = np.rint(-np.log(factors) / _NATS_PER_UNIT).astype(np.int64)
    return ragged.segment_sum(units, ragged.lengths_to_offsets(lengths))


def _answer(
    summary: ModelSummary,
    sharding: NgramPartitioner,
    order: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[dict]:
    """Join a context shard's requests with its counts to compute per-document surprisal.

    A rare word contributes only its unigram backoff weight at this stage. It is forwarded as a new
    request, along with its partial probability divided by that weight.
    """
    context_shard = ContextShard(summary)

    def load_counts(rows: Iterable[dict], ngram_order: int) -> None:
        for ngram_counts in _compute_higher_order_counts(
            *drain([unpack_counts(row, ngram_order) for row in rows])
        ):
            context_shard.add(*ngram_counts)

    for ngram_order, rows in groupby(_iter_rows(batches), itemgetter("order")):
        if ngram_order is not None:
            load_counts(rows, ngram_order)
            continue
        for batch in _batch_rows(rows):
            pending_lookups = []
            for row in batch:
                ngrams, (doc_ids, lengths) = unpack_ngrams(
                    row, order
                ), _decode_document_counts(row)
                probs, weights = context_shard.interpolate(ngrams)
                rare_indices = np.flatnonzero(extract_word_ids(ngrams[-1]) == RARE)
                ratios = (
                    (probs[rare_indices] / weights[rare_indices])
                    .astype(np.float32)
                    .view(np.uint32)
                )
                pending_lookups.append(
                    (
                        ngrams[-2:, rare_indices],
                        np.repeat(doc_ids, lengths)[rare_indices],
                        ratios,
                    )
                )
                probs[rare_indices] = weights[rare_indices]
                # Route all partial scores for the same text block to the same task.
                salt, shard_index = divmod(row["salt"], len(sharding.rare_shards))
                yield {
                    "shard": sharding.rare_shards[shard_index],
                    "salt": salt,
                    "doc_ids": row["doc_ids"],
                    "counts": row["counts"],
                    "values": pack_ints(_sum_surprisals(probs, lengths)),
                }
            yield from _route_rare_word_requests(sharding, *drain(pending_lookups))


def _route_rare_word_requests(
    sharding: NgramPartitioner,
    bigrams: np.ndarray,
    doc_ids: np.ndarray,
    ratios: np.ndarray,
) -> Iterator[dict]:
    # The ratio already accounts for a rare context word, so drop its hash before the shuffle.
    bigrams[0] = extract_word_ids(bigrams[0])
    for shard, indices in split(sharding.by_rare_word(bigrams)):
        request = _encode_request(bigrams, doc_ids, indices) | {
            "values": pack_ints(ratios[indices])
        }
        yield {"shard": shard, "salt": crc32(request["doc_ids"]), **request}


def _resolve_rare_word_requests(
    summary: ModelSummary, buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[dict]:
    """Join rare-word requests with their counts, then bucket all partial scores by document."""
    rare_word_shard = RareWordShard(summary, *merge_counts([], 2))

    def score_message(row: dict) -> pa.Table:
        if row["ids"] is None:
            return _decode_partial_scores(row)
        doc_ids, lengths = _decode_document_counts(row)
        ratios = unpack_ints(row["values"]).astype(np.uint32).view(np.float32)
        factors = ratios + rare_word_shard.remainder(unpack_ngrams(row, 2))
        return pa.table(
            [doc_ids, 0 * lengths, _sum_surprisals(factors, lengths)],
            ["doc_id", *_SCORE_COLUMNS],
        )

    for ngram_order, rows in groupby(_iter_rows(batches), itemgetter("order")):
        if ngram_order is not None:
            rare_word_shard = RareWordShard(
                summary, *unpack_counts(next(rows), ngram_order)
            )
            continue
        for batch in _batch_rows(rows):
            doc_ids, lengths, surprisals = (
                c.to_numpy() for c in _sum_by_document(map(score_message, batch))
            )
            for bucket, indices in split(
                hash_ngrams(doc_ids.view(np.uint64)[None]) % buckets
            ):
                yield {
                    "shard": bucket,
                    "doc_ids": pack_ints(np.diff(doc_ids[indices], prepend=0)),
                    "counts": pack_ints(lengths[indices]),
                    "values": pack_ints(surprisals[indices]),
                }


def _decode_partial_scores(message: dict) -> pa.Table:
    return pa.table(
        [*_decode_document_counts(message), unpack_ints(message["values"])],
        ["doc_id", *_SCORE_COLUMNS],
    )


def _sum_by_document(partial_scores: Iterable[pa.Table]) -> pa.Table:
    by_document = pa.concat_tables(partial_scores).group_by("doc_id", use_threads=False)
    totals = by_document.aggregate([(name, "sum") for name in _SCORE_COLUMNS])
    return totals.rename_columns(["doc_id", *_SCORE_COLUMNS]).sort_by("doc_id")


def _aggregate_bucket_scores(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Aggregate a bucket's partial scores into one row per document."""
    totals = to_arrow_schema(_SCORE_SCHEMA).empty_table()
    for batch in _batch_rows(_iter_rows(batches)):
        totals = _sum_by_document([totals, *map(_decode_partial_scores, batch)])
    yield from totals.to_batches()


def _aggregate_document_scores(partial_scores: DataFrame) -> DataFrame:
    totals = (F.sum(name).alias(name) for name in _SCORE_COLUMNS)
    return partial_scores.groupBy("doc_id").agg(*totals)
