"""Select and sample labelled documents for supervised operators."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_if, octet_length, xxhash64

from riskloom.llm.texts import select_id_and_text
from riskloom.sources.tables import create_local_df

MAX_BROADCAST_IDS = 2_000_000


class LabelledSample(NamedTuple):
    """Full document texts and their binary labels."""

    texts: pa.Array
    labels: np.ndarray


def filter_documents_by_id(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Semi-join documents on ``doc_id``, broadcasting small id lists to avoid shuffling the texts."""
    doc_ids = ids.select("doc_id")
    can_broadcast = doc_ids.count() <= MAX_BROADCAST_IDS
    return docs.join(
        broadcast(doc_ids) if can_broadcast else doc_ids, "doc_id", "left_semi"
    )


def count_labels(docs: DataFrame, labels: DataFrame, label: str) -> tuple[int, int]:
    """Count the documents labelled 0 and 1 that are eligible for ``collect_labelled_sample``."""
    matched_labels = _clean_labels(labels, label).join(
        select_id_and_text(docs), "doc_id", "left_semi"
    )
    return tuple(
        matched_labels.agg(
            *(count_if(col("label") == value) for value in (0, 1))
        ).first()
    )


def collect_labelled_sample(
    docs: DataFrame, labels: DataFrame, label: str, max_documents: int, max_bytes: int
) -> LabelledSample:
    """Collect full texts and the binary column ``label``, up to the document and byte limits.

    Each class is capped at half of ``max_documents``. Documents are sampled by id hash, so the
    result does not depend on partitioning or row order. Null labels and ids are dropped,
    conflicting labels resolve to 1, and identical texts are deduplicated.
    """
    valid_labels = _clean_labels(labels, label)
    texts = select_id_and_text(docs)
    sizes = texts.groupBy("doc_id").agg(F.sum(octet_length("text") + 1).alias("bytes"))
    candidates = valid_labels.join(sizes, "doc_id").withColumn(
        "draw", xxhash64("doc_id")
    )
    negatives, positives = (
        candidates.filter(col("label") == value)
        .orderBy("draw")
        .limit(max_documents // 2)
        for value in (0, 1)
    )
    sampled_rows, remaining_bytes = [], max_bytes
    for row in sorted(negatives.union(positives).collect(), key=lambda row: row.draw):
        if row.bytes <= remaining_bytes:
            sampled_rows.append((row.doc_id, row.label, row.draw))
            remaining_bytes -= row.bytes
    sampled_labels = create_local_df(
        docs.sparkSession, sampled_rows, "doc_id long, label int, draw long"
    )
    sample = (
        texts.join(broadcast(sampled_labels), "doc_id")
        .toArrow()
        .group_by("text")
        .aggregate([("label", "max"), ("draw", "min")])
        .sort_by([("draw_min", "ascending"), ("text", "ascending")])
    )
    return LabelledSample(
        sample["text"].combine_chunks(), sample["label_max"].to_numpy()
    )


def _clean_labels(labels: DataFrame, label: str) -> DataFrame:
    return (
        labels.select(col("doc_id").cast("long"), col(label).cast("int").alias("label"))
        .filter("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )
