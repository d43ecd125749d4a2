"""Test that each pipeline stage consumes the previous stage's output and applies its filter."""

import pytest

import corpus_pipeline
from riskloom.sources.scratch import materialize
from riskloom.sources.tables import create_local_df
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text

# Synthetic documents: clean, toxic (containing an invented insult), junk and duplicates.
CLEAN = [(n, generate_text(n, 60)) for n in range(100)]
TOXIC = [
    (n, f"{generate_text(n, 20)} grumk {generate_text(n + 500, 30)} grumk")
    for n in range(100, 130)
]
JUNK = [(n, generate_text(n, 60).replace(" ", " | ")) for n in range(130, 150)]
DUPLICATES = [(n + 200, text) for n, text in CLEAN[:10] for n in (n, n + 10)]


@pytest.fixture
def folder(spark, tmp_path):
    labels = [(n, int(n < 130), int(100 <= n < 130)) for n in range(150)]
    labels_df = create_local_df(spark, labels, "doc_id long, quality int, toxic int")
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    return str(tmp_path)


def test_each_stage_drops_expected_documents(spark, folder):
    docs = input_docs = documents(
        spark, [*CLEAN, *TOXIC, *JUNK, *DUPLICATES, *EDGE_CASE_ROWS]
    )
    dropped_ids = []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_docs.dtypes
        previous_docs = docs
        docs = materialize(stage(spark, docs, folder))
        dropped_df = previous_docs.select("doc_id").subtract(docs.select("doc_id"))
        dropped_ids.append({doc_id for (doc_id,) in dropped_df.collect()})
    short_or_repetitive_ids = {*range(1_000, 1_010), 2**63 - 1}
    toxic_ids, junk_ids, duplicate_ids = (
        set(dict(rows)) for rows in (TOXIC, JUNK, DUPLICATES)
    )
    assert dropped_ids == [
        toxic_ids,
        junk_ids | short_or_repetitive_ids,
        duplicate_ids,
        set(),
    ]
    assert docs.filter("start = 0").count() == len(CLEAN) + 3


def test_empty_corpus_produces_empty_output(spark, folder):
    documents(spark, []).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).isEmpty()
