"""Pipeline that converts raw documents into packed training sequences.

Filters out toxic and low-quality documents, removes near-duplicates, then tokenises and packs the
remaining documents. Each stage takes the Spark session, the previous stage's output, and the
directory containing the ``labels`` table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from riskloom.llm.packing import pack_documents
from riskloom.llm.quality_rules import fit_line_model, quality_report
from riskloom.llm.queries import PACKING_END_ID, PACKING_TOKENIZER, held_out
from riskloom.llm.simhash import drop_near_duplicates
from riskloom.llm.tokenizing import get_tokenizer_path
from riskloom.llm.toxicity import THRESHOLD, fit_toxicity
from riskloom.sources.scratch import materialize
from riskloom.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose toxicity score is below the threshold."""
    model = fit_toxicity(docs, read_table(spark, sf_dir, "labels").filter(~held_out()))
    return docs.filter(model.score("text") < THRESHOLD)


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the length, repetition and content-ratio checks."""
    model = fit_line_model(docs, read_table(spark, sf_dir, "labels"))
    return docs.filter(quality_report("text", model).kept)


def drop_simhash_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates, keeping the document with the lowest ID in each SimHash cluster."""
    return drop_near_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise and pack documents into sequence segments, each with a CRC32 checksum."""
    segments = pack_documents(
        docs, get_tokenizer_path(PACKING_TOKENIZER), PACKING_END_ID
    )
    return segments.withColumn("ids_crc32", crc32("token_ids"))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality_rules", drop_low_quality),
    ("simhash_near_dedup", drop_simhash_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
