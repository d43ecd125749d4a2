"""Predefined queries that run the operators on a directory's ``documents`` and ``labels`` tables.

Queries return checksums instead of token ids. Call the operators directly for the ids and files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, crc32, lower, lpad, sha2, size

from riskloom.llm.kneser_ney import KneserNeyModel
from riskloom.llm.labelled import filter_documents_by_id
from riskloom.llm.packing import pack_documents
from riskloom.llm.perplexity_filter import evaluate_perplexity_filter
from riskloom.llm.quality_rules import fit_line_model, evaluate_document_quality
from riskloom.llm.sentence_pieces import encode_pieces
from riskloom.llm.simhash import find_near_duplicate_groups
from riskloom.llm.token_files import read_token_documents, write_token_files
from riskloom.llm.tokenizing import get_tokenizer_path
from riskloom.llm.toxicity import fit_toxicity, score_toxicity
from riskloom.sources.scratch import create_scratch_folder
from riskloom.sources.tables import read_table

PACKING_TOKENIZER = "byte_bpe_50k.json"
PACKING_END_ID = 1
FILE_TOKENIZER = "word_bpe_49k.json"
FILE_END_ID = 2
PIECE_MODEL = "piece_bpe_32k.model"


def held_out() -> Column:
    """Return whether ``doc_id`` is in the 25% holdout set excluded from toxicity training."""
    return crc32(col("doc_id").cast("string")) % 4 == 2


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return the position of each piece."""
    docs = read_table(spark, data_dir, "documents")
    return pack_documents(
        docs, get_tokenizer_path(PACKING_TOKENIZER), PACKING_END_ID
    ).select(
        "doc_id",
        "start",
        "length",
        crc32("token_ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics, boilerplate lines and quality filter result."""
    docs = read_table(spark, data_dir, "documents")
    return evaluate_document_quality(
        docs, fit_line_model(docs, read_table(spark, data_dir, "labels"))
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and its near-duplicate group's minimum id."""
    groups = find_near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as Arrow token files, read them back, and summarize each document."""
    docs = read_table(spark, data_dir, "documents")
    output_dir = create_scratch_folder(spark)
    write_token_files(docs, output_dir, get_tokenizer_path(FILE_TOKENIZER), FILE_END_ID)
    return read_token_documents(spark, output_dir).select(
        "doc_id", "start", "n_tokens", crc32("token_ids").alias("ids_crc32")
    )


def perplexity_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the perplexity filter using a model trained on all documents labelled as good."""
    docs = read_table(spark, data_dir, "documents")
    trusted_docs = filter_documents_by_id(
        docs, read_table(spark, data_dir, "labels").filter("quality = 1")
    )
    return evaluate_perplexity_filter(docs, KneserNeyModel.fit(trusted_docs))


def sentence_piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document with SentencePiece; return digests of the ids and text."""
    docs = read_table(spark, data_dir, "documents")
    serialized_ids = array_join(col("token_ids").cast("array<string>"), " ")
    return encode_pieces(docs, get_tokenizer_path(PIECE_MODEL), decode=True).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(serialized_ids, 256).alias("ids_sha256"),
        sha2("text", 256).alias("decoded_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the holdout set's labels."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_toxicity(
        docs, read_table(spark, data_dir, "labels").filter(~held_out())
    )
    return score_toxicity(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", "predicted"
    )
