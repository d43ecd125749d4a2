"""Store token ids as Arrow files of fixed-length sequences that training jobs can memory-map.

A folder holds one ``.arrow`` file per ``doc_id`` range and a Parquet ``manifest`` that lists them
in order. Each file is an Arrow IPC stream with a footer that indexes its batches. Each row is one
sequence:

``input_ids``
    A fixed-size list of unsigned integers: 16-bit if the vocabulary fits, otherwise 32-bit.
``attention_mask``
    A fixed-size list of booleans, false for the padding at the end of a file's last sequence.
``documents``
    ``doc_id``, ``offset`` and ``n_tokens`` of each document that starts in the sequence.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from riskloom.llm import ragged
from riskloom.llm.id_ranges import DOCUMENTS_PER_RANGE, range_partition_by_id
from riskloom.llm.texts import iter_text_blocks
from riskloom.llm.tokenizing import EncodedBatch, TextEncoder, serialize_token_ids
from riskloom.sources.files import hadoop_path

_MANIFEST_SCHEMA = "id_range int, file string, n_sequences long, n_tokens long"
_DOCUMENT_TYPE = pa.struct(
    {"doc_id": pa.int64(), "offset": pa.int64(), "n_tokens": pa.int64()}
)


@dataclass(frozen=True)
class SequenceLayout:
    """The shape of the batches in a token file."""

    sequence_length: int = 2_048
    sequences_per_batch: int = 256
    pad_id: int = 0

    def schema(self, max_token_id: int) -> pa.Schema:
        """Return the Arrow schema for a file with token ids up to ``max_token_id``."""
        fits_uint16 = max(max_token_id, self.pad_id) < 1 << 16
        return pa.schema(
            {
                "input_ids": pa.list_(
                    pa.uint16() if fits_uint16 else pa.uint32(), self.sequence_length
                ),
                "attention_mask": pa.list_(pa.bool_(), self.sequence_length),
                "documents": pa.list_(_DOCUMENT_TYPE),
            }
        )


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    eos_id: int,
    layout: SequenceLayout = SequenceLayout(),
    documents_per_file: int = DOCUMENTS_PER_RANGE,
) -> DataFrame:
    """Tokenize the documents, write their token ids in ``doc_id`` order, and return the manifest.

    Executors write the files, so ``folder`` must be on shared storage that PyArrow can open. It
    must not already contain a manifest. Each task attempt writes to a unique file name, and the
    manifest lists only the attempts that Spark committed.

    An empty or null text is encoded as just ``eos_id``. Every row is written, including rows with
    null ids (sorted first) and duplicate ids (ordered by text).
    """
    spark = docs.sparkSession
    encoder = TextEncoder.broadcast(spark, tokenizer_path)
    folder_uri = _resolve_uri(spark, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = iter_text_blocks(batches)
        if (first_block := next(blocks, None)) is None:
            return
        file_name = (
            f"tokens-{first_block['id_range'][0].as_py():06d}-{uuid.uuid4().hex}.arrow"
        )
        encoded_blocks = (
            (block["doc_id"], encoder.value.encode(block["text"], eos_id))
            for block in chain([first_block], blocks)
        )
        schema = layout.schema(max(encoder.value.largest_id, eos_id))
        n_sequences = n_tokens = 0
        fs, path = FileSystem.from_uri(f"{folder_uri}/{file_name}")
        with fs.open_output_stream(path) as sink, pa.ipc.new_file(
            sink, schema
        ) as writer:
            for batch in _iter_sequence_batches(encoded_blocks, layout, schema):
                writer.write_batch(batch)
                n_sequences += len(batch)
                n_tokens += batch["attention_mask"].values.true_count
        counts = {"n_sequences": [n_sequences], "n_tokens": [n_tokens]}
        yield pa.record_batch(
            {"id_range": first_block["id_range"][:1], "file": [file_name], **counts}
        )

    manifest = range_partition_by_id(docs, documents_per_file).mapInArrow(
        write_partition, _MANIFEST_SCHEMA
    )
    manifest.write.parquet(f"{folder}/manifest")
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per file, with its global ``first_sequence`` and ``first_token`` offsets."""
    # There are at most MAX_RANGES files, so they all fit in a single window partition.
    cumulative_window = Window.partitionBy(col("id_range") >= 0).orderBy("id_range")
    return (
        spark.read.schema(_MANIFEST_SCHEMA)
        .parquet(f"{folder}/manifest")
        .withColumn(
            "first_sequence",
            F.sum("n_sequences").over(cumulative_window) - col("n_sequences"),
        )
        .withColumn(
            "first_token", F.sum("n_tokens").over(cumulative_window) - col("n_tokens")
        )
    )


def read_token_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder as ``doc_id``, ``start``, ``n_tokens`` and ``token_ids``, one task per file.

    ``start`` is the total token count of all earlier documents, excluding padding. ``token_ids``
    holds little-endian unsigned 32-bit integers.
    """
    folder_uri = _resolve_uri(spark, folder)

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with TokenFile(f"{folder_uri}/{entry['file']}") as file:
                yield from file.documents(entry["first_token"])

    manifest = read_manifest(spark, folder)
    return manifest.repartitionById(max(manifest.count(), 1), "id_range").mapInArrow(
        read_files, "doc_id long, start long, n_tokens long, token_ids binary"
    )


class TokenFile:
    """Random access to one file's sequences. Local files are memory-mapped for zero-copy reads."""

    def __init__(self, uri: str) -> None:
        fs, path = FileSystem.from_uri(uri)
        is_local = isinstance(fs, LocalFileSystem)
        self._source = pa.memory_map(path) if is_local else fs.open_input_file(path)
        self._reader = pa.ipc.open_file(self._source)
        last_index = self._reader.num_record_batches - 1
        self._per_batch = len(self._reader.get_batch(0))
        self._sequences = last_index * self._per_batch + len(
            self._reader.get_batch(last_index)
        )

    def __enter__(self) -> TokenFile:
        return self

    def __exit__(self, *_: object) -> None:
        self._source.close()

    def __len__(self) -> int:
        return self._sequences

    def __getitem__(self, index: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return a sequence's token ids and attention mask as views of the file."""
        batch_index, row = divmod(range(len(self))[index], self._per_batch)
        batch = self._reader.get_batch(batch_index)
        return (
            batch["input_ids"][row].values.to_numpy(),
            batch["attention_mask"][row].values,
        )

    def documents(self, token_offset: int = 0) -> Iterator[pa.RecordBatch]:
        """Yield the file's reassembled documents, with the first starting at ``token_offset``."""
        ids = np.empty(0, np.uint32)
        pending_docs = pa.array([], _DOCUMENT_TYPE)
        for batch_index in range(self._reader.num_record_batches):
            batch = self._reader.get_batch(batch_index)
            unpadded_ids = (
                batch["input_ids"].flatten().filter(batch["attention_mask"].flatten())
            )
            ids = np.concatenate([ids, unpadded_ids.to_numpy()])
            pending_docs = pa.concat_arrays(
                [pending_docs, batch["documents"].flatten()]
            )
            bounds = ragged.lengths_to_offsets(
                pending_docs.field("n_tokens").to_numpy()
            )
            bounds = bounds[bounds <= len(ids)]
            complete_docs = pending_docs[: len(bounds) - 1]
            pending_docs = pending_docs[len(bounds) - 1 :]
            yield pa.record_batch(
                {
                    "doc_id": complete_docs.field("doc_id"),
                    "start": token_offset + bounds[:-1],
                    "n_tokens": np.diff(bounds),
                    "token_ids": serialize_token_ids(ids, bounds),
                }
            )
            ids = ids[bounds[-1] :]
            token_offset = token_offset + bounds[-1]


def _resolve_uri(spark: SparkSession, folder: str) -> str:
    """Return ``folder`` as a fully qualified URI so PyArrow and Spark use the same location."""
    fs, path = hadoop_path(spark, folder)
    return fs.makeQualified(path).toUri().toASCIIString()


def _iter_sequence_batches(
    blocks: Iterable[tuple[pa.Array, EncodedBatch]],
    layout: SequenceLayout,
    schema: pa.Schema,
) -> Iterator[pa.RecordBatch]:
    """Pack a stream of encoded documents into fixed-size batches; only the last may be shorter."""
    tokens_per_batch = layout.sequence_length * layout.sequences_per_batch
    ids = np.empty(0, np.uint32)
    doc_ids = pa.array([], pa.int64())
    bounds = np.zeros(1, np.int64)
    for block_doc_ids, encoded in blocks:
        bounds = np.concatenate([bounds, encoded.bounds[1:] + len(ids)])
        ids = np.concatenate([ids, encoded.ids])
        doc_ids = pa.concat_arrays([doc_ids, block_doc_ids])
        while len(ids) >= tokens_per_batch:
            n_docs = np.searchsorted(bounds, tokens_per_batch)
            yield _build_batch(
                ids[:tokens_per_batch],
                doc_ids[:n_docs],
                bounds[: n_docs + 1],
                layout,
                schema,
            )
            ids = ids[tokens_per_batch:]
            doc_ids = doc_ids[n_docs:]
            bounds = bounds[n_docs:] - tokens_per_batch
    if len(ids):
        yield _build_batch(ids, doc_ids, bounds, layout, schema)


def _build_batch(
    ids: np.ndarray,
    doc_ids: pa.Array,
    bounds: np.ndarray,
    layout: SequenceLayout,
    schema: pa.Schema,
) -> pa.RecordBatch:
    """Build a batch of padded sequences from ``ids``, listing the documents that start in each."""
    length = layout.sequence_length
    padded = np.pad(ids, (0, -len(ids) % length), constant_values=layout.pad_id)
    documents = pa.StructArray.from_arrays(
        [doc_ids, bounds[:-1] % length, np.diff(bounds)], fields=list(_DOCUMENT_TYPE)
    )
    doc_list_offsets = np.searchsorted(
        bounds[:-1], np.arange(0, len(padded) + 1, length)
    )
    columns = [
        pa.FixedSizeListArray.from_arrays(pa.array(padded), length),
        pa.FixedSizeListArray.from_arrays(
            pa.array(np.arange(len(padded)) < len(ids)), length
        ),
        pa.ListArray.from_arrays(doc_list_offsets, documents),
    ]
    return pa.record_batch(columns, names=schema.names).cast(schema)
