"""Token files round-trip losslessly, whether read as documents or as sequences."""

from itertools import accumulate, chain
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.errors import AnalysisException

from riskloom.llm.queries import token_file_round_trip
from riskloom.llm.token_files import (
    SequenceLayout,
    TokenFile,
    read_token_documents,
    write_token_files,
)
from riskloom.llm.tokenizing import get_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    unpack_token_ids,
    sort_by_id,
    reference_token_ids,
    generate_text,
)
from tests.support import assert_rows, sample_dir

TOKENIZER_NAME = "word_bpe_49k.json"
LAYOUT = SequenceLayout(sequence_length=32, sequences_per_batch=4, pad_id=9)
ROWS = sort_by_id([*((n, generate_text(n, 3 * n)) for n in range(50)), *EDGE_CASE_ROWS])


@pytest.fixture(scope="module")
def written(spark, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("tokens") / "with space é"
    manifest = write_token_files(
        documents(spark, ROWS),
        str(output_dir),
        get_tokenizer_path(TOKENIZER_NAME),
        2,
        LAYOUT,
        documents_per_file=20,
    )
    return output_dir, sorted(manifest.collect())


def test_read_preserves_document_order_and_ignores_orphaned_files(spark, written):
    output_dir, manifest = written
    # Simulate a truncated file left behind by a failed task attempt.
    (output_dir / "tokens-000000-lost.arrow").write_bytes(b"ARROW1")
    actual = sorted(
        read_token_documents(spark, str(output_dir)).collect(),
        key=lambda row: row.start,
    )
    expected = reference_token_ids(TOKENIZER_NAME, [text for _, text in ROWS], 2)
    assert len(manifest) == 4
    assert [row.doc_id for row in actual] == [doc_id for doc_id, _ in ROWS]
    assert [unpack_token_ids(row.token_ids) for row in actual] == expected
    assert [row.start + row.n_tokens for row in actual] == list(
        accumulate(map(len, expected))
    )


def test_sequences_have_fixed_length_and_padding_is_masked(written):
    output_dir, manifest = written
    all_ids = []
    for entry in manifest:
        with TokenFile(str(output_dir / entry.file)) as file:
            ids, masks = (
                np.array([np.asarray(part) for part in parts]) for parts in zip(*file)
            )
        assert ids.shape == masks.shape == (entry.n_sequences, 32)
        assert masks[:-1].all() and (ids[~masks] == 9).all()
        assert entry.first_token == len(all_ids)
        all_ids += ids[masks].tolist()
    assert all_ids == list(
        chain(*reference_token_ids(TOKENIZER_NAME, [text for _, text in ROWS], 2))
    )


def test_random_access_is_zero_copy_and_matches_streaming(written):
    output_dir, (first_entry, *_) = written
    streamed = pa.ipc.open_stream(
        (output_dir / first_entry.file).read_bytes()[8:]
    ).read_all()
    with TokenFile(str(output_dir / first_entry.file)) as file:
        allocated = pa.total_allocated_bytes()
        ids, mask = file[5]
        assert pa.total_allocated_bytes() == allocated and not ids.flags.owndata
        assert (ids.dtype, ids.tolist()) == (
            np.uint16,
            streamed["input_ids"][5].as_py(),
        )
        assert mask.true_count == 32


def test_large_ids_widen_dtype_and_overwrite_is_rejected(spark, tmp_path):
    args = (
        documents(spark, [(1, "")]),
        str(tmp_path),
        get_tokenizer_path(TOKENIZER_NAME),
        70_000,
    )
    write_token_files(*args)
    assert unpack_token_ids(
        read_token_documents(spark, str(tmp_path)).first().token_ids
    ) == [70_000]
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(*args)


def test_empty_table_writes_no_token_files(spark, tmp_path):
    assert write_token_files(
        documents(spark, []), str(tmp_path), get_tokenizer_path(TOKENIZER_NAME), 2
    ).isEmpty()
    assert read_token_documents(spark, str(tmp_path)).isEmpty()


def test_round_trip_on_sample_data(spark):
    docs = pd.read_parquet(f"{sample_dir('sf0.001')}/documents.parquet").sort_values(
        "doc_id"
    )
    ids = reference_token_ids(TOKENIZER_NAME, docs.text, 2)
    offsets = accumulate(map(len, ids), initial=0)
    expected = zip(
        docs.doc_id,
        offsets,
        map(len, ids),
        (crc32(np.uint32(doc_tokens)) for doc_tokens in ids),
    )
    assert_rows(token_file_round_trip(spark, sample_dir("sf0.001")), expected)
