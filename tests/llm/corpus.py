"""Small test corpora. All text is synthetic and includes deliberate edge cases."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

import numpy as np
from hypothesis import strategies as st
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from riskloom.llm.tokenizing import get_tokenizer_path
from riskloom.sources.tables import create_local_df

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = (
    "id_range start length offset token_ids fingerprint component_id parent node row place report"
    " kept score predicted label draw shard id language step perplexity n_words count"
).split()
_SYLLABLES = "ba de fi go lu me no pa ri sa to vé zu".split()

ANY_TEXT = st.text(max_size=60) | st.text(
    " \n\t\r.,!'#sAaéİΣд▁語\xa0 ́\x1c1", max_size=60
)


def generate_text(seed: int, num_words: int = 120) -> str:
    """Generate sentences and lines of synthetic words, a few of which occur frequently."""
    rng, parts = random.Random(seed), []
    while num_words > 0:
        sentence = [
            "".join(rng.choices(_SYLLABLES, k=rng.choice([1, 1, 2, 3])))
            for _ in range(min(num_words, rng.randint(4, 14)))
        ]
        parts += [" ".join(sentence).capitalize() + ".", rng.choice("  \n")]
        num_words -= len(sentence)
    return "".join(parts[:-1])


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\v\f ",
    "one",
    "  Two  WORDS \n",
    "a\xa0b c\x00d\x85e ́f ▁g",
    "ÉTÉ İ ß ﬁ 語語語 😀 it's <|endoftext|> </s>",
    "same line\r\nsame line\r\n\n\nsame line",
    "x" * 5_000,
    "la " * 700,
    generate_text(99, 12_000),
]
# All edge-case texts, plus a duplicate row, a duplicate ID, a null ID and the maximum ID.
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS, 1_000),
    *[(-5, generate_text(98))] * 2,
    (1_003, "another"),
    (None, generate_text(97)),
    (2**63 - 1, "last"),
]


def documents(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 3
) -> DataFrame:
    """Create a ``(doc_id, text)`` DataFrame with extra columns that must not affect results."""
    df = create_local_df(spark, rows, "doc_id long, text string").repartition(
        partitions
    )
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("extra")))


def sort_by_id(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows by ID (nulls first), then by text."""
    return sorted(
        rows, key=lambda row: (row[0] is not None, row[0], (row[1] or "").encode())
    )


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def reference_token_ids(
    tokenizer_name: str, texts: Iterable[str | None], eos_id: int
) -> list[list[int]]:
    """Encode each full text with the tokenizers library and append ``eos_id``."""
    tokenizer = Tokenizer.from_file(get_tokenizer_path(tokenizer_name))
    tokenizer.encode_special_tokens = True
    return [
        [*tokenizer.encode(t or "", add_special_tokens=False).ids, eos_id]
        for t in texts
    ]


def unpack_token_ids(packed: bytes) -> list[int]:
    return np.frombuffer(packed, "<u4").tolist()
