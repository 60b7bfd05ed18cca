"""Builders for small test corpora."""

from __future__ import annotations

import random
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import strategies as st
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from playmart.llm.ragged import Ragged
from tests.building import make_df

Row = tuple[int | None, str | None]

# Column names that the operators use internally, included to test for name collisions.
CLASHING_NAMES = """
    ids length offset sequence_id start kept keep_id suspect winner bytes fingerprint term component
    pile others n_removed score toxic host verdict features label row key _key_hash dotted.name
""".split()

TRICKY_PARTS = (
    "a aa the ing É é e\u0301 ß Σ İ 語 \U0001f3b5 7 ' 's 'll . , ! \0 <|".split()
)
TRICKY_PARTS += [
    " the",
    " ",
    "  ",
    "\n",
    "\t",
    "\u00a0",
    "\u2028",
    "\u0085",
    "<|endoftext|>",
]
tricky_texts = (
    st.lists(st.sampled_from(TRICKY_PARTS), max_size=300).map("".join) | st.text()
)


def generate_text(num_words: int, seed: int = 0, vocabulary: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


LONG_TEXT = generate_text(60_000, seed=1)

# Null, empty, blank and very long texts, ties, a duplicate row, a duplicate ID and null IDs.
EDGE_CASE_ROWS: list[Row] = [
    (5, None),
    (4, ""),
    (3, " \t\n"),
    (-(2**63), LONG_TEXT),
    (2**63 - 1, "Café \U0001f3b5 <|endoftext|>"),
    (7, generate_text(80, seed=2)),
    (6, generate_text(80, seed=2)),
    (8, generate_text(70, seed=3)),
    (8, generate_text(70, seed=3)),
    (9, "one text"),
    (9, "another text"),
    (None, generate_text(80, seed=2)),
    (None, None),
]


def create_docs_df(spark: SparkSession, rows: Iterable[Row]) -> DataFrame:
    """Create a multi-partition documents DataFrame with null metadata and colliding column names."""
    docs_df = make_df(
        spark,
        "doc_id long, text string, lang string, source string, n_chars long",
        rows,
    )
    return docs_df.repartition(3).withColumns(
        {name: lit("extra") for name in CLASHING_NAMES}
    )


def to_ragged(*texts: str | None) -> Ragged:
    return Ragged.from_arrow(pa.array(texts, pa.string()))


def unpack_token_ids(packed: bytes) -> list[int]:
    return np.frombuffer(packed, "<u4").tolist()


def read_column_by_doc_id(data_dir: str, table_name: str, column: str) -> dict:
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table[column].to_pylist()))
