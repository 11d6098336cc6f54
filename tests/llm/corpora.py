"""Helpers for small test corpora. All texts, vectors and conversations are synthetic."""

import random
import re
import string
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

DOCUMENTS = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
EMBEDDINGS = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32()), "label": pa.int32()}
)
TURNS = pa.schema(
    {
        "conv_id": pa.int64(),
        "turn": pa.int64(),
        "role": pa.string(),
        "text": pa.string(),
    }
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "one",
    "Two WORDS",
    "two words",
    "a b c a b c a b c",
    "same line\nsame line\n\n \n \nsame line \r\nsame line",
    "no break em\u0085next\x1cfile　wide   x",
    "İstanbul ΣΊΣΥΦΟΣ Straße K é ́x ǅ",
    "emoji 👩‍👩‍👧 𝔘𝔫𝔦 \x00 nul �",
    "<a href='#'>*$%&|</a>",
    "今天天气很好，我们一起去公园散步。",
    "x" * 5000,
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )


def generate_text(seed: int, n_words: int) -> str:
    """Generate `n_words` synthetic words from Zipf-distributed syllables."""
    rng = random.Random(seed)
    syllables = [
        consonant + vowel for consonant in "bdfghklmnprstv" for vowel in "aeiou"
    ]
    weights = [1 / rank for rank in range(1, len(syllables) + 1)]
    words = (
        rng.choices(syllables, weights, k=rng.randint(1, 3)) for _ in range(n_words)
    )
    return " ".join(map("".join, words))


def document_table(texts: list[str | None], **columns: list) -> pa.Table:
    """Build a table of English web documents with ids from 0; `columns` overrides the defaults."""
    defaults = {
        "doc_id": list(range(len(texts))),
        "text": texts,
        "lang": ["en"] * len(texts),
        "source": ["web"] * len(texts),
        "n_chars": [None if text is None else len(text) for text in texts],
    }
    return pa.table(defaults | columns, DOCUMENTS)


def create_documents_df(
    spark: SparkSession, texts: list[str | None], **columns: list
) -> DataFrame:
    return spark.createDataFrame(document_table(texts, **columns))


def write_corpus(corpus_dir: Path, **tables: pa.Table) -> str:
    for name, table in tables.items():
        pq.write_table(table, corpus_dir / f"{name}.parquet")
    return str(corpus_dir)


def read_texts(corpus_dir: str) -> dict[int, str | None]:
    table = pq.read_table(f"{corpus_dir}/documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def index_by_id(df: DataFrame) -> dict[int, dict]:
    """Collect rows into a dict keyed by the first column, which must be unique."""
    rows = df.toArrow().to_pylist()
    rows_by_id = {row[df.columns[0]]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def connected_components(adjacency: dict[int, list[int]]) -> dict[int, int]:
    component_ids = {}
    for root in sorted(adjacency):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = root
                stack += adjacency[node]
    return component_ids
