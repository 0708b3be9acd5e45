"""Small corpora. Every text here is made up for the tests."""

import random
import re
from collections.abc import Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthcast.sources.tables import create_small_dataframe

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "\x00 nul \x00",
    "no break and\x1cseparators\x85here",
    "Ünï ÜNÏ İstanbul ǅ ß 日本語のテキスト \U0001f600\U0001f600 é",
    "12345 !!! ... 67",
    "line\r\nline\r\n\n\nline\r",
]

# Names that the operators use for their intermediate or output columns.
CONFLICTING_COLUMNS = (
    "all block bucket cells col component_id copies count doc document first firsts gram held_out index kept leader "
    "leaders mass n new node origin parent place pos position print quality rank row shingles size ticket to verdict "
    "votes words"
).split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def prose(rng: random.Random, n_words: int) -> str:
    """Generate sentences of random words, about a third of which are stop words."""
    words = []
    for position in range(n_words):
        random_word = "".join(rng.choices("abcdefghiklmnoprstu", k=rng.randint(4, 8)))
        word = (
            rng.choice(["the", "of", "and", "to", "in", "a", "is"])
            if rng.random() < 0.35
            else random_word
        )
        words.append(word + "." * (position % 11 == 10 or position == n_words - 1))
    return " ".join(words)


def make_documents(
    spark: SparkSession, texts: Sequence[str | None], **overrides: Sequence
) -> DataFrame:
    """Create a documents DataFrame with up to three partitions. IDs start at 0 unless ``doc_id`` is overridden."""
    columns = {
        "doc_id": range(len(texts)),
        "lang": ["en"] * len(texts),
        "source": ["web"] * len(texts),
    } | overrides
    rows = zip(
        columns["doc_id"],
        texts,
        columns["lang"],
        columns["source"],
        (len(text) if text else None for text in texts),
    )
    return create_small_dataframe(spark, rows, DOCUMENTS_SCHEMA).coalesce(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("extra") for name in [*CONFLICTING_COLUMNS, "odd.name"]}
    )


def run_sql(statement: str, data_dir: str, table_name: str) -> pa.Table:
    path = Path(data_dir, f"{table_name}.parquet")
    with duckdb.connect() as conn:
        conn.read_parquet(
            f"{path}/*.parquet" if path.is_dir() else str(path)
        ).create_view(table_name)
        return pa.table(conn.sql(statement).arrow())


def reference_connected_components(
    node_ids: Sequence[int], edges: Sequence[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in node_ids}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
