"""Synthetic corpora and shared helpers for tests."""

import random
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

DOCUMENT = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

# Column names that the operators use internally.
CONFLICTING_NAMES = (
    """cell component_id digest draw group key n_copies n_tokens node origin place rank
    row score size spans target threshold""".split()
)


def prose(seed: int, n_words: int = 120) -> str:
    """Generate sentences of synthetic words, deterministically for a given seed."""
    rng = random.Random(seed)
    syllables = "an el ir om us ta ke li mo ru sen dor val pit".split()
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    sentences = (" ".join(words[start : start + 12]) for start in range(0, n_words, 12))
    return " ".join(f"{sentence.capitalize()}." for sentence in sentences)


def replace_words(text: str, *positions: int) -> str:
    """Replace the words at the given positions with placeholders."""
    words = text.split(" ")
    for position in positions:
        words[position] = f"changed{position}"
    return " ".join(words)


def document_rows(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame from tuples, filling missing trailing columns with null."""
    records = [dict(zip(DOCUMENT.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, DOCUMENT))


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a DataFrame with one document per text and sequential IDs starting at 0."""
    return document_rows(spark, enumerate(texts))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add the ``CONFLICTING_NAMES`` columns, a column with a dotted name, and a map column."""
    columns = {name: lit("extra") for name in [*CONFLICTING_NAMES, "odd.name"]}
    return df.withColumns(columns | {"tags": create_map(lit(1), lit(2))})


EDGE_CASE_ROWS = [
    (1, None, None, None),
    (2, "", "en", "a"),
    (3, " \t\n", "en", "a"),
    (None, prose(1), None, "a"),
    *[(5, prose(2), "en", "b")] * 3,
    (6, prose(3), "en", None),
    (6, prose(4), "en", None),
    (7, prose(5, 150_000), "en", "b"),
    (8, "x" * 300_000, "xx", "c"),
    (9, "🧾 \x00 \ufeff", "", ""),
]


def table_rows(data_dir: str, table_name: str) -> list[dict]:
    """Read all rows of a Parquet table in ``data_dir`` as dicts."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def reference_component_ids(
    n_nodes: int, edges: Iterable[tuple[int, int]]
) -> list[int]:
    """Return the smallest node ID in each node's connected component."""
    components = [{node} for node in range(n_nodes)]
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            for node in merged:
                components[node] = merged
    return list(map(min, components))
