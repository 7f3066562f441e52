"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "ONE",
    "a\x00b",
    "é 😀 中文 x  y",
    "ab" * 200,
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row",
    "id",
    "key",
    "count",
    "size",
    "unit",
    "copies",
    "kept",
    "bucket",
    "start",
    "ids",
)


def generate_text(seed: int, n_words: int) -> str:
    """Generate sentences of random pseudo-words."""
    rng = random.Random(seed)
    syllables = "th er on an re he in ed nd ha at en es or nt ea ti st ou ing".split()
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    sentences = [
        " ".join(words[i : i + 9]).capitalize() + "." for i in range(0, n_words, 9)
    ]
    return "".join(sentence + rng.choice("  \n") for sentence in sentences).rstrip()


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Return the text with ``n_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def make_document_table(rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table from ``(doc_id, text[, source])`` tuples."""
    records = [
        (doc_id, text, None, source[0] if source else "web", text and len(text) or None)
        for doc_id, text, *source in rows
    ]
    return pa.Table.from_pylist(
        [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in records], DOCUMENT_SCHEMA
    )


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple], n_partitions: int = 3
) -> DataFrame:
    """Build a documents DataFrame with an extra column for each name in ``CONFLICTING_COLUMNS``."""
    docs = spark.createDataFrame(make_document_table(rows)).repartition(n_partitions)
    return docs.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("extra")))


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component by merging sets."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src].update(components[dst])
            components.update(dict.fromkeys(components[dst], components[src]))
    return {node: min(component) for node, component in components.items()}
