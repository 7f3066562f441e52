"""End-to-end tests for the corpus pipeline. All texts and addresses are synthetic."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from ringledger.llm.queries import TOKENIZER
from ringledger.llm.tokenization import Vocabulary
from tests.compare import rows
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    make_document_table,
    replace_random_words,
    generate_text,
)

GOOD_DOCS = [(i, generate_text(i, 100 + i), ["a", "b", None][i % 3]) for i in range(60)]
LOW_QUALITY_DOCS = [
    (i, generate_text(i, 80).replace(" ", "$$$ ")) for i in range(100, 130)
]
DUPLICATE_DOCS = [
    (200, GOOD_DOCS[0][1]),
    (201, replace_random_words(GOOD_DOCS[3][1], 0, 1)),
    GOOD_DOCS[6],
    (None, GOOD_DOCS[9][1]),
]
PII_DOCS = [
    (300, f"{generate_text(300, 200)} kim@example.org {generate_text(301, 20)}", "a")
]


def export_documents(output_dir, docs: list[tuple]) -> str:
    table = make_document_table(docs)
    for name in CONFLICTING_COLUMNS:
        table = table.append_column(name, pa.array(["extra"] * len(docs), pa.string()))
    pq.write_table(table, output_dir / "documents.parquet")
    labels = [
        {"doc_id": row[0], "quality": int(row in GOOD_DOCS)}
        for row in GOOD_DOCS + LOW_QUALITY_DOCS
    ]
    pq.write_table(pa.Table.from_pylist(labels), output_dir / "labels.parquet")
    return str(output_dir)


@pytest.fixture(scope="module")
def pieces(spark, tmp_path_factory) -> list[tuple]:
    docs = [
        *GOOD_DOCS,
        *LOW_QUALITY_DOCS,
        *DUPLICATE_DOCS,
        *PII_DOCS,
        *((*row, "a") for row in enumerate(EDGE_CASE_TEXTS, 400)),
    ]
    packed_df = corpus_pipeline.run(
        spark, export_documents(tmp_path_factory.mktemp("corpus"), docs)
    )
    return rows(packed_df, "doc_id", "start", "ids")


def test_drops_low_quality_and_duplicate_docs_and_resamples_by_source_weight(pieces):
    copy_counts = Counter(doc_id for doc_id, start, _ in pieces if start == 0)
    assert not [doc_id for doc_id in copy_counts if 100 <= doc_id < 300]
    assert {
        copy_counts[doc_id] for doc_id, _, source in GOOD_DOCS if source == "a"
    } == {2}
    assert {
        copy_counts[doc_id] for doc_id, _, source in GOOD_DOCS if source == "b"
    } == {1, 2}
    assert {
        copy_counts[doc_id] for doc_id, _, source in GOOD_DOCS if source is None
    } == {0, 1}


def test_packed_ids_decode_to_input_text_with_pii_replaced(pieces):
    def decode_document(target_id: int) -> str:
        segments = (
            (start, ids) for doc_id, start, ids in pieces if doc_id == target_id
        )
        ids = {
            i: x
            for start, ids in segments
            for i, x in enumerate(np.frombuffer(ids, "<u4"), start)
        }
        return (
            Vocabulary.load(TOKENIZER, 0)
            .tokenizer()
            .decode([ids[i] for i in sorted(ids)][:-1])
        )

    assert decode_document(0) == GOOD_DOCS[0][1]
    changed_words = set(PII_DOCS[0][1].split()) ^ set(decode_document(300).split())
    assert len(changed_words) == 2 and all("@" in word for word in changed_words)


def test_empty_input_returns_no_sequences(spark, tmp_path):
    assert corpus_pipeline.run(spark, export_documents(tmp_path, [])).count() == 0
