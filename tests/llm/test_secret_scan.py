"""Test pattern spans against Python regexes, and the randomness model on unseen tokens.

All credentials in this file are synthetic.
"""

import hashlib
import random
import re
import string

import pytest
from pyspark.sql.functions import col

from ringledger.llm import queries, secret_scan
from ringledger.llm.frames import read_table
from tests.compare import to_dicts, rows
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df, generate_text
from tests.plans import assert_distributed

SECRET_NAME_PATTERN = "(password|passwd|secret|token|api_?key)"
ASSIGNMENT_PATTERN = (
    rf"""(?ai){SECRET_NAME_PATTERN}["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)


def find_spans_by_regex(text: str | None, whole: bool = False) -> list[tuple]:
    rules = [
        ("assign", ASSIGNMENT_PATTERN, 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    spans = [
        (kind, *match.span(0 if whole else group))
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def model(spark):
    docs = make_documents_df(
        spark,
        [
            *enumerate(EDGE_CASE_TEXTS),
            *((i, generate_text(i, 300)) for i in range(10, 40)),
        ],
    )
    return secret_scan.train_randomness_model(
        secret_scan.generate_labelled_samples(docs, max_phrases=4000)
    )


def scan_texts(spark, model, texts: list) -> list[list[tuple]]:
    docs = make_documents_df(spark, enumerate(texts)).orderBy("doc_id")
    spans_df = docs.select(
        secret_scan.find_secret_spans(col("text"), model).alias("spans")
    )
    assert_distributed(spans_df)
    return [
        [tuple(span.values()) for span in row["spans"]] for row in to_dicts(spans_df)
    ]


def test_pattern_spans_have_exact_code_point_offsets(spark, model):
    rng = random.Random(0)
    parts = [
        "token",
        "API_Key",
        "apikey",
        "PassWD",
        "ſecret",
        ":",
        "=",
        " ",
        '"',
        "'",
        "😀",
        "\n",
    ]
    parts += ["abc", "0123456789ab", "AKIA", "Z9Z9Z9Z9", "é"]
    texts = ["".join(rng.choices(parts, k=60)) for _ in range(300)]
    texts += [
        *EDGE_CASE_TEXTS,
        "token:token:abcdef",
        "AKIA" + "A" * 15,
        "AKIA" + "A" * 16,
        "f" * 23,
    ]
    texts += ["😀 secret = 'abcdef' " * 5000]
    actual = [
        [x for x in spans if x[0] != "random"]
        for spans in scan_texts(spark, model, texts)
    ]
    assert actual == [find_spans_by_regex(text) for text in texts]


def test_flags_random_tokens_but_not_identifiers(spark, model):
    rng = random.Random(1)
    alphabets = [
        string.ascii_letters + string.digits,
        secret_scan.ALPHABET,
        "0123456789ABCDEF",
    ]
    keys = [
        "".join(rng.choices(alphabet, k=32))
        for alphabet in alphabets
        for _ in range(100)
    ]
    non_secrets = """internationalization getElementsByClassName MAXIMUM_RETRY_ATTEMPTS
        src/main/resources/templates customer-billing-address-2 ConcurrentModificationException
        4111111111111111 ---------------------- thereonheingatenedorst""".split()
    actual = scan_texts(
        spark, model, [f"see {token} here" for token in [*keys, *non_secrets]]
    )
    assert actual[: len(keys)].count([("random", 4, 36)]) >= 0.98 * len(keys)
    assert actual[len(keys) :] == [[]] * len(non_secrets)


def test_pattern_match_is_not_also_flagged_as_random(spark, model):
    assert scan_texts(spark, model, ["token=Zq8Lx3Vb7Kd1Wm9Pt4Hc6Ry2"]) == [
        [("assign", 6, 30)]
    ]


def test_finds_all_secrets_in_large_log(spark, model):
    line = "token=Zq8Lx3Vb7Kd1Wm9Pt4Hc6Ry2 Zq8Lx3Vb7Kd1Wm9Pt4Hc6Ry2\n"
    n_lines = 20_000
    starts = range(0, len(line) * n_lines, len(line))
    pairs = ([("assign", i + 6, i + 30), ("random", i + 31, i + 55)] for i in starts)
    assert scan_texts(spark, model, [line * n_lines]) == [
        [span for pair in pairs for span in pair]
    ]


def test_training_and_scanning_handle_empty_corpus(spark):
    docs = make_documents_df(spark, [])
    model = secret_scan.train_randomness_model(
        secret_scan.generate_labelled_samples(docs, max_phrases=50)
    )
    assert scan_texts(spark, model, []) == []


def test_query_hashes_pattern_spans(spark, sample):
    def summarise_spans(text: str) -> tuple[str, str]:
        spans_text = ",".join(
            ":".join(map(str, span)) for span in find_spans_by_regex(text, whole=True)
        )
        return hashlib.sha256(spans_text.encode()).hexdigest(), spans_text.count("hex")

    texts = rows(read_table(spark, sample, "documents"), "doc_id", "text")
    actual = rows(
        queries.secret_findings(spark, sample), "doc_id", "base_sha256", "n_hex"
    )
    assert actual == [(doc_id, *summarise_spans(text)) for doc_id, text in texts]


def test_query_assignment_spans_start_at_key_name(spark, tmp_path):
    cases = [
        ("😀 API_Key' = 'abcdef'", (1, 0, 0), "assign:2:20"),
        ("password = abcde", (0, 0, 0), ""),
        ("token:token:abcdef", (0, 0, 0), ""),
        ("token=" + "f" * 24, (1, 0, 1), "assign:0:30,hex:6:30"),
        ("secret:AKIA" + "Z" * 16, (1, 1, 0), "assign:0:27,access:7:27"),
        ("0" * 23 + "apikey=abcdef", (1, 0, 1), "hex:0:24,assign:23:36"),
        (None, (0, 0, 0), ""),
    ]
    docs = make_documents_df(spark, enumerate(text for text, _, _ in cases))
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    result_df = queries.secret_findings(spark, str(tmp_path))
    assert rows(
        result_df, "doc_id", "n_assign", "n_access", "n_hex", "base_sha256"
    ) == [
        (doc_id, *counts, hashlib.sha256(spans_text.encode()).hexdigest())
        for doc_id, (_, counts, spans_text) in enumerate(cases)
    ]
