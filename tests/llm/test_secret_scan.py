import hashlib
import random
import re
import string

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from skyledger.llm import queries, secret_scan
from tests.llm.support import (
    EDGE_CASE_ROWS,
    to_multiset,
    documents,
    generate_text,
    read_table_rows,
)

# All credentials in these tests are fake.
HEX_SECRET = "9f86d081884c7d659a2feaa0c55ad015"
ACCESS_KEY = "AKIA" + "Q7X2M4ZP9T1B"
UNLABELLED_SECRET = "qZ7xK2mVb9RtW4pLc8NfH3sD"
SECRET_PATTERNS = [
    (
        "assign",
        r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)""",
        8,
    ),
    ("access", "(AKIA[A-Z0-9]+)", 16),
    ("hex", "([0-9a-f]+)", 32),
]
NON_SECRET_TOKENS = """
    AbstractSingletonProxyFactoryBean getElementsByTagName XMLHttpRequestUpload internationalization
    MAXIMUM_RETRY_ATTEMPTS test_parse_utf8_input usr/local/share/documentation
    4111111111111111 31415926535897932384626433832 +-------+--------------+ xxxxxxxxxxxxxxxxxxxxxxxx
    Donaudampfschifffahrtsgesellschaft state-of-the-art-language-models 2026-11-01-release-notes
"""


def reference_secret_spans(text):
    matches = [
        (match.start(), pattern_index, f"{kind}:{match.start()}:{match.end()}")
        for pattern_index, (kind, pattern, min_length) in enumerate(SECRET_PATTERNS)
        for match in re.finditer(pattern, text or "")
        if len(match[1]) >= min_length
    ]
    return [span for *_, span in sorted(matches)]


@pytest.fixture(scope="module")
def scanner(spark, sample_tables):
    docs_df = queries.read_table(spark, str(sample_tables), "documents")
    return secret_scan.train(secret_scan.generate_labelled_samples(docs_df))


def test_report_finds_all_pattern_matches_without_flagging_prose(spark, sample_tables):
    expected = []
    for doc_id, text in read_table_rows(sample_tables, "documents", "doc_id", "text"):
        spans = ",".join(reference_secret_spans(text))
        counts = [spans.count(kind) for kind, *_ in SECRET_PATTERNS]
        expected.append(
            (doc_id, *counts, hashlib.sha256(spans.encode()).hexdigest(), spans)
        )
    assert any(row[-1] for row in expected)
    assert to_multiset(queries.secret_spans(spark, str(sample_tables))) == to_multiset(
        expected
    )


def test_report_detects_key_not_matched_by_any_pattern(spark, tmp_path):
    rows = [
        *EDGE_CASE_ROWS,
        (7, f"token: {UNLABELLED_SECRET[::-1]} or {UNLABELLED_SECRET}"),
    ]
    pq.write_table(
        pa.table(list(zip(*rows)), ["doc_id", "text"]), tmp_path / "documents.parquet"
    )
    report_df = queries.secret_spans(spark, str(tmp_path)).select(
        "doc_id", "base_sha256", "spans"
    )
    secret_row = (
        7,
        hashlib.sha256(b"assign:0:31").hexdigest(),
        "assign:0:31,random:35:59",
    )
    clean_rows = [
        (doc_id, hashlib.sha256().hexdigest(), "") for doc_id, _ in EDGE_CASE_ROWS
    ]
    assert to_multiset(report_df) == to_multiset([*clean_rows, secret_row])


@pytest.mark.parametrize(
    ("text", "spans"),
    [
        (f'😀 Token = "{HEX_SECRET}"', [("assign", 2, 43), ("hex", 11, 43)]),
        ("API_KEY:abcdefgh apikey='abcdefg'", [("assign", 0, 16)]),
        ("token=secret: abcdefghi", []),
        ("toKen=abcdefghi", []),
        (f"{ACCESS_KEY} {HEX_SECRET}", [("access", 0, 16), ("hex", 17, 49)]),
        (f"{'0' * 31} AKIA{'A' * 11}", []),
        (f"é {UNLABELLED_SECRET}.", [("random", 2, 26)]),
        (NON_SECRET_TOKENS, []),
    ],
)
def test_scanner_returns_expected_spans(scanner, text, spans):
    assert scanner.spans(pa.array(["abc", text, "", "def"])) == [[], spans, [], []]


@pytest.mark.parametrize(
    "alphabet",
    [
        string.ascii_letters + string.digits,
        string.ascii_lowercase + string.digits,
        "0123456789ABCDEF",
    ],
)
def test_detects_unseen_random_keys(scanner, alphabet):
    rng = random.Random(3)
    keys = ["".join(rng.choices(alphabet, k=28)) for _ in range(300)]
    assert sum(map(bool, scanner.spans(pa.array(keys)))) > 0.97 * len(keys)


def test_markov_chains_learn_from_training_labels(spark):
    samples = [
        ("ab" * 200, True),
        ("cd" * 200, False),
        (None, True),
        ("cd" * 999, None),
    ]
    scanner = secret_scan.train(
        spark.createDataFrame(samples, "text string, is_secret boolean")
    )
    assert scanner.spans(pa.array(["ab" * 9, "cd" * 9])) == [[("random", 0, 18)], []]


def test_redact_replaces_only_secrets(spark, scanner):
    long_text = generate_text(1, 50_000)
    secret_rows = [
        (7, f"passwd={HEX_SECRET}Z and {UNLABELLED_SECRET}"),
        (None, f"{long_text} {ACCESS_KEY}"),
    ]
    docs_df = documents(spark, EDGE_CASE_ROWS + secret_rows).withColumn(
        "n_chars", F.lit(-1)
    )
    redacted_df = secret_scan.redact(docs_df, scanner, "*")
    assert redacted_df.dtypes == docs_df.dtypes
    redacted_rows = [
        (7, "passwd=* and *", 14),
        (None, f"{long_text} *", len(long_text) + 2),
    ]
    expected = [(*row, -1) for row in EDGE_CASE_ROWS] + redacted_rows
    assert to_multiset(redacted_df.select("doc_id", "text", "n_chars")) == to_multiset(
        expected
    )


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []])
def test_trains_usable_scanner_on_edge_case_or_empty_corpus(spark, rows):
    scanner = secret_scan.train(
        secret_scan.generate_labelled_samples(documents(spark, rows))
    )
    assert list(
        map(len, scanner.spans(pa.array([UNLABELLED_SECRET, "getConnectionTimeout"])))
    ) == [1, 0]
