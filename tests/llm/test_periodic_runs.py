import hashlib
import random
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from skyledger.llm import periodic_runs, queries
from skyledger.llm.periodic_runs import DEFAULT_RUN_THRESHOLDS, RunThresholds
from tests.llm.support import (
    EDGE_CASE_ROWS,
    to_multiset,
    documents,
    generate_text,
    read_table_rows,
)


def reference_runs(words, rule=DEFAULT_RUN_THRESHOLDS):
    """Find runs by comparing words at every lag. A run's period is its smallest matching lag."""
    word_to_id = {}
    word_ids = np.array(
        [word_to_id.setdefault(word, len(word_to_id)) for word in words], np.int32
    )
    period_by_span = {}
    for lag in range(1, len(words) // rule.min_repeats + 1):
        boundaries = np.flatnonzero(
            np.diff(word_ids[lag:] == word_ids[:-lag], prepend=False, append=False)
        )
        starts = boundaries[::2]
        lengths = boundaries[1::2] - boundaries[::2] + lag
        is_long_enough = lengths >= max(rule.min_length, rule.min_repeats * lag)
        for span in zip(
            starts[is_long_enough].tolist(), lengths[is_long_enough].tolist()
        ):
            period_by_span.setdefault(span, lag)
    return sorted(
        ((*span, lag) for span, lag in period_by_span.items()), key=lambda r: r[::2]
    )


def by_brute_force(text, rule=DEFAULT_RUN_THRESHOLDS):
    words = (text or "").encode().split()
    runs = reference_runs(words, rule)
    dropped_indices = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return (
        runs,
        b" ".join(
            word for i, word in enumerate(words) if i not in dropped_indices
        ).decode(),
    )


def expected_report(doc_id, text):
    runs, collapsed = by_brute_force(text)
    top_run = max(runs, key=lambda run: Fraction(run[1], run[2]), default=None)
    runs_csv = "".join(f"{start},{length},{period}\n" for start, length, period in runs)
    digests = [
        hashlib.sha256(value.encode()).hexdigest() for value in (runs_csv, collapsed)
    ]
    top_run_fields = (
        (*top_run, 1000 * top_run[1] // top_run[2]) if top_run else [None] * 4
    )
    return (doc_id, len(runs), *top_run_fields, *digests)


def found(texts, rule=DEFAULT_RUN_THRESHOLDS):
    rows = periodic_runs.findings(rule, pa.array(texts, pa.string())).to_pylist()
    return [
        ([tuple(run.values()) for run in row["runs"]], row["collapsed"]) for row in rows
    ]


def nested_repeats(rng, depth):
    """Generate nested repeats over a three-word vocabulary, truncated at a random position."""
    if depth == 0:
        return rng.choices("abc", k=rng.randint(1, 4))
    pattern = [
        word
        for _ in range(rng.randint(1, 2))
        for word in nested_repeats(rng, depth - 1)
    ]
    return (
        pattern * rng.choice([1, 2, 3, 3, 4, 9])
        + pattern[: rng.randrange(len(pattern))]
    )


def test_report_matches_brute_force(spark, sample_tables):
    rows = read_table_rows(sample_tables, "documents", "doc_id", "text")
    expected = [expected_report(*row) for row in rows]
    assert any(row[1] for row in expected)
    assert to_multiset(
        queries.repeating_runs(spark, str(sample_tables))
    ) == to_multiset(expected)


@pytest.mark.parametrize(
    ("text", "runs", "collapsed"),
    [
        ("a " * 23, [], "a " * 22 + "a"),
        ("x " + "a\n" * 24 + "y", [(1, 24, 1)], "x a y"),
        ("a A " * 12 + "a", [(0, 25, 2)], "a A"),
        (" ".join(("123456789" * 3)[:26]), [], " ".join(("123456789" * 3)[:26])),
        (" ".join("123456789" * 3), [(0, 27, 9)], " ".join("123456789")),
        (
            ("a " * 24 + "b ") * 3,
            [(0, 24, 1), (0, 75, 25), (25, 24, 1), (50, 24, 1)],
            "a b",
        ),
    ],
)
def test_detects_and_collapses_known_runs(text, runs, collapsed):
    assert found([text, "", text]) == [(runs, collapsed), ([], ""), (runs, collapsed)]


@pytest.mark.parametrize(
    "rule", [DEFAULT_RUN_THRESHOLDS, RunThresholds(5, 2), RunThresholds(60, 4)]
)
def test_detects_nested_and_overlapping_runs(rule):
    rng = random.Random(1)
    texts = [" ".join(nested_repeats(rng, 1 + n % 4)) for n in range(120)]
    expected = [by_brute_force(text, rule) for text in texts]
    assert max(period for runs, _ in expected for *_, period in runs) > 1500
    assert found(texts, rule) == expected


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.text("ab", max_size=90), min_size=1),
    st.integers(1, 9),
    st.integers(2, 4),
)
def test_two_word_vocabulary_matches_brute_force_for_any_thresholds(
    letter_strings, min_length, min_repeats
):
    texts = [" ".join(text) for text in letter_strings]
    rule = RunThresholds(min_length, min_repeats)
    assert found(texts, rule) == [by_brute_force(text, rule) for text in texts]


def test_hash_collisions_do_not_affect_runs(monkeypatch):
    monkeypatch.setattr(periodic_runs, "scramble", np.zeros_like)
    texts = [" ".join(nested_repeats(random.Random(seed), 2)) for seed in range(12)]
    assert found(texts) == list(map(by_brute_force, texts))


@pytest.mark.parametrize("rule", [DEFAULT_RUN_THRESHOLDS, RunThresholds(6, 2)])
def test_detects_long_periods_composed_of_short_runs(rule):
    def make_table_text(rng):
        widths = [rng.randint(1, 40) for _ in range(rng.randint(1, 4))]
        row = [
            word
            for width in widths
            for word in rng.choice(["0", "01", "012"]) * width + "|"
        ]
        words = row * 5
        return " ".join(words[rng.randrange(len(row)) : -rng.randint(1, 2 * len(row))])

    texts = [make_table_text(random.Random(seed)) for seed in range(300)]
    assert found(texts, rule) == [by_brute_force(text, rule) for text in texts]


@pytest.mark.parametrize("width", [100, 2000])
def test_zero_filled_rows_require_few_diagonal_scans(monkeypatch, width):
    def match_spy(*args, original=periodic_runs._matches_up_to):
        calls.append(1)
        return original(*args)

    calls = []
    monkeypatch.setattr(periodic_runs, "_matches_up_to", match_spy)
    ((runs, _),) = found([" ".join(f"row{n}" + " 0" * width for n in range(50))])
    assert (
        runs == [(n * (width + 1) + 1, width, 1) for n in range(50)]
        and len(calls) < 500
    )


def test_handles_very_long_texts_and_periods():
    passage = generate_text(1, 40_000)
    texts = ["spam " * 300_000, f"{passage} " * 3]
    assert found(texts) == [
        ([(0, 300_000, 1)], "spam"),
        ([(0, 120_000, 40_000)], passage),
    ]


@pytest.mark.parametrize(
    "rows", [[*EDGE_CASE_ROWS, (7, "a " * 30 + "b c " * 30), (7, "é\t" * 24)], []]
)
def test_summarize_runs_handles_edge_cases_ties_and_empty_input(shuffling_spark, rows):
    report_df = queries.summarize_runs(documents(shuffling_spark, rows))
    assert to_multiset(report_df) == to_multiset(expected_report(*row) for row in rows)


def test_collapse_runs_changes_only_texts_with_runs(spark):
    docs_df = documents(spark, [*EDGE_CASE_ROWS, (7, "go  " + "on and\n" * 20)])
    docs_df = docs_df.withColumn("n_chars", F.lit(-1))
    collapsed_df = periodic_runs.collapse_runs(docs_df)
    assert collapsed_df.dtypes == docs_df.dtypes
    expected = [*[(*row, -1) for row in EDGE_CASE_ROWS], (7, "go on and", 9)]
    assert to_multiset(collapsed_df.select("doc_id", "text", "n_chars")) == to_multiset(
        expected
    )


def test_thresholds_reject_min_repeats_below_two():
    with pytest.raises(ValueError, match="two repeats"):
        RunThresholds(min_repeats=1)
