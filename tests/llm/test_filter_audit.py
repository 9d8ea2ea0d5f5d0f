import random
import re
from bisect import bisect_left
from collections import Counter
from itertools import permutations

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from skyledger.llm import filter_audit, postings, queries
from skyledger.llm.definitions import FILTER_INTERACTIONS
from tests.llm.support import (
    EDGE_CASE_ROWS,
    to_multiset,
    run_duckdb_query,
    read_table_rows,
    with_conflicting_columns,
)

ID_LIST_STRATEGY = st.sets(st.integers(-40, 40)).map(sorted)


def get_failed_filters(rows):
    """Yield the set of standard filters that each (doc_id, text, part) row fails."""
    min_id_by_text = {}
    for doc_id, text, _ in sorted(
        (row for row in rows if row[0] is not None), key=lambda r: r[0]
    ):
        min_id_by_text.setdefault(text or "", doc_id)
    for doc_id, text, _ in rows:
        text = text or ""
        words = text.encode().split()
        filter_results = {
            "A": len(words) < 100,
            "B": 100 * len(set(words)) < 80 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
            "D": bool(set(text) & set("#$%&*|")),
            "E": doc_id is not None and doc_id > min_id_by_text[text],
        }
        yield {name for name, failed in filter_results.items() if failed}


def reference_filter_audit(flagged_rows, filters, label_names):
    """Compute the audit by applying the filters to (part, flags) rows in every order."""
    for part in {part for part, _ in flagged_rows}:
        part_flags = [flags for row_part, flags in flagged_rows if row_part == part]
        steps, shapley = [], Counter()
        for order in permutations(filters):
            remaining = part_flags
            for step, name in enumerate(order, 1):
                removed = [flags for flags in remaining if name in flags]
                remaining = [flags for flags in remaining if name not in flags]
                redundant = sum(name in flags for flags in part_flags) - len(removed)
                unique = sum(
                    flags.intersection(filters) == {name} for flags in part_flags
                )
                removed_by_label = [
                    sum(label in flags for flags in removed) for label in label_names
                ]
                counts = [
                    len(remaining),
                    len(removed),
                    redundant,
                    unique,
                    *removed_by_label,
                ]
                steps.append((part, "".join(order), step, *counts, name))
                shapley[name] += len(removed)
        yield from ((*row, shapley[name], name) for *row, name in steps)


def expected_audit(rows, labels):
    good_ids = {doc_id for doc_id, quality, _ in labels if quality == 1} - {None}
    toxic_ids = {doc_id for doc_id, _, is_toxic in labels if is_toxic == 1} - {None}
    flagged_rows = [
        (
            part or "",
            failed
            | {
                label
                for label, ids in [("good", good_ids), ("toxic", toxic_ids)]
                if doc_id in ids
            },
        )
        for (doc_id, _, part), failed in zip(rows, get_failed_filters(rows))
    ]
    return to_multiset(reference_filter_audit(flagged_rows, "ABCDE", ["good", "toxic"]))


def make_documents_df(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    )


@given(ID_LIST_STRATEGY, st.integers(-45, 45), st.integers(0, 80))
def test_galloping_search_matches_bisect_left(ids, target, start):
    start = min(start, len(ids))
    assert postings.galloping_search(ids, target, start) == bisect_left(
        ids, target, start
    )


@given(st.lists(ID_LIST_STRATEGY, max_size=6), ID_LIST_STRATEGY)
def test_union_and_difference_match_set_operations(posting_lists, ids):
    merged = postings.union(posting_lists)
    assert merged == sorted(set().union(*posting_lists))
    assert postings.difference(ids, merged) == sorted(set(ids) - set(merged))


def test_difference_avoids_full_scan_of_long_posting_list():
    assert postings.difference([-1, 10**11, 10**11 + 1], range(0, 10**12, 2)) == [
        -1,
        10**11 + 1,
    ]


def test_report_matches_python_and_sql_references(spark, sample_tables):
    rows = read_table_rows(sample_tables, "documents", "doc_id", "text", "lang")
    labels = read_table_rows(sample_tables, "labels", "doc_id", "quality", "toxic")
    report_df = queries.filter_interactions(spark, str(sample_tables))
    assert [dtype for _, dtype in report_df.dtypes[:10]] == [
        "string",
        "string",
        "int",
        *["bigint"] * 7,
    ]
    tables = {
        name: pq.read_table(sample_tables / f"{name}.parquet")
        for name in ("documents", "labels")
    }
    assert (
        to_multiset(report_df)
        == expected_audit(rows, labels)
        == to_multiset(run_duckdb_query(FILTER_INTERACTIONS, **tables))
    )


def test_standard_filter_threshold_boundaries(spark):
    def make_text(num_words, num_distinct):
        return " ".join(str(n % num_distinct) for n in range(num_words))

    cases = {
        make_text(100, 80): "",
        make_text(99, 99): "A",
        make_text(100, 79): "B",
        "Z" + "É😀é" * 3: "A",
        "Z" + "é" * 8: "AC",
        make_text(100, 100) + "|": "D",
    }
    rows = [
        (doc_id, text, "en") for doc_id, text in enumerate([*cases, make_text(100, 80)])
    ]
    flags_df = filter_audit.evaluate_standard_filters(
        make_documents_df(spark, rows)
    ).orderBy("doc_id")
    failed = [
        "".join(name for name in "ABCDE" if row[name]) for row in flags_df.collect()
    ]
    assert failed == [*cases.values(), "E"]


@pytest.mark.parametrize("texts", [EDGE_CASE_ROWS, []])
def test_audit_handles_edge_case_rows_and_labels(shuffling_spark, texts):
    rows = [(*row, [None, "", "de"][n % 3]) for n, row in enumerate(texts)]
    labels = [(1, 1, 0), (1, 0, 1), (1, 1, 0), (None, 1, 1), (3, None, 1), (99, 1, 1)]
    flags_df = filter_audit.with_labels(
        filter_audit.evaluate_standard_filters(
            make_documents_df(shuffling_spark, rows)
        ),
        with_conflicting_columns(
            shuffling_spark.createDataFrame(labels, ["doc_id", "quality", "toxic"])
        ),
    )
    audit_df = filter_audit.audit_filters(
        with_conflicting_columns(flags_df), "ABCDE", ["good", "toxic"]
    )
    assert to_multiset(audit_df) == expected_audit(rows, labels)


def test_large_partition_is_merged_in_bounded_ranges(shuffling_spark):
    rng = random.Random(1)
    flag_names = ["x", "y", "z", "rare"]
    flagged_rows = [
        (rng.choice("aaab"), {name for name in flag_names if rng.random() < 0.4})
        for _ in range(900)
    ]
    rows = [
        (part, *[name in flags or None for name in flag_names])
        for part, flags in flagged_rows
    ]
    flags_df = shuffling_spark.createDataFrame(rows, ["part", *flag_names])
    range_sizes = [
        row.rows
        for row in filter_audit.build_posting_lists(flags_df, flag_names, 16).collect()
    ]
    assert max(range_sizes) <= 16 and sum(range_sizes) == len(rows)
    audit_df = filter_audit.audit_filters(flags_df, "xyz", ["rare"], range_rows=16)
    assert to_multiset(audit_df) == to_multiset(
        reference_filter_audit(flagged_rows, "xyz", ["rare"])
    )


def test_audit_rejects_too_many_filters(spark):
    with pytest.raises(ValueError, match="filters can be audited"):
        filter_audit.audit_filters(spark.range(0), "ABCDEFGH")
