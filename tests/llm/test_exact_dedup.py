import hashlib

import pyarrow.parquet as pq

from skyledger.llm import exact_dedup, queries
from skyledger.llm.definitions import EXACT_DUPLICATES
from tests.llm.support import EDGE_CASE_ROWS, to_multiset, run_duckdb_query, documents

# A published pair of different texts with the same MD5 hash.
MD5_COLLISION_TEXTS = [
    "TEXTCOLLBYfGiJUETHQ4hAcKSMd5zYpgqf1YRDhkmxHkhPWptrkoyz28wnI9V0aHeAuaKnak",
    "TEXTCOLLBYfGiJUETHQ4hEcKSMd5zYpgqf1YRDhkmxHkhPWptrkoyz28wnI9V0aHeAuaKnak",
]


def test_report_matches_reference_sql_without_python_udfs(spark, sample_tables):
    report = queries.exact_duplicates(spark, str(sample_tables))
    table = pq.read_table(sample_tables / "documents.parquet")
    assert to_multiset(report) == to_multiset(
        run_duckdb_query(EXACT_DUPLICATES, documents=table)
    )
    plan = report._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan


def test_handles_edge_cases_and_skew_without_broadcast(shuffling_spark):
    skewed_rows = [
        (100 + n, "the" + " \t"[n % 2] * (1 + n % 3) + "same") for n in range(60)
    ]
    docs = documents(
        shuffling_spark, [*EDGE_CASE_ROWS, *skewed_rows, (7, " "), (8, "the same ")]
    )
    expected = run_duckdb_query(
        EXACT_DUPLICATES, documents=docs.select("doc_id", "text").toArrow()
    )
    assert to_multiset(exact_dedup.find_exact_duplicates(docs)) == to_multiset(expected)


def test_hash_collisions_are_not_treated_as_duplicates(spark):
    assert (
        len({hashlib.md5(text.encode()).digest() for text in MD5_COLLISION_TEXTS}) == 1
    )
    result = exact_dedup.find_exact_duplicates(
        documents(spark, enumerate([*MD5_COLLISION_TEXTS, MD5_COLLISION_TEXTS[1]]))
    )
    assert to_multiset(result.select("doc_id", "keep_id", "group_size")) == to_multiset(
        [(0, 0, 1), (1, 1, 2), (2, 1, 2)]
    )


def test_dedup_keeps_one_row_per_text_and_preserves_columns(shuffling_spark):
    docs = documents(shuffling_spark, EDGE_CASE_ROWS)
    deduplicated = exact_dedup.drop_exact_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert to_multiset(deduplicated.select("doc_id", "text")) == to_multiset(
        set(EDGE_CASE_ROWS) - {(3, ""), EDGE_CASE_ROWS[7]}
    )


def test_empty_table_has_no_duplicates(spark):
    assert exact_dedup.find_exact_duplicates(documents(spark, [])).count() == 0
