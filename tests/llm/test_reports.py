"""Test that every report handles nulls, duplicate rows and empty tables."""

import hashlib
import re

import pyarrow.parquet as pq
import pytest

from skyledger.llm import queries
from tests.llm.support import to_multiset, read_table_rows

ROW_PRESERVING_QUERIES = {
    queries.toxicity_scores: "documents",
    queries.quality_scores: "documents",
    queries.repeating_runs: "documents",
    queries.exact_duplicates: "documents",
    queries.near_duplicates: "documents",
    queries.secret_spans: "documents",
    queries.language_model_scores: "documents",
    queries.bpe_round_trip: "documents",
    queries.token_file_round_trip: "documents",
    queries.warc_round_trip: "pages",
}
OTHER_QUERIES = [
    queries.packed_sequences,
    queries.nearest_neighbours,
    queries.filter_interactions,
]


@pytest.fixture(scope="module")
def empty_tables(small_tables, tmp_path_factory):
    tables_dir = tmp_path_factory.mktemp("empty")
    for name in ("documents", "labels", "embeddings", "pages"):
        schema = pq.read_schema(small_tables / f"{name}.parquet")
        pq.write_table(schema.empty_table(), tables_dir / f"{name}.parquet")
    return tables_dir


@pytest.fixture(scope="module")
def odd_tables(small_tables, tmp_path_factory):
    """Copy the small tables, adding duplicate rows and nulls in every column, including IDs."""
    tables_dir = tmp_path_factory.mktemp("odd")
    for name in ("documents", "labels", "embeddings", "pages"):
        table = pq.read_table(small_tables / f"{name}.parquet")
        for column_index, column in enumerate(table.column_names):
            row_indices = [
                None if i % 11 == column_index else i for i in range(len(table))
            ]
            table = table.set_column(
                column_index, column, table[column].take(row_indices)
            )
        pq.write_table(
            table.take([*range(len(table)), *range(15)]), tables_dir / f"{name}.parquet"
        )
    return tables_dir


@pytest.mark.parametrize(
    "report",
    [*ROW_PRESERVING_QUERIES, *OTHER_QUERIES],
    ids=lambda report: report.__name__,
)
def test_report_handles_nulls_duplicates_and_empty_tables(
    spark, odd_tables, empty_tables, report
):
    result_df = report(spark, str(odd_tables))
    empty_df = report(spark, str(empty_tables))
    assert empty_df.collect() == [] and empty_df.dtypes == result_df.dtypes
    ids = [row[:1] for row in result_df.collect()]
    if report in ROW_PRESERVING_QUERIES:
        assert to_multiset(ids) == to_multiset(
            read_table_rows(
                odd_tables, ROW_PRESERVING_QUERIES[report], result_df.columns[0]
            )
        )
    assert ids


def test_exact_duplicates_match_python_reference(spark, sample_tables):
    ids_by_text = {}
    for doc_id, text in sorted(
        read_table_rows(sample_tables, "documents", "doc_id", "text")
    ):
        ids_by_text.setdefault(re.sub(r"(?a)\s+", " ", text or ""), []).append(doc_id)
    expected = [
        (
            doc_id,
            ids[0],
            len(ids),
            doc_id == ids[0],
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for text, ids in ids_by_text.items()
        for doc_id in ids
    ]
    assert to_multiset(
        queries.exact_duplicates(spark, str(sample_tables))
    ) == to_multiset(expected)
