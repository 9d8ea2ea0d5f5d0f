import gzip
import hashlib
import re
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PythonException

from skyledger.llm import queries, warc
from skyledger.llm.definitions import WARC_RECORDS
from tests.llm.support import (
    EDGE_CASE_ROWS,
    to_multiset,
    run_duckdb_query,
    read_table_rows,
    with_conflicting_columns,
)

# All pages are synthetic. One mimics a WARC record to verify that payloads cannot inject records.
PAGES = [
    *[(page_id, "https://example.com/", html) for page_id, html in EDGE_CASE_ROWS],
    *[(20 + n, None, "é" * 50) for n in range(30)],
    *[
        (60 + n, "https://example.com/ü\r\nWARC-Type: x", "é" * 49 + "!")
        for n in range(2)
    ],
    (70, "", "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"),
]


def archived(spark, output_dir, rows):
    pages = spark.createDataFrame(
        rows, "page_id bigint, url string, html string"
    ).coalesce(2)
    archive = warc.WarcArchive(spark, output_dir)
    archive.write(with_conflicting_columns(pages))
    return archive, pages.toArrow()


def reference_warc_records(pages):
    responses = {}
    for page_id, html in sorted(pages):
        payload = (html or "").encode()
        response_id = (
            responses.setdefault(payload, page_id) if len(payload) >= 100 else page_id
        )
        type_and_ref = (
            ("response", None) if response_id == page_id else ("revisit", response_id)
        )
        yield (
            page_id,
            len(payload),
            hashlib.sha256(payload).hexdigest(),
            *type_and_ref,
        )


def test_round_trip_query_matches_python_and_sql_references(spark, sample_tables):
    expected = run_duckdb_query(
        WARC_RECORDS, pages=pq.read_table(sample_tables / "pages.parquet")
    )
    assert to_multiset(
        queries.warc_round_trip(spark, str(sample_tables))
    ) == to_multiset(expected)
    assert to_multiset(
        reference_warc_records(
            read_table_rows(sample_tables, "pages", "page_id", "html")
        )
    ) == to_multiset(expected)


def test_revisits_of_large_page_are_read_in_bounded_batches(spark, output):
    archive, _ = archived(spark, output, [(1, None, "ab" * 2**19)])
    index_df = archive.index.selectExpr(
        "payload_bytes", "struct(file, offset, length) AS place"
    )
    revisits = index_df.toArrow().take(pa.array([0] * 3000)).to_batches()
    batches = warc._read_records(archive.folder, "place", "record", revisits)
    row_counts, byte_sizes = zip(*[(len(batch), batch.nbytes) for batch in batches])
    assert sum(row_counts) == 3000 and max(byte_sizes) < 10 << 20


@pytest.mark.parametrize("rows", [PAGES, []])
def test_edge_case_pages_round_trip(shuffling_spark, output, rows):
    archive, pages = archived(shuffling_spark, output, rows)
    columns = [
        "page_id",
        "length(payload)",
        "sha2(payload, 256)",
        "record_type",
        "refers_to",
    ]
    assert to_multiset(archive.read().selectExpr(*columns)) == to_multiset(
        run_duckdb_query(WARC_RECORDS, pages=pages)
    )


def test_files_are_readable_without_index(spark, output):
    archived(spark, output, PAGES)
    remaining = b"".join(
        gzip.decompress(file.read_bytes()) for file in Path(output).glob("records/*.gz")
    )
    records = []
    while remaining:
        header, remaining = remaining.split(b"\r\n\r\n", 1)
        records.append(dict(re.findall(r"\r\n([\w-]+): ([^\r]*)", header.decode())))
        length = int(records[-1]["Content-Length"])
        assert (
            header.startswith(b"WARC/1.1\r\n")
            and remaining[length : length + 4] == b"\r\n\r\n"
        )
        remaining = remaining[length + 4 :]
    assert len(records) == len(PAGES)
    response_ids = {
        r["WARC-Record-ID"] for r in records if r["WARC-Type"] == "response"
    }
    assert {
        r["WARC-Refers-To"] for r in records if r["WARC-Type"] != "response"
    } < response_ids


def test_only_selected_records_and_their_responses_are_read(spark, output):
    archive, _ = archived(spark, output, PAGES)
    corrupt_entry = archive.index.filter("page_id = 6").first()
    # Deliberately corrupt one record.
    with Path(output, corrupt_entry.file).open("r+b") as file:
        file.seek(corrupt_entry.offset + corrupt_entry.length // 2)
        file.write(b"damage")
    (record,) = archive.read(archive.index.filter("page_id = 33")).collect()
    assert tuple(record) == (33, None, "revisit", 20, ("é" * 50).encode())
    with pytest.raises(PythonException):
        archive.read().collect()


def test_ranges_are_coalesced_only_across_small_gaps():
    ranges = [(0, 10), (10, 5), (900, 10), (10**6, 9 << 20), (10**6 + (9 << 20), 4)]
    assert list(warc.coalesce_ranges(ranges)) == [ranges[:3], ranges[3:4], ranges[4:]]
