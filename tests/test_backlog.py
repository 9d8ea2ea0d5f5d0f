"""Test that a backlog is committed in bounded batches with the same result as a single batch."""

import json
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from skyledger.cli import get_available_queries
from skyledger.streaming.backlog import ArrivalOrder
from skyledger.streaming.runner import BATCH_BYTES_CONF_KEY, StreamJob
from tests.support import (
    assert_matches_reference_sql,
    make_sensor_reading,
    parse_utc,
    values,
)
from tests.test_streaming import ARRIVAL_COLUMNS, STATIC_TABLES


def session_with_batch_size(spark, batch_bytes):
    session = spark.newSession()
    session.conf.set(BATCH_BYTES_CONF_KEY, batch_bytes)
    return session


def count_committed_batches(output):
    for marker in Path(output).glob("*/checkpoints/_steps"):
        return len(json.loads(marker.read_text())["cuts"]) + 1
    return len(list(Path(output).glob("*/checkpoints/*/commits/[0-9]*")))


@pytest.mark.parametrize(
    ("name", "share"),
    [
        ("metar_incremental_ingest", 0.4),
        ("observation_briefs", 0.4),
        ("spike_alerts", 0.2),
        ("sensor_feed_to_alerts", 0.6),
        ("flight_status_upsert", 0.4),
    ],
)
def test_unordered_bulk_export_is_processed_in_multiple_batches(
    spark, small_tables, data, output, name, share
):
    for table in ["stations", *STATIC_TABLES.get(name, [])]:
        data.add_table(table, pq.read_table(small_tables / f"{table}.parquet"))
    for table in ARRIVAL_COLUMNS[name]:
        full_table = pq.read_table(small_tables / f"{table}.parquet")
        for indices in np.array_split(
            np.random.default_rng(1).permutation(len(full_table)), 3
        ):
            data.add_table(table, full_table.take(indices))
    total_bytes = sum(
        (small_tables / f"{table}.parquet").stat().st_size
        for table in ARRIVAL_COLUMNS[name]
    )
    result = get_available_queries()[name](
        session_with_batch_size(spark, int(total_bytes * share)), data, output
    )
    assert count_committed_batches(output) > 1
    assert_matches_reference_sql(result, name, data)


def test_interrupted_backlog_resumes_at_failed_batch_without_splitting_files(
    spark, data, output
):
    def make_file_records(day):
        """Build one file's records; the last is published after all later files' first records."""
        late_published_at = parse_utc(f"2026-04-{day}")
        return [
            make_sensor_reading(f"f{day}", n, f"2026-03-{day}", 1.0) for n in range(9)
        ] + [
            make_sensor_reading(
                f"f{day}", 9, f"2026-03-{day}", 1.0, published_at=late_published_at
            )
        ]

    batches = []

    def run_job(batch_bytes, fail_at=None):
        def process_batch(batch_df, batch_id):
            batches.append((batch_id, values(batch_df, "source_file")))
            if batch_id == fail_at:
                raise InterruptedError

        order = ArrivalOrder("published_at", unit="source_file")
        job = StreamJob(
            session_with_batch_size(spark, batch_bytes),
            "job",
            data,
            output,
            None,
            order,
        )
        job.for_each_batch(job.arriving.table("sensor_readings"), process_batch)

    data.add(
        "sensor_readings",
        *[row for day in range(29, 9, -1) for row in make_file_records(day)],
    )
    with pytest.raises(StreamingQueryException):
        run_job(800, fail_at=2)
    data.add("sensor_readings", *make_file_records(30))
    run_job(10**9)
    assert batches.pop(2) == batches[2] and len(batches) > 4
    assert [batch_id for batch_id, _ in batches] == list(range(len(batches)))
    assert all(len(files) % 10 == 0 for _, files in batches)
    assert sum((files for _, files in batches), []) == sorted(
        [f"f{d}" for d in range(10, 31)] * 10
    )
