"""Tests for incremental ingestion and point-in-time reads in the event store."""

import json
import random
from pathlib import Path

import pytest

from skyledger.jobs.markets import market_event_sync
from skyledger.plans.markets import event_versions
from skyledger.sources.event_store import EventStore
from skyledger.sources.stores import DayTable
from skyledger.sources.tables import InputReader
from tests.support import (
    DataFolder,
    assert_matches_reference_sql,
    contract,
    make_market_fetch,
    write_landing_file,
    rows,
    corrupt_file,
    parse_utc,
    values,
)
from tests.test_markets import make_irregular_fetches, reference_daily_sync


def test_sync_with_expired_or_duplicate_batches_matches_full_run(
    spark, tmp_path, output
):
    fetches = make_irregular_fetches()
    shuffled = random.Random(5).sample(fetches, len(fetches))
    for batch in range(3):
        batch_folder = DataFolder(tmp_path / f"delivery-{batch}")
        batch_folder.add(
            "market_events", *shuffled[batch::3], *shuffled[: 30 * batch : 3]
        )
        synced_df = market_event_sync(spark, batch_folder, output)
    assert rows(synced_df, "fetch_id", "times_written") == reference_daily_sync(fetches)

    store = EventStore(
        spark, output, InputReader(spark, batch_folder).table("market_history")
    )
    as_of = parse_utc("2026-03-13 15:00")
    expected = reference_daily_sync(
        [row for row in fetches if row["fetched_at"] <= as_of]
    )
    assert rows(store.documents_at(as_of), "fetch_id", "times_written") == expected


def test_incremental_sync_skips_processed_files_and_old_journal_partitions(
    spark, data, output
):
    data.add(
        "market_events",
        make_market_fetch(1, "2026-03-20", "26MAR20"),
        make_market_fetch(2, "2026-03-20", "SOON"),
    )
    market_event_sync(spark, data, output)
    journal_files = list(Path(output).glob("fetches/*/*.parquet"))
    for file in [*data.path.glob("market_events.parquet/*"), *journal_files]:
        corrupt_file(file)
    assert journal_files and values(
        market_event_sync(spark, data, output), "fetch_id"
    ) == [1]
    data.add(
        "market_events",
        make_market_fetch(3, "2026-03-21", "26MAR21"),
        make_market_fetch(4, "2026-03-21", "LATER"),
    )
    assert values(market_event_sync(spark, data, output), "fetch_id") == [1, 3]
    assert values(
        spark.read.parquet(f"{output}/errors/undated_events"), "fetch_id"
    ) == [2, 4]


def test_sync_recovers_from_failure_after_journal_write(spark, data, output):
    def failing_upsert(*_):
        raise InterruptedError

    market_event_sync(spark, data, output)
    data.add(
        "market_events", make_market_fetch(1, "2026-03-20", "26MAR21", contract("A"))
    )
    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(DayTable, "upsert", failing_upsert)
        market_event_sync(spark, data, output)
    assert rows(
        market_event_sync(spark, data, output), "fetch_id", "times_written"
    ) == [(1, 1)]
    assert values(spark.read.parquet(f"{output}/fetches"), "fetch_id") == [1]


def test_malformed_file_stays_quarantined_until_fixed(spark, tmp_path, output):
    def sync_and_count_rows():
        synced_df = market_event_sync(spark, tmp_path / "lake", output)
        return (
            synced_df.count(),
            spark.read.parquet(f"{output}/quarantine/market_events").count(),
        )

    event_json = json.dumps({"series_ticker": "TWEST", "event_ticker": "TWEST-26MAR20"})
    # Drop the closing brace to make the JSON malformed.
    write_landing_file(
        tmp_path / "lake", "raw/markets/TWEST/2026-03-20.json", event_json[:-1]
    )
    assert sync_and_count_rows() == sync_and_count_rows() == (0, 1)
    write_landing_file(
        tmp_path / "lake", "raw/markets/TWEST/2026-03-20.json", event_json
    )
    assert sync_and_count_rows() == (1, 0)


def test_event_versions_count_contract_changes_per_write(spark, data):
    priced = dict(yes_bid_dollars="0.40")
    won = dict(status="finalized", result="yes")
    data.add(
        "market_events",
        make_market_fetch(
            1, "2026-03-19", "26MAR21", contract("A"), contract("B"), contract(None)
        ),
        make_market_fetch(
            2,
            "2026-03-20",
            "26MAR21",
            contract("A", **priced),
            contract("C"),
            contract("C"),
        ),
        make_market_fetch(3, "2026-03-21", "26MAR21", contract("A", **priced, **won)),
        make_market_fetch(4, "2026-03-22", "26MAR21", contract("D")),
        make_market_fetch(5, "2026-03-22", "26MAR22"),
    )
    versions_df = event_versions(spark, data)
    count_columns = ["added", "removed", "repriced", "restated"]
    assert rows(
        versions_df, "fetch_id", "version_no", "day(valid_to)", *count_columns
    ) == [
        (1, 1, 20, 2, 0, 0, 0),
        (2, 2, 21, 1, 1, 1, 0),
        (3, 3, None, 0, 1, 0, 1),
        (5, 1, None, 0, 0, 0, 0),
    ]
    assert_matches_reference_sql(versions_df, "event_versions", data)
