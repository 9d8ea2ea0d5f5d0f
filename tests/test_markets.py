import os
import random
from itertools import groupby
from pathlib import Path

import pytest

from skyledger.jobs.markets import candle_sync, event_documents, market_event_sync
from skyledger.operators.events import DOCUMENT_FIELDS
from skyledger.plans import markets, trading
from skyledger.sources.stores import DayTable
from tests.support import (
    bar,
    contract,
    to_epoch_seconds,
    make_market_fetch,
    observation,
    rows,
    corrupt_file,
    parse_utc,
    values,
)


def test_contracts_come_from_first_non_empty_source(spark, data, output):
    winner = contract(
        "N", status="Finalized", result="YES", subtitle="", yes_sub_title="60 or less"
    )
    data.add(
        "market_events",
        make_market_fetch(
            1, "2026-03-23 15:00", "26MAR23", winner, payload_markets=[contract("P")]
        ),
        make_market_fetch(
            2,
            "2026-03-24 15:00",
            "26MAR23",
            payload_markets=[winner, contract("P", status=None)],
        ),
        make_market_fetch(3, "2026-03-24 15:00", "26MAR23"),
        make_market_fetch(4, "2026-03-24 15:00", "26MAR24"),
        make_market_fetch(5, "2026-03-24 15:00", "26FEB30", winner),
    )
    archived_contracts = [
        contract(name, event_ticker="TWEST-26MAR23", result="yes", subtitle=name)
        for name in "ZY"
    ]
    data.add("market_history", *archived_contracts)
    summary_df = event_documents(spark, data, output)
    assert rows(summary_df, "fetch_id", *summary_df.columns[6:]) == [
        (1, "nested", 1, True, "N", "60 or less", False),
        (2, "payload", 2, False, "N", "60 or less", False),
        (3, "history", 2, False, "Y", "Y", True),
        (4, "none", 0, False, None, None, True),
    ]
    stored_df = spark.read.parquet(f"{output}/event_documents")
    assert stored_df.columns[:19] == DOCUMENT_FIELDS
    assert len(stored_df.schema["markets"].dataType.elementType) == 26


def test_mid_price_rounds_half_to_even_and_falls_back_to_last_price(spark, data):
    quotes = [("0.46", "0.47"), ("0.47", "0.48"), ("0", "0.01"), ("n/a", "0.50")]
    contracts = [
        contract(
            None, yes_bid_dollars=bid, yes_ask_dollars=ask, last_price_dollars="0.44"
        )
        for bid, ask in quotes
    ]
    data.add(
        "market_events", make_market_fetch(1, "2026-03-23 15:00", "26MAR23", *contracts)
    )
    assert rows(markets.contract_prices(spark, data), "contract_pos", "mid_cents") == [
        (0, 46),
        (1, 48),
        (2, 0),
        (3, 44),
    ]


def test_bracket_bounds_are_inclusive_integer_degrees(spark, data):
    contracts = [
        contract("TWEST-26MAR23-B", 59.5, 61.5),
        contract("TWEST-26MAR23-", cap=60),
        contract("above", floor=61),
        contract("above", floor=99),
        contract("broken", cap=60, strike_type="between"),
        contract(""),
    ]
    data.add(
        "market_events", make_market_fetch(1, "2026-03-23 15:00", "26MAR23", *contracts)
    )
    catalog_df = markets.contract_catalog(spark, data)
    assert rows(catalog_df, "suffix", "has_bracket", "low_f", "high_f") == [
        ("B", True, 60, 61),
        ("TWEST-26MAR23-", True, None, 59),
        ("above", True, 62, None),
        ("broken", False, None, None),
    ]


def reference_daily_sync(fetches):
    """Replay daily runs in order and return the stored fetch ID and write count for each event."""
    stores = {}
    for (series, _), run_fetches in groupby(
        fetches, lambda row: (row["series_ticker"], row["fetched_at"])
    ):
        store = stores.setdefault(series, {})
        latest_stored = max(store, default="")
        latest_settled = max(
            (ticker for ticker, (_, _, is_finalized) in store.items() if is_finalized),
            default="",
        )
        for ticker, row in {row["event_ticker"]: row for row in run_fetches}.items():
            if ticker > latest_stored or (ticker in store and ticker > latest_settled):
                write_count = store[ticker][1] + 1 if ticker in store else 1
                store[ticker] = (
                    row["fetch_id"],
                    write_count,
                    row["markets"][0]["status"] == "finalized",
                )
    return sorted(entry[:2] for store in stores.values() for entry in store.values())


def make_irregular_fetches():
    rng, fetches = random.Random(3), []
    for series in range(30):
        for run_day in range(10, 18):
            for _ in range(rng.randrange(6)):
                status = rng.choice(["active"] * 4 + ["finalized"])
                fetch_args = (
                    f"2026-03-{run_day} 15:00",
                    f"26MAR{run_day + rng.randint(0, 5)}",
                    contract("A", status=status),
                )
                fetches.append(
                    make_market_fetch(
                        len(fetches), *fetch_args, series_ticker=f"S{series}"
                    )
                )
    return fetches


def test_full_and_incremental_event_syncs_match_daily_reference(spark, data, output):
    fetches = make_irregular_fetches()
    data.add(
        "market_events", *fetches, make_market_fetch(-1, "2026-03-10 15:00", "SOON")
    )
    expected = reference_daily_sync(fetches)

    assert rows(market_event_sync(spark, data), "fetch_id", "times_written") == expected
    market_event_sync(spark, data, output, now=parse_utc("2026-03-12 15:00"))
    for _ in range(2):
        assert (
            rows(market_event_sync(spark, data, output), "fetch_id", "times_written")
            == expected
        )
    assert values(
        spark.read.parquet(f"{output}/errors/undated_events"), "fetch_id"
    ) == [-1]


def test_sync_with_out_of_order_fetches_matches_full_run(spark, data, tmp_path):
    fetches = make_irregular_fetches()
    shuffled = random.Random(4).sample(fetches, len(fetches))
    for batch in range(4):
        data.add("market_events", *shuffled[batch::4])
        synced_df = market_event_sync(spark, data, f"{tmp_path}/daily")
    assert rows(synced_df, "fetch_id", "times_written") == reference_daily_sync(fetches)
    market_event_sync(spark, data, f"{tmp_path}/full")
    daily_df, full_df = (
        spark.read.parquet(f"{tmp_path}/{run}/events") for run in ("daily", "full")
    )
    assert (
        daily_df.orderBy("fetch_id").collect() == full_df.orderBy("fetch_id").collect()
    )


def test_late_fetch_merges_into_its_run_or_retracts_stored_event(spark, data, output):
    def add_fetch_and_sync(fetch_id, fetch_day, event_day):
        data.add(
            "market_events",
            make_market_fetch(
                fetch_id, f"2026-03-{fetch_day}", f"26MAR{event_day}", contract("A")
            ),
        )
        return values(market_event_sync(spark, data, output), "fetch_id")

    assert add_fetch_and_sync(1, fetch_day=20, event_day=20) == [1]
    assert add_fetch_and_sync(2, fetch_day=20, event_day=22) == [1, 2]
    # The earlier run moves the high-water mark to March 21, so the March 20 event is retracted.
    assert add_fetch_and_sync(3, fetch_day=19, event_day=21) == [2, 3]


def test_late_archived_contracts_are_backfilled_into_event_document(
    spark, data, output
):
    data.add(
        "market_events",
        make_market_fetch(1, "2026-03-20", "26MAR20"),
        make_market_fetch(2, "2026-03-21", "26MAR20"),
    )
    assert rows(market_event_sync(spark, data, output), "fetch_id", "market_count") == [
        (2, 0)
    ]
    data.add(
        "market_history",
        contract("A", event_ticker="TWEST-26MAR20", status="finalized"),
    )
    assert rows(market_event_sync(spark, data, output), "fetch_id", "market_count") == [
        (1, 1)
    ]


def test_sync_retry_is_idempotent_after_ledger_write_failure(spark, data, output):
    def fail_on_ledger_upsert(table, *args, upsert=DayTable.upsert, **kwargs):
        if table.path.endswith("applied_fetches"):
            raise InterruptedError
        upsert(table, *args, **kwargs)

    data.add(
        "market_events", make_market_fetch(1, "2026-03-20", "26MAR21", contract("A"))
    )
    market_event_sync(spark, data, output)
    data.add(
        "market_events", make_market_fetch(2, "2026-03-21", "26MAR21", contract("A"))
    )
    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(DayTable, "upsert", fail_on_ledger_upsert)
        market_event_sync(spark, data, output)
    files_before = sorted(Path(output).glob("events/*/*.parquet"))
    assert rows(
        market_event_sync(spark, data, output), "fetch_id", "times_written"
    ) == [(2, 2)]
    assert sorted(Path(output).glob("events/*/*.parquet")) == files_before


def test_event_days_last_23_or_25_hours_on_dst_transitions(spark, data):
    data.add(
        "market_events",
        make_market_fetch(1, "2026-03-08 15:00", "26MAR08", contract("spring")),
        make_market_fetch(2, "2026-11-01 15:00", "26NOV01", contract("autumn")),
    )
    boundary_times = ["01 06:59:59", "01 07:00:00", "02 07:59:59", "02 08:00:00"]
    data.add(
        "candles",
        *[
            bar("autumn", f"2026-11-{day_time}", 1, 2, volume=5)
            for day_time in boundary_times
        ],
    )
    assert rows(
        candle_sync(spark, data), "day_start_ts", "day_end_ts", "bar_count", "volume"
    ) == [
        (1772956800, 1773039599, 0, 0),
        (1793516400, 1793606399, 2, 10),
    ]
    hours = values(markets.hourly_price_surface(spark, data), "hour_local")
    assert hours == [0, 1, *range(1, 24)]


def test_candle_sync_upserts_late_bars_without_rewriting_other_settled_partitions(
    spark, data, output
):
    def make_event(fetch_id, day, status):
        return make_market_fetch(
            fetch_id,
            "2026-03-25 15:00",
            f"26MAR{day}",
            contract(f"day {day}", status=status),
        )

    def make_candle(day, volume, fetched_at):
        return bar(
            f"day {day}",
            f"2026-03-{day} 20:00",
            1,
            2,
            volume=volume,
            fetched_at=parse_utc(fetched_at),
        )

    data.add(
        "market_events", make_event(1, 21, "finalized"), make_event(2, 22, "active")
    )
    data.add("market_events", make_event(0, 20, "finalized"))
    data.add("candles", *[make_candle(day, 1, "2026-03-23") for day in (20, 21, 22)])
    candle_sync(spark, data, output)
    files_before = sorted(Path(output, "bars/event_date=2026-03-20").iterdir())
    data.add(
        "market_events",
        make_event(3, 22, "finalized"),
        make_event(4, 23, "active"),
        make_event(5, 24, "active"),
    )
    data.add("candles", *[make_candle(day, 2, "2026-03-24") for day in (21, 22, 23)])
    for _ in range(2):
        candle_sync(spark, data, output)
    stored_df = spark.read.parquet(f"{output}/bars")
    assert rows(stored_df, "market_ticker", "volume") == [
        ("day 20", 1),
        ("day 21", 2),
        ("day 22", 2),
        ("day 23", 2),
    ]
    assert sorted(Path(output, "bars/event_date=2026-03-20").iterdir()) == files_before
    missing_bars_df = spark.read.parquet(f"{output}/errors/contracts_without_bars")
    assert values(missing_bars_df, "market_ticker") == ["day 24"]


def test_candle_sync_reads_only_new_files_regardless_of_mtime(spark, data, output):
    data.add(
        "market_events",
        make_market_fetch(
            1, "2026-03-25", "26MAR20", contract("A", status="finalized")
        ),
    )
    data.add("candles", bar("A", "2026-03-20 20:00", 1, 2))
    candle_sync(spark, data, output)
    data.add("candles", bar("A", "2026-03-20 20:01", 1, 2))
    os.utime(data.path / "candles.parquet/part-1.parquet", (0, 0))
    assert values(candle_sync(spark, data, output), "bar_count") == [2]
    for file in data.path.glob("candles.parquet/*"):
        corrupt_file(file)
    assert values(candle_sync(spark, data, output), "bar_count") == [2]


def test_trading_plans_for_one_day_with_ten_days_of_history(spark, data):
    for day, high_c in enumerate([15.0] * 7 + [15.3] * 3 + [20.0], start=10):
        data.add(
            "observations",
            observation(f"2026-03-{day} 15:00", 10.0),
            observation(f"2026-03-{day} 21:00", high_c),
        )
    contracts = [
        contract("cool", cap=60, result="no"),
        contract("warm", floor=59, result="yes"),
    ]
    data.add(
        "market_events", make_market_fetch(1, "2026-03-21 15:00", "26MAR20", *contracts)
    )
    data.add(
        "candles",
        bar("cool", "2026-03-20 14:00", 80, 82),
        bar("cool", "2026-03-20 18:00", 0, 5),
        bar("cool", "2026-03-20 21:05", 3, 6),
        bar("cool", "2026-03-20 22:00", 0, 1),
        bar("warm", "2026-03-20 13:59", 1, 2),
    )
    probabilities_df = trading.contract_win_probabilities(spark, data)
    assert rows(probabilities_df, "market_ticker", "hour_local", "probability") == [
        ("cool", 8, 0.7),
        ("warm", 8, 0.3),
    ]
    signals_df = trading.mispricing_backtest(spark, data)
    assert rows(
        signals_df, "market_ticker", "side", "cost_cents", "edge_cents", "profit_cents"
    ) == [("cool", "no", 20, 10.0, 80)]
    decay_df = trading.bracket_decay(spark, data)
    assert rows(decay_df, "side", "peak_ask_cents", "worthless_ts") == [
        ("below", 82, to_epoch_seconds("2026-03-20 22:00"))
    ]
    dead_brackets_df = trading.dead_bracket_quotes(spark, data)
    assert rows(dead_brackets_df, "dead_at", "stale_bars", "max_bid_cents") == [
        (parse_utc("2026-03-20 21:00"), 1, 3)
    ]
