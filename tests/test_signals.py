"""Tests for the trading signal job, using hand-calculated results and synthetic model replies."""

from pathlib import Path

import pytest

from skyledger.streaming.signals import live_market_signals, publish_rise_lookup
from tests.support import (
    EAST,
    WEST,
    add_daily_rises,
    bar,
    contract,
    make_market_fetch,
    make_lake_file,
    observation,
    rows,
    parse_utc,
    values,
)
from tests.test_forecasts import BULLETIN_TEMPLATE, FIRST, answer, reply


@pytest.fixture
def desk(data):
    """Add ten days rising from 50 F to 59 F, plus three brackets and a bulletin for March 23."""
    add_daily_rises(data, [5] * 10)
    contracts = [
        contract("cold", cap=50),
        contract("mild", 50, 59),
        contract("warm", floor=59),
    ]
    data.add(
        "market_events", make_market_fetch(1, "2026-03-21 15:00", "26MAR23", *contracts)
    )
    data.add(
        "lake_files",
        make_lake_file(
            FIRST, BULLETIN_TEMPLATE.format(clock="500 AM"), "2026-03-23 12:05"
        ),
    )
    return data


def test_signal_uses_inputs_as_of_observation_arrival_time(spark, desk):
    desk.add(
        "forecast_replies",
        reply(
            1, answer(("cold", 0), ("mild", 10), ("warm", 90)), at="2026-03-23 15:00"
        ),
        reply(
            2,
            answer(("cold", 0), *[("mild", 40)] * 2, ("warm", 20)),
            at="2026-03-23 15:00",
        ),
        reply(3, answer(("cold", 0), ("mild", 1), ("warm", 1)), at="2026-03-23 15:00"),
        reply(
            4, answer(("cold", 0), ("mild", 0), ("warm", 100)), at="2026-03-23 15:00:01"
        ),
    )
    desk.add(
        "candles",
        bar("mild", "2026-03-23 14:00", 90, 95),
        bar("mild", "2026-03-23 14:00", 60, 65, fetched_at=parse_utc("2026-03-25")),
        bar("warm", "2026-03-23 15:00", 30, None),
        bar("warm", "2026-03-23 15:01", 1, 2),
        bar("cold", "2026-03-23 13:59", 1, 2),
    )
    desk.add("observations", observation("2026-03-23 15:00", 10.0))
    signals = live_market_signals(spark, desk)
    assert set(rows(signals, "lookup_at", "expected_high_f")) == {
        (parse_utc("2026-03-23 12:00"), 59)
    }
    assert rows(
        signals, "market_ticker", "fair_cents", "bid_cents", "ask_cents", "signal"
    ) == [
        ("cold", 0, None, None, "ruled_out"),
        ("mild", 80, 60, 65, "buy_yes"),
        ("warm", 20, 30, None, "buy_no"),
    ]


def test_early_reports_have_no_lookup_and_late_reports_use_last_lookup_of_day(
    spark, desk
):
    desk.add(
        "observations",
        observation("2026-03-23 07:00", None, "no high yet"),
        observation("2026-03-23 11:59", 10.0, "early"),
        observation(
            "2026-03-23 15:00", 10.0, "late", landed_at=parse_utc("2026-03-27")
        ),
        observation("2026-03-23 18:00", 10.0, "on the hour"),
    )
    signals = live_market_signals(spark, desk).filter("market_ticker = 'warm'")
    assert rows(signals, "file_path", "lookup_at", "expected_high_f", "signal") == [
        ("early", None, None, "none"),
        ("late", parse_utc("2026-03-24 06:00"), 59, "none"),
        ("on the hour", parse_utc("2026-03-23 18:00"), None, "none"),
    ]


def test_published_lookup_is_reused_without_rebuilding_model(spark, desk, output):
    def list_model_files():
        return [
            set(Path(output).glob(f"*/{name}/**/*.parquet"))
            for name in ("lookups", "rises")
        ]

    published = publish_rise_lookup(
        spark, desk, output, now=parse_utc("2026-03-23 17:59")
    )
    assert rows(published, "station_id", "hour(lookup_at)", "hour_local", "median") == [
        (EAST, 12, None, None),
        (WEST, 12, 8, 9),
        (WEST, 12, 14, 0),
    ]
    live_market_signals(spark, desk, output)
    initial_files = list_model_files()
    desk.add("observations", observation("2026-03-23 15:00", 11.0))
    assert (
        values(live_market_signals(spark, desk, output), "expected_high_f") == [61] * 3
    )
    assert all(initial_files) and list_model_files() == initial_files


def test_publish_rise_lookup_is_empty_without_input(spark, data):
    assert publish_rise_lookup(spark, data).isEmpty()
