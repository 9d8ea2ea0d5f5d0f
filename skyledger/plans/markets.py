"""Queries over market events, their contracts and their prices."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators import candles, events, implied
from skyledger.plans.texts import load_official_reports
from skyledger.session import materialize
from skyledger.sources.tables import InputReader, resolve_current_time


def station_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the contract catalog with all columns required by downstream operators."""
    return events.catalog(
        *InputReader(spark, data_dir).tables(
            "market_events", "market_history", "stations"
        )
    )


def load_latest_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the most recently fetched version of each one-minute bar."""
    return candles.get_latest_bars(InputReader(spark, data_dir).table("candles"))


def _compute_hourly_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return candles.get_hourly_prices(
        station_contracts(spark, data_dir), load_latest_bars(spark, data_dir)
    )


def contract_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each contract's latest station, date, storage suffix, winning range and outcome."""
    return station_contracts(spark, data_dir).drop("tz", "event_finalized")


def contract_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each fetched contract's dollar strings into whole cents and add a mid price."""
    raw_events, history = InputReader(spark, data_dir).tables(
        "market_events", "market_history"
    )
    fetches = events.with_is_latest(
        events.parse_dated_fetches(raw_events, events.PRICE_FIELDS)
    )
    return events.explode_contracts(events.fill_from_history(fetches, history)).select(
        "fetch_id",
        "contract_pos",
        *events.EVENT_KEY,
        "is_latest",
        "market_ticker",
        *events.price_columns(F.col("contract")),
    )


def market_sync_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily event sync's outcome for each dated fetch, including skip reasons."""
    raw_events, history = InputReader(spark, data_dir).tables(
        "market_events", "market_history"
    )
    entries = events.ledger_entries(raw_events, history).drop("fetch_month")
    return events.with_fetch_outcome(materialize(entries, "ledger-entries"))


def event_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document the daily event sync writes, with its validity interval and changes."""
    raw_events, history = InputReader(spark, data_dir).tables(
        "market_events", "market_history"
    )
    entries = materialize(events.ledger_entries(raw_events, history), "ledger-entries")
    fetches = events.parse_dated_fetches(
        raw_events, ["status", "result", *events.PRICE_FIELDS]
    )
    return events.versions(events.fill_from_history(fetches, history), entries)


def current_day_contracts(
    spark: SparkSession, data_dir: str, now: datetime | None = None
) -> DataFrame:
    """Return today's contracts for each station; ``now`` defaults to the latest fetch time."""
    raw_events, history, stations = InputReader(spark, data_dir).tables(
        "market_events", "market_history", "stations"
    )
    if now:
        raw_events = raw_events.filter(events.may_be_today(now))
        history = history.filter(events.may_be_today(now))
    fetches = events.parse_dated_fetches(
        raw_events, [*events.SETTLEMENT_FIELDS, *events.STRIKE_FIELDS]
    )
    as_of = resolve_current_time(now, lambda: raw_events, "fetched_at")
    todays_fetches = events.get_todays_fetches(fetches, stations, as_of)
    fetches_with_settlement = events.with_settlement(
        events.fill_from_history(todays_fetches, history)
    )
    return events.explode_contracts(fetches_with_settlement).selectExpr(
        "station_id",
        "contract_pos",
        "event_date",
        "event_ticker",
        "title",
        "winning_market_ticker",
        "market_ticker",
        *[f"contract.{name}" for name in ["yes_sub_title", *events.STRIKE_FIELDS]],
        "contract.status AS market_status",
        "contract.result AS market_result",
    )


def hourly_price_surface(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the market-implied distribution over brackets for each hour of each event day."""
    return candles.with_implied_probability(
        _compute_hourly_prices(spark, data_dir)
    ).select(
        "market_ticker",
        "hour_ts",
        "station_id",
        "event_date",
        "hour_local",
        "mid_cents",
        "quote_age_seconds",
        "total_mid_cents",
        "implied_probability",
    )


def implied_temperature_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the market-implied expected high and volatility per event and hour."""
    return implied.fit_implied_temperatures(_compute_hourly_prices(spark, data_dir))


def implied_vs_realized_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare implied and realized volatility by hour to detect mispriced uncertainty."""
    return implied.compute_volatility_ratios(
        implied_temperature_fit(spark, data_dir),
        load_official_reports(spark, data_dir),
        InputReader(spark, data_dir).table("stations"),
    )
