"""Queries that compare market prices and settlements with weather data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators import (
    alerts,
    candles,
    observations,
    odds,
    sections,
    snapshots,
    trading,
)
from skyledger.plans.markets import load_latest_bars, station_contracts
from skyledger.plans.sensors import load_tracked_station_minutes
from skyledger.plans.texts import load_official_reports, load_stored_bulletins
from skyledger.plans.weather import daily_temperature_range, load_rise_samples
from skyledger.session import materialize
from skyledger.sources.tables import InputReader, spread


def _load_first_observations(reader: InputReader) -> DataFrame:
    return observations.get_first_arrivals_by_degree(
        observations.stage(*reader.tables("observations", "stations"))
    )


def _compute_win_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    return odds.compute_win_probabilities(
        load_rise_samples(spark, data_dir), station_contracts(spark, data_dir)
    )


def daily_high_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile daily highs across hourly reports, sensor readings and official climate reports."""
    return trading.reconcile_highs(
        daily_temperature_range(spark, data_dir),
        load_tracked_station_minutes(spark, data_dir),
        load_official_reports(spark, data_dir),
    )


def settlement_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each event's winning contract covers the official high."""
    return trading.audit_settlements(
        station_contracts(spark, data_dir), load_official_reports(spark, data_dir)
    )


def contract_win_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each contract's intraday win probability using only prior days' temperature rises."""
    return _compute_win_probabilities(spark, data_dir).drop("won")


def mispricing_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find brackets mispriced relative to the model and compute the P&L of trading them."""
    return trading.find_mispricings(
        _compute_win_probabilities(spark, data_dir), load_latest_bars(spark, data_dir)
    )


def daily_trading_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute stake, profit and drawdown per station and day from trading every mispricing."""
    signals = mispricing_backtest(spark, data_dir)
    return trading.compute_daily_pnl(signals, station_contracts(spark, data_dir))


def bracket_decay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how quickly the losing brackets below and above each winner became worthless."""
    return trading.bracket_decay(
        station_contracts(spark, data_dir), load_latest_bars(spark, data_dir)
    )


def spike_price_reaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the price change of each sensor alert's bracket in the hour after the alert."""
    reader = InputReader(spark, data_dir)
    peaks = snapshots.compute_peaks(
        snapshots.filter_sensor_files(spread(reader.lake("sensor"), "file_path"))
    )
    spike_alerts = alerts.spike_alerts(peaks, _load_first_observations(reader))
    return trading.compute_alert_reactions(
        spike_alerts,
        station_contracts(spark, data_dir),
        load_latest_bars(spark, data_dir),
    )


def bracket_basket_arbitrage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find arbitrage opportunities from buying YES, or NO, on all of an event's brackets."""
    ladders = trading.select_complete_ladders(station_contracts(spark, data_dir))
    return trading.find_basket_arbitrage(
        materialize(ladders, "ladders"), load_latest_bars(spark, data_dir)
    )


def dead_bracket_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find brackets eliminated by observations and measure how long they still had bids."""
    return trading.find_eliminated_brackets(
        station_contracts(spark, data_dir),
        _load_first_observations(InputReader(spark, data_dir)),
        load_latest_bars(spark, data_dir),
    )


def offshore_flow_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the pricing bias of middle and tail brackets under offshore and onshore flow."""
    prices = candles.get_settled_prices(
        station_contracts(spark, data_dir), load_latest_bars(spark, data_dir)
    )
    return trading.compute_flow_bias(
        prices, sections.with_wind_flow(load_stored_bulletins(spark, data_dir))
    )
