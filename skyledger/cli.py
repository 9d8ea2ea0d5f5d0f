"""Command-line interface: ``python -m skyledger <query> --data-dir <folder> [options]``."""

from __future__ import annotations

import argparse
import importlib
import inspect
from collections.abc import Callable, Mapping, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame

from skyledger.session import build_session


def iso_time(text: str) -> datetime:
    """Parse an ISO 8601 argument into a timezone-aware datetime, defaulting to UTC."""
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


# Query parameters with these names are exposed as command-line options.
_OPTIONS = {
    "data_dir": (str, "folder of the input tables or landed files"),
    "output_dir": (
        str,
        "folder of the job's tables and checkpoints; reuse it to resume",
    ),
    "now": (iso_time, "the current time, in ISO form (UTC unless it has an offset)"),
    "every": (str, "keep running, with a batch per interval such as '5 minutes'"),
    "lake_dir": (str, "folder under whose raw/ the envelopes land"),
    "concurrency": (int, "model requests that may be open at a time"),
    "database": (str, "catalog database of the departure tables"),
    "station_id": (str, "answer for this station only"),
    "day": (date.fromisoformat, "answer for this day only"),
    "stored_after": (iso_time, "only bulletins stored or answered after this time"),
    "published_after": (
        iso_time,
        "only days with sensor files published after this time",
    ),
    "first_predicted": (date.fromisoformat, "train on the days before this one"),
    "resume": (
        bool,
        "take only the input files that earlier runs with this option have not",
    ),
}

# Command names, grouped by the module that defines them.
_COMMANDS = {
    "jobs.climate": "climate_report_backfill climate_report_daily_sync",
    "jobs.flights": "departures_bronze_load departures_silver_refresh departures_gold_refresh",
    "jobs.forecasts": "bulletin_recommendations validate_forecasts bulletin_model_forecasts",
    "jobs.markets": "market_event_sync candle_sync event_documents",
    "jobs.sensors": """
        sensor_snapshot_ingest finalize_sensor_days scan_sensor_snapshots latest_listed_files
        unpack_sensor_archives""",
    "jobs.weather": """
        market_weather_lookup scan_observation_files polls_to_market_lookup taf_periods
        rise_exceedance""",
    "learning.flights": "learned_departure_delay",
    "learning.markets": "learned_contract_win learned_price_calibration",
    "learning.weather": "learned_remaining_rise learned_bulletin_warming learned_day_regimes",
    "plans.flights": """
        departure_dashboard standby_route_options standby_onward_options standby_fewest_legs
        standby_earliest_arrival delay_by_flight_category approx_departure_profile""",
    "plans.forecasts": """
        candidate_markets forecast_inputs price_forecasts forecast_revisions
        forecast_skill_scores""",
    "plans.hosts": "host_warning_episodes",
    "plans.markets": """
        contract_prices contract_catalog current_day_contracts hourly_price_surface
        implied_temperature_fit implied_vs_realized_volatility market_sync_audit event_versions""",
    "plans.sensors": """
        sensor_trend_summary normalize_sensor_units sensor_minutes snapshot_peaks
        compare_daily_highs sensor_outages catalog_lake_files sensor_trend_answers""",
    "plans.texts": """
        clean_bulletin_pages scan_bulletins bulletin_sections short_term_relevant_lines
        aviation_station_blocks climate_report_bodies climate_report_versions climate_sections
        climate_values climate_full_documents""",
    "plans.trading": """
        daily_high_reconciliation settlement_audit contract_win_probabilities
        mispricing_backtest bracket_decay spike_price_reaction dead_bracket_quotes
        offshore_flow_bias daily_trading_results bracket_basket_arbitrage""",
    "plans.weather": """
        clean_observations intraday_progression hourly_rise_model recent_rise_shift
        blended_rise_model daily_temperature_range observation_feed_quality taf_in_force
        rise_model_backtest approx_rise_quartiles cloud_clearing_effect taf_verification
        rise_histogram_changes""",
    "streaming.bulletins": "bulletin_ingest",
    "streaming.flights": "flight_status_upsert",
    "streaming.hosts": "host_health_heartbeat stream_missed_heartbeats",
    "streaming.markets": "stream_hourly_candles stream_observation_quotes",
    "streaming.sensor_feed": "sensor_feed_to_alerts",
    "streaming.sensors": "spike_alerts stream_sensor_day_highs",
    "streaming.signals": "live_market_signals publish_rise_lookup",
    "streaming.weather": """
        metar_incremental_ingest taf_incremental_ingest route_weather_files observation_briefs
        taf_briefs live_contract_outlook""",
}

Queries = Mapping[str, Callable[..., DataFrame]]


def get_available_queries() -> Queries:
    """Map each command name to its query function, which takes a session and a data directory."""
    queries = {
        name: getattr(importlib.import_module(f"skyledger.{module}"), name)
        for module, names in _COMMANDS.items()
        for name in names.split()
    }
    return dict(sorted(queries.items()))


def build_parser(queries: Queries | None = None) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per query, using the query's docstring as help text."""
    parser = argparse.ArgumentParser(
        prog="skyledger", description="Run a query or a job."
    )
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for name, query in (queries or get_available_queries()).items():
        docstring = inspect.getdoc(query)
        subparser = subparsers.add_parser(
            name, help=docstring.splitlines()[0], description=docstring
        )
        subparser.set_defaults(query=query)
        subparser.add_argument(
            "--save", help="write the result to this new folder as Parquet"
        )
        for parameter in inspect.signature(query).parameters:
            if parameter in _OPTIONS:
                arg_type, help_text = _OPTIONS[parameter]
                subparser.add_argument(
                    f"--{parameter.replace('_', '-')}",
                    **(
                        {"action": "store_true"}
                        if arg_type is bool
                        else {"type": arg_type}
                    ),
                    help=help_text,
                    required=parameter in ("data_dir", "output_dir"),
                    default=argparse.SUPPRESS,
                )
    return parser


def main(argv: Sequence[str] | None = None, queries: Queries | None = None) -> None:
    """Run one query, and save its result or show its first rows."""
    options = vars(build_parser(queries).parse_args(argv))
    query = options.pop("query")
    save_path = options.pop("save")
    result = query(build_session(f"skyledger {query.__name__}"), **options)
    if save_path:
        result.write.parquet(save_path)
    else:
        result.show(truncate=40)
