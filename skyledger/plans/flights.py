"""Queries over flight departures, for the dashboard and for standby travel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators import flights, standby
from skyledger.plans.weather import clean_observations
from skyledger.sources.tables import InputReader


def _load_flattened_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    pages = InputReader(spark, data_dir).table("departure_pages")
    return flights.flatten(pages, flights.ANALYSIS_COLUMNS)


def _build_timetable(spark: SparkSession, data_dir: str) -> DataFrame:
    return standby.build_timetable(_load_flattened_flights(spark, data_dir))


def load_current_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest record for each flight."""
    return flights.get_latest_status(
        flights.sightings(InputReader(spark, data_dir).table("departure_pages"))
    )


def departure_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each airport's flights and delays in total and by airline, destination and hour."""
    return flights.build_dashboard(_load_flattened_flights(spark, data_dir))


def approx_departure_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each airline's fleet size and delay percentiles over the full history."""
    return flights.build_airline_profiles(_load_flattened_flights(spark, data_dir))


def delay_by_flight_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate delays by the flight category observed at the airport just before departure."""
    return flights.aggregate_delays_by_category(
        load_current_flights(spark, data_dir),
        clean_observations(spark, data_dir),
        InputReader(spark, data_dir).table("stations"),
    )


def standby_route_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each airport's routes by their number of distinct, non-cancelled flights per day."""
    return standby.rank_routes(_build_timetable(spark, data_dir))


def standby_onward_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each flight's onward connections departing 45 minutes to four hours after it lands."""
    return standby.onward_options(_build_timetable(spark, data_dir))


def standby_fewest_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the fewest legs from the busiest airport to every other airport."""
    return standby.find_fewest_legs(_build_timetable(spark, data_dir))


def standby_earliest_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each day's earliest arrival at every airport from the busiest one."""
    return standby.find_earliest_arrivals(_build_timetable(spark, data_dir))
