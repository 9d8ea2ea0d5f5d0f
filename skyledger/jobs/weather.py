"""Airport weather report jobs: the daily market lookup, file scans and forecast decoding."""

from __future__ import annotations

from datetime import date, datetime
from pathlib import PurePosixPath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators import (
    events,
    observations,
    outlooks,
    polls,
    rise,
    rise_history,
    tafs,
    weather_files,
)
from skyledger.operators.observations import LOOKUP_FOLDER
from skyledger.plans.markets import current_day_contracts
from skyledger.plans.weather import airport_forecasts, blended_rise_model
from skyledger.schemas import TABLE_SCHEMAS
from skyledger.session import materialize, make_run_path
from skyledger.sources.observed import ALWAYS_KNOWN_SENTINEL, RiseStore
from skyledger.sources.stores import DayTable, Table, overwrite_table
from skyledger.sources.tables import InputReader
from skyledger.streaming.weather import metar_incremental_ingest

_QUARANTINE_PATH = "quarantine/observation_files"


def market_weather_lookup(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    now: datetime | None = None,
) -> DataFrame:
    """Publish the typical remaining temperature rise for today's contracts, by hour and bucket.

    The lookup is partitioned by event date and sorted by contract, hour and bucket. Each run
    overwrites and returns only its own stations and dates. ``now`` defaults to the latest market
    fetch time. If ``output_dir`` is given, a rise histogram per station-day is also persisted
    there, so later runs read only new observation files and recompute only the affected days.
    """
    if output_dir:
        model = _get_current_rise_store(spark, data_dir, output_dir).current_model()
    else:
        model = blended_rise_model(spark, data_dir)
    lookup = rise.build_market_lookup(
        current_day_contracts(spark, data_dir, now), model
    )
    return _publish(lookup, output_dir or make_run_path(spark, "market-weather-lookup"))


def rise_exceedance(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the probability that the high rises at least N more degrees, by hour and bucket.

    N is in whole degrees Fahrenheit. This covers the distribution tail that the lookup's quartiles
    omit and that outer brackets depend on. The histograms are shared with
    :func:`market_weather_lookup` when both use the same output directory.
    """
    rise_store = _get_current_rise_store(
        spark, data_dir, output_dir or make_run_path(spark, "rise-exceedance")
    )
    return rise_history.compute_exceedance(rise_store.totals())


def _get_current_rise_store(
    spark: SparkSession, data_dir: str, output_dir: str
) -> RiseStore:
    rise_store = RiseStore(spark, f"{output_dir}/rises/current")
    rise_store.catch_up_with_observations(InputReader(spark, data_dir))
    return rise_store


def polls_to_market_lookup(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    day: date | None = None,
) -> DataFrame:
    """Ingest observation polls into the lake, rebuild the rise model and publish the daily lookup.

    Each station has one run per local date on which it was polled, using the stored reports and
    the polls up to that date. If ``day`` is given, only its runs are computed and returned.
    Envelopes, lookups and quarantined records are written to ``output_dir``, and reruns do not
    duplicate envelopes. Each file is parsed once, and each station-day is aggregated once per poll
    date that changes it.
    """
    output_dir = output_dir or make_run_path(spark, "polls-to-lookup")
    metar_incremental_ingest(spark, data_dir, output_dir, lake_dir=output_dir)
    inputs = InputReader(spark, data_dir)
    stations, raw_fetches, history = inputs.tables(
        "stations", "market_events", "market_history"
    )
    metar_polls = polls.filter_by_product(inputs.table("weather_polls"), polls.METAR)
    runs = outlooks.get_daily_runs(metar_polls, stations)
    runs = materialize(runs.filter(F.col("event_date") == day) if day else runs, "runs")

    lake = InputReader(spark, output_dir, landed_only=True)

    def read_reports(files: DataFrame) -> DataFrame:
        stored = _read_stored_reports(inputs.limited_to(files), metar_polls, output_dir)
        polled = _read_polled_reports(lake.limited_to(files), metar_polls)
        staged = observations.stage(
            stored.unionByName(polled, allowMissingColumns=True), stations
        )
        return staged.withColumn(
            "step", F.coalesce(outlooks.poll_day_index(), F.lit(ALWAYS_KNOWN_SENTINEL))
        )

    input_files = inputs.files_of("observations", "stations", areas=["metar"])
    rise_store = RiseStore(spark, f"{output_dir}/rises/by_poll_date")
    rise_store.catch_up(
        input_files.union(lake.files_of(areas=["metar"])).distinct(), read_reports
    )
    models = rise_store.models_at(runs).drop("temp_bucket", "bucket_avg")
    fetches = events.get_latest_fetches(
        events.parse_dated_fetches(raw_fetches).join(runs, events.EVENT_KEY)
    )
    contracts = events.explode_contracts(
        events.fill_from_history(fetches, history)
    ).select(*rise_history.RUN_KEY, "event_date", "contract_pos", "market_ticker")
    return _publish(
        contracts.join(models, rise_history.RUN_KEY).drop("step"), output_dir
    )


def _read_stored_reports(
    inputs: InputReader, metar_polls: DataFrame, output_dir: str
) -> DataFrame:
    """Read stored reports, excluding the polls' own envelopes, which may be in the same lake."""
    files = weather_files.route_files(inputs.lake("metar", may_be_absent=True))
    quarantine = Table(
        inputs.spark, f"{output_dir}/{_QUARANTINE_PATH}", TABLE_SCHEMAS["lake_files"]
    )
    quarantine.insert_if_absent(
        weather_files.unreadable_files(files), ["file_path", "modified_at"]
    )
    reports = inputs.table("observations").unionByName(
        weather_files.landed_observations(files)
    )
    return reports.join(
        metar_polls.select(polls.envelope_path(polls.METAR)), "file_path", "left_anti"
    )


def _read_polled_reports(lake: InputReader, metar_polls: DataFrame) -> DataFrame:
    """Read each polled station's reports from the landed envelopes, joined to their source poll."""
    landed_files = lake.lake("metar", may_be_absent=True)
    poll_metadata = metar_polls.select(
        polls.envelope_path(polls.METAR),
        F.col("station_id").alias("icao_id"),
        "poll_id",
        "polled_at",
    )
    return (
        weather_files.landed_observations(weather_files.route_files(landed_files))
        .join(poll_metadata, ["file_path", "icao_id"])
        .withColumn(
            "record_id", polls.record_identity("icao_id", "report_time", "raw_ob")
        )
    )


def _publish(lookup: DataFrame, output_dir: str) -> DataFrame:
    """Upsert a run's lookup rows by station and event date, and return them."""
    store = DayTable(
        lookup.sparkSession,
        f"{output_dir}/{LOOKUP_FOLDER}",
        lookup.schema,
        day="event_date",
        order=["station_id", "contract_pos", "hour_local", "bucket_id"],
    )
    if not store.is_loaded():
        store.replace_days(lookup)
        return store.read()
    lookup = materialize(lookup, "lookup")
    store.upsert(lookup, keys=["station_id"])
    return lookup


def read_lookup(spark: SparkSession, output_dir: str, lookup_key: str) -> DataFrame:
    """Read the date partition referenced by an observation brief's ``lookup_key``."""
    key_path = PurePosixPath(lookup_key)
    lookup = spark.read.parquet(f"{output_dir}/{key_path.parent}")
    return lookup.filter(F.col("event_date") == date.fromisoformat(key_path.stem))


def scan_observation_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse bootstrap and incremental observation files, quarantining unreadable ones."""
    output_dir = output_dir or make_run_path(spark, "observation-files")
    routed_files = weather_files.route_files(InputReader(spark, data_dir).lake("metar"))
    overwrite_table(
        weather_files.unreadable_files(routed_files), f"{output_dir}/{_QUARANTINE_PATH}"
    )
    return weather_files.parse_observation_records(routed_files).drop("modified_at")


def taf_periods(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Decode each airport forecast into a timeline of visibility, ceiling and flight category.

    Forecasts that cannot be decoded are written to an error table with the rejection reason.
    """
    output_dir = output_dir or make_run_path(spark, "taf-periods")
    split_forecasts = materialize(
        tafs.split_periods(airport_forecasts(spark, data_dir)), "taf-periods"
    )
    rejected = split_forecasts.filter("reject_reason IS NOT NULL").drop(
        "texts", "starts"
    )
    overwrite_table(rejected, f"{output_dir}/errors/undecoded_forecasts")
    return tafs.parse_periods(split_forecasts)
