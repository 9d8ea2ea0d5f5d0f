"""Streaming jobs for airport observations and forecasts: ingest, routing, briefs and outlooks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators import observations, outlooks, polls, weather_files
from skyledger.schemas import TABLE_SCHEMAS
from skyledger.session import cached
from skyledger.sources.objects import write_objects
from skyledger.sources.stores import DayTable
from skyledger.sources.tables import spread
from skyledger.streaming import standing
from skyledger.streaming.backlog import ArrivalOrder
from skyledger.streaming.runner import StreamJob

_POLL_SCHEMA = (
    "station_id string, poll_id bigint, polled_at timestamp, request_url string"
)
ROUTE_SCHEMA = (
    "file_path string, route string, product string, station string, record_count int"
)
NOTICE_SCHEMA = "file_path string, product string, station string, message string"
FORECAST_SCHEMA = """
    file_path string, record_pos int, station string, icao_id string, issue_time string,
    valid_from timestamp, valid_to timestamp, raw_taf string"""
BRIEF_SCHEMA = """
    file_path string, rec_no int, station_id string, market_date date, lookup_key string,
    obs_time_utc string, obs_time_et string, obs_time_pt string, temp_f int, dewp_f int,
    high_c int, low_c int, high_f int, low_f int, matched_count bigint, message string,
    analysis_payload struct<
        obs_ts timestamp, temp_c double, dewp_c double, wdir string, wspd int, flt_cat string,
        raw_ob string, max_c double, min_c double, landed_at timestamp>"""
RANGE_SCHEMA = """
    station_id string, market_date date, max_c double, min_c double, matched_count bigint"""
OUTLOOK_SCHEMA = """
    station_id string, record_id string, market_ticker string, market_date date, hour_local int,
    running_max_f double, projected_p25_f double, projected_median_f double,
    projected_p75_f double, outlook string"""

LANDING_ORDER = ArrivalOrder("landed_at")
_POLL_ORDER = ArrivalOrder("polled_at")


class _PollIngestor:
    """Incrementally ingests the new records from each poll.

    Watermarks are stored in a table because per-key streaming state would send all of a hot
    station's polls to a single task.
    """

    def __init__(self, job: StreamJob, product: polls.Product):
        self.job, self.product = job, product
        self.arriving = polls.filter_by_product(
            job.arriving.table("weather_polls"), product
        )
        self.accepted = job.log("accepted", f"{_POLL_SCHEMA}, kept {product.kept_type}")
        self._unreadable = job.log("unreadable", f"{_POLL_SCHEMA}, body string")
        self._marks = job.state("marks", polls.WATERMARK_SCHEMA)

    def accept(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Ingest a micro-batch and return its new records, grouped by poll."""
        watermarks = self._marks.before(batch_id)
        with cached(
            polls.parse_responses(spread(batch_df, "poll_id"), self.product)
        ) as responses:
            self._unreadable.append(
                polls.find_unparseable_responses(responses), batch_id
            )
            new_records = polls.filter_new_records(responses, self.product, watermarks)
            self.accepted.append(polls.group_by_poll(new_records), batch_id)
        accepted_polls = self.accepted.read(batch_id)
        self._marks.save(
            polls.advance_watermarks(
                watermarks, polls.explode_poll_records(accepted_polls)
            ),
            batch_id,
        )
        return accepted_polls

    def land_envelopes(self, lake_dir: str | None) -> DataFrame:
        """Write a JSON file per poll with new records and return all records accepted so far."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            envelopes = polls.build_envelopes(
                self.accept(batch_df, batch_id), self.product
            )
            write_objects(envelopes, lake_dir or self.job.root)

        self.job.for_each_batch(self.arriving, process_batch)
        return polls.explode_poll_records(self.accepted.read())


class BriefWriter:
    """Appends one brief per incoming observation to ``log``.

    State is one row per station and day, and each batch reads the days it affects, so reports can
    arrive arbitrarily late. A batch is merged into the state only when the next batch starts, so
    a replayed batch sees the same state.
    """

    def __init__(self, job: StreamJob):
        self._job = job
        self.log = job.log("briefs", BRIEF_SCHEMA, day="market_date")
        self._ranges = DayTable(
            job.spark, f"{job.root}/ranges", RANGE_SCHEMA, day="market_date"
        )

    def brief(self, batch_df: DataFrame, batch_id: int) -> None:
        """Publish briefs for a micro-batch of observations."""
        localized = observations.localize(batch_df, self._job.stations())
        prior_ranges = None
        if batch_id:
            range_updates = observations.get_published_ranges(
                self.log.read(batch_id - 1)
            )
            self._ranges.upsert(range_updates, ["station_id"])
            prior_ranges = self._ranges.on_days_of(
                localized.selectExpr("local_date AS market_date")
            )
        self.log.append(observations.briefs(localized, prior_ranges), batch_id)


def metar_incremental_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
    lake_dir: str | None = None,
) -> DataFrame:
    """Ingest overlapping observation polls, storing only new or corrected reports.

    Envelopes are written to ``raw/metar/`` under ``lake_dir`` (default: the job directory).
    """
    job = StreamJob(spark, "metar_ingest", data_dir, output_dir, every, _POLL_ORDER)
    ingestor = _PollIngestor(job, polls.METAR)
    return polls.with_observation_columns(ingestor.land_envelopes(lake_dir)).select(
        "station_id",
        "record_id",
        "poll_id",
        "polled_at",
        "report_ts",
        "obs_time",
        "temp_c",
        "new_record_count",
    )


def taf_incremental_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
    lake_dir: str | None = None,
) -> DataFrame:
    """Ingest repeated airport-forecast polls, storing only new, amended or corrected forecasts.

    Envelopes are written to ``raw/taf/`` under ``lake_dir`` (default: the job directory).
    """
    job = StreamJob(spark, "taf_ingest", data_dir, output_dir, every, _POLL_ORDER)
    ingestor = _PollIngestor(job, polls.TAF)
    return polls.with_forecast_columns(ingestor.land_envelopes(lake_dir)).select(
        "station_id",
        "record_id",
        "poll_id",
        "polled_at",
        "issued_at",
        "valid_from",
        "valid_to",
        "new_record_count",
    )


def route_weather_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Route each incoming weather file to observations, forecasts, notices or quarantine."""
    job = StreamJob(spark, "weather_routing", data_dir, output_dir, every)
    route_log = job.log("routes", ROUTE_SCHEMA)
    destinations = [
        (
            job.log("observations", TABLE_SCHEMAS["observations"]),
            weather_files.landed_observations,
        ),
        (job.log("forecasts", FORECAST_SCHEMA), weather_files.forecast_records),
        (job.log("notices", NOTICE_SCHEMA), weather_files.unknown_product_notices),
        (
            job.log("quarantine", TABLE_SCHEMAS["lake_files"]),
            weather_files.unreadable_files,
        ),
    ]

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(weather_files.route_files(batch_df)) as routed:
            for sink, transform in destinations:
                sink.append(transform(routed), batch_id)
            route_log.append(routed, batch_id)

    job.for_each_batch(job.arriving.lake("metar", "taf"), process_batch)
    return route_log.read()


def taf_briefs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Publish each incoming TAF's issue time in three time zones, validity period and text."""
    job = StreamJob(spark, "taf_briefs", data_dir, output_dir, every)
    routed = weather_files.route_files(job.arriving.lake("metar", "taf"))
    return job.append_to(weather_files.build_forecast_briefs(routed), "briefs")


def observation_briefs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Publish each incoming observation with the running high, low and count for its local day."""
    job = StreamJob(
        spark, "observation_briefs", data_dir, output_dir, every, LANDING_ORDER
    )
    brief_writer = BriefWriter(job)
    job.for_each_batch(job.arriving.table("observations"), brief_writer.brief)
    return brief_writer.log.read().drop("analysis_payload")


def live_contract_outlook(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """For each newly polled observation, project the daily high and classify that day's contracts.

    A contract is ``ruled_out`` or ``secured`` if the running high already decides it. Otherwise it
    is ``expected`` if it covers the median projection, ``open`` if it does not, and ``no_model`` if
    there is no projection. Outlooks are append-only. The model and catalog are rebuilt only when
    their inputs change.
    """
    job = StreamJob(spark, "contract_outlook", data_dir, output_dir, every, _POLL_ORDER)
    ingestor = _PollIngestor(job, polls.METAR)
    highs_table = DayTable(
        spark, f"{job.root}/highs", outlooks.DAY_HIGH_SCHEMA, day="local_date"
    )
    outlook_log = job.log("outlooks", OUTLOOK_SCHEMA)

    def get_reports_and_stored_highs(
        accepted_polls: DataFrame,
    ) -> tuple[DataFrame, DataFrame]:
        records = polls.with_observation_columns(
            polls.explode_poll_records(accepted_polls)
        )
        reports = outlooks.filter_polled_station_reports(records, job.stations())
        return reports, highs_table.on_days_of(reports)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Upsert highs one batch behind, so a replayed batch never reads its own updates.
        if batch_id:
            previous_inputs = get_reports_and_stored_highs(
                ingestor.accepted.read(batch_id - 1)
            )
            highs_table.upsert(outlooks.day_highs(*previous_inputs), ["station_id"])
        reports, stored_highs = get_reports_and_stored_highs(
            ingestor.accept(batch_df, batch_id)
        )
        highs = outlooks.day_highs(
            standing.load_temperatures(job, reports), stored_highs
        )
        model = standing.load_rise_model(job)
        catalog = standing.catalog(job)
        outlook_log.append(outlooks.outlooks(reports, highs, model, catalog), batch_id)

    job.for_each_batch(ingestor.arriving, process_batch)
    return outlook_log.read()
