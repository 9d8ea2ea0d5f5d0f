"""Streaming sensor jobs: spike alerts from snapshots and daily highs from raw readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators import alerts, observations, sensors, snapshots
from skyledger.operators.observations import STATION_DAY_KEY
from skyledger.sources.stores import DayTable
from skyledger.sources.tables import spread
from skyledger.streaming.backlog import ArrivalOrder
from skyledger.streaming.runner import StreamJob, multiplex_streams, demultiplex_batch

FIRST_SEEN_SCHEMA = (
    "station_id string, local_date date, degrees_f int, landed_at timestamp"
)
ALERT_SCHEMA = """
    file_path string, station_id string, day date, alerted_at timestamp, reason string,
    sensor_high_f int, official_high_f int, difference_f int, occurrences int,
    occurrence_times string, row_count int, message string"""
MINUTE_SCHEMA = """
    station_id string, minute_ts timestamp, tz string, published_at timestamp, source_file string,
    rec_no int, temp_f int, local_date date"""
DAY_HIGH_SCHEMA = """
    station_id string, local_date date, minutes bigint, missing_minutes bigint, high_f int,
    low_f int, occurrences bigint, last_high_ts timestamp"""

# Units are inferred from all values in a file, so a file must not be split across batches.
FILE_ARRIVAL_ORDER = ArrivalOrder("published_at", unit="source_file")


def spike_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Emit deduplicated alerts when a sensor high exceeds the running official high or is confirmed.

    Snapshots and observations are multiplexed into one stream. The state for each station-day is
    stored in two tables: its prior alerts and the first arrival time of each official degree value.
    """
    order = ArrivalOrder("coalesce(snapshot.modified_at, observation.landed_at)")
    job = StreamJob(spark, "spike_alerts", data_dir, output_dir, every, order)
    first_seen_log = job.log("official_degrees", FIRST_SEEN_SCHEMA, day="local_date")
    alert_log = job.log("alerts", ALERT_SCHEMA, day="day")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        staged = observations.stage(
            demultiplex_batch(batch_df, "observation"), job.stations()
        )
        first_seen_log.append(
            observations.get_first_arrivals_by_degree(staged), batch_id
        )
        files = demultiplex_batch(batch_df, "snapshot")
        official_temps = first_seen_log.through(
            batch_id, files.selectExpr("day AS local_date")
        )
        peaks = snapshots.compute_peaks(spread(files, "file_path"))
        alert_log.append(
            alerts.spike_alerts(
                peaks, official_temps, alert_log.before(batch_id, files)
            ),
            batch_id,
        )

    combined_stream = multiplex_streams(
        snapshot=snapshots.filter_sensor_files(job.arriving.lake("sensor")),
        observation=job.arriving.table("observations").select(
            "icao_id", "obs_time", "temp_c", "landed_at"
        ),
    )
    job.for_each_batch(combined_stream, process_batch)
    return alert_log.read()


def stream_sensor_day_highs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Update each station's daily sensor high as complete files arrive, in any order.

    A revision can lower a high, so minute readings are logged by day and each station-day affected
    by a batch is recomputed from the log.
    """
    job = StreamJob(
        spark, "sensor_day_highs", data_dir, output_dir, every, FILE_ARRIVAL_ORDER
    )
    minute_log = job.log("minutes", MINUTE_SCHEMA, day="local_date")
    highs_table = DayTable(
        spark, f"{job.root}/day_highs", DAY_HIGH_SCHEMA, day="local_date"
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        records = sensors.get_minute_records(batch_df, job.stations())
        minute_log.append(sensors.get_latest_revisions(records), batch_id)
        history = minute_log.history_of(batch_id, STATION_DAY_KEY).repartition(
            *STATION_DAY_KEY
        )
        highs_table.upsert(
            sensors.day_highs(sensors.get_latest_revisions(history)),
            keys=["station_id"],
        )

    job.for_each_batch(job.arriving.table("sensor_readings"), process_batch)
    return highs_table.read()
