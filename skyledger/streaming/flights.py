"""Streaming upsert of the latest status of each flight."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger.functions import times
from skyledger.operators import flights
from skyledger.sources.stores import DayTable
from skyledger.streaming.runner import StreamJob

_STATUS_SCHEMA = """
    flight_icao string, dep_iata string, dep_scheduled_utc timestamp, flight_status string,
    airline_name string, arr_iata string, dep_delay bigint, dep_actual_utc timestamp,
    file_path string"""
STATUS_HISTORY_SCHEMA = (
    f"{_STATUS_SCHEMA}, flight_pos int, loaded_at timestamp, scheduled_date date"
)
CURRENT_STATUS_SCHEMA = f"{_STATUS_SCHEMA}, sightings bigint, scheduled_date date"


def flight_status_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Upsert each flight's latest status from pages that may overlap or arrive late or unordered.

    The status history is partitioned by scheduled date, and each batch recomputes only the flights
    it contains. Rows with an incomplete key are quarantined.
    """
    job = StreamJob(spark, "flight_status", data_dir, output_dir, every)
    history_log = job.log("sightings", STATUS_HISTORY_SCHEMA, day="scheduled_date")
    quarantine_log = job.log("quarantine", STATUS_HISTORY_SCHEMA)
    status_table = DayTable(
        spark, f"{job.root}/flights", CURRENT_STATUS_SCHEMA, day="scheduled_date"
    )

    def process_batch(pages_df: DataFrame, batch_id: int) -> None:
        scheduled_date = times.local_date("dep_scheduled_utc", "UTC")
        statuses_df = flights.sightings(pages_df).withColumn(
            "scheduled_date", scheduled_date
        )
        quarantine_log.append(statuses_df.filter("NOT has_key"), batch_id)
        history_log.append(statuses_df.filter("has_key"), batch_id)
        latest_df = flights.get_latest_status(
            history_log.history_of(batch_id, flights.FLIGHT_KEY)
        )
        status_table.upsert(
            latest_df.withColumn("scheduled_date", scheduled_date),
            keys=flights.FLIGHT_KEY,
        )

    job.for_each_batch(job.arriving.table("departure_pages"), process_batch)
    return status_table.read().drop("scheduled_date")
