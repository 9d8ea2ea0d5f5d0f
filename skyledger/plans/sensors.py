"""Queries over five-minute sensor readings, their stored snapshots and the data lake."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.times import local_date
from skyledger.operators import lake, sensors, snapshots
from skyledger.operators.ordering import latest_per_key
from skyledger.plans.weather import daily_temperature_range
from skyledger.sources.sensor_lake import SensorLake
from skyledger.sources.stores import collect_partition_dates
from skyledger.sources.tables import InputReader, resolve_current_time, spread


def _load_minute_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return sensors.get_minute_records(
        *InputReader(spark, data_dir).tables("sensor_readings", "stations")
    )


def load_tracked_station_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load per-minute readings for tracked stations, with all columns required by operators."""
    return sensors.get_latest_revisions(_load_minute_records(spark, data_dir))


def normalize_sensor_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert sensor records to Celsius, inferring the units when the source file omits them."""
    return sensors.normalize_units(
        InputReader(spark, data_dir).table("sensor_readings")
    )


def sensor_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate overlapping and revised files to one reading per tracked station and minute.

    Temperatures are in whole degrees Fahrenheit.
    """
    records = _load_minute_records(spark, data_dir).distinct()
    return sensors.get_latest_revisions(records, F.count("*").alias("versions")).select(
        "station_id",
        "minute_ts",
        "local_date",
        sensors.format_valid_time().alias("valid"),
        "temp_f",
        "source_file",
        "versions",
    )


def sensor_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps longer than 30 minutes in each tracked sensor's temperature readings."""
    return sensors.find_outages(load_tracked_station_minutes(spark, data_dir))


def snapshot_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each snapshot's high, how often and when it occurred, and the scanned line count."""
    lake_files = spread(InputReader(spark, data_dir).lake("sensor"), "file_path")
    return snapshots.compute_peaks(snapshots.filter_sensor_files(lake_files)).drop(
        "modified_at"
    )


def sensor_trend_summary(
    spark: SparkSession,
    data_dir: str,
    station_id: str | None = None,
    day: date | None = None,
) -> DataFrame:
    """Return the latest reading, high and last twelve readings from each day's latest snapshot.

    Only that snapshot is read. Passing a station or day prunes the directories that are listed.
    """
    sensor_lake = SensorLake(InputReader(spark, data_dir), station_id=station_id)
    return _compute_trends(sensor_lake, [day] if day else None)


def _compute_trends(sensor_lake: SensorLake, days: list[date] | None) -> DataFrame:
    latest_files = snapshots.get_latest_files(
        sensor_lake.files(days).filter("NOT is_final")
    )
    return snapshots.compute_trends(sensor_lake.opened(latest_files))


def sensor_trend_answers(
    spark: SparkSession,
    data_dir: str,
    station_id: str | None = None,
    now: datetime | None = None,
) -> DataFrame:
    """Format each trend as a message with Pacific and Eastern times, or as a no-data notice.

    Given a tracked station, return one response for its local date at ``now``. Otherwise, return a
    response per station for that date and for every day with snapshots. ``now`` defaults to the
    latest modification time in the lake.
    """
    reader = InputReader(spark, data_dir)
    sensor_lake = SensorLake(reader, station_id=station_id)
    stations = reader.table("stations").select("station_id", "tz")
    as_of = resolve_current_time(
        now, lambda: reader.lake_listing(may_be_absent=True), "modified_at"
    )
    today = local_date(as_of, F.col("tz"))
    if station_id:
        request_df = stations.filter(F.col("station_id") == station_id).withColumn(
            "day", today
        )
        return snapshots.build_trend_responses(
            request_df,
            _compute_trends(sensor_lake, collect_partition_dates(request_df, "day")),
        )
    snapshot_days = map(
        F.lit,
        collect_partition_dates(sensor_lake.files().filter("NOT is_final"), "day"),
    )
    requested_days = F.explode(
        F.array_distinct(F.array_compact(F.array(today, *snapshot_days)))
    )
    return snapshots.build_trend_responses(
        stations.withColumn("day", requested_days), _compute_trends(sensor_lake, None)
    )


def compare_daily_highs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the high in each day's last-modified sensor file with the hourly reports' high."""
    sensor_lake = SensorLake(InputReader(spark, data_dir))
    latest_files = latest_per_key(
        sensor_lake.files(), snapshots.STATION_DAY, ["modified_at", "file_path"]
    )
    daily_ranges = daily_temperature_range(spark, data_dir)
    return snapshots.compare_highs(
        snapshots.compute_peaks(sensor_lake.opened(latest_files)), daily_ranges
    )


def catalog_lake_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a lake inventory by area, station and date, including each area's high-water mark."""
    return lake.build_inventory(InputReader(spark, data_dir).lake_listing())
