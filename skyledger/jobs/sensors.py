"""Jobs that store sensor readings per station-day as CSV snapshots and final files."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.times import epoch_near_dates
from skyledger.operators import sensors, snapshots
from skyledger.operators.observations import STATION_DAY_KEY
from skyledger.session import (
    create_intermediate_dir,
    cached,
    materialize,
    make_run_path,
)
from skyledger.sources import paths
from skyledger.sources.arrivals import changes_since_last_run
from skyledger.sources.objects import write_objects
from skyledger.sources.sensor_lake import SensorLake
from skyledger.sources.stores import (
    DayTable,
    collect_partition_dates,
    overwrite_table,
    filter_since_earliest,
)
from skyledger.sources.tables import InputReader, resolve_current_time, spread


def _get_previous_outputs(spark: SparkSession, output_dir: str) -> list[InputReader]:
    """Return a list with a reader for the output directory, or ``[]`` if it has no sensor files."""
    has_files = paths.exists(spark, f"{output_dir}/raw/sensor")
    return [InputReader(spark, output_dir, landed_only=True)] if has_files else []


def _expand_to_full_files(readings: DataFrame, subset: DataFrame) -> DataFrame:
    """Return all ``readings`` from the source files that appear in ``subset``."""
    files = materialize(
        subset.select("source_file", "published_at").distinct(), "touching-files"
    )
    return filter_since_earliest(readings, files, "published_at").join(
        files, "source_file", "left_semi"
    )


def _get_affected_day_records(
    readings: DataFrame, stations: DataFrame, new_readings: DataFrame
) -> DataFrame:
    """All records, whenever published, of the station-days for which ``news`` has any reading.

    Files are taken whole, because units are guessed from all of a file's values.
    """
    days = (
        sensors.get_minute_records(new_readings, stations)
        .select(*STATION_DAY_KEY)
        .distinct()
    )
    affected_days = materialize(days, "touched-days")
    candidates = readings.filter(
        epoch_near_dates(
            "observation_time", collect_partition_dates(affected_days, "local_date")
        )
    )
    records = sensors.get_minute_records(
        _expand_to_full_files(readings, candidates), stations
    )
    return records.join(affected_days, STATION_DAY_KEY, "left_semi")


def sensor_snapshot_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    now: datetime | None = None,
    published_after: datetime | None = None,
    resume: bool = False,
) -> DataFrame:
    """Merge new sensor readings into each stored station-day and write it as a new snapshot.

    Earlier snapshots and other days are not modified, so an interrupted run is safe to retry.
    Snapshot names are derived from ``now``, which defaults to the latest file's arrival time.
    ``published_after`` limits the run to the station-days affected by later files; each is still
    merged from all its readings, and no other day's directory is listed. ``resume`` does the same
    for input files not yet checkpointed by a ``resume`` run, so it also handles late arrivals.
    """
    if resume and published_after:
        raise ValueError(
            "A run that resumes must take every new file, whenever it was published"
        )
    output_dir = output_dir or make_run_path(spark, "sensor-snapshots")
    inputs = InputReader(spark, data_dir, quarantine=f"{output_dir}/quarantine")
    readings = inputs.table("sensor_readings")
    new_readings = (
        readings.filter(F.col("published_at") > published_after)
        if published_after
        else None
    )
    if not resume:
        return _write_snapshots(inputs, readings, new_readings, output_dir, now)
    listing = inputs.files_of("sensor_readings", "stations")
    with changes_since_last_run(listing, f"{output_dir}/reading_files") as files:
        if not files.has_new("stations"):
            # Use a temporary quarantine so this partial read doesn't overwrite the full read's.
            partial_reader = InputReader(
                spark, data_dir, quarantine=create_intermediate_dir(spark, "quarantine")
            )
            new_readings = _expand_to_full_files(
                readings, partial_reader.limited_to(files.new).table("sensor_readings")
            )
        return _write_snapshots(inputs, readings, new_readings, output_dir, now)


def _write_snapshots(
    inputs: InputReader,
    readings: DataFrame,
    new_readings: DataFrame | None,
    output_dir: str,
    now: datetime | None,
) -> DataFrame:
    """Merge, write and return the station-days in ``new_readings``, or all if it is ``None``."""
    spark = inputs.spark
    stations = inputs.table("stations")
    if new_readings is None:
        records = sensors.get_minute_records(readings, stations)
    else:
        records = _get_affected_day_records(readings, stations, new_readings)
    minutes = materialize(sensors.get_latest_revisions(records), "sensor-minutes")
    lake = SensorLake(inputs, *_get_previous_outputs(spark, output_dir))
    affected_days = minutes.selectExpr("station_id", "local_date AS day").distinct()
    latest_files = lake.opened(snapshots.get_latest_files(lake.files_of(affected_days)))
    merged = materialize(
        snapshots.upsert_minutes(minutes, latest_files), "merged-sensor-days"
    )
    written_at = resolve_current_time(now, lambda: readings, "published_at")
    write_objects(snapshots.render_snapshots(merged, stations, written_at), output_dir)
    return merged


def finalize_sensor_days(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    now: datetime | None = None,
    day: date | None = None,
) -> DataFrame:
    """Promote the latest snapshot of each closed day to that day's ``final.csv``.

    Final files from earlier runs are rewritten only if stale. Superseded snapshots are recorded in
    ``superseded_snapshots`` only after all final files are written, for the lake's owner to delete.
    ``now`` defaults to the modification time of the latest sensor file in the data directory.
    If ``day`` is given, only its directories are finalized; if ``now`` is also given, no other
    directories are listed.
    """
    output_dir = output_dir or make_run_path(spark, "sensor-finals")
    inputs = InputReader(spark, data_dir)
    previous_outputs = _get_previous_outputs(spark, output_dir)
    lake = SensorLake(inputs, *previous_outputs)
    days = [day] if day else None
    cutoff_time = resolve_current_time(now, SensorLake(inputs).files, "modified_at")
    closed_days = snapshots.finals(
        lake.files(days), inputs.table("stations"), cutoff_time
    )
    finals = lake.opened(
        closed_days.withColumn("file_path", F.col("promoted_path"))
    ).selectExpr(
        *snapshots.STATION_DAY,
        "promoted_path",
        "final_path",
        "body AS final_body",
        "superseded_count",
        "replaced_final",
    )
    finals = materialize(finals, "finals")
    pending_files = finals.selectExpr("final_path AS file_path", "final_body AS body")
    if previous_outputs:
        pending_files = pending_files.join(
            SensorLake(*previous_outputs).opened(pending_files.select("file_path")),
            pending_files.columns,
            "left_anti",
        )
    write_objects(pending_files, output_dir)
    superseded = snapshots.superseded_snapshots(lake.files(days), finals)
    superseded_table = DayTable(
        spark, f"{output_dir}/superseded_snapshots", superseded.schema, "day"
    )
    superseded_table.replace_days(superseded)
    return finals


def scan_sensor_snapshots(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse all sensor snapshots into typed rows, reporting CSV paths without a date as errors."""
    output_dir = output_dir or make_run_path(spark, "sensor-snapshot-scan")
    objects = InputReader(spark, data_dir).lake("sensor")
    overwrite_table(
        snapshots.find_undated_files(objects), f"{output_dir}/errors/undated_snapshots"
    )
    return snapshots.parse_snapshot_lines(
        snapshots.filter_sensor_files(spread(objects, "file_path"))
    ).select(
        "file_path",
        "line_pos",
        "station_id",
        "day",
        "is_final",
        "valid",
        "valid_local",
        "temp_f",
    )


def latest_listed_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the two latest sensor files to fetch per listing, and report empty listings."""
    output_dir = output_dir or make_run_path(spark, "sensor-listings")
    inputs = InputReader(spark, data_dir)
    latest_files = sensors.get_latest_available_files(
        inputs.pages("INDEX"), inputs.table("sensor_readings")
    )
    latest_files = overwrite_table(latest_files, f"{output_dir}/listed_files")
    empty_listings = latest_files.filter("size(files) = 0").drop("files")
    overwrite_table(empty_listings, f"{output_dir}/errors/empty_listings")
    return latest_files.select("page_id", "source_key", F.inline("files")).select(
        "page_id", "file_name", "source_key", "listed_rank"
    )


def unpack_sensor_archives(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Decode landed sensor archives into a ``sensor_readings`` table, and report corrupt ones."""
    output_dir = output_dir or make_run_path(spark, "sensor-archives")
    with cached(InputReader(spark, data_dir).sensor_archives()) as decoded:
        corrupt_archives = decoded.filter("error IS NOT NULL").select(
            "source_file", "published_at", "error"
        )
        overwrite_table(corrupt_archives, f"{output_dir}/errors/broken_archives")
        readings = decoded.filter("error IS NULL").drop("error")
        return overwrite_table(readings, f"{output_dir}/sensor_readings.parquet")
