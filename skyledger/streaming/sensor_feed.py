"""End-to-end sensor pipeline: from raw files to snapshots, alerts and final daily files."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.times import local_date
from skyledger.operators import alerts, observations, sensor_runs, sensors, snapshots
from skyledger.operators.sensor_runs import DAY_RUN_KEY
from skyledger.operators.sizing import hint_sort_merge_join, estimate_partition_count
from skyledger.operators.snapshots import STATION_DAY
from skyledger.session import materialize
from skyledger.sources.objects import write_objects
from skyledger.sources.sensor_lake import SensorLake
from skyledger.sources.tables import InputReader, resolve_current_time
from skyledger.streaming import standing
from skyledger.streaming.runner import StreamJob
from skyledger.streaming.sensors import ALERT_SCHEMA, FILE_ARRIVAL_ORDER

VERSION_SCHEMA = """
    station_id string, minute_ts timestamp, tz string, run_at timestamp, published_at timestamp,
    source_file string, rec_no int, temp_f int, day date"""
RUN_SCHEMA = """
    station_id string, day date, run_at timestamp, row_count int, sensor_high_f int,
    occurrences int, latest_high_ts timestamp, official_high_f int, reason string, message string"""
OPEN_DAY_SCHEMA = "station_id string, day date, tz string, file_path string"


def sensor_feed_to_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
    now: datetime | None = None,
) -> DataFrame:
    """Merge incoming sensor files by day, alert on daily highs, and finalize closed days.

    Returns one row per station, day and run, where a run is the set of files that arrived at the
    same instant. Each batch writes one new CSV version per affected day to ``raw/sensor/`` in the
    job directory. A day that has ended as of ``now`` (default: the latest arrival time) gets a
    ``final.csv``, which is rewritten if late readings arrive. Stored days with no new readings are
    left to ``finalize_sensor_days``.
    """
    job = StreamJob(
        spark, "sensor_feed", data_dir, output_dir, every, FILE_ARRIVAL_ORDER
    )
    processor = _SensorFeedProcessor(job, now)
    job.for_each_batch(job.arriving.table("sensor_readings"), processor.handle)
    if now:
        # Finalize days that have ended even if no new file arrived.
        processor.finalize(
            processor.open_days.before(job.backlog.steps_taken()), F.lit(now)
        )
    return processor.runs.read()


class _SensorFeedProcessor:
    """Holds the sensor job's tables and updates them for each micro-batch.

    Minute readings are logged by absolute timestamp, because a CSV row is ambiguous during the
    repeated hour when DST ends. The job's own snapshots are therefore output only, never state,
    and are safe to rewrite.
    """

    def __init__(self, job: StreamJob, now: datetime | None):
        self._job, self._now = job, now
        self._versions = job.log("minutes", VERSION_SCHEMA, day="day")
        self._alerts = job.log("alerts", ALERT_SCHEMA, day="day")
        self.runs = job.log("runs", RUN_SCHEMA, day="day")
        self.open_days = job.state("open_days", OPEN_DAY_SCHEMA)

    def handle(self, readings: DataFrame, batch_id: int) -> None:
        """Process a batch of complete files, listing and reading only the affected station-days."""
        arrivals = materialize(sensor_runs.get_file_arrivals(readings), "arrivals")
        new_versions = sensor_runs.get_minute_versions(
            readings, arrivals, self._job.stations()
        )
        self._versions.append(new_versions, batch_id)
        versions = self._versions.history_of(batch_id, STATION_DAY)
        affected_days = materialize(
            versions.select(*STATION_DAY, "tz").distinct(), "touched-days"
        )
        lake = SensorLake(self._job.static)
        latest_files = materialize(
            lake.opened(snapshots.get_latest_files(lake.files_of(affected_days))),
            "newest",
        )

        self._alert(
            versions,
            snapshots.get_stored_minutes(latest_files, affected_days),
            batch_id,
        )
        run_times = arrivals.select("run_at").union(versions.select("run_at"))
        now = resolve_current_time(self._now, lambda: run_times, "run_at")
        updated_days = self._write_versions(versions, latest_files, now).join(
            affected_days, STATION_DAY
        )
        unchanged_days = self.open_days.before(batch_id).join(
            affected_days, STATION_DAY, "left_anti"
        )
        self.open_days.save(
            self.finalize(unchanged_days.unionByName(updated_days), now), batch_id
        )

    def finalize(self, days: DataFrame, now: Column) -> DataFrame:
        """Copy each closed day's snapshot to its final path and return the days still open."""
        is_closed = F.col("day") < local_date(now, F.col("tz"))
        output_lake = SensorLake(
            InputReader(self._job.spark, self._job.root, landed_only=True)
        )
        final_path = snapshots.day_path("day", F.lit(snapshots.FINAL_FILENAME))
        final_files = output_lake.opened(days.filter(is_closed)).withColumn(
            "file_path", final_path
        )
        write_objects(final_files, self._job.root)
        return days.filter(is_closed.isNull() | ~is_closed)

    def _alert(
        self, versions: DataFrame, stored_minutes: DataFrame, batch_id: int
    ) -> None:
        """Append the batch's new runs and their alerts. A redelivered file does not add a run."""
        batch_runs = self._versions.read(batch_id).select(*DAY_RUN_KEY).distinct()
        new_runs = batch_runs.join(
            self.runs.before(batch_id, batch_runs), DAY_RUN_KEY, "left_anti"
        )
        peaks = materialize(
            sensor_runs.run_peaks(new_runs, versions, stored_minutes), "run-peaks"
        )
        observed_temps = standing.load_temperatures(
            self._job, peaks.selectExpr("day AS local_date")
        )
        snapshot_peaks = sensor_runs.to_snapshot_peaks(peaks)
        official_temps = observations.get_first_arrivals_by_degree(observed_temps)
        prior_alerts = self._alerts.before(batch_id, peaks)
        self._alerts.append(
            alerts.spike_alerts(snapshot_peaks, official_temps, prior_alerts), batch_id
        )
        join_keys = [*STATION_DAY, "alerted_at"]
        new_alerts = self._alerts.read(batch_id).select(*join_keys, "reason", "message")
        enriched_peaks = alerts.with_official_high(snapshot_peaks, official_temps)
        self.runs.append(
            enriched_peaks.join(hint_sort_merge_join(new_alerts), join_keys, "left"),
            batch_id,
        )

    def _write_versions(
        self, versions: DataFrame, latest_files: DataFrame, now: Column
    ) -> DataFrame:
        versions = versions.repartition(
            estimate_partition_count(versions), *sensors.STATION_MINUTE_KEY
        )
        minutes = sensors.get_latest_revisions(
            versions.withColumnRenamed("day", "local_date")
        )
        merged = snapshots.upsert_minutes(minutes, latest_files)
        files = materialize(
            snapshots.render_snapshots(merged, self._job.stations(), now), "days"
        )
        write_objects(files, self._job.root)
        return snapshots.filter_sensor_files(files).select(*STATION_DAY, "file_path")
