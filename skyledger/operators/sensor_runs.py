"""Daily sensor state per station as of each *run* (the raw files with the same arrival time)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions import times
from skyledger.operators import sensors, snapshots
from skyledger.operators.ordering import (
    latest_per_key,
    assign_run_numbers,
    cumulative_frame,
    through_last_run,
    with_last_run,
)
from skyledger.operators.sensors import REVISION_ORDER, STATION_MINUTE_KEY
from skyledger.operators.sizing import hint_sort_merge_join, estimate_partition_count
from skyledger.operators.snapshots import STATION_DAY

DAY_RUN_KEY = [*STATION_DAY, "run_at"]

_MIN_RUN_SENTINEL = -(2**62)


def get_file_arrivals(readings: DataFrame) -> DataFrame:
    """Return each file's ``run_at``: when its last record was published, completing the file."""
    return readings.groupBy("source_file").agg(F.max("published_at").alias("run_at"))


def get_minute_versions(
    readings: DataFrame, arrivals: DataFrame, stations: DataFrame
) -> DataFrame:
    """Return the latest revision per tracked station, minute and run, with its local ``day``."""
    records = sensors.get_minute_records(readings, stations).join(
        arrivals, "source_file"
    )
    latest_revisions = latest_per_key(
        records, [*STATION_MINUTE_KEY, "run_at"], REVISION_ORDER
    )
    return latest_revisions.withColumnRenamed("local_date", "day")


def run_peaks(
    runs: DataFrame, versions: DataFrame, stored_lines: DataFrame
) -> DataFrame:
    """Compute the day's ``row_count``, ``high_f``, and the high's count and latest time per run.

    A day's state is its ``stored_lines`` upserted with the ``versions`` through that run, so a
    revision can lower the high. Windows are partitioned by minute, and each minute is counted once
    per run, regardless of how many feeds report it. Minutes with the same temperature over the same
    range of runs are pre-aggregated before being expanded to one row per run.
    """
    revision = F.struct(*REVISION_ORDER, "line_pos", "temp_f").alias("revision")
    baseline = stored_lines.withColumn(
        "run_at", F.timestamp_micros(F.lit(_MIN_RUN_SENTINEL))
    )
    candidates = versions.unionByName(baseline, allowMissingColumns=True)
    run_numbers = assign_run_numbers(candidates, runs, STATION_DAY, "run_at")
    minute_key = [*STATION_DAY, "minute_ts"]
    temp_key = [*STATION_DAY, "temp_f"]
    num_partitions = estimate_partition_count(candidates)
    cumulative_window = cumulative_frame(
        Window.partitionBy(*minute_key).orderBy("run_no")
    )
    effective_readings = (
        candidates.join(hint_sort_merge_join(run_numbers), DAY_RUN_KEY)
        .repartition(num_partitions, *minute_key)
        .groupBy(*minute_key, "run_no", "run_count")
        .agg(F.max(revision).alias("revision"))
        .withColumn("temp_f", F.max("revision").over(cumulative_window)["temp_f"])
    )
    peak = F.when(F.col("temp_f").isNotNull(), F.struct("temp_f", "minutes", "last_ts"))
    return (
        with_last_run(effective_readings, minute_key)
        .repartition(num_partitions, *temp_key)
        .groupBy(*temp_key, "run_no", "last_run")
        .agg(F.count("*").alias("minutes"), F.max("minute_ts").alias("last_ts"))
        .transform(through_last_run)
        .groupBy(*temp_key, "run_no")
        .agg(
            F.sum("minutes").cast("int").alias("minutes"),
            F.max("last_ts").alias("last_ts"),
        )
        .groupBy(*STATION_DAY, "run_no")
        .agg(F.sum("minutes").cast("int").alias("row_count"), F.max(peak).alias("peak"))
        .join(run_numbers.filter("is_run"), [*STATION_DAY, "run_no"])
        .selectExpr(
            *DAY_RUN_KEY,
            "row_count",
            "peak.temp_f AS high_f",
            "zeroifnull(peak.minutes) AS occurrences",
            "peak.last_ts AS latest_high_ts",
        )
    )


def to_snapshot_peaks(peaks: DataFrame) -> DataFrame:
    """Convert :func:`run_peaks` to the alert input schema, treating each row as a snapshot file."""
    return peaks.withColumns(
        {
            "file_path": snapshots.day_path("day", F.lit("")),
            "modified_at": F.col("run_at"),
            "occurrence_times": F.concat(
                F.lit("the latest "), times.format_utc("latest_high_ts")
            ),
        }
    )
