"""Alerts for sensor highs that do not yet appear in the hourly reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.text import message
from skyledger.operators.ordering import earlier, first_per_key
from skyledger.operators.sizing import hint_sort_merge_join
from skyledger.operators.snapshots import STATION_DAY

_ALERT_TEMPLATE = """Sensor alert (%s) for %s on %s
Sensor high %s°F against %s°F in the hourly reports: difference %s°F
Seen %s time(s), at %s
%s lines scanned in %s"""
_ALERT_TEMPLATE_COLUMNS = """
    reason station_id day sensor_high_f official_high_f difference_f occurrences occurrence_times
    row_count file_path""".split()


def with_official_high(peaks: DataFrame, first_arrivals: DataFrame) -> DataFrame:
    """Add the official high as of each snapshot's write time, or null if none had been reported."""
    daily_arrivals = first_arrivals.groupBy(
        "station_id", F.col("local_date").alias("day")
    ).agg(F.collect_list(F.struct("degrees_f", "landed_at")).alias("ladder"))
    known_arrivals = F.filter(
        "ladder", lambda arrival: arrival["landed_at"] <= F.col("alerted_at")
    )
    return (
        peaks.withColumnsRenamed(
            {"modified_at": "alerted_at", "high_f": "sensor_high_f"}
        )
        .join(hint_sort_merge_join(daily_arrivals), STATION_DAY, "left")
        .withColumn("official_high_f", F.array_max(known_arrivals["degrees_f"]))
        .drop("ladder")
    )


def spike_alerts(
    peaks: DataFrame,
    first_arrivals: DataFrame,
    previous_alerts: DataFrame | None = None,
) -> DataFrame:
    """Return the snapshots that trigger an alert, each with its ``reason``.

    A high above both the official high and the day's last alert is a ``first_alert`` or a
    ``new_high``. If that high had occurred only once, the first snapshot with a second occurrence
    triggers ``high_tied_again``, even if the reports have caught up by then.

    ``first_arrivals`` comes from :func:`observations.get_first_arrivals_by_degree`.
    ``previous_alerts`` are the alerts raised before these snapshots. They are replayed first to
    restore each day's state.

    The official high never decreases, so among snapshots with the same high, only the first one and
    the first with a second occurrence can trigger an alert. Each window partition therefore holds
    at most two rows per degree.
    """
    snapshots = (
        with_official_high(peaks, first_arrivals)
        .dropna(subset=["sensor_high_f", "official_high_f"])
        .withColumn("is_new", F.lit(True))
    )
    if previous_alerts is not None:
        replayed_alerts = previous_alerts.withColumn("is_new", F.lit(False))
        snapshots = snapshots.unionByName(replayed_alerts, allowMissingColumns=True)
    arrival_order = ["is_new", "alerted_at", "file_path"]
    candidates = first_per_key(
        snapshots.withColumn("seen_twice", F.col("occurrences") >= 2),
        keys=[*STATION_DAY, "sensor_high_f", "seen_twice"],
        order=arrival_order,
    )

    preceding_window = earlier(Window.partitionBy(*STATION_DAY).orderBy(*arrival_order))
    sensor_high = F.col("sensor_high_f")
    last_alert = F.col("last_alert")
    exceeds_official = sensor_high > F.col("official_high_f")
    last_alert_expr = F.max(
        F.when(exceeds_official, F.struct("sensor_high_f", "seen_twice"))
    ).over(preceding_window)
    reason = (
        F.when(
            (sensor_high == last_alert["sensor_high_f"]) & ~last_alert["seen_twice"],
            "high_tied_again",
        )
        .when(exceeds_official & last_alert.isNull(), "first_alert")
        .when(
            exceeds_official & (sensor_high > last_alert["sensor_high_f"]), "new_high"
        )
    )
    return (
        candidates.withColumn("last_alert", last_alert_expr)
        .withColumn("reason", reason)
        .filter("is_new AND reason IS NOT NULL")
        .withColumn("difference_f", sensor_high - F.col("official_high_f"))
        .select(
            "file_path",
            *STATION_DAY,
            "alerted_at",
            "reason",
            "sensor_high_f",
            "official_high_f",
            "difference_f",
            "occurrences",
            "occurrence_times",
            "row_count",
            message(_ALERT_TEMPLATE, *_ALERT_TEMPLATE_COLUMNS).alias("message"),
        )
    )
