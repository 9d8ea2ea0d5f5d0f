"""Fleet health from hourly heartbeats: warnings, incidents and heartbeat gaps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions import times
from skyledger.functions.text import message
from skyledger.operators.ordering import cumulative_frame, with_previous

# Map each metric to its display label and to the column holding its peak during an incident.
METRIC_LABELS = {
    "cpu_percent": "CPU",
    "memory_percent": "memory",
    "disk_percent": "disk",
}
PEAK_COLUMNS = {
    "cpu_percent": "peak_cpu",
    "memory_percent": "peak_memory",
    "disk_percent": "peak_disk",
}

WARNING_PERCENT = 85
MAX_HEARTBEAT_GAP_SECONDS = 90 * times.MINUTE

_HEARTBEAT_TEMPLATE = (
    "Host %s is %s at %s: CPU %s, memory %s, disk %s percent. Issues: %s"
)


def classify_heartbeats(
    samples: DataFrame, threshold: float = WARNING_PERCENT
) -> DataFrame:
    """Add each heartbeat's ``status``, the ``issues`` that caused it and a ``message``."""

    def format_issue(metric: str, label: str) -> Column:
        return F.when(
            F.col(metric) >= threshold, F.format_string(f"High {label}: %.1f%%", metric)
        )

    issues = F.concat_ws(
        ", ", *[format_issue(metric, label) for metric, label in METRIC_LABELS.items()]
    )
    is_warning = F.greatest(*METRIC_LABELS) >= threshold
    text = message(
        _HEARTBEAT_TEMPLATE,
        "host",
        "status",
        times.format_iso("sampled_at"),
        *METRIC_LABELS,
        "issues",
    )
    return (
        samples.withColumn("status", F.when(is_warning, "warning").otherwise("healthy"))
        .withColumn("issues", F.when(is_warning, issues).otherwise("none"))
        .withColumn("message", text)
    )


def _merge_warning_intervals(
    intervals: DataFrame, partition_keys: list[str], max_gap: int
) -> DataFrame:
    """Merge consecutive warning intervals at most ``max_gap`` seconds apart in each partition.

    An interval is merged into the previous one only if its ``may_join`` flag is set.
    """
    window = Window.partitionBy(*partition_keys).orderBy("started_at")
    previous = F.col("previous")
    extends_previous = (
        F.col("warns")
        & previous["warns"]
        & F.col("may_join")
        & (
            F.col("started_at")
            <= previous["ended_at"] + times.seconds_interval(max_gap)
        )
    )
    is_new_interval = previous.isNull() | ~extends_previous
    return (
        intervals.withColumn(
            "previous", F.lag(F.struct("warns", "ended_at")).over(window)
        )
        .withColumn("is_last", F.lead("started_at").over(window).isNull())
        .withColumn(
            "stretch_no", F.count_if(is_new_interval).over(cumulative_frame(window))
        )
        .groupBy(*partition_keys, "stretch_no", "warns")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("beats").alias("beats"),
            *[F.max(peak).alias(peak) for peak in PEAK_COLUMNS.values()],
            F.bool_or(previous.isNull()).alias("is_first"),
            F.bool_or("is_last").alias("is_last"),
        )
    )


def sessionize_warnings(
    samples: DataFrame,
    threshold: float = WARNING_PERCENT,
    max_gap: int = MAX_HEARTBEAT_GAP_SECONDS,
) -> DataFrame:
    """Group a host's consecutive warning heartbeats into incidents, so each is reported once.

    Heartbeats are first merged per host and day. Only each day's first and last intervals are then
    merged across days, so no single task processes a host's full history.
    """
    heartbeats = (
        samples.groupBy("host", "sampled_at")
        .agg(*[F.max(metric).alias(peak) for metric, peak in PEAK_COLUMNS.items()])
        .withColumns(
            {
                "started_at": F.col("sampled_at"),
                "ended_at": F.col("sampled_at"),
                "beats": F.lit(1),
                "warns": F.coalesce(
                    F.greatest(*PEAK_COLUMNS.values()) >= threshold, F.lit(False)
                ),
                "day_no": times.time_bucket("sampled_at", times.DAY),
                "may_join": F.lit(True),
            }
        )
    )
    daily_intervals = _merge_warning_intervals(
        heartbeats, ["host", "day_no"], max_gap
    ).withColumns(
        {
            "inside_day": F.when(
                F.expr("NOT is_first AND NOT is_last"), F.col("day_no")
            ),
            "may_join": F.col("is_first"),
        }
    )
    return (
        _merge_warning_intervals(daily_intervals, ["host", "inside_day"], max_gap)
        .filter("warns")
        .selectExpr(
            "host",
            "started_at",
            "ended_at",
            "beats",
            *PEAK_COLUMNS.values(),
            "is_last AND inside_day IS NULL AS ongoing",
        )
    )


def find_closed_heartbeat_gaps(
    samples: DataFrame, max_gap: int = MAX_HEARTBEAT_GAP_SECONDS
) -> DataFrame:
    """Find gaps of more than ``max_gap`` seconds between a host's consecutive heartbeats."""
    lagged = with_previous(
        samples.select("host", "sampled_at").distinct(),
        keys=["host"],
        order=["sampled_at"],
        slice_no=times.time_bucket("sampled_at", times.DAY),
        columns=["sampled_at"],
    )
    gaps = lagged.selectExpr(
        "host", "previous.sampled_at AS last_seen", "sampled_at AS resumed_at"
    )
    return _filter_long_gaps(gaps, F.col("resumed_at"), max_gap)


def last_beats(samples: DataFrame) -> DataFrame:
    """Return the latest ``sampled_at`` for each host."""
    return samples.groupBy("host").agg(F.max("sampled_at").alias("sampled_at"))


def find_open_heartbeat_gaps(
    latest_heartbeats: DataFrame, max_gap: int = MAX_HEARTBEAT_GAP_SECONDS
) -> DataFrame:
    """Find hosts in :func:`last_beats` over ``max_gap`` seconds behind the latest heartbeat."""
    as_of = latest_heartbeats.select(F.max("sampled_at")).scalar()
    gaps = latest_heartbeats.selectExpr(
        "host", "sampled_at AS last_seen", "CAST(NULL AS timestamp) AS resumed_at"
    )
    return _filter_long_gaps(gaps, as_of, max_gap)


def _filter_long_gaps(gaps: DataFrame, gap_end: Column, max_gap: int) -> DataFrame:
    return gaps.filter(
        gap_end > F.col("last_seen") + times.seconds_interval(max_gap)
    ).withColumn("silent_seconds", times.seconds_between("last_seen", gap_end))
