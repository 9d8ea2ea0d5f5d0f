"""Point-in-time versions of the remaining-rise model, computed together at the cost of one.

Points in time are integer *steps*, such as days or publications. A report is visible from its step
onward and can change any rise on its own day, but on no other day. Each station-day's histogram is
therefore computed once per step that affects it. Only the *changes* (deltas) are stored: positive
counts for additions, and negative counts that retract samples invalidated by a correction or a
higher maximum. Histograms are additive, so the model at a step summarizes the cumulative sum of the
changes through that step.

For a given run, most days are *closed*: too old to be recent and unchanged after the run's step.
The run needs only their sum, which is the *total* of all changes minus those of the few *open* days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.operators import rise
from skyledger.operators.observations import STATION_DAY_KEY
from skyledger.operators.ordering import (
    forward_fill_runs,
    latest_per_key,
    assign_run_numbers,
    cumulative_frame,
)
from skyledger.operators.sizing import hint_sort_merge_join, estimate_partition_count
from skyledger.session import materialize

REPORT_SCHEMA = """
    station_id string, local_date date, step bigint, obs_ts timestamp, obs_local timestamp_ntz,
    polled_at timestamp, poll_id bigint, record_id string, file_path string, rec_no int,
    temp_c double"""
CHANGE_SCHEMA = """
    station_id string, local_date date, step bigint, hour_local int, bucket_id int, rise bigint,
    times bigint, polled bigint"""
TOTAL_SCHEMA = """
    station_id string, hour_local int, bucket_id int, rise bigint, times bigint, polled bigint"""
SPAN_SCHEMA = """
    station_id string, local_date date, first_step bigint, last_step bigint, local_month date"""
RUN_KEY = ["station_id", "step"]

_POLL_COLUMNS = {"polled_at": "timestamp", "poll_id": "bigint", "record_id": "string"}
# For each timestamp, keep the report that sorts highest, so polled reports override unpolled ones.
_PRECEDENCE_ORDER = [*_POLL_COLUMNS, "file_path", "rec_no", "temp_c"]
_HISTOGRAM_BIN_KEY = [*rise.MODEL_CELL_KEY, "rise"]


def deduplicate_reports(reports: DataFrame) -> DataFrame:
    """Keep the highest-precedence staged report per station, timestamp and ``step``.

    The poll columns are optional for unpolled reports and are filled with nulls if missing.
    """
    missing_columns = {
        name: dtype
        for name, dtype in _POLL_COLUMNS.items()
        if name not in reports.columns
    }
    reports = reports.withColumns(
        {name: F.lit(None).cast(dtype) for name, dtype in missing_columns.items()}
    )
    return latest_per_key(reports, ["station_id", "obs_ts", "step"], _PRECEDENCE_ORDER)


def compute_day_changes(reports: DataFrame) -> DataFrame:
    """Compute histogram deltas for station-days from all their :func:`deduplicate_reports` rows.

    Each row holds the change, effective from ``step``, in a rise's frequency (``times``) and in its
    number of ``polled`` samples. A timestamp is counted once per step of its day, regardless of how
    often it is reported. All work after the first shuffle is local to a station-day. That stage
    sorts its rows repeatedly, so its partition count is based on the number of reports.
    """
    day_window = Window.partitionBy(*STATION_DAY_KEY)
    observation_key = [*STATION_DAY_KEY, "obs_ts"]
    cumulative_window = cumulative_frame(
        Window.partitionBy(*observation_key).orderBy("run_no")
    )
    effective_reports = (
        reports.repartition(estimate_partition_count(reports), *STATION_DAY_KEY)
        .withColumn("run_no", F.dense_rank().over(day_window.orderBy("step")) - 1)
        .withColumn("run_count", F.max("run_no").over(day_window) + 1)
        .withColumn("best", F.max(F.struct(*_PRECEDENCE_ORDER)).over(cumulative_window))
        .select(
            *observation_key,
            "obs_local",
            "step",
            "run_no",
            "run_count",
            "best.temp_c",
            "best.poll_id",
        )
    )
    signed_runs = F.expr("stack(2, run_no, 1L, run_no + 1, -1L) AS (run_no, sign)")
    return (
        rise.compute_progression(
            forward_fill_runs(effective_reports, observation_key), versions=["run_no"]
        )
        .select(
            *_HISTOGRAM_BIN_KEY,
            "local_date",
            "step",
            "run_count",
            "poll_id",
            signed_runs,
        )
        .filter("run_no < run_count")
        .groupBy(*_HISTOGRAM_BIN_KEY, "local_date", "run_no")
        .agg(
            F.max("step").alias("step"),
            F.sum("sign").alias("times"),
            F.sum(F.expr("if(poll_id IS NULL, 0, sign)")).alias("polled"),
        )
        # Each version of a day takes effect at the step of its latest report.
        .withColumn(
            "step", F.max("step").over(Window.partitionBy(*STATION_DAY_KEY, "run_no"))
        )
        .filter("times != 0 OR polled != 0")
        .drop("run_no")
    )


def total(added: DataFrame, retracted: DataFrame | None = None) -> DataFrame:
    """Sum changes or totals per histogram bin, subtracting ``retracted``, and drop empty bins."""
    signed_counts = added.select(*_HISTOGRAM_BIN_KEY, "times", "polled")
    if retracted is not None:
        signed_counts = signed_counts.union(
            retracted.selectExpr(*_HISTOGRAM_BIN_KEY, "-times", "-polled")
        )
    totals = signed_counts.groupBy(*_HISTOGRAM_BIN_KEY).agg(
        *[F.sum(name).alias(name) for name in ("times", "polled")]
    )
    return totals.filter("times != 0 OR polled != 0")


def compute_day_spans(changes: DataFrame) -> DataFrame:
    """Return the first and last step at which each station-day changes."""
    return (
        changes.groupBy(*STATION_DAY_KEY)
        .agg(F.min("step").alias("first_step"), F.max("step").alias("last_step"))
        .withColumn("local_month", F.trunc("local_date", "month"))
    )


def open_days(spans: DataFrame, runs: DataFrame) -> DataFrame:
    """Filter :func:`compute_day_spans` to the days that are open for any of their station's runs.

    Each row includes the station's first run as ``step`` and the ``last_old_date`` as of that run.
    """
    first_runs = runs.groupBy("station_id").agg(F.min("step").alias("step"))
    known_date = F.expr("if(first_step <= step, local_date, NULL)")
    latest_date = F.max(known_date).over(Window.partitionBy("station_id"))
    return (
        spans.join(first_runs, "station_id")
        .withColumn(
            "last_old_date",
            F.date_sub(latest_date, rise.DEFAULT_SETTINGS.recent_days + 1),
        )
        .filter("last_step > step OR local_date > last_old_date")
        .select(*STATION_DAY_KEY, "step", "last_old_date")
    )


def with_closed_days(
    changes: DataFrame, days: DataFrame, totals: DataFrame
) -> DataFrame:
    """Union the ``changes`` of the :func:`open_days` with the remainder of ``totals``.

    The remainder is assigned to one placeholder day per station, dated ``last_old_date``.
    """
    placeholder_days = days.select(
        *RUN_KEY, F.col("last_old_date").alias("local_date")
    ).distinct()
    return changes.unionByName(
        total(totals, changes).join(placeholder_days, "station_id")
    )


def compute_exceedance(totals: DataFrame) -> DataFrame:
    """Compute the exceedance probability of each observed whole-degree rise per model cell."""
    cell_window = Window.partitionBy(*rise.MODEL_CELL_KEY)
    return (
        totals.groupBy(*rise.MODEL_CELL_KEY, F.expr("rise DIV 100").alias("rise_f"))
        .agg(F.sum("times").alias("samples"))
        .withColumn(
            "at_least",
            F.sum("samples").over(
                cumulative_frame(cell_window.orderBy(F.desc("rise_f")))
            ),
        )
        .withColumn("chance", F.col("at_least") / F.sum("samples").over(cell_window))
    )


def current_model(changes: DataFrame) -> DataFrame:
    """Build the blended model from a history in which all reports have the same step."""
    latest_dates = changes.groupBy("station_id").agg(
        F.max("local_date").alias("newest_date")
    )
    return rise.build_blended_model(rise.summarize_histograms(changes, latest_dates))


def models_at(changes: DataFrame, runs: DataFrame) -> DataFrame:
    """Build the blended model, with ``polled_samples``, for each run (a station and a step).

    Changes are shuffled once rather than once per run. Each hourly histogram then accumulates
    across runs within its partition, and its size is bounded by the number of distinct rises.
    """
    compacted_changes = materialize(_compact_changes(changes, runs), "rise-changes")
    run_numbers = assign_run_numbers(compacted_changes, runs, ["station_id"], "step")
    count_columns = ["times", "polled", "recent_times"]
    cumulative_window = cumulative_frame(
        Window.partitionBy(*_HISTOGRAM_BIN_KEY).orderBy("run_no")
    )
    histogram_bins = (
        _with_recent_counts(
            compacted_changes.join(hint_sort_merge_join(run_numbers), RUN_KEY)
        )
        .repartition(
            estimate_partition_count(compacted_changes), *rise.STATION_HOUR_KEY
        )
        .groupBy(*_HISTOGRAM_BIN_KEY, "run_no", "run_count")
        .agg(*[F.sum(name).alias(name) for name in count_columns])
        .withColumns(
            {name: F.sum(name).over(cumulative_window) for name in count_columns}
        )
    )
    polled_counts = [
        F.sum(F.when(F.col("bucket_id") == bucket_id, F.col("polled")))
        for bucket_id in range(len(rise.DEFAULT_SETTINGS.bucket_labels))
    ]
    summaries = (
        forward_fill_runs(histogram_bins, _HISTOGRAM_BIN_KEY)
        .groupBy(*rise.STATION_HOUR_KEY, "run_no")
        .agg(
            *rise.summary_columns(F.col("recent_times")),
            F.array(*polled_counts).alias("polled"),
        )
    )
    return (
        rise.build_blended_model(summaries, carried=["run_no", "polled"])
        .withColumn("polled_samples", F.get("polled", "bucket_id"))
        .join(
            run_numbers.filter("is_run").select(*RUN_KEY, "run_no"),
            ["station_id", "run_no"],
        )
        .drop("polled", "run_no")
    )


def _compact_changes(changes: DataFrame, runs: DataFrame) -> DataFrame:
    """Keep changes through each station's last run, merging days not recent as of its first run.

    This pre-aggregates years of history into a single histogram before the shuffle.
    """
    run_spans = runs.groupBy("station_id").agg(
        F.min("step").alias("first_step"), F.max("step").alias("last_step")
    )
    visible_changes = changes.join(run_spans, "station_id").filter("step <= last_step")
    last_old_date = F.date_sub(
        F.max("local_date"), rise.DEFAULT_SETTINGS.recent_days + 1
    )
    cutoff_dates = (
        visible_changes.filter("step <= first_step")
        .groupBy("station_id")
        .agg(last_old_date.alias("old"))
    )
    return (
        visible_changes.join(cutoff_dates, "station_id", "left")
        .groupBy(
            *_HISTOGRAM_BIN_KEY,
            F.greatest("local_date", "old").alias("local_date"),
            F.greatest("step", "first_step").alias("step"),
        )
        .agg(F.sum("times").alias("times"), F.sum("polled").alias("polled"))
    )


def _with_recent_counts(changes: DataFrame) -> DataFrame:
    """Add ``recent_times`` deltas, retracted in the first run where the day is no longer recent."""
    expiry_window = (
        Window.partitionBy("station_id")
        .orderBy(F.desc(F.unix_date("local_date")))
        .rangeBetween(Window.unboundedPreceding, -rise.DEFAULT_SETTINGS.recent_days - 1)
    )
    expiry_runs = (
        changes.groupBy(*STATION_DAY_KEY)
        .agg(F.min("run_no").alias("first_run"))
        .select(
            *STATION_DAY_KEY, F.min("first_run").over(expiry_window).alias("old_from")
        )
    )
    return (
        changes.join(expiry_runs, STATION_DAY_KEY)
        .withColumn("recent", F.expr("if(run_no >= old_from, 0, times)"))
        .selectExpr(
            *_HISTOGRAM_BIN_KEY,
            "run_count",
            """stack(2, run_no, times, polled, recent, old_from, 0L, 0L, -recent)
               AS (run_no, times, polled, recent_times)""",
        )
        .filter(
            "run_no IS NOT NULL AND (times != 0 OR polled != 0 OR recent_times != 0)"
        )
    )
