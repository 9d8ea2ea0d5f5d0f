"""Remaining-rise model: how much the daily high increases after a given local hour.

Temperatures are stored as integer hundredths of a degree Fahrenheit, so sums, quartiles and
rounding ties are exact and results do not depend on partitioning. ``percentile`` keeps one count
per distinct rise, so its aggregation buffers stay small regardless of group size.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.numbers import (
    divide_half_away,
    to_fahrenheit_hundredths,
    to_nano_degrees,
)
from skyledger.operators.observations import STATION_DAY_KEY
from skyledger.operators.ordering import cumulative_frame

STATION_HOUR_KEY = ["station_id", "hour_local"]
MODEL_CELL_KEY = [*STATION_HOUR_KEY, "bucket_id"]
QUARTILES = {"p25": 0.25, "median": 0.5, "p75": 0.75}
STATISTICS = ["avg_remaining", *QUARTILES]
ALL_STATIONS = "ALL"


@dataclass(frozen=True)
class RiseSettings:
    """Bucket edges, minimum sample counts and recency weighting for the model."""

    bucket_edges_f: tuple[int, ...] = (60, 70)
    min_bucket_samples: int = 10
    recent_days: int = 7
    min_recent_samples: int = 5
    recent_weight: Fraction = Fraction(3, 10)

    @property
    def bucket_labels(self) -> list[str]:
        """Return a label for each bucket, e.g. ``<60``, ``60-69`` and ``70+``."""
        edges = self.bucket_edges_f
        inner_labels = [f"{low}-{high - 1}" for low, high in zip(edges, edges[1:])]
        return [f"<{edges[0]}", *inner_labels, f"{edges[-1]}+"]


DEFAULT_SETTINGS = RiseSettings()


def assign_bucket(
    running_max: Column, settings: RiseSettings = DEFAULT_SETTINGS
) -> Column:
    """Return the bucket index: the number of bucket edges at or below the running maximum."""
    return sum(
        (running_max >= 100 * edge).cast("int") for edge in settings.bucket_edges_f
    )


def compute_progression(
    observations: DataFrame,
    settings: RiseSettings = DEFAULT_SETTINGS,
    versions: Sequence[str] = (),
) -> DataFrame:
    """Add ``hour_local``, ``running_max``, ``final_max``, ``rise`` and ``bucket_id``.

    The maximum of an incomplete day is treated as final. Each window partition holds one
    station-day of cleaned observations, so it has at most one row per second. ``versions`` lists
    additional partition columns that distinguish multiple versions of the same day.
    """
    day_window = Window.partitionBy(*STATION_DAY_KEY, *versions).orderBy("obs_ts")
    full_day_window = day_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    temp = to_nano_degrees(F.col("temp_c"))
    running_max = F.col("running_max")
    final_max = F.col("final_max")
    return (
        observations.withColumns(
            {
                "running_max": F.max(temp).over(cumulative_frame(day_window)),
                "final_max": F.max(temp).over(full_day_window),
            }
        )
        .withColumns(
            {
                "hour_local": F.hour("obs_local"),
                "rise": to_fahrenheit_hundredths(final_max - running_max, offset_f=0),
                "running_max": to_fahrenheit_hundredths(running_max),
                "final_max": to_fahrenheit_hundredths(final_max),
            }
        )
        .withColumn("bucket_id", assign_bucket(running_max, settings))
    )


def count_daily_rises(samples: DataFrame) -> DataFrame:
    """Return each rise's frequency (``times``) and latest observation per model cell and date.

    This needs no shuffle after :func:`compute_progression`, and reduces each cell to a few rows
    per day regardless of how often the station reports.
    """
    return samples.groupBy(*MODEL_CELL_KEY, "local_date", "rise").agg(
        F.count("*").alias("times"),
        F.max("obs_ts").alias("obs_ts"),
        F.max("running_max").alias("running_max"),
    )


def _weighted_summary(frequency: Column) -> Column:
    """Return the weighted count, mean and interpolated quartiles of rises in integer hundredths."""
    rise = F.when(frequency > 0, F.col("rise"))
    sample_count = F.sum(frequency)
    quartiles = F.percentile(rise, list(QUARTILES.values()), frequency)
    mean = divide_half_away(F.sum(rise * frequency), sample_count)
    return F.struct(
        sample_count.alias("samples"),
        F.when(sample_count > 0, mean).alias("avg_remaining"),
        *[F.floor(quartiles[i] + 0.5).alias(name) for i, name in enumerate(QUARTILES)],
    )


def summary_columns(
    recent_frequency: Column, settings: RiseSettings = DEFAULT_SETTINGS
) -> list[Column]:
    """Build the ``overall``, ``recent`` and ``buckets`` aggregates for an hourly rise histogram.

    ``recent`` is null when there are fewer than ``min_recent_samples`` recent samples.
    """
    frequency = F.col("times")
    recent_summary = _weighted_summary(recent_frequency)
    bucket_summaries = [
        _weighted_summary(
            F.when(F.col("bucket_id") == bucket_id, frequency).otherwise(0)
        )
        for bucket_id in range(len(settings.bucket_labels))
    ]
    return [
        _weighted_summary(frequency).alias("overall"),
        F.when(
            F.sum(recent_frequency) >= settings.min_recent_samples, recent_summary
        ).alias("recent"),
        F.array(*bucket_summaries).alias("buckets"),
    ]


def summarize_histograms(
    daily_counts: DataFrame,
    latest_dates: DataFrame,
    settings: RiseSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Compute :func:`summary_columns` per station and hour in one pass over the daily counts.

    ``daily_counts`` comes from :func:`count_daily_rises`. The recent period covers the station's
    latest date and the ``recent_days`` before it.
    """
    is_recent = F.col("local_date") >= F.date_sub("newest_date", settings.recent_days)
    return (
        daily_counts.join(latest_dates, "station_id")
        .repartition(*STATION_HOUR_KEY)
        .groupBy(*STATION_HOUR_KEY)
        .agg(*summary_columns(F.when(is_recent, F.col("times")).otherwise(0), settings))
    )


def summarize_by_hour(
    samples: DataFrame,
    latest_dates: DataFrame,
    settings: RiseSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Summarize the output of :func:`compute_progression` with :func:`summarize_histograms`."""
    return summarize_histograms(count_daily_rises(samples), latest_dates, settings)


def build_hourly_model(summaries: DataFrame) -> DataFrame:
    """Return statistics in Fahrenheit per station, hour and ``period`` (``all`` or ``recent``)."""
    periods = F.expr("stack(2, 'all', overall, 'recent', recent) AS (period, summary)")
    return (
        summaries.select(*STATION_HOUR_KEY, periods)
        .filter("summary IS NOT NULL")
        .select(
            *STATION_HOUR_KEY,
            "period",
            *[(F.col("summary")[name] / 100).alias(name) for name in STATISTICS],
            "summary.samples",
        )
    )


def _shift(statistic: str) -> Column:
    return F.zeroifnull(F.col("recent")[statistic] - F.col("overall")[statistic])


def compute_recent_shift(summaries: DataFrame) -> DataFrame:
    """Return recent minus all-time statistics per station and hour.

    The shift is 0 when there are too few recent samples.
    """
    return summaries.select(
        *STATION_HOUR_KEY,
        F.col("recent").isNotNull().alias("has_recent"),
        *[
            (_shift(s) / 100).alias(f"{s.removesuffix('_remaining')}_shift")
            for s in STATISTICS
        ],
    )


def build_blended_model(
    summaries: DataFrame,
    settings: RiseSettings = DEFAULT_SETTINGS,
    carried: Sequence[str] = (),
) -> DataFrame:
    """Return each bucket's statistics, adjusted by the weighted recent shift for its hour.

    Buckets with fewer than ``min_bucket_samples`` samples are dropped. Results are not clamped, so
    values can be negative and quartiles can cross. The ``carried`` columns of ``summaries`` are
    passed through unchanged.
    """
    weight = settings.recent_weight
    bucket = F.col("bucket")

    def blend(statistic: str) -> Column:
        scaled = (
            bucket[statistic] * weight.denominator
            + _shift(statistic) * weight.numerator
        )
        return (divide_half_away(scaled, weight.denominator) / 100).alias(statistic)

    return (
        summaries.select("*", F.posexplode("buckets").alias("bucket_id", "bucket"))
        .filter(bucket["samples"] >= settings.min_bucket_samples)
        .select(
            *MODEL_CELL_KEY,
            F.get(F.lit(settings.bucket_labels), "bucket_id").alias("temp_bucket"),
            (bucket["avg_remaining"] / 100).alias("bucket_avg"),
            *map(blend, STATISTICS),
            bucket["samples"].alias("hist_samples"),
            *carried,
        )
    )


def build_market_lookup(contracts: DataFrame, model: DataFrame) -> DataFrame:
    """Join each contract to its station's model, which has at most 24 rows per bucket."""
    contract_terms = contracts.select(
        "station_id",
        "contract_pos",
        "event_date",
        "event_ticker",
        "market_ticker",
        "yes_sub_title",
        "strike_type",
        "floor_strike",
        "cap_strike",
    )
    return contract_terms.join(model.drop("bucket_avg"), "station_id")


def build_approx_model(
    samples: DataFrame, settings: RiseSettings = DEFAULT_SETTINGS, accuracy: int = 1000
) -> DataFrame:
    """Build the bucket model per station and across all stations, using approximate quartiles.

    Counts and means are exact. The relative rank error of a quartile is at most ``1 / accuracy``.
    """
    scope = F.when(F.grouping("station_id") == 0, F.col("station_id")).otherwise(
        ALL_STATIONS
    )
    return (
        samples.groupingSets([MODEL_CELL_KEY, MODEL_CELL_KEY[1:]], *MODEL_CELL_KEY)
        .agg(
            scope.alias("scope"),
            F.count("*").alias("samples"),
            F.sum("rise").alias("total"),
            F.percentile_approx("rise", list(QUARTILES.values()), accuracy).alias(
                "quartiles"
            ),
        )
        .filter(F.col("samples") >= settings.min_bucket_samples)
        .select(
            F.col("scope").alias("station_id"),
            *MODEL_CELL_KEY[1:],
            "samples",
            (divide_half_away(F.col("total"), F.col("samples")) / 100).alias(
                "avg_remaining"
            ),
            *[
                (F.col("quartiles")[i] / 100).alias(name)
                for i, name in enumerate(QUARTILES)
            ],
        )
    )


def backtest(
    samples: DataFrame, settings: RiseSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Score each station-day's observed rises against the quartiles of all prior days.

    An expanding window accumulates the daily counts into one histogram, avoiding a self-join.
    """
    prior_days_window = (
        Window.partitionBy(*MODEL_CELL_KEY)
        .orderBy(F.unix_date("local_date"))
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    quartiles = F.percentile("rise", list(QUARTILES.values()), F.col("times")).over(
        prior_days_window
    )
    has_enough_samples = (
        F.sum("times").over(prior_days_window) >= settings.min_bucket_samples
    )
    rise, frequency = F.col("rise"), F.col("times")
    p25, median, p75 = (F.col("quartiles")[i] for i in range(3))

    def count_samples_if(condition: Column) -> Column:
        return F.sum(F.when(condition, frequency).otherwise(0))

    scored_count = count_samples_if(median.isNotNull())
    return (
        count_daily_rises(samples)
        .withColumn("quartiles", F.when(has_enough_samples, quartiles))
        .groupBy(*STATION_DAY_KEY)
        .agg(
            F.sum(frequency).alias("observed"),
            scored_count.alias("scored"),
            count_samples_if(rise < p25).alias("below"),
            count_samples_if(rise.between(p25, p75)).alias("inside"),
            count_samples_if(rise > p75).alias("above"),
            F.try_divide(
                F.sum(F.abs(rise - median) * frequency), scored_count * 100
            ).alias("mean_abs_error_f"),
        )
    )


def aggregate_warming_by_clearing_hour(
    samples: DataFrame, from_hour: int = 6, to_hour: int = 17
) -> DataFrame:
    """Aggregate warming on days that start with low cloud, by station and clearing hour.

    Only reports with a flight category between ``from_hour`` and ``to_hour`` are considered. A day
    qualifies if its first report is below VFR, and its clearing hour is the hour of its first VFR
    report, if any. Warming is the daily high minus the temperature of the day's first report.
    """
    warming = F.col("final_max") - to_fahrenheit_hundredths(
        to_nano_degrees(F.col("temp_c"))
    )
    is_clear = F.col("flt_cat") == "VFR"
    return (
        samples.filter(
            F.col("hour_local").between(from_hour, to_hour) & is_clear.isNotNull()
        )
        .groupBy(*STATION_DAY_KEY)
        .agg(
            F.min_by(is_clear, "obs_ts").alias("begins_clear"),
            F.min_by(warming, "obs_ts").alias("warming"),
            F.min(F.when(is_clear, F.col("hour_local"))).alias("clearing_hour"),
        )
        .filter("NOT begins_clear")
        .groupBy("station_id", "clearing_hour")
        .agg(
            F.count("*").alias("days"),
            (F.avg("warming") / 100).alias("avg_warming_f"),
            (F.max("warming") / 100).alias("max_warming_f"),
        )
    )
