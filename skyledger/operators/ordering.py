"""Skew-resistant window operations and as-of joins.

A window partitioned only by station or host would send a hot key's entire history to one task.
These operators instead run their windows within *slices* (contiguous ranges of the sort order)
and propagate only one or two rows per slice to later slices. ``slice_no`` must be non-decreasing
along ``order``. Time buckets are sufficient when a key has at most one row per timestamp; use
:func:`range_slice_id` when the number of duplicates is unbounded.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from skyledger.functions.times import DAY, seconds_interval, time_bucket
from skyledger.operators.sizing import hint_sort_merge_join

SortOrder = Sequence[Column | str]
Aggregate = Callable[[Column | str], Column]

_SLICES_PER_PARTITION = 3
_SAMPLES_PER_SLICE = 10


def cumulative_frame(window: WindowSpec) -> WindowSpec:
    """Set the window frame to all rows up to and including the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def earlier(window: WindowSpec) -> WindowSpec:
    """Set the window frame to all rows before the current row."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


def first_per_key(df: DataFrame, keys: Sequence[str], order: SortOrder) -> DataFrame:
    """Return the first row for each key, sorted by ``order``.

    Spark also applies the rank limit before the shuffle, so each key shuffles at most one row per
    input partition regardless of how many duplicates it has.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("_rank", rank).filter("_rank = 1").drop("_rank")


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order`` values for each key; nulls rank lowest."""
    return first_per_key(df, keys, [F.desc(name) for name in order])


def range_slice_id(df: DataFrame, order: Sequence[str]) -> Column:
    """Build a ``slice_no`` splitting ``df`` into roughly equal slices, a few per shuffle partition.

    As in range partitioning, boundaries come from a fixed-size random sample and each row is
    assigned by binary search. A hot key or timestamp is spread across many slices, and the choice
    of boundaries does not affect results.
    """
    num_slices = _SLICES_PER_PARTITION * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    sample_size = num_slices * _SAMPLES_PER_SLICE
    sort_key = F.struct(*order)
    sampled = df.select(*order).sample(
        sample_size / max(df.count(), sample_size), seed=1
    )
    quantiles = F.filter(
        F.sort_array(F.collect_list(sort_key)), lambda _, i: i % _SAMPLES_PER_SLICE == 0
    )
    bounds_json, num_bounds = sampled.agg(
        F.to_json(quantiles), F.size(quantiles)
    ).first()
    # Sort again: JSON truncates timestamps to milliseconds, which can reorder the boundaries.
    bounds = F.sort_array(F.from_json(F.lit(bounds_json), ArrayType(sampled.schema)))
    strides = [2**level for level in reversed(range(max(num_bounds, 1).bit_length()))]

    def bisect_step(pos: Column, stride: Column) -> Column:
        return F.when(
            F.get(bounds, pos + stride - 1) <= sort_key, pos + stride
        ).otherwise(pos)

    return F.aggregate(F.lit(strides), F.lit(0), bisect_step)


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    slice_no: Column,
    columns: Sequence[str],
) -> DataFrame:
    """Add ``previous``, a struct of ``columns`` from the preceding row (null for a key's first).

    Only the first and last row of each slice go through the window over the whole key.
    """
    lagged = F.lag(F.struct(*columns))
    slice_window = Window.partitionBy(*keys, "_slice").orderBy(*order)
    key_window = Window.partitionBy(*keys).orderBy(*order)
    sliced = df.withColumn("_slice", slice_no).withColumns(
        {
            "previous": lagged.over(slice_window),
            "_opens": F.lag(F.lit(False), default=True).over(slice_window),
            "_closes": F.lead(F.lit(False), default=True).over(slice_window),
        }
    )
    boundary_rows = sliced.filter("_opens OR _closes").withColumn(
        "previous", lagged.over(key_window)
    )
    return (
        sliced.filter("NOT _opens")
        .unionByName(boundary_rows.filter("_opens"))
        .drop("_slice", "_opens", "_closes")
    )


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    slice_no: Column,
    totals: Mapping[str, tuple[Aggregate, Column]],
) -> DataFrame:
    """Add running aggregates per key, including the current row. Keys must not be null.

    ``totals`` maps each output column name to an aggregate function (``F.max``, ``F.min`` or
    ``F.sum``) and its input expression.
    """
    sliced = df.withColumn("_slice", slice_no)
    slice_window = cumulative_frame(Window.partitionBy(*keys, "_slice").orderBy(*order))
    prior_slices_window = earlier(Window.partitionBy(*keys).orderBy("_slice"))
    prior_totals = F.struct(
        *[
            fn(name).over(prior_slices_window).alias(name)
            for name, (fn, _) in totals.items()
        ]
    )
    prior_totals_df = (
        sliced.groupBy(*keys, "_slice")
        .agg(*[fn(value).alias(name) for name, (fn, value) in totals.items()])
        .select(*keys, "_slice", prior_totals.alias("_carried"))
    )
    combiners = {
        F.max: F.greatest,
        F.min: F.least,
        F.sum: lambda a, b: F.coalesce(a + b, a, b),
    }
    return (
        sliced.withColumns(
            {name: fn(value).over(slice_window) for name, (fn, value) in totals.items()}
        )
        .join(hint_sort_merge_join(prior_totals_df), [*keys, "_slice"], "left")
        .withColumns(
            {
                name: combiners[fn](F.col(name), F.col("_carried")[name])
                for name, (fn, _) in totals.items()
            }
        )
        .drop("_slice", "_carried")
    )


def _asof_match_in_slices(
    df: DataFrame, versions: DataFrame, keys: Sequence[str], at: str, slice_seconds: int
) -> DataFrame:
    """Union rows with versions and give each row its slice's latest ``_version`` as of ``at``."""
    probes = df.withColumns(
        {
            "_time": F.col(at),
            "_slice": time_bucket(at, slice_seconds),
            "_is_probe": F.lit(True),
        }
    )
    slice_window = cumulative_frame(
        Window.partitionBy(*keys, "_slice").orderBy("_time", "_is_probe")
    )
    return (
        probes.unionByName(versions, allowMissingColumns=True)
        .withColumn("_version", F.max("_version").over(slice_window))
        .filter("_is_probe")
        .drop("_time", "_is_probe")
    )


def _to_version_rows(
    history: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    return history.filter(F.col(columns[0]).isNotNull()).select(
        *keys, F.col(columns[0]).alias("_time"), F.struct(*columns).alias("_version")
    )


def asof_join_within(
    df: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    at: str,
    columns: Sequence[str],
    max_age: int,
) -> DataFrame:
    """As-of join each row to its key's latest history row up to ``max_age`` seconds before ``at``.

    Both bounds are inclusive. Adds ``match``, a struct of ``columns``, or null if none is found.
    The first of ``columns`` is the history timestamp; ties are broken by the greatest values of
    the rest. No range join is needed: history rows near the end of a slice are replicated into
    the next slice.
    """
    slice_seconds = 8 * max_age
    covered_slices = F.sequence(
        time_bucket("_time", slice_seconds),
        time_bucket(F.col("_time") + seconds_interval(max_age), slice_seconds),
    )
    versions = _to_version_rows(history, keys, columns).withColumn(
        "_slice", F.explode(covered_slices)
    )
    is_recent = F.col("_version")[columns[0]] + seconds_interval(max_age) >= F.col(at)
    return (
        _asof_match_in_slices(df, versions, keys, at, slice_seconds)
        .withColumn("match", F.when(is_recent, F.col("_version")))
        .drop("_slice", "_version")
    )


def asof_join(
    df: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    at: str,
    columns: Sequence[str],
) -> DataFrame:
    """As-of join like :func:`asof_join_within`, with no limit on the age of the match.

    A row with no same-day match falls back to the last history row from an earlier day. That row
    is forward-filled using a window with only one row per key and day.
    """
    versions = _to_version_rows(history, keys, columns).withColumn(
        "_slice", time_bucket("_time", DAY)
    )
    prior_days_window = earlier(Window.partitionBy(*keys).orderBy("_slice"))
    prior_versions = (
        df.select(*keys, time_bucket(at, DAY).alias("_slice"))
        .unionByName(versions, allowMissingColumns=True)
        .dropna(subset=list(keys))
        .groupBy(*keys, "_slice")
        .agg(F.max("_version").alias("_version"))
        .withColumn("_version", F.max("_version").over(prior_days_window))
        .filter("_version IS NOT NULL")
        .withColumn("_time", F.col("_version")[columns[0]])
    )
    matched = _asof_match_in_slices(
        df, versions.unionByName(prior_versions), keys, at, DAY
    )
    return matched.withColumn("match", F.col("_version")).drop("_slice", "_version")


def assign_run_numbers(
    changes: DataFrame, runs: DataFrame, keys: Sequence[str], at: str
) -> DataFrame:
    """Map each key's change and run times (``at``) to the first ``run_no`` at or after them.

    A key's ``run_count`` runs are numbered from 0, and each includes all changes up to its own
    time. ``is_run`` flags the run times. Changes after a key's last run are dropped.
    """
    events = changes.select(*keys, at, F.lit(False).alias("is_run")).union(
        runs.select(*keys, at, F.lit(True))
    )
    key_window = Window.partitionBy(*keys)
    return (
        events.groupBy(*keys, at)
        .agg(F.bool_or("is_run").alias("is_run"))
        .withColumn(
            "run_no", F.count_if("is_run").over(earlier(key_window.orderBy(at)))
        )
        .withColumn("run_count", F.count_if("is_run").over(key_window))
        .filter("run_no < run_count")
    )


def with_last_run(states: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``last_run``, the run before the key's next state, or ``run_count - 1`` if none."""
    next_run_no = F.lead("run_no").over(Window.partitionBy(*keys).orderBy("run_no"))
    return states.withColumn("last_run", F.coalesce(next_run_no, "run_count") - 1)


def through_last_run(spans: DataFrame) -> DataFrame:
    """Explode each row into one row per run from ``run_no`` to ``last_run``, inclusive."""
    return spans.withColumn("run_no", F.explode(F.sequence("run_no", "last_run"))).drop(
        "last_run"
    )


def forward_fill_runs(states: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Forward-fill each state across runs until the key's next state or ``run_count``."""
    return through_last_run(with_last_run(states, keys))
