"""Win probabilities for temperature brackets, estimated from historical remaining rises."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.operators import rise
from skyledger.operators.observations import STATION_DAY_KEY

# Pickle this module's functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_UNBOUNDED = 2**62


def _iter_struct_lists(
    list_array: pa.Array, *field_names: str
) -> Iterator[tuple[np.ndarray, ...]]:
    """Iterate over lists of structs, returning the requested fields of each as NumPy arrays."""
    split_indices = np.cumsum(list_array.value_lengths().to_numpy())[:-1]
    structs = list_array.flatten()
    return zip(
        *[
            np.split(structs.field(name).to_numpy(), split_indices)
            for name in field_names
        ]
    )


def _count_prior_rises(histories: pa.Array, questions: pa.Array) -> pa.Array:
    """For each query, count the samples from earlier days and those within its rise range (wins).

    Each model cell uses a single histogram of rises, updated incrementally in query-day order.
    """
    samples, wins = [], []
    for (sample_days, sample_rises, frequencies), (
        query_days,
        rise_from,
        rise_below,
    ) in zip(
        _iter_struct_lists(histories, "day_no", "rise", "times"),
        _iter_struct_lists(questions, "day_no", "rise_from", "rise_below"),
    ):
        unique_rises = np.unique(sample_rises)
        day_order = np.argsort(sample_days)
        unique_days, day_idx = np.unique(query_days, return_inverse=True)
        sample_batches = np.split(
            day_order, sample_days[day_order].searchsorted(unique_days)
        )
        query_batches = np.split(
            np.argsort(day_idx), np.bincount(day_idx).cumsum()[:-1]
        )
        start = unique_rises.searchsorted(rise_from)
        stop = unique_rises.searchsorted(rise_below)
        histogram = np.zeros(len(unique_rises) + 1, np.int64)
        samples.append(np.empty(len(query_days), np.int64))
        wins.append(np.empty(len(query_days), np.int64))
        for sample_idx, query_idx in zip(sample_batches, query_batches):
            np.add.at(
                histogram,
                unique_rises.searchsorted(sample_rises[sample_idx]) + 1,
                frequencies[sample_idx],
            )
            cumulative = histogram.cumsum()
            samples[-1][query_idx] = cumulative[-1]
            wins[-1][query_idx] = (
                cumulative[stop[query_idx]] - cumulative[start[query_idx]]
            )
    counts = [np.concatenate(samples), np.concatenate(wins).clip(min=0)]
    offsets = np.cumsum([0, *map(len, samples)], dtype=np.int32)
    results = pa.StructArray.from_arrays(counts, ["samples", "wins"])
    return pa.ListArray.from_arrays(offsets, results)


def _build_rise_query(bracket: Column) -> Column:
    """Build a query for the rises that put this row's running high in ``bracket`` once rounded."""

    def required_rise(degrees_f: Column) -> Column:
        return degrees_f.cast("bigint") * 100 - 50 - F.col("running_max")

    return F.struct(
        "day_no",
        F.coalesce(required_rise(bracket["low_f"]), F.lit(-_UNBOUNDED)).alias(
            "rise_from"
        ),
        F.coalesce(required_rise(bracket["high_f"]) + 100, F.lit(_UNBOUNDED)).alias(
            "rise_below"
        ),
        F.struct(bracket.alias("bracket"), "obs_ts", "running_max").alias("about"),
    )


def compute_win_probabilities(
    progression: DataFrame,
    catalog: DataFrame,
    settings: rise.RiseSettings = rise.DEFAULT_SETTINGS,
) -> DataFrame:
    """Return each contract's win probability and outcome at each hour's last observation.

    The probability is the fraction of rises for that hour and bucket, from earlier days only,
    that would put the daily high inside the bracket. To avoid a self-join across days, each
    station, hour and bucket is aggregated to daily counts, bounded by the number of calendar
    days, and accumulated in a single pass.
    """
    brackets = (
        catalog.filter("has_bracket")
        .groupBy("station_id", F.col("event_date").alias("local_date"))
        .agg(
            F.collect_list(F.struct("market_ticker", "low_f", "high_f", "won")).alias(
                "brackets"
            )
        )
    )
    last_ts_in_hour = F.max("obs_ts").over(
        Window.partitionBy(*STATION_DAY_KEY, "hour_local")
    )
    queries = F.when(
        F.col("is_last_of_hour"), F.transform("brackets", _build_rise_query)
    )
    cells = (
        rise.count_daily_rises(progression)
        .withColumn("is_last_of_hour", F.col("obs_ts") == last_ts_in_hour)
        .withColumn("day_no", F.unix_date("local_date"))
        .join(brackets, STATION_DAY_KEY, "left")
        .groupBy(*rise.MODEL_CELL_KEY)
        .agg(
            F.collect_list(F.struct("day_no", "rise", "times")).alias("history"),
            F.flatten(F.collect_list(queries)).alias("questions"),
        )
        .filter("size(questions) > 0")
    )
    count_udf = F.arrow_udf(
        _count_prior_rises, "array<struct<samples bigint, wins bigint>>"
    )
    ranges = F.transform("questions", lambda query: query.dropFields("about"))
    return (
        cells.withColumns(
            {"counts": count_udf("history", ranges), "about": F.col("questions.about")}
        )
        .select(*rise.STATION_HOUR_KEY, F.inline(F.arrays_zip("about", "counts")))
        .filter(F.col("counts.samples") >= settings.min_bucket_samples)
        .selectExpr(
            "about.bracket.market_ticker",
            "about.obs_ts",
            *rise.STATION_HOUR_KEY,
            "about.running_max / 100 AS running_max_f",
            "counts.*",
            "counts.wins / counts.samples AS probability",
            "about.bracket.won",
        )
    )
