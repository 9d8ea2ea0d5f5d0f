"""Market-implied distributions of the daily high temperature."""

from __future__ import annotations

import math
import sys
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.times import to_local_ntz
from skyledger.operators.candles import STATION_EVENT_KEY

# Pickle this module's functions by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MAX_NEWTON_STEPS = 200
_STEP_TOLERANCE = 1e-10
_erfc = np.vectorize(math.erfc, otypes=[float])


class _Brackets(NamedTuple):
    """Brackets for a batch of events, stored as flat arrays. Each event's weights sum to 1."""

    event: np.ndarray
    edges: np.ndarray
    weight: np.ndarray

    def mean(self, values: np.ndarray) -> np.ndarray:
        """Return the weighted mean of per-bracket ``values`` for each event."""
        return np.bincount(self.event, self.weight * values)


def _likelihood_and_step(
    brackets: _Brackets, params: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each event's log-likelihood and Newton step at ``params``.

    Edges are standardised as ``slope * edge - shift``; the log-likelihood is concave in these two
    parameters.
    """
    slope, shift = params[:, brackets.event]
    z = slope * brackets.edges - shift
    # Use the nearer tail to preserve precision for low-probability brackets far from the mean.
    sign = np.where(z[0] > 0, 1.0, -1.0)
    tails = _erfc(sign * z / math.sqrt(2)) / 2
    mass = sign * (tails[0] - tails[1])
    density = np.exp(-z * z / 2) / (math.sqrt(2 * math.pi) * mass)
    edges, z = (
        np.where(np.isinf(brackets.edges), 0.0, values)
        for values in (brackets.edges, z)
    )

    def edge_difference(factor: np.ndarray | int) -> np.ndarray:
        at_low, at_high = factor * density
        return at_high - at_low

    grad_slope = edge_difference(edges)
    grad_shift = -edge_difference(1)
    g1 = brackets.mean(grad_slope)
    g2 = brackets.mean(grad_shift)
    h11 = brackets.mean(grad_slope**2 + edge_difference(edges * edges * z))
    h12 = brackets.mean(grad_slope * grad_shift - edge_difference(edges * z))
    h22 = brackets.mean(grad_shift**2 + edge_difference(z))
    step = np.array([h22 * g1 - h12 * g2, h11 * g2 - h12 * g1]) / (h11 * h22 - h12**2)
    return brackets.mean(np.log(mass)), step


def _maximise_likelihood(brackets: _Brackets, params: np.ndarray) -> np.ndarray:
    """Run Newton's method vectorised over all events, halving any step that is rejected."""
    log_likelihood, step = _likelihood_and_step(brackets, params)
    for _ in range(_MAX_NEWTON_STEPS):
        unconverged = np.abs(step).max(axis=0) > _STEP_TOLERANCE
        if not unconverged.any():
            break
        trial = params + step
        trial_log_likelihood, next_step = _likelihood_and_step(brackets, trial)
        accepted = (
            unconverged
            & (trial[0] > 0)
            & (trial_log_likelihood >= log_likelihood - 1e-13)
        )
        params = np.where(accepted, trial, params)
        log_likelihood = np.where(accepted, trial_log_likelihood, log_likelihood)
        step = np.where(accepted, next_step, step / 2)
    return params


def _fit_normals(ladders: pa.Array) -> pa.Array:
    """Fit a mean and standard deviation to each list of brackets, initialised from its moments."""
    event_index = np.repeat(np.arange(len(ladders)), ladders.value_lengths().to_numpy())
    low, high, cents = (field.to_numpy() for field in ladders.flatten().flatten())
    brackets = _Brackets(
        event_index,
        np.array([low, high]),
        cents / np.bincount(event_index, cents)[event_index],
    )
    midpoints = np.where(
        np.isinf(low), high - 1, np.where(np.isinf(high), low + 1, (low + high) / 2)
    )
    initial_mean = brackets.mean(midpoints)
    initial_sd = np.sqrt(brackets.mean((midpoints - initial_mean[event_index]) ** 2))
    centred = brackets._replace(edges=brackets.edges - initial_mean[event_index])
    with np.errstate(all="ignore"):
        slope, shift = _maximise_likelihood(
            centred, np.array([1 / (initial_sd + 0.5), np.zeros_like(initial_mean)])
        )
    estimates = [initial_mean + shift / slope, 1 / slope]
    return pa.StructArray.from_arrays(estimates, ["implied_mean_f", "implied_sd_f"])


def fit_implied_temperatures(prices: DataFrame, min_brackets: int = 3) -> DataFrame:
    """Fit a normal distribution of the daily high to each event's prices, per hour.

    Each bracket is widened by half a degree on both sides and weighted by its mid price. Hours
    with fewer than ``min_brackets`` priced brackets, or with overlapping ones, are dropped.
    """
    low = F.coalesce(F.col("low_f") - 0.5, F.lit(-math.inf)).alias("low")
    high = F.coalesce(F.col("high_f") + 0.5, F.lit(math.inf)).alias("high")
    overlaps = F.filter(
        "ladder", lambda bracket, pos: bracket["low"] < F.get("ladder", pos - 1)["high"]
    )
    fit_udf = F.arrow_udf(_fit_normals, "implied_mean_f double, implied_sd_f double")
    return (
        prices.filter((F.col("mid_cents") > 0) & F.col("has_bracket") & (low < high))
        .groupBy(*STATION_EVENT_KEY, "hour_ts")
        .agg(
            F.sort_array(F.collect_list(F.struct(low, high, "mid_cents"))).alias(
                "ladder"
            )
        )
        .withColumn("brackets", F.size("ladder"))
        .filter((F.col("brackets") >= min_brackets) & (F.size(overlaps) == 0))
        .withColumn("fit", fit_udf("ladder"))
        .select("station_id", "hour_ts", "event_date", "brackets", "fit.*")
    )


def compute_volatility_ratios(
    fits: DataFrame, reports: DataFrame, stations: DataFrame
) -> DataFrame:
    """Compare realized and implied volatility per station and local hour.

    Implied volatility is the root mean square of the fitted standard deviations. Realized
    volatility is the RMSE of the fitted means against the highs in finalized climate reports.
    A ratio above 1 means that the market underpriced uncertainty.
    """
    observed_highs = reports.filter(
        "is_finalized AND max_temp_f IS NOT NULL"
    ).selectExpr("station_id", "summary_date AS event_date", "max_temp_f")
    residual = F.col("max_temp_f") - F.col("implied_mean_f")
    return (
        fits.join(observed_highs, STATION_EVENT_KEY)
        .join(stations.select("station_id", "tz"), "station_id")
        .groupBy(
            "station_id",
            F.hour(to_local_ntz("hour_ts", F.col("tz"))).alias("hour_local"),
        )
        .agg(
            F.count("*").alias("fits"),
            F.count_distinct("event_date").alias("days"),
            F.sqrt(F.avg(F.col("implied_sd_f") ** 2)).alias("implied_vol_f"),
            F.sqrt(F.avg(residual**2)).alias("realized_vol_f"),
        )
        .withColumn("vol_ratio", F.try_divide("realized_vol_f", "implied_vol_f"))
    )
