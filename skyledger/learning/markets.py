"""Models of contract win probability based on price and weather."""

from __future__ import annotations

import sys
from datetime import date

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions import times
from skyledger.learning.training import FIRST_PREDICTED_DATE, predict_probability
from skyledger.operators import candles
from skyledger.operators.events import covers_temperature
from skyledger.operators.ordering import asof_join_within
from skyledger.plans.markets import load_latest_bars, station_contracts
from skyledger.plans.weather import load_rise_samples
from skyledger.session import materialize

# Pickle this module's functions by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _pool_adjacent_violators(levels: pa.Table) -> pa.Table:
    """Add the isotonic win rate to one strike type's price levels, in exact integer arithmetic."""
    levels = levels.sort_by("mid_cents")
    pools: list[tuple[int, int, int]] = []
    for wins, count in zip(levels["wins"].to_pylist(), levels["examples"].to_pylist()):
        num_levels = 1
        while pools and pools[-1][0] * count > wins * pools[-1][1]:
            prev_wins, prev_count, prev_num_levels = pools.pop()
            wins, count, num_levels = (
                wins + prev_wins,
                count + prev_count,
                num_levels + prev_num_levels,
            )
        pools.append((wins, count, num_levels))
    rates = [
        wins / count for wins, count, num_levels in pools for _ in range(num_levels)
    ]
    return levels.append_column("calibrated_probability", pa.array(rates, pa.float64()))


def calibrate_prices(prices: DataFrame) -> DataFrame:
    """Fit an isotonic regression of win rate on price for each strike type.

    Examples are pre-aggregated by price. Mid prices are in half-cent steps up to one dollar, so
    each fit runs on about 200 rows.
    """
    levels = prices.groupBy("strike_type", "mid_cents").agg(
        F.count("*").alias("examples"), F.count_if("won").alias("wins")
    )
    schema = f"{levels.schema.toDDL()}, calibrated_probability double"
    return levels.groupBy("strike_type").applyInArrow(_pool_adjacent_violators, schema)


def _clamp(value: Column, low: float, high: float) -> Column:
    return F.least(F.greatest(value, F.lit(low)), F.lit(high))


def predict_wins(
    prices: DataFrame, rise_samples: DataFrame, first_predicted: date
) -> DataFrame:
    """Predict win probability from the price's log odds and the running high versus the bracket.

    The features for a high inside or below the bracket are weighted by time of day, because they
    are more informative later in the day.
    """
    joined = asof_join_within(
        prices,
        rise_samples.withColumnRenamed("local_date", "event_date"),
        keys=candles.STATION_EVENT_KEY,
        at="hour_ts",
        columns=["obs_ts", "running_max"],
        max_age=25 * times.HOUR,
    )
    running_high = F.floor((F.col("match.running_max") + 50) / 100)
    price = _clamp(F.col("mid_cents") / 100, 0.005, 0.995)
    time_weight = _clamp((F.col("hour_local") - 10) / 7, 0.0, 1.0)
    features = {
        "log_odds": F.log(price / (1 - price)),
        "passed": (running_high > F.col("high_f")).cast("double"),
        "inside_late": covers_temperature(running_high).cast("double") * time_weight,
        "short_late": _clamp((F.col("low_f") - running_high) / 5, 0.0, 2.0)
        * time_weight,
    }
    output_cols = ["market_ticker", "hour_ts", "mid_cents", "won"]
    examples = joined.select(
        *output_cols,
        (F.col("event_date") < first_predicted).alias("is_training"),
        *[F.zeroifnull(value).alias(name) for name, value in features.items()],
    )
    return predict_probability(
        materialize(examples, "win-examples"),
        label="won",
        featurizer=lambda _: VectorAssembler(
            inputCols=list(features), outputCol="features"
        ),
        fallback=F.col("mid_cents") / 100,
        output="win_probability",
    ).select(*output_cols, "win_probability")


def _load_settled_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return candles.get_settled_prices(
        station_contracts(spark, data_dir), load_latest_bars(spark, data_dir)
    )


def learned_price_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the calibrated win rate at each price, separately for middle and tail brackets."""
    return calibrate_prices(_load_settled_prices(spark, data_dir))


def learned_contract_win(
    spark: SparkSession, data_dir: str, first_predicted: date = FIRST_PREDICTED_DATE
) -> DataFrame:
    """Predict each contract's hourly win probability from its price and the weather."""
    return predict_wins(
        _load_settled_prices(spark, data_dir),
        load_rise_samples(spark, data_dir),
        first_predicted,
    )
