"""Flight departure delay prediction."""

from __future__ import annotations

from datetime import date

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions import times
from skyledger.learning.training import FIRST_PREDICTED_DATE, predict_probability
from skyledger.operators.flights import FLIGHT_KEY, DELAY_THRESHOLD_MINUTES
from skyledger.plans.flights import load_current_flights
from skyledger.session import materialize

_CATEGORICAL_FEATURES = ["airline", "dep_iata", "arr_iata", "hour"]
_PRIOR_FLIGHTS = 30


def _with_delay_rates(examples: DataFrame) -> DataFrame:
    """Target-encode each categorical feature as its excess delays per ten training flights.

    The excess is relative to the overall training delay rate. Rare categories are smoothed toward
    0, and null or unseen categories are encoded as 0.
    """
    training = examples.filter("is_training")
    is_late = F.col("late").cast("int")
    base_rate = training.agg(F.zeroifnull(F.avg(is_late))).first()[0]
    excess = (
        10
        * (F.sum(is_late) - F.count("*") * base_rate)
        / (F.count("*") + _PRIOR_FLIGHTS)
    )
    by_category = training.unpivot(
        "late", _CATEGORICAL_FEATURES, "factor", "value"
    ).groupBy("factor", "value")
    rates = materialize(by_category.agg(excess.alias("excess")), "late-rates")
    for feature in _CATEGORICAL_FEATURES:
        feature_rates = rates.filter(F.col("factor") == feature).selectExpr(
            f"value AS {feature}", f"excess AS {feature}_excess"
        )
        examples = examples.join(feature_rates, feature, "left").fillna(
            0.0, f"{feature}_excess"
        )
    return examples


def predict_delays(flights: DataFrame, first_predicted: date) -> DataFrame:
    """Predict the probability of a late departure from airline, both airports and time of day."""
    scheduled_utc = times.to_utc_ntz("dep_scheduled_utc")
    examples = flights.filter("dep_delay IS NOT NULL").select(
        *FLIGHT_KEY,
        (F.col("dep_delay") >= DELAY_THRESHOLD_MINUTES).alias("late"),
        (scheduled_utc.cast("date") < first_predicted).alias("is_training"),
        F.lower("airline_name").alias("airline"),
        "arr_iata",
        F.hour(scheduled_utc).cast("string").alias("hour"),
        (F.hour(scheduled_utc) / 6).alias("time_of_day"),
    )
    feature_cols = [
        "time_of_day",
        *[f"{feature}_excess" for feature in _CATEGORICAL_FEATURES],
    ]
    return predict_probability(
        _with_delay_rates(materialize(examples, "delay-examples")),
        label="late",
        featurizer=lambda _: VectorAssembler(
            inputCols=feature_cols, outputCol="features"
        ),
        fallback=F.lit(0.5),
        output="late_probability",
    ).select(*FLIGHT_KEY, "late", "late_probability")


def learned_departure_delay(
    spark: SparkSession, data_dir: str, first_predicted: date = FIRST_PREDICTED_DATE
) -> DataFrame:
    """Predict which flights will depart at least 15 minutes late, to guide standby choices."""
    return predict_delays(load_current_flights(spark, data_dir), first_predicted)
