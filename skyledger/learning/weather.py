"""Weather models: remaining temperature rise, day regimes and bulletin text classification."""

from __future__ import annotations

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.ml.feature import HashingTF, Interaction, RegexTokenizer, VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.learning import clustering
from skyledger.learning.training import (
    FIRST_PREDICTED_DATE,
    fit_sparse,
    predict_probability,
    round_prediction,
)
from skyledger.operators import sections
from skyledger.operators.observations import STATION_DAY_KEY
from skyledger.operators.ordering import cumulative_frame
from skyledger.plans.texts import load_stored_bulletins
from skyledger.plans.weather import (
    clean_observations,
    daily_temperature_range,
    load_rise_samples,
)
from skyledger.session import materialize
from skyledger.sources.tables import spread

HOURS_PER_BLOCK = 3
_BLOCK_COLUMNS = [f"block_{number}" for number in range(24 // HOURS_PER_BLOCK)]
_HOUR_NOMINAL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 24}}
_NUM_HASH_FEATURES = 2**16


def _build_observation_features(rise_samples: DataFrame) -> tuple[DataFrame, list[str]]:
    """Return point-in-time features per observation, with nulls filled as 0, and their names."""
    running_window = cumulative_frame(
        Window.partitionBy(*STATION_DAY_KEY).orderBy("obs_ts")
    )
    temp = F.col("temp_c")
    bearing = F.radians(F.col("wdir").try_cast("int"))
    features = {
        "constant": F.lit(1.0),
        "below_high": F.max(temp).over(running_window) - temp,
        "above_low": temp - F.min(temp).over(running_window),
        "dryness": temp - F.col("dewp_c"),
        "no_dew_point": F.col("dewp_c").isNull().cast("double"),
        "wind_from_east": F.sin(bearing),
        "wind_from_north": F.cos(bearing),
        "wind_speed": F.col("wspd"),
    }
    feature_exprs = [
        F.zeroifnull(value).alias(name) for name, value in features.items()
    ]
    label = (F.col("rise") / 100).alias("actual_rise_f")
    return rise_samples.select(
        *STATION_DAY_KEY, "obs_ts", "hour_local", label, *feature_exprs
    ), list(features)


def predict_remaining_rise(rise_samples: DataFrame, first_predicted: date) -> DataFrame:
    """Predict the remaining rise with a ridge regression per local hour, fitted in one pass."""
    examples, feature_cols = _build_observation_features(rise_samples)
    examples = materialize(examples, "rise-examples")
    is_training = F.col("local_date") < first_predicted
    output_cols = ["station_id", "obs_ts", "actual_rise_f"]
    num_rows = examples.filter(is_training).count()
    if num_rows == 0:
        return examples.select(*output_cols, F.lit(0.0).alias("predicted_rise_f"))

    featurized = PipelineModel(
        [
            VectorAssembler(inputCols=feature_cols, outputCol="conditions"),
            Interaction(inputCols=["hour_local", "conditions"], outputCol="features"),
        ]
    ).transform(examples.withMetadata("hour_local", _HOUR_NOMINAL_METADATA))
    regression = GeneralizedLinearRegression(
        labelCol="actual_rise_f", regParam=0.1 / num_rows
    )
    prediction = round_prediction(
        F.greatest(F.nanvl("prediction", F.lit(0.0)), F.lit(0.0))
    )
    model = regression.fit(featurized.filter(is_training))
    return model.transform(featurized.filter(~is_training)).select(
        *output_cols, prediction.alias("predicted_rise_f")
    )


def day_profiles(observations: DataFrame) -> DataFrame:
    """Return each station-day's three-hour average temperatures, centred on their mean.

    Days with a missing block are dropped. Values are rounded to remove floating-point noise that
    depends on summation order.
    """
    block_index = F.floor(F.hour("obs_local") / HOURS_PER_BLOCK)
    block_means = [
        F.avg(F.when(block_index == i, F.col("temp_c"))).alias(name)
        for i, name in enumerate(_BLOCK_COLUMNS)
    ]
    daily_mean = F.expr(f"({' + '.join(_BLOCK_COLUMNS)}) / {len(_BLOCK_COLUMNS)}")
    return (
        observations.groupBy(*STATION_DAY_KEY)
        .agg(*block_means)
        .dropna()
        .select(
            *STATION_DAY_KEY,
            F.round(F.greatest(*_BLOCK_COLUMNS) - F.least(*_BLOCK_COLUMNS), 11).alias(
                "swing_c"
            ),
            *[
                F.round(F.col(name) - daily_mean, 9).alias(name)
                for name in _BLOCK_COLUMNS
            ],
        )
    )


def cluster_days(profiles: DataFrame, num_regimes: int = 4) -> DataFrame:
    """Cluster day profiles with k-means, numbering clusters by ascending mean temperature swing."""
    profiles = materialize(profiles, "day-profiles")
    centroids = clustering.fit_centroids(
        spread(profiles, "station_id"), _BLOCK_COLUMNS, num_regimes
    )
    clustered = profiles.withColumn(
        "prediction", clustering.nearest_centroid(_BLOCK_COLUMNS, centroids)
    )
    mean_swings = clustered.groupBy("prediction").agg(F.avg("swing_c").alias("swing"))
    ranked_ids = [
        row["prediction"]
        for row in mean_swings.orderBy("swing", "prediction").take(num_regimes)
    ]
    regime = (
        F.array_position(F.lit(ranked_ids).cast("array<int>"), F.col("prediction")) - 1
    )
    return clustered.select(
        *STATION_DAY_KEY, "swing_c", regime.cast("int").alias("regime")
    )


def _build_bag_of_words_featurizer(_: DataFrame) -> PipelineModel:
    """Build a case-insensitive binary bag-of-words pipeline, hashed to avoid a vocabulary fit."""
    tokenizer = RegexTokenizer(
        inputCol="filtered_text", outputCol="words", pattern=r"\p{L}+", gaps=False
    )
    hashing_tf = HashingTF(
        inputCol="words",
        outputCol="features",
        numFeatures=_NUM_HASH_FEATURES,
        binary=True,
    )
    return PipelineModel([tokenizer, hashing_tf])


def predict_warming(
    texts: DataFrame, daily_ranges: DataFrame, first_predicted: date
) -> DataFrame:
    """Predict the probability of a warmer next-day high from a bulletin's ``filtered_text``."""
    today = daily_ranges.selectExpr("station_id", "local_date AS issue_date", "high_f")
    tomorrow = daily_ranges.selectExpr(
        "station_id", "local_date - 1 AS issue_date", "high_f AS next_high_f"
    )
    join_keys = ["station_id", "issue_date"]
    examples = texts.join(today.join(tomorrow, join_keys), join_keys).select(
        "bulletin_path",
        "filtered_text",
        F.expr("next_high_f > high_f AS warmer"),
        (F.col("issue_date") < first_predicted).alias("is_training"),
    )
    examples = materialize(examples, "warming-examples")
    predictions = predict_probability(
        examples,
        "warmer",
        _build_bag_of_words_featurizer,
        F.lit(0.5),
        "warmer_probability",
        fit_sparse,
    )
    return predictions.select("bulletin_path", "warmer", "warmer_probability")


def learned_remaining_rise(
    spark: SparkSession, data_dir: str, first_predicted: date = FIRST_PREDICTED_DATE
) -> DataFrame:
    """Predict the day's remaining rise from the temperature, dew point and wind observed so far."""
    return predict_remaining_rise(load_rise_samples(spark, data_dir), first_predicted)


def learned_day_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster days into weather regimes by the shape of their temperature curves."""
    return cluster_days(day_profiles(clean_observations(spark, data_dir)))


def learned_bulletin_warming(
    spark: SparkSession, data_dir: str, first_predicted: date = FIRST_PREDICTED_DATE
) -> DataFrame:
    """Predict from bulletin text whether tomorrow will be warmer than today."""
    bulletins = sections.with_sections(
        load_stored_bulletins(spark, data_dir), sections.SHORT_TERM
    )
    texts = (
        sections.filter_short_term(bulletins)
        .filter("short_term_text != ''")
        .withColumnRenamed("short_term_filtered", "filtered_text")
    )
    return predict_warming(
        texts, daily_temperature_range(spark, data_dir), first_predicted
    )
