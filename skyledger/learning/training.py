"""Shared training utilities: the train/test split date and a classifier robust to small data."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.ml import Transformer
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.session import cached
from skyledger.sources.paths import scratch_folder

# Default split date: models train on earlier dates and predict from this date onward.
FIRST_PREDICTED_DATE = date(2026, 11, 1)

# Ridge penalty strength as an equivalent number of examples, so its effect shrinks as data grows.
_PRIOR_ROWS = 20

Predictor = Callable[[DataFrame], DataFrame]


def round_prediction(prediction: Column) -> Column:
    """Round off floating-point noise that depends on the summation order across tasks."""
    return F.round(prediction, 6)


def fit_dense(vectors: DataFrame, rows: int) -> Predictor:
    """Fit a ridge logistic regression on a small feature set, using a few Newton iterations."""
    regression = GeneralizedLinearRegression(
        family="binomial", regParam=_PRIOR_ROWS / rows, tol=1e-3
    )
    return regression.fit(vectors).transform


def fit_sparse(vectors: DataFrame, rows: int) -> Predictor:
    """Fit an elastic-net logistic regression on any number of sparse features.

    A feature gets a nonzero coefficient only if its gradient exceeds about two standard errors.
    The penalty is capped so the model can still learn from very small training sets.
    """
    regression = LogisticRegression(
        regParam=min(rows**-0.5, 0.25), elasticNetParam=0.9, maxIter=30, tol=1e-4
    )
    # Save and reload to drop the training summary, which holds the non-serializable session.
    with scratch_folder(vectors.sparkSession) as tmp_dir:
        regression.fit(vectors).save(f"{tmp_dir}/model")
        model = LogisticRegressionModel.load(f"{tmp_dir}/model")
    positive_probability = vector_to_array(F.col("probability"))[1]
    return lambda df: model.transform(df).withColumn("prediction", positive_probability)


def predict_probability(
    examples: DataFrame,
    label: str,
    featurizer: Callable[[DataFrame], Transformer],
    fallback: Column,
    output: str,
    fit: Callable[[DataFrame, int], Predictor] = fit_dense,
) -> DataFrame:
    """Fit on the ``is_training`` rows and return the rest with the probability of ``label``.

    ``featurizer`` takes the training rows and returns a transformer that adds ``features``. If the
    training set does not contain both classes, no model is fitted and ``fallback`` is used instead.
    """
    training = examples.filter("is_training").withColumn(
        "label", F.col(label).cast("double")
    )
    holdout = examples.filter("NOT is_training")
    num_rows, num_positives = training.agg(F.count("*"), F.count_if(label)).first()
    if not 0 < num_positives < num_rows:
        return holdout.withColumn(output, fallback)

    featurize = featurizer(training).transform
    with cached(featurize(training).select("features", "label")) as vectors:
        predict = fit(vectors, num_rows)
    return predict(featurize(holdout)).withColumn(
        output, round_prediction(F.col("prediction"))
    )
