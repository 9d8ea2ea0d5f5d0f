"""Text quality classifier trained on trusted texts and the unlabelled corpus, without negatives.

Features are extracted once into a narrow table. Half of the trusted texts train a ranking model
against the corpus. The score distributions of the held-out half and the full corpus then give the
class prior, the fraction of high-quality texts. The final classifier minimises the non-negative
risk under that prior.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm import pu_learning
from skyledger.llm.batches import per_text, sanitize_text
from skyledger.llm.quality_features import FEATURES, features
from skyledger.llm.sampling import bounded_sample
from skyledger.operators.ordering import first_per_key
from skyledger.session import materialize, releasing_intermediates

QUALITY_THRESHOLD = 0.3

_NUM_RANK_BINS = 256


@dataclass(frozen=True)
class QualityModel:
    """A classifier (a few hundred weights) and the estimated high-quality fraction of distinct texts."""

    classifier: pu_learning.AdditiveModel | None
    prior: float

    def chances(self, rows: np.ndarray) -> np.ndarray:
        """Return each feature row's probability of being high quality, or 0 if it has no words."""
        has_words = rows[:, FEATURES.index("words")] > 0
        return has_words * (
            self.classifier.chances(rows) if self.classifier else self.prior
        )


def extract_features(docs: DataFrame) -> DataFrame:
    """Return a materialized table of ``doc_id``, ``text_hash`` and ``features`` per input row.

    Texts are never truncated, and null text is treated as empty.
    """

    def featurize_batch(texts: pa.Array) -> pa.Array:
        matrix = features(texts)
        return pa.ListArray.from_arrays(
            np.arange(0, matrix.size + 1, len(FEATURES)), matrix.ravel()
        )

    features_df = docs.select(
        "doc_id",
        F.xxhash64(sanitize_text()).alias("text_hash"),
        per_text(featurize_batch, "array<float>", docs["text"]).alias("features"),
    )
    return materialize(features_df, "quality-features")


def train(
    features_df: DataFrame, trusted_df: DataFrame, max_texts: int = 20_000
) -> QualityModel:
    """Train on :func:`extract_features` output, with each ``doc_id`` in ``trusted_df`` as a positive.

    The unlabelled set is all texts, trusted or not, after deduplication. Weights are fitted on a
    hash-based sample of at most ``max_texts`` from each set, while the prior is estimated without
    sampling. With fewer than two trusted texts, no classifier is fitted and every text with words
    scores 0.5.
    """
    labels_df = trusted_df.select("doc_id", F.lit(True).alias("is_trusted")).distinct()
    labelled_df = (
        features_df.join(labels_df, "doc_id", "left")
        .drop("doc_id")
        .fillna(False, "is_trusted")
    )
    with releasing_intermediates(features_df.sparkSession):
        deduped_df = materialize(
            first_per_key(labelled_df, ["text_hash"], [F.desc("is_trusted")]), "texts"
        )
        hashes, positives = _sample_features(deduped_df.filter("is_trusted"), max_texts)
        if len(positives) < 2:
            return QualityModel(None, 0.5)
        _, unlabelled = _sample_features(deduped_df, max_texts)
        half = len(positives) // 2
        ranker = pu_learning.fit_positive_vs_unlabelled(positives[:half], unlabelled)
        prior = _compute_class_prior(
            deduped_df, ranker, F.col("text_hash") >= hashes[half]
        )
    return QualityModel(pu_learning.minimise_risk(positives, unlabelled, prior), prior)


def scores(features_df: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id`` and ``score`` for every :func:`extract_features` row, including duplicates."""
    return features_df.select("doc_id", _predict_probabilities(model).alias("score"))


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Filter ``docs`` to rows scoring at least ``threshold``, based only on each row's text."""
    score = per_text(
        lambda texts: pa.array(model.chances(features(texts))), "double", docs["text"]
    )
    return docs.filter(score >= threshold)


def _to_feature_matrix(feature_lists: pa.Array) -> np.ndarray:
    return feature_lists.flatten().to_numpy().reshape(len(feature_lists), len(FEATURES))


def _predict_probabilities(model: QualityModel | pu_learning.AdditiveModel) -> Column:
    def predict_batch(feature_lists: pa.Array) -> pa.Array:
        return pa.array(model.chances(_to_feature_matrix(feature_lists)))

    return F.arrow_udf(predict_batch, "double")("features")


def _sample_features(
    features_df: DataFrame, limit: int
) -> tuple[list[int], np.ndarray]:
    sample = bounded_sample(
        features_df, F.col("text_hash"), limit, features_df.count()
    ).toArrow()
    return sample["text_hash"].to_pylist(), _to_feature_matrix(
        sample["features"].combine_chunks()
    )


def _compute_class_prior(
    features_df: DataFrame, ranker: pu_learning.AdditiveModel, is_held_out: Column
) -> float:
    """Estimate the class prior from score histograms of held-out trusted texts and of all texts."""
    histogram = (
        features_df.groupBy(
            F.floor(_predict_probabilities(ranker) * _NUM_RANK_BINS).alias("rank")
        )
        .agg(
            F.count_if(F.col("is_trusted") & is_held_out).alias("good"),
            F.count("*").alias("all"),
        )
        .toArrow()
        .sort_by("rank")
    )
    return pu_learning.estimate_class_prior(
        histogram["good"].to_numpy(), histogram["all"].to_numpy()
    )
