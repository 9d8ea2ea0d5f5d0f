"""Toxicity scoring with gradient-boosted trees over dense features and isotonic calibration.

A word lexicon and a stem lexicon are learned from the labelled texts, so they work for any
language. Spark counts all terms and keeps those associated with the toxic label. A noisy-OR model
then fits their weights, so a word gets no credit for merely co-occurring with an insult. The texts
are not collected to the driver, only one row of dense features for each.

Applying a lexicon to its own training texts leaks their labels. The trees are therefore trained on
features from out-of-fold lexicons, and the calibrator on out-of-fold margins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import starmap

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.llm.batches import (
    Batches,
    sizes_to_offsets,
    broadcast,
    per_text,
    iter_text_chunks,
    sanitize_text,
)
from skyledger.llm.boosting import BoostedTrees, IsotonicCalibrator
from skyledger.llm.sampling import bounded_sample
from skyledger.llm.toxicity_features import TokenizedChunk, build_dense_features
from skyledger.operators.ordering import first_per_key
from skyledger.session import materialize, releasing_intermediates

THRESHOLD = 0.7

_NUM_FOLDS = 5
# A candidate term's toxic text count must exceed the expected count by this many standard deviations.
_MIN_Z_SCORE = 4
_PRIOR_CLEAN_TEXTS = 3
_EM_ITERATIONS = 25
_TEXT_TERMS_SCHEMA = "fold int, terms array<bigint>"


@dataclass(frozen=True)
class ToxicityModel:
    """A trained model: lexicons (rows of weights over ``terms``), tree ensembles and a calibrator."""

    terms: pa.Array
    lexicons: np.ndarray
    forests: list[BoostedTrees]
    calibration: IsotonicCalibrator | None

    def score(self, texts: pa.Array) -> pa.Array:
        """Return the probability that each text is toxic, or 0 if the model is untrained."""
        if not self.forests:
            return pa.array(np.zeros(len(texts)))
        chunk = TokenizedChunk(texts)
        features = build_dense_features(
            chunk.style(), chunk.hits(self.terms), self.lexicons
        )
        margins = sum(ensemble.margins(features) for ensemble in self.forests) / len(
            self.forests
        )
        return pa.array(self.calibration.chances(margins))


def train(docs: DataFrame, labels: DataFrame, max_texts: int = 30_000) -> ToxicityModel:
    """Train on the texts in ``docs`` that have a 0 or 1 label in ``labels`` (``doc_id``, ``toxic``).

    At most ``max_texts`` distinct texts are used, sampled by hash and never truncated. An id or
    text with conflicting labels counts as toxic. With fewer than two texts in either class, the
    model scores everything 0.
    """
    untrained = ToxicityModel(pa.array([], pa.string()), np.zeros((2, 0)), [], None)
    with releasing_intermediates(docs.sparkSession):
        sample = _sample_training_texts(docs, labels, max_texts)
        fold_stats = (
            sample.groupBy("fold").agg(F.count("*"), F.count_if("toxic")).collect()
        )
        fold_counts = np.zeros((2, _NUM_FOLDS), np.int64)
        for fold, *counts in fold_stats:
            fold_counts[:, fold] = counts
        text_counts, toxic_counts = _out_of_fold_sums(fold_counts.T).T
        if min(toxic_counts[-1], text_counts[-1] - toxic_counts[-1]) < 2:
            return untrained
        terms, lexicons = _learn_lexicons(sample, toxic_counts / text_counts)
        extract_features = partial(
            _extract_out_of_fold_features,
            broadcast(docs.sparkSession, (terms, lexicons)),
        )
        features_df = sample.mapInArrow(
            extract_features,
            "text_hash bigint, fold int, toxic boolean, features array<double>",
        )
        return ToxicityModel(
            terms,
            lexicons[-1],
            *_fit_calibrated_trees(features_df.toArrow().sort_by("text_hash")),
        )


def toxicity_score(spark: SparkSession, model: ToxicityModel, text: Column) -> Column:
    """Return a toxicity score between 0 and 1 for the whole text, independent of other rows."""
    broadcast_model = broadcast(spark, model)
    return per_text(lambda texts: broadcast_model.value.score(texts), "double", text)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the rows of ``docs`` that score below ``threshold``. Rows are scored independently."""
    return docs.filter(
        toxicity_score(docs.sparkSession, model, docs["text"]) < threshold
    )


def _sample_training_texts(
    docs: DataFrame, labels: DataFrame, max_texts: int
) -> DataFrame:
    doc_labels = (
        labels.filter("doc_id IS NOT NULL AND toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg((F.max("toxic") == 1).alias("toxic"))
    )
    sampled_labels = bounded_sample(
        doc_labels, F.xxhash64("doc_id"), max_texts, doc_labels.count()
    )
    texts = docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
    texts = texts.select(
        "toxic", sanitize_text().alias("text"), F.xxhash64("text").alias("text_hash")
    )
    sample = materialize(
        first_per_key(texts, ["text_hash"], [F.desc("toxic")]), "labelled"
    )
    # Reapply the limit: duplicate ids can make the join return more texts than sampled ids.
    capped_sample = (
        sample.select("text_hash", "toxic").orderBy("text_hash").limit(max_texts)
    )
    # Stratify folds round-robin by label, so that every training split contains both classes.
    row_number = F.row_number().over(Window.partitionBy("toxic").orderBy("text_hash"))
    folds = materialize(
        capped_sample.select("text_hash", (row_number % _NUM_FOLDS).alias("fold")),
        "folds",
    )
    return sample.join(F.broadcast(folds), "text_hash")


def _out_of_fold_sums(fold_counts: np.ndarray) -> np.ndarray:
    """Sum the per-fold rows of counts, leaving out each fold in turn. The last row sums all folds."""
    return fold_counts.sum(axis=0) - np.vstack(
        [fold_counts, np.zeros_like(fold_counts[:1])]
    )


def _learn_lexicons(
    sample: DataFrame, base_rates: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Return the candidate terms and their noisy-OR weights, fitted by expectation maximisation.

    A weight is the probability that the term alone makes a text toxic. There is one word lexicon
    and one stem lexicon for each row of :func:`_out_of_fold_sums`.
    """
    spark = sample.sparkSession
    candidates = _select_candidate_terms(sample, base_rates)
    terms = candidates["term"].combine_chunks()
    text_counts, is_candidate = (
        _rows(candidates[name], len(base_rates)).T[:, None]
        for name in ("texts", "leans")
    )
    is_stem = np.array([term.endswith("-") for term in terms.to_pylist()], bool)
    lexicons = 0.5 * (is_candidate & np.array([~is_stem, is_stem]))
    if not len(terms):
        return terms, lexicons
    find_terms = partial(_find_terms, broadcast(spark, terms))
    toxic_terms = materialize(
        sample.filter("toxic").mapInArrow(find_terms, _TEXT_TERMS_SCHEMA), "toxic-terms"
    )
    for _ in range(_EM_ITERATIONS):
        partial_sums = toxic_terms.mapInArrow(
            partial(_compute_responsibilities, lexicons, base_rates),
            "blame array<double>",
        )
        responsibilities = _rows(partial_sums.toArrow()["blame"], lexicons.size).sum(
            axis=0
        )
        lexicons = responsibilities.reshape(lexicons.shape) / (
            text_counts + _PRIOR_CLEAN_TEXTS
        )
    return terms, lexicons


def _select_candidate_terms(sample: DataFrame, base_rates: np.ndarray) -> pa.Table:
    """Return the terms significantly associated with the toxic label in at least one split.

    For each ``term``, ``texts`` holds the text count per split and ``leans`` the test results.
    """

    def sum_elementwise(col_name: str) -> Column:
        return F.array(
            *[F.sum(F.col(col_name)[i]) for i in range(len(base_rates))]
        ).alias(col_name)

    def is_significant(split: int, rate: float) -> Column:
        text_count = F.col("texts")[split]
        toxic_count = F.col("toxic")[split]
        min_toxic_count = text_count * rate + _MIN_Z_SCORE * F.sqrt(
            text_count * rate * (1 - rate)
        )
        return (toxic_count > 1) & (toxic_count >= min_toxic_count)

    return (
        sample.mapInArrow(
            _count_terms, "term string, texts array<int>, toxic array<int>"
        )
        .groupBy("term")
        .agg(sum_elementwise("texts"), sum_elementwise("toxic"))
        .withColumn(
            "leans", F.array(*starmap(is_significant, enumerate(base_rates.tolist())))
        )
        .filter(F.array_contains("leans", True))
        .toArrow()
        .sort_by("term")
    )


def _rows(list_array: pa.ChunkedArray, width: int) -> np.ndarray:
    return np.asarray(list_array.combine_chunks().flatten()).reshape(
        len(list_array), width
    )


def _to_list_array(matrix: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def _iter_chunks(batches: Batches) -> Iterator[tuple[pa.RecordBatch, TokenizedChunk]]:
    for batch in batches:
        for row_slice in iter_text_chunks(batch["text"]):
            yield batch[row_slice], TokenizedChunk(batch["text"][row_slice])


def _count_terms(batches: Batches) -> Batches:
    for rows, chunk in _iter_chunks(batches):
        terms, matches = chunk.all_hits()
        text_indices, term_ids = matches.per_text()
        fold_term_keys = rows["fold"].to_numpy()[text_indices] * len(terms) + term_ids
        counts = [
            np.bincount(keys, minlength=_NUM_FOLDS * len(terms)).reshape(
                _NUM_FOLDS, len(terms)
            )
            for keys in (
                fold_term_keys,
                fold_term_keys[np.asarray(rows["toxic"])[text_indices]],
            )
        ]
        sums = [
            _to_list_array(_out_of_fold_sums(fold_counts).T.astype(np.int32))
            for fold_counts in counts
        ]
        yield pa.record_batch([terms, *sums], names=["term", "texts", "toxic"])


def _find_terms(terms: Broadcast, batches: Batches) -> Batches:
    for rows, chunk in _iter_chunks(batches):
        text_indices, term_ids = chunk.hits(terms.value).per_text()
        offsets = sizes_to_offsets(np.bincount(text_indices, minlength=chunk.size))
        yield rows.select(["fold"]).append_column(
            "terms", pa.ListArray.from_arrays(offsets, term_ids)
        )


def _compute_responsibilities(
    lexicons: np.ndarray, base_rates: np.ndarray, batches: Batches
) -> Batches:
    """Run the E-step: attribute each toxic label to the text's terms and a small leak probability."""
    responsibilities = np.zeros_like(lexicons)
    for batch in batches:
        text_indices = batch["terms"].value_parent_indices().to_numpy()
        term_ids = batch["terms"].flatten().to_numpy()
        folds = batch["fold"].to_numpy()[text_indices]
        for held_out_fold, lexicon_index in np.ndindex(lexicons.shape[:2]):
            weights = lexicons[held_out_fold, lexicon_index, term_ids] * (
                folds != held_out_fold
            )
            clean_probs = np.exp(np.bincount(text_indices, np.log1p(-weights)))
            posteriors = (
                weights
                / (1 - clean_probs * (1 - base_rates[held_out_fold] / 10))[text_indices]
            )
            responsibilities[held_out_fold, lexicon_index] += np.bincount(
                term_ids, posteriors, lexicons.shape[2]
            )
    yield pa.record_batch({"blame": _to_list_array(responsibilities.reshape(1, -1))})


def _extract_out_of_fold_features(learned: Broadcast, batches: Batches) -> Batches:
    """Compute each text's features using the lexicons trained without its fold."""
    terms, lexicons = learned.value
    for rows, chunk in _iter_chunks(batches):
        style, matches = chunk.style(), chunk.hits(terms)
        features_by_fold = [
            build_dense_features(style, matches, fold_lexicons)
            for fold_lexicons in lexicons[:_NUM_FOLDS]
        ]
        features = _to_list_array(
            np.choose(rows["fold"].to_numpy()[:, None], features_by_fold)
        )
        yield rows.select(["text_hash", "fold", "toxic"]).append_column(
            "features", features
        )


def _fit_calibrated_trees(
    feature_table: pa.Table,
) -> tuple[list[BoostedTrees], IsotonicCalibrator]:
    labels = feature_table["toxic"].to_numpy()
    folds = feature_table["fold"].to_numpy()
    features = _rows(feature_table["features"], -1)
    ensembles = [
        BoostedTrees.fit(features[folds != fold], labels[folds != fold])
        for fold in range(_NUM_FOLDS)
    ]
    margins = np.choose(folds, [ensemble.margins(features) for ensemble in ensembles])
    return ensembles, IsotonicCalibrator.fit(margins, labels)
