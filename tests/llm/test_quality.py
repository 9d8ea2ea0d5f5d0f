import math
import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from skyledger.llm import pu_learning, quality, queries
from skyledger.llm.quality_features import FEATURES, features
from tests.llm.support import (
    EDGE_CASE_ROWS,
    to_multiset,
    documents,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
)

# Corruptions used to generate synthetic low-quality texts for these tests.
TEXT_CORRUPTIONS = [
    str.upper,
    lambda text: text.replace(" ", " | "),
    lambda text: text[:9] * 40,
]


def plain_features(text):
    words = [word.decode() for word in text.encode().split()]
    if not words:
        return [0] * len(FEATURES)

    def count_repeated_ngrams(size, window):
        last_seen, repeat_count = {}, 0
        for position in range(len(words) - size + 1):
            ngram = tuple(words[position : position + size])
            repeat_count += position - last_seen.get(ngram, -math.inf) <= window
            last_seen[ngram] = position
        return repeat_count

    stripped_words = [word.strip(".,;:!?\"'()¡¿«»„“”‘’…") for word in words]
    char_classes = ["0123456789", ".", ",;:", "!?", "()[]{}<>", "#$%&*+/=@\\^_`|~"]
    word_level_counts = [
        text.count("\n"),
        sum(not word.isalpha() for word in stripped_words),
        sum(word.isupper() and len(word) > 1 for word in stripped_words),
        sum(word.istitle() for word in stripped_words),
        sum(len(word) <= 3 for word in stripped_words),
        sum(len(word) > 20 for word in stripped_words),
        count_repeated_ngrams(1, 30),
        count_repeated_ngrams(4, 1000),
    ]
    rates = [sum(map(text.count, chars)) / len(text.encode()) for chars in char_classes]
    rates = [
        1 / len(words),
        *rates,
        *[count / len(words) for count in word_level_counts],
    ]
    return [
        math.log1p(len(words)),
        math.log1p(len(text) / len(words)),
        *map(math.sqrt, rates),
    ]


def make_pu_dataset(prior, size=6000):
    """Return positives, an unlabelled mixture with mean-shifted negatives, and its true labels."""
    rng = np.random.default_rng(1)
    labels = rng.random(size) < prior
    return (
        rng.normal(size=(size, 3)),
        rng.normal(size=(size, 3)) + 3 * ~labels[:, None],
        labels,
    )


def make_trusted_ids_df(spark, ids):
    return with_conflicting_columns(spark.createDataFrame(zip(ids), "doc_id bigint"))


@pytest.fixture(scope="module")
def corpus(spark):
    """Return features with every fourth text corrupted and one of those duplicated in 1/3 of rows."""
    texts = [generate_text(n, 20 + n % 200) for n in range(1200)]
    texts = [
        TEXT_CORRUPTIONS[n % 3](text) if n % 4 == 0 else text
        for n, text in enumerate(texts)
    ]
    return quality.extract_features(
        documents(spark, enumerate(texts + texts[:1] * 600))
    )


@pytest.fixture(scope="module")
def model(spark, corpus):
    return quality.train(
        corpus,
        make_trusted_ids_df(spark, [None, -7, 1, *range(1, 1200, 4)]),
        max_texts=400,
    )


def test_features_match_python_reference(small_tables):
    texts = [
        text or ""
        for *_, text in read_table_rows(small_tables, "documents", "text")
        + EDGE_CASE_ROWS
    ]
    expected = list(map(plain_features, texts))
    np.testing.assert_allclose(features(pa.array(texts)), expected, rtol=1e-6)
    for text in ["", "a", "a a", "a a a a a"]:
        np.testing.assert_allclose(
            features(pa.array([text])), [plain_features(text)], rtol=1e-6
        )


def test_classifies_held_out_documents_accurately(spark, sample_tables):
    tables_dir = sample_tables.with_name("sf0.1")
    report_pdf = queries.quality_scores(spark, str(tables_dir)).toPandas()
    assert (
        report_pdf.score.between(0, 1).all()
        and (report_pdf.predicted == (report_pdf.score >= 0.3)).all()
    )
    assert list(report_pdf.held_out) == [
        zlib.crc32(b"%d" % doc_id) % 5 == 0 for doc_id in report_pdf.doc_id
    ]
    held_out_pdf = report_pdf[report_pdf.held_out].merge(
        pd.read_parquet(tables_dir / "labels.parquet")
    )
    assert held_out_pdf[held_out_pdf.quality == 1].predicted.mean() > 0.99
    assert held_out_pdf[held_out_pdf.quality == 0].predicted.mean() < 0.05
    assert abs(held_out_pdf.score.mean() - held_out_pdf.quality.mean()) < 0.02


def test_held_out_and_negative_labels_do_not_affect_scores(
    spark, small_tables, tmp_path
):
    report_df = queries.quality_scores(spark, str(small_tables))
    labels_pdf = pd.read_parquet(small_tables / "labels.parquet")
    is_held_out = labels_pdf.doc_id.isin(
        [row.doc_id for row in report_df.where("held_out").collect()]
    )
    labels_pdf.loc[is_held_out, "quality"] ^= 1
    labels_pdf[labels_pdf.quality == 1].to_parquet(tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(small_tables / "documents.parquet")
    assert to_multiset(queries.quality_scores(spark, str(tmp_path))) == to_multiset(
        report_df
    )


@pytest.mark.parametrize("prior", [0.2, 0.6, 0.9])
def test_pu_learning_recovers_prior_and_labels_of_known_mixture(prior):
    positives, unlabelled, labels = make_pu_dataset(prior)
    ranking_model = pu_learning.fit_positive_vs_unlabelled(positives[::2], unlabelled)
    score_arrays = map(ranking_model.chances, (positives[1::2], unlabelled))
    estimated_prior = pu_learning.estimate_class_prior(
        *[np.histogram(scores, 99, (0, 1))[0] for scores in score_arrays]
    )
    assert estimated_prior == pytest.approx(prior, abs=0.03)
    pu_model = pu_learning.minimise_risk(positives, unlabelled, estimated_prior)
    assert ((pu_model.margins(unlabelled) > 0) == labels).mean() > 0.97

    def compute_risk(model):
        return pu_learning.non_negative_risk(
            *map(model.margins, (positives, unlabelled)), estimated_prior
        )

    assert 0 <= compute_risk(pu_model) < compute_risk(ranking_model)


def test_negative_class_risk_is_clamped_at_zero():
    positive_margins = np.array([9.0])
    unlabelled_margins = np.array([9.0, -9.0])
    positive_risk = 0.8 * math.log1p(math.exp(-9))
    assert pu_learning.non_negative_risk(
        positive_margins, unlabelled_margins, 0.8
    ) == pytest.approx(positive_risk)
    assert pu_learning.non_negative_risk(
        0 * positive_margins, 0 * unlabelled_margins, 0.8
    ) == pytest.approx(math.log(2))


def test_trains_on_sample_and_deduplicates_texts_for_prior(corpus, model):
    assert model.prior == pytest.approx(0.75, abs=0.03)
    scores_pdf = quality.scores(corpus, model).toPandas()
    is_good = (scores_pdf.doc_id % 4 != 0) & (scores_pdf.doc_id < 1200)
    assert (
        len(scores_pdf) == 1800
        and ((scores_pdf.score >= quality.QUALITY_THRESHOLD) == is_good).mean() > 0.99
    )


@pytest.mark.parametrize(
    "rows", [[*EDGE_CASE_ROWS, (8, generate_text(8, 90).upper())], []]
)
def test_drop_low_quality_matches_scores_on_edge_case_rows(
    shuffling_spark, model, rows
):
    docs_df = documents(shuffling_spark, rows)
    expected_scores = [
        model.chances(features(pa.array([text or ""]))).item() for _, text in rows
    ]
    scores_df = quality.scores(quality.extract_features(docs_df), model)
    assert to_multiset(scores_df) == to_multiset(
        (doc_id, score) for (doc_id, _), score in zip(rows, expected_scores)
    )
    filtered_df = quality.drop_low_quality(docs_df, model)
    expected_rows = [
        row
        for row, score in zip(rows, expected_scores)
        if score >= quality.QUALITY_THRESHOLD
    ]
    assert filtered_df.columns == docs_df.columns and to_multiset(
        filtered_df.select("doc_id", "text")
    ) == to_multiset(expected_rows)
    assert {row[0] for row in expected_rows} & {1, 2, 3, 4, 6, 8} == (
        {1, 6} if rows else set()
    )


@pytest.mark.parametrize(
    ("rows", "ids"), [([], []), (EDGE_CASE_ROWS, []), (EDGE_CASE_ROWS, [6, None])]
)
def test_rejects_only_empty_texts_with_fewer_than_two_trusted_texts(spark, rows, ids):
    model = quality.train(
        quality.extract_features(documents(spark, rows)),
        make_trusted_ids_df(spark, ids),
    )
    assert model.chances(features(pa.array(["", "ANY | TEXT"]))).tolist() == [0, 0.5]
