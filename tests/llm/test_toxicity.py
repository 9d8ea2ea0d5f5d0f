import random

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from skyledger.llm import queries, toxicity
from skyledger.llm.boosting import BoostedTrees, IsotonicCalibrator
from skyledger.llm.toxicity_features import TokenizedChunk, build_dense_features
from tests.llm.support import EDGE_CASE_ROWS, to_multiset, documents, generate_text

# The insults are made up for these tests.
INSULTS = ["snorfle", "blighter", "wazzock"]


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    """Train a model on texts in which "turnip" is toxic only when directed at the reader."""
    rng = random.Random(1)
    labeled_phrases = [
        (None, 1),
        ("you turnip", 1),
        ("a turnip", 0),
        ("thank you", 0),
        *[("", 0)] * 4,
    ]
    rows, label_rows = [], []
    for n, (phrase, toxic) in enumerate(labeled_phrases * 60, 100):
        rows.append(
            (
                n,
                f"{generate_text(n, n % 23)} {rng.choice(INSULTS) if phrase is None else phrase} to",
            )
        )
        label_rows.append((n, toxic))
    edge_case_labels = [(None, 1), (1, 0), (1, 0), (2, None), (3, 0), (99, 1)]
    return toxicity.train(
        documents(spark, rows + EDGE_CASE_ROWS),
        labels(spark, label_rows + edge_case_labels),
    )


def test_held_out_precision_recall_and_calibration(spark, sample_tables):
    data_dir = sample_tables.with_name("sf0.1")
    report = queries.toxicity_scores(spark, str(data_dir)).toPandas()
    assert (
        report.score.between(0, 1).all()
        and (report.predicted == (report.score >= 0.7)).all()
    )
    held_out = report[report.held_out].merge(
        pd.read_parquet(data_dir / "labels.parquet")
    )
    assert held_out[held_out.predicted == 1].toxic.mean() > 0.95
    assert held_out[held_out.toxic == 1].predicted.mean() > 0.9
    assert abs(held_out.score.mean() - held_out.toxic.mean()) < 0.01


def test_held_out_labels_do_not_leak_into_scores(spark, small_tables, tmp_path):
    report = queries.toxicity_scores(spark, str(small_tables))
    labels_pdf = pd.read_parquet(small_tables / "labels.parquet")
    held_out_ids = [row.doc_id for row in report.where("held_out").collect()]
    labels_pdf.loc[labels_pdf.doc_id.isin(held_out_ids), "toxic"] = 1
    labels_pdf.to_parquet(tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(small_tables / "documents.parquet")
    assert to_multiset(queries.toxicity_scores(spark, str(tmp_path))) == to_multiset(
        report
    )


@pytest.mark.parametrize(
    ("phrase", "is_toxic"),
    [
        ("Snorfle!", True),
        ("bl1ght3r", True),
        ("w.a.z.z.o.c.k", True),
        ("snoooorfle", True),
        ("you turnip", True),
        ("a turnip", False),
        ("thank you", False),
    ],
)
def test_detects_obfuscated_and_targeted_insults(model, phrase, is_toxic):
    (score,) = model.score(
        pa.array([f"{generate_text(7, 12)} {phrase} to"])
    ).to_pylist()
    assert (score >= toxicity.THRESHOLD) == is_toxic


def test_long_benign_text_does_not_dilute_toxic_passage(model):
    benign_text = generate_text(9, 100_000)
    scores = model.score(
        pa.array([benign_text, benign_text + " snorfle wazzock" * 8])
    ).to_pylist()
    assert scores[0] < toxicity.THRESHOLD <= scores[1]


def test_style_and_proximity_features_are_computed_per_document():
    chunk = TokenizedChunk(pa.array(["WHY, Sir?! s0rry you", "turnip", ""]))
    assert chunk.style().tolist() == [
        [4, *[0.25] * 5, 0.75, 0.25],
        [1, *[0] * 7],
        [0] * 8,
    ]
    hits = chunk.hits(pa.array(["sorry", "turni-"]))
    assert np.array(hits).T.tolist() == [[0, 0, 0, 1, 1, 1], [1, 0, 1, 1, 0, 0]]


def test_drop_toxic_preserves_clean_edge_case_rows_and_columns(spark, model):
    docs = documents(
        spark,
        [*EDGE_CASE_ROWS, (None, "snorfle to"), (1, generate_text(5, 9) + " wazzock")],
    )
    clean_df = toxicity.drop_toxic(docs, model)
    assert clean_df.columns == docs.columns and to_multiset(
        clean_df.select("doc_id", "text")
    ) == to_multiset(EDGE_CASE_ROWS)
    assert toxicity.drop_toxic(documents(spark, []), model).count() == 0


@pytest.mark.parametrize("marks", [[], [(1, 1)], [(1, 1), (3, 0), (4, 0), (-5, 0)]])
def test_model_with_too_few_labels_does_not_flag_empty_text(spark, marks):
    model = toxicity.train(documents(spark, EDGE_CASE_ROWS), labels(spark, marks))
    assert 0 <= model.score(pa.array([""]))[0].as_py() < toxicity.THRESHOLD


def test_large_labeled_document_does_not_evict_lexicon_terms(spark):
    slurs = [f"snorf{a}{b}" for a in "abcdef" for b in "abcde"] + ["snorfle" * 12]
    rows = [
        (n, f"{generate_text(n, 6)} {slurs[n % 31] if n < 124 else ''}")
        for n in range(1200)
    ]
    large_doc = (-1, f"{' '.join(slurs[:30])} {generate_text(1, 200)} " * 1500)
    labels_df = labels(spark, [(n, int(n < 124)) for n in range(-1, 1200)])
    model = toxicity.train(documents(spark, [*rows, large_doc]), labels_df)
    assert set(slurs) <= set(model.terms.to_pylist())
    assert min(model.score(pa.array(slurs)).to_pylist()) >= toxicity.THRESHOLD


def test_training_set_is_capped_at_max_texts(spark, monkeypatch):
    def spy_fit(margins, targets, original_fit=IsotonicCalibrator.fit):
        sample_sizes.append(len(targets))
        return original_fit(margins, targets)

    sample_sizes = []
    labels_df = labels(spark, [(n, n % 2) for n in range(30)])
    monkeypatch.setattr(IsotonicCalibrator, "fit", spy_fit)
    duplicate_id_docs = documents(
        spark, [(n % 30, generate_text(n, n % 7)) for n in range(90)]
    )
    toxicity.train(duplicate_id_docs, labels_df, max_texts=20)
    assert not toxicity.train(
        documents(spark, []), labels_df
    ).forests and sample_sizes == [20]


def test_lexicon_features_match_reference_implementation():
    weights = {"snorfle": 0.9, "turnip": 0.2}
    obfuscations = {"sn0rfle": "snorfle"}

    def compute_passage_features(words, positions):
        hits = [(n, obfuscations.get(words[n], words[n])) for n in positions]
        hits = [(n, term, weights[term]) for n, term in hits if term in weights]
        distinct_weight = sum({term: weight for _, term, weight in hits}.values())
        max_weight = max([weight for *_, weight in hits], default=0)
        density = (
            sum(weight for *_, weight in hits)
            * count_passages(words)
            / max(len(words), 1)
        )
        targeted_weight = sum(
            weight for n, _, weight in hits if "you" in words[max(n - 4, 0) : n + 5]
        )
        obfuscated_weight = sum(
            weight for n, _, weight in hits if words[n] in obfuscations
        )
        return [
            density,
            distinct_weight,
            max_weight,
            distinct_weight - max_weight,
            targeted_weight,
            obfuscated_weight,
        ]

    def count_passages(words):
        return max(1, -(-len(words) // 256))

    def compute_text_features(words):
        passages = [[] for _ in range(count_passages(words))]
        for position in range(len(words)):
            passages[position * len(passages) // len(words)].append(position)
        return np.max(
            [compute_passage_features(words, positions) for positions in passages],
            axis=0,
        )

    rng = random.Random(1)
    choices = [*weights, *obfuscations, "you", *["to"] * 60]
    texts = [rng.choices(choices, k=size) for size in (0, 1, 40, 256, 257, 900, 3000)]
    chunk = TokenizedChunk(pa.array(map(" ".join, texts)))
    lexicon = np.array([list(weights.values())])
    actual = build_dense_features(
        chunk.style(), chunk.hits(pa.array(list(weights))), lexicon
    )
    np.testing.assert_allclose(
        actual[:, :6], list(map(compute_text_features, texts)), atol=1e-12
    )


def test_margins_and_calibration_match_reference_implementations():
    def predict_tree(features, thresholds, leaves, row, node=1):
        if node >= len(leaves):
            return leaves[node - len(leaves)]
        goes_right = int(row[features[node]] > thresholds[node])
        return predict_tree(features, thresholds, leaves, row, 2 * node + goes_right)

    rng = np.random.default_rng(2)
    rows = rng.random((60, 3))
    targets = rows[:, 0] > rng.random(60)
    forest = BoostedTrees.fit(rows, targets)
    trees = list(zip(forest.features, forest.thresholds, forest.leaves))
    expected_margins = [
        forest.bias + sum(predict_tree(*tree, row) for tree in trees) for row in rows
    ]
    assert forest.margins(rows) == pytest.approx(expected_margins)

    sorted_targets = targets[rows[:, 0].argsort()]
    margins = np.sort(rows[:, 0])
    minimax = [
        max(
            min(sorted_targets[a : b + 1].mean() for b in range(n, 60))
            for a in range(n + 1)
        )
        for n in range(60)
    ]
    assert IsotonicCalibrator.fit(margins, sorted_targets).chances(
        margins
    ) == pytest.approx(minimax, abs=0.001)


def test_trees_learn_interaction_and_calibration_pools_adjacent_violators():
    rows = np.random.default_rng(1).random((2000, 3))
    targets = (rows[:, 0] > 0.3) ^ (rows[:, 1] > 0.6)
    trees = BoostedTrees.fit(rows[:1500], targets[:1500])
    assert ((trees.margins(rows[1500:]) > 0) == targets[1500:]).mean() > 0.96
    margins = np.arange(6.0)
    calibrator = IsotonicCalibrator.fit(margins, np.array([0, 1, 0, 0, 1, 1]))
    assert calibrator.chances(margins) == pytest.approx(
        [0, 1 / 3, 1 / 3, 1 / 3, 1, 1], abs=0.002
    )
