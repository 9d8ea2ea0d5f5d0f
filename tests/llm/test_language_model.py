import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from skyledger.llm import bloom, language_model, queries
from skyledger.llm.definitions import UNIGRAM_SCORES
from tests.llm.support import (
    EDGE_CASE_ROWS,
    to_multiset,
    run_duckdb_query,
    documents,
    generate_text,
)


def test_bloom_levels_never_underestimate_and_rarely_overestimate():
    keys = bloom.scramble(np.arange(60_000, dtype=np.uint64))
    counts = np.random.default_rng(1).zipf(1.5, 30_000)
    levels = bloom.lookup_levels(bloom.build(keys[:30_000], counts), keys)
    true_levels = np.array(
        [count.bit_length() for count in counts.tolist()] + [0] * 30_000
    )
    assert (levels >= true_levels).all() and (levels > true_levels).mean() < 0.015


def test_baseline_matches_sql_and_model_outperforms_it_on_held_out_docs(
    spark, sample_tables
):
    docs = pq.read_table(sample_tables / "documents.parquet")
    held_out = {
        doc_id: zlib.crc32(str(doc_id).encode()) % 5 == 1
        for doc_id in docs["doc_id"].to_pylist()
    }
    folds = pa.table({"doc_id": list(held_out), "held_out": list(held_out.values())})
    expected = np.array(
        sorted(run_duckdb_query(UNIGRAM_SCORES, documents=docs, folds=folds))
    )
    report_pdf = (
        queries.language_model_scores(spark, str(sample_tables))
        .toPandas()
        .sort_values("doc_id")
    )
    np.testing.assert_allclose(
        report_pdf.drop(columns=["held_out", "score"]), expected, rtol=1e-11
    )
    assert dict(zip(report_pdf.doc_id, report_pdf.held_out)) == held_out
    held_out_pdf = report_pdf[report_pdf.held_out]
    assert (report_pdf.score < 0).all() and (
        held_out_pdf.score > held_out_pdf.base_score
    ).mean() > 0.8


@pytest.mark.parametrize("order", [2, 3])
def test_scores_match_quantised_count_reference(spark, monkeypatch, order):
    def tokenize(text):
        return ["", *text.split(), ""]

    def quantise(count):
        return math.sqrt(2 ** count.bit_length() / 2 * (2 ** count.bit_length() - 1))

    texts = [generate_text(seed, 30) for seed in range(220)]
    counts = Counter(
        tuple(tokens[start : end + 1])
        for tokens in map(tokenize, texts[:200])
        for end in range(1, len(tokens))
        for start in range(max(0, end - order + 1), end + 1)
    )
    smoothed_total = (
        sum(count + 0.5 for ngram, count in counts.items() if len(ngram) == 1) + 0.5
    )
    expected = Counter()
    for doc_id, tokens in enumerate(map(tokenize, texts)):
        for end in range(1, len(tokens)):
            probability = (quantise(counts[tokens[end],]) + 0.5) / smoothed_total
            for start in reversed(range(max(0, end - order + 1), end)):
                context_count, ngram_count = (
                    quantise(counts[tuple(tokens[start:n])]) for n in (end, end + 1)
                )
                prior_weight = 1 + 4 * context_count**0.8
                probability = (ngram_count + prior_weight * probability) / (
                    context_count + prior_weight
                )
            expected[doc_id] += math.log10(probability)

    docs_df = documents(spark, enumerate(texts))

    def compute_relative_errors():
        model = language_model.train(docs_df.where("doc_id < 200"), order=order)
        scored_rows = language_model.score(docs_df, model).collect()
        return [abs(row.score / expected[row.doc_id] - 1) for row in scored_rows]

    default_errors = compute_relative_errors()
    assert np.quantile(default_errors, 0.25) < 1e-12 and np.mean(default_errors) < 0.01
    # False positives are the only source of error, and a Bloom filter this sparse has none.
    monkeypatch.setattr(bloom, "_BITS_PER_ENTRY", 2000)
    assert max(compute_relative_errors()) < 1e-12


def test_multi_pass_broadcast_matches_single_pass_scores(shuffling_spark):
    docs_df = documents(shuffling_spark, EDGE_CASE_ROWS)
    model = language_model.train(docs_df, text_bytes_per_shard=50_000)
    assert model.totals.shard_count > 5
    single_pass_df = language_model.score(docs_df, model)
    assert to_multiset(
        language_model.score(docs_df, model, max_broadcast_bytes=0)
    ) == to_multiset(single_pass_df)
    for predicate in ("doc_id = 2", "false"):
        multi_pass_df = language_model.score(
            docs_df.where(predicate), model, max_broadcast_bytes=40_000
        )
        assert to_multiset(multi_pass_df) == to_multiset(
            single_pass_df.where(predicate)
        )
    token_counts = [
        (doc_id, len((text or "").encode().split()) + 1)
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert to_multiset(single_pass_df.select("doc_id", "n_known")) == to_multiset(
        token_counts
    )
    assert model.totals.tokens == sum(count for _, count in token_counts)


def test_each_task_builds_at_most_one_shard(spark):
    docs_df = documents(spark, [(seed, generate_text(seed, 200)) for seed in range(20)])
    model = language_model.train(docs_df, text_bytes_per_shard=2000)
    assert (
        len(model.shards.inputFiles())
        == model.shards.count()
        == model.totals.shard_count
        > 5
    )


def test_train_and_score_handle_empty_input(spark):
    model = language_model.train(documents(spark, []))
    assert language_model.score(documents(spark, []), model).count() == 0
    assert language_model.score(documents(spark, [(1, "A b")]), model).collect() == [
        (1, 3, 0, 0, 0)
    ]
