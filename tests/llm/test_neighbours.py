import numpy as np
import pyarrow as pa
import pytest

from skyledger.llm import neighbours, queries, shards
from tests.llm.support import read_table_rows, with_conflicting_columns


def embeddings(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    )


def compute_brute_force_recall(results, rows, query_ids):
    vectors = np.array([vector for _, vector in sorted(rows)], float)
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    for query_id in query_ids:
        similarities = unit_vectors @ unit_vectors[query_id]
        similarities[query_id] = -np.inf
        top_k = sorted(
            (row for row in results if row.query_id == query_id),
            key=lambda row: row.rank,
        )
        assert [row.rank for row in top_k] == [1, 2, 3, 4, 5]
        exact_scores = sorted(similarities[[row.vec_id for row in top_k]], reverse=True)
        assert [row.score for row in top_k] == pytest.approx(exact_scores, abs=1e-14)
        hits += len({row.vec_id for row in top_k} & set(np.argsort(-similarities)[:5]))
    return hits / (5 * len(query_ids))


def test_report_recall_is_at_least_90_percent(spark, sample_tables):
    tables_dir = sample_tables.with_name("sf0.1")
    rows = read_table_rows(tables_dir, "embeddings", "vec_id", "embedding")
    results = queries.nearest_neighbours(spark, str(tables_dir)).collect()
    assert compute_brute_force_recall(results, rows, range(0, len(rows), 50)) >= 0.9


def test_clustered_vectors_reach_high_recall_at_low_search_depth(spark):
    rng = np.random.default_rng(4)
    vectors = np.repeat(rng.normal(size=(40, 16)), 75, axis=0) + 0.2 * rng.normal(
        size=(3000, 16)
    )
    rows = list(enumerate(vectors.tolist()))
    vectors_df = spark.createDataFrame(rows, "vec_id bigint, vector array<double>")
    index = neighbours.MultiIndex.build(vectors_df, len(rows), max_sample=1000)
    depth = index.depth_for(5, 0.98)
    assert index.entries.count() == len(rows) and depth < len(rows) / 10
    results = index.search(
        vectors_df.where("vec_id % 20 = 0"), 5, depth, shard_rows=100
    ).collect()
    assert compute_brute_force_recall(results, rows, range(0, len(rows), 20)) >= 0.9


def test_quantiser_yields_all_cells_in_distance_order():
    vectors = np.random.default_rng(2).normal(size=(200, 7))
    quantiser = neighbours.Quantiser.fit(vectors, 6)
    centroids = [
        [*a, *b] for a in quantiser.codebooks[0] for b in quantiser.codebooks[1]
    ]
    distances = np.linalg.norm(
        centroids - vectors[0] / np.linalg.norm(vectors[0]), axis=1
    )
    assert (
        list(quantiser.cells_by_distance(vectors[0])) == np.argsort(distances).tolist()
    )


def test_ties_in_skewed_cell_are_broken_by_smallest_id(shuffling_spark):
    embeddings_df = embeddings(
        shuffling_spark, [(n, [0.1, 0.7, -0.3]) for n in range(90)] + [(90, [1.0] * 3)]
    )
    neighbours_df = neighbours.find_nearest_neighbours(
        embeddings_df, embeddings_df.where("vec_id = 2"), shard_rows=20
    )
    assert [row.vec_id for row in neighbours_df.orderBy("rank").collect()] == [
        0,
        1,
        3,
        4,
        5,
    ]


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (1, [-1e300, 0.0]),
        (2, [3e-300, 4e-300]),
    ]
    invalid_vectors = [None, [], [0.0, 0.0], [1.0, None], [np.nan, 1.0], [np.inf, 1.0]]
    embeddings_df = embeddings(
        spark, [*valid_rows, *enumerate(invalid_vectors, 3), (None, [1.0, 0.0])]
    )
    neighbours_df = neighbours.find_nearest_neighbours(
        embeddings_df, embeddings_df.where("vec_id NOT IN (1, 2)")
    )
    assert neighbours_df.orderBy("rank").collect() == [
        (0, 1, 2, pytest.approx(0.6)),
        (0, 2, 1, -1.0),
    ]


def test_vectors_of_different_dimensions_are_searched_separately(spark):
    rows_2d = [(n, [1.0, float(n)]) for n in range(3)]
    mixed_dim_rows = [
        (3, [3.0, 4.0, 0.0]),
        (4, [1.0, 0.0, 0.0]),
        (5, [1.0] * 4),
        (3, [8.0, 8.0]),
    ]
    embeddings_df = embeddings(spark, rows_2d + mixed_dim_rows)
    neighbours_df = neighbours.find_nearest_neighbours(
        embeddings_df, embeddings_df.where("vec_id IN (0, 3, 5)")
    )
    ranked = sorted(row[:3] for row in neighbours_df.collect())
    assert ranked == [(0, 1, 1), (0, 2, 3), (0, 3, 2), (3, 1, 4)]


def test_salted_cogroup_spreads_hot_shard_requests_across_replicas(shuffling_spark):
    def process_requests(entries, requests):
        entry_id_sums = [sum(entries["id"].to_pylist())] * len(requests)
        yield pa.record_batch(
            [requests["id"], requests["_address"], entry_id_sums],
            ["id", "copy", "held"],
        )

    entries_df = shuffling_spark.range(9, numPartitions=1).selectExpr(
        "id", "id % 3 AS shard"
    )
    requests_df = shuffling_spark.range(401, numPartitions=2).selectExpr(
        "id", "id DIV 400 AS shard"
    )
    schema = "id bigint, copy string, held bigint"
    result_pdf = shards.salted_streaming_cogroup(
        entries_df, requests_df, "shard", process_requests, schema, 50
    ).toPandas()
    assert result_pdf.sort_values("id").held.tolist() == [0 + 3 + 6] * 400 + [1 + 4 + 7]
    assert (
        result_pdf["copy"].nunique() == 9
        and result_pdf["copy"].value_counts().max() < 75
    )


@pytest.mark.parametrize("rows", [[], [(0, [2.0])]])
def test_returns_no_neighbours_without_candidates(spark, rows):
    embeddings_df = embeddings(spark, rows)
    assert neighbours.find_nearest_neighbours(embeddings_df, embeddings_df).count() == 0
