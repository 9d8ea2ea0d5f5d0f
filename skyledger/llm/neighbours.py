"""Approximate nearest neighbour search by cosine similarity, using an inverted multi-index.

The two halves of each unit vector are quantised separately, and a pair of centroids is a *cell*
(Babenko and Lempitsky, 2012). A query pops cells from a heap in order of summed distance until it
has enough candidates, which are then reranked by exact cosine similarity.

The required search depth depends on the data, so it is calibrated: a sample of rows is searched by
brute force, and the depth is chosen to reach the target recall on their true neighbours. Entries
are split into equal-sized shards in cell order, so an oversized cell simply spans several shards.
Hot shards are replicated in proportion to their query load.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise
from math import ceil, isqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.llm.batches import Batches, sizes_to_offsets, broadcast, find_run_offsets
from skyledger.llm.sampling import bounded_sample
from skyledger.llm.shards import salted_streaming_cogroup
from skyledger.session import materialize

_ROWS_PER_CELL = 16
_MAX_CENTROIDS = 1024
_KMEANS_ITERATIONS = 10
_RECALL_SAMPLE_SIZE = 200
_BLOCK_ROWS = 256
_ROUNDING_TOLERANCE = 1e-9
_ENTRY_SCHEMA = "vec_id bigint, vector array<double>, cell bigint"
_MATCH_SCHEMA = "query_id bigint, vec_id bigint, cell bigint, score double"


@dataclass(frozen=True)
class Quantiser:
    """A product quantiser with one codebook for each half of a unit vector."""

    codebooks: list[np.ndarray]

    @classmethod
    def fit(cls, vectors: np.ndarray, centroids: int) -> Quantiser:
        """Run k-means on each half, using the first rows as the initial centroids."""
        return cls(
            [
                _fit_kmeans(subvectors, centroids)
                for subvectors in _split_subvectors(vectors)
            ]
        )

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        """Return the cell id of each vector."""
        first_codes, second_codes = map(
            _find_nearest_centroids, _split_subvectors(vectors), self.codebooks
        )
        return first_codes * len(self.codebooks[1]) + second_codes

    def cells_by_distance(self, vector: np.ndarray) -> Iterator[int]:
        """Yield all cells, nearest first, without materializing every pairwise distance sum."""
        first_dists, second_dists = (
            _relative_squared_distances(h, c)[0]
            for h, c in zip(_split_subvectors(vector[None]), self.codebooks)
        )
        row_offsets = (np.argsort(first_dists) * len(second_dists)).tolist()
        columns = np.argsort(second_dists).tolist()
        first_dists = np.sort(first_dists).tolist()
        second_dists = np.sort(second_dists).tolist()
        heap = [(first_dists[0] + second_dists[0], 0, 0)]
        while heap:
            _, i, j = heapq.heappop(heap)
            yield row_offsets[i] + columns[j]
            if j == 0 and i + 1 < len(row_offsets):
                heapq.heappush(heap, (first_dists[i + 1] + second_dists[0], i + 1, 0))
            if j + 1 < len(columns):
                heapq.heappush(heap, (first_dists[i] + second_dists[j + 1], i, j + 1))


@dataclass(frozen=True)
class MultiIndex:
    """An inverted multi-index: rows with their cells, cell sizes, and a sample to measure recall."""

    quantiser: Broadcast
    entries: DataFrame
    cell_sizes: Broadcast
    probes: pa.RecordBatch

    @classmethod
    def build(
        cls, vectors: DataFrame, approx_id_count: int, max_sample: int
    ) -> MultiIndex:
        """Index all rows, training the codebooks on at most ``max_sample`` of them."""
        spark = vectors.sparkSession
        sample_df = bounded_sample(
            vectors, F.xxhash64("vec_id"), max_sample, approx_id_count
        )
        sample = pa.concat_batches(sample_df.toArrow().to_batches())
        centroid_count = min(
            isqrt(approx_id_count // _ROWS_PER_CELL) + 1, _MAX_CENTROIDS, len(sample)
        )
        quantiser = Quantiser.fit(_to_scaled_matrix(sample), centroid_count)
        quantiser_bc = broadcast(spark, quantiser)
        entries = materialize(
            vectors.mapInArrow(partial(_assign_cells, quantiser_bc), _ENTRY_SCHEMA),
            "entries",
        )
        cell_counts = entries.groupBy("cell").count().toArrow()
        cell_sizes = np.zeros(centroid_count**2, np.int64)
        cell_sizes[cell_counts["cell"].to_numpy()] = cell_counts["count"].to_numpy()
        deduped_sample = sample.take(find_run_offsets(sample["vec_id"].to_numpy())[:-1])
        return cls(
            quantiser_bc,
            entries,
            broadcast(spark, cell_sizes),
            deduped_sample[:_RECALL_SAMPLE_SIZE],
        )

    def depth_for(self, k: int, recall: float) -> int:
        """Estimate how many entries a query must scan to reach the target ``recall`` at ``k``."""
        scan_fn = partial(_scan, broadcast(self.entries.sparkSession, self.probes), k)
        ground_truth = _rank_top_k(
            self.entries.mapInArrow(scan_fn, _MATCH_SCHEMA), k
        ).toArrow()
        sizes, depths = self.cell_sizes.value, []
        for probe_id, vector in zip(
            self.probes["vec_id"], _to_scaled_matrix(self.probes)
        ):
            remaining_cells = (
                ground_truth["cell"]
                .filter(pc.equal(ground_truth["query_id"], probe_id))
                .to_pylist()
            )
            cells = self.quantiser.value.cells_by_distance(vector)
            scanned_count = 0
            while remaining_cells:
                cell = next(cells)
                while cell in remaining_cells:
                    remaining_cells.remove(cell)
                    depths.append(scanned_count + 1)
                scanned_count += sizes[cell]
        return max(k, int(np.quantile(depths or [0], recall, method="higher")))

    def search(
        self, queries: DataFrame, k: int, depth: int, shard_rows: int
    ) -> DataFrame:
        """Return each query's top ``k`` of its first ``depth`` candidates, excluding its own id."""
        deduped_queries = queries.groupBy("vec_id").agg(
            F.min("vector").alias("vector"), (F.count("*") + depth).alias("depth")
        )
        # Queries are small but expensive to process, so their partitions must not be coalesced by size.
        num_partitions = int(
            queries.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        shard_rows = min(shard_rows, ceil(self.cell_sizes.value.sum() / num_partitions))
        requests = deduped_queries.repartition(num_partitions, "vec_id").mapInArrow(
            partial(_route_queries, self.quantiser, self.cell_sizes, shard_rows),
            "vec_id bigint, vector array<double>, shard bigint, cells array<bigint>",
        )
        entries = self.entries.mapInArrow(
            partial(_assign_shards, self.cell_sizes, shard_rows),
            f"{_ENTRY_SCHEMA}, shard bigint",
        )
        rerank_fn = partial(_rerank, k)
        requests_per_replica = max(shard_rows, _BLOCK_ROWS)
        return _rank_top_k(
            salted_streaming_cogroup(
                entries,
                requests,
                "shard",
                rerank_fn,
                _MATCH_SCHEMA,
                requests_per_replica,
            ),
            k,
        )


def find_nearest_neighbours(
    corpus: DataFrame,
    queries: DataFrame,
    k: int = 5,
    recall: float = 0.98,
    max_sample: int = 20_000,
    shard_rows: int = 8192,
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and cosine ``score`` for each query's top ``k``.

    The search is approximate. Both inputs need ``vec_id`` and ``embedding`` columns. Ties are
    broken by the smaller id. A row is ignored if its id is null, or if its vector is null, all
    zeros, or contains a null or non-finite value. Cosine similarity is undefined across dimensions,
    so each dimension gets its own index. Duplicate rows are separate candidates, but never match a
    query with the same id. Queries are deduplicated by id, keeping the lexicographically smallest
    vector.
    """
    corpus = _filter_valid_vectors(corpus)
    queries = _filter_valid_vectors(queries)
    dim_col = F.size("vector").alias("length")
    query_dims = queries.groupBy("vec_id").agg(F.size(F.min("vector")).alias("length"))
    queries = queries.withColumn("length", dim_col).join(
        query_dims, query_dims.columns, "left_semi"
    )
    id_counts = corpus.groupBy(dim_col).agg(F.approx_count_distinct("vec_id"))
    results = [
        _rank_top_k(corpus.sparkSession.createDataFrame([], _MATCH_SCHEMA).limit(0), k)
    ]
    for dim, approx_id_count in id_counts.join(
        query_dims.select("length").distinct(), "length"
    ).collect():
        index = MultiIndex.build(
            corpus.filter(F.size("vector") == dim), approx_id_count, max_sample
        )
        queries_for_dim = queries.filter(F.col("length") == dim)
        results.append(
            index.search(queries_for_dim, k, index.depth_for(k, recall), shard_rows)
        )
    matches = reduce(DataFrame.union, results)
    return matches.select("query_id", "rank", "vec_id", "score")


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    vector = F.col("embedding").cast("array<double>")
    is_finite = F.forall(vector, lambda value: F.abs(value) < float("inf"))
    is_nonzero = F.exists(vector, lambda value: value != 0)
    valid_df = df.filter(F.col("vec_id").isNotNull() & is_finite & is_nonzero)
    return valid_df.select(F.col("vec_id").cast("bigint"), vector.alias("vector"))


def _rank_top_k(matches: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return matches.withColumn("rank", F.row_number().over(rank_window)).filter(
        F.col("rank") <= k
    )


def _to_scaled_matrix(batch: pa.RecordBatch) -> np.ndarray:
    """Stack the vectors, scaling each by a power of two to prevent overflow and preserve cosines."""
    vectors = batch["vector"].flatten().to_numpy().reshape(len(batch), -1)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _split_subvectors(vectors: np.ndarray) -> list[np.ndarray]:
    return np.array_split(_l2_normalize(vectors), 2, axis=1)


def _split_into_blocks(rows, block_size: int = _BLOCK_ROWS) -> list:
    return [
        rows[start : start + block_size] for start in range(0, len(rows), block_size)
    ]


def _relative_squared_distances(
    points: np.ndarray, centroids: np.ndarray
) -> np.ndarray:
    """Return squared distances to the centroids, omitting each point's own squared norm."""
    return (centroids**2).sum(axis=1) - 2 * points @ centroids.T


def _find_nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.concatenate(
        [
            _relative_squared_distances(block, centroids).argmin(axis=1)
            for block in _split_into_blocks(points)
        ]
    )


def _fit_kmeans(points: np.ndarray, centroid_count: int) -> np.ndarray:
    centroids = points[:centroid_count]
    for _ in range(_KMEANS_ITERATIONS):
        labels = _find_nearest_centroids(points, centroids)
        sums = np.zeros_like(centroids)
        cluster_sizes = np.bincount(labels, minlength=centroid_count)[:, None]
        np.add.at(sums, labels, points)
        centroids = np.where(
            cluster_sizes > 0, sums / np.maximum(cluster_sizes, 1), centroids
        )
    return centroids


def _assign_cells(quantiser: Broadcast, batches: Batches) -> Batches:
    for batch in batches:
        yield batch.append_column(
            "cell", pa.array(quantiser.value.cells(_to_scaled_matrix(batch)))
        )


def _assign_shards(cell_sizes: Broadcast, shard_rows: int, batches: Batches) -> Batches:
    """Assign each entry to a random shard spanned by its cell, seeded so task retries agree."""
    offsets = sizes_to_offsets(cell_sizes.value)
    rng = np.random.default_rng(0)
    for batch in batches:
        cells = batch["cell"].to_numpy()
        positions = rng.integers(offsets[cells], offsets[cells + 1])
        yield batch.append_column("shard", pa.array(positions // shard_rows))


def _route_queries(
    quantiser: Broadcast, cell_sizes: Broadcast, shard_rows: int, batches: Batches
) -> Batches:
    """Yield one row per query and shard, listing the cells to search in that shard."""
    sizes = cell_sizes.value.tolist()
    offsets = sizes_to_offsets(cell_sizes.value).tolist()
    for batch in batches:
        for row, (vector, depth) in enumerate(
            zip(_to_scaled_matrix(batch), batch["depth"].to_pylist())
        ):
            cells_by_shard: dict[int, list[int]] = {}
            for cell in filter(
                sizes.__getitem__, quantiser.value.cells_by_distance(vector)
            ):
                for shard in range(
                    offsets[cell] // shard_rows, -(-offsets[cell + 1] // shard_rows)
                ):
                    cells_by_shard.setdefault(shard, []).append(cell)
                depth -= sizes[cell]
                if depth <= 0:
                    break
            requests = batch.select(["vec_id", "vector"]).take(
                [row] * len(cells_by_shard)
            )
            requests = requests.append_column("shard", pa.array(list(cells_by_shard)))
            yield requests.append_column(
                "cells", pa.array(list(cells_by_shard.values()))
            )


def _scan(probes: Broadcast, k: int, batches: Batches) -> Batches:
    for entries in batches:
        similarities = (
            _l2_normalize(_to_scaled_matrix(probes.value))
            @ _l2_normalize(_to_scaled_matrix(entries)).T
        )
        yield _select_top_k_matches(probes.value, entries, similarities, k)


def _rerank(k: int, entries: pa.RecordBatch, requests: pa.RecordBatch) -> Batches:
    entries = entries.sort_by("cell")
    entry_vectors = _l2_normalize(_to_scaled_matrix(entries))
    entry_cells = entries["cell"].to_numpy()
    for queries in _split_into_blocks(requests):
        query_vectors = _l2_normalize(_to_scaled_matrix(queries))
        cells = queries["cells"].flatten().to_numpy()
        sort_order = np.argsort(cells)
        cells = cells[sort_order]
        query_indices = pc.list_parent_indices(queries["cells"]).to_numpy()[sort_order]
        similarities = np.full((len(queries), len(entries)), -np.inf)
        for start, stop in pairwise(find_run_offsets(cells).tolist()):
            cell_entries = slice(
                *np.searchsorted(entry_cells, [cells[start], cells[start] + 1])
            )
            cell_queries = query_indices[start:stop]
            similarities[cell_queries, cell_entries] = (
                query_vectors[cell_queries] @ entry_vectors[cell_entries].T
            )
        yield _select_top_k_matches(queries, entries, similarities, k)


def _select_top_k_matches(
    queries: pa.RecordBatch, entries: pa.RecordBatch, similarities: np.ndarray, k: int
) -> pa.RecordBatch:
    """Return the top ``k`` entries for each query, excluding entries with the query's own id.

    Rounding error in a matrix product varies by position, so the top candidates are rescored pair
    by pair. This ensures that identical vectors tie exactly.
    """
    query_ids = queries["vec_id"].to_numpy()
    entry_ids = entries["vec_id"].to_numpy()
    similarities[query_ids[:, None] == entry_ids] = -np.inf
    kth = -min(k, len(entries))
    thresholds = np.partition(similarities, kth, axis=1)[:, [kth]] - _ROUNDING_TOLERANCE
    candidates = np.argwhere(similarities > thresholds)
    query_vectors = _to_scaled_matrix(queries)
    entry_vectors = _to_scaled_matrix(entries)
    scores = [
        _cosine_similarity(query_vectors[pairs[:, 0]], entry_vectors[pairs[:, 1]])
        for pairs in _split_into_blocks(candidates, 4096)
    ]
    (query_indices, entry_indices), scores = candidates.T, np.concatenate([[], *scores])
    sort_order = np.lexsort((entry_ids[entry_indices], -scores, query_indices))
    top_k = sort_order[
        np.arange(len(query_indices)) - np.searchsorted(query_indices, query_indices)
        < k
    ]
    matches = entries.select(["vec_id", "cell"]).take(entry_indices[top_k])
    matches = matches.add_column(
        0, "query_id", pa.array(query_ids[query_indices[top_k]])
    )
    return matches.append_column("score", pa.array(scores[top_k]))


def _cosine_similarity(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (a * b).sum(axis=1) / (np.linalg.norm(a, axis=1) * np.linalg.norm(b, axis=1))
