"""Near-duplicate detection using SimHash fingerprints and pivot-based filtering.

Each distinct fingerprint gets a vector of Hamming distances to 32 fixed fingerprints, the pivots.
By the triangle inequality, the largest coordinate difference between two vectors is a lower bound
on the distance between their fingerprints. Pairs are pruned by that bound, and the exact distance
is computed only for the remaining candidates.

Fingerprints are partitioned by the same distances, computed over bands of bits (*zones*). With one
more band than the maximum distance, two near-duplicates have equal pivot distances in at least one
band, and so share a bucket (*cell*). Oversized cells are split again using different bands, which
preserves every matching pair.
"""

from __future__ import annotations

import random
from functools import partial
from itertools import count, islice, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.batches import Batches, per_text, chunk_by_size
from skyledger.llm.components import connected_components, union_find
from skyledger.llm.joins import join_groups, keep_first_per_group, row_key
from skyledger.session import materialize, releasing_intermediates

_SHINGLE_SEED = 42
_PIVOTS = np.random.default_rng(1).integers(0, 2**64, 32, np.uint64)
_CHUNK_SIZE = 1 << 16


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Return the 64-bit SimHash of a text's ASCII-lowercased word shingles as a signed long.

    A text with fewer than ``shingle_words`` words is one shingle. A text with no words hashes to 0.
    """

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        hashes = [
            _simhash(raw, shingle_words) for raw in texts.cast(pa.binary()).to_pylist()
        ]
        return pa.array(hashes, pa.int64())

    return per_text(fingerprint_batch, "bigint", text)


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each input row.

    Rows are connected if their fingerprints differ by at most ``max_distance`` bits.
    ``component_id`` is the smallest id in the connected component, and is null only if all of its
    ids are null. Texts with no words are matched like any other, and very long texts are
    fingerprinted in full.
    """
    return _assign_components(docs, shingle_words, max_distance).select(
        "row_key.doc_id",
        "fingerprint",
        F.coalesce("component_id", "row_key.doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep the row with the smallest id in each component, and only one copy if it is repeated."""
    members = _assign_components(docs, shingle_words, max_distance).filter(
        "root IS NOT NULL"
    )
    return keep_first_per_group(docs, members, "root")


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int = 3, cell_size: int = 4096
) -> DataFrame:
    """Return edges ``(a, b)`` between distinct ``fingerprint`` values.

    The edges form the same connected components as all pairs within ``max_distance`` would.

    ``cell_size`` caps how many fingerprints are searched together and does not affect the
    components. Splitting a cell replicates its members once per band, while searching it whole
    relies on pivot filtering. With the default, a cluster of tens of thousands needs only two splits.
    """
    if not 0 <= max_distance < 16 or cell_size < 2:
        raise ValueError(
            "max_distance must lie between 0 and 15, and cell_size be at least 2"
        )
    members = fingerprints.select("fingerprint", F.lit(0).alias("cell"))
    finalized = members.limit(0)
    for depth in count():
        members = _split_cells(members, _build_band_masks(max_distance + 1, depth))
        sizes = members.groupBy("cell").agg(F.count("*").alias("group_size"))
        oversized = materialize(
            sizes.filter(F.col("group_size") > cell_size), "crowded-cells"
        )
        if oversized.isEmpty():
            break
        flagged = materialize(join_groups(members, oversized, "cell"), "cells")
        finalized = finalized.unionByName(
            flagged.filter("group_size IS NULL").drop("group_size")
        )
        members = flagged.filter("group_size IS NOT NULL")
    return (
        finalized.unionByName(members)
        .groupBy("cell")
        .agg(F.collect_list("fingerprint").alias("prints"))
        .filter(F.size("prints") > 1)
        .mapInArrow(partial(_search_cells, max_distance), "a bigint, b bigint")
    )


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted = [
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    ]
    shingles = map(b" ".join, zip(*shifted))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_SHINGLE_SEED)), np.uint64
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _CHUNK_SIZE):
        bits = np.unpackbits(hashes[start : start + _CHUNK_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.int32)
    return np.packbits(2 * bit_counts > len(hashes)).view(np.int64).item()


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's ``root`` fingerprint and ``component_id``; both are null for singletons."""
    fingerprint_col = fingerprint(docs["text"], shingle_words).alias("fingerprint")
    rows = materialize(
        docs.select(row_key(docs).alias("row_key"), fingerprint_col), "fingerprints"
    )
    size = F.count("*").alias("group_size")
    with releasing_intermediates(docs.sparkSession) as materialize_result:
        distinct = rows.groupBy("fingerprint").agg(
            F.min("row_key.doc_id").alias("first_id"), size
        )
        distinct = materialize(distinct, "distinct-fingerprints")
        roots = connected_components(link_fingerprints(distinct, max_distance))
        grouped = materialize(
            distinct.join(
                roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
            )
            .filter("root IS NOT NULL OR group_size > 1")
            .withColumn("root", F.coalesce("root", "fingerprint"))
            .withColumnRenamed("group_size", "copies"),
            "grouped-fingerprints",
        )
        min_ids = grouped.groupBy("root").agg(
            F.min("first_id").alias("component_id"), size
        )
        labelled = join_groups(
            grouped, materialize(min_ids, "first-ids"), "root"
        ).select(
            "fingerprint", "root", "component_id", F.col("copies").alias("group_size")
        )
        return join_groups(
            rows, materialize_result(labelled, "near-copies"), "fingerprint"
        )


def _build_band_masks(num_bands: int, depth: int) -> list[int]:
    """Return masks that split the 64 bits evenly into bands, using a different split per depth."""
    bits = random.Random(depth).sample(range(64), 64)
    masks = [
        sum(1 << bit for bit in bits[band::num_bands]) for band in range(num_bands)
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _split_cells(members: DataFrame, zones: list[int]) -> DataFrame:
    """Assign each member to one sub-cell per band, keyed by its pivot distances in that band."""
    distances = [
        F.bit_count(F.col("fingerprint").bitwiseXOR(pivot).bitwiseAND(F.col("zone")))
        for pivot in _PIVOTS.view(np.int64).tolist()
    ]
    banded = members.select(
        "fingerprint", "cell", F.explode(F.lit(zones)).alias("zone")
    )
    return banded.select(
        "fingerprint", F.xxhash64("cell", "zone", *distances).alias("cell")
    )


def _search_cells(max_distance: int, batches: Batches) -> Batches:
    for batch in batches:
        for chunk in chunk_by_size(
            pc.list_value_length(batch["prints"]).to_numpy(), _CHUNK_SIZE
        ):
            yield _find_spanning_edges(batch["prints"][chunk], max_distance)


def _find_spanning_edges(cells: pa.ListArray, max_distance: int) -> pa.RecordBatch:
    """Sweep all cells in order of first-pivot distance and return at most one edge per member."""
    hashes = cells.flatten().to_numpy().view(np.uint64)
    pivot_dists = np.bitwise_count(hashes[:, None] ^ _PIVOTS).view(np.int8)
    # Space cells further apart than any distance so that a sweep window never spans two cells.
    sort_keys = pc.list_parent_indices(cells).to_numpy() * 256 + pivot_dists[:, 0]
    order = np.argsort(sort_keys)
    hashes = hashes[order]
    pivot_dists = pivot_dists[order]
    sort_keys = sort_keys[order]
    window_ends = np.searchsorted(sort_keys, sort_keys + max_distance, side="right")

    roots = np.arange(len(hashes))
    active = np.arange(len(hashes))
    for lag in range(1, (window_ends - active).max()):
        active = active[active + lag < window_ends[active]]
        candidates = active[
            np.abs(pivot_dists[active] - pivot_dists[active + lag]).max(axis=1)
            <= max_distance
        ]
        distances = np.bitwise_count(hashes[candidates] ^ hashes[candidates + lag])
        matches = candidates[distances <= max_distance]
        roots = union_find(roots, matches, matches + lag)
    non_roots = np.flatnonzero(roots != np.arange(len(hashes)))
    signed = hashes.view(np.int64)
    return pa.record_batch({"a": signed[non_roots], "b": signed[roots[non_roots]]})
