import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import xxhash

from skyledger.llm import queries, simhash
from skyledger.llm.components import connected_components, union_find
from tests.llm.support import (
    EDGE_CASE_ROWS,
    to_multiset,
    documents,
    generate_text,
    read_table_rows,
)


def reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [words[n : n + 3] for n in range(len(words) - 2)] or [words] * bool(
        words
    )
    hashes = np.array(
        [xxhash.xxh64_intdigest(b" ".join(s), 42) for s in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return {node: min(component) for node, component in components.items()}


def brute_force_close_pairs(fingerprints, distance=3):
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if ((a ^ b) % 2**64).bit_count() <= distance
    ]


def brute_force_near_duplicates(rows):
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    distinct = {value for _, value in fingerprints}
    roots = reference_connected_components(distinct, brute_force_close_pairs(distinct))
    doc_roots = sorted(
        ((doc_id, roots[value]) for doc_id, value in fingerprints if doc_id is not None)
    )
    canonical_ids = {root: doc_id for doc_id, root in reversed(doc_roots)}
    return [
        (doc_id, value, canonical_ids.get(roots[value]))
        for doc_id, value in fingerprints
    ]


def test_near_duplicates_query_matches_brute_force(spark, small_tables, tmp_path):
    texts = [text for (text,) in read_table_rows(small_tables, "documents", "text")]
    texts += [
        f"{text} {generate_text(n, 1 + n % 9)}" for n, text in enumerate(texts * 3)
    ]
    table = pa.table({"doc_id": range(len(texts)), "text": texts})
    pq.write_table(table, tmp_path / "documents.parquet")
    expected = brute_force_near_duplicates(enumerate(texts))
    assert len({canonical_id for *_, canonical_id in expected}) < len(
        {value for _, value, _ in expected}
    )
    report = queries.near_duplicates(spark, str(tmp_path))
    assert to_multiset(report) == to_multiset(
        (n, f"{value:016x}", canonical_id) for n, value, canonical_id in expected
    )


def test_edge_case_rows_match_brute_force(shuffling_spark):
    actual = simhash.find_near_duplicates(
        documents(shuffling_spark, EDGE_CASE_ROWS)
    ).collect()
    assert to_multiset(
        (n, value % 2**64, canonical_id) for n, value, canonical_id in actual
    ) == to_multiset(brute_force_near_duplicates(EDGE_CASE_ROWS))


def test_drop_near_duplicates_keeps_one_row_per_cluster(spark):
    docs = documents(
        spark,
        [
            *EDGE_CASE_ROWS,
            (9, generate_text(4, 60_000).upper().replace("É", "é") + " more"),
        ],
    )
    deduplicated_df = simhash.drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    duplicates = {(3, ""), EDGE_CASE_ROWS[5], EDGE_CASE_ROWS[7]}
    assert to_multiset(deduplicated_df.select("doc_id", "text")) == to_multiset(
        set(EDGE_CASE_ROWS) - duplicates
    )


@pytest.mark.parametrize("distance", [1, 3])
def test_splitting_oversized_cells_preserves_components(spark, distance):
    rng = random.Random(5)
    fingerprints = {
        -77 ^ sum(1 << bit for bit in rng.sample(range(63), 1 + n % 5))
        for n in range(300)
    }
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint bigint"
    )
    edges = simhash.link_fingerprints(fingerprints_df, distance, cell_size=60).collect()
    expected = reference_connected_components(
        fingerprints, brute_force_close_pairs(fingerprints, distance)
    )
    assert 1 < len(set(expected.values())) < len(fingerprints)
    assert reference_connected_components(fingerprints, edges) == expected


def test_large_cluster_is_linked_with_bounded_replication(spark, monkeypatch):
    def count_and_split(members, zones, original_split=simhash._split_cells):
        replica_counts.append(members.count() * len(zones))
        return original_split(members, zones)

    rng = random.Random(6)
    cluster = set()
    replica_counts = []
    while len(cluster) < 20_000:
        cluster.add(sum(1 << bit for bit in rng.sample(range(63), rng.randint(1, 6))))
    fingerprints = np.array(sorted(cluster))
    expected = np.arange(len(fingerprints))
    for start in range(0, len(fingerprints), 1000):
        a, b = np.nonzero(
            np.bitwise_count(fingerprints[start : start + 1000, None] ^ fingerprints)
            <= 3
        )
        expected = union_find(expected, start + a, b)

    monkeypatch.setattr(simhash, "_split_cells", count_and_split)
    edges = simhash.link_fingerprints(
        spark.createDataFrame(pa.table({"fingerprint": fingerprints}))
    )
    endpoints = [
        fingerprints.searchsorted(column.to_numpy())
        for column in edges.toArrow().columns
    ]
    assert (
        union_find(np.arange(len(fingerprints)), *endpoints) == expected
    ).all() and expected.any()
    assert sum(replica_counts) <= 10 * len(fingerprints)


def test_connected_components_of_chain_and_star_graphs(spark):
    chain = random.Random(2).sample(range(1000), 24)
    edges = [*zip(chain, chain[1:]), *[(5000, leaf) for leaf in range(2000, 2040)]]
    actual = connected_components(spark.createDataFrame(edges, "a bigint, b bigint"))
    assert dict(actual.collect()) == reference_connected_components(
        {n for edge in edges for n in edge}, edges
    )


def test_empty_table_has_no_components(spark):
    assert simhash.find_near_duplicates(documents(spark, [])).count() == 0
