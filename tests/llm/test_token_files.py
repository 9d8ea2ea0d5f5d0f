import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pytest
from pyspark.errors import PythonException

from skyledger.llm import queries
from skyledger.llm.range_coder import BLOCK_IDS, ID_LIMIT, decode_blocks, encode_blocks
from skyledger.llm.token_files import TokenFiles
from skyledger.llm.tokens import HuggingFaceEncoder
from tests.llm.support import (
    EDGE_CASE_ROWS,
    to_multiset,
    documents,
    packed,
    read_table_rows,
)

RNG = np.random.default_rng(7)
TOKEN_STREAMS = {
    "none": np.arange(0),
    "one": np.array([ID_LIMIT - 1]),
    "constant": np.full(BLOCK_IDS + 1, 9),
    "noise": RNG.integers(0, ID_LIMIT, 2 * BLOCK_IDS),
    "skewed": RNG.zipf(1.3, 70 * BLOCK_IDS + 17) % 50_000,
    "surprises": np.where(RNG.random(9000) < 0.003, RNG.integers(0, 500, 9000), 499),
}


def bits_per_id(ids):
    return 8 * sum(map(len, encode_blocks(ids))) / len(ids)


@pytest.mark.parametrize("name", TOKEN_STREAMS)
def test_token_ids_round_trip(name):
    assert np.array_equal(
        decode_blocks(encode_blocks(TOKEN_STREAMS[name])), TOKEN_STREAMS[name]
    )


def test_each_context_order_improves_compression():
    mostly_zero = np.where(
        RNG.random(BLOCK_IDS) < 0.9, 0, RNG.integers(0, 64, BLOCK_IDS)
    )
    order1_ids = np.resize(RNG.permutation(64), BLOCK_IDS)
    order2_ids = np.resize(
        [x for a in range(8) for b in range(8, 16) for x in (a, b, 16 + a)], 4096
    )
    assert bits_per_id(mostly_zero) < 1.7
    assert (
        bits_per_id(order1_ids) < 0.5 and bits_per_id(RNG.permutation(order1_ids)) > 5.9
    )
    assert bits_per_id(order2_ids) < bits_per_id(RNG.permutation(order2_ids)) - 1


def test_blocks_are_independent_and_checksummed():
    ids = TOKEN_STREAMS["surprises"]
    first, _, last = encode_blocks(ids)
    assert decode_blocks([last, first]).tolist() == [
        *ids[2 * BLOCK_IDS :],
        *ids[:BLOCK_IDS],
    ]
    assert encode_blocks(ids[:BLOCK_IDS]) == [first]
    # Flip one bit to simulate corruption.
    with pytest.raises(ValueError, match="checksum"):
        decode_blocks([first[:-1] + bytes([first[-1] ^ 1])])


def test_round_trip_query_matches_tokenizer_library(spark, small_tables, library_ids):
    rows = sorted(read_table_rows(small_tables, "documents", "doc_id", "text"))
    sequences = [library_ids(text) + [2] for _, text in rows]
    offsets = accumulate(map(len, sequences), initial=0)
    expected = [
        (r[0], offset, len(ids), zlib.crc32(packed(ids)))
        for r, offset, ids in zip(rows, offsets, sequences)
    ]
    assert to_multiset(
        queries.token_file_round_trip(spark, str(small_tables))
    ) == to_multiset(expected)


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []])
def test_edge_case_rows_form_contiguous_token_stream(
    shuffling_spark, vocabulary, library_ids, output, rows
):
    files = TokenFiles(shuffling_spark, output)
    files.write(
        documents(shuffling_spark, rows * 3),
        HuggingFaceEncoder(vocabulary),
        2,
        frame_ids=20,
    )
    stored = files.read().orderBy("start").collect()
    expected = [(doc_id, packed(library_ids(text) + [2])) for doc_id, text in rows] * 3
    assert to_multiset((row.doc_id, row.ids) for row in stored) == to_multiset(expected)
    doc_ids = [row.doc_id for row in stored]
    assert doc_ids == sorted(doc_ids, key=lambda doc_id: (doc_id is None, doc_id))
    offsets = accumulate((len(row.ids) // 4 for row in stored), initial=0)
    assert [row.start for row in stored] == list(offsets)[:-1]


def test_read_ignores_unlisted_shards_and_raises_on_corruption(
    spark, vocabulary, output
):
    files = TokenFiles(spark, output)
    files.write(
        documents(spark, [(1, "a few words")]), HuggingFaceEncoder(vocabulary), end_id=2
    )
    (shard,) = Path(output).glob("shards/*.tok")
    shard.with_name("0000000-lost-attempt.tok").write_bytes(shard.read_bytes())
    assert files.read().count() == 1
    # Deliberately corrupt the shard's document table.
    shard.write_bytes(shard.read_bytes()[:16] + b"\xff" + shard.read_bytes()[17:])
    with pytest.raises(PythonException, match="checksum"):
        files.read().collect()
