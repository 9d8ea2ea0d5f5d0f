import bisect
import random
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.errors import PySparkException

from skyledger.llm import packing, queries
from skyledger.llm.tokens import HuggingFaceEncoder
from tests.llm.support import (
    EDGE_CASE_ROWS,
    to_multiset,
    documents,
    packed,
    read_table_rows,
)

PIECE_COLUMNS = ["doc_id", "piece", "start", "length", "ids_crc32"]


def sequential_best_fit(lengths, capacity):
    free_space = []
    for length in sorted(lengths, reverse=True):
        index = bisect.bisect_left(free_space, length)
        bisect.insort(
            free_space,
            (free_space.pop(index) if index < len(free_space) else capacity) - length,
        )
    return len(free_space)


def reference_pieces(rows, library_ids):
    for doc_id, text in rows:
        token_ids = library_ids(text) + [0]
        for chunk_index, end in enumerate(reversed(range(len(token_ids), 0, -2048))):
            start = max(0, end - 2048)
            yield doc_id, chunk_index, start, end - start, zlib.crc32(
                packed(token_ids[start:end])
            )


def count_gapless_sequences(placements, capacity):
    sequence_lengths = defaultdict(int)
    for row in sorted(placements, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def test_report_packs_all_chunks_as_efficiently_as_best_fit(
    spark, small_tables, library_ids
):
    report_df = queries.packed_sequences(spark, str(small_tables))
    expected = list(
        reference_pieces(
            read_table_rows(small_tables, "documents", "doc_id", "text"), library_ids
        )
    )
    assert to_multiset(report_df.select(*PIECE_COLUMNS)) == to_multiset(expected)
    best_fit_count = sequential_best_fit([chunk[3] for chunk in expected], 2048)
    assert count_gapless_sequences(report_df.collect(), 2048) <= best_fit_count


def test_skewed_chunk_length_is_spread_across_ranges(shuffling_spark):
    random_lengths = (
        np.random.default_rng(1).lognormal(3.3, 0.8, 1500).astype(int) % 100 + 1
    )
    lengths = [*random_lengths.tolist(), *[1] * 1500]
    chunks_df = shuffling_spark.createDataFrame([(n,) for n in lengths], "length int")
    placements = packing.pack_chunks(chunks_df, 100).collect()
    assert sorted(row.length for row in placements) == sorted(lengths)
    assert count_gapless_sequences(placements, 100) <= 1.005 * sequential_best_fit(
        lengths, 100
    )


def test_chunks_fill_smallest_fitting_gap_largest_first(spark):
    chunks_df = spark.createDataFrame(
        [(n,) for n in (60, 70, 80, 19, 18, 35)], "length int"
    )
    sequence_by_length = {
        row.length: row.sequence_id
        for row in packing.pack_chunks(chunks_df, 100).collect()
    }
    assert [sequence_by_length[n] for n in (35, 18, 19)] == [
        sequence_by_length[n] for n in (60, 70, 80)
    ]


def test_packs_and_assembles_edge_case_rows(spark, vocabulary, library_ids):
    rows = [*EDGE_CASE_ROWS, (7, " a" * 2047), (8, " a" * 2048)]
    docs_df = documents(spark, rows)
    encoder = HuggingFaceEncoder(vocabulary)
    placements_df = packing.pack_documents(docs_df, encoder)
    assert to_multiset(placements_df.select(*PIECE_COLUMNS)) == to_multiset(
        reference_pieces(rows, library_ids)
    )
    sequences = dict(
        packing.assemble_sequences(
            placements_df, packing.chunk_documents(docs_df, encoder)
        ).collect()
    )
    assert count_gapless_sequences(placements_df.collect(), 2048) == len(sequences)
    for row in placements_df.collect():
        assert (
            zlib.crc32(sequences[row.sequence_id][4 * row.offset :][: 4 * row.length])
            == row.ids_crc32
        )


def find_crc32_collision_texts(library_ids):
    """Return two synthetic eight-letter texts whose token IDs differ but have the same CRC-32."""
    encoded_words = {
        f" {letter}": packed(library_ids(f" {letter}")) for letter in "abcdefghijklmnop"
    }
    rng, text_by_crc = random.Random(0), {}
    while True:
        words = rng.choices(list(encoded_words), k=8)
        text = "".join(words)
        if (
            existing_text := text_by_crc.setdefault(
                zlib.crc32(b"".join(map(encoded_words.get, words))), text
            )
        ) != text:
            return existing_text, text


def test_null_id_rows_preserve_tokens_on_checksum_collision(
    spark, vocabulary, library_ids
):
    first, second = find_crc32_collision_texts(library_ids)
    texts = [first, second, first]
    docs_df = documents(spark, [(None, text) for text in texts])
    encoder = HuggingFaceEncoder(vocabulary)
    placements_df = packing.pack_documents(docs_df, encoder, capacity=9)
    assert placements_df.select("ids_crc32").distinct().count() == 1
    sequences_df = packing.assemble_sequences(
        placements_df, packing.chunk_documents(docs_df, encoder, capacity=9)
    )
    expected = sorted(packed([*library_ids(text), 0]) for text in texts)
    assert sorted(bytes(row.ids) for row in sequences_df.collect()) == expected


def test_assemble_sequences_shuffles_token_ids_twice(
    shuffling_spark, vocabulary, capsys
):
    docs_df = documents(shuffling_spark, [(1, "a b"), (2, "c")])
    encoder = HuggingFaceEncoder(vocabulary)
    placements_df = packing.pack_documents(docs_df, encoder)
    packing.assemble_sequences(
        placements_df, packing.chunk_documents(docs_df, encoder)
    ).explain("formatted")
    exchange_inputs = re.findall(r"\) Exchange\nInput.*", capsys.readouterr().out)
    assert (
        sum("ids#" in columns or "buf#" in columns for columns in exchange_inputs) == 2
    )


def test_pack_documents_handles_empty_input(spark, vocabulary):
    assert (
        packing.pack_documents(
            documents(spark, []), HuggingFaceEncoder(vocabulary)
        ).count()
        == 0
    )


@pytest.mark.parametrize("length", [None, 0, 101])
def test_pack_chunks_rejects_invalid_lengths(spark, length):
    with pytest.raises(PySparkException, match="between 1 and 100"):
        packing.pack_chunks(spark.createDataFrame([(length,)], "length int"), 100)
