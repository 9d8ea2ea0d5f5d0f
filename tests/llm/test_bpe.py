import hashlib
import json
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from skyledger.llm import bpe, queries, tokens
from tests.llm.support import (
    EDGE_CASE_ROWS,
    to_multiset,
    documents,
    packed,
    generate_text,
    read_table_rows,
)

EDGE_CASE_FRAGMENTS = [
    "'",
    "s",
    "re",
    "ll",
    " ",
    "  ",
    "\n",
    " ",
    "\x85",
    "7",
    "!",
    "aaa",
    "<|endoftext|>",
    "<|",
]
TEXT_STRATEGY = st.lists(
    st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3), max_size=10
).map("".join)


@pytest.fixture(
    scope="module", params=[bpe.SpeculativeEncoder, tokens.HuggingFaceEncoder]
)
def encoder(request, vocabulary):
    return request.param(vocabulary)


def encode_texts(encoder, texts):
    ids, offsets = encoder.encode_texts(pa.array(texts))
    return [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])]


@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(st.lists(TEXT_STRATEGY, min_size=1, max_size=6))
def test_token_ids_match_reference_for_arbitrary_texts(encoder, library_ids, texts):
    assert encode_texts(encoder, texts) == list(map(library_ids, texts))


def test_handles_long_words_and_cache_overflow(encoder, library_ids, monkeypatch):
    monkeypatch.setattr(tokens, "_MEMO_WORDS", 30)
    encoder = type(encoder)(encoder.vocabulary)
    rng = random.Random(1)
    long_words = ["a" * 3001, "".join(rng.choices("abcdefg", k=5000)), "=" * 999]
    for text in [
        *long_words,
        "<|endoftext|>",
        *[generate_text(seed // 2, 9) for seed in range(40)],
    ]:
        assert encode_texts(encoder, [text]) == [library_ids(text)]


def test_words_with_shared_prefix_are_cached_separately(encoder, library_ids):
    prefixes = ["counterrevolutionaries"[:length] for length in range(1, 21)]
    texts = [
        " ".join(prefix + suffix for prefix in prefixes)
        for suffix in ("", "s", "é", "")
    ]
    texts += ["!" + "\0" * length for length in range(20)]
    for text in texts * 2:
        assert encode_texts(encoder, [text]) == [library_ids(text)]


def test_pair_is_compatible_iff_its_text_tokenizes_to_same_pair(vocabulary, tokenizer):
    left, right = np.random.default_rng(3).integers(0, 3000, (2, 4000))
    right[:500] = left[:500]
    rules = bpe.MergeRules(vocabulary)
    expected = [
        [
            t.id
            for t in tokenizer.model.tokenize("".join(map(tokenizer.id_to_token, pair)))
        ]
        == pair
        for pair in np.column_stack([left, right]).tolist()
    ]
    assert 0 < sum(expected) < len(expected)
    assert rules.compatible(left, right, rules.never).tolist() == expected


def test_merges_only_words_with_incompatible_pair(vocabulary, monkeypatch):
    encoder = bpe.SpeculativeEncoder(vocabulary)
    merged_indices = set()
    monkeypatch.setattr(
        encoder.rules,
        "merge_short_words",
        lambda _, positions, word_indices: merged_indices.update(
            word_indices[positions]
        ),
    )
    encoder.encode_words(pa.array([b" the", b" theses", b" weather", b" thonnting"]))
    assert merged_indices == {1, 3}


def test_round_trip_report_matches_reference(
    spark, small_tables, tokenizer, library_ids
):
    expected = []
    for doc_id, text in read_table_rows(small_tables, "documents", "doc_id", "text"):
        ids = library_ids(text)
        contents = (
            packed(ids),
            tokenizer.decode(ids, skip_special_tokens=False).encode(),
        )
        expected.append(
            (doc_id, len(ids), *[hashlib.sha256(c).hexdigest() for c in contents])
        )
    assert to_multiset(queries.bpe_round_trip(spark, str(small_tables))) == to_multiset(
        expected
    )


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []])
def test_edge_case_rows_round_trip(spark, vocabulary, library_ids, rows):
    encoded = bpe.encode(documents(spark, rows), vocabulary)
    assert to_multiset(encoded.select("doc_id", "ids")) == to_multiset(
        (doc_id, packed(library_ids(text))) for doc_id, text in rows
    )
    decoded = bpe.decode(encoded, vocabulary)
    assert to_multiset(decoded.select("doc_id", "text", "score")) == to_multiset(
        (doc_id, text or "", "extra") for doc_id, text in rows
    )


def test_decoding_malformed_and_unknown_ids_matches_reference(
    spark, vocabulary, tokenizer, library_ids
):
    id_lists = [
        library_ids("😀")[:1],
        [50256, 999_999, 0],
        [*library_ids("語")[::-1], 64],
    ]
    df = spark.createDataFrame(
        [(packed(ids),) for ids in id_lists] + [(None,)], "ids binary"
    )
    expected = [
        tokenizer.decode(ids, skip_special_tokens=False) for ids in id_lists
    ] + [""]
    assert [row.text for row in bpe.decode(df, vocabulary).collect()] == expected


def test_rejects_unsupported_tokenizer(vocabulary, tmp_path):
    path = tmp_path / "lower_case.json"
    path.write_text(
        json.dumps(json.loads(vocabulary.definition) | {"normalizer": {"type": "NFC"}})
    )
    with pytest.raises(ValueError, match="byte-level"):
        tokens.Vocabulary(str(path))
