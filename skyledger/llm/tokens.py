"""Tokenize whole texts with a byte-level BPE tokenizer.

The tokenizer first splits a text into words, and tokens never cross a word boundary. This module
vectorizes that split over a chunk of texts, then encodes each distinct word once and caches it.
Token ids are packed into a binary column of little-endian unsigned 32-bit integers, which Spark can
measure, slice and hash without unpacking it.
"""

from __future__ import annotations

import json
import os
import re
from abc import ABC, abstractmethod
from collections.abc import Callable
from functools import cached_property
from itertools import chain, pairwise
from operator import attrgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from skyledger.llm.batches import (
    sizes_to_offsets,
    broadcast,
    to_binary_array,
    get_bytes_and_offsets,
    replace_column,
    sanitize_text,
)

ID_TYPE = np.dtype("<u4")

_UNKNOWN, _LETTER, _NUMBER, _SYMBOL, _SPACE = range(5)
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")
_MEMO_WORDS = 2_000_000
_CACHE_IDS_PER_WORD = 5
_CACHE_SLOT_BITS = 23
# A cache key is the word's bytes padded with 0xFF, which UTF-8 never uses. Row n pads from byte n.
_KEY_BYTES = 16
_KEY_PADDING_MASKS = np.triu(
    np.full((_KEY_BYTES + 1, _KEY_BYTES), 0xFF, np.uint8)
).view(np.uint64)
_KEY_HASH_MULTIPLIERS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], np.uint64)


class Vocabulary:
    """A byte-level BPE vocabulary from a ``tokenizers`` JSON file, by default in ``$TOKENIZER_DIR``.

    The file is read only on the driver. Its truncation and padding settings are ignored.
    """

    def __init__(self, path: str | None = None):
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
        self.definition = Path(path).read_text(encoding="utf-8")
        settings = json.loads(self.definition)
        if not _is_plain_byte_level(settings):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        self.special_ids = {
            t["content"].encode(): t["id"] for t in settings["added_tokens"]
        }
        unicode_to_byte = {
            code_point: byte for byte, code_point in enumerate(_byte_to_unicode_table())
        }
        token_bytes = {
            token_id: token.translate(unicode_to_byte).encode("latin-1")
            for token, token_id in settings["model"]["vocab"].items()
        } | {token_id: content for content, token_id in self.special_ids.items()}
        self.spellings = pa.array(
            [token_bytes[i] for i in range(len(token_bytes))], pa.large_binary()
        )
        self.lengths = pc.binary_length(self.spellings).to_numpy()


class WordSplitter:
    """Vectorized equivalent of the byte-level pre-tokenizer that splits many texts at once."""

    def __init__(self, special_tokens: list[bytes]):
        longest_first = sorted(special_tokens, key=len, reverse=True)
        self._special = re.compile(b"|".join(map(re.escape, longest_first)) or b"(?!)")

    def word_bounds(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Return the word offsets in the UTF-8 ``data``. Each special token is a separate word."""
        special_spans = self._special_spans(data.tobytes(), text_offsets)
        is_segment_boundary = np.zeros(len(data) + 1, bool)
        is_segment_boundary[text_offsets] = True
        is_segment_boundary[[offset for span in special_spans for offset in span]] = (
            True
        )
        classes = self._byte_kinds(data)
        is_boundary = is_segment_boundary.copy()
        is_boundary[1:-1] |= classes[1:] != classes[:-1]

        # Split off the last whitespace character before a word. If it is a space, it prefixes the word.
        is_last_space = (
            (classes[:-1] == _SPACE)
            & (classes[1:] != _SPACE)
            & ~is_segment_boundary[1:-1]
        )
        is_prefix_space = is_last_space & (data[:-1] == ord(" "))
        is_boundary[:-2] |= is_prefix_space
        is_boundary[1:-1] &= ~is_prefix_space
        whitespace_offsets = np.flatnonzero(is_last_space & ~is_prefix_space)
        while (is_continuation_byte := data[whitespace_offsets] & 0xC0 == 0x80).any():
            whitespace_offsets -= is_continuation_byte
        is_boundary[whitespace_offsets] = True

        apostrophes = np.flatnonzero((data == ord("'")) & is_boundary[:-1])
        for suffix in _CONTRACTIONS:
            matches = apostrophes
            for lookahead, letter in enumerate(suffix, 1):
                matches = matches[~is_segment_boundary[matches + lookahead]]
                matches = matches[data[matches + lookahead] == letter]
            is_boundary[matches + 1] = False
            is_boundary[matches + 1 + len(suffix)] = True

        for start, end in special_spans:
            is_boundary[start + 1 : end] = False
        return np.flatnonzero(is_boundary)

    def _special_spans(
        self, raw: bytes, text_offsets: np.ndarray
    ) -> list[tuple[int, int]]:
        text_spans = pairwise(text_offsets.tolist())
        return [
            match.span()
            for span in text_spans
            for match in self._special.finditer(raw, *span)
        ]

    def _byte_kinds(self, data: np.ndarray) -> np.ndarray:
        ascii_classes = self._kinds(np.arange(256) % 128).tobytes()
        classes = np.frombuffer(bytearray(data).translate(ascii_classes), np.uint8)
        non_ascii = np.flatnonzero(data >= 0x80)
        code_points = np.frombuffer(
            data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        classes[non_ascii] = np.repeat(
            self._kinds(code_points),
            2 + (code_points >= 0x800) + (code_points >= 0x10000),
        )
        return classes

    @cached_property
    def _known_kinds(self) -> np.ndarray:
        return np.full(0x110000, _UNKNOWN, np.uint8)

    def _kinds(self, code_points: np.ndarray) -> np.ndarray:
        """Classify code points, probing the pre-tokenizer for new ones as it has its own Unicode tables."""
        split = pre_tokenizers.ByteLevel(add_prefix_space=False).pre_tokenize_str
        for code_point in np.unique(
            code_points[self._known_kinds[code_points] == _UNKNOWN]
        ).tolist():
            probes = zip("a1!", (_LETTER, _NUMBER, _SYMBOL))
            matches = [
                char_class
                for probe, char_class in probes
                if len(split(probe + chr(code_point))) == 1
            ]
            self._known_kinds[code_point] = matches[0] if matches else _SPACE
        return self._known_kinds[code_points]


class _WordCache:
    """Direct-mapped cache of token ids by word. The key's hash picks a slot; the key verifies a hit.

    Words too long for a key are rare, and are encoded once per chunk that contains them.
    """

    def __init__(self):
        self._forget(0, 0)

    def ids_of(
        self, words: pa.Array, encode_misses: Callable[[pa.Array], pa.Array]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated ids and per-word offsets. ``encode_misses`` packs uncached words' ids."""
        data, offsets = get_bytes_and_offsets(words)
        # In the worst case, every word is a cache miss and produces one id per byte.
        remaining_capacity = len(self._ids) - self._bounds[self._size]
        if len(words) > len(self._keys) - self._size or len(data) > remaining_capacity:
            self._forget(len(words), len(data))
        keys = _compute_word_keys(data, offsets)
        hashes = (
            keys[:, 0] * _KEY_HASH_MULTIPLIERS[0]
            + keys[:, 1] * _KEY_HASH_MULTIPLIERS[1]
        )
        slots = (hashes >> 64 - _CACHE_SLOT_BITS).view(np.int64)
        entries = self._entries.take(slots)
        key_mismatch = self._keys.take(entries, axis=0) != keys
        misses = np.flatnonzero(key_mismatch[:, 0] | key_mismatch[:, 1])
        if len(misses):
            new_words = words.take(misses).dictionary_encode()
            entries[misses] = self._size + new_words.indices.to_numpy()
            self._append(encode_misses(new_words.dictionary))
            cacheable = misses[offsets[misses + 1] - offsets[misses] < _KEY_BYTES]
            self._entries[slots[cacheable]], self._keys[entries[cacheable]] = (
                entries[cacheable],
                keys[cacheable],
            )
        return self._stored_ids(entries)

    def _stored_ids(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        starts = self._bounds.take(entries)
        ends = self._bounds[1:].take(entries)
        offsets = sizes_to_offsets(ends - starts)
        # Delta-encode the gather indices: a step of 1 within a word, and a jump at each word start.
        deltas = np.ones(offsets[-1], np.intp)
        starts[1:] -= ends[:-1] - 1
        deltas[offsets[:-1]] = starts
        return self._ids.take(deltas.cumsum(out=deltas)), offsets

    def _append(self, packed_ids: pa.Array) -> None:
        data, offsets = get_bytes_and_offsets(packed_ids)
        offsets = self._bounds[self._size] + offsets // ID_TYPE.itemsize
        self._ids[offsets[0] : offsets[-1]] = data.view(ID_TYPE)
        self._bounds[self._size : self._size + len(offsets)] = offsets
        self._size += len(packed_ids)

    def _forget(self, extra_words: int, extra_ids: int) -> None:
        """Reset the cache to hold only the empty word, the sentinel that unused slots point to."""
        self._entries = np.zeros(1 << _CACHE_SLOT_BITS, np.int32)
        self._keys = np.empty((_MEMO_WORDS + extra_words, 2), np.uint64)
        self._keys[0] = _KEY_PADDING_MASKS[0]
        self._ids = np.empty(_MEMO_WORDS * _CACHE_IDS_PER_WORD + extra_ids, ID_TYPE)
        self._bounds = np.zeros(len(self._keys) + 1, np.int64)
        self._size = 1


class WordEncoder(ABC):
    """Encodes texts word by word, with a bounded cache of previously encoded words."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self._splitter = WordSplitter(list(vocabulary.special_ids))

    @abstractmethod
    def encode_words(self, words: pa.Array) -> np.ndarray:
        """Return the concatenated token ids of ``words``."""

    def encode_texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of ``texts`` and the per-text offsets into them."""
        data, text_offsets = get_bytes_and_offsets(texts)
        word_offsets = self._splitter.word_bounds(data, text_offsets)
        ids, id_offsets = self._memo.ids_of(
            to_binary_array(data, word_offsets), self._packed_ids
        )
        return ids, id_offsets[np.searchsorted(word_offsets, text_offsets)]

    @cached_property
    def _memo(self) -> _WordCache:
        return _WordCache()

    def _packed_ids(self, words: pa.Array) -> pa.Array:
        special_ids = self.vocabulary.special_ids
        is_special = pc.is_in(words, pa.array(list(special_ids), words.type))
        regular_words = words.filter(pc.invert(is_special))
        ids = self.encode_words(regular_words).astype(ID_TYPE)
        offsets = np.searchsorted(
            sizes_to_offsets(self.vocabulary.lengths[ids]),
            get_bytes_and_offsets(regular_words)[1],
        )
        packed = pc.replace_with_mask(
            words, pc.invert(is_special), to_binary_array(ids, offsets)
        )
        ids = np.array(
            [special_ids[word] for word in words.filter(is_special).to_pylist()],
            ID_TYPE,
        )
        return pc.replace_with_mask(
            packed, is_special, to_binary_array(ids, np.arange(len(ids) + 1))
        )


class HuggingFaceEncoder(WordEncoder):
    """Encodes uncached words with the ``tokenizers`` library."""

    @cached_property
    def _model(self):
        return Tokenizer.from_str(self.vocabulary.definition).model

    def encode_words(self, words: pa.Array) -> np.ndarray:
        data, offsets = get_bytes_and_offsets(words)
        # No byte maps to a space, so a space is a safe word delimiter.
        code_points = np.insert(
            np.array(_byte_to_unicode_table(), "<u2")[data], offsets[1:-1], ord(" ")
        )
        encoded = map(
            self._model.tokenize, code_points.tobytes().decode("utf-16-le").split(" ")
        )
        return np.fromiter(map(attrgetter("id"), chain.from_iterable(encoded)), ID_TYPE)


def encode(docs: DataFrame, encoder: WordEncoder) -> DataFrame:
    """Replace the ``text`` column with packed token ``ids``, without adding special tokens.

    Rows are encoded independently. A special token's literal text is encoded as that token.
    """
    broadcast_encoder = broadcast(docs.sparkSession, encoder)

    def encode_chunk(texts: pa.Array) -> list[pa.Array]:
        return [to_binary_array(*broadcast_encoder.value.encode_texts(texts))]

    return replace_column(
        docs.withColumn("text", sanitize_text()), "text", encode_chunk, "ids binary"
    )


def token_count(ids: Column | str) -> Column:
    """Return the number of tokens in a column of packed ids."""
    return (F.length(ids) / ID_TYPE.itemsize).cast("bigint")


def _compute_word_keys(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return each word's cache key as a row of two uint64 values."""
    padded = np.concatenate([data, np.zeros(_KEY_BYTES, np.uint8)])
    windows = np.ndarray(len(data), f"V{_KEY_BYTES}", padded, strides=1)
    keys = _KEY_PADDING_MASKS.take(np.diff(offsets), axis=0, mode="clip")
    keys |= windows[offsets[:-1]].view(np.uint64).reshape(-1, 2)
    return keys


def _byte_to_unicode_table() -> list[int]:
    """Map each byte to a code point: itself if printable and not a space, else the next from 256."""
    unused_code_points = iter(range(256, 512))
    return [
        b if chr(b).isprintable() and b != ord(" ") else next(unused_code_points)
        for b in range(256)
    ]


def _is_plain_byte_level(settings: dict) -> bool:
    model = settings["model"]
    pre_tokenizer = settings["pre_tokenizer"] or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    return (
        (model["type"], pre_tokenizer.get("type"), settings["normalizer"])
        == ("BPE", "ByteLevel", None)
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(model.get(option) for option in model_options)
        and not any(
            token[option]
            for token in settings["added_tokens"]
            for option in token_options
        )
    )
