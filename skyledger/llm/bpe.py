"""Speculative byte-pair encoding (BPE) with verification, and BPE decoding.

A token sequence is the BPE encoding of its text if and only if every adjacent pair is *compatible*:
encoding the pair's text on its own yields the same pair (Berglund and van der Merwe, 2023). The
encoder proposes tokens by greedy longest match, verifies all pairs at once, and falls back to
iterative merging only for words that contain an incompatible pair.
"""

from __future__ import annotations

import heapq
import json

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm import tokens
from skyledger.llm.batches import (
    broadcast,
    to_binary_array,
    get_bytes_and_offsets,
    replace_column,
    find_run_offsets,
)
from skyledger.llm.tokens import ID_TYPE, Vocabulary, WordEncoder

# Vectorised merging applies one merge per word per pass, so longer words need too many passes.
_MAX_VECTORIZED_LENGTH = 64


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Replace ``text`` with packed token ``ids`` that match the output of ``tokenizers``.

    Each row is encoded independently and without truncation. Null text produces no ids. An existing
    ``ids`` column is overwritten.
    """
    return tokens.encode(docs, SpeculativeEncoder(vocabulary))


def decode(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Replace packed token ``ids`` with the decoded ``text``, including special tokens.

    Null ids decode to an empty string, out-of-vocabulary ids are skipped, and invalid UTF-8 bytes
    become U+FFFD. An existing ``text`` column is overwritten.
    """
    token_bytes_bc = broadcast(encoded_df.sparkSession, vocabulary.spellings)

    def decode_chunk(packed_ids: pa.Array) -> list[pa.Array]:
        data, offsets = get_bytes_and_offsets(packed_ids)
        ids = data.view(ID_TYPE)
        text_bytes, token_offsets = get_bytes_and_offsets(
            token_bytes_bc.value.take(
                pa.array(ids, mask=ids >= len(token_bytes_bc.value))
            )
        )
        raw_texts = to_binary_array(
            text_bytes, token_offsets[offsets // ID_TYPE.itemsize]
        ).to_pylist()
        return [
            pa.array([raw.decode(errors="replace") for raw in raw_texts], pa.string())
        ]

    filled_df = encoded_df.withColumn("ids", F.coalesce("ids", F.lit(b"")))
    return replace_column(filled_df, "ids", decode_chunk, "text string")


class MergeRules:
    """A vocabulary's BPE merges, indexed by rank and by the token that each one produces."""

    def __init__(self, vocabulary: Vocabulary):
        model = json.loads(vocabulary.definition)["model"]
        pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        ids = model["vocab"]
        lefts, rights, self.made = np.array(
            [(ids[a], ids[b], ids[a + b]) for a, b in pairs]
        ).T
        self.never = len(pairs)
        self._pairs = pd.Index(lefts << 32 | rights)
        self._born, self._left, self._right = np.full(
            (3, len(vocabulary.spellings)), -1
        )
        ranks = np.arange(len(pairs))
        self._born[self.made], self._left[self.made], self._right[self.made] = (
            ranks,
            lefts,
            rights,
        )
        inputs_precede_merge = np.maximum(self._born[lefts], self._born[rights]) < ranks
        if not (
            (inputs_precede_merge & (self._born[self.made] == ranks)).all()
            and self.compatible(lefts, rights, ranks).all()
        ):
            raise ValueError(
                "Each token must be what its own text merges into, by one last merge"
            )

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each pair's merge rank, or the sentinel ``never`` if it has no merge rule."""
        indices = self._pairs.get_indexer(left << 32 | right)
        return np.where(indices < 0, self.never, indices)

    def compatible(
        self, left: np.ndarray, right: np.ndarray, rank_limit: np.ndarray | int
    ) -> np.ndarray:
        """Check that no merge ranked below ``rank_limit`` would cross each pair's token boundary.

        The merges that produced the two tokens are undone in reverse order. At each step, the
        subtokens at the boundary must not merge before the merge that was just undone. Rank ties
        are resolved leftmost first.
        """
        is_compatible = np.ones(len(left), bool)
        active = np.arange(len(left))
        while len(active):
            crosses_boundary = self.rank(left, right) < rank_limit
            is_compatible[active[crosses_boundary]] = False
            undecided = ~crosses_boundary & (
                np.maximum(self._born[left], self._born[right]) >= 0
            )
            active = active[undecided]
            left = left[undecided]
            right = right[undecided]
            left_is_later = self._born[left] > self._born[right]
            rank_limit = np.where(
                left_is_later, self._born[left], self._born[right] + 1
            )
            left = np.where(left_is_later, self._right[left], left)
            right = np.where(left_is_later, right, self._left[right])
        return is_compatible

    def merge_short_words(
        self, slots: np.ndarray, positions: np.ndarray, word_ids: np.ndarray
    ) -> None:
        """Apply exact BPE merges in place to the byte tokens at ``positions``.

        Each merged token is stored in the slot of its first byte; its other slots are set to -1.
        """
        while len(positions):
            ranks = np.append(
                self.rank(slots[positions[:-1]], slots[positions[1:]]), self.never
            )
            offsets = find_run_offsets(word_ids[positions])
            ranks[offsets[1:] - 1] = self.never
            rank_position_keys = ranks << 32 | np.arange(len(ranks))
            best_pairs = (
                np.minimum.reduceat(rank_position_keys, offsets[:-1]) & 0xFFFFFFFF
            )
            can_merge = ranks[best_pairs] < self.never
            merge_indices = best_pairs[can_merge]
            slots[positions[merge_indices]] = self.made[ranks[merge_indices]]
            slots[positions[merge_indices + 1]] = -1
            positions = positions[
                np.repeat(can_merge, np.diff(offsets)) & (slots[positions] >= 0)
            ]

    def merge_long_word(self, slots: list[int]) -> list[int]:
        """Apply exact BPE merges to one word of any length, using a heap of candidate pairs."""
        next_pos = list(range(1, len(slots) + 1))
        prev_pos = list(range(-1, len(slots)))

        def get_rank(pos: int) -> int:
            if pos < 0 or slots[pos] < 0 or next_pos[pos] == len(slots):
                return self.never
            pair = slots[pos] << 32 | slots[next_pos[pos]]
            return self._pairs.get_loc(pair) if pair in self._pairs else self.never

        heap = [(get_rank(pos), pos) for pos in range(len(slots))]
        heapq.heapify(heap)
        while heap[0][0] < self.never:
            rank, pos = heapq.heappop(heap)
            if rank == get_rank(pos):
                slots[pos], slots[next_pos[pos]] = int(self.made[rank]), -1
                next_pos[pos] = next_pos[next_pos[pos]]
                prev_pos[next_pos[pos]] = pos
                for changed_pos in (prev_pos[pos], pos):
                    heapq.heappush(heap, (get_rank(changed_pos), changed_pos))
        return slots


class SpeculativeEncoder(WordEncoder):
    """Greedy longest-match encoder that falls back to merging for words that fail verification."""

    def __init__(self, vocabulary: Vocabulary):
        super().__init__(vocabulary)
        self.rules = MergeRules(vocabulary)
        token_bytes = vocabulary.spellings.to_pylist()
        reachable_ids = [
            *np.flatnonzero(vocabulary.lengths == 1).tolist(),
            *self.rules.made.tolist(),
        ]
        ids = {token_bytes[token_id]: token_id for token_id in reachable_ids}
        self._byte_ids = np.array([ids[bytes([byte])] for byte in range(256)])
        # Build a trie in which edge n, keyed by (parent node, byte), leads to node n + 1.
        prefixes = dict.fromkeys(
            token[:end] for token in ids for end in range(len(token) + 1)
        )
        nodes = {prefix: node for node, prefix in enumerate(prefixes)}
        self._edges = pd.Index(
            [nodes[prefix[:-1]] << 8 | prefix[-1] for prefix in nodes if prefix]
        )
        self._node_ids = np.array([ids.get(prefix, -1) for prefix in nodes])

    def encode_words(self, words: pa.Array) -> np.ndarray:
        data, offsets = get_bytes_and_offsets(words)
        lengths = np.diff(offsets)
        word_ids = np.repeat(np.arange(len(words)), lengths)
        slots = self._propose(data, offsets[:-1], offsets[1:][word_ids])

        positions = np.flatnonzero(slots >= 0)
        same_word = word_ids[positions[:-1]] == word_ids[positions[1:]]
        lefts = positions[:-1][same_word]
        rights = positions[1:][same_word]
        is_compatible = self.rules.compatible(
            slots[lefts], slots[rights], self.rules.never
        )
        failed = np.bincount(word_ids[lefts[~is_compatible]], minlength=len(words)) > 0

        fallback_positions = np.flatnonzero(
            (failed & (lengths <= _MAX_VECTORIZED_LENGTH))[word_ids]
        )
        slots[fallback_positions] = self._byte_ids[data[fallback_positions]]
        self.rules.merge_short_words(slots, fallback_positions, word_ids)
        for word_id in np.flatnonzero(failed & (lengths > _MAX_VECTORIZED_LENGTH)):
            span = slice(offsets[word_id], offsets[word_id + 1])
            slots[span] = self.rules.merge_long_word(
                self._byte_ids[data[span]].tolist()
            )
        return slots[slots >= 0]

    def _propose(
        self, data: np.ndarray, starts: np.ndarray, word_ends: np.ndarray
    ) -> np.ndarray:
        """Return one slot per byte, holding the id of the greedy token starting there, or -1."""
        longest_match = np.empty(len(data), np.int64)
        match_starts = np.arange(len(data))
        cursors = match_starts
        nodes = np.zeros(len(data), np.int64)
        while len(match_starts):
            nodes = self._edges.get_indexer(nodes << 8 | data[cursors]) + 1
            token_ids = self._node_ids[nodes]
            longest_match[match_starts[token_ids >= 0]] = token_ids[token_ids >= 0]
            active = np.flatnonzero(
                (nodes > 0) & (cursors + 1 < word_ends[match_starts])
            )
            match_starts = match_starts[active]
            cursors = cursors[active] + 1
            nodes = nodes[active]

        slots = np.full(len(data), -1)
        while len(starts):
            slots[starts] = longest_match[starts]
            next_starts = starts + self.vocabulary.lengths[longest_match[starts]]
            starts = next_starts[next_starts < word_ends[starts]]
        return slots
