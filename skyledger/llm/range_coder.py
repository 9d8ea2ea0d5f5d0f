"""An adaptive context-mixing range coder for token ids, using independently decodable blocks.

A block contains a header with checksums, an alphabet of its distinct ids, and the range-coded
alphabet index of each id. Coding within a block is sequential, so the coder vectorizes across a
task's blocks: each block is a *lane*, and each step processes one id per lane. Sign masks replace
branches throughout: shifting a 32-bit difference right by 31 gives all ones where it is negative.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from skyledger.llm.batches import sizes_to_offsets, find_run_offsets
from skyledger.llm.tokens import ID_TYPE

BLOCK_IDS = 4096
ID_LIMIT = 1 << 24

# Follows the CRC-32 of the block body: CRC-32 of the ids, id count, alphabet size, alphabet bytes.
_HEADER_FORMAT = "<IHHH"

# Probabilities are scaled by 2^26. The range stays between 2^30 and 2^62, renormalized by 32 bits.
_SCALE_BITS = 26
_MIN_RANGE_BITS = 30
_MIN_RANGE = 1 << _MIN_RANGE_BITS
_FULL_RANGE = _MIN_RANGE << 32

# The model is updated after each segment of a block, frequently at first and then less often.
_SEGMENT_STARTS = (0, 64, 128, 256, 512, 768, *range(1024, BLOCK_IDS, 512))
_TRIAL_IDS = 96
_MAX_PREDICTION_WEIGHT = (1 << _SCALE_BITS) * 255 // 256
_CONTEXT_BITS = 12
_CONTEXT_HASH_MULTIPLIER = 0x61C88647
# Whole-segment operations process this many lanes at a time so their tables fit in the CPU cache.
_LANES_IN_CACHE = 32
# Hot-loop constants are stored as arrays because NumPy would convert a Python int on every use.
_SIGN, _HALF, _LOW_HALF = (np.array(value, np.int32) for value in (31, 16, 0xFFFF))


class _Block(NamedTuple):
    ids_checksum: int
    size: int
    alphabet: np.ndarray
    digits: np.ndarray


class _Mixture(NamedTuple):
    """A symbol's probability is ``unit`` times its count, plus each matching prediction's weight."""

    guess1: np.ndarray
    guess2: np.ndarray
    weight1: np.ndarray
    weight2: np.ndarray
    unit: np.ndarray

    def interval(self, packed_counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and width of each symbol's probability interval."""
        start = (packed_counts >> _HALF) * self.unit
        width = (packed_counts & _LOW_HALF) * self.unit
        for prediction, weight in (
            (self.guess1, self.weight1),
            (self.guess2, self.weight2),
        ):
            start += weight & prediction - packed_counts >> _SIGN
            width += weight * (prediction == packed_counts)
        return start, width

    def count_at(self, points: np.ndarray) -> np.ndarray:
        """Map ``points`` on the probability scale to cumulative counts, net of prediction weights."""
        second_is_lower = self.guess2 - self.guess1 >> _SIGN
        lower_weight = self.weight1 ^ (self.weight1 ^ self.weight2) & second_is_lower
        for prediction, weight in (
            (np.minimum(self.guess1, self.guess2), lower_weight),
            (
                np.maximum(self.guess1, self.guess2),
                self.weight1 + self.weight2 - lower_weight,
            ),
        ):
            start = (prediction >> _HALF) * self.unit
            points = np.maximum(points - weight, np.minimum(points, start))
        return points // self.unit


class _ContextMixer:
    """Predicts the next symbol, an index into its block's alphabet. Arrays have one row per lane.

    The order-1 and order-2 models each predict the symbol that last followed their context, and the
    order-0 model uses symbol frequencies so far. The three are mixed linearly. The weights track
    each model's recent accuracy, with a separate weight set for each combination of whether order 2
    has seen its context and whether it agrees with order 1.

    A symbol's *packed count* holds the cumulative count of lower symbols in the high 16 bits and
    its own count in the low 16. Packed counts sort like their symbols, so predictions use this form.
    """

    def __init__(self, alphabet_sizes: Sequence[int]):
        lanes = np.arange(len(alphabet_sizes), dtype=np.int32)[:, None]
        self._first = sizes_to_offsets(alphabet_sizes)[:-1, None].astype(np.int32)
        self._first_slot = lanes << _CONTEXT_BITS
        self._first_situation = lanes * 4
        self._symbols = np.concatenate(
            [np.arange(size, dtype=np.int16) for size in alphabet_sizes]
        )
        self._counts = np.ones(len(self._symbols), np.int32)
        self._after_one = np.repeat(self._first, alphabet_sizes).astype(np.intp)
        # Each entry packs 4 check bits from the context hash with a 12-bit symbol.
        self._after_two = np.zeros(len(lanes) << _CONTEXT_BITS, np.uint16)
        self._tallies = np.empty((len(self._symbols), 2), np.int32)
        self._outcomes = np.tile([32, 1, 1], (4 * len(lanes), 1))
        self._settle()

    def look_up(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each symbol's packed count and order-1 prediction, which share a cache line."""
        pairs = self._tallies.take(self._first + symbols, axis=0)
        return pairs[..., 0].copy(), pairs[..., 1].copy()

    def predict(
        self, prev2: np.ndarray, prev1: np.ndarray, pred1: np.ndarray
    ) -> _Mixture:
        """Return the distribution of the next symbol given the previous two."""
        pred2, weight_set = self._guess(prev2, prev1, pred1)
        weight_set = weight_set.astype(np.intp)
        return _Mixture(
            pred1, pred2, *[values.take(weight_set) for values in self._mixtures]
        )

    def symbol_at(self, cum_counts: np.ndarray) -> np.ndarray:
        """Map cumulative counts to symbols. Out-of-range values map to the lane's last symbol."""
        if self._symbol_at is None:
            self._symbol_at = np.repeat(self._symbols, self._counts)
        indices = self._first_count + np.minimum(
            cum_counts.view(np.uint32), self._last_count
        )
        return self._symbol_at.take(indices).astype(np.int32)

    def learn(self, history: np.ndarray) -> None:
        """Update the model from ``history``: a segment prefixed with the two preceding symbols."""
        recent = history[:, -_TRIAL_IDS - 2 :].astype(np.int32)
        packed_counts, pred1 = self.look_up(recent[:, 1:])
        packed_counts = packed_counts[:, 1:]
        pred1 = pred1[:, :-1]
        pred2, weight_set = self._guess(recent[:, :-2], recent[:, 1:-1], pred1)
        best_order = np.where(pred2 == packed_counts, 2, pred1 == packed_counts)
        outcomes = np.bincount(
            (3 * weight_set + best_order).ravel(), minlength=self._outcomes.size
        )
        self._outcomes += 4 * outcomes.reshape(-1, 3) - self._outcomes // 4

        for first_lane in range(0, len(history), _LANES_IN_CACHE):
            lanes = slice(first_lane, first_lane + _LANES_IN_CACHE)
            symbols = history[lanes].astype(np.int32, copy=False)
            slots, check_bits = _context_hash(symbols[:, :-2], symbols[:, 1:-1])
            slots = (self._first_slot[lanes] + slots).astype(np.intp).ravel()
            self._after_two[slots] = (
                (check_bits | symbols[:, 2:]).astype(np.uint16).ravel()
            )
            indices = self._first[lanes] + symbols
            prev, curr = (
                idx.astype(np.intp).ravel()
                for idx in (indices[:, 1:-1], indices[:, 2:])
            )
            self._after_one[prev] = curr
            np.add.at(self._counts, curr, np.int32(1))
        self._settle()

    def _settle(self) -> None:
        """Recompute the mixing weights and packed counts."""
        totals = np.add.reduceat(self._counts, self._first[:, 0], dtype=np.int32)
        self._first_count = sizes_to_offsets(totals)[:-1, None].astype(np.uint32)
        self._last_count, self._symbol_at = (totals[:, None] - 1).view(np.uint32), None
        # A single in-place cumulative sum over all lanes, which resets at each lane boundary.
        packed_counts = self._counts.copy()
        packed_counts[self._first[1:, 0]] -= totals[:-1]
        packed_counts.cumsum(dtype=np.int32, out=packed_counts)
        packed_counts -= self._counts
        packed_counts <<= _HALF
        packed_counts |= self._counts
        self._tallies[:, 0], self._tallies[:, 1] = packed_counts, packed_counts.take(
            self._after_one
        )
        weights = (
            self._outcomes.T[1:] * _MAX_PREDICTION_WEIGHT // self._outcomes.sum(axis=1)
        )
        units = ((1 << _SCALE_BITS) - weights.sum(axis=0)) // np.repeat(totals, 4)
        self._mixtures = [values.astype(np.int32) for values in (*weights, units)]

    def _guess(
        self, prev2: np.ndarray, prev1: np.ndarray, pred1: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the order-2 prediction and which of the lane's four weight sets applies."""
        slots, check_bits = _context_hash(prev2, prev1)
        entries = self._after_two.take(self._first_slot + slots) ^ check_bits
        hit_mask = entries - BLOCK_IDS >> _SIGN
        pred2 = self._tallies.take(self._first + (entries & hit_mask), axis=0)[
            ..., 0
        ].copy()
        return pred2, self._first_situation - hit_mask - hit_mask + (pred1 == pred2)


def encode_blocks(ids: np.ndarray) -> list[bytes]:
    """Encode ``ids`` in blocks of ``BLOCK_IDS``. All ids must be below ``ID_LIMIT``."""
    if not len(ids):
        return []
    if ids.max() >= ID_LIMIT:
        raise ValueError(f"Ids must be below {ID_LIMIT}")
    chunks = np.split(
        ids.astype(ID_TYPE, copy=False), range(BLOCK_IDS, len(ids), BLOCK_IDS)
    )
    symbols = np.zeros((len(chunks), len(chunks[0])), np.int16)
    id_to_symbol = np.empty(int(ids.max()) + 1, np.int16)
    alphabets = [
        sorted_ids[find_run_offsets(sorted_ids)[:-1]]
        for sorted_ids in map(np.sort, chunks)
    ]
    for lane, chunk, alphabet in zip(symbols, chunks, alphabets):
        id_to_symbol[alphabet] = np.arange(len(alphabet))
        lane[: len(chunk)] = id_to_symbol.take(chunk)
    codes = _encode_lanes(_compute_intervals(symbols, list(map(len, alphabets))))
    return [
        _serialize_block(_Block(zlib.crc32(chunk), len(chunk), alphabet, digits))
        for chunk, alphabet, digits in zip(chunks, alphabets, codes)
    ]


def decode_blocks(stored: Sequence[bytes]) -> np.ndarray:
    """Decode any blocks and concatenate their ids. Raise ``ValueError`` on a checksum mismatch."""
    blocks = list(map(_deserialize_block, stored))
    if not blocks:
        return np.empty(0, ID_TYPE)
    symbols = _decode_lanes(
        blocks, _ContextMixer([len(block.alphabet) for block in blocks])
    )
    chunks = [
        block.alphabet.take(lane[: block.size]) for block, lane in zip(blocks, symbols)
    ]
    if any(
        zlib.crc32(chunk) != block.ids_checksum for chunk, block in zip(chunks, blocks)
    ):
        raise ValueError("A block does not decode to the ids that were written")
    return np.concatenate(chunks)


def _context_hash(
    prev2: np.ndarray, prev1: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return an order-2 context's slot in its lane's hash table, and its check bits."""
    hashed = (prev2 << 12 | prev1) * _CONTEXT_HASH_MULTIPLIER
    return (hashed.view(np.uint32) >> 32 - _CONTEXT_BITS).view(
        np.int32
    ), hashed & 0xF000


def _iter_segments(num_steps: int) -> Iterator[tuple[int, int]]:
    return pairwise(
        [*[start for start in _SEGMENT_STARTS if start < num_steps], num_steps]
    )


def _compute_intervals(symbols: np.ndarray, alphabet_sizes: list[int]) -> np.ndarray:
    """Return the interval start and width of every lane's symbol at each step."""
    intervals = np.empty((symbols.shape[1], 2, len(symbols)), np.int32)
    for first_lane in range(0, len(symbols), _LANES_IN_CACHE):
        lanes = slice(first_lane, first_lane + _LANES_IN_CACHE)
        mixer = _ContextMixer(alphabet_sizes[lanes])
        history = np.pad(symbols[lanes], ((0, 0), (2, 0))).astype(np.int32)
        for start, stop in _iter_segments(symbols.shape[1]):
            segment = history[:, start : stop + 2]
            packed_counts, pred1 = mixer.look_up(segment[:, 1:])
            mixture = mixer.predict(
                segment[:, :-2], segment[:, 1:-1], pred1[:, :-1].copy()
            )
            starts, widths = mixture.interval(packed_counts[:, 1:].copy())
            intervals[start:stop, 0, lanes], intervals[start:stop, 1, lanes] = (
                starts.T,
                widths.T,
            )
            if stop < symbols.shape[1]:
                mixer.learn(segment)
    return intervals


def _encode_lanes(intervals: np.ndarray) -> list[np.ndarray]:
    """Range-encode each lane into 32-bit digits, deferring carry propagation until the end."""
    lanes = np.arange(intervals.shape[2])
    low, range_size = np.zeros_like(lanes), np.full_like(lanes, _FULL_RANGE)
    digit_counts, emitted = np.zeros_like(lanes), []

    def emit_digit(lane_indices: np.ndarray) -> None:
        lows = low[lane_indices]
        emitted.append((lane_indices, lows >> _MIN_RANGE_BITS))
        low[lane_indices] = (lows & _MIN_RANGE - 1) << 32
        digit_counts[lane_indices] += 1

    for start, width in intervals:
        range_size >>= _SCALE_BITS
        low += range_size * start
        range_size *= width
        renorm_lanes = (range_size < _MIN_RANGE).nonzero()[0]
        range_size[renorm_lanes] <<= 32
        emit_digit(renorm_lanes)
    emit_digit(lanes)
    emit_digit(lanes)

    offsets = sizes_to_offsets(digit_counts)
    digits = np.empty(offsets[-1], np.int64)
    cursors = offsets[:-1].copy()
    for lane_indices, values in emitted:
        digits[cursors[lane_indices]] = values
        cursors[lane_indices] += 1
    while len(carry_indices := np.flatnonzero(digits >> 32)):
        digits[carry_indices] -= 1 << 32
        digits[carry_indices - 1] += 1
    return np.split(digits.astype(ID_TYPE), offsets[1:-1])


def _decode_lanes(blocks: list[_Block], mixer: _ContextMixer) -> np.ndarray:
    """Decode each block's symbols. Short blocks decode past their end; the excess can be ignored."""
    digits = np.concatenate([block.digits for block in blocks])
    cursors = sizes_to_offsets([len(block.digits) for block in blocks])[:-1]
    code = (
        digits[cursors].astype(np.int64) << _MIN_RANGE_BITS | digits[cursors + 1] >> 2
    )
    # The initial 62-bit read ends two bits short of a digit boundary, so realign all later reads.
    next_digits = np.append(
        digits[1:-1] << _MIN_RANGE_BITS | digits[2:] >> 2, digits[-1:]
    )
    range_size = np.full_like(code, _FULL_RANGE)
    num_steps = max(block.size for block in blocks)
    history = np.zeros((len(blocks), num_steps + 2), np.int16)
    prev2 = prev1 = np.zeros((len(blocks), 1), np.int32)
    for segment_start, segment_stop in _iter_segments(num_steps):
        segment = np.empty((segment_stop - segment_start, len(blocks), 1), np.int16)
        _, pred1 = mixer.look_up(prev1)
        for symbols in segment:
            mixture = mixer.predict(prev2, prev1, pred1)
            range_size >>= _SCALE_BITS
            cum_counts = mixture.count_at(
                (code // range_size).astype(np.int32)[:, None]
            )
            prev2, prev1 = prev1, mixer.symbol_at(cum_counts)
            symbols[:] = prev1
            packed_counts, pred1 = mixer.look_up(prev1)
            start, width = mixture.interval(packed_counts)
            code -= range_size * start[:, 0]
            range_size *= width[:, 0]
            renorm_lanes = (range_size < _MIN_RANGE).nonzero()[0]
            read_pos = cursors[renorm_lanes]
            range_size[renorm_lanes] <<= 32
            code[renorm_lanes] = code[renorm_lanes] << 32 | next_digits.take(
                read_pos, mode="clip"
            )
            cursors[renorm_lanes] = read_pos + 1
        history[:, segment_start + 2 : segment_stop + 2] = segment[:, :, 0].T
        if segment_stop < num_steps:
            mixer.learn(history[:, segment_start : segment_stop + 2])
    return history[:, 2:]


def _serialize_block(block: _Block) -> bytes:
    """Serialize a block. The alphabet is delta-encoded, split into byte planes and compressed."""
    deltas = block.alphabet.copy()
    deltas[1:] -= block.alphabet[:-1]
    alphabet = pa.compress(
        deltas.view(np.uint8).reshape(-1, 4).T.tobytes(), "zstd", asbytes=True
    )
    header = struct.pack(
        _HEADER_FORMAT, block.ids_checksum, block.size, len(deltas), len(alphabet)
    )
    body = header + alphabet + block.digits.tobytes()
    return struct.pack("<I", zlib.crc32(body)) + body


def _deserialize_block(stored: bytes) -> _Block:
    checksum, body = stored[:4], stored[4:]
    if not body or checksum != struct.pack("<I", zlib.crc32(body)):
        raise ValueError("A block does not match its checksum")
    ids_checksum, size, alphabet_size, alphabet_bytes = struct.unpack_from(
        _HEADER_FORMAT, body
    )
    payload = body[struct.calcsize(_HEADER_FORMAT) :]
    planes = np.frombuffer(
        pa.decompress(payload[:alphabet_bytes], 4 * alphabet_size, "zstd"), np.uint8
    )
    alphabet = np.frombuffer(planes.reshape(4, -1).T.tobytes(), ID_TYPE).cumsum(
        dtype=ID_TYPE
    )
    return _Block(
        ids_checksum, size, alphabet, np.frombuffer(payload[alphabet_bytes:], ID_TYPE)
    )
