"""Detect and collapse periodic runs in text using online sparse dynamic programming on diagonals.

A *run* is a maximal span of words that repeats with a minimal period. In the text's self-comparison
matrix, a run appears as a contiguous *diagonal* of matches whose lag equals the period. Words are
scanned left to right: earlier occurrences of a word open diagonals, each further match extends
them, and a diagonal is emitted as a run as soon as it ends, provided it is long enough.

A run requires many consecutive matches, so occurrences are indexed by the n-gram ending at each
word. Larger lags require more matches and are scanned with longer n-grams. This misses no runs and
keeps the cost per word from growing with text length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.batches import (
    sizes_to_offsets,
    per_text,
    split_words,
    with_updated_text,
)
from skyledger.llm.bloom import scramble

_MAX_PERIOD_IN_CONTEXTS = 32
_RUN_TYPE = pa.struct({"start": pa.int64(), "length": pa.int64(), "period": pa.int64()})
_RESULT_SCHEMA = "runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"


class Run(NamedTuple):
    """A span of ``length`` words, beginning at index ``start``, that repeats every ``period`` words."""

    start: int
    length: int
    period: int


@dataclass(frozen=True)
class RunThresholds:
    """Minimum size of a run: ``min_length`` words and ``min_repeats`` full periods."""

    min_length: int = 24
    min_repeats: int = 3

    def __post_init__(self):
        if self.min_length < 1 or self.min_repeats < 2:
            raise ValueError("A run needs at least one word and two repeats")

    def matches_needed(self, lag: int) -> int:
        """Return the number of consecutive matches at ``lag`` required to form a run."""
        return max(self.min_length, self.min_repeats * lag) - lag

    def sweeps(self, words: int) -> Iterator[tuple[int, int]]:
        """Yield the n-gram size and maximum lag of each pass over a text of length ``words``."""
        min_lag = 1
        while min_lag * self.min_repeats <= words:
            lags = range(min_lag, min_lag + self.min_length)
            ngram_size = min(map(self.matches_needed, lags))
            yield ngram_size, ngram_size * _MAX_PERIOD_IN_CONTEXTS
            min_lag = ngram_size * _MAX_PERIOD_IN_CONTEXTS + 1


DEFAULT_RUN_THRESHOLDS = RunThresholds()


def find_runs(text: Column, rule: RunThresholds = DEFAULT_RUN_THRESHOLDS) -> Column:
    """Return a struct of the text's ``runs``, sorted by start and period, and its ``collapsed`` form.

    Words are split on ASCII whitespace and compared exactly. Collapsing drops every word that falls
    after the first period of any run and joins the rest with single spaces. Null or empty text has
    no runs and collapses to an empty string. Even very long texts are searched in full, for all
    periods.
    """
    return per_text(partial(findings, rule), _RESULT_SCHEMA, text)


def collapse_runs(
    docs: DataFrame, rule: RunThresholds = DEFAULT_RUN_THRESHOLDS
) -> DataFrame:
    """Collapse each run in ``text`` to a single period and update ``n_chars`` if present.

    All rows are preserved, including duplicates. Rows with no runs or null text are unchanged.
    """
    result = find_runs(docs["text"], rule)
    return with_updated_text(
        docs, F.when(F.size(result["runs"]) > 0, result["collapsed"])
    )


def findings(rule: RunThresholds, texts: pa.Array) -> pa.Array:
    """Compute the :func:`find_runs` result for one batch of texts."""
    words = split_words(texts)
    offsets = sizes_to_offsets(np.bincount(words.owners, minlength=len(texts)))
    runs_by_text = [set() for _ in range(len(texts))]
    for ngram_size, max_lag in rule.sweeps(np.diff(offsets).max(initial=0)):
        lags = _lags_to_previous(words.codes, ngram_size)
        pos_in_text = np.arange(len(lags)) - offsets[words.owners]
        lags[lags > np.minimum(max_lag, pos_in_text + 1 - ngram_size)] = 0
        for row in np.unique(words.owners[lags > 0]).tolist():
            span = slice(offsets[row], offsets[row + 1])
            runs_by_text[row].update(
                _scan_runs(
                    words.codes[span].tolist(), lags[span], ngram_size, max_lag, rule
                )
            )

    keep_mask = np.ones(len(words.codes), bool)
    for offset, runs in zip(offsets.tolist(), runs_by_text):
        for start, length, period in runs:
            keep_mask[offset + start + period : offset + start + length] = False
    collapsed_words = pa.LargeListArray.from_arrays(
        sizes_to_offsets(keep_mask)[offsets],
        words.distinct.cast(pa.string()).take(words.codes[keep_mask]),
    )
    sorted_runs = [
        sorted(runs, key=lambda run: (run.start, run.period)) for runs in runs_by_text
    ]
    columns = [
        pa.array(sorted_runs, pa.list_(_RUN_TYPE)),
        pc.binary_join(collapsed_words, " "),
    ]
    return pa.StructArray.from_arrays(columns, ["runs", "collapsed"])


def _lags_to_previous(codes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Return each word's distance to the previous position with the same n-gram hash, or 0 if none.

    Hash matches are only candidates. The scan verifies them by comparing the actual words.
    """
    hashes, hashed_length = codes.astype(np.uint64), 1
    while hashed_length < ngram_size:
        step = min(hashed_length, ngram_size - hashed_length)
        hashes[step:] = scramble(hashes[:-step] + hashed_length) + hashes[step:]
        hashed_length += step
    sorted_keys = np.sort(
        scramble(hashes) << 32 | np.arange(len(codes), dtype=np.uint64)
    )
    repeats = np.flatnonzero(sorted_keys[1:] >> 32 == sorted_keys[:-1] >> 32)
    lags = np.zeros(len(codes), np.int64)
    lags[sorted_keys[repeats + 1] & 0xFFFFFFFF] = (
        sorted_keys[repeats + 1] - sorted_keys[repeats]
    )
    return lags


def _scan_runs(
    words: list[int],
    lags: np.ndarray,
    ngram_size: int,
    max_lag: int,
    rule: RunThresholds,
) -> Iterator[Run]:
    """Yield runs with a period up to ``max_lag`` and at least ``ngram_size`` matches, as they end.

    A run cannot have a shorter period across two of its own periods (Fine and Wilf, 1965). So while
    every open diagonal keeps matching, only occurrences closer than the smallest open lag are
    checked. If runs require at least three repeats, the closely spaced occurrences of an n-gram
    that is itself periodic are skipped too. A run deferred for either reason can still be opened at
    a later word.
    """
    max_lag = min(max_lag, len(words) // rule.min_repeats)
    has_previous = np.append(lags > 0, False)
    positions = np.flatnonzero(has_previous | np.roll(has_previous, 1))
    # Append an end-of-text sentinel that matches no other word.
    words, lags = [*words, -1], [*lags.tolist(), 0]
    diagonals: dict[int, int] = {}
    is_periodic = False
    for pos in positions.tolist():
        word, extended = words[pos], {}
        for lag, matches in diagonals.items():
            if words[pos - lag] == word:
                extended[lag] = matches + 1
            elif matches >= rule.matches_needed(lag):
                yield Run(pos - matches - lag, matches + lag, lag)
        can_prune = not is_periodic and 0 < len(extended) == len(diagonals)
        lag_limit = min(extended) - 1 if can_prune else max_lag
        diagonals, lag, is_periodic = extended, 0, False
        while (
            not is_periodic
            and (gap := lags[pos - lag])
            and (lag := lag + gap) <= lag_limit
        ):
            if lag not in diagonals and not _is_period_multiple(lag, diagonals):
                if (matches := _matches_up_to(words, pos, lag)) >= ngram_size:
                    diagonals[lag] = matches
            if 2 * gap <= ngram_size and rule.min_repeats > 2:
                is_periodic = (
                    gap in diagonals
                    or gap + _matches_up_to(words, pos, gap) >= ngram_size
                )


def _is_period_multiple(lag: int, diagonals: dict[int, int]) -> bool:
    """Return whether ``lag`` is a multiple of an open diagonal's period and lies within its span."""
    return any(
        lag % period == 0 and lag <= period + matches
        for period, matches in diagonals.items()
    )


def _matches_up_to(words: list[int], place: int, lag: int) -> int:
    pos = place
    while pos >= lag and words[pos] == words[pos - lag]:
        pos -= 1
    return place - pos
