"""Dense features for the toxicity model, vectorized over a chunk of whole texts.

A *term* is a deobfuscated word or its first few letters, written ``stem-``. Stems let a lexicon
learned from few documents cover inflections and compounds. Lexicon features are max-pooled over a
text's *passages*, so that no amount of benign text can dilute a toxic passage.
"""

from __future__ import annotations

import re
import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from skyledger.llm.batches import (
    TokenizedTexts,
    sizes_to_offsets,
    find_run_offsets,
    split_words,
)

# Second-person pronouns in English, German, French and Spanish.
_SECOND_PERSON = """
    you your yours yourself yourselves you're u ur
    du dich dir dein deine ihr euch euer
    tu toi ton tes vous votre vos
    tú tus usted ustedes vosotros contigo
""".split()
_CONTEXT_WINDOW_WORDS = 4
_PASSAGE_WORDS = 256
_STEM_LENGTHS = (5, 7)

_EDGE_PUNCTUATION = (
    "".join(sorted(set(string.punctuation) - set("@$"))) + "¡¿«»„“”‘’…–—"
)
# Map leetspeak characters to letters, and remove separators inserted to break up a word.
_LEETSPEAK_TABLE = str.maketrans("013457@$!", "oieastasi", "*._-")
_OBFUSCATION_PATTERN = r"\pL[0-9@$!*._]+\pL|^[013457@$]\pL{3}|\pL{3}[013457]$"
_REPEATED_LETTER_PATTERN = "|".join(letter * 3 for letter in string.ascii_lowercase)


class TermMatches(NamedTuple):
    """Lexicon matches with one entry per (text, passage, term), sorted in that order."""

    owners: np.ndarray
    passages: np.ndarray
    terms: np.ndarray
    counts: np.ndarray
    aimed: np.ndarray
    disguised: np.ndarray

    def per_text(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (text index, term id) pairs as two arrays."""
        pairs = np.sort(self.owners << 32 | self.terms)
        pairs = pairs[find_run_offsets(pairs)[:-1]]
        return pairs >> 32, pairs & 0xFFFFFFFF


class TokenizedChunk:
    """A chunk of texts split into words and terms."""

    def __init__(self, texts: pa.Array):
        self.size = len(texts)
        self.words: TokenizedTexts = split_words(texts)
        self._word_counts = np.bincount(self.words.owners, minlength=self.size)
        lowercased = pc.utf8_lower(self.words.distinct)
        self._bare = pc.utf8_rtrim(
            pc.utf8_ltrim(lowercased, _EDGE_PUNCTUATION), _EDGE_PUNCTUATION + "@$"
        )
        is_obfuscated = pc.match_substring_regex(
            self._bare, f"{_OBFUSCATION_PATTERN}|{_REPEATED_LETTER_PATTERN}"
        )
        normalized = [
            _deobfuscate(word) for word in self._bare.filter(is_obfuscated).to_pylist()
        ]
        normalized = pc.replace_with_mask(
            self._bare, is_obfuscated, pa.array(normalized, self._bare.type)
        )
        self._is_disguised = np.asarray(is_obfuscated)
        self._plain = normalized.dictionary_encode()

    def all_hits(self) -> tuple[pa.Array, TermMatches]:
        """Return all distinct terms in the chunk and their matches, as in :meth:`hits`."""
        terms = pa.concat_arrays(self._forms()).dictionary_encode()
        return terms.dictionary, self._hits(terms.indices)

    def hits(self, lexicon: pa.Array) -> TermMatches:
        """Count each lexicon term's matches: in total, near a second-person pronoun, and obfuscated."""
        return self._hits(pc.index_in(pa.concat_arrays(self._forms()), lexicon))

    def style(self) -> np.ndarray:
        """Return the style features of each text.

        These are the word count, then the per-word rates of second-person pronouns, capitalization,
        punctuation and obfuscation.
        """
        raw_words = self.words.distinct
        word_features = [
            self._is_second_person(),
            pc.and_(
                pc.utf8_is_upper(raw_words), pc.greater(pc.utf8_length(self._bare), 1)
            ),
            pc.utf8_is_title(raw_words),
            pc.count_substring(raw_words, "!"),
            pc.count_substring(raw_words, "?"),
            pc.subtract(pc.utf8_length(raw_words), pc.utf8_length(self._bare)),
            self._is_disguised,
        ]
        rates = [
            self._sum(values) / np.maximum(self._word_counts, 1)
            for values in word_features
        ]
        return np.column_stack([self._word_counts, *rates])

    def _sum(self, word_values: pa.Array | np.ndarray) -> np.ndarray:
        values = np.asarray(word_values).take(self.words.codes)
        nonzero = np.flatnonzero(values)
        return np.bincount(self.words.owners[nonzero], values[nonzero], self.size)

    def _is_second_person(self) -> np.ndarray:
        return np.asarray(
            pc.is_in(self._bare, pa.array(_SECOND_PERSON, self._bare.type))
        )

    def _forms(self) -> list[pa.Array]:
        """Return the distinct normalized words, then their stems; null where a word is too short."""
        words = self._plain.dictionary
        lengths = pc.utf8_length(words)
        stems = [
            pc.if_else(
                pc.greater(lengths, n),
                pc.utf8_replace_slice(words, n, 2**31, "-"),
                None,
            )
            for n in _STEM_LENGTHS
        ]
        return [pc.if_else(pc.greater(lengths, 0), words, None), *stems]

    def _hits(self, term_ids_by_form: pa.Array) -> TermMatches:
        term_ids = (
            term_ids_by_form.fill_null(-1)
            .to_numpy()
            .reshape(1 + len(_STEM_LENGTHS), -1)
        )
        term_ids = term_ids[:, self._plain.indices.to_numpy()]
        positions = np.flatnonzero((term_ids >= 0).any(axis=0).take(self.words.codes))
        term_ids = term_ids[:, self.words.codes[positions]]
        positions = np.broadcast_to(positions, term_ids.shape)[term_ids >= 0]
        term_ids = term_ids[term_ids >= 0]
        text_indices = self.words.owners[positions]
        passage_counts = _count_passages(self._word_counts)
        positions_in_text = (
            positions - sizes_to_offsets(self._word_counts)[text_indices]
        )
        passages = (
            positions_in_text
            * passage_counts[text_indices]
            // self._word_counts[text_indices]
        )
        keys = (
            sizes_to_offsets(passage_counts)[text_indices] + passages << 32 | term_ids
        )
        _, first_indices, group_ids = np.unique(
            keys, return_index=True, return_inverse=True
        )
        masks = [
            None,
            self._is_aimed()[positions],
            self._is_disguised[self.words.codes[positions]],
        ]
        match_counts = [np.bincount(group_ids, mask) for mask in masks]
        return TermMatches(
            text_indices[first_indices],
            passages[first_indices],
            term_ids[first_indices],
            *match_counts,
        )

    def _is_aimed(self) -> np.ndarray:
        """Flag the words within the context window of a second-person pronoun in the same text."""
        text_indices = self.words.owners
        pronoun_positions = np.flatnonzero(
            self._is_second_person().take(self.words.codes)
        )[:, None]
        windows = (
            pronoun_positions
            + np.arange(-_CONTEXT_WINDOW_WORDS, _CONTEXT_WINDOW_WORDS + 1)
        ).clip(0, len(text_indices) - 1)
        is_near_pronoun = np.zeros(len(text_indices), bool)
        is_near_pronoun[
            windows[text_indices[windows] == text_indices[pronoun_positions]]
        ] = True
        return is_near_pronoun


def build_dense_features(
    style: np.ndarray, matches: TermMatches, lexicons: np.ndarray
) -> np.ndarray:
    """Max-pool the features of each lexicon (a row of term weights) over passages, then add style."""
    has_weight = lexicons.any(axis=0)[matches.terms]
    matches = TermMatches(*[field[has_weight] for field in matches])
    passage_counts = _count_passages(style[:, 0].astype(np.int64))
    offsets = sizes_to_offsets(passage_counts)
    words_per_passage = np.maximum(style[:, 0] / passage_counts, 1)
    passage_indices = offsets[matches.owners] + matches.passages
    columns = []
    for weights in lexicons[:, matches.terms]:
        max_weight = np.zeros(offsets[-1])
        np.maximum.at(max_weight, passage_indices, weights)
        distinct_weight, total_weight, targeted_weight, obfuscated_weight = (
            np.bincount(passage_indices, weights * counts, offsets[-1])
            for counts in (1, matches.counts, matches.aimed, matches.disguised)
        )
        density = total_weight / np.repeat(words_per_passage, passage_counts)
        columns += [
            density,
            distinct_weight,
            max_weight,
            distinct_weight - max_weight,
            targeted_weight,
            obfuscated_weight,
        ]
    max_pooled = np.maximum.reduceat(np.column_stack(columns), offsets[:-1])
    return np.column_stack([max_pooled, words_per_passage, style[:, 1:]])


def _count_passages(word_counts: np.ndarray) -> np.ndarray:
    """Return the number of equal-length passages that each text is split into."""
    return np.maximum(1, -(-word_counts // _PASSAGE_WORDS))


def _deobfuscate(word: str) -> str:
    return re.sub(r"(.)\1{2,}", r"\1", word.translate(_LEETSPEAK_TABLE))
