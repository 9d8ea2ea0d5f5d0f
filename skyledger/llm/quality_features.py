"""Features for the quality classifier: rates of character classes, word classes and repetition.

No feature depends on a language-specific word list. All are vectorized over a batch of whole texts,
and spelling-based features are computed only once per distinct word.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from skyledger.llm.batches import TokenizedTexts, get_bytes_and_offsets, split_words
from skyledger.llm.bloom import scramble

# ASCII character classes.
_CHARACTER_CLASSES = {
    "digits": "0123456789",
    "stops": ".",
    "pauses": ",;:",
    "exclamations": "!?",
    "brackets": "()[]{}<>",
    "symbols": "#$%&*+/=@\\^_`|~",
}
_EDGE_PUNCTUATION = ".,;:!?\"'()¡¿«»„“”‘’…"
_SHORT_WORD, _LONG_WORD = 3, 20
# Count repeats within a sliding window of words so that their rate does not grow with text length.
_WORD_WINDOW, _PHRASE_WINDOW = 30, 1000

FEATURES = (
    "words",
    "word_length",
    "brevity",
    *_CHARACTER_CLASSES,
    "line_ends",
    "other_than_letters",
    "in_capitals",
    "capitalised",
    "short_words",
    "long_words",
    "repeated_words",
    "repeated_phrases",
)


def features(texts: pa.Array) -> np.ndarray:
    """Return one row of ``FEATURES`` per text, with all zeros for texts that have no words.

    Sizes are log-transformed and rates are square-root-transformed to stabilise their variance.
    """
    words = split_words(texts)
    word_counts = np.bincount(words.owners, minlength=len(texts))

    def compute_word_rate(selector: np.ndarray) -> np.ndarray:
        return np.bincount(words.owners[selector], minlength=len(texts)) / np.maximum(
            word_counts, 1
        )

    data, offsets = get_bytes_and_offsets(texts)
    *char_counts, newline_counts = _count_characters(
        data, offsets, [*_CHARACTER_CLASSES.values(), "\n"]
    )
    rates = [
        1 / np.maximum(word_counts, 1),
        *[counts / np.maximum(np.diff(offsets), 1) for counts in char_counts],
        newline_counts / np.maximum(word_counts, 1),
        *[
            compute_word_rate(np.asarray(mask)[words.codes])
            for mask in _classify_words(words.distinct)
        ],
        compute_word_rate(_find_repeated_ngrams(words, 1, _WORD_WINDOW)),
        compute_word_rate(_find_repeated_ngrams(words, 4, _PHRASE_WINDOW)),
    ]
    word_length = pc.utf8_length(texts).to_numpy() / np.maximum(word_counts, 1)
    columns = [np.log1p(word_counts), np.log1p(word_length), *np.sqrt(rates)]
    return (np.column_stack(columns) * (word_counts > 0)[:, None]).astype(np.float32)


def _count_characters(
    data: np.ndarray, offsets: np.ndarray, classes: list[str]
) -> list[np.ndarray]:
    """Return the per-text byte counts for each character class."""
    byte_to_class = bytearray(256)
    for class_id, chars in enumerate(classes, 1):
        for byte in chars.encode():
            byte_to_class[byte] = class_id
    class_ids = np.frombuffer(data.tobytes().translate(byte_to_class), np.uint8)
    positions = np.flatnonzero(class_ids > 0)
    matched_ids = class_ids[positions]
    return [
        np.diff(np.searchsorted(positions[matched_ids == i + 1], offsets))
        for i in range(len(classes))
    ]


def _classify_words(distinct_words: pa.Array) -> list[pa.Array]:
    trimmed = pc.utf8_trim(distinct_words, _EDGE_PUNCTUATION)
    lengths = pc.utf8_length(trimmed)
    return [
        pc.invert(pc.utf8_is_alpha(trimmed)),
        pc.and_(pc.utf8_is_upper(trimmed), pc.greater(lengths, 1)),
        pc.utf8_is_title(trimmed),
        pc.less_equal(lengths, _SHORT_WORD),
        pc.greater(lengths, _LONG_WORD),
    ]


def _find_repeated_ngrams(
    words: TokenizedTexts, ngram_size: int, window: int
) -> np.ndarray:
    """Return positions of n-grams also seen up to ``window`` words earlier in the same text."""
    positions = np.flatnonzero(
        words.owners[ngram_size - 1 :] == words.owners[: 1 - ngram_size or None]
    )
    hashes = words.codes[positions].astype(np.uint64)
    for offset in range(1, ngram_size):
        hashes = scramble(hashes) + words.codes[positions + offset].astype(np.uint64)
    order = positions[np.argsort(hashes, kind="stable")]
    earlier, later = order[:-1], order[1:]
    in_window = np.flatnonzero((later > earlier) & (later - earlier <= window))
    earlier = earlier[in_window]
    later = later[in_window]
    is_repeat = words.owners[earlier] == words.owners[later]
    for offset in range(ngram_size):
        is_repeat &= words.codes[earlier + offset] == words.codes[later + offset]
    return later[is_repeat]
