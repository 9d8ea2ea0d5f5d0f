"""Detect credentials in text using regex rules and character-level Markov models.

One Markov chain models random strings; the other models the words, numbers and identifiers of
ordinary text. A long run of key characters is flagged if any substring is much more likely under
the first. This detects key formats no rule covers without flagging long names, paths and numbers.
"""

from __future__ import annotations

import re
import string
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.llm.batches import (
    sizes_to_offsets,
    broadcast,
    get_bytes_and_offsets,
    per_text,
    sanitize_text,
    with_updated_text,
)
from skyledger.llm.sampling import bounded_sample


class _SecretRule(NamedTuple):
    """A regex rule whose last group captures the secret. ``hint`` is a cheaper pre-filter regex."""

    kind: str
    pattern: str
    shortest: int
    hint: str


_ASSIGNMENT_PATTERN = (
    r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
)
_RULES = (
    _SecretRule(
        "assign", _ASSIGNMENT_PATTERN + r"([A-Za-z0-9+/_.=-]+)", 8, _ASSIGNMENT_PATTERN
    ),
    _SecretRule("access", r"(AKIA[A-Z0-9]+)", 16, "AKIA"),
    _SecretRule("hex", r"([0-9a-f]{32,})", 32, "[0-9a-f]{32}"),
)
RANDOM_KIND = "random"
SECRET_KINDS = (*[rule.kind for rule in _RULES], RANDOM_KIND)

_CHARACTER_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    "+/_-",
)
_KEY_CHARACTERS = "".join(_CHARACTER_CLASSES)
_BYTE_TO_STATE = bytes(_KEY_CHARACTERS.find(chr(byte)) + 1 for byte in range(256))
_SPAN_TYPE = pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
# Scores are integer millibits so that sums do not depend on how texts are batched.
_MILLIBITS_PER_BIT = 1000

# Common identifier words, to supplement corpora that contain little source code.
_CODE_WORDS = """
    abstract account action adapter address application array async attribute authentication
    background buffer builder button cache callback change check child class client column command
    component configuration connection content context controller count create current data default
    delete development dialog directory document download element error event exception execute
    export factory field file filter format function get global group handler header http image
    implementation index information input instance interface item java json key layout length
    library list listener load local manager maximum message method model module name network
    number object option output package parameter path project property provider public query queue
    read record request resource response result return schema search server service session
    settings size source state status storage string style system table template test thread time
    type update user util value version view window work
""".split()


@dataclass(frozen=True)
class SecretScanner:
    """Detects secrets in text using the regex rules and the trained Markov models.

    ``ratios`` holds the log-likelihood ratio of each transition between key characters. A run of at
    least ``shortest`` key characters is flagged if any substring scores at least ``bits`` bits.
    """

    ratios: np.ndarray
    shortest: int = 16
    bits: float = 20.0

    def spans(
        self, texts: pa.Array, with_names: bool = True
    ) -> list[list[tuple[str, int, int]]]:
        """Return each text's ``(kind, start, end)`` spans, with offsets in code points.

        Spans are sorted by start, then in ``SECRET_KINDS`` order. An assignment's span starts at
        its name if ``with_names`` is true, and at the secret value otherwise.
        """
        row_spans = [[] for _ in range(len(texts))]
        for rule in _RULES:
            for row in np.flatnonzero(pc.match_substring_regex(texts, rule.hint)):
                matches = re.finditer(rule.pattern, texts[row].as_py(), re.ASCII)
                row_spans[row] += [
                    (rule.kind, *match.span(0 if with_names else match.lastindex))
                    for match in matches
                    if len(match[match.lastindex]) >= rule.shortest
                ]
        for row, spans in self._random_spans(texts).items():
            covered = np.zeros(spans[-1][1], bool)
            for _, start, end in row_spans[row]:
                covered[start:end] = True
            row_spans[row] += [
                (RANDOM_KIND, a, b) for a, b in spans if not covered[a:b].all()
            ]
        return [sorted(spans, key=lambda span: span[1]) for spans in row_spans]

    def _random_spans(self, texts: pa.Array) -> dict[int, list[list[int]]]:
        data, offsets = get_bytes_and_offsets(texts)
        states = np.frombuffer(data.tobytes().translate(_BYTE_TO_STATE), np.uint8)
        is_boundary = np.diff(states > 0, prepend=False, append=False)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        long_runs = np.flatnonzero(np.diff(boundaries) >= self.shortest)
        long_runs = long_runs[states[boundaries[long_runs]] > 0]
        runs = np.column_stack([boundaries[long_runs], boundaries[long_runs + 1]])
        runs = runs[
            self._best_stretches(states, runs) >= self.bits * _MILLIBITS_PER_BIT
        ]

        rows = np.searchsorted(offsets, runs[:, 0], side="right") - 1
        spans = {}
        for row in np.unique(rows).tolist():
            char_offsets = np.flatnonzero(
                data[offsets[row] : offsets[row + 1]] & 0xC0 != 0x80
            )
            spans[row] = np.searchsorted(
                char_offsets, runs[rows == row] - offsets[row]
            ).tolist()
        return spans

    def _best_stretches(self, states: np.ndarray, runs: np.ndarray) -> np.ndarray:
        """Return the maximum subarray sum of the transition scores in each run."""
        sizes = runs[:, 1] - runs[:, 0]
        run_starts = sizes_to_offsets(sizes)[:-1]
        positions = np.arange(sizes.sum()) + np.repeat(runs[:, 0] - run_starts, sizes)
        scores = self.ratios[states[positions - 1], states[positions]]
        # A penalty larger than any accumulated score stops a subarray from crossing into the next run.
        scores[run_starts] = -np.abs(scores).sum()
        prefix_sums = scores.cumsum()
        return np.maximum.reduceat(
            prefix_sums - np.minimum.accumulate(prefix_sums), run_starts
        )


def train(samples: DataFrame) -> SecretScanner:
    """Fit both Markov chains to ``text`` labelled by ``is_secret``, ignoring rows with nulls.

    Transitions are counted in Spark, so at most 2 x 66 x 66 counts are collected to the driver.
    """
    bigrams = F.regexp_extract_all(
        "text", F.lit(f"(?=([{re.escape(_KEY_CHARACTERS)}]{{2}}))")
    )
    transitions = samples.filter("is_secret IS NOT NULL").select(
        "is_secret", F.explode(bigrams).alias("step")
    )
    counts = np.zeros((2, len(_KEY_CHARACTERS), len(_KEY_CHARACTERS)))
    for is_secret, bigram, count in (
        transitions.groupBy("is_secret", "step").count().collect()
    ):
        counts[int(is_secret), *map(_KEY_CHARACTERS.index, bigram)] = count
    ratios = (
        np.log2(
            _estimate_transition_probs(counts[1])
            / _estimate_transition_probs(counts[0])
        )
        * _MILLIBITS_PER_BIT
    )
    return SecretScanner(np.pad(ratios.round().astype(np.int64), (1, 0)))


def generate_labelled_samples(docs: DataFrame, max_words: int = 40_000) -> DataFrame:
    """Generate training samples for a corpus that has no labelled secrets.

    Negatives are up to ``max_words`` corpus words (sampled by hash, at most one per text), common
    source code words, and synthetic identifiers, numbers and separator lines. Positives are hash
    digests encoded in common key alphabets.
    """
    spark = docs.sparkSession
    hashed = docs.select(
        F.xxhash64("text").alias("draw"), sanitize_text().cast("binary").alias("raw")
    )
    snippet = F.substring("raw", F.pmod("draw", F.length("raw") + 1), 80).cast("string")
    word = F.regexp_extract(
        F.make_valid_utf8(snippet), r"\s([A-Za-z][a-z]{1,23})[\s.,]", 1
    )
    corpus_words = hashed.select("draw", F.lower(word).alias("word")).distinct()
    code_words = spark.range(40).select(
        "id", F.explode(F.lit(_CODE_WORDS)).alias("word")
    )
    hash_window = Window.partitionBy(F.pmod("draw", F.lit(256))).orderBy("draw", "word")
    words = (
        bounded_sample(corpus_words, F.col("draw"), max_words, docs.count())
        .filter("word != ''")
        .union(code_words.select(F.xxhash64("id", "word"), "word"))
        .withColumn("other", F.lag("word", 1, "id").over(hash_window))
    )
    negatives = words.select(F.explode(_generate_non_secret_strings()), F.lit(False))
    positives = spark.range(3000).select(
        F.explode(_generate_random_strings()), F.lit(True)
    )
    return negatives.union(positives).toDF("text", "is_secret")


def find_secret_spans(
    spark: SparkSession, scanner: SecretScanner, text: Column
) -> Column:
    """Return all secrets in the full text as a non-null array of ``(kind, start, end)`` structs.

    Spans of different kinds may overlap. The Markov models only add spans that the regex rules
    have not fully covered.
    """
    scanner_bc = broadcast(spark, scanner)
    return per_text(
        lambda texts: pa.array(scanner_bc.value.spans(texts), pa.list_(_SPAN_TYPE)),
        "array<struct<kind: string, start: bigint, end: bigint>>",
        text,
    )


def redact(
    docs: DataFrame, scanner: SecretScanner, placeholder: str = "[REDACTED]"
) -> DataFrame:
    """Replace each secret in ``text`` with ``placeholder`` and update ``n_chars`` if present.

    No rows are dropped. Rows without secrets, including null texts, are unchanged. Only the value
    of an assignment is redacted, not its name. Very long texts are scanned in full.
    """
    scanner_bc = broadcast(docs.sparkSession, scanner)

    def redact_batch(texts: pa.Array) -> pa.Array:
        scanned = zip(texts, scanner_bc.value.spans(texts, with_names=False))
        redacted = [
            _mask_spans(t.as_py(), spans, placeholder) if spans else None
            for t, spans in scanned
        ]
        return pa.array(redacted, pa.string())

    return with_updated_text(docs, per_text(redact_batch, "string", docs["text"]))


def _mask_spans(text: str, spans: list[tuple[str, int, int]], placeholder: str) -> str:
    parts, cursor = [], 0
    for _, start, end in spans:
        if start >= cursor:
            parts += [text[cursor:start], placeholder]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def _estimate_transition_probs(counts: np.ndarray) -> np.ndarray:
    """Estimate transition probabilities, smoothed towards a character-class-level prior."""
    class_sizes = list(map(len, _CHARACTER_CLASSES))
    membership = np.repeat(np.eye(len(class_sizes)), class_sizes, axis=0)
    class_counts = membership.T @ counts @ membership + 1
    class_prior = membership @ (
        class_counts / class_counts.sum(1, keepdims=True) / class_sizes
    )
    prior_weight = 0.25 * counts.sum(1, keepdims=True) + 50
    smoothed = counts + prior_weight * (class_prior @ membership.T)
    return smoothed / smoothed.sum(1, keepdims=True)


def _generate_non_secret_strings() -> Column:
    """Return a word, two-word identifiers in common naming styles, and one less common format."""
    word, other_word = F.col("word"), F.col("other")
    digits = F.pmod("draw", F.lit(10**18)).cast("string")
    number = F.substring(digits, 1, 1 + F.length(other_word))
    rare_formats = [
        F.concat_ws("-", word, other_word, number),
        F.concat_ws("/", word, F.initcap(other_word)),
        F.concat_ws("/", word, number, other_word),
        F.concat(word, F.substring(number, 1, 2), F.initcap(other_word)),
        F.concat(word, F.upper(F.substring(other_word, 1, 3)), F.initcap(other_word)),
        F.concat_ws("-", number, F.reverse(number), F.substring(number, 2, 2)),
        F.concat_ws("_", F.initcap(word), F.initcap(other_word), number),
        F.concat(digits, F.reverse(digits)),
        F.concat_ws("+", word, other_word, F.lit("+++--+----+-______////")),
        F.repeat(
            F.substring(F.lit(_KEY_CHARACTERS), F.pmod("draw", F.lit(62)) + 1, 1), 6
        ),
    ]
    return F.array(
        word,
        F.concat(F.initcap(word), F.initcap(other_word)),
        F.concat_ws("_", word, other_word),
        F.upper(F.concat_ws("_", word, other_word)),
        F.get(F.array(*rare_formats), F.pmod(F.hash("draw"), F.lit(len(rare_formats)))),
    )


def _generate_random_strings() -> Column:
    digest = F.sha2(F.col("id").cast("string"), 384)
    base64 = F.base64(F.unhex(digest))
    alphanumeric = F.translate(base64, "+/", "")
    hexadecimal = F.substring(digest, 1, 40)
    return F.array(
        hexadecimal,
        F.upper(hexadecimal),
        base64,
        F.translate(F.reverse(base64), "+/", "-_"),
        F.upper(alphanumeric),
        F.lower(alphanumeric),
    )
