"""An n-gram language model whose counts are stored in log-frequency Bloom filters.

A text is tokenized into words, with ASCII letters lowercased, followed by an end token; the same
token is the context of the first word. Words and n-grams are keyed by 64-bit hashes. Every n-gram
in the training data is counted, so the model grows with the corpus and is sharded by key range.

The filters are broadcast to the workers through shared storage in multiple passes, each covering as
many shards as the size limit allows. Texts are scored in the last pass. For earlier passes, each
block of texts writes out its keys partitioned by pass, so no key is probed or read in more than one.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skyledger.llm import bloom
from skyledger.llm.batches import (
    Batches,
    sizes_to_offsets,
    broadcast,
    to_binary_array,
    replace_column,
    find_run_offsets,
    split_words,
    iter_text_chunks,
    sanitize_text,
)
from skyledger.session import (
    create_intermediate_dir,
    materialize,
    releasing_intermediates,
)
from skyledger.sources.objects import open_root, whole_file

# Unigram keys are even; higher-order n-gram keys are odd.
_END_TOKEN = 0
_KEYS_PER_FLUSH = 6_000_000
_SCORE_SCHEMA = "n_tokens bigint, n_known bigint, base_score double, score double"
_SHARD_BINARY_COLUMNS = ("filter", "words", "counts")
_SHARD_SCHEMA = "shard int, filter binary, words binary, counts binary, tokens bigint"
_LOOKUP_REQUEST_SCHEMA = "block string, first_shard int, keys binary"
_LOOKUP_RESPONSE_SCHEMA = "block string, first_shard int, levels binary, exact binary"

LookupResult = tuple[np.ndarray, np.ndarray]


class ModelStats(NamedTuple):
    """Model metadata that tasks need in addition to the shards."""

    order: int
    shard_count: int
    tokens: int
    distinct_tokens: int


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. ``shards`` holds a Bloom filter and exact unigram counts per key range."""

    totals: ModelStats
    shards: DataFrame


def train(
    docs: DataFrame, order: int = 2, text_bytes_per_shard: int = 24 << 20
) -> LanguageModel:
    """Count all n-grams up to ``order`` across all rows, including duplicates.

    Counts are pre-aggregated map-side, so a hot key is shuffled to its shard only once per flush.
    Each shard is then built in a separate task.
    """
    texts = docs.select(sanitize_text().alias("text"))
    total_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shard_count = total_bytes * max(1, order - 1) // text_bytes_per_shard + 1
    partial_counts = texts.mapInArrow(
        partial(_count_ngrams, order, shard_count),
        "shard int, keys binary, counts binary",
    )
    empty_shards = docs.sparkSession.range(shard_count).selectExpr(
        "int(id)", "X''", "X''"
    )
    by_shard = (
        partial_counts.union(empty_shards)
        .repartitionById(shard_count, "shard")
        .groupBy("shard")
    )
    shards = materialize(
        by_shard.applyInArrow(_build_shard, _SHARD_SCHEMA), "language-model"
    )
    tokens, key_bytes = shards.agg(F.sum("tokens"), F.sum(F.length("words"))).first()
    return LanguageModel(ModelStats(order, shard_count, tokens, key_bytes // 8), shards)


def score(
    docs: DataFrame, model: LanguageModel, max_broadcast_bytes: int = 256 << 20
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for each row.

    Both scores are log10 probabilities of the whole text: ``base_score`` uses exact unigram counts
    with add-0.5 smoothing, and ``score`` uses the n-gram model. An empty text consists of just the
    end token, and an empty model scores every text as 0. Long texts are not truncated.

    A worker holds at most ``max_broadcast_bytes`` of the model at a time, or one shard if that is
    larger. The limit does not affect the scores.
    """
    spark, stats = docs.sparkSession, model.totals
    texts = docs.select("doc_id", sanitize_text().alias("text"))
    *earlier_groups, last_group = _plan_shard_groups(model, max_broadcast_bytes)
    score_fn = partial(_score_texts, stats, broadcast(spark, last_group))
    if not earlier_groups:
        return replace_column(texts, "text", score_fn, _SCORE_SCHEMA)
    blocks = _materialize_blocks(texts)
    responses = _lookup_in_passes(blocks, stats, earlier_groups)
    by_block = responses.groupBy("block").cogroup(blocks.groupBy("block"))
    schema = StructType([texts.schema["doc_id"], *StructType.fromDDL(_SCORE_SCHEMA)])
    return by_block.applyInArrow(
        lambda results, block: _score_block(score_fn, results, block), schema
    )


@dataclass
class _ShardGroup:
    """A broadcast value that lazily loads the shards listed in ``numbers`` on each worker.

    Shard data moves between tasks through ``folder`` and never passes through the driver. If the
    folder is mounted locally, the files are memory-mapped so workers on a host share one copy.
    """

    folder: str
    numbers: range
    shard_count: int

    def look_up(self, sorted_keys: np.ndarray) -> list[LookupResult]:
        """Return the lookup results per shard. All keys must fall within this group's range."""
        shards, offsets = _split_keys_by_shard(sorted_keys, self.shard_count)
        keys_by_shard = zip(shards.tolist(), np.split(sorted_keys, offsets[1:-1]))
        return [
            _lookup_in_shard(self._shards[shard], keys) for shard, keys in keys_by_shard
        ]

    @cached_property
    def _shards(self) -> dict[int, dict[str, pa.Buffer]]:
        file_system, base_path = open_root(self.folder)
        open_file = (
            pa.memory_map
            if file_system.type_name == "local"
            else file_system.open_input_file
        )

        def read_file(name: str) -> pa.Buffer:
            with open_file(f"{base_path}/{name}") as file:
                return file.read_buffer()

        return {
            n: {column: read_file(f"{n}.{column}") for column in _SHARD_BINARY_COLUMNS}
            for n in self.numbers
        }


def _plan_shard_groups(model: LanguageModel, max_bytes: int) -> list[_ShardGroup]:
    folder = create_intermediate_dir(model.shards.sparkSession, "filters")
    shard_count = model.totals.shard_count
    shard_sizes = model.shards.mapInArrow(partial(_publish, folder), "size bigint")
    group_size = max(1, max_bytes // shard_sizes.agg(F.max("size")).first()[0])
    return [
        _ShardGroup(folder, range(shard_count)[n : n + group_size], shard_count)
        for n in range(0, shard_count, group_size)
    ]


def _publish(folder: str, batches: Batches) -> Batches:
    file_system, base_path = open_root(folder)
    for batch in batches:
        for row, shard in enumerate(batch["shard"].to_pylist()):
            buffers = {
                column: batch[column][row].as_buffer()
                for column in _SHARD_BINARY_COLUMNS
            }
            for column, buffer in buffers.items():
                with whole_file(file_system, f"{base_path}/{shard}.{column}") as stream:
                    stream.write(buffer)
            yield pa.record_batch(
                {"size": [sum(buffer.size for buffer in buffers.values())]}
            )


class _NGrams:
    """N-gram keys for a batch of texts. ``keys[n - 1, 1 + i]`` is the n-gram ending at token ``i``."""

    def __init__(self, texts: pa.Array, order: int):
        words = split_words(pc.ascii_lower(texts))
        vocabulary = words.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64) << 1
        self.sizes = np.bincount(words.owners, minlength=len(texts)) + 1
        self.starts = sizes_to_offsets(self.sizes)[:-1]
        self.keys = np.full((order, 1 + self.sizes.sum()), _END_TOKEN, np.uint64)
        self.keys[0, 1 + np.arange(len(words.codes)) + words.owners] = hashes[
            words.codes
        ]
        for lower_order, higher_order in pairwise(self.keys):
            higher_order[1:] = bloom.scramble(lower_order[:-1]) + self.keys[0, 1:] | 1
        token_positions = np.arange(self.sizes.sum()) - np.repeat(
            self.starts, self.sizes
        )
        self.within_text = token_positions + 1 >= np.arange(order)[:, None]

    def scores(
        self, totals: ModelStats, levels: np.ndarray, exact_counts: np.ndarray
    ) -> list[np.ndarray]:
        """Compute the score columns from each key's filter level and each token's exact count.

        Each order is smoothed with a Dirichlet prior from the next lower order. The prior's weight
        approximates the number of distinct words that typically follow a context of that frequency.
        """
        smoothed_total = totals.tokens + 0.5 * (totals.distinct_tokens + 1)
        probs = np.minimum(
            (bloom.estimate_counts(levels[0, 1:]) + 0.5) / smoothed_total, 1
        )
        for (lower_order, higher_order), is_valid in zip(
            pairwise(levels), self.within_text[1:]
        ):
            # An n-gram cannot be more frequent than its prefix or suffix, which catches most false positives.
            higher_order[1:] = (
                np.minimum(
                    higher_order[1:], np.minimum(lower_order[:-1], lower_order[1:])
                )
                * is_valid
            )
            context_counts = bloom.estimate_counts(lower_order[:-1] * is_valid)
            prior_weight = 1 + 4 * context_counts**0.8
            probs = (bloom.estimate_counts(higher_order[1:]) + prior_weight * probs) / (
                context_counts + prior_weight
            )
        per_token = [
            np.sign(exact_counts),
            np.log10((exact_counts + 0.5) / smoothed_total),
            np.log10(probs),
        ]
        return [
            self.sizes,
            *[np.add.reduceat(values, self.starts) for values in per_token],
        ]


class _LookupRequest:
    """The distinct keys of a batch of texts, sorted ascending for lookup shard by shard."""

    def __init__(self, texts: pa.Array, totals: ModelStats):
        self._totals = totals
        self._grams = _NGrams(texts, totals.order)
        self.keys, self._places = np.unique(self._grams.keys, return_inverse=True)

    def scores(self, lookups: Sequence[LookupResult]) -> list[np.ndarray]:
        levels, exact_counts = map(np.concatenate, zip(*lookups))
        return self._grams.scores(
            self._totals, levels[self._places], exact_counts[self._places[0, 1:]]
        )


def _split_keys_by_shard(
    sorted_keys: np.ndarray, shard_count: int
) -> tuple[np.ndarray, np.ndarray]:
    shards = (sorted_keys >> 32) * shard_count >> 32
    offsets = find_run_offsets(shards)
    return shards[offsets[:-1]].astype(np.int32), offsets


def _iter_ngram_keys(order: int, batches: Batches) -> Iterator[np.ndarray]:
    pending = []
    for batch in batches:
        for chunk in iter_text_chunks(batch["text"]):
            ngrams = _NGrams(batch["text"][chunk], order)
            pending.append(ngrams.keys[:, 1:][ngrams.within_text])
            if sum(map(len, pending)) >= _KEYS_PER_FLUSH:
                keys, pending = np.concatenate(pending), []
                yield keys
    if pending:
        yield np.concatenate(pending)


def _count_ngrams(order: int, shard_count: int, batches: Batches) -> Batches:
    for keys in _iter_ngram_keys(order, batches):
        keys.sort()
        run_offsets = find_run_offsets(keys)
        keys = keys[run_offsets[:-1]]
        counts = np.diff(run_offsets).astype(np.uint32)
        shards, shard_offsets = _split_keys_by_shard(keys, shard_count)
        columns = [
            shards,
            to_binary_array(keys, shard_offsets),
            to_binary_array(counts, shard_offsets),
        ]
        partial_counts = pa.record_batch(columns, names=["shard", "keys", "counts"])
        yield from (
            partial_counts[chunk] for chunk in iter_text_chunks(partial_counts["keys"])
        )


def _build_shard(parts: pa.Table) -> pa.Table:
    keys = np.frombuffer(b"".join(parts["keys"].to_pylist()), np.uint64)
    counts = np.frombuffer(b"".join(parts["counts"].to_pylist()), np.uint32)
    sort_order = np.argsort(keys, kind="stable")
    run_starts = find_run_offsets(keys[sort_order])[:-1]
    keys = keys[sort_order[run_starts]]
    counts = np.add.reduceat(counts[sort_order], run_starts, dtype=np.int64)
    is_word = keys & 1 == 0
    arrays = {
        "filter": bloom.build(keys, counts),
        "words": keys[is_word],
        "counts": counts[is_word],
    }
    columns = {name: [values.tobytes()] for name, values in arrays.items()}
    return pa.table(
        {"shard": parts["shard"][:1], **columns, "tokens": [counts[is_word].sum()]}
    )


def _lookup_in_shard(shard: dict, keys: np.ndarray) -> LookupResult:
    """Return each key's filter level and exact count (0 unless the key is a known word)."""
    words = np.frombuffer(shard["words"], np.uint64)
    counts = np.frombuffer(shard["counts"], np.int64)
    exact_counts = np.zeros(len(keys), np.int64)
    if len(words):
        unigram_indices = np.flatnonzero(keys & 1 == 0)
        positions = np.minimum(
            np.searchsorted(words, keys[unigram_indices]), len(words) - 1
        )
        exact_counts[unigram_indices] = counts[positions] * (
            words[positions] == keys[unigram_indices]
        )
    return (
        bloom.lookup_levels(np.frombuffer(shard["filter"], np.uint64), keys),
        exact_counts,
    )


def _score_texts(
    totals: ModelStats,
    last: Broadcast,
    texts: pa.Array,
    earlier: Sequence[LookupResult] = (),
) -> list[np.ndarray]:
    request = _LookupRequest(texts, totals)
    resolved_count = sum(len(levels) for levels, _ in earlier)
    return request.scores(
        [*earlier, *last.value.look_up(request.keys[resolved_count:])]
    )


def _lookup_in_passes(
    blocks: DataFrame, totals: ModelStats, passes: Sequence[_ShardGroup]
) -> DataFrame:
    """Return one row of lookup results per block and pass. Keys are partitioned on disk by pass."""
    spark = blocks.sparkSession
    responses_dir = create_intermediate_dir(spark, "answers")
    with releasing_intermediates(spark):
        requests_dir = create_intermediate_dir(spark, "questions")
        build_requests = partial(
            _build_lookup_requests, totals, [group.numbers for group in passes]
        )
        blocks.mapInArrow(build_requests, _LOOKUP_REQUEST_SCHEMA).write.parquet(
            requests_dir, "append", "first_shard"
        )
        requests = spark.read.schema(_LOOKUP_REQUEST_SCHEMA).parquet(requests_dir)
        for group in passes:
            group_bc = broadcast(spark, group)
            group_requests = requests.filter(
                F.col("first_shard") == group.numbers.start
            )
            group_requests.mapInArrow(
                partial(_serve_lookup_requests, group_bc), _LOOKUP_RESPONSE_SCHEMA
            ).write.parquet(responses_dir, "append")
            group_bc.destroy()
    return spark.read.schema(_LOOKUP_RESPONSE_SCHEMA).parquet(responses_dir)


def _materialize_blocks(texts: DataFrame) -> DataFrame:
    """Group texts into blocks with unique ids, persisted so that later scans see the same blocks."""
    schema = f"block string, rows array<{texts.schema.simpleString()}>"
    blocks_dir = create_intermediate_dir(texts.sparkSession, "text-blocks")
    texts.mapInArrow(_build_blocks, schema).write.parquet(
        blocks_dir, "append", compression="zstd"
    )
    return texts.sparkSession.read.schema(schema).parquet(blocks_dir)


def _build_blocks(batches: Batches) -> Batches:
    for batch in batches:
        for chunk in iter_text_chunks(batch["text"]):
            rows = pa.ListArray.from_arrays(
                [chunk.start, chunk.stop], batch.to_struct_array()
            )
            yield pa.record_batch({"block": [uuid.uuid4().hex], "rows": rows})


def _build_lookup_requests(
    totals: ModelStats, passes: Sequence[range], batches: Batches
) -> Batches:
    first_shards = np.array([shard_range.start for shard_range in passes], np.int32)
    for batch in batches:
        for block_id, rows in zip(batch["block"], batch["rows"]):
            keys = _LookupRequest(rows.values.field("text"), totals).keys
            shards, shard_offsets = _split_keys_by_shard(keys, totals.shard_count)
            pass_offsets = shard_offsets[
                np.searchsorted(shards, [*first_shards, passes[-1].stop])
            ]
            columns = [
                pa.repeat(block_id, len(passes)),
                first_shards,
                to_binary_array(keys, pass_offsets),
            ]
            yield pa.record_batch(columns, names=["block", "first_shard", "keys"])


def _serve_lookup_requests(one: Broadcast, batches: Batches) -> Batches:
    empty_result = (np.empty(0, np.uint8), np.empty(0, np.int64))
    for batch in batches:
        for row, keys in enumerate(batch["keys"]):
            lookups = one.value.look_up(np.frombuffer(keys.as_py(), np.uint64))
            levels, exact_counts = (
                [np.concatenate(arrays).tobytes()]
                for arrays in zip(empty_result, *lookups)
            )
            request = batch.select(["block", "first_shard"])[row : row + 1]
            yield request.append_column("levels", levels).append_column(
                "exact", exact_counts
            )


def _score_block(score_fn: Callable, responses: pa.Table, block: pa.Table) -> pa.Table:
    rows = block["rows"][0].values
    lookups = [
        (
            np.frombuffer(response["levels"], np.uint8),
            np.frombuffer(response["exact"], np.int64),
        )
        for response in responses.sort_by("first_shard").to_pylist()
    ]
    columns = [rows.field("doc_id"), *score_fn(rows.field("text"), lookups)]
    return pa.table(
        columns, names=["doc_id", "n_tokens", "n_known", "base_score", "score"]
    )
