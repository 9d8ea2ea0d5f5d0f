"""Bulk-synchronous best-fit bin packing of document chunks into training sequences.

Each step range-sorts the pending chunks together with the *gaps* (the free space in open
sequences), largest first. In that order, gaps are pushed onto a stack and each chunk pops one. A
chunk therefore gets the smallest available gap that fits, and when chunks compete for the same gap,
the one that sorts first gets it.

The stack is never materialized. A prefix sum over row counts gives each row the stack *level* at
which it pushes or pops, and a chunk's gap is the preceding row on the same level. Levels and
sequences both hold at most a few rows per token of capacity, so group sizes do not grow with the
corpus, however skewed the chunk lengths are.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from itertools import accumulate
from math import ceil
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.llm import tokens
from skyledger.operators.ordering import cumulative_frame
from skyledger.session import materialize, releasing_intermediates

# Each step opens half the required sequences, reserving small chunks for gaps left by larger ones.
# Once the remainder is at most this fraction of those opened, the savings don't justify another step.
_NEGLIGIBLE_FRACTION = 0.03
_ROW_NUMBER_BITS = 33


class _SizeRun(NamedTuple):
    """A run of equal-sized gaps or chunks within one range partition of the sorted table."""

    position: int
    range_no: int
    size: int
    is_piece: bool
    rows: int


def chunk_documents(
    docs: DataFrame, encoder: tokens.WordEncoder, capacity: int = 2048, end_id: int = 0
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split the token ids into chunks.

    Each chunk has ``doc_id``, ``piece``, ``start``, ``length`` and ``ids``. Only documents longer
    than ``capacity`` are split: the first chunk holds the remainder and the rest are full. An empty
    text produces a single-token chunk. Duplicate rows produce duplicate chunks.
    """
    bytes_per_id = tokens.ID_TYPE.itemsize
    ids = F.concat("ids", F.lit(end_id.to_bytes(bytes_per_id, "little")))
    encoded = tokens.encode(docs.select("doc_id", "text"), encoder).withColumn(
        "ids", ids
    )
    token_count = tokens.token_count("ids")
    chunk_ends = F.sequence(
        (token_count - 1) % capacity + 1, token_count, F.lit(capacity)
    )
    start = F.greatest(F.col("end") - capacity, F.lit(0))
    length = F.col("end") - start
    return encoded.select("*", F.posexplode(chunk_ends).alias("piece", "end")).select(
        "doc_id",
        "piece",
        start.alias("start"),
        length.alias("length"),
        F.substring("ids", start * bytes_per_id + 1, length * bytes_per_id).alias(
            "ids"
        ),
    )


def pack_documents(
    docs: DataFrame, encoder: tokens.WordEncoder, capacity: int = 2048, end_id: int = 0
) -> DataFrame:
    """Return the placement of each :func:`chunk_documents` chunk, with two digests replacing ``ids``."""
    chunks = chunk_documents(docs, encoder, capacity, end_id)
    return pack_chunks(_with_digests(chunks).drop("ids"), capacity)


def assemble_sequences(placements: DataFrame, chunks: DataFrame) -> DataFrame:
    """Concatenate ``chunks`` into ``ids`` per ``sequence_id``, as placed by :func:`pack_documents`.

    Token ids are shuffled twice: to join them to their placements, then to group them by sequence.
    Rows with a null or duplicate ``doc_id`` are still matched to their own tokens.
    """
    join_key = F.struct("doc_id", "piece", "ids_crc32", "ids_hash").alias("key")
    ids_by_key = _with_digests(chunks).select(join_key, "ids").dropDuplicates(["key"])
    ordered_ids = F.sort_array(F.collect_list(F.struct("offset", "ids")))["ids"]
    return (
        placements.select(join_key, "sequence_id", "offset")
        .join(ids_by_key, "key")
        .groupBy("sequence_id")
        .agg(
            F.aggregate(
                ordered_ids, F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids")
        )
    )


def _with_digests(chunks: DataFrame) -> DataFrame:
    """Add two digests, as CRC32 alone likely collides at ~80,000 rows with a null or shared ``doc_id``."""
    return chunks.withColumns(
        {"ids_crc32": F.crc32("ids"), "ids_hash": F.xxhash64("ids")}
    )


def pack_chunks(chunks: DataFrame, capacity: int) -> DataFrame:
    """Pack chunks into sequences, adding ``sequence_id`` and ``offset`` columns.

    A ``length`` that is not between 1 and ``capacity`` raises an error. Ties are broken by row
    values, so input partitioning affects only how the sequences are numbered.
    """
    chunks = chunks.drop("sequence_id", "offset")
    size = F.when(
        F.col("length").between(1, capacity), F.col("length").cast("bigint")
    ).otherwise(F.raise_error(f"Every length must lie between 1 and {capacity}"))
    null_bigint = F.lit(None).cast("bigint")
    # Each row is a pending chunk, a gap (null `piece`), or a placed chunk (null `size`).
    state = chunks.select(
        size.alias("size"),
        F.struct("*").alias("piece"),
        null_bigint.alias("sequence_id"),
        null_bigint.alias("offset"),
    )
    with releasing_intermediates(chunks.sparkSession) as materialize_result:
        states = [_range_sort(materialize(state, "pieces"))]
        sequence_count = 0
        while runs := _collect_size_runs(states[-1]):
            step = _PackingStep(runs, capacity, sequence_count)
            states.append(_range_sort(_place(states[-1], step)))
            sequence_count += step.new_sequences
        placements = reduce(DataFrame.unionByName, states).filter("offset IS NOT NULL")
        return materialize_result(
            placements.select("piece.*", "sequence_id", "offset"), "packed"
        )


@dataclass
class _PackingStep:
    """The plan for one step: how many sequences to open, and the stack depth at each run."""

    runs: list[_SizeRun]
    capacity: int
    opened: int

    def __post_init__(self):
        chunk_sizes = [run.size for run in self.runs if run.is_piece]
        self.largest, self.smallest = chunk_sizes[0], chunk_sizes[-1]
        min_required = self._needed_by_volume()
        to_open = (
            min_required
            if min_required <= _NEGLIGIBLE_FRACTION * self.opened
            else ceil(min_required / 2)
        )
        self.new_sequences = max(to_open, self._needed_by_largest())

    def slots(self, gap_size: int) -> int:
        """Return how many times to push a gap: once per chunk guaranteed to fit, and at least once."""
        return max(1, gap_size // self.largest)

    def depths(self, new_sequences: int) -> list[int]:
        """Return the stack depth before each run and after the last. New sequences are pushed first."""

        def next_depth(depth: int, run: _SizeRun) -> int:
            return max(
                0, depth + run.rows * (-1 if run.is_piece else self.slots(run.size))
            )

        return list(
            accumulate(
                self.runs, next_depth, initial=new_sequences * self.slots(self.capacity)
            )
        )

    def table(self) -> pa.Table:
        """Return the runs, new sequences first. Levels at or below ``floor`` are not popped later."""
        new_sequences_run = _SizeRun(
            self.opened, -1, self.capacity, False, self.new_sequences
        )
        depths = [0, *self.depths(self.new_sequences)]
        floors = reversed(list(accumulate(reversed(depths[1:]), min)))
        rows = [
            run._asdict()
            | {"depth": depth, "floor": floor, "slots": self.slots(run.size)}
            for run, depth, floor in zip(
                [new_sequences_run, *self.runs], depths, floors
            )
        ]
        return pa.Table.from_pylist(rows).rename_columns({"position": "first_position"})

    def _needed_by_volume(self) -> int:
        """Return a lower bound on new sequences: the peak excess of chunk over gap volume, largest first."""
        excess = accumulate(
            run.size * run.rows * (1 if run.is_piece else -1) for run in self.runs
        )
        return max(0, ceil(max(excess) / self.capacity))

    def _needed_by_largest(self) -> int:
        """Count sequences needed for unmatched chunks that fit as many per sequence as the largest."""
        chunks_per_sequence = self.slots(self.capacity)
        unmatched_count = sum(
            max(0, run.rows - depth)
            for run, depth in zip(self.runs, self.depths(0))
            if run.is_piece and self.capacity // run.size == chunks_per_sequence
        )
        return ceil(unmatched_count / chunks_per_sequence)


def _range_sort(state: DataFrame) -> DataFrame:
    sort_keys = [
        F.desc("size"),
        F.col("piece").isNotNull(),
        "sequence_id",
        "piece",
        "origin",
    ]
    sorted_state = (
        state.withColumn("origin", F.spark_partition_id())
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select(*state.columns, F.monotonically_increasing_id().alias("position"))
    )
    return materialize(sorted_state, "packing").withColumns(
        {
            "range_no": F.shiftright("position", _ROW_NUMBER_BITS),
            "is_piece": F.col("piece").isNotNull(),
        }
    )


def _collect_size_runs(state: DataFrame) -> list[_SizeRun]:
    """Collect the runs: at most two per size plus one per partition, or none if all chunks are placed."""
    counts = (
        state.filter("size IS NOT NULL")
        .groupBy("range_no", "size", "is_piece")
        .agg(F.min("position").alias("position"), F.count("*").alias("rows"))
    )
    runs = sorted(_SizeRun(*row) for row in counts.select(*_SizeRun._fields).collect())
    return runs if any(run.is_piece for run in runs) else []


def _place(state: DataFrame, step: _PackingStep) -> DataFrame:
    """Run one step and return the next state: newly placed chunks, pending chunks and remaining gaps."""
    spark = state.sparkSession
    new_gaps = spark.range(step.opened, step.opened + step.new_sequences).select(
        F.col("id").alias("sequence_id"),
        F.col("id").alias("position"),
        F.lit(-1).alias("range_no"),
        F.lit(step.capacity).alias("size"),
        F.lit(False).alias("is_piece"),
    )
    active = state.filter(F.col("size") >= step.smallest).unionByName(new_gaps, True)
    matched, unmatched = _match_chunks_to_gaps(
        active, spark.createDataFrame(step.table())
    )
    filled = _fill_gaps(
        active.filter("NOT is_piece").unionByName(matched, True), step.capacity
    )
    return filled.unionByName(unmatched.select(*filled.columns))


def _match_chunks_to_gaps(
    active: DataFrame, runs: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the matched chunks, each with its gap's ``sequence_id``, and the unmatched chunks."""
    rank = F.col("position") - F.col("first_position")
    joined = active.join(F.broadcast(runs), ["range_no", "size", "is_piece"])
    pops = joined.filter("is_piece").withColumn("level", F.col("depth") - rank)
    top_level = F.col("depth") + (rank + 1) * F.col("slots")
    levels = F.sequence(F.greatest(top_level - F.col("slots"), "floor") + 1, top_level)
    pushes = joined.filter(~F.col("is_piece") & (top_level > F.col("floor")))
    level_window = Window.partitionBy("level").orderBy("range_no", "position")
    matched = (
        pushes.withColumn("level", F.explode(levels))
        .unionByName(pops.filter("level > 0"))
        .withColumn("sequence_id", F.lag("sequence_id").over(level_window))
        .filter("is_piece")
    )
    return matched, pops.filter("level <= 0")


def _fill_gaps(gaps_and_chunks: DataFrame, capacity: int) -> DataFrame:
    """Append each sequence's new chunks after its existing ones and shrink its gap accordingly."""
    is_chunk = F.col("piece").isNotNull()
    sequence_window = Window.partitionBy("sequence_id").orderBy(
        is_chunk, F.desc("size"), "piece"
    )
    full_frame = sequence_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    used_tokens = F.sum(
        F.when(is_chunk, F.col("size")).otherwise(capacity - F.col("size"))
    )
    return gaps_and_chunks.select(
        F.when(~is_chunk, capacity - used_tokens.over(full_frame)).alias("size"),
        "piece",
        "sequence_id",
        F.when(
            is_chunk,
            used_tokens.over(cumulative_frame(sequence_window)) - F.col("size"),
        ).alias("offset"),
    ).filter("size > 0 OR offset IS NOT NULL")
