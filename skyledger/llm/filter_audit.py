"""Measure overlap between document filters by counting what each removes in every possible order.

For each corpus partition (``part``) and filter, a sorted posting list holds the rows that fail. A
filter removes the difference between its list and the union of the preceding lists. This depends
only on the set of preceding filters, so five filters need just 32 unions and 80 differences to
cover all 600 steps.

As in a search index, rows get internal row numbers, which are dense even when ids are sparse, null
or duplicated. Posting lists are sharded by row number range and merged one range at a time. This
bounds task memory even for the largest partition, and only counts are aggregated across ranges.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import permutations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.llm import postings
from skyledger.llm.batches import (
    Batches,
    get_bytes_and_offsets,
    per_text,
    find_run_offsets,
    split_words,
    sanitize_text,
)
from skyledger.llm.joins import join_groups
from skyledger.session import materialize

STANDARD_FILTERS = ("A", "B", "C", "D", "E")
STANDARD_LABELS = ("good", "toxic")

# More filters would produce too many permutations to enumerate.
_MAX_FILTERS = 7
_TEXT_STATS_SCHEMA = "words bigint, distinct_words bigint, capitals bigint, code_points bigint, odd boolean"


@dataclass(frozen=True)
class FilterThresholds:
    """Thresholds for the standard filters. ``symbols`` is a regex matching disallowed symbols."""

    min_words: int = 100
    min_distinct_percent: int = 80
    max_capitals_percent: int = 10
    symbols: str = r"[#$%&*|]"


DEFAULT_THRESHOLDS = FilterThresholds()


def evaluate_standard_filters(
    docs: DataFrame,
    part: str = "lang",
    thresholds: FilterThresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Return each row's ``doc_id``, ``part`` and a failure flag for each of five common filters.

    * ``A``: too few words.
    * ``B``: too few distinct words.
    * ``C``: too many uppercase letters (A to Z).
    * ``D``: contains a disallowed symbol.
    * ``E``: has the same text (by SHA-256) as a row with a smaller id anywhere in the table.

    Texts are measured without truncation. A null text or part is treated as an empty string. Rows
    tied for a text's smallest id all pass ``E``, as do rows with a null id.
    """
    text_stats = per_text(
        partial(_compute_text_stats, thresholds.symbols),
        _TEXT_STATS_SCHEMA,
        docs["text"],
    )
    stats_df = docs.select(
        "doc_id",
        F.coalesce(docs[part].cast("string"), F.lit("")).alias("part"),
        F.unhex(F.sha2(sanitize_text(), 256)).alias("digest"),
        text_stats.alias("measures"),
    ).select("doc_id", "part", "digest", "measures.*")
    n_words = F.col("words")
    n_distinct = F.col("distinct_words")
    n_uppercase = F.col("capitals")
    flags_df = stats_df.select(
        "doc_id",
        "part",
        "digest",
        (n_words < thresholds.min_words).alias("A"),
        (100 * n_distinct < thresholds.min_distinct_percent * n_words).alias("B"),
        (
            100 * n_uppercase > thresholds.max_capitals_percent * F.col("code_points")
        ).alias("C"),
        F.col("odd").alias("D"),
    )
    flags_df = materialize(flags_df, "verdicts")
    digest_groups = flags_df.groupBy("digest").agg(
        F.min("doc_id").alias("first_id"), F.count("*").alias("group_size")
    )
    return (
        join_groups(
            flags_df,
            materialize(digest_groups.filter("group_size > 1"), "copies"),
            "digest",
        )
        .withColumn("E", F.coalesce(F.col("doc_id") > F.col("first_id"), F.lit(False)))
        .select("doc_id", "part", *STANDARD_FILTERS)
    )


def with_labels(flags_df: DataFrame, labels: DataFrame) -> DataFrame:
    """Flag rows as ``good`` or ``toxic`` if any label for their id has ``quality``/``toxic`` 1."""
    doc_labels = labels.groupBy("doc_id").agg(
        F.bool_or(F.col("quality") == 1).alias("good"),
        F.bool_or(F.col("toxic") == 1).alias("toxic"),
    )
    return flags_df.drop(*STANDARD_LABELS).join(
        doc_labels.filter("good OR toxic"), "doc_id", "left"
    )


def build_posting_lists(
    flags_df: DataFrame, flag_cols: Sequence[str], range_rows: int = 4096
) -> DataFrame:
    """Build a posting list for each flag, per ``part`` and row number range.

    ``rows`` is the row count and ``lists`` holds the posting lists, each with at most
    ``range_rows`` offsets into its range. Null flags are treated as false. Row numbers are
    materialised so that task retries cannot change them.
    """
    numbered_df = flags_df.select(
        "part",
        F.array(*flag_cols).alias("flags"),
        F.monotonically_increasing_id().alias("row_no"),
    )
    offset = (F.col("row_no") % range_rows).cast("int")
    posting_lists = [
        F.sort_array(F.collect_list(F.when(F.col("flags")[i], offset)))
        for i in range(len(flag_cols))
    ]
    # Posting lists are small but costly to merge, so AQE must not coalesce their partitions.
    num_partitions = int(flags_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        materialize(numbered_df, "numbered-verdicts")
        .groupBy("part", (F.col("row_no") - offset).alias("range_start"))
        .agg(F.count("*").alias("rows"), F.array(*posting_lists).alias("lists"))
        .repartition(num_partitions, "range_start")
    )


def audit_filters(
    flags_df: DataFrame,
    filters: Sequence[str],
    label_cols: Sequence[str] = (),
    range_rows: int = 4096,
) -> DataFrame:
    """Return counts for every ``part``, ``filter_order`` and ``step``, including zero counts.

    ``filters`` and ``label_cols`` name boolean columns of ``flags_df``. All rows are counted,
    including duplicates. ``filter_order`` is the concatenation of the filter names. The counts for
    each step's ``filter`` are:

    * ``kept``: rows remaining after the filter.
    * ``removed``: rows that it removes.
    * ``redundant``: rows that fail it but were already removed.
    * ``unique_fails``: rows that fail only this filter.
    * ``<label>_lost``: removed rows that have the label.
    * ``shapley``: its ``removed`` count summed over all orders.

    ``range_rows`` limits the size of the posting lists merged at once and does not affect the
    counts. Empty input has no parts and produces no rows.
    """
    if not 1 <= len(filters) <= _MAX_FILTERS:
        raise ValueError(f"Between 1 and {_MAX_FILTERS} filters can be audited")
    lost_cols = [f"{label}_lost" for label in label_cols]
    count_cols = ["kept", "removed", "redundant", *lost_cols]
    step_keys = ["earlier", "filter_no"]
    range_counts = build_posting_lists(
        flags_df, [*filters, *label_cols], range_rows
    ).mapInArrow(
        partial(_count_posting_ranges, len(filters), [*step_keys, *count_cols]),
        ", ".join(
            ["part string", *[f"{name} bigint" for name in [*step_keys, *count_cols]]]
        ),
    )
    filter_window = Window.partitionBy("part", "filter_no")
    is_last_step = F.col("step") == len(filters)
    return (
        range_counts.groupBy("part", *step_keys)
        .agg(*[F.sum(name).alias(name) for name in count_cols])
        .join(
            F.broadcast(_build_filter_steps(flags_df.sparkSession, filters)), step_keys
        )
        .select(
            "part",
            "filter_order",
            "step",
            "kept",
            "removed",
            "redundant",
            F.max(F.when(is_last_step, F.col("removed")))
            .over(filter_window)
            .alias("unique_fails"),
            *lost_cols,
            F.sum("removed").over(filter_window).alias("shapley"),
            "filter",
        )
    )


def _build_filter_steps(spark: SparkSession, filters: Sequence[str]) -> DataFrame:
    """Return a row per step of each permutation; ``earlier`` is a bitmask of preceding filters."""
    steps = [
        {
            "filter_order": "".join(filters[filter_idx] for filter_idx in order),
            "step": position + 1,
            "filter": filters[filter_idx],
            "filter_no": filter_idx,
            "earlier": sum(1 << prev_idx for prev_idx in order[:position]),
        }
        for order in permutations(range(len(filters)))
        for position, filter_idx in enumerate(order)
    ]
    steps_df = spark.createDataFrame(pa.Table.from_pylist(steps))
    return steps_df.withColumn("step", F.col("step").cast("int"))


def _count_posting_ranges(
    filter_count: int, names: list[str], batches: Batches
) -> Batches:
    for batch in batches:
        for part, num_rows, lists in zip(
            batch["part"], batch["rows"].to_pylist(), batch["lists"]
        ):
            lists = [ids.values.to_numpy().tolist() for ids in lists]
            counts = np.array(
                list(
                    _compute_step_counts(
                        num_rows, lists[:filter_count], lists[filter_count:]
                    )
                )
            )
            yield pa.record_batch(
                [pa.repeat(part, len(counts)), *counts.T], names=["part", *names]
            )


def _compute_step_counts(
    num_rows: int,
    filter_lists: list[postings.PostingList],
    label_lists: list[postings.PostingList],
) -> Iterator[list[int]]:
    """Yield one range's counts for each filter applied after each subset of the other filters."""
    labeled_failures = [
        [
            postings.difference(ids, postings.difference(ids, label_ids))
            for label_ids in label_lists
        ]
        for ids in filter_lists
    ]
    for earlier_mask in range(1 << len(filter_lists)):
        already_removed = postings.union(
            [ids for i, ids in enumerate(filter_lists) if earlier_mask >> i & 1]
        )
        for i, ids in enumerate(filter_lists):
            if not earlier_mask >> i & 1:
                removed, *lost = (
                    len(postings.difference(subset, already_removed))
                    for subset in [ids, *labeled_failures[i]]
                )
                kept = num_rows - len(already_removed) - removed
                yield [earlier_mask, i, kept, removed, len(ids) - removed, *lost]


def _compute_text_stats(symbols: str, texts: pa.Array) -> pa.Array:
    words = split_words(texts)
    text_word_keys = np.sort(words.owners << 32 | words.codes)
    data, offsets = get_bytes_and_offsets(texts)
    uppercase_positions = np.flatnonzero((data >= ord("A")) & (data <= ord("Z")))
    stats = {
        "words": np.bincount(words.owners, minlength=len(texts)),
        "distinct_words": np.bincount(
            text_word_keys[find_run_offsets(text_word_keys)[:-1]] >> 32,
            minlength=len(texts),
        ),
        "capitals": np.diff(np.searchsorted(uppercase_positions, offsets)),
        "code_points": pc.utf8_length(texts).cast(pa.int64()),
        "odd": pc.match_substring_regex(texts, symbols),
    }
    return pa.record_batch(stats).to_struct_array()
