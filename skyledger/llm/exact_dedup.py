"""Exact deduplication by content hash with byte-level verification, using only built-in functions.

Texts are duplicates if they are identical after collapsing each run of ASCII whitespace to a single
space. The corpus is first grouped by a 128-bit hash, which avoids shuffling text. Only rows that
share a hash have their text re-read and compared. Partial aggregation shuffles each such text once
per task, regardless of how many duplicates it has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.batches import sanitize_text
from skyledger.llm.joins import (
    filter_by_keys,
    join_groups,
    keep_first_per_group,
    row_key,
)
from skyledger.session import materialize, releasing_intermediates

# Matches whitespace runs other than single spaces, which are already normalised.
_IRREGULAR_WHITESPACE = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"


def find_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each row.

    ``keep_id`` is the smallest id in the duplicate group, and is null only if all its ids are null.
    Repeated rows each count towards ``group_size``, and every row whose id equals ``keep_id`` is
    marked ``kept``. Long texts are hashed and compared without truncation.
    """
    return _assign_duplicate_groups(docs).select(
        "row_key.doc_id",
        "keep_id",
        "group_size",
        F.col("row_key.doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("text_sha256")).alias("text_sha256"),
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate by text, keeping exactly one row with the smallest id, even if it is repeated."""
    return keep_first_per_group(
        docs, _assign_duplicate_groups(docs).filter("group_size > 1"), "text_sha256"
    )


def _normalized_text() -> Column:
    return F.regexp_replace(sanitize_text(), _IRREGULAR_WHITESPACE, " ").alias(
        "content"
    )


def _content_md5() -> Column:
    return F.unhex(F.md5("content")).alias("content_hash")


def _content_sha256() -> Column:
    return F.unhex(F.sha2("content", 256)).alias("text_sha256")


def _assign_duplicate_groups(docs: DataFrame) -> DataFrame:
    normalized_df = docs.select(row_key(docs).alias("row_key"), _normalized_text())
    hashed_df = materialize(
        normalized_df.select("row_key", _content_md5(), _content_sha256()), "hashes"
    )
    groups = _verify_duplicate_groups(docs, hashed_df)
    return join_groups(hashed_df, groups, "text_sha256").withColumns(
        {
            "keep_id": F.coalesce("keep_id", "row_key.doc_id"),
            "group_size": F.coalesce("group_size", F.lit(1)),
        }
    )


def _verify_duplicate_groups(docs: DataFrame, hashed_df: DataFrame) -> DataFrame:
    """Regroup rows that share a hash by their full content, keying each group by its SHA-256."""
    group_size = F.count("*").alias("group_size")
    with releasing_intermediates(docs.sparkSession) as materialize_result:
        shared_hashes = (
            hashed_df.groupBy("content_hash").agg(group_size).filter("group_size > 1")
        )
        joined_df = join_groups(
            hashed_df, materialize(shared_hashes, "shared-hashes"), "content_hash"
        )
        candidate_keys = joined_df.filter("group_size > 1").select("row_key").distinct()
        groups = (
            filter_by_keys(docs, materialize(candidate_keys, "suspects"), "left_semi")
            .select("doc_id", _normalized_text())
            .groupBy(_content_md5(), "content")
            .agg(F.min("doc_id").alias("keep_id"), group_size)
        )
        return materialize_result(
            groups.select(_content_sha256(), "keep_id", "group_size"), "copies"
        )
