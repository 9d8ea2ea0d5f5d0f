"""Skew-resistant joins for data in which one key may account for a large share of the rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.operators.ordering import first_per_key
from skyledger.session import materialize

BROADCAST_ROWS_CONF = "spark.skyledger.broadcastRows"
_DEFAULT_BROADCAST_ROWS = 200_000


def row_key(docs: DataFrame) -> Column:
    """Return a non-null composite key that distinguishes documents with null or duplicate ids."""
    return F.struct(
        docs["doc_id"].alias("doc_id"), F.xxhash64(docs["text"]).alias("text_hash")
    )


def join_groups(df: DataFrame, groups: DataFrame, join_key: str) -> DataFrame:
    """Left-join ``df`` to ``groups``, salting hot keys to avoid skew.

    ``groups`` must be a materialised table with one fixed-width row per key and a ``group_size``
    column. It is broadcast if it fits within the broadcast limit. Otherwise only the hot groups are
    broadcast: those with more than ``1 / limit`` of the rows, of which there are at most ``limit``.
    Their rows are salted so that they spread evenly through the shuffle join with the other groups.
    """
    limit = _get_broadcast_limit(groups)
    num_groups, total_rows = groups.agg(F.count("*"), F.sum("group_size")).first()
    if num_groups <= limit:
        return df.join(F.broadcast(groups), join_key, "left")
    values = F.struct(*groups.drop(join_key).columns)
    hot_groups = groups.filter(F.col("group_size") > total_rows / limit).select(
        join_key, values.alias("_large")
    )
    unsalted_groups = groups.select(
        join_key, F.lit(-1).alias("_salt"), values.alias("_small")
    )
    return (
        df.join(F.broadcast(hot_groups), join_key, "left")
        .withColumn(
            "_salt", F.when(F.isnull("_large"), -1).otherwise(F.spark_partition_id())
        )
        .join(unsalted_groups, [join_key, "_salt"], "left")
        .withColumn("_group", F.coalesce("_large", "_small"))
        .select(join_key, *df.drop(join_key).columns, "_group.*")
    )


def filter_by_keys(docs: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Semi- or anti-join ``docs`` to a materialised table of distinct ``row_key`` values.

    Texts are shuffled only if there are too many keys to broadcast.
    """
    keys = keys.select("row_key")
    right_df = F.broadcast(keys) if keys.count() <= _get_broadcast_limit(keys) else keys
    return docs.join(right_df, row_key(docs) == keys["row_key"], how)


def keep_first_per_group(
    docs: DataFrame, members: DataFrame, group_col: str
) -> DataFrame:
    """Deduplicate ``docs`` to exactly one row per group, keeping the smallest id (nulls last).

    ``members`` holds ``row_key`` and ``group_col`` for each grouped row. All other rows are kept.
    """
    order_by = [F.asc_nulls_last("row_key.doc_id"), "row_key.text_hash"]
    key_counts = members.groupBy(group_col, "row_key").count()
    first_keys = first_per_key(key_counts, [group_col], order_by).select(
        "row_key", F.lit(True).alias("is_first")
    )
    duplicate_keys = materialize(
        key_counts.join(first_keys, "row_key", "left").filter(
            "is_first IS NULL OR count > 1"
        ),
        "surplus",
    )
    unique_df = filter_by_keys(docs, duplicate_keys, "left_anti")
    repeated_first_keys = duplicate_keys.filter("is_first")
    if repeated_first_keys.isEmpty():
        return unique_df
    repeated_df = filter_by_keys(docs, repeated_first_keys, "left_semi")
    keyed_df = repeated_df.select(
        row_key(repeated_df).alias("row_key"), F.struct("*").alias("row")
    )
    return unique_df.union(
        first_per_key(keyed_df, ["row_key"], [F.to_json("row")]).select("row.*")
    )


def _get_broadcast_limit(df: DataFrame) -> int:
    return max(
        1,
        int(
            df.sparkSession.conf.get(BROADCAST_ROWS_CONF, str(_DEFAULT_BROADCAST_ROWS))
        ),
    )
