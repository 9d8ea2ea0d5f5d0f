"""Join hints and partition sizing that bound memory use when Spark underestimates table size."""

from __future__ import annotations

from pyspark.sql import DataFrame

ROWS_PER_TASK_CONF = "spark.skyledger.rowsPerTask"
_DEFAULT_ROWS_PER_TASK = 200_000


def hint_sort_merge_join(df: DataFrame) -> DataFrame:
    """Hint that the next join with ``df`` should be a sort-merge join, which can spill to disk.

    Use this when both sides of the join grow with the data. Spark estimates table size from
    compressed file sizes and assumes one element per array, so a broadcast join could collect a
    hundred times the estimated size on the driver.
    """
    return df.hint("merge")


def estimate_partition_count(df: DataFrame, row_weight: int = 1) -> int:
    """Return a partition count that bounds the rows per task. Triggers a count of ``df``.

    Spark sizes tasks by compressed input bytes, which makes them too large for stages that explode
    rows or sort them repeatedly. Each row counts as ``row_weight`` rows, to account for rows that
    contain many nested records.
    """
    spark = df.sparkSession
    rows_per_task = int(spark.conf.get(ROWS_PER_TASK_CONF, str(_DEFAULT_ROWS_PER_TASK)))
    return max(
        spark.sparkContext.defaultParallelism,
        df.count() * row_weight // rows_per_task + 1,
    )
