"""Deterministic, size-bounded sampling of training data, independent of partitioning."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame


def bounded_sample(
    df: DataFrame, hash_col: Column, limit: int, approx_count: int
) -> DataFrame:
    """Return up to ``limit`` rows with the smallest ``hash_col``, a 64-bit hash.

    ``approx_count`` is the approximate row count of ``df``. A pre-filter keeps only about twice
    ``limit`` rows, so the input to the final top-k does not grow with the number of tasks.
    """
    fraction = min(1.0, (2 * limit + 100) / max(approx_count, 1))
    candidates = df.filter(hash_col <= 2.0**63 * (2 * fraction - 1))
    return candidates.orderBy(hash_col, *df.columns).limit(limit)
