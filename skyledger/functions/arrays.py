"""Array helpers."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def length(items: Column | str) -> Column:
    """Return the number of elements, or 0 for a null array."""
    return F.coalesce(F.array_size(items), F.lit(0))


def total(numbers: Column | str) -> Column:
    """Sum an array of integers."""
    return F.aggregate(numbers, F.lit(0).cast("bigint"), lambda acc, x: acc + x)


def find_first(items: Column | str, predicate: Callable[[Column], Column]) -> Column:
    """Return the first element that satisfies ``predicate``, or null."""
    return F.get(F.filter(items, predicate), 0)


def last_element(items: Column | str) -> Column:
    """Return the last element, or null."""
    return F.try_element_at(items, F.lit(-1))


def evaluate_once(value: Column) -> Column:
    """Evaluate ``value`` once per row, however often it is referenced downstream.

    Predicate pushdown inlines a column's expression into every filter on it, which repeats
    expensive parsing. Wrapping the value in a generator acts as an optimization barrier.

    Select any fields needed from an upstream struct column before this step, not after it: Spark
    4.1 can fail to resolve them when it prunes nested fields across generators.
    """
    return F.explode(F.array(value))
