"""Exact rounding, and temperature and price conversions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DECIMAL_PATTERN = r"-?\d+(?:\.\d+)?"

_NANO = 10**9


def divide_trunc(dividend: Column, divisor: Column | int) -> Column:
    """Divide integers, truncating toward zero."""
    return F.call_function("div", dividend, F.lit(divisor))


def divide_floor(dividend: Column, divisor: int) -> Column:
    """Divide integers, rounding toward negative infinity."""
    return divide_trunc(dividend - F.pmod(dividend, F.lit(divisor)), divisor)


def divide_ceil(dividend: Column, divisor: int) -> Column:
    """Divide integers, rounding toward positive infinity."""
    return divide_floor(dividend + (divisor - 1), divisor)


def divide_half_away(dividend: Column, divisor: Column | int) -> Column:
    """Divide integers, rounding half away from zero. The divisor must be positive."""
    return divide_trunc(
        dividend * 2 + F.when(dividend < 0, -divisor).otherwise(divisor), divisor * 2
    )


def null_if_non_finite(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(value) < float("inf"), value)


def to_nano_degrees(celsius: Column) -> Column:
    """Convert to integer nano-degrees, so that differences and rounding ties are exact."""
    return F.rint(celsius * _NANO).try_cast("bigint")


def to_fahrenheit_hundredths(nano_celsius: Column, offset_f: int = 32) -> Column:
    """Convert nano-degrees Celsius to integer hundredths of a degree Fahrenheit.

    Pass ``offset_f=0`` to convert a temperature difference.
    """
    return divide_half_away(nano_celsius * 9 + offset_f * 5 * _NANO, 5 * _NANO // 100)


def report_degrees_f(celsius: Column) -> Column:
    """Convert to whole degrees F as in hourly reports: add 0.5 and truncate, so -20 C gives -3."""
    return (celsius * 9 / 5 + 32 + 0.5).try_cast("int")


def sensor_degrees_f(celsius: Column) -> Column:
    """Convert to whole degrees F as in sensor readings: add 0.5 and floor, so -20 C gives -4."""
    return F.floor(celsius * 9 / 5 + 32 + 0.5).try_cast("int")


def round_half_even(value: Column) -> Column:
    """Round to the nearest integer, with ties to even."""
    return F.rint(value).try_cast("int")


def dollars_to_cents(dollars: Column) -> Column:
    """Convert a decimal dollar string to integer cents, rounding half to even; null if invalid."""
    amount = F.when(dollars.rlike(rf"\A\s*{DECIMAL_PATTERN}\s*\z"), dollars)
    return (F.bround(amount.try_cast("decimal(38,28)"), 2) * 100).try_cast("int")
