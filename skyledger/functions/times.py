"""Timestamp parsing, formatting and time zone conversion.

An *instant* is a ``timestamp``; a *wall-clock time* is a ``timestamp_ntz``. At DST transitions, an
ambiguous wall-clock time resolves to the earlier instant, and a nonexistent one is shifted forward
by an hour.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date
from itertools import groupby

from pyspark.sql import Column
from pyspark.sql import functions as F

from skyledger.functions.numbers import divide_floor

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
MICROS_PER_SECOND = 1_000_000

EASTERN = "America/New_York"
CENTRAL = "America/Chicago"
MOUNTAIN = "America/Denver"
PACIFIC = "America/Los_Angeles"

MONTH_NAMES = (
    "JANUARY FEBRUARY MARCH APRIL MAY JUNE JULY AUGUST SEPTEMBER OCTOBER NOVEMBER DECEMBER"
).split()
MONTH_CODES = [name[:3] for name in MONTH_NAMES]

ISO_DATE = r"\d{4}-\d{2}-\d{2}"
_ISO_TIMESTAMP_PATTERN = (
    rf"\A{ISO_DATE}T\d\d:\d\d:\d\d(?:\.\d+)?(?:Z|[+-]\d\d(?::?\d\d)?)\z"
)
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MIN_EPOCH_SECONDS = -62_135_596_800
_MAX_EPOCH_SECONDS_EXCLUSIVE = 253_402_300_800


def seconds_interval(seconds: int) -> Column:
    """Build an interval of elapsed seconds, for adding to an instant."""
    return F.make_interval(secs=F.lit(seconds))


def from_epoch(epoch_seconds: Column) -> Column:
    """Convert epoch seconds to an instant; null outside the years 1 to 9999."""
    in_range = epoch_seconds.between(
        _MIN_EPOCH_SECONDS, _MAX_EPOCH_SECONDS_EXCLUSIVE - 1
    )
    return F.when(in_range, F.timestamp_seconds(epoch_seconds))


def from_iso(text: Column) -> Column:
    """Text like ``2026-11-01T17:20:00Z``, with optional fraction and any offset; else null."""
    return F.when(text.rlike(_ISO_TIMESTAMP_PATTERN), text.try_cast("timestamp"))


def to_utc_ntz(instant: Column | str) -> Column:
    """Convert ``instant`` to wall-clock time in UTC."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), F.expr(_EPOCH))


def to_local_ntz(instant: Column | str, zone: Column | str) -> Column:
    """Convert ``instant`` to wall-clock time in ``zone``."""
    return to_utc_ntz(F.from_utc_timestamp(instant, F.lit(zone)))


def local_date(instant: Column | str, zone: Column | str) -> Column:
    """Return the calendar date of ``instant`` in ``zone``."""
    return to_local_ntz(instant, zone).cast("date")


def utc_month(instant: Column | str) -> Column:
    """Truncate ``instant`` to the first day of its month in UTC."""
    return F.trunc(to_utc_ntz(instant).cast("date"), "month")


def local_to_instant(timestamp_ntz: Column, zone: Column | str) -> Column:
    """Convert a wall-clock time in ``zone`` to an instant."""
    utc_ntz = F.convert_timezone(F.lit(zone), F.lit("UTC"), timestamp_ntz)
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", F.expr(_EPOCH), utc_ntz))


def day_start(day: Column, zone: Column | str) -> Column:
    """Return the instant at which ``day`` begins in ``zone``."""
    return local_to_instant(day.cast("timestamp_ntz"), zone)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed microseconds between two instants."""
    return F.unix_micros(end) - F.unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed seconds between two instants, rounded down."""
    return divide_floor(micros_between(start, end), MICROS_PER_SECOND)


def time_bucket(instant: Column | str, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width, epoch-aligned bucket that contains ``instant``."""
    return divide_floor(F.unix_seconds(instant), bucket_seconds)


def epoch_near_dates(epoch_col: str, days: Iterable[date]) -> Column:
    """Build a predicate for epoch seconds that could fall on one of ``days`` in any time zone.

    The predicate uses only literal ranges, so it can be pushed down to skip data for other days.
    """
    epoch_days = sorted(
        {
            (day - date(1970, 1, 1)).days + offset
            for day in days
            for offset in (-1, 0, 1)
        }
    )
    runs = [
        list(run)
        for _, run in groupby(enumerate(epoch_days), lambda pair: pair[1] - pair[0])
    ]
    ranges = [
        f"{epoch_col} >= {run[0][1] * DAY} AND {epoch_col} < {(run[-1][1] + 1) * DAY}"
        for run in runs
    ]
    return F.expr(" OR ".join(ranges) or "false")


def parse_date_parts(
    year: Column, month: Column, day: Column, month_names: list[str]
) -> Column:
    """Build a date from string parts, looking up ``month`` in ``month_names``; null if invalid."""
    month_number = F.find_in_set(month, F.lit(",".join(month_names)))
    return F.concat(year, F.lit("-"), month_number, F.lit("-"), day).try_cast("date")


def to_24h_time(digits: Column, am_pm: Column) -> Column:
    """Convert ``530`` and ``PM`` to ``17:30``; null for hours above 12 or minutes above 59."""
    padded = F.lpad(digits, 4, "0")
    hour = padded.substr(1, 2).try_cast("int")
    minute = padded.substr(3, 2).try_cast("int")
    hour_of_day = hour % 12 + F.when(am_pm.rlike("(?i)PM"), 12).otherwise(0)
    return F.when(
        (hour <= 12) & (minute <= 59), F.format_string("%02d:%02d", hour_of_day, minute)
    )


def combine_date_time(day: Column, time_of_day: Column) -> Column:
    """Combine a date and a time string like ``17:30`` into a ``timestamp_ntz``."""
    return F.concat(day.cast("string"), F.lit(" "), time_of_day).try_cast(
        "timestamp_ntz"
    )


def parse_timestamp_ntz(text: Column, pattern: str) -> Column:
    """Parse text as a ``timestamp_ntz``; null if it does not match ``pattern`` or is invalid."""
    return to_utc_ntz(
        F.try_to_timestamp(F.concat(text, F.lit("Z")), F.lit(f"{pattern}X"))
    )


def format_timestamp_ntz(timestamp_ntz: Column, pattern: str) -> Column:
    """Format a ``timestamp_ntz`` as a string.

    ``date_format`` converts through the session time zone, which shifts times in that zone's DST
    gap. Non-UTC sessions fall back to the slower CSV formatter, which does no conversion.
    """
    csv_formatted = F.to_csv(
        F.struct(timestamp_ntz.alias("clock")), {"timestampNTZFormat": pattern}
    )
    is_utc_session = F.current_timezone().isin("UTC", "Etc/UTC")
    return F.when(is_utc_session, F.date_format(timestamp_ntz, pattern)).when(
        timestamp_ntz.isNotNull(), csv_formatted
    )


def format_iso(instant: Column | str) -> Column:
    """Format an instant like ``2026-11-01T17:53:00Z``."""
    return format_timestamp_ntz(to_utc_ntz(instant), "yyyy-MM-dd'T'HH:mm:ss'Z'")


def format_utc(instant: Column | str) -> Column:
    """Format an instant like ``2026-11-01 17:53Z``."""
    return format_timestamp_ntz(to_utc_ntz(instant), "yyyy-MM-dd HH:mm'Z'")


def format_eastern(instant: Column | str) -> Column:
    """Format an instant like ``2026-11-01 12:53 PM ET``."""
    return format_timestamp_ntz(
        to_local_ntz(instant, EASTERN), "yyyy-MM-dd hh:mm a 'ET'"
    )


def format_pacific(instant: Column | str) -> Column:
    """Format an instant like ``2026-11-01 09:53 AM PT``."""
    return format_timestamp_ntz(
        to_local_ntz(instant, PACIFIC), "yyyy-MM-dd hh:mm a 'PT'"
    )
