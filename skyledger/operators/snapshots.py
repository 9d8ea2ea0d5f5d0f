"""Sensor snapshots: CSV files with a station's readings for the day so far, rewritten in full.

Each file is a single row, so per-file computations need no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions import times
from skyledger.functions.arrays import last_element, evaluate_once
from skyledger.functions.text import (
    INLINE_WHITESPACE_PATTERN,
    regexp_extract_or_null,
    message,
    null_if_empty,
    path_segment,
    strip,
    normalize_line_endings,
)
from skyledger.operators.ordering import latest_per_key
from skyledger.operators.sensors import STATION_MINUTE_KEY, format_valid_time
from skyledger.schemas import SNAPSHOT_FIELDS, to_ddl

STATION_DAY = ["station_id", "day"]
CSV_HEADER = ",".join(SNAPSHOT_FIELDS)
FINAL_FILENAME = "final.csv"

_MAX_DAY_PREDICATES = 8
_TREND_TEMPLATE = "Latest: %s / %s\nToday high: %s°F\nLast Hour (5M Intervals): %s"
_LINE_TYPE = f"struct<{to_ddl(SNAPSHOT_FIELDS)}>"
# Match the decimal temperature in the second CSV field: its integer part, then the remainder.
_DEGREES_PATTERN = rf"{INLINE_WHITESPACE_PATTERN}*+-?\d++"
_FIELD_SUFFIX_PATTERN = rf"(?:\.\d++)?{INLINE_WHITESPACE_PATTERN}*+(?=[,\n]|\z)"


def _filter_csv_files(lake_files: DataFrame) -> DataFrame:
    path = F.col("file_path")
    segments = F.regexp_extract_all(path, F.lit(f"/({times.ISO_DATE})(?=/)"))
    day = F.get(F.array_compact(segments.try_cast("array<date>")), 0)
    is_csv = (
        path.startswith("raw/sensor/")
        & path.endswith(".csv")
        & ~path.contains("/state/")
    )
    return lake_files.filter(is_csv).withColumn("day", evaluate_once(day))


def filter_sensor_files(lake_files: DataFrame) -> DataFrame:
    """Return the snapshot and final files, adding ``station_id``, ``day`` and ``is_final``."""
    return (
        _filter_csv_files(lake_files)
        .filter("day IS NOT NULL")
        .withColumn("station_id", path_segment("file_path", 2))
        .withColumn("is_final", F.col("file_path").endswith(f"/{FINAL_FILENAME}"))
    )


def path_may_match_days(days: Iterable[date]) -> Column:
    """Build a coarse pushdown predicate for paths that may belong to one of ``days``.

    Each predicate is a substring search, so long date lists (backfills) are matched by year.
    """
    substrings = sorted(f"/{day}/" for day in days)
    if len(substrings) > _MAX_DAY_PREDICATES:
        substrings = sorted({folder[: len("/2026-")] for folder in substrings})
    return F.expr(
        " OR ".join(f"contains(file_path, '{part}')" for part in substrings) or "false"
    )


def find_undated_files(lake_files: DataFrame) -> DataFrame:
    """Return the sensor CSV files that are unusable because their path contains no date."""
    undated = _filter_csv_files(lake_files).filter("day IS NULL")
    return undated.select("file_path", "modified_at", F.lit("no_date").alias("error"))


def _data_lines() -> Column:
    """Return the non-empty lines after the header."""
    lines = F.split(normalize_line_endings("body"), "\n")
    return F.array_remove(F.slice(lines, 2, F.octet_length("body")), "")


def _extract_valid_time(line: Column) -> Column:
    return strip(F.substring_index(line, ",", 1))


def _parse_valid_time(valid_time: Column) -> Column:
    return times.parse_timestamp_ntz(valid_time, "M/d/yyyy H:m")


def _fields(line: Column) -> Column:
    """Parse a line into the snapshot schema. ``from_csv`` cannot read ``71.9`` as an integer."""
    degrees = regexp_extract_or_null(
        line, rf"\A[^,]*+,({_DEGREES_PATTERN}){_FIELD_SUFFIX_PATTERN}"
    )
    return F.struct(null_if_empty(_extract_valid_time(line)), degrees).try_cast(
        _LINE_TYPE
    )


def parse_snapshot_lines(files: DataFrame) -> DataFrame:
    """Parse files into one row per line: ``line_pos``, ``valid``, ``valid_local`` and ``temp_f``.

    Malformed lines are kept with null values. Fractional temperatures are truncated.
    """
    return (
        files.select("*", F.posexplode(_data_lines()).alias("line_pos", "line"))
        .withColumn("line", _fields(F.col("line")))
        .select("*", "line.*")
        .withColumn("valid_local", evaluate_once(_parse_valid_time(F.col("valid"))))
        .drop("body", "line")
    )


def compute_peaks(files: DataFrame) -> DataFrame:
    """Compute each file's high, how often and when it occurs, and the file's row count.

    A single regex extracts lines with both a time and a temperature, dropping any decimal part.
    """
    pattern = rf"\n{INLINE_WHITESPACE_PATTERN}*+([^,\n]++,{_DEGREES_PATTERN}){_FIELD_SUFFIX_PATTERN}"
    temps = F.transform(
        "readings", lambda text: F.substring_index(text, ",", -1).try_cast("int")
    )
    peak_readings = F.filter(
        "readings", lambda _, pos: F.col("temps")[pos] == F.col("high_f")
    )
    return (
        files.withColumn(
            "readings", evaluate_once(F.regexp_extract_all("body", F.lit(pattern)))
        )
        .withColumn("temps", evaluate_once(temps))
        .withColumn("high_f", evaluate_once(F.array_max("temps")))
        .withColumn(
            "peak_times", evaluate_once(F.transform(peak_readings, _extract_valid_time))
        )
        .select(
            "file_path",
            *STATION_DAY,
            "high_f",
            F.size("peak_times").alias("occurrences"),
            null_if_empty(F.array_join("peak_times", ", ")).alias("occurrence_times"),
            last_element("peak_times").alias("latest_high_time"),
            F.size(_data_lines()).alias("row_count"),
            "modified_at",
        )
    )


def get_latest_files(files: DataFrame) -> DataFrame:
    """Return the latest file for each station and day, ordered by path."""
    return latest_per_key(files, STATION_DAY, ["file_path"])


def compute_trends(files: DataFrame, num_readings: int = 12) -> DataFrame:
    """Compute each snapshot's latest reading, high and last ``num_readings`` temperatures."""

    def to_reading(line: Column, pos: Column) -> Column:
        local_time = _parse_valid_time(line["valid"]).alias("clock")
        return F.struct(local_time, pos.alias("pos"), line["temp_f"].alias("temp_f"))

    def is_usable(reading: Column) -> Column:
        return reading["clock"].isNotNull() & reading["temp_f"].isNotNull()

    readings = F.transform(F.transform(_data_lines(), _fields), to_reading)
    sorted_readings = F.sort_array(F.filter(readings, is_usable))
    temps = F.col("usable.temp_f")
    last_temps = F.reverse(F.slice(F.reverse(temps), 1, num_readings)).cast(
        "array<string>"
    )
    return files.withColumn("usable", evaluate_once(sorted_readings)).select(
        *STATION_DAY,
        "file_path",
        F.size(temps).alias("usable_rows"),
        last_element("usable.clock").alias("latest_local"),
        last_element(temps).alias("latest_temp_f"),
        F.array_max(temps).alias("day_high_f"),
        null_if_empty(F.array_join(last_temps, ", ")).alias("last_temps"),
    )


def build_trend_responses(requests: DataFrame, trends: DataFrame) -> DataFrame:
    """Build a trend or no-data message for each requested station (with its ``tz``) and day."""
    latest_ts = times.local_to_instant(F.col("latest_local"), F.col("tz"))
    zones = {"pt": times.PACIFIC, "et": times.EASTERN}
    time_columns = {
        f"latest_{name}": times.format_timestamp_ntz(
            times.to_local_ntz(latest_ts, zone), f"h:mm a '{name.upper()}'"
        )
        for name, zone in zones.items()
    }
    status = F.when(F.isnull("file_path"), "no_files").when(
        F.col("usable_rows") == 0, "no_rows"
    )
    text = (
        F.when(status == "no_files", message("No CSV files found yet for %s.", "day"))
        .when(
            status == "no_rows", message("No usable rows found in `%s`.", "file_path")
        )
        .otherwise(message(_TREND_TEMPLATE, *time_columns, "day_high_f", "last_temps"))
    )
    return (
        requests.join(trends, STATION_DAY, "left")
        .withColumns(time_columns)
        .select(
            *STATION_DAY,
            status.otherwise("ok").alias("status"),
            *time_columns,
            message("%s MADIS\n%s", "station_id", text).alias("message"),
        )
    )


def get_stored_minutes(latest_files: DataFrame, station_days: DataFrame) -> DataFrame:
    """Return the lines of ``latest_files`` dated on their file's day, adding ``minute_ts``.

    ``station_days`` has one row, including ``tz``, for each station-day to read.
    """
    return (
        parse_snapshot_lines(latest_files.join(station_days, STATION_DAY))
        .filter(F.col("valid_local").cast("date") == F.col("day"))
        .withColumn(
            "minute_ts", times.local_to_instant(F.col("valid_local"), F.col("tz"))
        )
    )


def upsert_minutes(new_minutes: DataFrame, latest_files: DataFrame) -> DataFrame:
    """Upsert new minutes into the readings from the latest file of each affected day.

    A new minute overwrites a stored one even if its temperature is null; duplicate stored lines
    resolve to the last one. Late-arriving readings are assigned to their own local date.
    """
    updates = new_minutes.withColumnRenamed("local_date", "day")
    stored = get_stored_minutes(
        latest_files, updates.select(*STATION_DAY, "tz").distinct()
    )
    columns = [*STATION_MINUTE_KEY, "day", "tz", "temp_f"]
    combined = updates.selectExpr(
        *columns, "true AS is_new", "0 AS line_pos"
    ).unionByName(stored.selectExpr(*columns, "false AS is_new", "line_pos"))
    return latest_per_key(combined, STATION_MINUTE_KEY, ["is_new", "line_pos"]).select(
        *STATION_MINUTE_KEY,
        F.col("day").alias("local_date"),
        format_valid_time().alias("valid"),
        "temp_f",
        F.when(F.col("is_new"), "new").otherwise("stored").alias("origin"),
    )


def day_path(day_col: str, name: Column) -> Column:
    """Build the path of the file ``name`` in the folder for the row's station and ``day_col``."""
    return F.concat_ws(
        "/", F.lit("raw/sensor"), "station_id", F.col(day_col).cast("string"), name
    )


def render_snapshots(
    merged_minutes: DataFrame, stations: DataFrame, now: Column
) -> DataFrame:
    """Render a time-ordered CSV per station-day, named by the station's local time at ``now``.

    A day has at most 1,500 minutes, which bounds the size of each ``collect_list``.
    """
    line = F.concat_ws(
        "", "valid", F.lit(","), F.col("temp_f").cast("string"), F.lit("\n")
    )
    lines = F.sort_array(F.collect_list(F.struct("minute_ts", line.alias("line"))))[
        "line"
    ]
    name = times.format_timestamp_ntz(
        times.to_local_ntz(now, F.col("tz")), "yyyy-MM-dd'T'HH-mm-ss'.csv'"
    )
    return (
        merged_minutes.groupBy("station_id", "local_date")
        .agg(F.concat_ws("", F.lit(f"{CSV_HEADER}\n"), lines).alias("body"))
        .join(stations.select("station_id", "tz"), "station_id")
        .select(day_path("local_date", name).alias("file_path"), "body")
    )


def finals(files: DataFrame, stations: DataFrame, now: Column) -> DataFrame:
    """Select the snapshot to promote to the final file for each day that has ended by ``now``."""
    final_path = day_path("day", F.lit(FINAL_FILENAME))
    snapshot_path = F.when(~F.col("is_final"), F.col("file_path"))
    today = stations.select(
        "station_id", times.local_date(now, F.col("tz")).alias("today")
    )
    return (
        files.join(today, "station_id")
        .filter("day < today")
        .groupBy(*STATION_DAY)
        .agg(
            F.max(snapshot_path).alias("promoted_path"),
            F.count_if(~F.col("is_final")).cast("int").alias("superseded_count"),
            F.bool_or(F.col("file_path") == final_path).alias("replaced_final"),
        )
        .filter("superseded_count > 0")
        .select(
            *STATION_DAY,
            "promoted_path",
            final_path.alias("final_path"),
            "superseded_count",
            "replaced_final",
        )
    )


def superseded_snapshots(files: DataFrame, finalized_days: DataFrame) -> DataFrame:
    """Return snapshots up to and including each promoted one; later ones are not yet redundant."""
    return (
        files.join(finalized_days, STATION_DAY)
        .filter("NOT is_final AND file_path <= promoted_path")
        .select(*STATION_DAY, "file_path")
    )


def compare_highs(file_peaks: DataFrame, daily_ranges: DataFrame) -> DataFrame:
    """Compare each file's high with the daily high from the hourly reports, where both exist."""
    official = daily_ranges.selectExpr(
        "station_id", "local_date AS day", "high_f AS official_high_f"
    )
    return (
        file_peaks.join(official, STATION_DAY)
        .selectExpr(
            *STATION_DAY,
            "file_path",
            "high_f AS sensor_high_f",
            "occurrences",
            "official_high_f",
            "high_f - official_high_f AS difference_f",
            "high_f > official_high_f AS sensor_above",
        )
        .filter("difference_f IS NOT NULL")
    )
