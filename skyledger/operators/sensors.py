"""Five-minute sensor files: unit conversion, deduplication, daily highs, outages and listings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions import times
from skyledger.functions.numbers import (
    null_if_non_finite,
    divide_trunc,
    sensor_degrees_f,
)
from skyledger.functions.text import strip
from skyledger.operators.observations import STATION_DAY_KEY
from skyledger.operators.ordering import with_previous
from skyledger.session import materialize

STATION_MINUTE_KEY = ["station_id", "minute_ts"]
REVISION_ORDER = ["published_at", "source_file", "rec_no"]
VALID_TIME_FORMAT = "M/d/yyyy HH:mm"

# Missing or unrecognized units are inferred from the file's median absolute value.
KELVIN_THRESHOLD = 200
TENTHS_THRESHOLD = 80

_FILE_LINK_PATTERN = r'href="(\d{8}_\d{4}\.gz)"'


def _decode_value() -> Column:
    """Apply ``scale_factor`` and ``add_offset``; the offset is ignored if the scale is null."""
    raw = F.col("temperature")
    scale = F.col("scale_factor")
    return null_if_non_finite(
        F.when(scale.isNull(), raw).otherwise(raw * scale + F.zeroifnull("add_offset"))
    )


def _declared_unit_rule() -> Column:
    units = F.col("units")
    is_kelvin = (units == "k") | units.contains("kelvin")
    is_celsius = units.isin("c", "degc") | units.contains("celsius")
    return F.when(is_kelvin, "kelvin").when(is_celsius, "celsius")


def _clean_unit_labels(rows: DataFrame) -> DataFrame:
    return rows.withColumn("units", F.lower(strip("units")))


def _median_exceeds(threshold: int) -> Column:
    """Check whether a file's exact median exceeds ``threshold``, using its partial aggregates.

    This is true if most values exceed the threshold. If exactly half do, the median is the mean of
    the closest value on each side of the threshold.
    """
    is_above = F.col("least") > threshold
    record_count = F.bit_count("records")
    net_count_above = F.sum(
        F.when(is_above, record_count).when(~is_above, -record_count)
    )
    midpoint = (
        F.max(F.when(~is_above, F.col("greatest")))
        + F.min(F.when(is_above, F.col("least")))
    ) / 2
    return (net_count_above > 0) | ((net_count_above == 0) & (midpoint > threshold))


def infer_units(readings: DataFrame) -> DataFrame:
    """Infer ``guessed_rule`` for each file with missing or unrecognized units, from all its values.

    The median is checked without sorting. Values are grouped by which side of each threshold they
    fall on and counted with a bitmap of record numbers, so duplicates count once. Only these
    partial aggregates are shuffled.
    """
    magnitude = F.abs(_decode_value())
    inferred_rule = (
        F.when(_median_exceeds(KELVIN_THRESHOLD), "kelvin")
        .when(_median_exceeds(TENTHS_THRESHOLD), "tenths")
        .otherwise("celsius")
    )
    return (
        readings.groupBy(
            "source_file",
            "units",
            F.shiftright("rec_no", 6),
            magnitude > KELVIN_THRESHOLD,
            magnitude > TENTHS_THRESHOLD,
        )
        .agg(
            F.bit_or(F.expr("shiftleft(1L, rec_no & 63)")).alias("records"),
            F.min(magnitude).alias("least"),
            F.max(magnitude).alias("greatest"),
        )
        .transform(_clean_unit_labels)
        .groupBy("source_file")
        .agg(
            inferred_rule.alias("guessed_rule"),
            F.bool_or(_declared_unit_rule().isNull()).alias("is_needed"),
        )
        .filter("is_needed")
        .drop("is_needed")
    )


def _convert_to_celsius(records: DataFrame, readings: DataFrame) -> DataFrame:
    """Add ``unit_rule`` and ``temp_c`` to ``records``, which are some or all of ``readings``.

    The inferred units are materialized first so that Spark knows their size. When they are small
    enough to broadcast, this avoids shuffling the records by file.
    """
    inferred_units = materialize(infer_units(readings), "unit-guesses")
    value, rule = _decode_value(), F.col("unit_rule")
    celsius = F.when(rule == "kelvin", value - 273.15).when(
        rule == "tenths", value / 10
    )
    return (
        _clean_unit_labels(records)
        .join(inferred_units, "source_file", "left")
        .withColumn("unit_rule", F.coalesce(_declared_unit_rule(), "guessed_rule"))
        .withColumn("temp_c", celsius.otherwise(value))
    )


def normalize_units(readings: DataFrame) -> DataFrame:
    """Return the deduplicated records with their ``unit_rule`` and ``temp_c``."""
    columns = [
        "source_file",
        "rec_no",
        "station_id",
        "observation_time",
        "unit_rule",
        "temp_c",
    ]
    return _convert_to_celsius(readings, readings).select(*columns).distinct()


def get_minute_records(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Return records matching a tracked station's ID or alias, by minute and in whole degrees.

    Most records belong to other stations and are filtered out here.
    """
    station_names = stations.select(
        "station_id", "tz", F.explode(F.array("station_id", "alias")).alias("name")
    )
    tracked_readings = (
        readings.filter("observation_time IS NOT NULL")
        .withColumn("name", F.upper(strip("station_id")))
        .drop("station_id")
        .join(station_names, "name")
    )
    minute_ts = F.expr(
        "timestamp_seconds(observation_time - pmod(observation_time, 60)) AS minute_ts"
    )
    temp_f = sensor_degrees_f(F.col("temp_c")).alias("temp_f")
    return (
        _convert_to_celsius(tracked_readings, readings)
        .select(*REVISION_ORDER, "station_id", "tz", minute_ts, temp_f)
        .withColumn("local_date", times.local_date("minute_ts", F.col("tz")))
    )


def get_latest_revisions(records: DataFrame, *aggregates: Column) -> DataFrame:
    """Return the latest published record per station and minute, plus any extra ``aggregates``.

    The latest record is kept even if its temperature is null.
    """
    latest_revision = F.max(F.struct(*REVISION_ORDER, "temp_f")).alias("winner")
    minutes = records.groupBy(*STATION_MINUTE_KEY, "local_date", "tz").agg(
        latest_revision, *aggregates
    )
    return minutes.select("*", "winner.*").drop("winner")


def format_valid_time() -> Column:
    """A minute's local time as snapshots show it, like ``3/5/2026 07:05``."""
    return times.format_timestamp_ntz(
        times.to_local_ntz("minute_ts", F.col("tz")), VALID_TIME_FORMAT
    )


def day_highs(sensor_minutes: DataFrame) -> DataFrame:
    """Compute coverage, high, low, and the high's count and latest time per station and day."""
    daily_high = F.max("temp_f").over(Window.partitionBy(*STATION_DAY_KEY))
    high_ts = F.when(F.col("temp_f") == daily_high, F.col("minute_ts"))
    return (
        sensor_minutes.withColumn("high_ts", high_ts)
        .groupBy(*STATION_DAY_KEY)
        .agg(
            F.count("*").alias("minutes"),
            F.count_if(F.col("temp_f").isNull()).alias("missing_minutes"),
            F.max("temp_f").alias("high_f"),
            F.min("temp_f").alias("low_f"),
            F.count("high_ts").alias("occurrences"),
            F.max("high_ts").alias("last_high_ts"),
        )
    )


def find_outages(sensor_minutes: DataFrame, longer_than_minutes: int = 30) -> DataFrame:
    """Find gaps between a station's consecutive temperatures that are long enough to miss a high."""
    lagged_readings = with_previous(
        sensor_minutes.filter("temp_f IS NOT NULL"),
        keys=["station_id"],
        order=["minute_ts"],
        slice_no=times.time_bucket("minute_ts", times.DAY),
        columns=["minute_ts", "temp_f"],
    )
    gap_minutes = divide_trunc(
        times.seconds_between("previous.minute_ts", "minute_ts"), times.MINUTE
    )
    return lagged_readings.select(
        "station_id",
        F.col("previous.minute_ts").alias("last_seen"),
        F.col("minute_ts").alias("next_seen"),
        gap_minutes.alias("gap_minutes"),
        F.col("previous.temp_f").alias("temp_before_f"),
        F.col("temp_f").alias("temp_after_f"),
    ).filter(F.col("gap_minutes") > longer_than_minutes)


def get_latest_available_files(
    listings: DataFrame,
    readings: DataFrame,
    max_candidates: int = 12,
    max_files: int = 2,
) -> DataFrame:
    """Return up to ``max_files`` of the newest files available when each listing was fetched.

    Only the ``max_candidates`` newest links in a directory listing are considered. Every listing
    produces a row; ``files`` is empty if none of its candidates were available.
    """
    links = F.array_distinct(F.regexp_extract_all("html", F.lit(_FILE_LINK_PATTERN)))
    candidate_files = F.slice(F.sort_array(links, asc=False), 1, max_candidates)
    arrivals = readings.groupBy("source_file").agg(
        F.min("published_at").alias("published_at")
    )
    file_entry = F.struct((F.col("pos") + 1).alias("listed_rank"), "file_name")
    available_files = F.collect_list(
        F.when(F.col("published_at") <= F.col("fetched_at"), file_entry)
    )
    listing_key = ["page_id", "source_key", "fetched_at"]
    return (
        listings.select(
            *listing_key, F.posexplode_outer(candidate_files).alias("pos", "file_name")
        )
        .withColumn("source_file", F.concat("source_key", F.lit("/"), "file_name"))
        .join(arrivals, "source_file", "left")
        .groupBy(*listing_key)
        .agg(F.slice(F.sort_array(available_files), 1, max_files).alias("files"))
    )
