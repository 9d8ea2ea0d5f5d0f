"""Airport observations: local time, deduplication, daily ranges, briefs and feed quality."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions import times
from skyledger.functions.numbers import report_degrees_f, round_half_even
from skyledger.functions.text import message
from skyledger.operators.ordering import (
    range_slice_id,
    latest_per_key,
    with_previous,
    with_running_totals,
)

STATION_DAY_KEY = ["station_id", "local_date"]
ARRIVAL_ORDER = ["landed_at", "file_path", "rec_no"]
LATE_AFTER_SECONDS = 3600
LOOKUP_FOLDER = "processed/current_day_market"

_BRIEF_TEMPLATE = """Observation at %s: %s | %s | %s
Temperature %s°C / %s°F, dew point %s°C / %s°F
Wind %s at %s kt, flight category %s
So far on %s: high %s°C / %s°F, low %s°C / %s°F, from %s reports
Lookup: %s
%s"""
_BRIEF_TEMPLATE_COLUMNS = """
    station_id obs_time_utc obs_time_et obs_time_pt temp_c temp_f dewp_c dewp_f wdir wspd flt_cat
    market_date high_c high_f low_c low_f matched_count lookup_key raw_ob""".split()
_PAYLOAD_FIELDS = (
    "obs_ts temp_c dewp_c wdir wspd flt_cat raw_ob max_c min_c landed_at".split()
)


def _with_obs_timestamp(observations: DataFrame) -> DataFrame:
    renamed = observations.withColumnRenamed("icao_id", "station_id").filter(
        "obs_time IS NOT NULL"
    )
    return renamed.withColumn("obs_ts", F.timestamp_seconds("obs_time"))


def _with_local_time(timestamped: DataFrame, stations: DataFrame) -> DataFrame:
    return (
        timestamped.join(stations.select("station_id", "tz"), "station_id")
        .withColumn("obs_local", times.to_local_ntz("obs_ts", F.col("tz")))
        .withColumn("local_date", F.col("obs_local").cast("date"))
    )


def localize(observations: DataFrame, stations: DataFrame) -> DataFrame:
    """Add ``obs_ts``, ``obs_local`` and ``local_date`` to observations.

    Rows with a null observation time or an unknown station are dropped.
    """
    return _with_local_time(_with_obs_timestamp(observations), stations)


def stage(observations: DataFrame, stations: DataFrame) -> DataFrame:
    """Apply :func:`localize` to reports with a temperature, keeping duplicates and corrections."""
    return localize(observations.filter("temp_c IS NOT NULL"), stations)


def deduplicate_observations(observations: DataFrame, stations: DataFrame) -> DataFrame:
    """Return one staged row per station and timestamp: the last record of the greatest file path.

    The key uses ``obs_ts`` rather than local time, so both occurrences of the repeated hour at
    the end of daylight saving time are kept.
    """
    timestamped = _with_obs_timestamp(observations.filter("temp_c IS NOT NULL"))
    latest = latest_per_key(
        timestamped, ["station_id", "obs_ts"], ["file_path", "rec_no"]
    )
    return _with_local_time(latest, stations)


def get_latest_dates(observations: DataFrame, stations: DataFrame) -> DataFrame:
    """Return each station's latest local date with a temperature as ``newest_date``."""
    timestamped = _with_obs_timestamp(observations.filter("temp_c IS NOT NULL"))
    latest = timestamped.groupBy("station_id").agg(F.max("obs_ts").alias("obs_ts"))
    return _with_local_time(latest, stations).selectExpr(
        "station_id", "local_date AS newest_date"
    )


def _whole_degree_range() -> dict[str, Column]:
    """Build rounded high and low columns, deriving both °C and °F from the unrounded values."""
    return {
        "high_c": round_half_even(F.col("max_c")),
        "low_c": round_half_even(F.col("min_c")),
        "high_f": report_degrees_f(F.col("max_c")),
        "low_f": report_degrees_f(F.col("min_c")),
    }


def aggregate_daily_range(staged: DataFrame) -> DataFrame:
    """Compute the high, low and report count per station and local day."""
    range_columns = _whole_degree_range()
    return (
        staged.groupBy(*STATION_DAY_KEY)
        .agg(
            F.max("temp_c").alias("max_c"),
            F.min("temp_c").alias("min_c"),
            F.count("*").alias("matched_count"),
        )
        .withColumns(range_columns)
        .select(*STATION_DAY_KEY, *range_columns, "matched_count")
    )


def get_first_arrivals_by_degree(staged: DataFrame) -> DataFrame:
    """Return the earliest arrival time of each whole ``degrees_f`` per station and local day.

    These few rows per day are enough to reconstruct the known daily high at any point in time.
    """
    degrees = report_degrees_f(F.col("temp_c")).alias("degrees_f")
    return staged.groupBy(*STATION_DAY_KEY, degrees).agg(
        F.min("landed_at").alias("landed_at")
    )


def briefs(arrivals: DataFrame, prior_ranges: DataFrame | None = None) -> DataFrame:
    """Build a brief for each :func:`localize` row, with the daily range as of its arrival time.

    ``prior_ranges`` is the :func:`get_published_ranges` output for earlier batches and seeds each
    day's running aggregates. ``analysis_payload`` holds the unrounded values for downstream
    consumers of the lookup.
    """
    day_key = ["station_id", "market_date"]
    temp = F.col("temp_c")
    ranges = with_running_totals(
        arrivals.withColumnRenamed("local_date", "market_date"),
        keys=day_key,
        order=ARRIVAL_ORDER,
        slice_no=times.time_bucket("landed_at", 4 * times.HOUR),
        totals={
            "max_c": (F.max, temp),
            "min_c": (F.min, temp),
            "matched_count": (F.sum, temp.isNotNull().cast("bigint")),
        },
    )
    if prior_ranges is not None:
        prior_totals = prior_ranges.selectExpr(
            *day_key, "max_c AS _max_c", "min_c AS _min_c", "matched_count AS _count"
        )
        ranges = ranges.join(prior_totals, day_key, "left").withColumns(
            {
                "max_c": F.greatest("max_c", "_max_c"),
                "min_c": F.least("min_c", "_min_c"),
                "matched_count": F.col("matched_count") + F.zeroifnull("_count"),
            }
        )
    display_columns = {
        "lookup_key": message(f"{LOOKUP_FOLDER}/%s.parquet", "market_date"),
        "obs_time_utc": times.format_utc("obs_ts"),
        "obs_time_et": times.format_eastern("obs_ts"),
        "obs_time_pt": times.format_pacific("obs_ts"),
        "temp_f": report_degrees_f(temp),
        "dewp_f": report_degrees_f(F.col("dewp_c")),
        **_whole_degree_range(),
    }
    return ranges.withColumns(display_columns).select(
        "file_path",
        "rec_no",
        *day_key,
        *display_columns,
        "matched_count",
        message(_BRIEF_TEMPLATE, *_BRIEF_TEMPLATE_COLUMNS).alias("message"),
        F.struct(*_PAYLOAD_FIELDS).alias("analysis_payload"),
    )


def get_published_ranges(published: DataFrame) -> DataFrame:
    """Return the latest range and report count per station-day from published :func:`briefs`."""
    return published.groupBy("station_id", "market_date").agg(
        F.max("analysis_payload.max_c").alias("max_c"),
        F.min("analysis_payload.min_c").alias("min_c"),
        F.max("matched_count").alias("matched_count"),
    )


def compute_feed_quality(observations: DataFrame, stations: DataFrame) -> DataFrame:
    """Count unusable, new, repeated, corrected and late reports per ICAO ID and UTC arrival date.

    A report for a previously seen observation time is a repeat if its temperature and text match
    the previous arrival's, and a correction otherwise.
    """
    known_stations = stations.select(
        F.col("station_id").alias("icao_id"), F.lit(True).alias("listed")
    )
    reports = observations.join(known_stations, "icao_id", "left")
    is_usable = F.expr(
        "listed IS NOT NULL AND obs_time IS NOT NULL AND temp_c IS NOT NULL"
    )
    compare_columns = ["temp_c", "raw_ob"]
    versions = with_previous(
        reports.filter(is_usable),
        keys=["icao_id", "obs_time"],
        order=ARRIVAL_ORDER,
        slice_no=range_slice_id(observations, ARRIVAL_ORDER),
        columns=compare_columns,
    )
    status = (
        F.when(F.col("previous").isNull(), "new")
        .when(F.col("previous") == F.struct(*compare_columns), "repeated")
        .otherwise("corrected")
    )
    classified = versions.withColumn("verdict", status).unionByName(
        reports.filter(~is_usable).withColumn("verdict", F.lit("unusable")),
        allowMissingColumns=True,
    )
    lag_seconds = F.when(
        F.col("verdict") == "new", F.unix_seconds("landed_at") - F.col("obs_time")
    )
    landed_date = times.to_utc_ntz("landed_at").cast("date").alias("landed_date")
    return classified.groupBy("icao_id", landed_date).agg(
        *[
            F.count_if(F.col("verdict") == name).alias(f"{name}_rows")
            for name in ("unusable", "new", "repeated", "corrected")
        ],
        F.count_if(lag_seconds > LATE_AFTER_SECONDS).alias("late_rows"),
        F.max(lag_seconds).alias("max_lag_seconds"),
    )


def with_active_forecast(cleaned: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Join each observation to the latest-issued airport forecast valid at its timestamp.

    Forecasts are split into hourly segments within the station's observed time range, and only
    the latest is kept among segments covering the same interval. However many forecasts overlap,
    an observation is compared with at most one that spans its whole hour, plus the few that start
    or end within it.
    """
    obs_bounds = cleaned.groupBy("station_id").agg(
        F.min("obs_ts").alias("first_ts"), F.max("obs_ts").alias("last_ts")
    )
    hour_start = F.timestamp_seconds(F.col("hour_no") * times.HOUR)
    hour_buckets = F.sequence(
        times.time_bucket(F.greatest("starts", "first_ts"), times.HOUR),
        times.time_bucket(F.least("valid_to", "last_ts"), times.HOUR),
    )
    segments = (
        forecasts.dropna(subset=["issued_at", "valid_from", "valid_to"])
        .withColumn("starts", F.greatest("issued_at", "valid_from"))
        .join(obs_bounds, "station_id")
        .filter("starts < valid_to AND starts <= last_ts AND valid_to > first_ts")
        .repartition("station_id", "starts")
        .withColumn("hour_no", F.explode(hour_buckets))
        .groupBy(
            "station_id",
            "hour_no",
            F.greatest("starts", hour_start).alias("starts"),
            F.least("valid_to", hour_start + times.seconds_interval(times.HOUR)).alias(
                "ends"
            ),
        )
        .agg(F.max(F.struct("issued_at", "polled_at", "record_id")).alias("forecast"))
        .groupBy("station_id", "hour_no")
        .agg(F.collect_list(F.struct("forecast", "starts", "ends")).alias("pieces"))
    )
    obs_ts = F.col("obs_ts")
    active_segments = F.filter(
        "pieces", lambda s: (s["starts"] <= obs_ts) & (obs_ts < s["ends"])
    )
    return (
        cleaned.withColumn("hour_no", times.time_bucket("obs_ts", times.HOUR))
        .join(segments, ["station_id", "hour_no"], "left")
        .withColumn("forecast", F.array_max(active_segments)["forecast"])
        .select(*cleaned.columns, "forecast.record_id", "forecast.issued_at")
        .withColumn("age_seconds", times.seconds_between("issued_at", "obs_ts"))
    )
