"""Parse airport forecasts (TAF) into periods and verify them against observations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions import times
from skyledger.functions.arrays import last_element, evaluate_once
from skyledger.functions.numbers import divide_floor

FORECAST_KEY = ["station_id", "record_id"]
# Ordered from best to worst.
FLIGHT_CATEGORIES = ["VFR", "MVFR", "IFR", "LIFR"]

_PERIOD_START_PATTERN = r"(?<= )(?=FM\d{6} )"
_CHANGE_GROUPS_PATTERN = r"(?s)(?<= )(?:TEMPO|BECMG|PROB).*"
_VISIBILITY_PATTERN = r" (?:P?(\d+)|(?:(\d+) )?(\d+)/(0*[1-9]\d*))SM "
_CEILING_PATTERN = r" (?:BKN|OVC|VV)(\d{3})"


def _next_period_start(previous_start: Column, period: Column) -> Column:
    """Return the first timestamp after ``previous_start`` matching the period's ``FMddhhmm``.

    Every day of the month recurs within three calendar months, so three candidates are enough.
    """
    day, hour, minute = (period.substr(pos, 2).cast("int") for pos in (3, 5, 7))

    def make_candidate(month_offset: Column) -> Column:
        month = F.add_months(times.local_date(previous_start, "UTC"), month_offset)
        parts = [
            F.year(month),
            F.month(month),
            day,
            hour,
            minute,
            F.lit(0),
            F.lit("UTC"),
        ]
        return F.try_make_timestamp(*parts)

    candidates = F.transform(F.lit([0, 1, 2]), make_candidate)
    return F.array_min(F.filter(candidates, lambda start: start > previous_start))


def split_periods(forecasts: DataFrame) -> DataFrame:
    """Split each forecast into period ``texts`` and ``starts``; set ``reject_reason`` if invalid."""

    def append_next_start(acc: Column, period: Column) -> Column:
        return F.array_append(acc, _next_period_start(last_element(acc), period))

    normalized_text = F.regexp_replace(
        F.concat(F.lit(" "), "raw_taf", F.lit(" ")), r"\s+", " "
    )
    starts = F.aggregate(
        F.slice("texts", 2, F.size("texts")), F.array("valid_from"), append_next_start
    )
    reject_reason = (
        F.when(F.isnull("raw_taf"), "no_text")
        .when(F.expr("(valid_from < valid_to) IS NOT TRUE"), "bad_validity")
        .when(
            F.expr("(element_at(starts, -1) < valid_to) IS NOT TRUE"), "bad_change_time"
        )
    )
    return (
        forecasts.select(*FORECAST_KEY, "raw_taf", "valid_from", "valid_to")
        .withColumn(
            "texts", evaluate_once(F.split(normalized_text, _PERIOD_START_PATTERN))
        )
        .withColumn("starts", evaluate_once(starts))
        .withColumn("reject_reason", reject_reason)
    )


def parse_periods(split_forecasts: DataFrame) -> DataFrame:
    """Parse the prevailing visibility, ceiling and flight category of each forecast period."""
    whole_miles, mixed_whole, numerator, denominator = (
        F.regexp_extract("prevailing", _VISIBILITY_PATTERN, group).try_cast("double")
        for group in (1, 2, 3, 4)
    )
    layer_heights = F.regexp_extract_all("prevailing", F.lit(_CEILING_PATTERN)).cast(
        "array<int>"
    )
    category = (
        F.when(F.expr("ceiling_ft < 500 OR visibility_sm < 1"), "LIFR")
        .when(F.expr("ceiling_ft < 1000 OR visibility_sm < 3"), "IFR")
        .when(F.expr("ceiling_ft <= 3000 OR visibility_sm <= 5"), "MVFR")
        .when(F.expr("ceiling_ft IS NOT NULL OR visibility_sm IS NOT NULL"), "VFR")
    )
    return (
        split_forecasts.filter("reject_reason IS NULL")
        .select("*", F.posexplode("texts").alias("pos", "text"))
        .withColumn("prevailing", F.regexp_replace("text", _CHANGE_GROUPS_PATTERN, ""))
        .select(
            *FORECAST_KEY,
            F.get("starts", "pos").alias("starts_at"),
            F.coalesce(F.get("starts", F.col("pos") + 1), "valid_to").alias("ends_at"),
            F.coalesce(
                whole_miles, F.zeroifnull(mixed_whole) + numerator / denominator
            ).alias("visibility_sm"),
            (100 * F.array_min(layer_heights)).alias("ceiling_ft"),
        )
        .withColumn("category", category)
    )


def verify_forecasts(
    matched_observations: DataFrame, forecast_periods: DataFrame
) -> DataFrame:
    """Score the active forecast against each observed flight category, by station and lead time."""
    observed, forecast = (
        F.array_position(F.lit(FLIGHT_CATEGORIES), F.col(c))
        for c in ("flt_cat", "category")
    )
    observed_low = observed > 1
    forecast_low = forecast > 1
    return (
        matched_observations.join(forecast_periods, FORECAST_KEY)
        .filter(
            F.expr("starts_at <= obs_ts AND obs_ts < ends_at")
            & (observed > 0)
            & (forecast > 0)
        )
        .groupBy(
            "station_id",
            divide_floor(F.col("age_seconds"), times.HOUR)
            .cast("int")
            .alias("lead_hours"),
        )
        .agg(
            F.count("*").alias("compared"),
            F.count_if(forecast == observed).alias("matched"),
            F.count_if(forecast < observed).alias("too_optimistic"),
            F.count_if(forecast > observed).alias("too_pessimistic"),
            F.count_if(observed_low & forecast_low).alias("low_hits"),
            F.count_if(observed_low & ~forecast_low).alias("low_misses"),
            F.count_if(forecast_low & ~observed_low).alias("false_alarms"),
        )
        .withColumn(
            "threat_score",
            F.expr("try_divide(low_hits, low_hits + low_misses + false_alarms)"),
        )
    )
