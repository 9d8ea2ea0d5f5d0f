"""Generate trading signals by joining observations to published lookups, forecasts and quotes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions import times
from skyledger.functions.numbers import divide_floor, divide_ceil
from skyledger.operators import rise
from skyledger.operators.events import covers_temperature
from skyledger.operators.ordering import asof_join, asof_join_within
from skyledger.operators.sizing import hint_sort_merge_join

PUBLICATION_KEY = ["station_id", "event_date", "lookup_at"]
QUOTE_SECONDS = times.HOUR

# Lookups are published every six hours from midnight UTC and indexed from the Unix epoch.
_PERIOD_MICROS = 6 * times.HOUR * times.MICROS_PER_SECOND


def last_publication_index(timestamp: Column | str) -> Column:
    """Return the index of the latest publication at or before ``timestamp``."""
    return divide_floor(F.unix_micros(timestamp), _PERIOD_MICROS)


def next_publication_index(timestamp: Column | str) -> Column:
    """Return the index of the first publication at or after ``timestamp``."""
    return divide_ceil(F.unix_micros(timestamp), _PERIOD_MICROS)


def publication_time(index: Column) -> Column:
    """Convert a publication index to its timestamp."""
    return F.timestamp_micros(index * _PERIOD_MICROS)


def build_publication_schedule(stations: DataFrame, indices: list[int]) -> DataFrame:
    """Return the publication time and local event date per station and index (``step``)."""
    return (
        stations.withColumn("step", F.explode(F.lit(indices).cast("array<bigint>")))
        .withColumn("lookup_at", publication_time(F.col("step")))
        .withColumn("event_date", times.local_date("lookup_at", F.col("tz")))
        .select(*PUBLICATION_KEY, "step")
    )


def sightings(briefs: DataFrame, stations: DataFrame) -> DataFrame:
    """Return briefs with a non-null high, each with its day's latest publication as of arrival.

    ``lookup_at`` is null if the report arrived before the day's first publication.
    """
    tz, event_date = F.col("tz"), F.col("event_date")
    last_index_of_day = (
        next_publication_index(times.day_start(F.date_add(event_date, 1), tz)) - 1
    )
    latest_lookup_at = publication_time(
        F.least(last_publication_index("landed_at"), last_index_of_day)
    )
    return (
        briefs.filter("high_f IS NOT NULL")
        .selectExpr(
            "file_path",
            "rec_no",
            "station_id",
            "market_date AS event_date",
            "high_f AS day_high_f",
            "analysis_payload.obs_ts",
            "analysis_payload.landed_at",
        )
        .join(stations.select("station_id", "tz"), "station_id")
        .withColumns(
            {
                "lookup_at": F.when(
                    latest_lookup_at >= times.day_start(event_date, tz),
                    latest_lookup_at,
                ),
                "hour_local": F.hour(times.to_local_ntz("obs_ts", tz)),
                "bucket_id": rise.assign_bucket(
                    F.col("day_high_f").cast("bigint") * 100
                ),
            }
        )
        .drop("tz", "obs_ts")
    )


def fair_values(priced_replies: DataFrame) -> DataFrame:
    """Return the fair value per accepted reply and contract, summing duplicate entries."""
    return (
        priced_replies.select("reply_id", "replied_at", F.inline("markets"))
        .groupBy("market_ticker", "replied_at", "reply_id")
        .agg(F.sum("yes_fair_value_cents").alias("fair_cents"))
    )


def market_signals(
    observations: DataFrame,
    lookups: DataFrame,
    catalog: DataFrame,
    forecasts: DataFrame,
    bars: DataFrame,
) -> DataFrame:
    """Generate a signal per :func:`sightings` row and same-day bracket, as of the row's arrival.

    A bracket below the observed high is ``ruled_out``. Otherwise the lookup and forecast must
    agree: ``buy_yes`` if the bracket covers the expected high and its fair value is above the ask,
    ``buy_no`` if it does not cover it and its fair value is below the bid. All other cases,
    including missing inputs, yield ``none``.
    """
    brackets = catalog.filter("has_bracket").select(
        "station_id", "event_date", "market_ticker", "has_bracket", "low_f", "high_f"
    )
    median_rise = divide_floor(F.rint(F.col("median") * 100).cast("bigint") + 50, 100)
    enriched = (
        observations.join(
            hint_sort_merge_join(lookups),
            [*PUBLICATION_KEY, "hour_local", "bucket_id"],
            "left",
        )
        .select(
            *observations.columns,
            (F.col("day_high_f") + median_rise).try_cast("int").name("expected"),
        )
        .join(hint_sort_merge_join(brackets), ["station_id", "event_date"])
    )
    forecast_columns = ["replied_at", "reply_id", "fair_cents"]
    enriched = asof_join(
        enriched, forecasts, ["market_ticker"], "landed_at", forecast_columns
    )
    enriched = enriched.withColumn("fair_cents", F.col("match.fair_cents")).drop(
        "match"
    )
    quotes = bars.withColumn("bar_at", times.from_epoch(F.col("bar_ts")))
    quote_columns = ["bar_at", "fetched_at", "yes_bid_cents", "yes_ask_cents"]
    enriched = asof_join_within(
        enriched, quotes, ["market_ticker"], "landed_at", quote_columns, QUOTE_SECONDS
    )

    expected_high = F.col("expected")
    fair_value = F.col("fair_cents")
    bid = F.col("match.yes_bid_cents")
    ask = F.col("match.yes_ask_cents")
    signal = (
        F.when(F.col("day_high_f") > F.col("high_f"), "ruled_out")
        .when(covers_temperature(expected_high) & (fair_value > ask), "buy_yes")
        .when(
            expected_high.isNotNull()
            & ~covers_temperature(expected_high)
            & (fair_value < bid),
            "buy_no",
        )
        .otherwise("none")
    )
    return enriched.select(
        "file_path",
        "rec_no",
        "market_ticker",
        "station_id",
        F.col("event_date").alias("market_date"),
        "day_high_f",
        "lookup_at",
        expected_high.alias("expected_high_f"),
        "fair_cents",
        bid.alias("bid_cents"),
        ask.alias("ask_cents"),
        signal.alias("signal"),
    )
