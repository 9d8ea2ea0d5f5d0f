"""Derive outlooks for each day's contracts from polled observations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions import times
from skyledger.functions.numbers import (
    divide_floor,
    to_fahrenheit_hundredths,
    to_nano_degrees,
)
from skyledger.operators import observations, rise
from skyledger.operators.events import covers_temperature
from skyledger.operators.observations import STATION_DAY_KEY

DAY_HIGH_SCHEMA = "station_id string, local_date date, max_c double"


def filter_polled_station_reports(records: DataFrame, stations: DataFrame) -> DataFrame:
    """Stage records that match the polled station and have a time and a temperature.

    Stations missing from ``stations`` are dropped.
    """
    station_reports = records.filter("record.icaoId = station_id").selectExpr(
        "station_id AS icao_id",
        "record_id",
        "poll_id",
        "polled_at",
        "obs_time",
        "temp_c",
    )
    return observations.stage(station_reports, stations)


def day_highs(staged: DataFrame, prior_highs: DataFrame) -> DataFrame:
    """Return the maximum temperature per station and day across ``staged`` and ``prior_highs``."""
    highs = staged.selectExpr(*STATION_DAY_KEY, "temp_c AS max_c").unionByName(
        prior_highs.select(*STATION_DAY_KEY, "max_c")
    )
    return highs.groupBy(*STATION_DAY_KEY).agg(F.max("max_c").alias("max_c"))


def outlooks(
    reports: DataFrame, prior_highs: DataFrame, model: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Classify each contract for a report's day by the running high and the model's projected high.

    ``prior_highs`` holds the daily highs before these reports. Reports from the same poll are
    treated as arriving together.
    """

    def round_to_degrees(hundredths: Column) -> Column:
        return divide_floor(hundredths + 50, 100)

    polled_high = F.max("temp_c").over(
        Window.partitionBy(*STATION_DAY_KEY).orderBy("polled_at", "poll_id")
    )
    running_max = F.col("running_max")
    projected = {
        name: running_max + F.rint(F.col(name) * 100).cast("bigint")
        for name in rise.QUARTILES
    }
    outlook = (
        F.when(round_to_degrees(running_max) > F.col("high_f"), "ruled_out")
        .when(
            covers_temperature(round_to_degrees(running_max)) & F.isnull("high_f"),
            "secured",
        )
        .when(F.isnull("median"), "no_model")
        .when(covers_temperature(round_to_degrees(projected["median"])), "expected")
        .otherwise("open")
    )
    return (
        reports.join(prior_highs, STATION_DAY_KEY, "left")
        .withColumn(
            "running_max",
            to_fahrenheit_hundredths(to_nano_degrees(F.greatest(polled_high, "max_c"))),
        )
        .withColumns(
            {
                "hour_local": F.hour("obs_local"),
                "bucket_id": rise.assign_bucket(running_max),
            }
        )
        .join(model, rise.MODEL_CELL_KEY, "left")
        .join(
            catalog.filter("has_bracket").withColumnRenamed("event_date", "local_date"),
            STATION_DAY_KEY,
        )
        .select(
            "station_id",
            "record_id",
            "market_ticker",
            F.col("local_date").alias("market_date"),
            "hour_local",
            (running_max / 100).alias("running_max_f"),
            *[
                (value / 100).alias(f"projected_{name}_f")
                for name, value in projected.items()
            ],
            outlook.alias("outlook"),
        )
    )


def poll_day_index() -> Column:
    """Return a poll's local date in epoch days, the step at which its reports become available."""
    return F.unix_date(times.local_date("polled_at", F.col("tz"))).cast("bigint")


def get_daily_runs(polls: DataFrame, stations: DataFrame) -> DataFrame:
    """Return the local dates each known station was polled on, as ``step`` and ``event_date``."""
    return (
        polls.join(stations, "station_id")
        .select("station_id", "series_ticker", poll_day_index().alias("step"))
        .distinct()
        .withColumn("event_date", F.date_from_unix_date("step"))
    )
