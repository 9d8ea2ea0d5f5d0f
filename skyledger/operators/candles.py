"""One-minute price bars: deduplication, event-day filtering, hourly bars and the price surface."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions import times
from skyledger.functions.numbers import divide_floor, divide_ceil
from skyledger.functions.text import message

BAR_KEY = ["market_ticker", "bar_ts"]
STATION_EVENT_KEY = ["station_id", "event_date"]


def _deduplicate_pulls(
    candles: DataFrame, agg_func: Callable[[str, str], Column]
) -> DataFrame:
    """Return one row per bar, selected by applying ``agg_func`` over ``fetched_at``.

    Rows for a bar with the same fetch time are identical, so each column can be aggregated
    independently without a sort.
    """
    value_cols = [name for name in candles.columns if name not in BAR_KEY]
    return candles.groupBy(*BAR_KEY).agg(
        *[agg_func(name, "fetched_at").alias(name) for name in value_cols]
    )


def get_latest_bars(candles: DataFrame) -> DataFrame:
    """Return the most recently fetched version of each bar."""
    return _deduplicate_pulls(candles, F.max_by)


def first_pulls(candles: DataFrame) -> DataFrame:
    """Return the earliest fetched version of each bar."""
    return _deduplicate_pulls(candles, F.min_by)


def mid_price() -> Column:
    """Return the unrounded midpoint of a bar's bid and ask, or null for a one-sided quote."""
    return (F.col("yes_bid_cents").cast("double") + F.col("yes_ask_cents")) / 2


def get_two_sided_quotes(bars: DataFrame) -> DataFrame:
    """Filter to bars that have both a bid and an ask, and add ``mid_cents``."""
    return bars.withColumn("mid_cents", mid_price()).filter("mid_cents IS NOT NULL")


def bar_date() -> Column:
    """Return the UTC date of a bar."""
    return F.date_from_unix_date(divide_floor(F.col("bar_ts"), times.DAY).cast("int"))


def bar_hour_index() -> Column:
    """Return a bar's UTC hour as the number of whole hours since the Unix epoch."""
    return divide_floor(F.col("bar_ts"), times.HOUR)


def with_day_bounds(catalog: DataFrame) -> DataFrame:
    """Add the first and last epoch second of the local event day, which lasts 23 to 25 hours."""

    def to_midnight_epoch(date: Column) -> Column:
        return F.unix_seconds(times.day_start(date, F.col("tz")))

    return catalog.withColumns(
        {
            "day_start_ts": to_midnight_epoch(F.col("event_date")),
            "day_end_ts": to_midnight_epoch(F.date_add("event_date", 1)) - 1,
        }
    )


def contracts_due(
    catalog: DataFrame, manifest: DataFrame, changed_bars: DataFrame
) -> DataFrame:
    """Return the contracts whose bars need refreshing, based on the ``manifest`` of earlier runs.

    Each series' high-water mark is its latest event that was finalized when its bars were last
    stored. Contracts after that date are always included. The rest are included only if they are
    not stored yet or appear in ``changed_bars``.
    """
    unchanged_contracts = manifest.join(
        changed_bars, "market_ticker", "left_anti"
    ).select("market_ticker", "event_date", F.lit(True).alias("is_unchanged"))
    high_water_marks = (
        manifest.filter("event_finalized")
        .groupBy("series_ticker")
        .agg(F.max("event_date").alias("settled_through"))
    )
    return (
        catalog.join(high_water_marks, "series_ticker", "left")
        .join(unchanged_contracts, ["market_ticker", "event_date"], "left")
        .filter(
            "is_unchanged IS NULL OR settled_through IS NULL OR event_date > settled_through"
        )
        .drop("settled_through", "is_unchanged")
    )


def get_event_day_bars(contracts: DataFrame, candles: DataFrame) -> DataFrame:
    """Return the latest version of each bar in its contract's event day, with ``event_date``."""
    day_bounds = with_day_bounds(contracts).select(
        "market_ticker", "event_date", "day_start_ts", "day_end_ts"
    )
    return get_latest_bars(
        candles.join(day_bounds, "market_ticker")
        .filter("bar_ts BETWEEN day_start_ts AND day_end_ts")
        .drop("day_start_ts", "day_end_ts")
    )


def build_manifest(contracts: DataFrame, bars: DataFrame) -> DataFrame:
    """Build one row per contract with its storage key, day bounds and stored bar statistics."""
    bar_stats = bars.groupBy("event_date", "market_ticker").agg(
        F.count("*").alias("bar_count"),
        F.min("bar_ts").alias("first_bar_ts"),
        F.max("bar_ts").alias("last_bar_ts"),
        F.sum("volume").alias("volume"),
    )
    storage_key = message("%s/%s/%s.json", "series_ticker", "event_date", "suffix")
    return (
        with_day_bounds(contracts)
        .join(bar_stats, ["event_date", "market_ticker"], "left")
        .fillna(0, ["bar_count", "volume"])
        .withColumn("store_key", storage_key)
    )


def aggregate_hourly_bars(bars: DataFrame) -> DataFrame:
    """Aggregate one-minute bars into one bar per contract and UTC hour."""

    def bar_ts_if_not_null(name: str) -> Column:
        return F.when(F.col(name).isNotNull(), F.col("bar_ts"))

    hour_ts = F.timestamp_seconds(bar_hour_index() * times.HOUR).alias("hour_ts")
    return bars.groupBy(
        "market_ticker", hour_ts, bar_hour_index().alias("hour_no")
    ).agg(
        F.count("*").alias("bars"),
        F.min_by("open_cents", bar_ts_if_not_null("open_cents")).alias("open_cents"),
        F.max("high_cents").alias("high_cents"),
        F.min("low_cents").alias("low_cents"),
        F.max_by("close_cents", bar_ts_if_not_null("close_cents")).alias("close_cents"),
        F.zeroifnull(F.sum("volume")).alias("volume"),
        F.max_by("open_interest", bar_ts_if_not_null("open_interest")).alias(
            "open_interest"
        ),
    )


def get_hourly_prices(catalog: DataFrame, bars: DataFrame) -> DataFrame:
    """Return each catalog row with its latest quote as of the start of each event-day hour.

    Quotes are bucketed into the first hour that starts at or after them, and only the latest quote
    per bucket is kept. This leaves at most 25 rows per contract to forward-fill, regardless of
    trading activity.
    """
    contracts = with_day_bounds(catalog).withColumn(
        "hours", divide_ceil(F.col("day_end_ts") - F.col("day_start_ts"), times.HOUR)
    )
    first_hour = divide_ceil(F.expr("greatest(bar_ts - day_start_ts, 0)"), times.HOUR)
    hourly_quotes = (
        get_two_sided_quotes(bars)
        .join(contracts, "market_ticker")
        .withColumn("first_hour", first_hour)
        .filter("first_hour < hours")
        .groupBy(*contracts.columns, "first_hour")
        .agg(
            F.max("bar_ts").alias("bar_ts"),
            F.max_by("mid_cents", "bar_ts").alias("mid_cents"),
        )
    )
    contract_window = Window.partitionBy(*STATION_EVENT_KEY, "market_ticker").orderBy(
        "first_hour"
    )
    hour_epoch = F.col("day_start_ts") + F.col("hour_no") * times.HOUR
    return (
        hourly_quotes.repartition(*STATION_EVENT_KEY)
        .withColumn(
            "last_hour",
            F.coalesce(F.lead("first_hour").over(contract_window), "hours") - 1,
        )
        .withColumn("hour_no", F.explode(F.sequence("first_hour", "last_hour")))
        .withColumn("hour_ts", F.timestamp_seconds(hour_epoch))
        .select(
            *catalog.columns,
            "hour_ts",
            F.hour(times.to_local_ntz("hour_ts", F.col("tz"))).alias("hour_local"),
            "mid_cents",
            (hour_epoch - F.col("bar_ts")).alias("quote_age_seconds"),
        )
    )


def with_implied_probability(prices: DataFrame) -> DataFrame:
    """Add each price from :func:`get_hourly_prices` as a share of its event's total that hour."""
    event_total = F.sum("mid_cents").over(
        Window.partitionBy(*STATION_EVENT_KEY, "hour_ts")
    )
    return prices.withColumn("total_mid_cents", event_total).withColumn(
        "implied_probability", F.try_divide("mid_cents", "total_mid_cents")
    )


def get_settled_prices(catalog: DataFrame, bars: DataFrame) -> DataFrame:
    """Return :func:`get_hourly_prices` for contracts that have a bracket and a known outcome."""
    return get_hourly_prices(catalog.filter("has_bracket AND won IS NOT NULL"), bars)


def with_ticker_prefix(observations: DataFrame, stations: DataFrame) -> DataFrame:
    """Add the ``ticker_prefix`` for each observation's local date, like ``SERIES-26NOV01-``."""
    date_segment = F.upper(F.date_format("local_date", "-yyMMMdd-"))
    return observations.join(
        stations.select("station_id", "series_ticker"), "station_id"
    ).select(
        "file_path",
        "rec_no",
        "station_id",
        "temp_c",
        "landed_at",
        F.concat("series_ticker", date_segment).alias("ticker_prefix"),
    )


def join_subsequent_quotes(
    observations: DataFrame, bars: DataFrame, within_seconds: int = 900
) -> DataFrame:
    """Join each :func:`with_ticker_prefix` row to its event's bars shortly after ``landed_at``.

    The join key is the event plus a time bucket of ``within_seconds``, so each observation is
    compared with two buckets of bars instead of the whole day.
    """
    landed_bucket = times.time_bucket("landed_at", within_seconds)
    ticker_prefix = F.regexp_extract("market_ticker", r"(?s)\A.*?-\d\d[A-Z]{3}\d\d-", 0)
    keyed_bars = bars.withColumns(
        {
            "ticker_prefix": ticker_prefix,
            "slice_no": divide_floor(F.col("bar_ts"), within_seconds),
        }
    )
    bar_at = F.timestamp_seconds("bar_ts")
    landed_at = F.col("landed_at")
    return (
        observations.withColumn(
            "slice_no", F.explode(F.array(landed_bucket, landed_bucket + 1))
        )
        .join(keyed_bars, ["ticker_prefix", "slice_no"])
        .filter(
            (bar_at > landed_at)
            & (bar_at <= landed_at + times.seconds_interval(within_seconds))
        )
        .select(
            "file_path",
            "rec_no",
            *BAR_KEY,
            "station_id",
            "temp_c",
            times.seconds_between(landed_at, bar_at).alias("seconds_after"),
            "yes_bid_cents",
            "yes_ask_cents",
        )
    )
