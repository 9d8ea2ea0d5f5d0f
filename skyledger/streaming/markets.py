"""Streaming jobs for price bars: hourly rollups and the observation-to-quote join.

A bar can be fetched or revised arbitrarily late, so no watermark could safely evict it from a
state store. These jobs instead log their input partitioned by hour or date, and read back only the
partitions that a batch affects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger.functions import times
from skyledger.operators import candles, observations
from skyledger.schemas import TABLE_SCHEMAS
from skyledger.sources.stores import DayTable
from skyledger.streaming.backlog import ArrivalOrder
from skyledger.streaming.runner import StreamJob, multiplex_streams, demultiplex_batch

CANDLE_SCHEMA = f"{TABLE_SCHEMAS['candles']}, hour_no bigint"
HOURLY_SCHEMA = """
    market_ticker string, hour_ts timestamp, bars bigint, open_cents int, high_cents int,
    low_cents int, close_cents int, volume bigint, open_interest bigint, hour_no bigint"""
QUOTE_SCHEMA = "market_ticker string, bar_ts bigint, yes_bid_cents int, yes_ask_cents int, utc_date date"
WATCHED_OBSERVATION_SCHEMA = """
    file_path string, rec_no int, station_id string, temp_c double, landed_at timestamp,
    ticker_prefix string, utc_date date"""
PAIR_SCHEMA = """
    file_path string, rec_no int, market_ticker string, bar_ts bigint, station_id string,
    temp_c double, seconds_after bigint, yes_bid_cents int, yes_ask_cents int"""


def stream_hourly_candles(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Aggregate one-minute bars into hourly bars, handling out-of-order data and revisions."""
    job = StreamJob(spark, "hourly_candles", data_dir, output_dir, every)
    candle_log = job.log("pulls", CANDLE_SCHEMA, day="hour_no")
    hourly_table = DayTable(spark, f"{job.root}/hours", HOURLY_SCHEMA, day="hour_no")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        candle_log.append(
            batch_df.withColumn("hour_no", candles.bar_hour_index()), batch_id
        )
        bars_df = candles.get_latest_bars(
            candle_log.history_of(batch_id, ["market_ticker", "hour_no"])
        )
        hourly_table.upsert(
            candles.aggregate_hourly_bars(bars_df), keys=["market_ticker"]
        )

    job.for_each_batch(job.arriving.table("candles"), process_batch)
    return hourly_table.read().drop("hour_no")


def _get_adjacent_dates(df: DataFrame) -> DataFrame:
    """Return each date in ``df`` and the days before and after, since a pair can span midnight."""
    return df.selectExpr(
        "explode(array(utc_date - 1, utc_date, utc_date + 1)) AS utc_date"
    )


def stream_observation_quotes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Join each observation to its day's market quotes in the 15 minutes after it lands.

    Only the first fetched version of each quote is used. A joined row is appended by the batch in
    which the later of its two sides arrives.
    """
    order = ArrivalOrder("coalesce(bar.fetched_at, observation.landed_at)")
    job = StreamJob(spark, "observation_quotes", data_dir, output_dir, every, order)
    observation_log = job.log(
        "observations", WATCHED_OBSERVATION_SCHEMA, day="utc_date"
    )
    quote_log = job.log("first_pulls", QUOTE_SCHEMA, day="utc_date")
    pair_log = job.log("pairs", PAIR_SCHEMA)

    def append_observations(raw_df: DataFrame, batch_id: int) -> DataFrame:
        stations_df = job.stations()
        obs_df = candles.with_ticker_prefix(
            observations.stage(raw_df, stations_df), stations_df
        )
        observation_log.append(
            obs_df.withColumn("utc_date", times.local_date("landed_at", "UTC")),
            batch_id,
        )
        return observation_log.read(batch_id)

    def append_new_quotes(raw_df: DataFrame, batch_id: int) -> DataFrame:
        bars_df = raw_df.withColumn("utc_date", candles.bar_date())
        new_bars_df = bars_df.join(
            quote_log.before(batch_id, bars_df), candles.BAR_KEY, "left_anti"
        )
        quote_log.append(candles.first_pulls(new_bars_df), batch_id)
        return quote_log.read(batch_id)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_obs_df = append_observations(
            demultiplex_batch(batch_df, "observation"), batch_id
        )
        new_quotes_df = append_new_quotes(demultiplex_batch(batch_df, "bar"), batch_id)
        all_quotes_df = quote_log.through(batch_id, _get_adjacent_dates(new_obs_df))
        prior_obs_df = observation_log.before(
            batch_id, _get_adjacent_dates(new_quotes_df)
        )
        new_obs_pairs_df = candles.join_subsequent_quotes(new_obs_df, all_quotes_df)
        pair_log.append(
            new_obs_pairs_df.unionByName(
                candles.join_subsequent_quotes(prior_obs_df, new_quotes_df)
            ),
            batch_id,
        )

    input_stream = multiplex_streams(
        observation=job.arriving.table("observations").select(
            "file_path", "rec_no", "icao_id", "obs_time", "temp_c", "landed_at"
        ),
        bar=job.arriving.table("candles").select(
            *candles.BAR_KEY, "fetched_at", "yes_bid_cents", "yes_ask_cents"
        ),
    )
    job.for_each_batch(input_stream, process_batch)
    return pair_log.read()
