"""Queries over airport observations and the remaining-rise model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators import observations, polls, rise, rise_history, signals, tafs
from skyledger.session import materialize
from skyledger.sources.tables import InputReader, spread


def _load_source_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return InputReader(spark, data_dir).tables("observations", "stations")


def load_rise_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load deduplicated observations with their intraday progression as input to the rise model."""
    return rise.compute_progression(
        observations.deduplicate_observations(*_load_source_tables(spark, data_dir))
    )


def _compute_hourly_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    latest_dates = observations.get_latest_dates(*_load_source_tables(spark, data_dir))
    return rise.summarize_by_hour(load_rise_samples(spark, data_dir), latest_dates)


def clean_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each observation from tracked stations, with local time."""
    return observations.deduplicate_observations(
        *_load_source_tables(spark, data_dir)
    ).select(
        "station_id",
        "obs_ts",
        "obs_local",
        "local_date",
        "temp_c",
        "dewp_c",
        "flt_cat",
        "raw_ob",
        "file_path",
    )


def daily_temperature_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the observed high, low and report count per station and local day."""
    return observations.aggregate_daily_range(
        observations.stage(*_load_source_tables(spark, data_dir))
    )


def observation_feed_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid, duplicate, corrected and late reports per station and arrival date."""
    return observations.compute_feed_quality(*_load_source_tables(spark, data_dir))


def airport_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the airport forecasts (TAFs) that ingestion retains across all polls."""
    responses = spread(InputReader(spark, data_dir).table("weather_polls"), "poll_id")
    new_records = polls.filter_new_records(
        polls.parse_responses(responses, polls.TAF), polls.TAF
    )
    return polls.with_forecast_columns(new_records).drop("record", "record_json")


def _load_observed_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_observations(spark, data_dir).select("station_id", "obs_ts", "flt_cat")


def taf_in_force(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each observed flight category to the airport forecast active at observation time."""
    forecasts = airport_forecasts(spark, data_dir)
    return observations.with_active_forecast(
        _load_observed_categories(spark, data_dir), forecasts
    )


def taf_verification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score airport forecasts of fog and low cloud by station and lead time."""
    forecasts = materialize(airport_forecasts(spark, data_dir), "airport-forecasts")
    obs_with_forecast = observations.with_active_forecast(
        _load_observed_categories(spark, data_dir), forecasts
    )
    return tafs.verify_forecasts(
        obs_with_forecast, tafs.parse_periods(tafs.split_periods(forecasts))
    )


def intraday_progression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the day's running high, final high and remaining rise for each observation."""
    return load_rise_samples(spark, data_dir).selectExpr(
        "station_id",
        "obs_ts",
        "local_date",
        "hour_local",
        "running_max / 100 AS running_max_f",
        "final_max / 100 AS final_max_f",
        "rise / 100 AS remaining_delta_f",
        "bucket_id",
    )


def hourly_rise_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model the typical remaining rise per station and hour, over all history and recent days."""
    return rise.build_hourly_model(_compute_hourly_summaries(spark, data_dir))


def recent_rise_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each hour's recent rise with its historical baseline to detect regime changes."""
    return rise.compute_recent_shift(_compute_hourly_summaries(spark, data_dir))


def blended_rise_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model the remaining rise by hour and temperature bucket, adjusted toward recent weather."""
    return rise.build_blended_model(_compute_hourly_summaries(spark, data_dir))


def rise_histogram_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rise model samples added and retracted by each six-hourly publication.

    Retractions show how much of a published model relied on incomplete days and incorrect reports.
    """
    staged = observations.stage(*_load_source_tables(spark, data_dir))
    reports = staged.withColumn("step", signals.next_publication_index("landed_at"))
    changes = rise_history.compute_day_changes(
        rise_history.deduplicate_reports(reports)
    )
    return changes.select(
        *observations.STATION_DAY_KEY,
        signals.publication_time(changes["step"]).alias("lookup_at"),
        "hour_local",
        "bucket_id",
        (changes["rise"] / 100).alias("remaining_delta_f"),
        changes["times"].alias("samples"),
    )


def approx_rise_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate rise quartiles by hour and bucket, per station and across stations."""
    return rise.build_approx_model(load_rise_samples(spark, data_dir))


def rise_model_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often the actual rise fell within the quartiles known as of the previous day."""
    return rise.backtest(load_rise_samples(spark, data_dir))


def cloud_clearing_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the warming that follows morning fog or low cloud, by clearing hour."""
    return rise.aggregate_warming_by_clearing_hour(load_rise_samples(spark, data_dir))
