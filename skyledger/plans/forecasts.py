"""Queries over LLM forecasts generated from weather bulletins."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators import briefings, forecasts, replies, sections
from skyledger.operators.sizing import estimate_partition_count
from skyledger.plans.markets import station_contracts
from skyledger.plans.texts import load_official_reports, load_stored_bulletins
from skyledger.session import materialize
from skyledger.sources.tables import InputReader, spread


def _load_candidate_events(reader: InputReader, bulletins: DataFrame) -> DataFrame:
    return briefings.join_candidate_events(
        bulletins, *reader.tables("market_events", "market_history")
    )


def briefed_bulletins(
    spark: SparkSession,
    data_dir: str,
    stored_after: datetime | None = None,
    min_tasks: int = 1,
) -> DataFrame:
    """Return stored bulletins with their sections and candidate events.

    ``stored_after`` filters to bulletins stored or replied to after that time. Three downstream
    steps read the bulletins, so the text is parsed once and the required sections are materialized.
    """
    bulletins = load_stored_bulletins(spark, data_dir)
    if stored_after:
        model_replies = InputReader(spark, data_dir).table("forecast_replies")
        new_reply_paths = model_replies.filter(
            replies.is_newer_than(stored_after)
        ).select("bulletin_path")
        has_new_reply = F.col("bulletin_path").isin(new_reply_paths.dropna())
        bulletins = bulletins.filter(
            (F.col("stored_at") > stored_after) | has_new_reply
        )
    bulletins = sections.with_sections(
        bulletins, sections.SHORT_TERM, sections.AVIATION
    )
    bulletins = materialize(bulletins, "bulletin-sections")
    return briefings.brief(
        bulletins,
        _load_candidate_events(InputReader(spark, data_dir), bulletins),
        min_tasks,
    )


def load_model_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw LLM replies."""
    return spread(InputReader(spark, data_dir).table("forecast_replies"), "reply_id")


def checked_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every reply with its validation result.

    Each reply is validated in the task that builds its bulletin's briefing, so the partition count
    has to scale with the number of replies.
    """
    model_replies = load_model_replies(spark, data_dir)
    num_partitions = estimate_partition_count(
        model_replies, briefings.ROWS_PER_BRIEFING
    )
    return replies.validate_replies(
        model_replies, briefed_bulletins(spark, data_dir, min_tasks=num_partitions)
    )


def load_valid_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the replies that pass validation, each with its priced ``markets``."""
    return replies.price_accepted_replies(checked_replies(spark, data_dir))


def _build_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecasts.recommendations(load_valid_replies(spark, data_dir))


def candidate_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bulletin's point-in-time priced contracts for its issue day and the next two."""
    candidates = _load_candidate_events(
        InputReader(spark, data_dir), load_stored_bulletins(spark, data_dir)
    )
    contracts = F.posexplode_outer("contracts").alias("contract_pos", "contract")
    return candidates.select("*", contracts).select(
        "bulletin_path",
        "event_date",
        "contract_pos",
        "fetch_id",
        "event_ticker",
        "contract.*",
    )


def forecast_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one model input per bulletin: filtered sections, candidate contracts and a calendar."""
    return briefings.build_model_inputs(briefed_bulletins(spark, data_dir))


def price_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each accepted forecast's YES and NO fair values alongside market prices."""
    markets = F.posexplode("markets").alias("display_pos", "market")
    return (
        load_valid_replies(spark, data_dir)
        .select("reply_id", "target_event_date", markets)
        .withColumns(
            {
                "entry_pos": F.col("market.entry_pos"),
                "market": F.col("market").dropFields("entry_pos"),
            }
        )
        .select("reply_id", "entry_pos", "target_event_date", "market.*", "display_pos")
    )


def forecast_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the change in each day's forecast between consecutive bulletins."""
    return forecasts.compute_revisions(_build_recommendations(spark, data_dir))


def forecast_skill_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score forecasts against official highs and market prices, by model and lead time."""
    return forecasts.compute_skill_scores(
        _build_recommendations(spark, data_dir),
        load_official_reports(spark, data_dir),
        station_contracts(spark, data_dir),
    )
