"""Jobs that request model forecasts, validate the replies and store audit records."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators import briefings, forecasts, replies
from skyledger.plans.forecasts import (
    briefed_bulletins,
    checked_replies,
    load_model_replies,
)
from skyledger.schemas import TABLE_SCHEMAS
from skyledger.session import materialize, make_run_path
from skyledger.sources.hosted_model import HostedModel, with_replies
from skyledger.sources.stores import DayTable, overwrite_table

_VALIDATION_COLUMNS = ["reply_id", "bulletin_path", "reject_reason"]


def bulletin_model_forecasts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model: HostedModel | None = None,
    concurrency: int = 16,
) -> DataFrame:
    """Request each bulletin's target date, expected high, reasoning and contract probabilities.

    ``model`` defaults to the one in the session config; an error is raised if none is configured.
    Up to ``concurrency`` requests are in flight at a time. Replies are stored with the
    ``forecast_replies`` schema. Bulletins that the model has already answered are skipped; failed
    requests are written to an error table and retried on the next run.
    """
    output_dir = output_dir or make_run_path(spark, "model-forecasts")
    model = model or HostedModel.from_settings(spark)
    schema = f"{TABLE_SCHEMAS['forecast_replies']}, issue_date date"
    replies_table = DayTable(
        spark, f"{output_dir}/forecast_replies.parquet", schema, day="issue_date"
    )
    existing_replies = replies_table.read().filter(F.col("model_name") == model.name)
    pending_bulletins = briefed_bulletins(spark, data_dir).join(
        existing_replies, "bulletin_path", "left_anti"
    )
    inputs = briefings.build_model_inputs(pending_bulletins).filter(
        "reject_reason IS NULL"
    )
    prompts = inputs.selectExpr("bulletin_path", "today AS issue_date", "model_input")
    responses = with_replies(prompts, model.ask, concurrency).drop("model_input")
    responses = materialize(responses, "model-answers")
    overwrite_table(
        responses.filter("error IS NOT NULL"), f"{output_dir}/errors/model_requests"
    )
    new_replies = responses.filter("error IS NULL")
    metadata_cols = {
        "reply_id": F.xxhash64("bulletin_path", F.lit(model.name)),
        "replied_at": F.current_timestamp(),
        "model_name": F.lit(model.name),
    }
    replies_table.insert_if_absent(
        new_replies.withColumns(metadata_cols), keys=["bulletin_path", "model_name"]
    )
    return replies.parse_replies(replies_table.read()).selectExpr(
        "bulletin_path",
        "model_name",
        "try_cast(target_text AS date) AS target_event_date",
        "estimated_max_temp_f",
        "range_low_f",
        "range_high_f",
        "physical_reasoning",
        "inline_outer(entries) AS (market_ticker, probability_pct, yes_fair_value_cents)",
    )


def _get_rejected_replies(validated_replies: DataFrame) -> DataFrame:
    return validated_replies.filter("reject_reason IS NOT NULL").select(
        *_VALIDATION_COLUMNS, "reply_text"
    )


def validate_forecasts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate each model reply against its bulletin's contracts and quarantine invalid replies."""
    output_dir = output_dir or make_run_path(spark, "forecast-checks")
    validated_replies = checked_replies(spark, data_dir)
    results = materialize(
        validated_replies.select(*_VALIDATION_COLUMNS, "warnings", "reply_text"),
        "reply-verdicts",
    )
    overwrite_table(_get_rejected_replies(results), f"{output_dir}/quarantine/replies")
    return results.drop("reply_text")


def bulletin_recommendations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    stored_after: datetime | None = None,
) -> DataFrame:
    """Build validated, priced forecasts with audit records from bulletins and model replies.

    Records are upserted by target date and bulletin. Rejected bulletins and replies are quarantined
    with their reject reason. ``stored_after`` limits the run to newer replies and bulletins, plus
    all replies to the affected bulletins, and gives the run its own quarantine partition. Returns
    the model-versus-market summary of all stored records.
    """
    output_dir = output_dir or make_run_path(spark, "recommendations")
    run_partition = (
        f"stored_after={int(stored_after.timestamp()) if stored_after else 0}"
    )
    bulletins = materialize(
        briefed_bulletins(spark, data_dir, stored_after), "briefed-bulletins"
    )
    rejected_bulletins = bulletins.filter("reject_reason IS NOT NULL").select(
        "bulletin_path", "stored_at", "reject_reason"
    )
    overwrite_table(
        rejected_bulletins, f"{output_dir}/quarantine/bulletins/{run_partition}"
    )

    model_replies = load_model_replies(spark, data_dir)
    if stored_after:
        is_affected = F.col("bulletin_path").isin(bulletins.select("bulletin_path"))
        model_replies = model_replies.filter(
            replies.is_newer_than(stored_after) | is_affected
        )
    validated_replies = materialize(
        replies.validate_replies(model_replies, bulletins), "checked-replies"
    )
    overwrite_table(
        _get_rejected_replies(validated_replies),
        f"{output_dir}/quarantine/bulletin_replies/{run_partition}",
    )

    recommendations = forecasts.recommendations(
        replies.price_accepted_replies(validated_replies)
    )
    records = forecasts.build_audit_records(
        recommendations, bulletins, F.current_timestamp()
    )
    audit_table = DayTable(
        spark, f"{output_dir}/recommendations", records.schema, "target_event_date"
    )
    audit_table.upsert(records, keys=["bulletin_path"])
    return audit_table.read().select(*forecasts.SUMMARY_COLUMNS)
