"""Accepted forecasts: audit records, revisions and skill scores."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions import times
from skyledger.functions.arrays import total
from skyledger.functions.text import message
from skyledger.operators import sections
from skyledger.operators.ordering import (
    range_slice_id,
    latest_per_key,
    with_previous,
    with_running_totals,
)
from skyledger.operators.sizing import hint_sort_merge_join
from skyledger.session import materialize

RECOMMENDATION_KEY = ["bulletin_path", "target_event_date"]

# An audit record consists of the forecast's summary columns followed by its lineage columns.
SUMMARY_COLUMNS = """
    bulletin_path target_event_date reply_id model_name station_id issued_at event_ticker
    estimated_max_temp_f range_low_f range_high_f physical_reasoning short_term_filtered
    aviation_filtered market_lines run_time""".split()
_LINEAGE_COLUMNS = """
    issue_date issued_local replied_at fetch_id short_term_text aviation_text warnings
    markets message""".split()

_UPDATE_TEMPLATE = """Forecast for %s on %s: high %s°F, range %s°F to %s°F
From %s by %s

%s

%s"""
_UPDATE_TEMPLATE_COLUMNS = """
    station_id target_event_date estimated_max_temp_f range_low_f range_high_f bulletin_path
    model_name physical_reasoning market_lines""".split()


def recommendations(priced_replies: DataFrame) -> DataFrame:
    """Return the latest accepted reply per bulletin and target date."""
    return latest_per_key(
        priced_replies, RECOMMENDATION_KEY, ["replied_at", "reply_id"]
    )


def build_audit_records(
    forecasts: DataFrame, bulletins: DataFrame, run_time: Column
) -> DataFrame:
    """Build an audit record per recommendation, with a model-versus-market summary and lineage."""

    def format_market_line(market: Column) -> Column:
        values = [
            market[name] for name in ("label", "yes_fair_value_cents", "mid_cents")
        ]
        return message("%s: AI %s¢ | Mkt %s¢", *values)

    section_texts = sections.filter_aviation(
        sections.filter_short_term(bulletins)
    ).select(
        "bulletin_path",
        "short_term_text",
        "short_term_filtered",
        "aviation_text",
        "aviation_filtered",
        times.to_local_ntz("issued_at", F.col("tz")).alias("issued_local"),
    )
    return (
        forecasts.join(hint_sort_merge_join(section_texts), "bulletin_path")
        .withColumns(
            {
                "event_ticker": F.col("target.event_ticker"),
                "fetch_id": F.col("target.fetch_id"),
                "market_lines": F.array_join(
                    F.transform("markets", format_market_line), "\n"
                ),
                "run_time": run_time,
            }
        )
        .withColumn("message", message(_UPDATE_TEMPLATE, *_UPDATE_TEMPLATE_COLUMNS))
        .select(*SUMMARY_COLUMNS, *_LINEAGE_COLUMNS)
    )


def compute_revisions(forecasts: DataFrame) -> DataFrame:
    """Compare each forecast with the previous bulletin's forecast for the same station and day.

    ``mass_moved_pct`` is the total variation distance: half the sum of absolute probability
    changes over all tickers.
    """
    order_by = ["issued_at", "bulletin_path"]
    keys = ["station_id", "target_event_date"]
    fair_values = F.arrays_zip(
        F.col("markets.market_ticker").alias("ticker"),
        F.col("markets.yes_fair_value_cents").alias("cents"),
    )
    projected = forecasts.select(
        *keys, *order_by, "estimated_max_temp_f", fair_values.alias("stakes")
    )
    projected = materialize(projected, "forecast-stakes")
    slice_id = range_slice_id(projected, order_by)
    lagged = with_previous(
        projected, keys, order_by, slice_id, ["estimated_max_temp_f", "stakes"]
    )
    numbered = with_running_totals(
        lagged, keys, order_by, slice_id, {"number": (F.sum, F.lit(1))}
    )

    def compute_abs_change(ticker: Column) -> Column:
        current, previous = (
            total(F.filter(array_col, lambda entry: entry["ticker"] == ticker)["cents"])
            for array_col in ("stakes", "previous.stakes")
        )
        return F.abs(current - previous)

    tickers = F.array_union("stakes.ticker", "previous.stakes.ticker")
    return numbered.select(
        *RECOMMENDATION_KEY,
        "station_id",
        (F.col("number") - 1).cast("int").alias("revision_pos"),
        "estimated_max_temp_f",
        F.expr(
            "estimated_max_temp_f - previous.estimated_max_temp_f AS estimate_change_f"
        ),
        (total(F.transform(tickers, compute_abs_change)) / 2).alias("mass_moved_pct"),
    )


def compute_skill_scores(
    forecasts: DataFrame, reports: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Compute error against finalized climate reports and Brier scores, per model and lead time.

    A forecast gets Brier scores, for both the model and the market's mid prices, only if all its
    contracts have a price and an outcome.
    """
    observed_highs = reports.filter("is_finalized").selectExpr(
        "station_id", "summary_date AS target_event_date", "max_temp_f"
    )
    forecast_columns = [
        "reply_id",
        "model_name",
        "station_id",
        "target_event_date",
        "issue_date",
        "estimated_max_temp_f",
        "range_low_f",
        "range_high_f",
    ]
    in_range = F.expr("max_temp_f BETWEEN range_low_f AND range_high_f")
    is_scorable = F.bool_and(F.expr("mid_cents IS NOT NULL AND won IS NOT NULL"))

    def brier_score(cents_col: str) -> Column:
        return F.when(
            is_scorable, F.sum((F.col(cents_col) / 100 - F.col("won").cast("int")) ** 2)
        )

    return (
        forecasts.select(*forecast_columns, F.inline("markets"))
        .join(
            hint_sort_merge_join(catalog.select("market_ticker", "won")),
            "market_ticker",
            "left",
        )
        .groupBy(*forecast_columns)
        .agg(
            brier_score("yes_fair_value_cents").alias("model"),
            brier_score("mid_cents").alias("market"),
        )
        .join(
            hint_sort_merge_join(observed_highs),
            ["station_id", "target_event_date"],
            "left",
        )
        .groupBy(
            "model_name",
            F.datediff("target_event_date", "issue_date").alias("lead_days"),
        )
        .agg(
            F.count("*").alias("forecasts"),
            F.count("max_temp_f").alias("verified"),
            F.avg(F.expr("abs(estimated_max_temp_f - max_temp_f)")).alias(
                "mean_abs_error_f"
            ),
            F.count_if(in_range).alias("range_hits"),
            F.count("model").alias("scored"),
            F.avg("model").alias("model_brier"),
            F.avg("market").alias("market_brier"),
        )
    )
