"""Parse model replies, validate them against their bulletin, and price them.

A bulletin's three candidate events and a reply's entries are both stored as array columns, so
each reply is validated and priced within a single row.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions import documents
from skyledger.functions.arrays import find_first, last_element, evaluate_once, total
from skyledger.functions.text import strip
from skyledger.operators.sizing import hint_sort_merge_join

# Required fields of a reply and of each entry in its ``markets`` array.
REPLY_FIELDS = [
    "target_event_date",
    "estimated_max_temp_f",
    "estimated_range_f",
    "physical_reasoning",
    "markets",
]
ENTRY_FIELDS = ["ticker", "probability_pct", "yes_fair_value_cents"]

_QUOTED_FIELDS = (
    "label floor_strike cap_strike bid_cents ask_cents last_cents mid_cents".split()
)


def is_newer_than(cutoff: datetime) -> Column:
    """Check whether a reply is newer than ``cutoff``, treating a null timestamp as newer."""
    return F.isnull("replied_at") | (F.col("replied_at") > cutoff)


def parse_replies(replies: DataFrame) -> DataFrame:
    """Parse ``reply_text`` into typed columns. Numbers are truncated; wrong types become null."""

    def to_int(value: Column) -> Column:
        return documents.cast_variant(value, "double").try_cast("int")

    def parse_entry(fields: Column) -> Column:
        return F.struct(
            documents.cast_variant(fields["ticker"], "string").alias("ticker"),
            to_int(fields["probability_pct"]).alias("percent"),
            to_int(fields["yes_fair_value_cents"]).alias("cents"),
        )

    reply, bounds = F.col("reply"), F.col("bounds")
    parsed_json = documents.parse_json_object("reply_text", REPLY_FIELDS)
    return (
        replies.withColumn("reply", evaluate_once(parsed_json))
        .withColumn(
            "bounds",
            documents.variant_to_struct(reply["estimated_range_f"], ["low", "high"]),
        )
        .withColumns(
            {
                "is_object": reply.isNotNull(),
                "target_text": documents.cast_variant(
                    reply["target_event_date"], "string"
                ),
                "estimated_max_temp_f": to_int(reply["estimated_max_temp_f"]),
                "has_range": bounds.isNotNull(),
                "range_low_f": to_int(bounds["low"]),
                "range_high_f": to_int(bounds["high"]),
                "physical_reasoning": strip(
                    documents.cast_variant(reply["physical_reasoning"], "string")
                ),
                "entries": F.transform(
                    documents.variant_to_structs(reply["markets"], ENTRY_FIELDS),
                    parse_entry,
                ),
            }
        )
        .drop("reply", "bounds")
    )


def _reject_reason() -> Column:
    """Return the code of the first validation check a reply fails, or null if it is valid."""
    expected_tickers = F.col("target.contracts.market_ticker")
    reply_tickers = F.col("entries.ticker")

    def is_missing(tickers: Column, ticker: Column) -> Column:
        return ~F.coalesce(F.array_contains(tickers, ticker), F.lit(False))

    def get_entry_error(entry: Column) -> Column:
        values_match = F.coalesce(entry["percent"] == entry["cents"], F.lit(False))
        is_unknown = is_missing(expected_tickers, entry["ticker"])
        return F.when(is_unknown, "unknown_ticker").when(
            ~values_match, "value_mismatch"
        )

    has_required_fields = F.expr(
        "target_text IS NOT NULL AND estimated_max_temp_f IS NOT NULL AND has_range"
        " AND physical_reasoning IS NOT NULL AND entries IS NOT NULL"
    )
    return F.coalesce(
        F.when(F.col("candidates").isNull(), "no_input")
        .when(~F.col("is_object"), "bad_json")
        .when(~has_required_fields, "missing_key")
        .when(F.col("target").isNull(), "bad_date"),
        F.get(F.array_compact(F.transform("entries", get_entry_error)), 0),
        F.when(
            F.exists(
                expected_tickers, lambda ticker: is_missing(reply_tickers, ticker)
            ),
            "missing_ticker",
        )
        .when(total("entries.percent") != 100, "bad_total")
        .when(F.expr("range_low_f IS NULL OR range_high_f IS NULL"), "bad_range"),
    )


def _warnings() -> Column:
    """Return comma-separated warning codes for issues that do not reject a reply."""
    has_duplicates = F.size(F.array_distinct("entries.ticker")) < F.size("entries")
    out_of_range = F.exists("entries.percent", lambda percent: ~percent.between(0, 100))
    return F.concat_ws(
        ",",
        F.when(has_duplicates, "repeated_ticker"),
        F.when(out_of_range, "percent_range"),
        F.when(F.expr("range_low_f > range_high_f"), "inverted_range"),
    )


def validate_replies(replies: DataFrame, bulletins: DataFrame) -> DataFrame:
    """Join replies to bulletins and add ``target`` event, ``reject_reason`` and ``warnings``."""
    valid_bulletins = bulletins.filter("reject_reason IS NULL").select(
        "bulletin_path", "station_id", "issued_at", "issue_date", "candidates"
    )
    target = find_first(
        "candidates",
        lambda event: event["event_date"].cast("string") == F.col("target_text"),
    )
    return (
        parse_replies(replies)
        .join(hint_sort_merge_join(valid_bulletins), "bulletin_path", "left")
        .withColumn("target", evaluate_once(target))
        .withColumn("reject_reason", evaluate_once(_reject_reason()))
        .withColumn("warnings", F.when(F.col("reject_reason").isNull(), _warnings()))
        .drop("candidates")
    )


def price_accepted_replies(validated: DataFrame) -> DataFrame:
    """Return accepted replies with a ``markets`` array of fair values and quoted prices.

    Markets are sorted for display by floor strike, then label, with nulls last.
    """

    def build_sortable_market(entry: Column, pos: Column) -> Column:
        contract = F.col("answered")[pos]
        market = F.struct(
            pos.alias("entry_pos"),
            entry["ticker"].alias("market_ticker"),
            entry["percent"].alias("yes_fair_value_cents"),
            (100 - entry["percent"]).alias("no_fair_value_cents"),
            *[contract[name].alias(name) for name in _QUOTED_FIELDS],
        )
        floor = contract["floor_strike"]
        label = contract["label"]
        return F.struct(
            floor.isNull(), floor, label.isNull(), label, market.alias("market")
        )

    def find_contract(ticker: Column) -> Column:
        return last_element(
            F.filter("target.contracts", lambda c: c["market_ticker"] == ticker)
        )

    return (
        validated.filter("reject_reason IS NULL")
        .withColumn(
            "answered", evaluate_once(F.transform("entries.ticker", find_contract))
        )
        .withColumn(
            "markets",
            evaluate_once(
                F.sort_array(F.transform("entries", build_sortable_market))["market"]
            ),
        )
        .withColumn("target_event_date", F.col("target.event_date"))
        .drop("answered", "entries")
    )
