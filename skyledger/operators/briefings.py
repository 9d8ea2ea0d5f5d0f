"""Build forecast model inputs from bulletin sections, candidate events and calendar fields."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.operators import events, sections
from skyledger.operators.ordering import asof_join
from skyledger.operators.sizing import hint_sort_merge_join, estimate_partition_count

CANDIDATE_DAYS = 3
# Used for partition sizing: each briefing has about ten contracts per candidate day.
ROWS_PER_BRIEFING = 10 * CANDIDATE_DAYS

# Template placeholders can reference any column of the input row.
INPUT_TEMPLATE = """Forecast the daily high at {station_id} ({city}) from the discussion below.
Pick the candidate date that it says most about, and spread 100 whole percent over that date's \
contracts. Answer with one JSON object and nothing else: target_event_date, estimated_max_temp_f, \
estimated_range_f (low, high), physical_reasoning, and markets, a list of ticker, probability_pct \
and an equal yes_fair_value_cents for every contract.

Today is {today}, tomorrow {tomorrow} and the day after {day_after_tomorrow}.
Weekdays: {weekday_map}

Short term:
{short_term_filtered}

Aviation:
{aviation_filtered}

Candidates:
{candidates_json}"""


def _priced_contract_struct(contract: Column) -> Column:
    return F.struct(
        contract["ticker"].alias("market_ticker"),
        contract["yes_sub_title"].alias("label"),
        *[contract[name].alias(name) for name in events.STRIKE_FIELDS],
        *events.price_columns(contract),
    )


def join_candidate_events(
    bulletins: DataFrame, raw_fetches: DataFrame, history: DataFrame
) -> DataFrame:
    """Return events and priced ``contracts`` for each bulletin's issue date and the next two days.

    An as-of join selects the latest fetch at or before the time the bulletin was stored, which
    prevents look-ahead bias. Dates with no matching fetch are dropped.
    """
    fields = ["yes_sub_title", *events.STRIKE_FIELDS, *events.PRICE_FIELDS]
    fetches = events.parse_dated_fetches(raw_fetches, fields)
    candidate_dates = F.array(
        *[F.date_add("issue_date", offset) for offset in range(CANDIDATE_DAYS)]
    )
    candidate_keys = bulletins.filter("issue_date IS NOT NULL").select(
        "bulletin_path",
        "series_ticker",
        "stored_at",
        F.explode(candidate_dates).alias("event_date"),
    )
    asof_matches = asof_join(
        candidate_keys,
        fetches,
        events.EVENT_KEY,
        "stored_at",
        ["fetched_at", "fetch_id"],
    )
    priced_events = events.fill_from_history(fetches, history).select(
        "fetch_id",
        "event_ticker",
        F.transform("markets", _priced_contract_struct).alias("contracts"),
    )
    matched_fetches = asof_matches.select(
        "bulletin_path", "event_date", "match.fetch_id"
    )
    return matched_fetches.join(hint_sort_merge_join(priced_events), "fetch_id")


def brief(
    bulletins: DataFrame, candidates: DataFrame, min_partitions: int = 1
) -> DataFrame:
    """Add ``candidates`` or a ``reject_reason`` to parsed bulletins with both sections extracted.

    Uses at least ``min_partitions`` partitions, each holding a bounded number of bulletins with all
    their contracts. Sections are validated before the join, so their text is shuffled only if it
    is needed downstream.
    """
    num_partitions = max(
        min_partitions, estimate_partition_count(bulletins, ROWS_PER_BRIEFING)
    )
    event_struct = F.struct("event_date", "event_ticker", "fetch_id", "contracts")
    candidates_by_bulletin = (
        candidates.repartition(num_partitions, "bulletin_path")
        .groupBy("bulletin_path")
        .agg(F.sort_array(F.collect_list(event_struct)).alias("candidates"))
    )
    reject_reason = (
        F.when(F.col("reject_reason").isNotNull(), F.col("reject_reason"))
        .when(F.col("tz").isNull(), "unknown_station")
        .when(F.col("short_term_text") == "", "no_short_term")
        .when(F.col("aviation_text") == "", "no_aviation")
    )
    no_market_reason = F.when(F.col("candidates").isNull(), "no_market")
    return (
        bulletins.withColumn("reject_reason", reject_reason)
        .join(hint_sort_merge_join(candidates_by_bulletin), "bulletin_path", "left")
        .withColumn("reject_reason", F.coalesce("reject_reason", no_market_reason))
    )


def _render_template(template: str) -> Column:
    parts = []
    for literal, name, _, _ in string.Formatter().parse(template):
        parts += (
            [F.lit(literal)]
            if name is None
            else [F.lit(literal), F.col(name).cast("string")]
        )
    return F.concat(*parts)


def build_model_inputs(
    briefings: DataFrame, template: str = INPUT_TEMPLATE
) -> DataFrame:
    """Build one model input per bulletin, with calendar fields to resolve words like "Tuesday"."""
    day_offsets = F.sequence(F.lit(0), F.lit(6))

    def format_weekday(days_ahead: Column) -> Column:
        return F.lower(
            F.date_format(F.date_add("issue_date", days_ahead), "EEEE=yyyy-MM-dd")
        )

    derived_cols = {
        "today": F.col("issue_date"),
        "tomorrow": F.date_add("issue_date", 1),
        "day_after_tomorrow": F.date_add("issue_date", 2),
        "weekday_map": F.array_join(F.transform(day_offsets, format_weekday), ","),
        "candidate_dates": F.array_join(
            F.col("candidates.event_date").cast("array<string>"), ","
        ),
        "contract_count": F.size(F.flatten("candidates.contracts")),
    }
    enriched = briefings.withColumns(
        {**derived_cols, "candidates_json": F.to_json("candidates")}
    )
    text_cols = ["short_term_filtered", "aviation_filtered", "model_input"]
    is_accepted = F.col("reject_reason").isNull()
    return (
        sections.filter_aviation(sections.filter_short_term(enriched))
        .withColumn("model_input", _render_template(template))
        .select(
            "bulletin_path",
            "reject_reason",
            *[
                F.when(is_accepted, F.col(name)).alias(name)
                for name in [*derived_cols, *text_cols]
            ],
        )
    )
