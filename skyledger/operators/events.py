"""Market events (one per series and day) and their temperature bracket contracts.

An event and its contracts form one document, with the contracts nested in the ``markets`` array.
Each operator passes :func:`parse_dated_fetches` only the contract fields it needs, so the rest are
pruned from the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.arrays import find_first, length, evaluate_once
from skyledger.functions.numbers import dollars_to_cents, round_half_even
from skyledger.functions.text import regexp_extract_or_null, null_if_empty
from skyledger.functions.times import (
    MONTH_CODES,
    parse_date_parts,
    local_date,
    utc_month,
)
from skyledger.operators.ordering import first_per_key, latest_per_key, cumulative_frame
from skyledger.operators.sizing import hint_sort_merge_join
from skyledger.schemas import EVENT_FIELDS

EVENT_KEY = ["series_ticker", "event_date"]

# The 19 fields of a stored event document.
DOCUMENT_FIELDS = [
    *EVENT_KEY,
    *EVENT_FIELDS,
    "all_markets_finalized",
    "markets",
    "winning_market_ticker",
    "winning_market_subtitle",
    "collected_at_utc",
]

# Contract fields, grouped by use.
STRIKE_FIELDS = ["strike_type", "floor_strike", "cap_strike"]
SETTLEMENT_FIELDS = ["status", "result", "subtitle", "yes_sub_title"]
PRICE_FIELDS = ["yes_bid_dollars", "yes_ask_dollars", "last_price_dollars"]
CATALOG_FIELDS = ["status", "result", *STRIKE_FIELDS]

# The ledger stores enough metadata per fetch to replay the daily runs without reading contracts.
LEDGER_SCHEMA = """
    series_ticker string, event_date date, fetch_id bigint, fetched_at timestamp,
    market_source string, market_count int, all_markets_finalized boolean, event_ticker string,
    is_applied boolean, fetch_month date"""
FETCH_COLUMNS = ["fetch_id", "fetched_at"]

_IS_WRITTEN = "outcome IN ('stored', 'refreshed')"
_DATE_SUFFIX_PATTERN = r"-(\d\d)([A-Z]{3})(\d\d)"


def ticker_date(event_ticker: Column | str) -> Column:
    """Parse the date from a ticker suffix such as ``-26JAN31``; null if missing or invalid."""
    year, month, day = (
        F.regexp_extract(event_ticker, rf"{_DATE_SUFFIX_PATTERN}\z", i)
        for i in (1, 2, 3)
    )
    return parse_date_parts(F.concat(F.lit("20"), year), month, day, MONTH_CODES)


def may_be_today(now: datetime) -> Column:
    """Build a scan predicate for event tickers dated within one day of ``now``'s UTC date."""
    days = [now.astimezone(UTC) + timedelta(days=offset) for offset in (-1, 0, 1)]
    suffixes = [f"-{day:%y}{MONTH_CODES[day.month - 1]}{day:%d}" for day in days]
    return reduce(or_, map(F.col("event_ticker").endswith, suffixes))


def find_undated_fetches(events: DataFrame) -> DataFrame:
    """Return the fetches that cannot be stored because their ticker has no valid date."""
    undated = events.filter(ticker_date("event_ticker").isNull())
    return undated.select("fetch_id", "fetched_at", "series_ticker", "event_ticker")


def parse_dated_fetches(events: DataFrame, fields: Iterable[str] = ()) -> DataFrame:
    """Parse each fetch's ``event_date`` and contracts, dropping fetches without a valid date.

    ``markets`` is the nested list, falling back to ``payload_markets`` if that is empty, with each
    contract pruned to its ticker and ``fields``. ``market_source`` is null if both are empty.
    """
    field_names = list(dict.fromkeys(["ticker", *fields]))

    def project_contracts(source: str) -> Column:
        return F.arrays_zip(
            *[F.col(f"{source}.{name}").alias(name) for name in field_names]
        )

    has_nested = length("markets.ticker") > 0
    has_payload = length("payload_markets.ticker") > 0
    return (
        events.withColumns(
            {
                "market_source": F.when(has_nested, "nested").when(
                    has_payload, "payload"
                ),
                "markets": F.when(has_nested, project_contracts("markets")).when(
                    has_payload, project_contracts("payload_markets")
                ),
            }
        )
        .drop("payload_markets")
        .withColumn("event_date", evaluate_once(ticker_date("event_ticker")))
        .filter("event_date IS NOT NULL")
    )


def get_latest_fetches(fetches: DataFrame) -> DataFrame:
    """Return the latest fetch of each event, whether or not it has contracts."""
    return latest_per_key(fetches, EVENT_KEY, ["fetched_at", "fetch_id"])


def with_is_latest(fetches: DataFrame) -> DataFrame:
    """Add ``is_latest``, true for the rows that :func:`get_latest_fetches` returns."""
    latest = get_latest_fetches(fetches).select(
        "fetch_id", F.lit(True).alias("is_latest")
    )
    return fetches.join(latest, "fetch_id", "left").fillna(False, "is_latest")


def fill_from_history(fetches: DataFrame, history: DataFrame) -> DataFrame:
    """Backfill fetches that have no contracts with their event's archived ones, sorted by ticker.

    ``history`` is filtered to those events before it is aggregated.
    """
    field_names = fetches.schema["markets"].dataType.elementType.names
    empty_fetches = fetches.filter("market_source IS NULL")
    archived = (
        history.join(hint_sort_merge_join(empty_fetches), "event_ticker", "left_semi")
        .groupBy("event_ticker")
        .agg(F.sort_array(F.collect_list(F.struct(*field_names))).alias("archived"))
    )
    fallback_source = F.when(F.col("archived").isNotNull(), "history").otherwise("none")
    return (
        fetches.join(hint_sort_merge_join(archived), "event_ticker", "left")
        .withColumns(
            {
                "market_source": F.coalesce("market_source", fallback_source),
                "markets": F.coalesce("markets", "archived", F.array()),
            }
        )
        .drop("archived")
    )


def _equals_ignore_case(text: Column, word: str) -> Column:
    return F.coalesce(text.rlike(rf"(?i)\A{word}\z"), F.lit(False))


def _all_finalized() -> Column:
    all_finalized = F.forall(
        "markets", lambda contract: _equals_ignore_case(contract["status"], "finalized")
    )
    return (F.size("markets") > 0) & all_finalized


def with_settlement(fetches: DataFrame) -> DataFrame:
    """Add the contract count, whether all are finalized, and the first that settled as ``yes``."""
    winner = find_first(
        "markets", lambda contract: _equals_ignore_case(contract["result"], "yes")
    )
    label = F.coalesce(null_if_empty(winner["subtitle"]), winner["yes_sub_title"])
    return fetches.withColumns(
        {
            "market_count": F.size("markets"),
            "all_markets_finalized": _all_finalized(),
            "winning_market_ticker": winner["ticker"],
            "winning_market_subtitle": label,
        }
    )


def documents(fetches: DataFrame) -> DataFrame:
    """Build the event document for each fetch, followed by its lineage columns."""
    with_status = with_settlement(fetches).withColumn(
        "collected_at_utc", F.col("fetched_at")
    )
    return with_status.select(*dict.fromkeys([*DOCUMENT_FIELDS, *with_status.columns]))


def explode_contracts(fetches: DataFrame) -> DataFrame:
    """Explode fetches to one row per ``contract``, with ``contract_pos`` and ``market_ticker``."""
    exploded = fetches.select(
        "*", F.posexplode("markets").alias("contract_pos", "contract")
    )
    return exploded.drop("markets").withColumn(
        "market_ticker", F.col("contract.ticker")
    )


def price_columns(contract: Column) -> list[Column]:
    """Return a contract's bid, ask, last and mid prices in cents.

    The mid price falls back to the last price if the bid or ask is missing.
    """
    bid, ask, last = (dollars_to_cents(contract[name]) for name in PRICE_FIELDS)
    mid = F.coalesce(round_half_even((bid.cast("double") + ask) / 2), last)
    return [
        bid.alias("bid_cents"),
        ask.alias("ask_cents"),
        last.alias("last_cents"),
        mid.alias("mid_cents"),
    ]


def get_todays_fetches(
    fetches: DataFrame, stations: DataFrame, now: Column
) -> DataFrame:
    """Return each station's latest fetch of the event for its local date at ``now``."""
    today = local_date(now, F.col("tz")).alias("event_date")
    station_dates = stations.select("station_id", "series_ticker", today)
    return get_latest_fetches(fetches.join(station_dates, EVENT_KEY))


def _bracket_bounds(contract: Column) -> Column:
    """Return a contract's inclusive payout bounds in whole degrees; null without a valid strike."""
    strike_type, floor, cap = (contract[name] for name in STRIKE_FIELDS)

    def build_bounds(low: Column | None, high: Column | None) -> Column:
        return F.struct(
            F.lit(low).try_cast("int").alias("low_f"),
            F.lit(high).try_cast("int").alias("high_f"),
        )

    has_floor = floor.isNotNull()
    has_cap = cap.isNotNull()
    return (
        F.when(
            (strike_type == "between") & has_floor & has_cap,
            build_bounds(F.ceil(floor), F.floor(cap)),
        )
        .when((strike_type == "less") & has_cap, build_bounds(None, F.ceil(cap) - 1))
        .when(
            (strike_type == "greater") & has_floor,
            build_bounds(F.floor(floor) + 1, None),
        )
    )


def covers_temperature(temperature_f: Column) -> Column:
    """Check whether a :func:`catalog` row's bracket contains ``temperature_f``. Never null."""
    above_low = F.col("low_f").isNull() | (F.col("low_f") <= temperature_f)
    below_high = F.col("high_f").isNull() | (temperature_f <= F.col("high_f"))
    return F.col("has_bracket") & temperature_f.isNotNull() & above_low & below_high


def catalog(events: DataFrame, history: DataFrame, stations: DataFrame) -> DataFrame:
    """Build the contract catalog, with one current row per contract for the given ``stations``.

    Each row has the event date, storage suffix, bracket and outcome, plus the station's ``tz`` and
    whether the whole event is finalized.
    """
    fetches = fill_from_history(
        get_latest_fetches(parse_dated_fetches(events, CATALOG_FIELDS)), history
    )
    station_fetches = fetches.join(
        stations.select("station_id", "series_ticker", "tz"), "series_ticker"
    )
    contracts = explode_contracts(
        station_fetches.withColumn("event_finalized", _all_finalized())
    ).filter("market_ticker != ''")
    ticker = F.col("market_ticker")
    series = F.col("series_ticker")
    contract = F.col("contract")
    after_series = F.when(
        ticker.startswith(series), F.substr(ticker, F.length(series) + 1)
    )
    suffix = regexp_extract_or_null(
        after_series, rf"(?s)\A{_DATE_SUFFIX_PATTERN}-(.+)", 4
    )
    result = contract["result"]
    return (
        first_per_key(
            contracts, ["market_ticker"], [F.desc("fetch_id"), "contract_pos"]
        )
        .withColumn("bracket", _bracket_bounds(contract))
        .select(
            "market_ticker",
            "station_id",
            *EVENT_KEY,
            F.coalesce(suffix, ticker).alias("suffix"),
            "contract.strike_type",
            F.col("bracket").isNotNull().alias("has_bracket"),
            "bracket.low_f",
            "bracket.high_f",
            F.when(_equals_ignore_case(result, "yes"), True)
            .when(_equals_ignore_case(result, "no"), False)
            .alias("won"),
            "tz",
            "event_finalized",
        )
    )


def with_frontier(
    stored_events: DataFrame, finalized_col: str = "all_markets_finalized"
) -> DataFrame:
    """Add ``in_frontier``, true for events newer than every finalized event in their series.

    Expects one row per event.
    """
    newest_first = cumulative_frame(
        Window.partitionBy("series_ticker").orderBy(F.desc("event_date"))
    )
    return stored_events.withColumn(
        "in_frontier", ~F.bool_or(finalized_col).over(newest_first)
    )


def ledger_entries(
    events: DataFrame, history: DataFrame, extra_columns: Iterable[str] = ()
) -> DataFrame:
    """Select the columns that determine each dated fetch's outcome, plus ``extra_columns``."""
    with_status = with_settlement(
        fill_from_history(parse_dated_fetches(events, SETTLEMENT_FIELDS), history)
    )
    value_columns = [
        "market_source",
        "market_count",
        "all_markets_finalized",
        *extra_columns,
    ]
    return with_status.select(
        *EVENT_KEY,
        *FETCH_COLUMNS,
        *value_columns,
        utc_month("fetched_at").alias("fetch_month"),
    )


def find_fetches_to_reprocess(
    ledger: DataFrame, new_history: DataFrame, is_due: Column
) -> DataFrame:
    """Return the fetches whose ledger entries must be rebuilt, with an updated ``is_applied``.

    These are pending fetches that are now due, and fetches that arrived without contracts and
    whose event has newly archived ones in ``new_history``.
    """
    updated_events = new_history.select(
        "event_ticker", F.lit(True).alias("has_grown")
    ).distinct()
    is_stale = F.col("has_grown") & F.col("market_source").isin("history", "none")
    return (
        ledger.join(updated_events, "event_ticker", "left")
        .filter(is_stale | (is_due & ~F.col("is_applied")))
        .select(*FETCH_COLUMNS, (is_due | F.col("is_applied")).alias("is_applied"))
    )


def with_fetch_outcome(ledger: DataFrame) -> DataFrame:
    """Add each ledger entry's ``outcome``, assuming the daily runs execute in order.

    A run inserts a date that is newer than all stored dates, and refreshes the stored dates after
    the latest finalized one. Any number of runs can be replayed at once by classifying a fetch as:

    * ``retried`` if the same run fetched that date again;
    * ``too_late`` if a later date first appeared in an earlier run than its own date;
    * ``settled`` if it follows the first run in which its date or a later stored one is finalized;
    * otherwise ``stored`` if it is from the first run to fetch its date, or else ``refreshed``.

    The window functions run over one row per date.
    """
    last_attempts = ledger.groupBy(*EVENT_KEY, "fetched_at").agg(
        F.max("fetch_id").alias("last_try"),
        F.max_by("all_markets_finalized", "fetch_id").alias("is_final"),
    )
    newest_first = cumulative_frame(
        Window.partitionBy("series_ticker").orderBy(F.desc("event_date"))
    )
    is_stored = F.col("first_at") == F.min("first_at").over(newest_first)
    event_states = (
        last_attempts.groupBy(*EVENT_KEY)
        .agg(
            F.min("fetched_at").alias("first_at"),
            F.min(F.when(F.col("is_final"), F.col("fetched_at"))).alias("final_at"),
        )
        .withColumn("is_stored", is_stored)
        .withColumn(
            "closed_at", F.expr("min(if(is_stored, final_at, NULL))").over(newest_first)
        )
    )
    outcome = F.expr(
        """CASE WHEN fetch_id != last_try THEN 'retried' WHEN NOT is_stored THEN 'too_late'
                WHEN fetched_at > closed_at THEN 'settled' WHEN fetched_at = first_at THEN 'stored'
                ELSE 'refreshed' END"""
    )
    joined = ledger.join(last_attempts, [*EVENT_KEY, "fetched_at"]).join(
        event_states, EVENT_KEY
    )
    return joined.select(*ledger.columns, outcome.alias("outcome"))


def replay_runs(ledger: DataFrame) -> DataFrame:
    """Replay the daily runs in order; return each event's last write and ``times_written``."""
    return (
        with_fetch_outcome(ledger)
        .filter(_IS_WRITTEN)
        .groupBy(*EVENT_KEY)
        .agg(
            *[
                F.max_by(name, "fetched_at").alias(name)
                for name in [*FETCH_COLUMNS, "market_count"]
            ],
            F.count("*").cast("int").alias("times_written"),
        )
    )


def compute_sync_changes(
    new_entries: DataFrame, ledger: DataFrame, stored_events: DataFrame
) -> DataFrame:
    """Compute the changes that ``new_entries`` cause in ``stored_events``, one row per event.

    Only series with new entries are replayed. A late-arriving fetch can reopen a date, close it
    earlier, or show that it should never have been stored. Such deletes have a null ``fetch_id``.
    """
    affected_series = new_entries.select("series_ticker")
    prior_entries = ledger.join(affected_series, "series_ticker", "left_semi").join(
        new_entries, FETCH_COLUMNS, "left_anti"
    )
    desired = replay_runs(new_entries.unionByName(prior_entries))
    version = F.struct(*desired.drop(*EVENT_KEY).columns)
    current = stored_events.join(affected_series, "series_ticker", "left_semi").select(
        *EVENT_KEY, version.alias("held")
    )
    return (
        desired.join(current, EVENT_KEY, "full")
        .filter(~version.eqNullSafe(F.col("held")))
        .drop("held")
    )


def versions(fetches: DataFrame, ledger: DataFrame) -> DataFrame:
    """Build the version history of event documents, with validity intervals and change counts.

    Contracts are compared with the previous version by ticker and counted as ``added``,
    ``removed``, ``repriced``, or ``restated`` (status or result changed). The current version has
    a null ``valid_to``.
    """

    def get_tickers(array_col: str) -> Column:
        return F.array_compact(f"{array_col}.ticker")

    def count_changed(fields: list[str]) -> Column:
        current, previous = (
            F.arrays_zip(
                *[
                    F.col(f"{array_col}.{name}").alias(name)
                    for name in ["ticker", *fields]
                ]
            )
            for array_col in ("markets", "earlier")
        )
        return F.size(
            F.array_intersect(
                F.array_except(current, previous)["ticker"], get_tickers("earlier")
            )
        )

    # Window over ids only, not contracts: a partition has one row per run that wrote the event.
    event_window = Window.partitionBy(*EVENT_KEY).orderBy("fetched_at")
    written = with_fetch_outcome(ledger).filter(_IS_WRITTEN)
    intervals = written.select(
        *EVENT_KEY,
        F.row_number().over(event_window).alias("version_no"),
        "fetch_id",
        F.col("fetched_at").alias("valid_from"),
        F.lead("fetched_at").over(event_window).alias("valid_to"),
    )
    # First versions reference themselves, because null join keys would skew them into one task.
    previous_id = F.coalesce(
        F.lag("fetch_id").over(Window.partitionBy(*EVENT_KEY).orderBy("valid_from")),
        "fetch_id",
    )
    contracts = fetches.select("fetch_id", "markets")
    return (
        intervals.withColumn("earlier_id", previous_id)
        .join(contracts, "fetch_id")
        .join(contracts.toDF("earlier_id", "earlier"), "earlier_id")
        .withColumn("earlier", F.expr("if(version_no > 1, earlier, array())"))
        .select(
            *intervals.columns,
            F.size(
                F.array_except(get_tickers("markets"), get_tickers("earlier"))
            ).alias("added"),
            F.size(
                F.array_except(get_tickers("earlier"), get_tickers("markets"))
            ).alias("removed"),
            count_changed(PRICE_FIELDS).alias("repriced"),
            count_changed(["status", "result"]).alias("restated"),
        )
    )
