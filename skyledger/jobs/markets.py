"""Jobs that sync the market event and price bar stores with fetched data."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.times import epoch_near_dates
from skyledger.operators import candles, events
from skyledger.plans.markets import station_contracts
from skyledger.schemas import CONTRACT_FIELDS, TABLE_SCHEMAS
from skyledger.session import materialize, releasing_intermediates, make_run_path
from skyledger.sources.arrivals import changes_since_last_run
from skyledger.sources.event_store import EventStore
from skyledger.sources.stores import DayTable, collect_partition_dates, overwrite_table
from skyledger.sources.tables import InputReader

MANIFEST_SCHEMA = """
    market_ticker string, event_date date, store_key string, day_start_ts bigint,
    day_end_ts bigint, bar_count bigint, first_bar_ts bigint, last_bar_ts bigint, volume bigint,
    series_ticker string, event_finalized boolean"""

_EVENT_TABLES = ("market_events", "market_history")


def event_documents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a nested document for each dated fetch and return one summary row per document."""
    output_dir = output_dir or make_run_path(spark, "event-documents")
    raw_fetches, history = InputReader(spark, data_dir).tables(
        "market_events", "market_history"
    )
    fetches = events.with_is_latest(
        events.parse_dated_fetches(raw_fetches, CONTRACT_FIELDS)
    )
    documents = events.documents(events.fill_from_history(fetches, history))
    return overwrite_table(documents, f"{output_dir}/event_documents").select(
        "fetch_id",
        "fetched_at",
        "series_ticker",
        "event_ticker",
        "title",
        "event_date",
        "market_source",
        "market_count",
        "all_markets_finalized",
        "winning_market_ticker",
        "winning_market_subtitle",
        "is_latest",
    )


def market_event_sync(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    now: datetime | None = None,
) -> DataFrame:
    """Upsert one document per series and date, refreshing recent dates until they are finalized.

    Each run reads the input files not yet ingested and applies their fetches, up to ``now`` if
    given. The first run is a backfill, later runs are daily increments, and input files may expire
    once ingested. Split, duplicated or late fetches produce the same documents as a single full
    run. Files are checkpointed last, so an interrupted run is reprocessed. Fetches with an
    unparseable date are reported, and corrupt files are retried on every run.
    """
    output_dir = output_dir or make_run_path(spark, "market-events")
    inputs = InputReader(spark, data_dir, quarantine=f"{output_dir}/quarantine")
    store = EventStore(spark, output_dir, inputs.table("market_history"))
    listing = inputs.files_of(*_EVENT_TABLES)
    checkpoint_path = f"{output_dir}/fetch_files"
    with releasing_intermediates(spark), changes_since_last_run(
        listing, checkpoint_path
    ) as files:
        if not files.is_first_run:
            retry_files = files.listed.join(
                inputs.quarantined("market_events"), "file_path", "semi"
            )
            pending_files = files.new.unionByName(retry_files).distinct()
            inputs = inputs.limited_to(materialize(pending_files, "unread-files"))
        store.sync(*inputs.tables(*_EVENT_TABLES), now)
    return events.with_frontier(store.documents()).select(
        *events.EVENT_KEY,
        "fetch_id",
        "event_ticker",
        "market_count",
        "all_markets_finalized",
        "winning_market_ticker",
        "times_written",
        "in_frontier",
    )


def candle_sync(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert each contract's one-minute bars for its local event day and return the manifest.

    Incremental runs reprocess the dates after a series' latest finalized event, plus any contract
    with an event-day bar in a new input file. Contracts without bars are reported and do not block
    the others. New files are detected from the file listing, so a run with no new files and no
    pending contracts reads no bars. Files are checkpointed last, so an interrupted run is
    reprocessed.
    """
    output_dir = output_dir or make_run_path(spark, "candles")
    bar_schema = f"{TABLE_SCHEMAS['candles']}, event_date date"
    bars = DayTable(
        spark, f"{output_dir}/bars", bar_schema, day="event_date", order=candles.BAR_KEY
    )
    manifest = DayTable(
        spark, f"{output_dir}/bar_manifest", MANIFEST_SCHEMA, day="event_date"
    )

    inputs = InputReader(spark, data_dir)
    contracts = materialize(station_contracts(spark, data_dir), "contracts")
    with changes_since_last_run(
        inputs.files_of("candles"), f"{output_dir}/pull_files"
    ) as files:
        if manifest.is_loaded():
            new_bars = candles.get_event_day_bars(
                contracts, inputs.limited_to(files.new).table("candles")
            )
            contracts = materialize(
                candles.contracts_due(contracts, manifest.read(), new_bars),
                "contracts-due",
            )
        candidate_bars = inputs.table("candles").filter(
            epoch_near_dates("bar_ts", collect_partition_dates(contracts, "event_date"))
        )
        bars.upsert(
            candles.get_event_day_bars(contracts, candidate_bars),
            keys=["market_ticker"],
        )
        manifest.upsert(
            candles.build_manifest(contracts, bars.on_days_of(contracts)),
            keys=["market_ticker"],
        )

    entries = manifest.read().drop("series_ticker", "event_finalized")
    overwrite_table(
        entries.filter("bar_count = 0"), f"{output_dir}/errors/contracts_without_bars"
    )
    return entries
