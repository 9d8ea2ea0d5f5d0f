"""Persistent state for the event sync, so that input files never need to be re-read.

The *journal* stores every fetch in full, partitioned by fetch date. The *ledger* stores the
metadata that determines which fetch becomes a date's *document*. When a late fetch changes that
selection, the selected fetch is loaded from the journal, even if its input file no longer exists.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skyledger.functions.times import to_utc_ntz, utc_month
from skyledger.operators import events
from skyledger.operators.events import FETCH_COLUMNS
from skyledger.schemas import CONTRACT_FIELDS, TABLE_SCHEMAS
from skyledger.session import materialize
from skyledger.sources.stores import DayTable, no_rows


class EventStore:
    """One document per series and date under ``folder``; ``history_df`` is the contract archive."""

    def __init__(self, spark: SparkSession, folder: str, history_df: DataFrame):
        self._history = history_df
        empty_df = no_rows(spark, StructType.fromDDL(TABLE_SCHEMAS["market_events"]))
        empty_documents_df = self._documents_of(empty_df).withColumn(
            "times_written", F.lit(0)
        )

        def make_table(
            name: str, schema: StructType | str, partition_col: str
        ) -> DayTable:
            return DayTable(
                spark,
                f"{folder}/{name}",
                schema,
                partition_col,
                order=["series_ticker"],
            )

        self._documents = make_table("events", empty_documents_df.schema, "event_date")
        self._journal = make_table(
            "fetches", _with_fetch_day(empty_df).schema, "fetch_day"
        )
        self._ledger = make_table(
            "applied_fetches", events.LEDGER_SCHEMA, "fetch_month"
        )
        self._undated = make_table(
            "errors/undated_events", _undated(empty_df).schema, "fetch_month"
        )

    def documents(self) -> DataFrame:
        """Return the stored documents, each with its source fetch and ``times_written``."""
        return self._documents.read()

    def documents_at(self, as_of: datetime) -> DataFrame:
        """Rebuild documents from the applied fetches up to ``as_of``, regardless of arrival time."""
        applied_df = self._ledger.read().filter(
            F.col("is_applied") & (F.col("fetched_at") <= as_of)
        )
        return self._restored(
            materialize(events.replay_runs(applied_df), "past-events")
        )

    def sync(
        self, fetches_df: DataFrame, archived_df: DataFrame, now: datetime | None = None
    ) -> None:
        """Ingest new fetches (``fetches_df``) and newly archived contracts (``archived_df``).

        Both inputs may overlap with earlier calls. Fetches after ``now`` stay pending in the ledger
        until a later call. The ledger is written last, so an interrupted call is safe to retry.
        """
        fetches_df = self._journalled(fetches_df)
        self._undated.insert_if_absent(_undated(fetches_df), FETCH_COLUMNS)

        is_due = F.col("fetched_at") <= now if now else F.lit(True)
        ledger_df = self._ledger.read()
        pending_df = fetches_df.withColumn("is_applied", is_due)
        if self._ledger.is_loaded():
            reprocess_df = materialize(
                events.find_fetches_to_reprocess(ledger_df, archived_df, is_due),
                "fetches-due",
            )
            pending_df = pending_df.join(
                ledger_df, FETCH_COLUMNS, "left_anti"
            ).unionByName(self._recalled(reprocess_df))
            if pending_df.isEmpty():
                return
        entries_df = events.ledger_entries(
            pending_df, self._history, ["event_ticker", "is_applied"]
        )
        entries_df = materialize(entries_df, "ledger-entries")
        applied_dfs = [df.filter("is_applied") for df in (entries_df, ledger_df)]
        changes_df = materialize(
            events.compute_sync_changes(*applied_dfs, self.documents()), "event-changes"
        )
        deletes_df = changes_df.filter("fetch_id IS NULL")
        self._documents.upsert(
            self._restored(changes_df), ["series_ticker"], deletes_df
        )
        self._ledger.upsert(entries_df, FETCH_COLUMNS)

    def _journalled(self, fetches_df: DataFrame) -> DataFrame:
        """Write fetches to the journal and return a materialized copy to avoid re-parsing files."""
        if not self._journal.is_loaded():
            self._journal.replace_days(_with_fetch_day(fetches_df))
            return self._journal.read().drop("fetch_day")
        fetches_df = materialize(fetches_df, "new-fetches")
        self._journal.insert_if_absent(_with_fetch_day(fetches_df), FETCH_COLUMNS)
        return fetches_df

    def _recalled(self, keys_df: DataFrame) -> DataFrame:
        """Join ``keys_df`` to its full fetches, listing only the matching journal partitions."""
        return (
            self._journal.on_days_of(_with_fetch_day(keys_df))
            .drop("fetch_day")
            .join(keys_df, FETCH_COLUMNS)
        )

    def _restored(self, versions_df: DataFrame) -> DataFrame:
        return self._documents_of(
            self._recalled(versions_df.select(*FETCH_COLUMNS, "times_written"))
        )

    def _documents_of(self, fetches_df: DataFrame) -> DataFrame:
        dated_df = events.parse_dated_fetches(fetches_df, CONTRACT_FIELDS)
        return events.documents(events.fill_from_history(dated_df, self._history))


def _with_fetch_day(fetches_df: DataFrame) -> DataFrame:
    return fetches_df.withColumn("fetch_day", to_utc_ntz("fetched_at").cast("date"))


def _undated(fetches_df: DataFrame) -> DataFrame:
    return events.find_undated_fetches(fetches_df).withColumn(
        "fetch_month", utc_month("fetched_at")
    )
