"""Incremental observation stores, partitioned by local date, so each input file is parsed once."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators import observations, rise_history
from skyledger.operators.observations import STATION_DAY_KEY
from skyledger.session import materialize, releasing_intermediates
from skyledger.sources import paths
from skyledger.sources.arrivals import changes_since_last_run
from skyledger.sources.stores import DayTable, Table
from skyledger.sources.tables import InputReader

# Sentinel step for reports that are visible to every run.
ALWAYS_KNOWN_SENTINEL = -(2**62)

_FIRST_SEEN_SCHEMA = (
    "station_id string, local_date date, temp_c double, landed_at timestamp"
)


class _StationDayStore(ABC):
    """Base class for a table of reduced reports per station-day, kept in sync with input files."""

    def __init__(self, spark: SparkSession, folder: str, schema: str):
        self._spark, self._folder = spark, folder
        self._reports = self._table("reports", schema)

    def catch_up(
        self, files_df: DataFrame, load_reports: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Ingest the new files in ``files_df`` and recompute the affected station-days.

        ``load_reports`` turns a subset of the files into staged reports. A change to the station
        list, or a modified or deleted input file, triggers a full refresh. Ingestion is
        idempotent, so an interrupted run is safe to retry.
        """
        ledger_path = f"{self._folder}/files"
        with releasing_intermediates(self._spark), changes_since_last_run(
            files_df, ledger_path
        ) as changes:
            refresh_triggers_df = changes.gone.union(
                changes.new.filter("file_path LIKE 'stations.parquet%'")
            )
            if changes.is_first_run or not refresh_triggers_df.isEmpty():
                self._reports.replace(self._reduced(load_reports(changes.listed)))
                self._derive(None)
            elif not changes.new.isEmpty():
                incoming_df = self._reduced(load_reports(changes.new)).select(
                    self._reports.schema.names
                )
                new_df = materialize(incoming_df, "new-reports")
                self._reports.upsert(
                    self._reduced(new_df.unionByName(self._of(new_df))), ["station_id"]
                )
                self._derive(new_df)

    def catch_up_with_observations(
        self, inputs: InputReader, step: Column | None = None
    ) -> None:
        """Run :meth:`catch_up` on the observations, visible from ``step`` (default: always)."""

        def load_reports(files_df: DataFrame) -> DataFrame:
            observations_df = inputs.limited_to(files_df).table("observations")
            staged_df = observations.stage(observations_df, inputs.table("stations"))
            return staged_df.withColumn(
                "step", F.lit(ALWAYS_KNOWN_SENTINEL) if step is None else step
            )

        self.catch_up(inputs.files_of("observations", "stations"), load_reports)

    @abstractmethod
    def _reduced(self, reports_df: DataFrame) -> DataFrame:
        """Reduce reports to the rows to store. The input may include already reduced rows."""

    def _derive(self, affected_days_df: DataFrame | None) -> None:
        """Update derived tables for the affected station-days, or for all of them if ``None``."""

    def _of(self, days_df: DataFrame) -> DataFrame:
        return self._reports.on_days_of(days_df).join(
            days_df, STATION_DAY_KEY, "left_semi"
        )

    def _table(self, name: str, schema: str) -> DayTable:
        return DayTable(
            self._spark, f"{self._folder}/{name}", schema, "local_date", ["station_id"]
        )


class TemperatureStore(_StationDayStore):
    """First arrival time of each temperature per station-day, for point-in-time daily highs."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder, _FIRST_SEEN_SCHEMA)

    def on_days_of(self, df: DataFrame) -> DataFrame:
        """Return ``temp_c`` and ``landed_at`` per station for each ``local_date`` in ``df``."""
        return self._reports.on_days_of(df)

    def _reduced(self, reports_df: DataFrame) -> DataFrame:
        return reports_df.groupBy(*STATION_DAY_KEY, "temp_c").agg(
            F.min("landed_at").alias("landed_at")
        )


class RiseStore(_StationDayStore):
    """Candidate reports for the rise model and the deltas to each day's histogram.

    Also maintains the total of all deltas and an index of each day's step range. Models are built
    from that total and the days that are still open, so no other partitions are listed or read.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder, rise_history.REPORT_SCHEMA)
        self._changes = self._table("histograms", rise_history.CHANGE_SCHEMA)
        self._totals = Table(spark, f"{folder}/totals", rise_history.TOTAL_SCHEMA)
        self._spans = DayTable(
            spark, f"{folder}/days", rise_history.SPAN_SCHEMA, "local_month"
        )
        # This marker is non-empty only while the totals and index are consistent with the histograms.
        self._summed_marker = f"{folder}/_SUMMED"

    def totals(self) -> DataFrame:
        """Return each model cell's histogram over all days, recomputed after an interrupted run."""
        if not paths.read_marker(self._spark, self._summed_marker):
            changes_df = self._changes.read()
            self._totals.replace(rise_history.total(changes_df))
            self._spans.replace(rise_history.compute_day_spans(changes_df))
            self._mark_summed(True)
        return self._totals.read()

    def current_model(self) -> DataFrame:
        """Return the blended model, assuming every report has step ``ALWAYS_KNOWN_SENTINEL``."""
        totals_df = self.totals()
        runs_df = totals_df.select(
            "station_id", F.lit(ALWAYS_KNOWN_SENTINEL).alias("step")
        )
        return rise_history.current_model(self._changes_for(runs_df, totals_df))

    def models_at(self, runs_df: DataFrame) -> DataFrame:
        """Return the blended model for each run, identified by station and step."""
        return rise_history.models_at(
            self._changes_for(runs_df, self.totals()), runs_df
        )

    def _changes_for(self, runs_df: DataFrame, totals_df: DataFrame) -> DataFrame:
        open_days_df = materialize(
            rise_history.open_days(self._spans.read(), runs_df), "open-days"
        )
        return rise_history.with_closed_days(
            self._changes_of(open_days_df), open_days_df, totals_df
        )

    def _changes_of(self, days_df: DataFrame) -> DataFrame:
        return self._changes.on_days_of(days_df).join(
            days_df, STATION_DAY_KEY, "left_semi"
        )

    def _reduced(self, reports_df: DataFrame) -> DataFrame:
        return rise_history.deduplicate_reports(reports_df)

    def _derive(self, affected_days_df: DataFrame | None) -> None:
        if affected_days_df is None:
            self._mark_summed(False)
            self._changes.replace(
                rise_history.compute_day_changes(self._reports.read())
            )
            return
        base_totals_df = materialize(
            rise_history.total(self.totals(), self._changes_of(affected_days_df)),
            "total",
        )
        self._mark_summed(False)
        self._changes.upsert(
            rise_history.compute_day_changes(self._of(affected_days_df)), ["station_id"]
        )
        recomputed_df = self._changes_of(affected_days_df)
        self._totals.replace(
            rise_history.total(
                base_totals_df.union(recomputed_df.select(base_totals_df.columns))
            )
        )
        self._spans.upsert(
            rise_history.compute_day_spans(recomputed_df), STATION_DAY_KEY
        )
        self._mark_summed(True)

    def _mark_summed(self, is_consistent: bool) -> None:
        paths.write_marker(
            self._spark, self._summed_marker, "summed" if is_consistent else ""
        )
