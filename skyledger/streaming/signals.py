"""Trading job: publish lookups every six hours and emit signals for each incoming observation."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators import rise_history, signals
from skyledger.operators.signals import PUBLICATION_KEY
from skyledger.operators.sizing import hint_sort_merge_join
from skyledger.session import materialize, make_run_path
from skyledger.sources.observed import RiseStore
from skyledger.sources.stores import DayTable
from skyledger.sources.tables import InputReader, resolve_current_time
from skyledger.streaming import standing
from skyledger.streaming.runner import StreamJob
from skyledger.streaming.weather import LANDING_ORDER, BriefWriter

LOOKUP_SCHEMA = """
    station_id string, event_date date, lookup_at timestamp, hour_local int, bucket_id int,
    temp_bucket string, avg_remaining double, p25 double, median double, p75 double,
    hist_samples bigint"""
SIGNAL_SCHEMA = """
    file_path string, rec_no int, market_ticker string, station_id string, market_date date,
    day_high_f int, lookup_at timestamp, expected_high_f int, fair_cents bigint, bid_cents int,
    ask_cents int, signal string"""

_JOB_NAME = "market_signals"


class _LookupStore:
    """Stores published lookups by event date. A lookup is immutable once published.

    A station whose model is still empty publishes a single row with a null hour.
    """

    def __init__(self, inputs: InputReader, job_dir: str):
        self._inputs, self._folder = inputs, job_dir
        path = f"{job_dir}/lookups"
        sort_columns = ["station_id", "lookup_at", "hour_local", "bucket_id"]
        self._table = DayTable(
            inputs.spark, path, LOOKUP_SCHEMA, "event_date", sort_columns
        )

    def published(self, requested: DataFrame) -> DataFrame:
        """Return the rows of the ``requested`` publications, backfilling any missing ones first."""
        requested = requested.select(*PUBLICATION_KEY).dropna().distinct()
        missing = self._unpublished(requested)
        if (
            index_rows := missing.select(signals.last_publication_index("lookup_at"))
            .distinct()
            .collect()
        ):
            self._publish([index for (index,) in index_rows])
        return self._on_days_of(requested).join(requested, PUBLICATION_KEY, "left_semi")

    def _unpublished(self, requested: DataFrame) -> DataFrame:
        return requested.join(self._on_days_of(requested), PUBLICATION_KEY, "left_anti")

    def _on_days_of(self, requested: DataFrame) -> DataFrame:
        return hint_sort_merge_join(self._table.on_days_of(requested))

    def _publish(self, indices: list[int]) -> None:
        rise_store = RiseStore(self._inputs.spark, f"{self._folder}/rises")
        rise_store.catch_up_with_observations(
            self._inputs, signals.next_publication_index("landed_at")
        )
        schedule = signals.build_publication_schedule(
            self._inputs.table("stations"), indices
        )
        schedule = materialize(self._unpublished(schedule), "due")
        models = hint_sort_merge_join(rise_store.models_at(schedule))
        self._table.upsert(
            schedule.join(models, rise_history.RUN_KEY, "left"),
            ["station_id", "lookup_at"],
        )


def publish_rise_lookup(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    now: datetime | None = None,
) -> DataFrame:
    """Publish and return the latest six-hourly rise model lookup for each station.

    Lookups are point-in-time correct: each uses only observations that had landed by its scheduled
    time, even if it is built later. ``now`` defaults to the latest arrival time.
    :func:`live_market_signals` reads the lookups from the output directory.
    """
    inputs = InputReader(spark, data_dir)
    lookup_store = _LookupStore(
        inputs,
        f"{output_dir}/{_JOB_NAME}" if output_dir else make_run_path(spark, _JOB_NAME),
    )
    as_of = resolve_current_time(now, lambda: inputs.table("observations"), "landed_at")
    (index,) = spark.range(1).select(signals.last_publication_index(as_of)).first()
    return lookup_store.published(
        signals.build_publication_schedule(inputs.table("stations"), [index])
    )


def live_market_signals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Emit signals for each incoming observation from the lookup, latest forecast and quotes.

    Each contract for the observation's day is labeled ``ruled_out``, ``buy_yes``, ``buy_no`` or
    ``none``. Signals are append-only. A batch reads published lookups and builds a model only if a
    publication is overdue. Forecasts are used only if their reply passed validation.
    """
    job = StreamJob(spark, _JOB_NAME, data_dir, output_dir, every, LANDING_ORDER)
    brief_writer = BriefWriter(job)
    lookup_store = _LookupStore(job.static, job.root)
    signal_log = job.log("signals", SIGNAL_SCHEMA, day="market_date")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        brief_writer.brief(batch_df, batch_id)
        observations = materialize(
            signals.sightings(brief_writer.log.read(batch_id), job.stations()), "seen"
        )
        reference_tables = [
            lookup_store.published(observations),
            standing.catalog(job),
            standing.fair_values(job),
        ]
        signal_log.append(
            signals.market_signals(
                observations, *reference_tables, _load_bars_for_batch(job, observations)
            ),
            batch_id,
        )

    job.for_each_batch(job.arriving.table("observations"), process_batch)
    return signal_log.read()


def _load_bars_for_batch(job: StreamJob, observations: DataFrame) -> DataFrame:
    """Load the price bars in a batch's quote window. Literal bounds enable predicate pushdown."""
    landed_seconds = F.unix_seconds("landed_at")
    start, end = observations.agg(
        F.min(landed_seconds) - signals.QUOTE_SECONDS, F.max(landed_seconds)
    ).first()
    return job.static.table("candles").filter(F.col("bar_ts").between(start, end))
