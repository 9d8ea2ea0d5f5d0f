"""Run a job's streaming queries, storing checkpoints alongside its outputs."""

from __future__ import annotations

from collections.abc import Callable
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from skyledger.session import releasing_intermediates, make_run_path
from skyledger.sources.stores import BatchLog, BatchStateStore
from skyledger.sources.tables import InputReader
from skyledger.streaming.backlog import ArrivalOrder, Backlog

BATCH_BYTES_CONF_KEY = "spark.skyledger.batchBytes"
_BATCH_BYTES_PER_CORE = 512 << 20

BatchHandler = Callable[[DataFrame, int], None]


class StreamJob:
    """The inputs, outputs and checkpoints of one streaming job, under ``<output_dir>/<name>``.

    By default, the job stops after processing all available input. Set ``every`` to a trigger
    interval such as ``5 minutes`` to keep it running. A backlog is split into batches of bounded
    size: by whole files, or by time if the job requires its rows in a given ``order``.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        data_dir: str,
        output_dir: str | None,
        every: str | None,
        order: ArrivalOrder | None = None,
    ):
        self.spark = spark
        self.root = f"{output_dir}/{name}" if output_dir else make_run_path(spark, name)
        cores = spark.sparkContext.defaultParallelism
        max_bytes = int(
            spark.conf.get(BATCH_BYTES_CONF_KEY, str(cores * _BATCH_BYTES_PER_CORE))
        )
        self.backlog = order and Backlog(
            spark, f"{self.root}/checkpoints/_steps", order, max_bytes
        )
        source_max_bytes = None if order else max_bytes
        self.arriving = InputReader(
            spark, data_dir, streaming=True, batch_bytes=source_max_bytes
        )
        self.static = InputReader(spark, data_dir)
        self._trigger = {"processingTime": every} if every else {"availableNow": True}
        self._logs: list[BatchLog] = []

    def stations(self) -> DataFrame:
        """Read the current stations table. Call this per batch to pick up changes."""
        return self.static.table("stations")

    def log(self, name: str, schema: str, day: str | None = None) -> BatchLog:
        """Register and return an append-only output that is compacted between batches."""
        self._logs.append(BatchLog(self.spark, f"{self.root}/{name}", schema, day))
        return self._logs[-1]

    def state(self, name: str, schema: str) -> BatchStateStore:
        """Return a store for state that persists across batches."""
        return BatchStateStore(self.spark, f"{self.root}/{name}", schema)

    def for_each_batch(self, stream: DataFrame, handler: BatchHandler) -> None:
        """Run ``handler`` on each micro-batch. The last batch may be replayed after a restart."""

        def process_in_steps(batch_df: DataFrame, batch_id: int) -> None:
            steps = (
                self.backlog.steps(batch_df, batch_id)
                if self.backlog
                else [(batch_df, batch_id)]
            )
            with releasing_intermediates(self.spark):
                for step_df, step_id in steps:
                    for log in self._logs:
                        log.compact(step_id)
                    with releasing_intermediates(self.spark):
                        handler(step_df, step_id)

        self.run(batches=stream.writeStream.foreachBatch(process_in_steps))

    def file_sink(self, stream: DataFrame, name: str) -> DataStreamWriter:
        """Return a Parquet writer that uses Spark's exactly-once file sink."""
        return stream.writeStream.format("parquet").option(
            "path", f"{self.root}/{name}"
        )

    def append_to(self, stream: DataFrame, name: str) -> DataFrame:
        """Write a stateless stream to a :meth:`file_sink` and return the resulting table."""
        self.run(**{name: self.file_sink(stream, name)})
        return self.spark.read.schema(stream.schema).parquet(f"{self.root}/{name}")

    def run(self, **writers: DataStreamWriter) -> None:
        """Run queries concurrently, each with its own checkpoint. If one fails, stop them all."""
        with ExitStack() as exit_stack:
            active_queries = []
            for name, writer in writers.items():
                writer = writer.option(
                    "checkpointLocation", f"{self.root}/checkpoints/{name}"
                )
                active_queries.append(writer.trigger(**self._trigger).start())
                exit_stack.callback(active_queries[-1].stop)
            while active_queries:
                active_queries = [
                    query for query in active_queries if not query.awaitTermination(1)
                ]


def multiplex_streams(**streams: DataFrame) -> DataFrame:
    """Union streams, one struct column each, so a micro-batch holds new rows from all of them."""
    tagged = [
        stream.select(F.struct("*").alias(name)) for name, stream in streams.items()
    ]
    combined = tagged[0]
    for stream in tagged[1:]:
        combined = combined.unionByName(stream, allowMissingColumns=True)
    return combined


def demultiplex_batch(batch_df: DataFrame, name: str) -> DataFrame:
    """Extract the named stream's rows from a :func:`multiplex_streams` micro-batch."""
    return batch_df.filter(F.col(name).isNotNull()).select(f"{name}.*")
