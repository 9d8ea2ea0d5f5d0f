"""Streaming jobs for host heartbeats: health classification and missed-heartbeat alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators import hosts
from skyledger.sources.stores import Table
from skyledger.streaming.backlog import ArrivalOrder
from skyledger.streaming.runner import StreamJob

HEARTBEAT_SCHEMA = "host string, sampled_at timestamp"
HEARTBEAT_GAP_SCHEMA = (
    "host string, last_seen timestamp, resumed_at timestamp, silent_seconds bigint"
)

_SAMPLE_ORDER = ArrivalOrder("sampled_at")


def host_health_heartbeat(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Classify each heartbeat as healthy or warning, listing the resources under pressure."""
    job = StreamJob(spark, "host_health", data_dir, output_dir, every)
    heartbeats_df = hosts.classify_heartbeats(job.arriving.table("host_samples"))
    return job.append_to(heartbeats_df, "heartbeats").drop("message")


def stream_missed_heartbeats(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Open an alert when a host stops sending heartbeats, and close it when they resume.

    Every batch compares each host's last heartbeat with the latest across all hosts and overwrites
    ``open_notices``, so an outage is detected without any new event from that host.
    """
    job = StreamJob(
        spark, "missed_heartbeats", data_dir, output_dir, every, _SAMPLE_ORDER
    )
    heartbeat_state = job.state("last_beats", HEARTBEAT_SCHEMA)
    closed_alerts_log = job.log("closed_notices", HEARTBEAT_GAP_SCHEMA)
    open_alerts_table = Table(spark, f"{job.root}/open_notices", HEARTBEAT_GAP_SCHEMA)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        heartbeats_df = batch_df.unionByName(heartbeat_state.before(batch_id))
        closed_alerts_log.append(
            hosts.find_closed_heartbeat_gaps(heartbeats_df), batch_id
        )
        latest_df = heartbeat_state.save(hosts.last_beats(heartbeats_df), batch_id)
        open_alerts_table.replace(hosts.find_open_heartbeat_gaps(latest_df))

    job.for_each_batch(
        job.arriving.table("host_samples").select("host", "sampled_at"), process_batch
    )
    return closed_alerts_log.read().unionByName(open_alerts_table.read())
