"""Streaming ingestion of bulletins from polled forecast discussion pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators import bulletins
from skyledger.session import cached
from skyledger.sources.objects import write_objects
from skyledger.sources.tables import spread
from skyledger.streaming.backlog import ArrivalOrder
from skyledger.streaming.runner import StreamJob

PAGE_SCHEMA = """
    page_id bigint, source_key string, status string, issued_at timestamp, stored_key string,
    stored_text string, fetched_at timestamp"""
QUARANTINE_SCHEMA = (
    "page_id bigint, source_key string, fetched_at timestamp, reject_reason string"
)

_FETCH_ORDER = ArrivalOrder("fetched_at")


def bulletin_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Store a polled page's bulletin whenever its station's issue time changes.

    Bulletin text is written to ``raw/bulletin/`` in the job's folder, keyed by station and UTC
    issue time. Rejected pages are quarantined. Returns the ingestion status of each page.
    """
    job = StreamJob(spark, "bulletin_ingest", data_dir, output_dir, every, _FETCH_ORDER)
    page_log = job.log("pages", PAGE_SCHEMA)
    quarantine_log = job.log("quarantine", QUARANTINE_SCHEMA)
    last_issue_state = job.state("last_issues", bulletins.LAST_ISSUE_SCHEMA)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        last_issues_df = last_issue_state.before(batch_id)
        with cached(
            bulletins.parse_pages(spread(batch_df, "page_id"), job.stations())
        ) as pages_df:
            page_log.append(
                bulletins.detect_changes(pages_df, last_issues_df), batch_id
            )
            quarantine_log.append(
                pages_df.filter("reject_reason IS NOT NULL"), batch_id
            )
            last_issue_state.save(
                bulletins.update_last_issues(last_issues_df, pages_df), batch_id
            )
        write_objects(
            bulletins.build_bulletin_objects(page_log.read(batch_id)), job.root
        )

    job.for_each_batch(job.arriving.pages("AFD"), process_batch)
    return page_log.read().drop("fetched_at")
