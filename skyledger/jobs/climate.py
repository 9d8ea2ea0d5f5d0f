"""Batch job that maintains the official daily climate table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger.functions.times import utc_month
from skyledger.operators import climate
from skyledger.session import materialize, releasing_intermediates, make_run_path
from skyledger.sources.arrivals import FileChanges, changes_since_last_run
from skyledger.sources.stores import DayTable, filter_since_earliest
from skyledger.sources.tables import InputReader, spread

REPORT_SCHEMA = """
    station_id string, summary_date date, page_id bigint, issued_at timestamp,
    is_preliminary boolean, is_finalized boolean, max_temp_f double, max_temp_code string,
    min_temp_f double, fetched_at timestamp, report_text string"""
RUN_SCHEMA = """
    station_id string, fetched_at timestamp, target_date date, status string,
    stored_page_id bigint, issued_at timestamp, is_preliminary boolean, pages bigint"""

_SELECTOR_BY_MODE = {
    "backfill": climate.canonical_versions,
    "daily": climate.daily_picks,
}


def sync_climate_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    mode: str = "daily",
) -> DataFrame:
    """Insert one climate report per station and date, unless one is already stored.

    ``backfill`` selects the best version for every date and returns the stored table. ``daily``
    selects each fetch's best version for the previous day and returns each fetch's outcome. It is
    incremental, reading only the fetches that gained pages from new files, however late they land.

    Both modes write error reports for the pages they read, listing unparseable pages and failed
    fetches (those with no parseable page). Error reports for other fetches are retained. Input
    files are marked as processed last, so an interrupted run is retried.
    """
    if mode not in _SELECTOR_BY_MODE:
        raise ValueError(
            f"Unknown mode {mode!r}; expected one of {sorted(_SELECTOR_BY_MODE)}"
        )
    output_dir = output_dir or make_run_path(spark, "climate-reports")
    inputs = InputReader(spark, data_dir)
    reports_table = DayTable(
        spark, f"{output_dir}/climate_reports", REPORT_SCHEMA, day="summary_date"
    )

    def ingest_pages(raw_pages: DataFrame) -> DataFrame:
        parsed = climate.parse_pages(
            spread(raw_pages, "page_id"), inputs.table("stations")
        )
        pages = materialize(parsed, "climate-pages")
        _write_error_reports(pages, output_dir)
        selected_reports = _SELECTOR_BY_MODE[mode](pages.filter("is_readable"))
        reports_table.insert_if_absent(
            climate.with_extremes(selected_reports), keys=["station_id"]
        )
        return pages

    if mode == "backfill":
        ingest_pages(inputs.pages("CLI"))
        return reports_table.read().drop("fetched_at", "report_text")

    runs_table = DayTable(
        spark, f"{output_dir}/climate_runs", RUN_SCHEMA, day="target_date"
    )
    listing = inputs.files_of("scraped_pages", "stations")
    manifest_path = f"{output_dir}/climate_files"
    with releasing_intermediates(spark), changes_since_last_run(
        listing, manifest_path
    ) as file_changes:
        pages = ingest_pages(_get_pending_pages(inputs, file_changes, runs_table))
        target_dates = pages.select(climate.previous_local_date().alias("summary_date"))
        outcomes = climate.compute_daily_outcomes(
            pages, reports_table.on_days_of(target_dates)
        )
        runs_table.upsert(outcomes, keys=["station_id", "fetched_at"])
    return runs_table.read().drop("pages")


def _get_pending_pages(
    inputs: InputReader, file_changes: FileChanges, runs_table: DayTable
) -> DataFrame:
    """Return all pages of fetches that have no recorded outcome or have since gained pages.

    Pages older than the earliest page in a new file are skipped, unless the station list changed.
    """
    raw_pages = inputs.pages("CLI")
    stations = inputs.table("stations")
    if not runs_table.is_loaded():
        return raw_pages
    if not file_changes.has_new("stations"):
        raw_pages = filter_since_earliest(
            raw_pages, inputs.limited_to(file_changes.new).pages("CLI"), "fetched_at"
        )
    pending_runs = materialize(
        climate.pending_runs(raw_pages, stations, runs_table.read()), "pending-runs"
    )
    recent_pages = filter_since_earliest(raw_pages, pending_runs, "fetched_at")
    return recent_pages.join(pending_runs, ["source_key", "fetched_at"], "left_semi")


def _write_error_reports(pages: DataFrame, output_dir: str) -> None:
    """Replace the error reports for the fetches in ``pages``, leaving all others unchanged."""
    spark = pages.sparkSession
    partition_cols = {"fetch_month": utc_month("fetched_at")}
    run_keys = ["station_id", "fetched_at"]
    unreadable_pages = pages.filter("NOT is_readable").select(
        "page_id", *run_keys, "report_text"
    )
    for name, errors in [
        ("unreadable_climate_pages", unreadable_pages.withColumns(partition_cols)),
        (
            "failed_climate_runs",
            climate.find_failed_runs(pages).withColumns(partition_cols),
        ),
    ]:
        errors_table = DayTable(
            spark, f"{output_dir}/errors/{name}", errors.schema, "fetch_month"
        )
        errors_table.upsert(
            errors, keys=run_keys, withdrawn=pages.withColumns(partition_cols)
        )


def climate_report_backfill(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill the climate table with the canonical report for each station and day."""
    return sync_climate_reports(spark, data_dir, output_dir, mode="backfill")


def climate_report_daily_sync(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert each daily fetch's best report for the previous day, unless one is already stored."""
    return sync_climate_reports(spark, data_dir, output_dir, mode="daily")
