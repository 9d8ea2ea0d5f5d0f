"""Parse forecast discussions (*bulletins*) from polled web pages and detect changes to store."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions import html, times
from skyledger.functions.arrays import evaluate_once
from skyledger.functions.text import (
    build_line_pattern,
    build_lines_until_pattern,
    path_segment,
    strip,
)
from skyledger.operators.ordering import range_slice_id, latest_per_key, with_previous

# Time zone abbreviations in issue-time lines. DST is determined by the date, not the abbreviation.
TIMEZONE_ABBREVIATIONS = {
    times.PACIFIC: ("PST", "PDT"),
    times.MOUNTAIN: ("MST", "MDT"),
    times.CENTRAL: ("CST", "CDT"),
    times.EASTERN: ("EST", "EDT"),
    "UTC": ("UTC", "GMT"),
}

LAST_ISSUE_SCHEMA = "source_key string, issued_at timestamp"

_FETCH_ORDER = ["fetched_at", "page_id"]
_STORAGE_PATH_FORMAT = "yyyy-MM-dd/yyyy-MM-dd'T'HH-mm-ss'Z.txt'"

# A forecast product starts at a header like "FXUS66 KQAB 011720" and ends at the website footer.
_HEADER_LINE_PATTERN = build_line_pattern(r"FXUS\d\d", "K[A-Z]{3}", r"\d{6}")
_PRODUCT_PATTERN = (
    "(?md)" + _HEADER_LINE_PATTERN + build_lines_until_pattern(r"Visit us at www\.")
)
# Matches an issue time like "420 PM PDT Mon Mar 23 2026".
_ISSUE_LINE_PATTERN = "(?imd)" + build_line_pattern(
    r"\d{1,4}", "[AP]M", "[A-Z]{2,4}", "[A-Z]{3}", "[A-Z]{3}", r"\d{1,2}", r"\d{4}"
)


def clean_pages(pages: DataFrame, stations: DataFrame) -> DataFrame:
    """Replace each page's ``html`` with the extracted ``bulletin_text``, or set ``reject_reason``.

    ``no_header`` means the page contains no forecast product. ``no_marker`` means the product is
    not the discussion issued by the station's own forecast office.
    """
    offices = stations.select(F.col("station_id").alias("source_key"), "office")
    product_text = F.regexp_extract(
        html.html_to_text(html.strip_scripts_and_styles("html")), _PRODUCT_PATTERN, 0
    )
    text = F.col("text")
    has_marker = F.coalesce(
        text.contains(F.concat(F.lit("AFD"), "office")), F.lit(False)
    )
    reject_reason = F.when(text.isNull() | (text == ""), "no_header").when(
        ~has_marker, "no_marker"
    )
    return (
        pages.withColumn(
            "text",
            evaluate_once(strip(F.regexp_replace(product_text, r"\n{4,}", "\n\n\n"))),
        )
        .join(offices, "source_key", "left")
        .withColumn("reject_reason", reject_reason)
        .withColumn("bulletin_text", F.when(has_marker, F.concat(text, F.lit("\n"))))
        .drop("html", "text", "office")
    )


def with_issue_time(df: DataFrame, text_col: str) -> DataFrame:
    """Add ``issued_at`` from the first issue-time line, or ``time_error`` (no_time or bad_time)."""
    issue_line = strip(F.regexp_extract(text_col, _ISSUE_LINE_PATTERN, 0))
    time_digits, am_pm, tz_abbr, _, month, day, year = (
        F.get("words", i) for i in range(7)
    )
    tz = F.coalesce(
        *[
            F.when(tz_abbr.isin(*abbrs), name)
            for name, abbrs in TIMEZONE_ABBREVIATIONS.items()
        ]
    )
    issue_date = times.parse_date_parts(year, month, day, times.MONTH_CODES)
    issued_local = times.combine_date_time(
        issue_date, times.to_24h_time(time_digits, am_pm)
    )
    time_error = F.when(year.isNull(), "no_time").when(
        F.col("issued_at").isNull(), "bad_time"
    )
    return (
        df.withColumn("words", evaluate_once(F.split(F.upper(issue_line), r"\s+")))
        .withColumn(
            "issued_at", evaluate_once(times.local_to_instant(issued_local, tz))
        )
        .withColumn("time_error", time_error)
        .drop("words")
    )


def parse_pages(pages: DataFrame, stations: DataFrame) -> DataFrame:
    """Clean pages and add ``issued_at``, also rejecting pages whose issue time cannot be parsed."""
    parsed = with_issue_time(clean_pages(pages, stations), "bulletin_text")
    reject_reason = F.coalesce("reject_reason", "time_error")
    return parsed.withColumn("reject_reason", reject_reason).drop("time_error")


def detect_changes(pages: DataFrame, last_issues: DataFrame) -> DataFrame:
    """Add ``status`` to :func:`parse_pages` output: ``stored`` if the station's issue time changed.

    The issue time is only checked for equality with the previous accepted page, so a stale page is
    stored again and a correction with the same issue time is ``unchanged``. ``last_issues`` holds
    the state from earlier batches.
    """
    pages_with_previous = with_previous(
        pages.filter("reject_reason IS NULL"),
        keys=["source_key"],
        order=_FETCH_ORDER,
        slice_no=range_slice_id(pages, _FETCH_ORDER),
        columns=["issued_at"],
    )
    previous_state = last_issues.withColumnRenamed("issued_at", "carried")
    statuses = pages_with_previous.join(
        previous_state, "source_key", "left"
    ).selectExpr(
        "page_id",
        "if(issued_at <=> coalesce(previous.issued_at, carried), 'unchanged', 'stored') AS status",
    )
    relative_path = times.format_timestamp_ntz(
        times.to_utc_ntz("issued_at"), _STORAGE_PATH_FORMAT
    )
    storage_key = F.concat_ws("/", F.lit("raw/bulletin"), "source_key", relative_path)
    is_stored = F.col("status") == "stored"
    return pages.join(statuses, "page_id", "left").withColumns(
        {
            "status": F.coalesce("status", F.lit("rejected")),
            "stored_key": F.when(is_stored, storage_key),
            "stored_text": F.when(is_stored, F.col("bulletin_text")),
        }
    )


def update_last_issues(last_issues: DataFrame, pages: DataFrame) -> DataFrame:
    """Return the issue time of each station's most recently fetched accepted page."""
    combined = last_issues.unionByName(
        pages.filter("reject_reason IS NULL"), allowMissingColumns=True
    )
    return latest_per_key(combined, ["source_key"], _FETCH_ORDER).select(
        *last_issues.columns
    )


def build_bulletin_objects(changes: DataFrame) -> DataFrame:
    """Build data lake objects from ``stored`` pages, keeping the latest page per storage key."""
    stored_pages = latest_per_key(
        changes.filter("status = 'stored'"), ["stored_key"], _FETCH_ORDER
    )
    return stored_pages.selectExpr("stored_key AS file_path", "stored_text AS body")


def filter_bulletin_files(lake_objects: DataFrame) -> DataFrame:
    """Filter data lake objects to bulletin files, excluding ``latest.txt`` marker files."""
    path = F.col("file_path")
    is_bulletin = path.startswith("raw/bulletin/") & path.endswith(".txt")
    return lake_objects.filter(is_bulletin & ~path.endswith("/latest.txt")).select(
        path.alias("bulletin_path"),
        path_segment(path, 2).alias("station_id"),
        F.col("modified_at").alias("stored_at"),
        "body",
    )


def parse_bulletins(files: DataFrame, stations: DataFrame) -> DataFrame:
    """Add ``issued_at``, the local ``issue_date``, ``reject_reason`` and the station columns.

    Filters on ``issue_date`` must not be pushed down to the join. That would turn it into an inner
    join, where Spark may broadcast the bulletins because it estimates the landed files at a few
    bytes regardless of how many there are.
    """
    return (
        with_issue_time(files, "body")
        .withColumnRenamed("time_error", "reject_reason")
        .join(stations, "station_id", "left")
        .withColumn(
            "issue_date", evaluate_once(times.local_date("issued_at", F.col("tz")))
        )
    )
