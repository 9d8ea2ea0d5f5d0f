"""Parse scraped official daily climate reports into versions, sections and typed values."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions import html, times
from skyledger.functions.arrays import find_first, last_element, evaluate_once
from skyledger.functions.numbers import DECIMAL_PATTERN
from skyledger.functions.text import (
    INLINE_WHITESPACE_PATTERN,
    strip,
    strip_trailing_whitespace,
)
from skyledger.operators.ordering import first_per_key

REPORT_KEY = ["station_id", "summary_date"]

# Report section headings.
TEMPERATURE = "TEMPERATURE (F)"
PRECIPITATION = "PRECIPITATION (IN)"
SNOWFALL = "SNOWFALL (IN)"
DEGREE_DAYS = "DEGREE DAYS"
WIND = "WIND (MPH)"
SKY_COVER = "SKY COVER"
WEATHER = "WEATHER CONDITIONS"
HUMIDITY = "RELATIVE HUMIDITY (PERCENT)"
NORMALS = "NORMALS"
SUN = "SUNRISE AND SUNSET"
SECTIONS = (
    TEMPERATURE,
    PRECIPITATION,
    SNOWFALL,
    DEGREE_DAYS,
    WIND,
    SKY_COVER,
    WEATHER,
    HUMIDITY,
    NORMALS,
    SUN,
)

# Maps each struct column of a report document to its source section and fields. Each field is read
# from the line with the matching label, except ``day``, which comes from YESTERDAY or TODAY.
DOCUMENT_PARTS = {
    "temperature": (TEMPERATURE, ["maximum", "minimum", "average"]),
    "precipitation": (PRECIPITATION, ["day", "month_to_date"]),
    "snowfall": (SNOWFALL, ["day", "month_to_date"]),
    "degree_days": (DEGREE_DAYS, ["heating", "cooling"]),
    "wind": (WIND, ["top_speed", "top_direction"]),
    "sky_cover": (SKY_COVER, ["average"]),
    "relative_humidity": (HUMIDITY, ["highest", "lowest"]),
    "normals": (NORMALS, ["maximum", "minimum", "departure"]),
    "sunrise_sunset": (SUN, ["sunrise", "sunset"]),
}

PRELIMINARY_NOTE = "VALID TODAY AS OF 0500 PM LOCAL TIME"

# Match the summary date and an issue time like "130 AM PDT TUE MAR 24 2026".
_SUMMARY_DATE_PATTERN = r"CLIMATE SUMMARY FOR\s+([A-Z]+\s+\d\d?\s+\d{4})"
_ISSUE_TIME_PATTERN = rf"\n{INLINE_WHITESPACE_PATTERN}*+(\d{{3,4}}\s+[AP]M(?:\s+[A-Z]{{3}}){{3}}\s+\d\d?\s+\d{{4}})"
_HEADING_PATTERN = "|".join(map(re.escape, SECTIONS))
_FIELD_DELIMITER_PATTERN = r"[ \t]{2,}|\t"
_CLOCK_TIME_PATTERN = r"(?i)\A(?:0?[1-9]|1[0-2]):?[0-5]\d [AP]M\z"


def extract_report_text(pages: DataFrame) -> DataFrame:
    """Replace ``html`` with ``report_text`` from the first ``pre`` element, or the whole page."""
    page = F.col("page")
    page_text = strip_trailing_whitespace(html.extract_text_nodes(page))
    text = F.when(
        F.col("has_pre"), html.extract_text_nodes(html.extract_first_pre(page))
    ).otherwise(page_text)
    return (
        pages.withColumn(
            "page", evaluate_once(html.strip_scripts_and_styles("html", leaving="<>"))
        )
        .withColumn("has_pre", F.coalesce(html.has_pre(page), F.lit(False)))
        .withColumn("report_text", evaluate_once(F.concat(strip(text), F.lit("\n"))))
        .drop("html", "page")
    )


def parse_pages(pages: DataFrame, stations: DataFrame) -> DataFrame:
    """Parse the report text, summary date and issue time from each page of a known station.

    ``is_readable`` is false if the summary date or issue time is missing. The issue time is parsed
    in the station's time zone. ``is_finalized`` is true for reports issued after the summary date.
    """

    def extract_tokens(pattern: str) -> Column:
        return F.split(F.regexp_extract("report_text", pattern, 1), r"\s+")

    month, day, year = (F.get("summary_words", i) for i in range(3))
    summary_date = times.parse_date_parts(year, month, day, times.MONTH_NAMES)
    time_digits, am_pm, _, _, month, day, year = (
        F.get("issue_words", i) for i in range(7)
    )
    issue_date = times.parse_date_parts(year, month, day, times.MONTH_CODES)
    issued_local = times.combine_date_time(
        issue_date, times.to_24h_time(time_digits, am_pm)
    )
    timezones = stations.select("station_id", "tz")
    station_pages = pages.withColumnRenamed("source_key", "station_id").join(
        timezones, "station_id"
    )
    return (
        extract_report_text(station_pages)
        .withColumns(
            {
                "summary_words": extract_tokens(_SUMMARY_DATE_PATTERN),
                "issue_words": extract_tokens(_ISSUE_TIME_PATTERN),
            }
        )
        .withColumn("summary_date", evaluate_once(summary_date))
        .withColumn("issued_local", evaluate_once(issued_local))
        .withColumns(
            {
                "issued_at": times.local_to_instant(F.col("issued_local"), F.col("tz")),
                "is_preliminary": F.col("report_text").rlike(f"(?i){PRELIMINARY_NOTE}"),
                "is_finalized": F.expr("CAST(issued_local AS date) > summary_date"),
                "is_readable": F.expr(
                    "summary_date IS NOT NULL AND issued_local IS NOT NULL"
                ),
            }
        )
        .drop("summary_words", "issue_words")
    )


def versions(pages: DataFrame, stations: DataFrame) -> DataFrame:
    """Return the rows from :func:`parse_pages` where ``is_readable`` is true."""
    return parse_pages(pages, stations).filter("is_readable")


def section_text(name: str) -> Column:
    """Extract the text under heading ``name``, up to the next heading or ``$$``; empty if none."""
    pattern = rf"(?md)^{re.escape(name)}$((?:\n(?!\$\$|(?:{_HEADING_PATTERN})$).*+)*+)"
    return strip(F.regexp_extract("report_text", pattern, 1))


def explode_sections(reports: DataFrame) -> DataFrame:
    """Explode each report into one row per section."""
    text_by_section = F.map_from_arrays(
        F.lit(list(SECTIONS)), F.array(*map(section_text, SECTIONS))
    )
    return reports.select(
        "page_id", F.explode(text_by_section).alias("section_name", "section_text")
    )


def _split_line_fields(section: Column) -> Column:
    """Split each non-blank line of a section into fields on tabs or runs of two or more spaces."""
    lines = F.array_remove(
        F.transform(F.split(section, "\n"), lambda line: strip(line)), ""
    )
    return F.transform(lines, lambda line: F.split(line, _FIELD_DELIMITER_PATTERN))


def _parse_entry(fields: Column) -> Column:
    """Parse a line's fields into ``label``, ``value``, ``code`` and a 24-hour ``clock_time``.

    A trailing ``R`` marks a record value. Non-numeric text, such as ``MM`` (missing) or ``T``
    (trace), becomes the code and leaves the value null.
    """
    last_field = last_element(fields)
    has_clock_time = (F.size(fields) > 1) & last_field.rlike(_CLOCK_TIME_PATTERN)
    token = F.when(~has_clock_time | (F.size(fields) > 2), F.upper(F.get(fields, 1)))
    is_number = token.rlike(rf"\A{DECIMAL_PATTERN}R?\z")
    value = F.when(is_number, F.substring_index(token, "R", 1).try_cast("double"))
    code = F.when(~is_number, token).when(token.endswith("R"), "R")
    clock_time = times.to_24h_time(F.regexp_replace(last_field, r"\D", ""), last_field)
    return F.struct(
        fields[0].alias("label"),
        value.alias("value"),
        code.alias("code"),
        F.when(has_clock_time, clock_time).alias("clock_time"),
    )


def _entries(section: Column) -> Column:
    return F.transform(_split_line_fields(section), _parse_entry)


def values(report_sections: DataFrame) -> DataFrame:
    """Convert :func:`explode_sections` output to long format, with one typed row per line."""
    lines = F.posexplode(_split_line_fields(F.col("section_text"))).alias(
        "line_pos", "fields"
    )
    return (
        report_sections.select("page_id", "section_name", lines)
        .withColumn("entry", _parse_entry(F.col("fields")))
        .select("page_id", "section_name", "line_pos", "entry.*")
    )


def _find_entry_by_label(entries: Column, *labels: str) -> Column:
    return find_first(entries, lambda entry: entry["label"].isin(*labels))


def with_extremes(reports: DataFrame) -> DataFrame:
    """Add the daily ``max_temp_f``, ``max_temp_code`` and ``min_temp_f``."""
    max_entry, min_entry = (
        _find_entry_by_label(F.col("entries"), label)
        for label in ("MAXIMUM", "MINIMUM")
    )
    return (
        reports.withColumn(
            "entries", evaluate_once(_entries(section_text(TEMPERATURE)))
        )
        .withColumns(
            {
                "max_temp_f": max_entry["value"],
                "max_temp_code": max_entry["code"],
                "min_temp_f": min_entry["value"],
            }
        )
        .drop("entries")
    )


def _report_precedence_order() -> list[Column | str]:
    """Order by latest issue time first, so final reports take precedence over preliminary ones."""
    return [F.desc("issued_at"), "version_no", "page_id"]


def canonical_versions(report_versions: DataFrame) -> DataFrame:
    """Return the latest issued report version per station and summary date."""
    return first_per_key(report_versions, REPORT_KEY, _report_precedence_order())


def previous_local_date() -> Column:
    """Return the day before a page's local fetch date."""
    return F.date_sub(times.local_date("fetched_at", F.col("tz")), 1)


def daily_picks(report_versions: DataFrame) -> DataFrame:
    """Select the report that daily runs store for each station and summary date.

    This is the latest issued version of the previous day's report, taken from the first run that
    found one.
    """
    candidates = report_versions.filter(F.col("summary_date") == previous_local_date())
    return first_per_key(
        candidates, REPORT_KEY, ["fetched_at", *_report_precedence_order()]
    )


def compute_daily_outcomes(
    parsed_pages: DataFrame, stored_reports: DataFrame
) -> DataFrame:
    """Return each daily run's status and the report stored for its target date after the run.

    The status is ``failed`` if the run found no report for the previous day, ``written`` if the
    stored report came from the run's own pages, and ``skipped`` otherwise.
    """
    is_target_report = F.col("is_readable") & F.col("summary_date").eqNullSafe(
        F.col("target_date")
    )
    runs = (
        parsed_pages.withColumn("target_date", previous_local_date())
        .groupBy("station_id", "fetched_at", "target_date")
        .agg(F.bool_or(is_target_report).alias("found"), F.count("*").alias("pages"))
    )
    reports = stored_reports.selectExpr(
        "station_id",
        "summary_date AS target_date",
        "fetched_at AS written_at",
        "struct(page_id AS stored_page_id, issued_at, is_preliminary) AS report",
    )
    status = F.when(~F.col("found"), "failed").when(
        F.expr("written_at = fetched_at"), "written"
    )
    return (
        runs.join(reports, ["station_id", "target_date"], "left")
        .withColumn(
            "report",
            F.when(F.expr("found OR written_at <= fetched_at"), F.col("report")),
        )
        .select(
            "station_id",
            "fetched_at",
            "target_date",
            status.otherwise("skipped").alias("status"),
            "report.*",
            "pages",
        )
    )


def pending_runs(
    pages: DataFrame, stations: DataFrame, outcomes: DataFrame
) -> DataFrame:
    """Return runs for known stations that have no outcome yet or whose page count has changed."""
    station_pages = pages.join(stations, F.col("source_key") == F.col("station_id"))
    runs = station_pages.groupBy("source_key", "station_id", "fetched_at").agg(
        F.count("*").alias("pages")
    )
    return runs.join(outcomes, ["station_id", "fetched_at", "pages"], "left_anti")


def find_failed_runs(parsed_pages: DataFrame) -> DataFrame:
    """Return the runs, keyed by station and fetch time, in which no page could be parsed."""
    runs = parsed_pages.groupBy("station_id", "fetched_at").agg(
        F.count("*").alias("pages"), F.bool_or("is_readable").alias("any_readable")
    )
    return runs.filter("NOT any_readable").drop("any_readable")


def build_report_documents(reports: DataFrame) -> DataFrame:
    """Build a nested document of measurements (``value``, ``code``, ``clock_time``) per report."""

    def get_section_entries(section: str) -> Column:
        return F.col("entries")[SECTIONS.index(section)]

    def get_measurement(section: str, field: str) -> Column:
        labels = (
            ["YESTERDAY", "TODAY"]
            if field == "day"
            else [field.upper().replace("_", " ")]
        )
        return (
            _find_entry_by_label(get_section_entries(section), *labels)
            .dropFields("label")
            .alias(field)
        )

    def build_section_struct(section: str, fields: list[str]) -> Column:
        return F.struct(*[get_measurement(section, field) for field in fields])

    all_entries = F.transform(F.array(*map(section_text, SECTIONS)), _entries)
    return reports.withColumn("entries", evaluate_once(all_entries)).select(
        *REPORT_KEY,
        "page_id",
        "version_no",
        "issued_local",
        "issued_at",
        "is_preliminary",
        "is_finalized",
        *[
            build_section_struct(*spec).alias(name)
            for name, spec in DOCUMENT_PARTS.items()
        ],
        get_section_entries(WEATHER)["label"].alias("weather_conditions"),
    )
