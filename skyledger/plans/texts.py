"""Queries over forecast bulletins and daily climate reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators import bulletins, climate, sections
from skyledger.sources.tables import InputReader, spread


def _load_bulletin_files(reader: InputReader) -> DataFrame:
    return bulletins.filter_bulletin_files(spread(reader.lake("bulletin"), "file_path"))


def _load_station_sections(reader: InputReader, section_name: str) -> DataFrame:
    station_bulletins = _load_bulletin_files(reader).join(
        reader.table("stations"), "station_id"
    )
    return sections.with_sections(station_bulletins, section_name)


def _load_pages(reader: InputReader, product: str) -> DataFrame:
    return spread(reader.pages(product), "page_id")


def _load_report_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    reader = InputReader(spark, data_dir)
    return climate.versions(_load_pages(reader, "CLI"), reader.table("stations"))


def load_stored_bulletins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load stored bulletins with their text, issue time and station."""
    reader = InputReader(spark, data_dir)
    return bulletins.parse_bulletins(
        _load_bulletin_files(reader), reader.table("stations")
    )


def load_official_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the canonical climate report per station and day, with its high and low."""
    return climate.with_extremes(
        climate.canonical_versions(_load_report_versions(spark, data_dir))
    )


def clean_bulletin_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bulletin text or rejection reason for each scraped discussion page."""
    reader = InputReader(spark, data_dir)
    return bulletins.clean_pages(
        _load_pages(reader, "AFD"), reader.table("stations")
    ).select("page_id", "source_key", "bulletin_text", "reject_reason")


def scan_bulletins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every stored bulletin with its issue timestamp and local issue date."""
    return load_stored_bulletins(spark, data_dir).select(
        "bulletin_path",
        "station_id",
        "stored_at",
        "issued_at",
        "issue_date",
        "reject_reason",
    )


def bulletin_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the short-term and aviation sections of every stored bulletin."""
    return sections.section_rows(_load_bulletin_files(InputReader(spark, data_dir)))


def short_term_relevant_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter each short-term section to the lines relevant to the station's temperature."""
    return (
        sections.filter_short_term(
            _load_station_sections(InputReader(spark, data_dir), sections.SHORT_TERM)
        )
        .filter("short_term_text != ''")
        .selectExpr(
            "bulletin_path", "matched_lines", "short_term_filtered AS filtered_text"
        )
    )


def aviation_station_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter each aviation section to the blocks or lines about the station."""
    return (
        sections.filter_aviation(
            _load_station_sections(InputReader(spark, data_dir), sections.AVIATION)
        )
        .filter("aviation_text != ''")
        .selectExpr("bulletin_path", "method", "aviation_filtered AS filtered_text")
    )


def climate_report_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the plain-text report from each scraped climate page."""
    bodies = climate.extract_report_text(
        _load_pages(InputReader(spark, data_dir), "CLI")
    )
    return bodies.select("page_id", "has_pre", "report_text")


def climate_report_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each parseable report version's summary date, issue time and finalization status."""
    return _load_report_versions(spark, data_dir).select(
        "page_id",
        "station_id",
        "fetched_at",
        "version_no",
        "summary_date",
        "issued_local",
        "issued_at",
        "is_preliminary",
        "is_finalized",
    )


def climate_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each parseable climate report into its ten sections."""
    return climate.explode_sections(_load_report_versions(spark, data_dir))


def climate_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse report section lines into a long-format table of values, codes and 24-hour times."""
    return climate.values(climate_sections(spark, data_dir))


def climate_full_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one nested, typed document from the canonical report for each station and day."""
    return climate.build_report_documents(
        climate.canonical_versions(_load_report_versions(spark, data_dir))
    )
