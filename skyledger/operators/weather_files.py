"""Parse stored observation and forecast files: bootstrap arrays and ingest envelopes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions import documents
from skyledger.functions.arrays import length, evaluate_once
from skyledger.functions.text import message, null_if_empty, format_or_na
from skyledger.functions.times import (
    format_eastern,
    from_epoch,
    from_iso,
    format_pacific,
    format_utc,
)
from skyledger.schemas import METAR_FIELDS, TAF_FIELDS

# Maps observation JSON fields to column names.
OBSERVATION_COLUMNS = {
    "icaoId": "icao_id",
    "obsTime": "obs_time",
    "reportTime": "report_time",
    "temp": "temp_c",
    "dewp": "dewp_c",
    "fltCat": "flt_cat",
    "rawOb": "raw_ob",
}

_ENVELOPE_SCHEMA = "struct<product: variant, station: variant, records: string>"
_UNHANDLED_PRODUCT_TEMPLATE = "No handler for product %s of station %s in %s"
_TAF_BRIEF_TEMPLATE = """Airport forecast for %s
Issued %s | %s | %s
Valid from %s (%s) to %s (%s)
%s
Source: %s"""


def route_files(lake_files: DataFrame) -> DataFrame:
    """Parse each ``.json`` file and assign it a ``route``, so that none is silently ignored.

    JSON arrays are ``bootstrap`` files and other non-objects are ``unreadable``. Envelopes are
    routed by ``product``, never by folder, to ``unknown``, ``empty``, ``metar`` or ``taf``.
    """
    record_fields = {**METAR_FIELDS, **TAF_FIELDS}
    envelope = F.col("envelope")
    records_json = F.when(envelope.isNull(), F.col("body")).otherwise(
        envelope["records"]
    )
    parsed = (
        lake_files.filter(F.col("file_path").endswith(".json"))
        .withColumn(
            "envelope",
            evaluate_once(documents.parse_json_document("body", _ENVELOPE_SCHEMA)),
        )
        .withColumn(
            "records",
            evaluate_once(
                documents.parse_json_objects_lenient(records_json, record_fields)
            ),
        )
        .withColumn(
            "product",
            evaluate_once(
                F.lower(documents.cast_variant(envelope["product"], "string"))
            ),
        )
        .withColumn("station", documents.cast_variant(envelope["station"], "string"))
    )
    route = (
        F.when(envelope.isNull() & F.col("records").isNotNull(), "bootstrap")
        .when(envelope.isNull(), "unreadable")
        .when(
            F.col("product").isNull() | ~F.col("product").isin("metar", "taf"),
            "unknown",
        )
        .when(length("records") == 0, "empty")
        .otherwise(F.col("product"))
    )
    return (
        parsed.withColumn("route", route)
        .withColumn(
            "record_count", F.when(F.col("route") != "unreadable", length("records"))
        )
        .drop("envelope")
    )


def unreadable_files(routed: DataFrame) -> DataFrame:
    """Return the unreadable files, including their bodies, for quarantine."""
    return routed.filter("route = 'unreadable'").select(
        "file_path", "modified_at", "body"
    )


def unknown_product_notices(routed: DataFrame) -> DataFrame:
    """Build a notice for each envelope whose product has no handler."""
    text = message(_UNHANDLED_PRODUCT_TEMPLATE, "product", "station", "file_path")
    unknown = routed.filter("route = 'unknown'")
    return unknown.select("file_path", "product", "station", text.alias("message"))


def _extract_records(
    routed: DataFrame, product: str, fields: dict[str, str]
) -> DataFrame:
    """Explode a product's records. Bootstrap files have no product, so they match by folder."""
    route = F.col("route")
    in_folder = F.col("file_path").startswith(f"raw/{product}/")
    files = routed.filter((route == product) | ((route == "bootstrap") & in_folder))
    return files.select(
        "*", F.posexplode("records").alias("record_pos", "record")
    ).select(
        "file_path",
        "record_pos",
        "modified_at",
        "station",
        *documents.cast_variant_fields(F.col("record"), fields),
    )


def parse_observation_records(routed: DataFrame) -> DataFrame:
    """Return one typed row per observation from both bootstrap files and envelopes."""
    records = _extract_records(routed, "metar", METAR_FIELDS)
    return records.drop("station").withColumnsRenamed(OBSERVATION_COLUMNS)


def landed_observations(routed: DataFrame) -> DataFrame:
    """Return the parsed observations in the schema of the ``observations`` table."""
    column_mapping = {"record_pos": "rec_no", "modified_at": "landed_at"}
    return parse_observation_records(routed).withColumnsRenamed(column_mapping)


def forecast_records(routed: DataFrame) -> DataFrame:
    """Return one typed row per airport forecast, with the station from its envelope."""
    return _extract_records(routed, "taf", TAF_FIELDS).select(
        "file_path",
        "record_pos",
        "station",
        F.col("icaoId").alias("icao_id"),
        F.col("issueTime").alias("issue_time"),
        from_epoch(F.col("validTimeFrom")).alias("valid_from"),
        from_epoch(F.col("validTimeTo")).alias("valid_to"),
        F.col("rawTAF").alias("raw_taf"),
    )


def build_forecast_briefs(routed: DataFrame) -> DataFrame:
    """Build a brief per forecast in an envelope: issue time in three zones, validity and text.

    Unparseable issue times are shown verbatim, and missing values as ``N/A``.
    """

    def format_issue_time(formatted_time: Column) -> Column:
        return format_or_na(F.coalesce(formatted_time, null_if_empty("issue_time")))

    fields = {
        "issue_utc": format_issue_time(format_utc("issued_at")),
        "issue_et": format_issue_time(format_eastern("issued_at")),
        "issue_pt": format_issue_time(format_pacific("issued_at")),
        "valid_from_utc": format_or_na(format_utc("valid_from")),
        "valid_from_et": format_or_na(format_eastern("valid_from")),
        "valid_to_utc": format_or_na(format_utc("valid_to")),
        "valid_to_et": format_or_na(format_eastern("valid_to")),
        "raw_taf": format_or_na("raw_taf"),
    }
    return (
        forecast_records(routed.filter("route = 'taf'"))
        .withColumn("issued_at", from_iso(F.col("issue_time")))
        .withColumns(fields)
        .withColumn(
            "message", message(_TAF_BRIEF_TEMPLATE, "station", *fields, "file_path")
        )
        .select("file_path", "record_pos", "station", *fields, "message")
    )
