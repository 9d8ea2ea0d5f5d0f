"""Watermark-based incremental ingestion of overlapping observation and airport forecast polls."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions import documents
from skyledger.functions.arrays import evaluate_once
from skyledger.functions.text import replace_all
from skyledger.functions.times import DAY, from_epoch, from_iso, format_iso, time_bucket
from skyledger.operators.ordering import first_per_key, with_running_totals
from skyledger.schemas import METAR_FIELDS, TAF_FIELDS, to_ddl

WATERMARK_SCHEMA = "station_id string, record_id string, record_ts timestamp"

_POLL_COLUMNS = ["station_id", "poll_id", "polled_at", "request_url"]
_MIN_SLICE_SENTINEL = -(2**62)


@dataclass(frozen=True)
class Product:
    """A report type, with its schema and the names of its timestamp and raw text fields."""

    name: str
    fields: dict[str, str]
    time_field: str
    text_field: str

    @property
    def kept_type(self) -> str:
        """The DDL type of the ``kept`` column produced by :func:`group_by_poll`."""
        record_ddl = to_ddl(self.fields).replace(documents.TEXT_OR_NUMBER, "string")
        entry_ddl = f"record_ts timestamp, record_pos int, record_id string, record struct<{record_ddl}>"
        return f"array<struct<{entry_ddl}, record_json string>>"


METAR = Product("metar", METAR_FIELDS, time_field="reportTime", text_field="rawOb")
TAF = Product("taf", TAF_FIELDS, time_field="issueTime", text_field="rawTAF")


def filter_by_product(polls: DataFrame, product: Product) -> DataFrame:
    """Return the polls that requested ``product``."""
    return polls.filter(F.col("product") == product.name)


def parse_responses(polls: DataFrame, product: Product) -> DataFrame:
    """Parse the product's polls into typed ``records``, keeping ``body`` only if parsing fails.

    The body must be a JSON array of objects. Each record also retains its full JSON text.
    """
    is_parseable = F.coalesce(
        F.forall("elements", lambda element: element.isNotNull()), F.lit(False)
    )

    def build_record(element: Column, raw_json: Column) -> Column:
        record = F.struct(*documents.cast_variant_fields(element, product.fields))
        return F.struct(record.alias("record"), raw_json.alias("record_json"))

    records = F.zip_with(
        "elements", documents.parse_json_array_as_strings("body"), build_record
    )
    return (
        filter_by_product(polls, product)
        .withColumn(
            "elements",
            evaluate_once(documents.parse_json_objects("body", product.fields)),
        )
        .withColumn("records", evaluate_once(F.when(is_parseable, records)))
        .select(
            *_POLL_COLUMNS,
            "records",
            F.when(~is_parseable, F.col("body")).alias("body"),
        )
    )


def find_unparseable_responses(responses: DataFrame) -> DataFrame:
    """Return the polls whose body could not be parsed."""
    return responses.filter("records IS NULL").select(*_POLL_COLUMNS, "body")


def record_identity(*key_parts: Column | str) -> Column:
    """Build a record's deduplication key from its station, time and raw text."""
    return F.array_join(F.array(*key_parts), "|", "")


def filter_new_records(
    responses: DataFrame, product: Product, watermarks: DataFrame | None = None
) -> DataFrame:
    """Deduplicate records by ID and drop those older than their station's watermark.

    The watermark is the maximum report time in the station's earlier polls. Records at the
    watermark are kept so that corrections are ingested; records with no timestamp are kept only
    while there is no watermark. ``watermarks``, from :func:`advance_watermarks`, is the state from
    previous batches.

    Watermarks never decrease, so only the first occurrence of an ID needs checking. With each
    poll's records sorted oldest first, a record is kept if and only if its timestamp equals the
    running maximum.
    """
    key_fields = ["icaoId", product.time_field, product.text_field]
    record = F.col("record")
    candidates = (
        responses.select(
            *_POLL_COLUMNS, F.posexplode("records").alias("record_pos", "listed")
        )
        .select(*_POLL_COLUMNS, "record_pos", "listed.*")
        .withColumn(
            "record_id", record_identity(*[record[field] for field in key_fields])
        )
        .withColumn("record_ts", from_iso(record[product.time_field]))
    )
    if watermarks is not None:
        candidates = candidates.unionByName(watermarks, allowMissingColumns=True)
    deduplicated = first_per_key(
        candidates, ["station_id", "record_id"], ["polled_at", "poll_id", "record_pos"]
    )
    watermarked = with_running_totals(
        deduplicated,
        keys=["station_id"],
        order=["polled_at", "poll_id", "record_ts"],
        slice_no=F.coalesce(time_bucket("polled_at", DAY), F.lit(_MIN_SLICE_SENTINEL)),
        totals={"mark": (F.max, F.col("record_ts"))},
    )
    return watermarked.filter("poll_id IS NOT NULL AND record_ts <=> mark").drop("mark")


def group_by_poll(records: DataFrame) -> DataFrame:
    """Group new records into one row per poll, collected in a ``kept`` array, oldest first."""
    entry = F.struct("record_ts", "record_pos", "record_id", "record", "record_json")
    return records.groupBy(*_POLL_COLUMNS).agg(
        F.sort_array(F.collect_list(entry)).alias("kept")
    )


def explode_poll_records(grouped_polls: DataFrame) -> DataFrame:
    """Explode :func:`group_by_poll` output into records with their poll's ``new_record_count``."""
    return grouped_polls.select(
        *_POLL_COLUMNS, F.size("kept").alias("new_record_count"), F.inline("kept")
    )


def advance_watermarks(watermarks: DataFrame, records: DataFrame) -> DataFrame:
    """Update the watermark state to the record IDs at each station's latest timestamp.

    These are the only stored records that could pass the watermark filter again.
    """
    latest_first = Window.partitionBy("station_id").orderBy(F.desc("record_ts"))
    combined = records.select(*watermarks.columns).unionByName(watermarks)
    return (
        combined.withColumn("_rank", F.rank().over(latest_first))
        .filter("_rank = 1")
        .drop("_rank")
    )


def envelope_path(product: Product) -> Column:
    """Build the data lake path of a poll's envelope."""
    return F.format_string(
        f"raw/{product.name}/%s/incremental/%s_%019d.json",
        F.regexp_replace("station_id", "[^A-Za-z0-9]", "-"),
        replace_all(format_iso("polled_at"), {":": "-"}),
        "poll_id",
    ).alias("file_path")


def build_envelopes(
    grouped_polls: DataFrame, product: Product, source: str = "reports"
) -> DataFrame:
    """Build a JSON envelope per poll as a data lake object, keeping record fields as received."""
    header = F.struct(
        format_iso("polled_at").alias("ingest_ts_utc"),
        F.lit(source).alias("source"),
        F.lit(product.name).alias("product"),
        F.col("station_id").alias("station"),
        "request_url",
        F.size("kept").alias("new_record_count"),
    )
    json_prefix = F.rtrim(F.to_json(header), F.lit("}"))
    records_json = F.array_join("kept.record_json", ",")
    return grouped_polls.select(
        envelope_path(product),
        F.col("polled_at").alias("modified_at"),
        F.concat(json_prefix, F.lit(',"records":['), records_json, F.lit("]}")).alias(
            "body"
        ),
    )


def with_observation_columns(records: DataFrame) -> DataFrame:
    """Add report time, observation time and temperature columns to stored observations."""
    return records.withColumns(
        {
            "report_ts": F.col("record_ts"),
            "obs_time": F.col("record.obsTime"),
            "temp_c": F.col("record.temp"),
        }
    )


def with_forecast_columns(records: DataFrame) -> DataFrame:
    """Add issue time, validity period and raw text columns to stored airport forecasts."""
    return records.withColumns(
        {
            "issued_at": F.col("record_ts"),
            "valid_from": from_epoch(F.col("record.validTimeFrom")),
            "valid_to": from_epoch(F.col("record.validTimeTo")),
            "raw_taf": F.col("record.rawTAF"),
        }
    )
