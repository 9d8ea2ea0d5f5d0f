"""Flight departures: bronze pages, silver flights, gold metrics and current status."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions import times
from skyledger.functions.arrays import length
from skyledger.functions.text import regexp_extract_or_null
from skyledger.operators.ordering import asof_join_within

FLIGHT_KEY = ["flight_icao", "dep_iata", "dep_scheduled_utc"]
DELAY_THRESHOLD_MINUTES = 15

_FILENAME_AIRPORT_PATTERN = r"(?:\A|/)([^/]*?)_departures_[^/]*\.json\z"
_FILENAME_TIMESTAMP_PATTERN = r"_(\d{8}_\d{6})\.json\z"
_ENDPOINT_FIELDS = ["airport", "timezone", "iata", "icao", "terminal", "gate", "delay"]
_ENDPOINT_TIME_FIELDS = ["scheduled", "estimated", "actual"]


def _build_column_mapping(
    prefix: str, struct_name: str, fields: list[str], suffix: str = ""
) -> dict[str, str]:
    return {f"{prefix}_{field}{suffix}": f"{struct_name}.{field}" for field in fields}


# Maps each silver column to its source field in a raw flight record.
SILVER_COLUMNS = {
    "flight_date": "flight_date",
    "flight_status": "flight_status",
    **_build_column_mapping("dep", "departure", _ENDPOINT_FIELDS),
    **_build_column_mapping("dep", "departure", _ENDPOINT_TIME_FIELDS, "_utc"),
    **_build_column_mapping("arr", "arrival", _ENDPOINT_FIELDS),
    **_build_column_mapping("arr", "arrival", _ENDPOINT_TIME_FIELDS, "_utc"),
    **_build_column_mapping("airline", "airline", ["name", "iata", "icao"]),
    **_build_column_mapping("flight", "flight", ["number", "iata", "icao"]),
    **_build_column_mapping(
        "aircraft", "aircraft", ["registration", "iata", "icao", "icao24"]
    ),
}
# The subset of silver columns used by the flight operators.
ANALYSIS_COLUMNS = """
    flight_status dep_iata dep_delay dep_scheduled_utc dep_actual_utc arr_iata arr_scheduled_utc
    airline_name flight_icao aircraft_icao24""".split()


def bronze(pages: DataFrame) -> DataFrame:
    """Add record counts to raw pages, and parse the airport and load time from the file name."""
    file_timestamp = F.regexp_extract("file_path", _FILENAME_TIMESTAMP_PATTERN, 1)
    iso_timestamp = F.regexp_replace(
        file_timestamp, "(....)(..)(..)_(..)(..)(..)", "$1-$2-$3T$4:$5:$6Z"
    )
    flight_count = length("data")
    total = F.col("pagination.total")
    return pages.select(
        "file_path",
        F.upper(regexp_extract_or_null("file_path", _FILENAME_AIRPORT_PATTERN)).alias(
            "airport_code"
        ),
        times.from_iso(iso_timestamp).alias("loaded_at"),
        flight_count.alias("flight_count"),
        total.alias("reported_total"),
        (F.col("pagination.offset").cast("bigint") + flight_count < total).alias(
            "has_more"
        ),
        "pagination",
        "data",
    )


def flatten(
    pages: DataFrame,
    columns: Iterable[str] = SILVER_COLUMNS,
    page_columns: Sequence[str] = (),
) -> DataFrame:
    """Flatten pages to one typed row per flight record plus ``page_columns``, keeping duplicates.

    Spark cannot prune the fields of an exploded array, so ``columns`` are projected first.
    Timestamps are parsed with their stated offset, even though they hold the airport's local time.
    """
    fields = {
        name: F.col(f"data.{SILVER_COLUMNS[name]}").alias(name) for name in columns
    }
    exploded = F.posexplode(F.arrays_zip(*fields.values())).alias(
        "flight_pos", "listed"
    )
    return (
        pages.select("file_path", *page_columns, exploded)
        .select("file_path", "flight_pos", "listed.*", *page_columns)
        .withColumns(
            {
                name: times.from_iso(F.col(name))
                for name in fields
                if name.endswith("_utc")
            }
        )
    )


def gold(silver: DataFrame) -> DataFrame:
    """Aggregate departure counts and delays by date, scheduled hour, airline and route."""
    hour = F.hour(times.to_utc_ntz("dep_scheduled_utc")).alias("dep_hour_utc")
    return silver.groupBy(
        "flight_date", hour, "airline_name", "dep_iata", "arr_iata"
    ).agg(
        F.count("*").alias("scheduled_departure_count"),
        F.avg("dep_delay").alias("avg_dep_delay_minutes"),
        F.max("dep_delay").alias("max_dep_delay_minutes"),
    )


def build_dashboard(silver: DataFrame) -> DataFrame:
    """Aggregate each airport's flights and delays overall and by airline, destination and hour."""
    dimensions = {"airline": "airline_name", "destination": "arr_iata", "hour": "hour"}
    dimension = F.coalesce(
        *[F.when(F.grouping(column) == 0, name) for name, column in dimensions.items()],
        F.lit("total"),
    )
    member = F.when(F.col("dimension") == "total", "all").otherwise(
        F.coalesce(*dimensions.values())
    )
    grouping_sets = [
        ["dep_iata"],
        *[["dep_iata", column] for column in dimensions.values()],
    ]
    measures = {
        "flights": F.count("*"),
        "cancelled": F.count_if(F.col("flight_status") == "cancelled"),
        "delays_known": F.count("dep_delay"),
        "avg_delay_minutes": F.avg("dep_delay"),
        "max_delay_minutes": F.max("dep_delay"),
    }
    hour = F.lpad(F.hour(times.to_utc_ntz("dep_scheduled_utc")).cast("string"), 2, "0")
    return (
        silver.withColumn("hour", hour)
        .groupingSets(grouping_sets, "dep_iata", *dimensions.values())
        .agg(
            dimension.alias("dimension"),
            *[value.alias(name) for name, value in measures.items()],
        )
        .select("dep_iata", "dimension", member.alias("member"), *measures)
    )


def build_airline_profiles(silver: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Compute exact counts, approximate fleet size and delay percentiles per airline.

    Fleet size and percentiles are estimated from mergeable sketches.
    """
    percentiles = {"delay_p50": 0.5, "delay_p90": 0.9, "delay_p99": 0.99}
    delays = F.percentile_approx("dep_delay", list(percentiles.values()), accuracy)
    return silver.groupBy("airline_name").agg(
        F.count("*").alias("flights"),
        F.count("dep_delay").alias("delays_known"),
        F.hll_sketch_estimate(F.hll_sketch_agg("aircraft_icao24", 15)).alias(
            "aircraft"
        ),
        *[delays[i].cast("double").alias(name) for i, name in enumerate(percentiles)],
    )


def sightings(pages: DataFrame) -> DataFrame:
    """Return flattened flight records with their page's ``loaded_at`` and a ``has_key`` flag."""
    has_key = F.expr(" AND ".join(f"{name} IS NOT NULL" for name in FLIGHT_KEY))
    return flatten(bronze(pages), ANALYSIS_COLUMNS, ["loaded_at"]).withColumn(
        "has_key", has_key
    )


def get_latest_status(flight_records: DataFrame) -> DataFrame:
    """Return each flight's record count and its status columns, all from its latest record."""
    status_columns = [
        "flight_status",
        "airline_name",
        "arr_iata",
        "dep_delay",
        "dep_actual_utc",
        "file_path",
    ]
    latest = F.max_by(
        F.struct(*status_columns), F.struct("loaded_at", "file_path", "flight_pos")
    )
    return (
        flight_records.dropna(subset=FLIGHT_KEY)
        .groupBy(*FLIGHT_KEY)
        .agg(latest.alias("newest"), F.count("*").alias("sightings"))
        .select(*FLIGHT_KEY, "newest.*", "sightings")
    )


def aggregate_delays_by_category(
    flights: DataFrame,
    observations: DataFrame,
    stations: DataFrame,
    max_age: int = 2 * times.HOUR,
) -> DataFrame:
    """Aggregate delays by station and the flight category observed as of scheduled departure."""
    airports = stations.select("station_id", "tz", F.col("alias").alias("dep_iata"))
    departure_ts = times.local_to_instant(
        times.to_utc_ntz("dep_scheduled_utc"), F.col("tz")
    )
    departure_slots = (
        flights.filter("flight_status IS DISTINCT FROM 'cancelled'")
        .join(airports, "dep_iata")
        .groupBy("station_id", departure_ts.alias("leaves_at"))
        .agg(
            F.count("*").alias("flights"),
            F.count("dep_delay").alias("delays_known"),
            F.count_if(F.col("dep_delay") >= DELAY_THRESHOLD_MINUTES).alias(
                "late_flights"
            ),
            F.sum("dep_delay").alias("minutes"),
        )
    )
    category = F.coalesce("match.flt_cat", F.lit("unknown")).alias("category")
    return (
        asof_join_within(
            departure_slots,
            observations,
            ["station_id"],
            "leaves_at",
            ["obs_ts", "flt_cat"],
            max_age,
        )
        .groupBy("station_id", category)
        .agg(
            *[
                F.sum(name).alias(name)
                for name in ("flights", "delays_known", "late_flights")
            ],
            F.try_divide(F.sum("minutes"), F.sum("delays_known")).alias(
                "avg_delay_minutes"
            ),
        )
    )
