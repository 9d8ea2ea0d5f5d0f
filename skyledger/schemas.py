"""Schema definitions for the input tables and their embedded documents."""

from __future__ import annotations

from collections.abc import Mapping

from skyledger.functions.documents import TEXT_OR_NUMBER


def to_ddl(fields: Mapping[str, str]) -> str:
    """Convert a mapping of field names to types into a DDL schema string."""
    return ", ".join(f"{name} {data_type}" for name, data_type in fields.items())


def _string_fields(names: str) -> dict[str, str]:
    return dict.fromkeys(names.split(), "string")


# JSON fields of airport observations (METAR) and airport forecasts (TAF).
METAR_FIELDS = {
    "icaoId": "string",
    "obsTime": "bigint",
    "reportTime": "string",
    "temp": "double",
    "dewp": "double",
    "wdir": TEXT_OR_NUMBER,
    "wspd": "int",
    "fltCat": "string",
    "rawOb": "string",
}
TAF_FIELDS = {
    "icaoId": "string",
    "issueTime": "string",
    "validTimeFrom": "bigint",
    "validTimeTo": "bigint",
    "rawTAF": "string",
}

# Sensor snapshot columns: a local time such as "3/5/2026 07:05", and whole degrees Fahrenheit.
SNAPSHOT_FIELDS = {"valid": "string", "temp_f": "int"}

# The 26 fields retained from each market contract.
CONTRACT_FIELDS = {
    **_string_fields(
        "ticker event_ticker status result title subtitle yes_sub_title no_sub_title"
    ),
    "strike_type": "string",
    "floor_strike": "double",
    "cap_strike": "double",
    **_string_fields("functional_strike custom_strike"),
    **_string_fields("open_time close_time expiration_time latest_expiration_time"),
    **_string_fields("settlement_ts settlement_value_dollars"),
    **_string_fields(
        "yes_bid_dollars yes_ask_dollars no_bid_dollars no_ask_dollars last_price_dollars"
    ),
    **_string_fields("volume_fp open_interest_fp"),
}

# Fields copied from the fetched event into the stored event document.
EVENT_FIELDS = {
    **_string_fields("event_ticker title sub_title category"),
    "mutually_exclusive": "boolean",
    **_string_fields("strike_date strike_period status open_time close_time"),
    **_string_fields("settlement_status settlement_sources"),
}

_CONTRACT_SCHEMA = (
    f"{to_ddl(CONTRACT_FIELDS)}, market_type string, rules_primary string"
)
_FLIGHT_ENDPOINT_SCHEMA = """struct<
    airport string, timezone string, iata string, icao string, terminal string, gate string,
    delay bigint, scheduled string, estimated string, actual string>"""

DEPARTURE_PAGE_SCHEMA = f"""
    pagination struct<limit int, offset int, total int>,
    data array<struct<
        flight_date date, flight_status string, departure {_FLIGHT_ENDPOINT_SCHEMA}, arrival {_FLIGHT_ENDPOINT_SCHEMA},
        airline struct<name string, iata string, icao string>,
        flight struct<number string, iata string, icao string>,
        aircraft struct<registration string, iata string, icao string, icao24 string>>>"""

TABLE_SCHEMAS = {
    "stations": """
        station_id string, alias string, city string, office string, series_ticker string,
        tz string""",
    "observations": """
        file_path string, rec_no int, landed_at timestamp, icao_id string, obs_time bigint,
        report_time string, temp_c double, dewp_c double, wdir string, wspd int, flt_cat string,
        raw_ob string""",
    "weather_polls": """
        poll_id bigint, polled_at timestamp, station_id string, product string,
        request_url string, body string""",
    "sensor_readings": """
        source_file string, rec_no int, published_at timestamp, station_id string,
        observation_time bigint, temperature double, units string, scale_factor double,
        add_offset double""",
    "lake_files": "file_path string, modified_at timestamp, body string",
    "scraped_pages": """
        page_id bigint, fetched_at timestamp, product string, source_key string, version_no int,
        html string""",
    "market_events": f"""
        fetch_id bigint, fetched_at timestamp, series_ticker string, {to_ddl(EVENT_FIELDS)},
        markets array<struct<{_CONTRACT_SCHEMA}>>, payload_markets array<struct<{_CONTRACT_SCHEMA}>>""",
    "market_history": _CONTRACT_SCHEMA,
    "candles": """
        market_ticker string, bar_ts bigint, fetched_at timestamp, yes_bid_cents int,
        yes_ask_cents int, open_cents int, high_cents int, low_cents int, close_cents int,
        volume bigint, open_interest bigint""",
    "forecast_replies": """
        reply_id bigint, bulletin_path string, replied_at timestamp, model_name string,
        reply_text string""",
    "departure_pages": f"file_path string, {DEPARTURE_PAGE_SCHEMA}",
    "host_samples": """
        host string, sampled_at timestamp, cpu_percent double, memory_percent double,
        disk_percent double""",
}
