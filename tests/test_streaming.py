"""Tests that streaming results are unaffected by batch boundaries, restarts and replays."""

import json
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from skyledger.cli import get_available_queries
from skyledger.jobs.weather import scan_observation_files
from skyledger.session import get_shared_dir
from skyledger.streaming import bulletins, flights, hosts, sensors, weather
from tests.support import (
    WEST,
    assert_matches_reference_sql,
    make_lake_file,
    observation,
    page,
    make_sensor_reading,
    rows,
    parse_utc,
    values,
)

# For each stream, the column that sets each input table's arrival order. Some streams accept
# out-of-order input, so they use a column unrelated to time.
ARRIVAL_COLUMNS = {
    "metar_incremental_ingest": {"weather_polls": "polled_at"},
    "taf_incremental_ingest": {"weather_polls": "polled_at"},
    "live_contract_outlook": {"weather_polls": "polled_at"},
    "live_market_signals": {"observations": "landed_at"},
    "sensor_feed_to_alerts": {"sensor_readings": "published_at"},
    "route_weather_files": {"lake_files": "body"},
    "taf_briefs": {"lake_files": "body"},
    "observation_briefs": {"observations": "landed_at"},
    "spike_alerts": {"lake_files": "modified_at", "observations": "landed_at"},
    "stream_sensor_day_highs": {"sensor_readings": "source_file"},
    "bulletin_ingest": {"scraped_pages": "fetched_at"},
    "stream_hourly_candles": {"candles": "yes_ask_cents"},
    "stream_observation_quotes": {"candles": "fetched_at", "observations": "landed_at"},
    "flight_status_upsert": {"departure_pages": "file_path"},
    "host_health_heartbeat": {"host_samples": "cpu_percent"},
    "stream_missed_heartbeats": {"host_samples": "sampled_at"},
}
PRODUCTS = {
    "metar_incremental_ingest": "metar",
    "taf_incremental_ingest": "taf",
    "live_contract_outlook": "metar",
    "bulletin_ingest": "AFD",
}
MARKET_TABLES = ["market_events", "market_history"]
STATIC_TABLES = {
    "live_contract_outlook": [*MARKET_TABLES, "observations"],
    "live_market_signals": [
        *MARKET_TABLES,
        "lake_files",
        "forecast_replies",
        "candles",
    ],
    "sensor_feed_to_alerts": ["observations", "lake_files"],
}
NEWEST_FIRST_JOBS = {"stream_sensor_day_highs", "flight_status_upsert"}


def split_stream_input(name, tables_dir):
    """Split a stream's input tables into three batches using shared arrival column cutoffs."""
    tables = {
        table: pq.read_table(tables_dir / f"{table}.parquet")
        for table in ARRIVAL_COLUMNS[name]
    }
    primary_table, column = next(iter(ARRIVAL_COLUMNS[name].items()))
    if name in PRODUCTS:
        tables[primary_table] = tables[primary_table].filter(
            pc.field("product") == PRODUCTS[name]
        )
    arrivals = sorted(tables[primary_table][column].drop_null().to_pylist())
    lower = arrivals[len(arrivals) // 2]
    upper = arrivals[len(arrivals) * 7 // 8]
    batches = [{}, {}, {}]
    for table, column in ARRIVAL_COLUMNS[name].items():
        arrival = pc.field(column)
        for batch, predicate in zip(
            batches,
            [
                arrival < lower,
                (arrival >= lower) & (arrival < upper),
                (arrival >= upper) | arrival.is_null(),
            ],
        ):
            batch[table] = tables[table].filter(predicate)
    return batches[::-1] if name in NEWEST_FIRST_JOBS else batches


def simulate_crash_before_commit(output):
    """Delete each checkpoint's last commit to simulate a crash between batch write and commit."""
    for commits_dir in Path(output).glob("*/checkpoints/*/commits"):
        last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
        for file in [
            commits_dir / str(last_batch_id),
            *commits_dir.glob(f".{last_batch_id}.crc"),
        ]:
            file.unlink()


@pytest.mark.parametrize("name", ARRIVAL_COLUMNS)
def test_batching_and_replay_do_not_change_result(
    spark, small_tables, data, output, name
):
    run_stream = get_available_queries()[name]
    for table in ["stations", *STATIC_TABLES.get(name, [])]:
        data.add_table(table, pq.read_table(small_tables / f"{table}.parquet"))
    for batch_index, batch in enumerate(split_stream_input(name, small_tables)):
        for table, records in batch.items():
            data.add_table(table, records)
        result = run_stream(spark, data, output)
        if batch_index == 1:
            simulate_crash_before_commit(output)
    assert_matches_reference_sql(result, name, data)


@pytest.mark.parametrize("name", ARRIVAL_COLUMNS)
def test_stream_without_input_returns_empty_result(spark, data, name):
    assert get_available_queries()[name](spark, data).isEmpty()


def test_envelopes_contain_new_records_in_time_order_and_are_readable_as_weather_files(
    spark, data, output
):
    body = json.dumps(
        [{"reportTime": f"2026-03-23T{hour}:00:00Z", "temp": hour} for hour in (11, 10)]
    )
    poll = dict(
        polled_at=parse_utc("2026-03-23 11:05"),
        station_id=WEST,
        product="metar",
        request_url="u",
    )
    data.add(
        "weather_polls",
        *[
            dict(poll, poll_id=n, body=text)
            for n, text in enumerate([body, body, "<html>"])
        ],
    )
    weather.metar_incremental_ingest(spark, data, output)

    (file,) = Path(output).glob(f"metar_ingest/raw/metar/{WEST}/incremental/*.json")
    text = file.read_text()
    assert json.loads(text) | {"records": None} == {
        "ingest_ts_utc": "2026-03-23T11:05:00Z",
        "source": "reports",
        "product": "metar",
        "station": WEST,
        "request_url": "u",
        "new_record_count": 2,
        "records": None,
    }
    records = scan_observation_files(spark, f"{output}/metar_ingest")
    assert rows(records, "record_pos", "temp_c") == [(0, 10.0), (1, 11.0)]
    assert values(
        spark.read.parquet(f"{output}/metar_ingest/unreadable"), "poll_id"
    ) == [2]


def test_files_are_routed_to_separate_outputs_by_product(spark, data, output):
    bodies = {
        "bootstrap": '[{"temp": 1}]',
        "taf": '{"product": "TAF", "records": [{"rawTAF": "calm", "issueTime": "pending"}]}',
        "empty": '{"product": "metar", "records": null}',
        "unknown": '{"product": " metar", "records": [{}]}',
        "unreadable": '"text"',
    }
    data.add(
        "lake_files",
        *[
            make_lake_file(f"raw/metar/X/{route}.json", body)
            for route, body in bodies.items()
        ],
    )
    routes = weather.route_weather_files(spark, data, output)
    assert rows(routes, "file_path", "route") == [
        (f"raw/metar/X/{route}.json", route) for route in sorted(bodies)
    ]
    route_by_table = {
        "observations": "bootstrap",
        "forecasts": "taf",
        "notices": "unknown",
        "quarantine": "unreadable",
    }
    for table, route in route_by_table.items():
        stored = spark.read.parquet(f"{output}/weather_routing/{table}")
        assert values(stored, "file_path") == [f"raw/metar/X/{route}.json"]
    (brief,) = weather.taf_briefs(spark, data).collect()
    assert (brief.issue_et, brief.valid_to_utc) == ("pending", "N/A")
    assert "calm" in brief.message and brief.file_path in brief.message


def test_bulletin_is_stored_when_issue_time_changes(spark, data, output):
    def make_bulletin_page(page_id, issue_time):
        html = f"FXUS66 KQWO 232320\nAFDQWO\n{issue_time} PM PDT Mon Mar 23 2026\npage {page_id}"
        return page(page_id, "AFD", html, f"2026-03-2{page_id} 23:30")

    data.add(
        "scraped_pages", make_bulletin_page(1, "420"), make_bulletin_page(2, "1390")
    )
    bulletins.bulletin_ingest(spark, data, output)
    data.add(
        "scraped_pages",
        make_bulletin_page(3, "420"),
        make_bulletin_page(4, "430"),
        make_bulletin_page(5, "420"),
    )
    outcomes = rows(bulletins.bulletin_ingest(spark, data, output), "page_id", "status")
    assert [status for _, status in outcomes] == [
        "stored",
        "rejected",
        "unchanged",
        "stored",
        "stored",
    ]
    files = Path(output).rglob(f"raw/bulletin/{WEST}/2026-03-23/*")
    assert {file.name: file.read_text().splitlines()[-1] for file in files} == {
        "2026-03-23T23-20-00Z.txt": "page 5",
        "2026-03-23T23-30-00Z.txt": "page 4",
    }
    assert values(
        spark.read.parquet(f"{output}/bulletin_ingest/quarantine"), "reject_reason"
    ) == ["bad_time"]


def test_revised_reading_lowers_previously_reported_high(spark, data, output):
    original_readings = [
        make_sensor_reading("a", 0, "2026-03-23 19:00", 30.0),
        make_sensor_reading("a", 1, "2026-03-23 19:05", 20.0),
    ]
    data.add("sensor_readings", *original_readings)
    assert values(sensors.stream_sensor_day_highs(spark, data, output), "high_f") == [
        86
    ]
    data.add(
        "sensor_readings",
        *original_readings,
        make_sensor_reading("b", 0, "2026-03-23 19:00", 20.0),
    )
    highs = sensors.stream_sensor_day_highs(spark, data, output)
    assert rows(highs, "minutes", "high_f", "occurrences") == [(2, 68, 2)]


def test_flights_with_incomplete_key_are_quarantined(spark, data, output):
    data.add(
        "departure_pages",
        {"file_path": "page.json", "data": [{"flight": {"icao": "Q1"}}]},
    )
    assert flights.flight_status_upsert(spark, data, output).isEmpty()
    assert values(
        spark.read.parquet(f"{output}/flight_status/quarantine"), "flight_icao"
    ) == ["Q1"]


def test_flight_with_mistyped_year_does_not_drop_other_flights(spark, data, output):
    def make_flight_record(year):
        departure = {"iata": "A", "scheduled": f"{year}-03-10T08:00:00Z"}
        return {"flight": {"icao": f"Q{year}"}, "departure": departure}

    for name, years in {
        "first.json": [2026, 2062],
        "second.json": [2026, 2025],
    }.items():
        data.add(
            "departure_pages",
            {"file_path": name, "data": list(map(make_flight_record, years))},
        )
        flight_status = flights.flight_status_upsert(spark, data, output)
    assert rows(flight_status, "flight_icao", "sightings") == [
        ("Q2025", 1),
        ("Q2026", 2),
        ("Q2062", 1),
    ]


def test_observation_briefs_resume_from_bounded_state(spark, data, output):
    for hour in (15, 16, 17):
        data.add("observations", observation(f"2026-03-23 {hour}:00", 30.0 - hour))
        briefs = weather.observation_briefs(spark, data, output)
    assert rows(briefs, "matched_count", "high_c", "low_c") == [
        (1, 15, 15),
        (2, 15, 14),
        (3, 15, 13),
    ]
    assert values(
        spark.read.parquet(f"{output}/observation_briefs/ranges"), "matched_count"
    ) == [2]


def test_batch_cleans_up_intermediate_tables(spark, data, output):
    shared_dir = Path(get_shared_dir(spark).removeprefix("file:"))
    paths_before = set(shared_dir.glob("*"))
    data.add("sensor_readings", make_sensor_reading("a", 0, "2026-03-23 19:00", 30.0))
    sensors.stream_sensor_day_highs(spark, data, output)
    assert set(shared_dir.glob("*")) == paths_before


def test_job_with_trigger_interval_runs_until_stopped(spark, data, output):
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            hosts.host_health_heartbeat, spark, data, output, "100 milliseconds"
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.05)
        (query,) = spark.streams.active
        try:
            query.processAllAvailable()
            data.add(
                "host_samples", {"host": "late", "sampled_at": parse_utc("2026-03-23")}
            )
            while not any(progress.numInputRows for progress in query.recentProgress):
                query.processAllAvailable()
        finally:
            query.stop()
    assert values(future.result(), "host") == ["late"]
