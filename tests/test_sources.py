"""Tests for parity between raw files and Parquet tables, and for store crash recovery."""

import gzip
import json
import os
import struct
import subprocess
import sys
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from skyledger.cli import get_available_queries
from skyledger.jobs.flights import departures_bronze_load
from skyledger.jobs.sensors import (
    finalize_sensor_days,
    sensor_snapshot_ingest,
    unpack_sensor_archives,
)
from skyledger.jobs.weather import market_weather_lookup, scan_observation_files
from skyledger.plans.sensors import sensor_minutes
from skyledger.session import materialize, releasing_intermediates
from skyledger.sources.objects import write_objects
from skyledger.sources.stores import DayTable
from skyledger.sources.tables import InputReader
from skyledger.streaming.weather import metar_incremental_ingest, route_weather_files
from tests.support import (
    STATIONS,
    WEST,
    assert_matches_reference_sql,
    contract,
    to_epoch_seconds,
    make_market_fetch,
    flight,
    write_landing_file,
    metar,
    polled,
    rows,
    parse_utc,
    values,
)
from tests.test_streaming import simulate_crash_before_commit


@pytest.fixture(scope="module")
def unpacked(small_tables, tmp_path_factory):
    """Write lake files and flight pages as individual files under a path with special characters."""
    root = tmp_path_factory.mktemp("landed") / "day 1+2"
    for row in pq.read_table(small_tables / "lake_files.parquet").to_pylist():
        os.utime(
            write_landing_file(root, row["file_path"], row["body"]),
            (0, row["modified_at"].timestamp()),
        )
    for row in pq.read_table(small_tables / "departure_pages.parquet").to_pylist():
        write_landing_file(
            root, row.pop("file_path"), json.dumps(row, indent=2, default=str)
        )
    pq.write_table(
        pq.read_table(small_tables / "stations.parquet"), root / "stations.parquet"
    )
    return root


@pytest.fixture
def landing(spark, tmp_path):
    """Return a data directory containing only the stations table."""
    spark.createDataFrame(STATIONS).write.parquet(str(tmp_path / "stations.parquet"))
    return tmp_path


@pytest.mark.parametrize(
    "name",
    [
        "catalog_lake_files",
        "scan_observation_files",
        "scan_sensor_snapshots",
        "scan_bulletins",
        "route_weather_files",
        "departures_silver_refresh",
    ],
)
def test_raw_files_and_parquet_tables_produce_same_results(
    spark, small_tables, unpacked, name
):
    result = get_available_queries()[name](spark, unpacked)
    if name == "catalog_lake_files":
        # Flight pages share the raw directory tree but are stored in a separate Parquet table.
        result = result.filter("area != 'departures'")
    assert_matches_reference_sql(result, name, small_tables)


def test_lookup_reads_bootstrap_envelope_and_event_files(spark, landing):
    reports = [
        dict(icaoId=WEST, obsTime=to_epoch_seconds(f"2026-03-{day} 15:00"), temp=10)
        for day in range(10, 20)
    ]
    event = dict(
        series_ticker="TWEST",
        event_ticker="TWEST-26MAR20",
        collected_at_utc="2026-03-20T15:00:00Z",
    )
    write_landing_file(
        landing, f"raw/metar/{WEST}/bootstrap/a.json", json.dumps(reports[:6], indent=2)
    )
    write_landing_file(
        landing,
        f"raw/metar/{WEST}/incremental/b.json",
        json.dumps(dict(product="metar", records=reports[5:])),
    )
    write_landing_file(
        landing,
        "raw/markets/TWEST/c.json",
        json.dumps(dict(event, markets=[contract("A", cap=60)]), indent=2),
    )
    assert rows(
        market_weather_lookup(spark, landing),
        "market_ticker",
        "hour_local",
        "hist_samples",
    ) == [("A", 8, 10)]


def test_poll_ingest_writes_complete_envelopes_readable_by_lookup(
    spark, landing, output
):
    reports = [
        metar(f"2026-03-{day} 15:00", 10, clouds=[{"base": 800}])
        for day in range(10, 20)
    ]
    polls = [
        polled(1, "2026-03-16", *reports[:6]),
        polled(2, "2026-03-20", *reports[::-1]),
    ]
    spark.createDataFrame(polls).write.parquet(str(landing / "weather_polls.parquet"))
    event = make_market_fetch(1, "2026-03-20 15:00", "26MAR20", contract("A", cap=60))
    write_landing_file(
        landing, "raw/markets/TWEST/event.json", json.dumps(event, default=str)
    )
    for _ in range(2):
        simulate_crash_before_commit(output)
        metar_incremental_ingest(spark, landing, output, lake_dir=str(landing))
    files = sorted(landing.glob("raw/metar/*/incremental/*"))
    assert [json.loads(file.read_text())["records"] for file in files] == [
        reports[:6],
        reports[6:],
    ]
    assert rows(route_weather_files(spark, landing), "route", "record_count") == [
        ("metar", 4),
        ("metar", 6),
    ]
    assert rows(
        market_weather_lookup(spark, landing), "market_ticker", "hist_samples"
    ) == [("A", 10)]


def test_json_scan_tolerates_duplicate_extra_keys_and_non_object_elements(
    spark, landing
):
    records_json = '[{"temp":1,"x":1,"x":2},7,{"temp":2}]'
    write_landing_file(landing, "raw/metar/X/a.json", records_json.replace("7,", ""))
    write_landing_file(
        landing,
        "raw/metar/X/b.json",
        f'{{"y":1,"y":2,"product":"metar","records":{records_json}}}',
    )
    scanned = rows(
        scan_observation_files(spark, landing), "file_path", "record_pos", "temp_c"
    )
    assert [temp for *_, temp in scanned] == [1, 2, 1, None, 2]


def test_reads_all_records_from_140_mb_bootstrap_file(tmp_path):
    write_landing_file(
        tmp_path,
        "raw/metar/X/all.json",
        json.dumps([{"temp": 1, "remark": "r" * 7000}] * 20_000),
    )
    # Run in a subprocess because a single row of this size needs more than the default heap.
    script = f"""if True:
        from skyledger.jobs.weather import scan_observation_files
        from skyledger.session import build_session
        settings = {{"spark.driver.memory": "4g", "spark.sql.warehouse.dir": "{tmp_path}/tables"}}
        spark = build_session(master="local[2]", settings=settings)
        print(scan_observation_files(spark, "{tmp_path}").count())"""
    process = subprocess.run(
        [sys.executable, "-c", script],
        capture_output=True,
        text=True,
        cwd=Path(__file__).parents[1],
    )
    assert process.stdout.split() == ["20000"], process.stderr


def test_truncated_flight_page_is_quarantined_and_loads_after_repair(
    spark, landing, output
):
    valid_json = json.dumps({"data": [flight("A", "B", "08:00")]})
    write_landing_file(
        landing, "raw/departures/sound.json", valid_json.replace("null", '"wrong type"')
    )
    # Corrupted on purpose.
    write_landing_file(landing, "raw/departures/cut.json", valid_json[:-9])
    assert values(departures_bronze_load(spark, landing, output), "flight_count") == [1]
    quarantined = spark.read.parquet(f"{output}/quarantine/departure_pages")
    assert values(quarantined, "file_path") == ["raw/departures/cut.json"]
    write_landing_file(landing, "raw/departures/cut.json", valid_json)
    assert values(departures_bronze_load(spark, landing, output), "flight_count") == [
        1,
        1,
    ]


def test_objects_round_trip_exactly_including_empty_files(spark, tmp_path):
    objects = [
        ("raw/notes/a b/é.txt", "one\r\ntwo°"),
        ("raw/notes/x/empty.csv", ""),
        ("raw/notes/z.gz", "plain"),
    ]
    write_objects(
        spark.createDataFrame(objects, "file_path string, body string"), str(tmp_path)
    )
    assert (
        rows(InputReader(spark, tmp_path).lake("notes"), "file_path", "body") == objects
    )


def test_write_objects_rejects_path_traversal(spark, tmp_path):
    traversal_df = spark.createDataFrame(
        [("raw/../../x", "")], "file_path string, body string"
    )
    with pytest.raises(Exception, match="leaves its root"):
        write_objects(traversal_df, str(tmp_path / "lake"))


def make_netcdf_archive(records):
    """Build a gzipped 64-bit offset NetCDF-3 file from (station, epoch, scaled short) records."""

    def pack_ints(*numbers):
        return struct.pack(f">{len(numbers)}i", *numbers)

    def pack_str(text):
        return pack_ints(len(text)) + text.encode() + bytes(-len(text) % 4)

    def build_header(data_offset):
        parts = [
            b"CDF\x02"
            + pack_ints(len(records), 10, 2)
            + pack_str("recNum")
            + pack_ints(0)
            + pack_str("idLen")
            + pack_ints(6),
            pack_ints(12, 1)
            + pack_str("title")
            + pack_ints(2)
            + pack_str("made up")
            + pack_ints(11, 3),
            pack_str("stationId") + pack_ints(2, 0, 1, 0, 0, 2, 8, 0, data_offset),
            pack_str("temperature")
            + pack_ints(1, 0, 12, 3)
            + pack_str("units")
            + pack_ints(2)
            + pack_str("degC"),
            pack_str("scale_factor") + pack_ints(6, 1) + struct.pack(">d", 0.5),
            pack_str("_FillValue")
            + pack_ints(3, 1)
            + struct.pack(">hxx", -999)
            + pack_ints(3, 4, 0, data_offset + 8),
            pack_str("observationTime")
            + pack_ints(1, 0, 0, 0, 6, 8, 0, data_offset + 12),
        ]
        return b"".join(parts)

    body = b"".join(
        struct.pack(">6sxxhxxd", station_id.encode(), value, epoch)
        for station_id, epoch, value in records
    )
    return gzip.compress(build_header(len(build_header(0))) + body)


def test_valid_archives_are_decoded_and_corrupt_archives_are_reported(
    spark, landing, output
):
    noon = to_epoch_seconds("2026-03-23 19:00")
    valid_archive = make_netcdf_archive(
        [("west", noon, 41), (WEST, noon + 300, -999), ("", noon, 2)]
    )
    write_landing_file(landing, "raw/sensor_archives/feed/good.gz", valid_archive)
    write_landing_file(
        landing, "raw/sensor_archives/feed/no records.gz", make_netcdf_archive([])
    )
    # Corrupted on purpose.
    write_landing_file(landing, "raw/sensor_archives/feed/cut.gz", valid_archive[:-30])
    write_landing_file(
        landing,
        "raw/sensor_archives/feed/short.gz",
        gzip.compress(gzip.decompress(valid_archive)[:-30]),
    )
    write_landing_file(
        landing, "raw/sensor_archives/feed/text.gz", gzip.compress(b"<html>")
    )

    records = unpack_sensor_archives(spark, landing, output)
    assert rows(
        records, "rec_no", "station_id", "temperature", "units", "scale_factor"
    ) == [
        (0, "west", 41.0, "degC", 0.5),
        (1, WEST, None, "degC", 0.5),
        (2, None, 2.0, "degC", 0.5),
    ]
    assert values(
        spark.read.parquet(f"{output}/errors/broken_archives"), "source_file"
    ) == [
        "feed/cut.gz",
        "feed/short.gz",
        "feed/text.gz",
    ]
    with pytest.raises(Exception, match="Cannot read the landed file feed/"):
        sensor_minutes(spark, landing).collect()
    assert rows(sensor_snapshot_ingest(spark, landing, output), "valid", "temp_f") == [
        ("3/23/2026 12:00", 69),
        ("3/23/2026 12:05", None),
    ]
    assert spark.read.parquet(f"{output}/quarantine/sensor_readings").count() == 3


def test_archives_produce_final_snapshot_in_new_lake(spark, landing):
    noon = to_epoch_seconds("2026-03-23 19:00")
    write_landing_file(
        landing,
        "raw/sensor_archives/feed/a.gz",
        make_netcdf_archive([(WEST, noon, 40)]),
    )
    sensor_snapshot_ingest(
        spark, landing, str(landing), now=parse_utc("2026-03-23 19:10")
    )
    finalize_sensor_days(
        spark, landing, str(landing), now=parse_utc("2026-03-24 07:00")
    )
    final_file = landing / "raw/sensor" / WEST / "2026-03-23/final.csv"
    assert final_file.read_text() == "valid,temp_f\n3/23/2026 12:00,68\n"


def test_resume_refreshes_only_days_with_new_archives_and_preserves_quarantine(
    spark, landing, output
):
    def ingest_days(*days):
        for day in days:
            content = make_netcdf_archive(
                [(WEST, to_epoch_seconds(f"2026-03-{day} 19:00"), 40)]
            )
            write_landing_file(landing, f"raw/sensor_archives/feed/{day}.gz", content)
        merged = sensor_snapshot_ingest(spark, landing, output, resume=True)
        return values(merged, "day(local_date)")

    # Corrupted on purpose.
    write_landing_file(
        landing, "raw/sensor_archives/feed/text.gz", gzip.compress(b"<html>")
    )
    assert [ingest_days(23), ingest_days(10), ingest_days()] == [[23], [10], []]
    assert spark.read.parquet(f"{output}/quarantine/sensor_readings").count() == 1


def test_upsert_interrupted_during_partition_overwrite_recovers_on_open(
    spark, output, monkeypatch
):
    schema = "day date, key string, value int"

    def make_df(*records):
        return spark.createDataFrame(
            [(date(2026, 3, day), *rest) for day, *rest in records], schema
        )

    def clear_partition_and_crash(df):
        for file in Path(output, "day=2026-03-01").iterdir():
            file.unlink()
        raise InterruptedError

    table = DayTable(spark, output, schema, day="day")
    table.upsert(make_df((1, "a", 1), (1, "b", 1), (2, "a", 1)), ["key"])
    unaffected_files = sorted(Path(output, "day=2026-03-02").iterdir())
    monkeypatch.setattr(table, "replace_days", clear_partition_and_crash)
    with pytest.raises(InterruptedError):
        table.upsert(make_df((1, "a", 2)), ["key"])

    reopened = DayTable(spark, output, schema, day="day")
    assert rows(reopened.read(), "day(day)", "key", "value") == [
        (1, "a", 2),
        (1, "b", 1),
        (2, "a", 1),
    ]
    assert sorted(Path(output, "day=2026-03-02").iterdir()) == unaffected_files


def test_invalid_directories_fail_fast(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="No data folder"):
        InputReader(spark, tmp_path / "missing")
    with pytest.raises(ValueError, match="as a pattern"):
        DayTable(spark, f"{tmp_path}/run [1]", "day date, value int", day="day")


def test_context_exit_deletes_intermediate_tables_and_keeps_result(spark):
    with releasing_intermediates(spark) as retain:
        intermediate = materialize(spark.range(3, numPartitions=1), "step")
        (intermediate_file,) = intermediate.inputFiles()
        result = retain(intermediate, "result")
    assert not Path(intermediate_file.removeprefix("file:")).exists()
    assert values(result, "id") == [0, 1, 2]
