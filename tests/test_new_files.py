"""Tests that scheduled jobs detect new input by listing files, regardless of row timestamps."""

from pathlib import Path

import pytest

from skyledger.jobs import climate, sensors
from tests.support import (
    STATIONS,
    WEST,
    make_climate_page,
    make_sensor_reading,
    rows,
    corrupt_file,
    parse_utc,
    values,
)


def make_fetched_report(page_id, day, **overrides):
    """Build a synthetic climate report for a day in March, fetched the following day."""
    return (
        make_climate_page(page_id, day, 70)
        | {"fetched_at": parse_utc(f"2026-03-{day + 1} 15:00")}
        | overrides
    )


def get_stored_pages(spark, data, output):
    runs = climate.climate_report_daily_sync(spark, data, output)
    return rows(runs, "day(target_date)", "stored_page_id")


def get_merged_days(spark, data, output, now):
    merged = sensors.sensor_snapshot_ingest(
        spark, data, output, now=parse_utc(now), resume=True
    )
    return values(merged, "day(local_date)")


def stop(*_):
    raise RuntimeError("stopped")


def test_climate_sync_stores_late_pages_and_skips_processed_files(spark, data, output):
    data.add("scraped_pages", make_fetched_report(1, 23))
    assert get_stored_pages(spark, data, output) == [(23, 1)]
    data.add("scraped_pages", make_fetched_report(2, 10))
    assert get_stored_pages(spark, data, output) == [(10, 2), (23, 1)]
    for file in (data.path / "scraped_pages.parquet").iterdir():
        corrupt_file(file)
    assert get_stored_pages(spark, data, output) == [(10, 2), (23, 1)]


def test_climate_sync_backfills_pages_for_new_station(spark, data, output):
    data.add(
        "scraped_pages",
        make_fetched_report(1, 23),
        make_fetched_report(2, 10, source_key="QNEWS"),
    )
    assert get_stored_pages(spark, data, output) == [(23, 1)]
    data.add(
        "stations",
        STATIONS[0] | dict(station_id="QNEWS", alias="NEWS", series_ticker="TN"),
    )
    assert get_stored_pages(spark, data, output) == [(10, 2), (23, 1)]


def test_late_sensor_file_updates_only_its_day_and_rerun_skips_processed_files(
    spark, data, output
):
    data.add("sensor_readings", make_sensor_reading("a", 0, "2026-03-10 18:00", 10.0))
    data.add("sensor_readings", make_sensor_reading("b", 0, "2026-03-23 18:00", 15.0))
    assert get_merged_days(spark, data, output, "2026-03-23 19:00") == [10, 23]
    data.add(
        "sensor_readings", make_sensor_reading("late", 0, "2026-03-10 17:00", 20.0)
    )
    assert get_merged_days(spark, data, output, "2026-03-23 19:05") == [10, 10]
    for file in (data.path / "sensor_readings.parquet").iterdir():
        corrupt_file(file)
    assert get_merged_days(spark, data, output, "2026-03-23 19:10") == []

    written_files = sorted(Path(output, "raw/sensor", WEST).glob("*/*.csv"))
    assert [file.parent.name for file in written_files] == [
        "2026-03-10",
        "2026-03-10",
        "2026-03-23",
    ]
    assert written_files[1].read_text().splitlines()[1:] == [
        "3/10/2026 10:00,68",
        "3/10/2026 11:00,50",
    ]


def test_sensor_ingest_reprocesses_files_after_failed_run(
    spark, data, output, monkeypatch
):
    data.add("sensor_readings", make_sensor_reading("a", 0, "2026-03-23 18:00", 15.0))
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(sensors, "write_objects", stop)
        get_merged_days(spark, data, output, "2026-03-23 19:00")
    assert get_merged_days(spark, data, output, "2026-03-23 19:05") == [23]


def test_resume_rejects_time_filter(spark, data):
    with pytest.raises(ValueError, match="every new file"):
        sensors.sensor_snapshot_ingest(
            spark, data, published_after=parse_utc("2026-03-23"), resume=True
        )
