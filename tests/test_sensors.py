import random
import statistics
from datetime import date
from pathlib import Path

import pytest

from skyledger.jobs import sensors as jobs
from skyledger.operators import snapshots
from skyledger.plans import sensors
from skyledger.sources.tables import InputReader
from skyledger.streaming.sensors import spike_alerts
from tests.support import (
    WEST,
    assert_matches_reference_sql,
    make_lake_file,
    observation,
    page,
    make_sensor_reading,
    rows,
    snapshot,
    parse_utc,
    values,
)

NOON = "2026-03-23 19:00"


def test_units_are_read_from_metadata_or_inferred_from_magnitude(spark, data):
    cases = [
        (dict(temperature=296.45, units=" Degrees Kelvin "), 23.3),
        (
            dict(temperature=4645.0, units="K", scale_factor=0.01, add_offset=250.0),
            23.3,
        ),
        (dict(temperature=20.0, units="degC", add_offset=5.0), 20.0),
        (dict(temperature=150.0, units=None), 15.0),
        (dict(temperature=80.0, units="counts"), 80.0),
        (dict(temperature=233.0, units=""), -40.15),
        (dict(temperature=float("nan"), units=None), None),
    ]
    data.add(
        "sensor_readings",
        *[
            make_sensor_reading(f"f{n}", 0, NOON, **case)
            for n, (case, _) in enumerate(cases)
        ],
    )
    converted = rows(
        sensors.normalize_sensor_units(spark, data), "source_file", "temp_c"
    )
    assert [temp for _, temp in converted] == pytest.approx([temp for _, temp in cases])


def test_unit_inference_uses_exact_median_of_deduplicated_records(spark, data):
    rng, records, expected = random.Random(5), [], []
    for file_index in range(150):
        name = f"f{file_index:03}"
        temps = rng.choices(
            [10.0, 79.0, 80.0, 81.0, -199.0, 200.0, 202.0], k=rng.choice([1, 2, 4, 70])
        )
        file_records = [
            make_sensor_reading(name, n, NOON, temp, units=None)
            for n, temp in enumerate([*temps, None])
        ]
        records += file_records + file_records[:1] * 3
        median = statistics.median(map(abs, temps))
        expected.append(
            (name, "kelvin" if median > 200 else "tenths" if median > 80 else "celsius")
        )
    data.add("sensor_readings", *records)
    rules = (
        sensors.normalize_sensor_units(spark, data)
        .select("source_file", "unit_rule")
        .distinct()
    )
    assert rows(rules, "source_file", "unit_rule") == expected


def test_outage_gaps_use_elapsed_time_across_dst_change(spark, data):
    utc_times = ["08:00", "08:30", "09:00", "09:01", "09:31"]
    readings = [
        make_sensor_reading(
            "f",
            n,
            f"2026-11-01 {utc_time}",
            None if utc_time == "09:00" else 10.0,
            station_id=" west\t",
        )
        for n, utc_time in enumerate(utc_times)
    ]
    data.add("sensor_readings", *readings)
    assert rows(
        sensors.sensor_outages(spark, data), "station_id", "last_seen", "gap_minutes"
    ) == [(WEST, parse_utc("2026-11-01 08:30"), 31)]


def test_snapshot_scan_keeps_malformed_lines_and_reports_undated_files(
    spark, data, output
):
    lines = [
        "3/5/2026 07:05,71.9\r",
        "",
        " 2/30/2026 1:00 , -3 ",
        ",null",
        "x,71F",
        "3/5/2026 7:5",
    ]
    data.add(
        "lake_files",
        snapshot("a", *lines),
        snapshot("b", "x,1", day="2026-02-30"),
        snapshot("c", "x,1", day="state/2026-03-23"),
    )
    scanned = jobs.scan_sensor_snapshots(spark, data, output)
    assert rows(scanned, "line_pos", "valid", "minute(valid_local)", "temp_f") == [
        (0, "3/5/2026 07:05", 5, 71),
        (1, "2/30/2026 1:00", None, -3),
        (2, None, None, None),
        (3, "x", None, None),
        (4, "3/5/2026 7:5", 5, None),
    ]
    errors = spark.read.parquet(f"{output}/errors/undated_snapshots")
    assert values(errors, "file_path") == [f"raw/sensor/{WEST}/2026-02-30/b.csv"]


def test_snapshot_peaks_count_all_lines_but_use_only_timestamped_temperatures(
    spark, data
):
    data.add(
        "lake_files",
        snapshot("a", "t1,70", "t9 , 72.9", "t3,", " ,99", "t2,72"),
        make_lake_file(f"raw/sensor/{WEST}/2026-03-23/b.csv", ""),
    )
    peaks = sensors.snapshot_peaks(spark, data)
    assert rows(peaks, *peaks.columns[3:]) == [
        (None, 0, None, None, 0),
        (72, 2, "t9, t2", "t2", 5),
    ]


def test_station_day_trend_lists_last_twelve_readings_in_time_order(spark, data):
    lines = [f"3/23/2026 {hour}:00,{90 - hour}" for hour in reversed(range(14))]
    data.add(
        "lake_files",
        snapshot("b", *lines),
        snapshot("a", "x,1"),
        snapshot("final"),
        snapshot("c", day="2026-03-24"),
    )
    trend = sensors.sensor_trend_summary(
        spark, data, station_id=WEST, day=date(2026, 3, 23)
    )
    last_twelve = ", ".join(str(90 - hour) for hour in range(2, 14))
    assert rows(trend, "usable_rows", "latest_temp_f", "day_high_f", "last_temps") == [
        (14, 77, 90, last_twelve)
    ]


def test_ingest_builds_new_version_from_latest_snapshot_and_is_idempotent(
    spark, data, output
):
    existing_lines = [
        "3/23/2026 12:00,70",
        "3/23/2026 11:55,1",
        "3/23/2026 11:55,69",
        "3/22/2026 23:55,50",
    ]
    data.add("lake_files", snapshot("2026-03-23T11-59-00", *existing_lines))
    data.add("sensor_readings", make_sensor_reading("f1", 0, NOON, None))
    jobs.sensor_snapshot_ingest(spark, data, output)
    data.add(
        "sensor_readings", make_sensor_reading("f2", 0, "2026-03-23 19:05:40", -20.0)
    )
    for _ in range(2):
        jobs.sensor_snapshot_ingest(
            spark, data, output, published_after=parse_utc(NOON)
        )

    first_version = "valid,temp_f\n3/23/2026 11:55,69\n3/23/2026 12:00,\n"
    files = Path(output, "raw/sensor", WEST, "2026-03-23").iterdir()
    assert {file.name: file.read_text() for file in files} == {
        "2026-03-23T12-00-00.csv": first_version,
        "2026-03-23T12-05-40.csv": first_version + "3/23/2026 12:05,-4\n",
    }


def test_finalized_day_keeps_late_readings_from_separate_runs(spark, data, output):
    data.add("lake_files", snapshot("final", "3/23/2026 09:00,60"))
    for day, utc_time, celsius in [(25, "19:00", 30.0), (26, "20:00", 20.0)]:
        published_at = parse_utc(f"2026-03-{day} 12:00")
        late_reading = make_sensor_reading(
            f"f{day}", 0, f"2026-03-23 {utc_time}", celsius, published_at=published_at
        )
        data.add(
            "sensor_readings",
            late_reading,
            make_sensor_reading(f"g{day}", 0, f"2026-03-{day} 12:00", 1.0),
        )
        merged = jobs.sensor_snapshot_ingest(
            spark, data, output, published_after=parse_utc(f"2026-03-{day}")
        )
    assert set(values(merged, "day(local_date)")) == {23, 26}
    final_snapshots = jobs.finalize_sensor_days(
        spark, data, output, now=parse_utc("2026-03-25")
    )
    assert values(final_snapshots, "final_body") == [
        "valid,temp_f\n3/23/2026 09:00,60\n3/23/2026 12:00,86\n3/23/2026 13:00,68\n"
    ]


def test_finalize_processes_only_closed_days_and_is_idempotent(spark, data, output):
    data.add(
        "lake_files",
        snapshot("a", "old,1"),
        snapshot("b", "new,2"),
        snapshot("final", "stale,0"),
        snapshot("final", day="2026-03-22"),
        snapshot("c", day="2026-03-24", at="2026-03-25 06:59"),
    )
    mtimes = set()
    for _ in range(2):
        final_snapshots = jobs.finalize_sensor_days(spark, data, output)
        assert rows(
            final_snapshots, "day(day)", "superseded_count", "replaced_final"
        ) == [(23, 2, True)]
        (file,) = Path(output, "raw").rglob("*.csv")
        assert (file.parent.name, file.name, file.read_text()) == (
            "2026-03-23",
            "final.csv",
            "valid,temp_f\nnew,2",
        )
        mtimes.add(file.stat().st_mtime_ns)
    assert len(mtimes) == 1
    superseded = spark.read.parquet(f"{output}/superseded_snapshots")
    assert values(superseded, "right(file_path, 5)") == ["a.csv", "b.csv"]


def test_snapshot_newer_than_promoted_snapshot_is_not_superseded(spark, data):
    data.add("lake_files", snapshot("a", "x,1"))
    final_snapshots = jobs.finalize_sensor_days(
        spark, data, now=parse_utc("2026-03-25")
    )
    data.add("lake_files", snapshot("b", "x,2"))
    files = snapshots.filter_sensor_files(InputReader(spark, data).lake("sensor"))
    assert values(
        snapshots.superseded_snapshots(files, final_snapshots), "right(file_path, 5)"
    ) == ["a.csv"]


def test_selects_two_latest_available_files_and_reports_empty_listings(
    spark, data, output
):
    names = [f"20260323_{hour:02}00.gz" for hour in range(20)]
    listing = "".join(f'<a href="{name}">x</a>' for name in names * 2)
    data.add(
        "scraped_pages",
        page(1, "INDEX", listing, "2026-03-23 17:00", source_key="feed"),
        page(2, "INDEX", listing, "2026-03-23 07:59", source_key="feed"),
        page(3, "INDEX", None, source_key="feed"),
    )
    data.add(
        "sensor_readings",
        *[
            make_sensor_reading(f"feed/{names[h]}", 0, f"2026-03-23 {h:02}:00", 1.0)
            for h in (7, 9, 10, 17, 18)
        ],
    )
    assert rows(
        jobs.latest_listed_files(spark, data, output), "page_id", "listed_rank"
    ) == [
        (1, 3),
        (1, 10),
    ]
    assert values(spark.read.parquet(f"{output}/errors/empty_listings"), "page_id") == [
        2,
        3,
    ]


def test_spike_alert_sequence_for_single_day(spark, data):
    steps = [(70, 1), (71, 1), (71, 1), (71, 2), (71, 3), (73, 2), (73, 3)]
    snapshot_files = [
        snapshot(str(n), *[f"t,{high}"] * occurrences, at=f"2026-03-23 20:0{n}")
        for n, (high, occurrences) in enumerate(steps)
    ]
    data.add("lake_files", *snapshot_files)
    data.add(
        "observations",
        observation("2026-03-23 20:00", 21.1),
        observation("2026-03-23 20:03", 21.7),
    )
    assert rows(
        spike_alerts(spark, data), "right(file_path, 5)", "reason", "difference_f"
    ) == [
        ("1.csv", "first_alert", 1),
        ("3.csv", "high_tied_again", 0),
        ("5.csv", "new_high", 2),
    ]


def test_spike_alerts_match_reference_sql_on_random_data_across_restarts(
    spark, data, output
):
    rng = random.Random(8)
    days = [f"2026-03-{day}" for day in range(10, 32)]
    for hour in (18, 19, 20):
        snapshot_files = [
            snapshot(
                f"{hour}{n}",
                *[f"t,{rng.randint(69, 74)}"] * rng.choice([0, 1, 1, 2]),
                day=day,
                at=f"{day} {hour}:{n // 2}0",
            )
            for day in days
            for n in range(8)
        ]
        data.add("lake_files", *snapshot_files)
        data.add(
            "observations",
            *[observation(f"{day} {hour}:10", rng.uniform(19, 23)) for day in days],
        )
        alerts = spike_alerts(spark, data, output)
    assert_matches_reference_sql(alerts, "spike_alerts", data)
