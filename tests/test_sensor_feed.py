"""End-to-end tests for the sensor feed job, with hand-computed expected results."""

from pathlib import Path

from skyledger.streaming.sensor_feed import sensor_feed_to_alerts
from tests.support import (
    WEST,
    run_in_subprocess,
    observation,
    make_sensor_reading,
    rows,
    snapshot,
    parse_utc,
    values,
)

CSV_HEADER = "valid,temp_f\n"


def read_day_files(output, day="2026-03-23"):
    folder = Path(output, "sensor_feed/raw/sensor", WEST, day)
    return {
        file.name: file.read_text().removeprefix(CSV_HEADER)
        for file in folder.glob("*.csv")
    }


def test_emits_alerts_applies_revisions_and_refinalizes_after_late_reading(
    spark, data, output
):
    data.add("lake_files", snapshot("a", "3/23/2026 09:00,60", "3/23/2026 12:00,99"))
    data.add("observations", observation("2026-03-23 19:05", 15.0))
    first_reading = make_sensor_reading("f1", 0, "2026-03-23 19:00", 20.0)
    data.add(
        "sensor_readings",
        first_reading,
        make_sensor_reading("f2", 0, "2026-03-23 19:05", None),
        make_sensor_reading("f3", 0, "2026-03-23 19:10", 20.0),
        make_sensor_reading(
            "f4",
            0,
            "2026-03-23 19:00",
            10.0,
            published_at=parse_utc("2026-03-23 19:15"),
        ),
        make_sensor_reading(
            "f4",
            1,
            "2026-03-23 19:10",
            10.0,
            published_at=parse_utc("2026-03-23 19:20"),
        ),
    )
    runs = sensor_feed_to_alerts(spark, data, output)
    columns = [
        "minute(run_at)",
        "row_count",
        "sensor_high_f",
        "occurrences",
        "official_high_f",
    ]
    assert rows(runs, *columns, "reason") == [
        (0, 2, 68, 1, None, None),
        (5, 3, 68, 1, 59, "first_alert"),
        (10, 4, 68, 2, 59, "high_tied_again"),
        (20, 4, 60, 1, 59, None),
    ]
    assert values(runs, "isnull(message) = isnull(reason)") == [True] * 4
    day_csv = (
        "3/23/2026 09:00,60\n3/23/2026 12:00,50\n3/23/2026 12:05,\n3/23/2026 12:10,50\n"
    )
    assert read_day_files(output) == {"2026-03-23T12-20-00.csv": day_csv}

    sensor_feed_to_alerts(spark, data, output, now=parse_utc("2026-03-24 07:00"))
    assert read_day_files(output)["final.csv"] == day_csv
    late_reading = make_sensor_reading(
        "f5", 0, "2026-03-23 21:00", 25.0, published_at=parse_utc("2026-03-25 07:00")
    )
    data.add("sensor_readings", first_reading, late_reading)
    runs = sensor_feed_to_alerts(spark, data, output)
    assert rows(runs, "run_at", "reason")[4:] == [
        (parse_utc("2026-03-25 07:00"), "new_high")
    ]
    updated_csv = day_csv + "3/23/2026 14:00,77\n"
    assert sorted(read_day_files(output).values()) == [
        day_csv,
        updated_csv,
        updated_csv,
    ]


def test_repeated_dst_hour_preserves_both_readings_across_batches(spark, data, output):
    for source_file, observed_at in [
        ("f1", "2026-11-01 08:50"),
        ("f2", "2026-11-01 09:50"),
    ]:
        published_at = parse_utc(
            "2026-11-01 08:55" if source_file == "f1" else "2026-11-01 09:51"
        )
        data.add(
            "sensor_readings",
            make_sensor_reading(
                source_file, 0, observed_at, 10.0, published_at=published_at
            ),
        )
        runs = sensor_feed_to_alerts(spark, data, output)
    assert rows(runs, "row_count", "occurrences", "hour(latest_high_ts)") == [
        (1, 1, 8),
        (2, 2, 9),
    ]
    data.add(
        "sensor_readings",
        make_sensor_reading("f3", 0, "2026-11-02 08:00", 1.0, station_id="QELSE"),
    )
    assert sensor_feed_to_alerts(spark, data, output).count() == 2
    assert (
        read_day_files(output, "2026-11-01")["final.csv"] == "11/1/2026 01:50,50\n" * 2
    )


def test_rerun_recovers_from_failure_in_another_process(spark, data, tmp_path):
    data.add("observations", observation("2026-03-23 18:00", 15.0))
    data.add("sensor_readings", make_sensor_reading("f1", 0, "2026-03-23 19:00", 20.0))
    script = f"""
        from pyspark.errors import StreamingQueryException
        from skyledger.streaming import sensor_feed
        sensor_feed.write_objects = None
        try:
            sensor_feed.sensor_feed_to_alerts(spark, "{data}", "{tmp_path}")
        except StreamingQueryException:
            print(spark.read.parquet("{tmp_path}/sensor_feed/alerts").count())"""
    assert run_in_subprocess(script, tmp_path) == "1" and read_day_files(tmp_path) == {}
    runs = sensor_feed_to_alerts(
        spark, data, str(tmp_path), now=parse_utc("2026-03-24 07:00")
    )
    assert values(runs, "reason") == ["first_alert"]
    assert spark.read.parquet(f"{tmp_path}/sensor_feed/alerts").count() == 1
    assert read_day_files(tmp_path)["final.csv"] == "3/23/2026 12:00,68\n"
