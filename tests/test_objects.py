"""Tests for directory pruning during file listing and for object I/O on any Hadoop file system."""

import uuid
from datetime import date

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from skyledger.jobs.sensors import finalize_sensor_days, sensor_snapshot_ingest
from skyledger.jobs.weather import scan_observation_files
from skyledger.plans.sensors import sensor_trend_summary
from skyledger.schemas import TABLE_SCHEMAS
from skyledger.sources import objects
from skyledger.sources.tables import InputReader
from skyledger.streaming.weather import metar_incremental_ingest, route_weather_files
from tests.support import (
    EAST,
    STATIONS,
    WEST,
    write_landing_file,
    metar,
    polled,
    make_sensor_reading,
    rows,
    parse_utc,
    values,
)

TARGET_DAY_PATHS = [
    f"raw/sensor/{EAST}/2026-03-23/a.csv",
    f"raw/sensor/{WEST}/2026-03-23/2026-03-24/a.csv",
    f"raw/sensor/{WEST}/2026-03-23/a.csv",
    f"raw/sensor/{WEST}/2026-13-45/2026-03-23/a.csv",
    f"raw/sensor/{WEST}/restored/2026-03-23/a.csv",
]
OTHER_PATHS = [
    f"raw/sensor/{EAST}/2026-03-22/a.csv",
    f"raw/sensor/{WEST}/2026-03-22/2026-03-23/a.csv",
    f"raw/sensor/{WEST}/2026-03-24/a.csv",
]


@pytest.fixture(params=["mounted", "viewfs"])
def root(request, spark, tmp_path):
    """Expose ``tmp_path`` as a path tasks can open, or as a ViewFS URI only Hadoop can resolve."""
    spark.createDataFrame(STATIONS).coalesce(1).write.parquet(
        str(tmp_path / "stations.parquet")
    )
    if request.param == "mounted":
        return str(tmp_path)
    mount_table = f"t{uuid.uuid4().hex}"
    link_key = f"fs.viewfs.mounttable.{mount_table}.link./lake"
    spark._jsc.hadoopConfiguration().set(link_key, tmp_path.as_uri())
    return f"viewfs://{mount_table}/lake"


def test_object_writes_and_overwrites_round_trip_exactly(spark, root, tmp_path):
    bodies = {
        "a b/é+%20.txt": "one\r\ntwo°",
        "x/[1]*.csv": "a,b\n",
        "x/empty": "",
        "z.gz": "😀",
    }
    records = [(f"raw/notes/{name}", body) for name, body in bodies.items()]
    write_landing_file(tmp_path, "raw/notes/x/empty", "stale")
    write_landing_file(tmp_path, "raw/notes/x/.draft.tmp", "hidden")
    objects.write_objects(
        spark.createDataFrame(records, "file_path string, body string"), root
    )
    assert [
        (name, (tmp_path / name).read_bytes().decode()) for name, _ in records
    ] == records
    assert rows(InputReader(spark, root).lake("notes"), "file_path", "body") == records
    listing = rows(
        InputReader(spark, root).lake_listing(),
        "file_path",
        "unix_seconds(modified_at)",
    )
    assert listing == [
        (name, int((tmp_path / name).stat().st_mtime)) for name, _ in records
    ]


def test_listing_filtered_by_day_returns_all_matching_files(spark, root, tmp_path):
    for path in TARGET_DAY_PATHS + OTHER_PATHS:
        write_landing_file(tmp_path, path, "")
    reader = InputReader(spark, root)
    listing = reader.lake_listing("sensor", days=[date(2026, 3, 23)])
    assert values(listing, "file_path") == TARGET_DAY_PATHS
    station_days = [
        (EAST, date(2026, 3, 22)),
        (WEST, date(2026, 3, 24)),
        ("QNONE", date(2026, 3, 24)),
    ]
    station_days_df = spark.createDataFrame(station_days, ["station_id", "day"])
    assert (
        values(reader.station_day_listing("sensor", station_days_df), "file_path")
        == OTHER_PATHS[::2]
    )


def test_listing_prunes_directories_of_other_days(tmp_path, monkeypatch):
    for path in TARGET_DAY_PATHS + OTHER_PATHS:
        write_landing_file(tmp_path, path, "")
    file_system, base_path = objects.open_root(tmp_path.as_uri())
    visited_dirs = []

    class FileSystemSpy:
        def get_file_info(self, selector):
            visited_dirs.append(selector.base_dir)
            return file_system.get_file_info(selector)

    monkeypatch.setattr(objects, "open_root", lambda uri: (FileSystemSpy(), base_path))
    input_batch = pa.record_batch(
        {"file_path": ["raw/sensor/"], "days": [["2026-03-23"]]}
    )
    (output_batch,) = objects._list_entries("", True, [input_batch])
    assert sorted(output_batch["file_path"].to_pylist()) == TARGET_DAY_PATHS
    ancestor_dirs = {
        str(folder) for path in TARGET_DAY_PATHS for folder in (tmp_path / path).parents
    }
    assert set(visited_dirs) <= ancestor_dirs and len(visited_dirs) == len(
        set(visited_dirs)
    )


def test_single_station_listing_is_distributed_across_tasks(
    spark, tmp_path, monkeypatch
):
    for day in range(1, 29):
        write_landing_file(tmp_path, f"raw/sensor/{WEST}/2026-02-{day:02}/a.csv", "")
    captured_dfs = []
    original_repartition = type(spark.range(0)).repartition

    def capture_and_repartition(df, *args):
        captured_dfs.append(df)
        return original_repartition(df, *args)

    monkeypatch.setattr(type(spark.range(0)), "repartition", capture_and_repartition)
    assert InputReader(spark, tmp_path).lake_listing().count() == 28
    partition_sizes = captured_dfs[-1].groupBy(F.spark_partition_id()).count()
    assert partition_sizes.count() > spark.sparkContext.defaultParallelism / 2


def test_sensor_day_is_ingested_and_finalized_end_to_end(spark, root, tmp_path):
    folder = f"raw/sensor/{WEST}/2026-03-23"
    local_noon_utc = "2026-03-23 19:00"
    write_landing_file(
        tmp_path,
        f"{folder}/2026-03-23T09-00-00.csv",
        "valid,temp_f\n3/23/2026 09:00,60",
    )
    write_landing_file(
        tmp_path,
        f"raw/sensor/{WEST}/2026-03-22/a.csv",
        "valid,temp_f\n3/22/2026 09:00,50",
    )
    write_landing_file(tmp_path, f"raw/sensor/{WEST}/2026-03-22/b.csv", "")
    readings = spark.createDataFrame(
        [make_sensor_reading("f", 0, local_noon_utc, 20.0)],
        TABLE_SCHEMAS["sensor_readings"],
    )
    readings.coalesce(1).write.parquet(f"{root}/sensor_readings.parquet")
    sensor_snapshot_ingest(spark, root, root)
    for day in (23, 22):
        finalized = finalize_sensor_days(
            spark, root, root, parse_utc("2026-03-25"), date(2026, 3, day)
        )
        assert values(finalized, "day(day)") == [day]
    final_csv = (tmp_path / folder / "final.csv").read_text()
    assert final_csv == "valid,temp_f\n3/23/2026 09:00,60\n3/23/2026 12:00,68\n"
    assert rows(sensor_trend_summary(spark, root), "day(day)", "usable_rows") == [
        (22, 0),
        (23, 2),
    ]
    assert spark.read.parquet(f"{root}/superseded_snapshots").count() == 4


def test_ingested_envelopes_are_readable_in_batch_and_streaming(spark, root):
    polls = spark.createDataFrame(
        [polled(1, "2026-03-16", metar("2026-03-15 15:00", 10))]
    )
    polls.coalesce(1).write.parquet(f"{root}/weather_polls.parquet")
    metar_incremental_ingest(spark, root, f"{root}/out", lake_dir=root)
    envelope_path = f"raw/metar/{WEST}/incremental/2026-03-16T00-00-00Z_{1:019}.json"
    assert rows(scan_observation_files(spark, root), "file_path", "temp_c") == [
        (envelope_path, 10)
    ]
    assert rows(route_weather_files(spark, root), "file_path", "route") == [
        (envelope_path, "metar")
    ]
