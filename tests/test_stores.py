"""Stores recover from a crash at any point, and their cost per update does not grow with age."""

import json
from datetime import date, timedelta
from pathlib import Path

import pytest

from skyledger import session
from skyledger.sources import paths
from skyledger.sources.arrivals import changes_since_last_run, load_or_rebuild_table
from skyledger.sources.stores import COMPACTION_IDLE_BATCHES, BatchLog, DayTable
from skyledger.sources.tables import InputReader
from tests.support import bar, run_in_subprocess, rows, values

SCHEMA = "day date, n int"


def make_df(spark, *pairs):
    """Build a single-partition DataFrame from (day of March 2026, n) pairs."""
    values_sql = ", ".join(f"(DATE '2026-03-01' + {day - 1}, {n})" for day, n in pairs)
    return spark.sql(f"VALUES {values_sql} AS pairs (day, n)").coalesce(1)


def list_batch_folders(output):
    return sorted(
        str(path.relative_to(output)) for path in Path(output).rglob("batch_id=*")
    )


def test_new_process_recovers_upsert_after_partition_loss(spark, tmp_path):
    script = f"""
        from skyledger.sources.stores import DayTable
        table = DayTable(spark, "{tmp_path}/table", "day int, key int, n int", "day")
        table.upsert(spark.sql("VALUES (1, 1, 1), (1, 2, 1), (2, 1, 1) t(day, key, n)"), ["key"])

        def lose_the_day_and_stop(rows):
            rows.limit(0).drop("day").write.mode("overwrite").parquet(table.path + "/day=1")
            raise SystemExit(0)

        table.replace_days = lose_the_day_and_stop
        print(spark.conf.get("spark.checkpoint.dir", "unset"))
        table.upsert(spark.sql("VALUES (1, 1, 2) t(day, key, n)"), ["key"])"""
    assert run_in_subprocess(script, tmp_path) == "unset"
    moved_path = (tmp_path / "table").rename(tmp_path / "mounted elsewhere")
    assert spark.read.parquet(str(moved_path)).count() == 1
    reopened = DayTable(spark, str(moved_path), "day int, key int, n int", "day")
    assert rows(reopened.read(), "day", "key", "n") == [(1, 1, 2), (1, 2, 1), (2, 1, 1)]


def test_upsert_interrupted_before_marker_leaves_table_unchanged(
    spark, output, monkeypatch
):
    def crash(*args):
        raise InterruptedError

    table = DayTable(spark, output, SCHEMA, "day")
    table.upsert(make_df(spark, (1, 1)), [])
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(paths, "write_marker", crash)
        table.upsert(make_df(spark, (1, 2), (2, 2)), [])
    assert values(DayTable(spark, output, SCHEMA, "day").read(), "n") == [1]


def test_upsert_deletes_withdrawn_rows_even_if_partition_becomes_empty(spark, output):
    table = DayTable(spark, output, SCHEMA, "day")
    table.upsert(make_df(spark, (1, 1), (2, 2), (2, 3)), ["n"])
    table.upsert(
        make_df(spark, (3, 4)), ["n"], withdrawn=make_df(spark, (1, 1), (2, 2))
    )
    assert values(spark.read.parquet(output), "n") == [3, 4]
    assert not list(Path(output).glob("_staging/*"))


def test_marker_reads_are_atomic(spark, tmp_path):
    marker = str(tmp_path / "_NOTE")
    draft = tmp_path / "_NOTE.draft"
    draft.write_text("cut of")
    assert paths.read_marker(spark, marker) == ""
    draft.write_text("stopped within the rename\n")
    assert paths.read_marker(spark, marker) == "stopped within the rename"
    paths.write_marker(spark, marker, "next")
    draft.write_text("never published\n")
    assert paths.read_marker(spark, marker) == "next"


def test_get_shared_dir_rejects_local_default_on_cluster(spark, monkeypatch):
    unconfigured_session = spark.newSession()
    monkeypatch.setattr(session, "CHECKPOINT_SETTING", "spark.unset.folder")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(ValueError, match="all executors share"):
        session.get_shared_dir(unconfigured_session)


def test_folder_listings_per_batch_do_not_grow_with_partition_count(
    spark, output, listed_folders
):
    log = BatchLog(spark, f"{output}/log", SCHEMA, "day")
    table = DayTable(spark, f"{output}/table", SCHEMA, "day")

    def run_batch_and_get_listings(batch_id):
        listed_folders.clear()
        log.compact(batch_id)
        log.append(make_df(spark, (1, batch_id)), batch_id)
        table.upsert(log.history_of(batch_id, ["day"]), [])
        assert values(table.on_days_of(log.read(batch_id)), "n") == list(
            range(batch_id + 1)
        )
        return [
            path.partition("/batch_id")[0]
            for path in listed_folders
            if "_staging" not in path
        ]

    run_batch_and_get_listings(0)
    baseline_listings = run_batch_and_get_listings(1)
    for age in range(1, 1001):
        for name in ("log", "table"):
            Path(output, name, f"day={date(2026, 3, 1) - timedelta(age)}").mkdir()
    assert run_batch_and_get_listings(2) == baseline_listings
    assert all(path.endswith("/day=2026-03-01") for path in baseline_listings)


def test_idle_partition_is_compacted_and_recompacted_after_late_row(spark, output):
    log = BatchLog(spark, output, SCHEMA, "day")
    days = [
        1,
        1,
        *[2] * (COMPACTION_IDLE_BATCHES + 1),
        1,
        *[3] * (COMPACTION_IDLE_BATCHES + 1),
    ]
    for batch_id, day in enumerate(days):
        for _replay in range(2):
            log.compact(batch_id)
            log.append(make_df(spark, (day, batch_id)), batch_id)
        earlier_batch_ids = [n for n in range(batch_id) if days[n] == day]
        assert (
            values(log.before(batch_id, make_df(spark, (day, 0))), "n")
            == earlier_batch_ids
        )
    assert rows(spark.read.parquet(output), "n", "day(day)") == list(enumerate(days))
    assert list_batch_folders(output)[:2] == [
        "day=2026-03-01/batch_id=6",
        "day=2026-03-02/batch_id=5",
    ]
    assert len(list_batch_folders(output)) == 2 + days.count(3)


def test_log_without_day_partitions_is_compacted_in_growing_batch_ranges(spark, output):
    log = BatchLog(spark, output, SCHEMA)
    batch_ids = range(236, 262)
    folder_counts = []
    for batch_id in batch_ids:
        log.compact(batch_id)
        log.append(make_df(spark, (1, batch_id)), batch_id)
        folder_counts.append(len(list_batch_folders(output)))
    assert (
        values(log.read(), "n")
        == values(spark.read.parquet(output), "n")
        == list(batch_ids)
    )
    assert values(log.read(260), "n") == [260]
    assert (
        max(folder_counts) == 1 + 16 + COMPACTION_IDLE_BATCHES
        and folder_counts[-1] == 1 + 6
    )


def test_interrupted_compaction_is_recovered_on_open(spark, output, monkeypatch):
    def corrupt_partition_and_crash(staged, closed, last):
        make_df(spark, (1, -1)).drop("day").write.mode("overwrite").parquet(
            f"{output}/{closed}"
        )
        raise InterruptedError

    log = BatchLog(spark, output, SCHEMA, "day")
    for batch_id in (0, 1):
        log.append(make_df(spark, (1, batch_id)), batch_id)
    monkeypatch.setattr(log, "_publish", corrupt_partition_and_crash)
    with pytest.raises(InterruptedError):
        log.compact(2 + COMPACTION_IDLE_BATCHES)
    assert (
        json.loads(Path(output, "_PENDING").read_text())["closed"] == "day=2026-03-01"
    )
    assert values(BatchLog(spark, output, SCHEMA, "day").read(), "n") == [0, 1]


def test_files_are_reported_as_new_until_a_run_succeeds(spark, data, output):
    def run(stops=False):
        with changes_since_last_run(
            InputReader(spark, data).files_of("candles"), output
        ) as changes:
            if stops:
                raise InterruptedError
            new_candles_df = (
                InputReader(spark, data).limited_to(changes.new).table("candles")
            )
            return (
                values(new_candles_df, "market_ticker"),
                changes.gone.count(),
                changes.is_first_run,
            )

    data.add("candles", bar("A", "2026-03-23", 1, 2))
    assert run() == (["A"], 0, True)
    data.add("candles", bar("B", "2026-03-23", 1, 2))
    with pytest.raises(InterruptedError):
        run(stops=True)
    assert [run(), run()] == [(["B"], 0, False), ([], 0, False)]
    (data.path / "candles.parquet/part-0.parquet").touch()
    assert run() == (["A"], 1, False)


def test_derived_table_is_rebuilt_only_when_input_files_change(spark, data, output):
    def load_values(rebuild_value):
        files = InputReader(spark, data).files_of("candles", "stations")
        return values(
            load_or_rebuild_table(
                files, output, lambda: make_df(spark, (1, rebuild_value))
            ),
            "n",
        )

    assert [load_values(1), load_values(2)] == [[1], [1]]
    data.add("candles", bar("A", "2026-03-23", 1, 2))
    assert [load_values(3), load_values(4)] == [[3], [3]]
