"""Tests for driver and per-task memory bounds. All bulletins, replies and readings are synthetic.

The test tables are small enough that Spark broadcasts every eligible one.
"""

import os
import re

import pytest
from pyspark.sql import DataFrameWriter

from skyledger.cli import get_available_queries
from skyledger.operators import ordering, rise_history, sensor_runs
from tests.support import (
    STATIONS,
    make_climate_page,
    contract,
    to_epoch_seconds,
    make_market_fetch,
    make_lake_file,
    write_landing_file,
    observation,
    make_sensor_reading,
    rows,
    parse_utc,
)
from tests.test_forecasts import BULLETIN_TEMPLATE, FIRST, answer, reply

STATION_COLUMNS = set(STATIONS[0])


@pytest.fixture
def desk(data):
    """Input tables with a bulletin, an accepted reply and an event with only archived contracts."""
    contracts = [contract("low", cap=60), contract("high", floor=59)]
    data.add(
        "market_history",
        *[row | {"event_ticker": "TWEST-26MAR23"} for row in contracts],
    )
    data.add("market_events", make_market_fetch(1, "2026-03-21 15:00", "26MAR23"))
    data.add(
        "lake_files",
        make_lake_file(
            FIRST, BULLETIN_TEMPLATE.format(clock="900 AM"), "2026-03-23 16:05"
        ),
    )
    data.add("forecast_replies", reply(1, answer()))
    return data


@pytest.fixture(params=["landed", "packed"])
def underestimated(request, desk, tmp_path):
    """The ``desk`` inputs, arranged so Spark estimates bulletins to be smaller than stations."""
    if request.param == "packed":
        id_columns = ["station_id", "alias", "series_ticker"]
        desk.add(
            "stations",
            *[STATIONS[0] | dict.fromkeys(id_columns, f"Q{n}") for n in range(2000)],
        )
        return desk
    landing_dir = tmp_path / "landed"
    file = write_landing_file(
        landing_dir, FIRST, BULLETIN_TEMPLATE.format(clock="900 AM")
    )
    os.utime(file, (to_epoch_seconds("2026-03-23 16:05"),) * 2)
    for name in ("stations", "market_events", "market_history", "forecast_replies"):
        (landing_dir / f"{name}.parquet").symlink_to(desk.path / f"{name}.parquet")
    return landing_dir


@pytest.fixture
def broadcast_by(spark, desk, output, monkeypatch, capsys):
    """Return a function that runs a query and collects the broadcast columns of all write plans."""
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer, *args, **kwargs):
        writer._df.explain("formatted")
        original_write(writer, *args, **kwargs)

    def get_broadcast_columns(name, data_dir=desk):
        get_available_queries()[name](spark, data_dir).write.parquet(output)
        assert not spark.read.parquet(output).isEmpty()
        inputs = re.findall(r"\) BroadcastExchange\nInput.*", capsys.readouterr().out)
        columns = set(re.findall(r"(\w+)#\d+", "".join(inputs)))
        assert "station_id" in columns
        return columns

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    return get_broadcast_columns


@pytest.fixture
def plans_of(spark, desk, output, monkeypatch, capsys):
    """Return a function that runs a query and captures its intermediate and final write plans."""
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer, *args, **kwargs):
        writer._df.explain("formatted")
        original_write(writer, *args, **kwargs)

    def capture_plans(name):
        get_available_queries()[name](spark, desk).write.parquet(output)
        return capsys.readouterr().out

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    return capture_plans


def test_asof_join_forward_fills_across_days_without_physical_join(spark, capsys):
    schema = "key string, at timestamp, id int"
    latest_ts = parse_utc("2026-03-09 12:00")
    history = [(key, parse_utc("2026-03-01"), n) for key in ("a", None) for n in (1, 2)]
    history += [("a", latest_ts, 3), ("a", None, 4)]
    probes = [
        ("a", parse_utc("2026-02-28"), 0),
        ("a", parse_utc("2026-03-05"), 1),
        ("a", parse_utc("2026-03-09"), 2),
    ]
    probes += [
        ("a", latest_ts, 3),
        ("a", latest_ts, 3),
        ("a", None, 4),
        (None, latest_ts, 5),
    ]
    input_dfs = [
        spark.createDataFrame(records, schema) for records in (probes, history)
    ]
    matched = ordering.asof_join(*input_dfs, ["key"], "at", ["at", "id"])
    expected = [(0, None), (1, 2), (2, 2), (3, 3), (3, 3), (4, None), (5, None)]
    assert rows(matched, "id", "match.id") == expected
    matched.explain()
    assert "Join" not in capsys.readouterr().out


def test_bulletin_recommendations_broadcasts_only_stations(broadcast_by):
    assert broadcast_by("bulletin_recommendations") <= STATION_COLUMNS


def test_forecast_inputs_broadcasts_only_stations(broadcast_by):
    assert broadcast_by("forecast_inputs") <= STATION_COLUMNS


def test_forecast_inputs_does_not_broadcast_underestimated_bulletins(
    broadcast_by, underestimated
):
    assert broadcast_by("forecast_inputs", underestimated) <= STATION_COLUMNS


def test_forecast_revisions_broadcasts_only_stations(broadcast_by):
    assert broadcast_by("forecast_revisions") <= STATION_COLUMNS


def test_validate_forecasts_broadcasts_only_stations(broadcast_by):
    assert broadcast_by("validate_forecasts") <= STATION_COLUMNS


def test_validate_forecasts_does_not_broadcast_underestimated_bulletins(
    broadcast_by, underestimated
):
    assert broadcast_by("validate_forecasts", underestimated) <= STATION_COLUMNS


def test_validate_forecasts_scans_bulletin_bodies_once(spark, plans_of, output):
    assert (
        len(re.findall(r"ReadSchema: .*\bbody:", plans_of("validate_forecasts"))) == 1
    )
    assert rows(spark.read.parquet(output), "reply_id", "reject_reason") == [(1, None)]


def test_candidate_markets_broadcasts_only_stations(broadcast_by):
    assert broadcast_by("candidate_markets") <= STATION_COLUMNS


def test_candidate_markets_does_not_broadcast_underestimated_bulletins(
    broadcast_by, underestimated
):
    assert broadcast_by("candidate_markets", underestimated) <= STATION_COLUMNS


def test_forecast_skill_scores_broadcasts_only_stations(broadcast_by, desk):
    desk.add("scraped_pages", make_climate_page(1, 23, 61))
    assert broadcast_by("forecast_skill_scores") <= STATION_COLUMNS


def test_price_forecasts_broadcasts_only_stations(broadcast_by):
    assert broadcast_by("price_forecasts") <= STATION_COLUMNS


def test_price_forecasts_does_not_broadcast_underestimated_bulletins(
    broadcast_by, underestimated
):
    assert broadcast_by("price_forecasts", underestimated) <= STATION_COLUMNS


def test_price_forecasts_does_not_shuffle_section_text(plans_of):
    pricing_plan = plans_of("price_forecasts").rpartition("== Physical Plan ==")[2]
    shuffle_inputs = "".join(re.findall(r"\) Exchange\nInput.*", pricing_plan))
    assert "contracts#" in shuffle_inputs
    assert not re.findall("body|short_term_text|aviation_text", shuffle_inputs)


def test_live_market_signals_does_not_broadcast_contracts_forecasts_or_lookups(
    broadcast_by, desk
):
    desk.add("observations", observation("2026-03-23 17:00", 10.0))
    unbounded_table_columns = {
        "market_ticker",
        "event_ticker",
        "bulletin_path",
        "file_path",
        "median",
    }
    assert not broadcast_by("live_market_signals") & unbounded_table_columns


@pytest.fixture
def small_tasks(spark):
    """A Spark session configured for ten rows per task."""
    session = spark.newSession()
    session.conf.set("spark.skyledger.rowsPerTask", "10")
    return session


def get_fixed_task_counts(df, capsys):
    """Return the partition count of each shuffle that Spark cannot coalesce."""
    df.explain()
    return list(
        map(int, re.findall(r"(\d+)\), REPARTITION_BY_NUM", capsys.readouterr().out))
    )


def test_forecast_inputs_partitions_scale_with_bulletin_count(small_tasks, desk):
    num_bulletins = small_tasks.sparkContext.defaultParallelism + 2
    text = BULLETIN_TEMPLATE.format(clock="900 AM")
    extra_bulletins = [
        make_lake_file(f"{FIRST}.{n}.txt", text, "2026-03-23 16:05")
        for n in range(1, num_bulletins)
    ]
    desk.add("lake_files", *extra_bulletins)
    inputs = get_available_queries()["forecast_inputs"](small_tasks, desk)
    assert inputs.rdd.getNumPartitions() == 3 * num_bulletins + 1
    assert (
        rows(inputs, "reject_reason", "contract_count") == [(None, 2)] * num_bulletins
    )


def test_price_forecasts_partitions_scale_with_reply_count(small_tasks, desk):
    num_replies = small_tasks.sparkContext.defaultParallelism + 2
    desk.add(
        "forecast_replies", *[reply(n + 1, answer()) for n in range(1, num_replies)]
    )
    priced = get_available_queries()["price_forecasts"](small_tasks, desk)
    assert priced.rdd.getNumPartitions() == 3 * num_replies + 1
    assert rows(priced, "reply_id", "yes_fair_value_cents") == [
        (n + 1, cents) for n in range(num_replies) for cents in (31, 69)
    ]


def test_run_peaks_partitions_scale_with_minute_count(small_tasks, capsys):
    num_tasks = small_tasks.sparkContext.defaultParallelism + 2
    num_minutes = 10 * num_tasks
    # The first run reports 70 degrees for every minute; the second revises the last minute down.
    versions = small_tasks.range(num_minutes + 1).selectExpr(
        "'QWEST' AS station_id",
        "DATE '1970-01-01' AS day",
        f"timestamp_seconds(60 * least(id, {num_minutes - 1})) AS minute_ts",
        f"timestamp_seconds(id DIV {num_minutes}) AS run_at",
        "run_at AS published_at",
        "'feed' AS source_file",
        "0 AS rec_no",
        f"if(id < {num_minutes}, 70, 60) AS temp_f",
    )
    stored = versions.selectExpr(
        "station_id", "day", "minute_ts", "temp_f", "0 AS line_pos"
    )
    peaks = sensor_runs.run_peaks(versions, versions, stored.limit(0))
    assert get_fixed_task_counts(peaks, capsys) == [num_tasks + 1] * 2
    assert rows(
        peaks, "row_count", "high_f", "occurrences", "unix_seconds(latest_high_ts)"
    ) == [
        (num_minutes, 70, num_minutes - 1, 60 * (num_minutes - 2)),
        (num_minutes, 70, num_minutes, 60 * (num_minutes - 1)),
    ]


def test_sensor_feed_does_not_broadcast_alerts_or_official_highs(broadcast_by, desk):
    desk.add("observations", observation("2026-03-23 18:00", 15.0))
    desk.add("sensor_readings", make_sensor_reading("f1", 0, "2026-03-23 19:00", 20.0))
    assert not broadcast_by("sensor_feed_to_alerts") & {
        "message",
        "ladder",
        "run_count",
    }


def test_rise_histogram_partitions_scale_with_report_count(small_tasks, capsys):
    num_tasks = small_tasks.sparkContext.defaultParallelism + 2
    reports = small_tasks.range(10 * num_tasks).selectExpr(
        "string(id) AS station_id",
        "DATE '2026-03-23' AS local_date",
        "0L AS step",
        "TIMESTAMP '2026-03-23 15:00:00Z' AS obs_ts",
        "TIMESTAMP_NTZ '2026-03-23 08:00:00' AS obs_local",
        "'obs' AS file_path",
        "0 AS rec_no",
        "10D AS temp_c",
    )
    changes = rise_history.compute_day_changes(
        rise_history.deduplicate_reports(reports)
    )
    assert get_fixed_task_counts(changes, capsys) == [num_tasks + 1]
    assert rows(changes, "hour_local", "rise", "times") == [(8, 0, 1)] * (
        10 * num_tasks
    )
    assert get_fixed_task_counts(rise_history.models_at(changes, reports), capsys) == [
        num_tasks + 1
    ]


def test_publish_rise_lookup_does_not_broadcast_histograms_or_run_counts(
    broadcast_by, desk
):
    desk.add("observations", observation("2026-03-23 18:00", 15.0))
    assert not broadcast_by("publish_rise_lookup") & {"rise", "times", "run_count"}
