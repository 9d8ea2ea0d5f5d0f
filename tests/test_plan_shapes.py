"""Tests for physical plan properties that affect performance at scale."""

import re
from datetime import date

import pytest
from pyspark.sql import DataFrameWriter

from skyledger.cli import get_available_queries
from tests.support import (
    bar,
    make_climate_page,
    contract,
    to_epoch_seconds,
    make_market_fetch,
    parse_utc,
)

READ_ONLY_QUERIES = {
    name: query
    for name, query in get_available_queries().items()
    if ".plans." in query.__module__
}


@pytest.fixture
def plan_of(spark, small_tables, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")

    def explain(name, **options):
        READ_ONLY_QUERIES[name](session, small_tables, **options).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", READ_ONLY_QUERIES)
def test_no_forced_broadcast_cartesian_product_python_udf_or_single_partition(
    plan_of, name
):
    plan = plan_of(name)
    assert not re.search("Broadcast|CartesianProduct|BatchEvalPython", plan)
    assert "SinglePartition" not in plan.partition("===== Subqueries =====")[0]


def test_partial_deduplication_runs_before_shuffle(plan_of):
    assert "row_number(), 1, Partial" in plan_of("clean_observations")


def test_rise_model_prunes_raw_report_column(plan_of):
    plan = plan_of("blended_rise_model")
    assert "IsNotNull(temp_c)" in plan and "raw_ob" not in plan


@pytest.mark.parametrize(
    ("name", "unneeded"),
    [
        ("contract_catalog", "yes_bid_dollars"),
        ("standby_route_options", "registration"),
    ],
)
def test_unused_nested_fields_are_pruned(plan_of, name, unneeded):
    assert unneeded not in "".join(re.findall("ReadSchema.*", plan_of(name)))


def test_lake_path_prefix_filter_is_pushed_down(plan_of):
    assert "StringStartsWith(file_path,raw/sensor/)" in plan_of("snapshot_peaks")


@pytest.fixture
def written_plans(monkeypatch, capsys):
    """Capture the physical plan of each Parquet write during the test."""
    plans = []
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer, *args, **kwargs):
        writer._df.explain("formatted")
        plans.append(capsys.readouterr().out)
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    return plans


def get_pushed_filters(plans, table, column):
    """Return the pushed filters of each scan of ``table`` that reads ``column``."""
    scans = re.findall(
        rf"Location.*/{table}\.parquet.*\n(PushedFilters.*\n)?(ReadSchema.*)",
        "".join(plans),
    )
    pushed_filters = [filters for filters, schema in scans if column in schema]
    assert pushed_filters
    return pushed_filters


def test_snapshots_are_filtered_and_ranked_before_reading_bodies(
    plan_of, written_plans
):
    plan_of("sensor_trend_summary", day=date(2026, 10, 26))
    (ranking_plan,) = written_plans
    assert "StringContains(file_path,/2026-10-26/)" in ranking_plan
    assert "row_number" in ranking_plan and "body" not in ranking_plan


def test_current_day_event_filter_is_pushed_down(plan_of):
    plan = plan_of("current_day_contracts", now=parse_utc("2026-11-01 20:00"))
    for table in ("market_events", "market_history"):
        for filters in get_pushed_filters([plan], table, "strike_type"):
            assert "StringEndsWith(event_ticker,-26NOV01)" in filters


def test_incremental_daily_runs_skip_old_fetches_and_pages(
    spark, data, output, written_plans
):
    for day in (21, 24):
        fetched_at = f"2026-03-{day} 15:00"
        data.add(
            "market_events",
            make_market_fetch(day, fetched_at, f"26MAR{day}", contract("A")),
        )
        data.add(
            "scraped_pages",
            make_climate_page(day, day - 1, 70) | {"fetched_at": parse_utc(fetched_at)},
        )
        written_plans.clear()
        for job in ("market_event_sync", "climate_report_daily_sync"):
            get_available_queries()[job](spark, data, output)
    fetch_scan_pattern = (
        r"(market_events\.parquet.*)\]\n(?:.+\n)*?ReadSchema: .*fetch_id"
    )
    scanned_paths = re.findall(fetch_scan_pattern, "\n".join(written_plans))
    assert scanned_paths == ["market_events.parquet/part-1.parquet"]
    for filters in get_pushed_filters(written_plans, "scraped_pages", "html"):
        assert "GreaterThanOrEqual(fetched_at,2026-03-24" in filters


def test_unsettled_series_does_not_prevent_candle_scan_pruning(
    spark, data, written_plans
):
    unsettled_event = make_market_fetch(
        1, "2026-01-05", "26JAN05", contract("old"), series_ticker="TEAST"
    )
    data.add(
        "market_events",
        unsettled_event,
        make_market_fetch(2, "2026-03-23", "26MAR23", contract("new")),
    )
    data.add("candles", bar("new", "2026-03-23 20:00", 1, 2))
    get_available_queries()["candle_sync"](spark, data)
    (filters,) = get_pushed_filters(written_plans, "candles", "volume")
    assert f"LessThan(bar_ts,{to_epoch_seconds('2026-01-07')})" in filters
    assert f"GreaterThanOrEqual(bar_ts,{to_epoch_seconds('2026-03-22')})" in filters
