"""Tests that the running total of closed days stays correct after late reports and failed runs."""

import random
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from skyledger.jobs.weather import market_weather_lookup, rise_exceedance
from skyledger.operators import rise, rise_history
from skyledger.sources.observed import RiseStore
from skyledger.sources.stores import Table
from skyledger.sources.tables import InputReader
from tests.support import (
    EAST,
    WEST,
    add_daily_rises,
    assert_matches_reference_sql,
    contract,
    make_market_fetch,
    observation,
    rows,
)

FIRST_DAY = date(2026, 4, 1)


def report(day, clock, temp_c, *file_path, **overrides):
    return observation(
        f"{FIRST_DAY + timedelta(day)} {clock}", temp_c, *file_path, **overrides
    )


def test_models_from_running_total_match_full_history(spark, data, output):
    rng = random.Random(7)
    store = RiseStore(spark, output)
    for _ in range(2):
        reports = []
        for day in rng.choices(range(40), k=1500):
            step = day + rng.choice([0] * 60 + [1, 2, 15])
            clock = f"{rng.randint(15, 16)}:{rng.randrange(6)}0"
            temp_c = rng.randrange(8, 23)
            overrides = dict(rec_no=step, icao_id=rng.choice([WEST, EAST]))
            reports.append(
                report(day, clock, float(temp_c), str(rng.random()), **overrides)
            )
        data.add("observations", *reports)
        store.catch_up_with_observations(
            InputReader(spark, data), F.col("rec_no").cast("bigint")
        )

    changes = spark.read.parquet(f"{output}/histograms")
    columns = ["step", *rise.MODEL_CELL_KEY, *rise.STATISTICS, "hist_samples"]
    for run_keys in ([(WEST, 27), (WEST, 35), (EAST, 99)], [(EAST, -1), (EAST, 30)]):
        runs = spark.createDataFrame(run_keys, rise_history.RUN_KEY)
        expected = rows(rise_history.models_at(changes, runs), *columns)
        assert expected and rows(store.models_at(runs), *columns) == expected


def test_daily_lookup_lists_only_recent_and_affected_partitions(
    spark, data, output, listed_folders
):
    rise_factors = {"15:00": 0, "21:00": 1}
    reports = [
        report(day, obs_time, 10.0 + day % 7 * rise_factors[obs_time])
        for day in range(60)
        for obs_time in rise_factors
    ]
    data.add("observations", *reports)
    data.add(
        "market_events",
        make_market_fetch(1, "2026-05-31 15:00", "26MAY31", contract("A", cap=60)),
    )
    market_weather_lookup(spark, data, output)
    data.add("observations", report(3, "22:00", 30.0), report(60, "15:00", 10.0))
    listed_folders.clear()
    lookup = market_weather_lookup(spark, data, output)

    listed_partitions = {
        folder.rpartition("=")[2]
        for folder in listed_folders
        if "/histograms" in folder
    }
    expected_days = {str(FIRST_DAY + timedelta(day)) for day in [3, *range(53, 61)]}
    assert {
        name for name in listed_partitions if "/_staging/" not in name
    } == expected_days
    assert_matches_reference_sql(lookup, "market_weather_lookup", data)


def test_failure_between_histogram_and_total_writes_does_not_double_count(
    spark, data, output
):
    def simulate_failure(*_):
        raise InterruptedError

    add_daily_rises(data, [0, 5, 5])
    rise_exceedance(spark, data, output)
    data.add("observations", observation("2026-03-11 22:00", 25.0))
    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "replace", simulate_failure)
        rise_exceedance(spark, data, output)
    assert_matches_reference_sql(
        rise_exceedance(spark, data, output), "rise_exceedance", data
    )


def test_exceedance_probability_per_whole_degree_of_rise(spark, data, output):
    assert rise_exceedance(spark, data, output).count() == 0
    add_daily_rises(data, [0, 1, 5, 5.2])
    morning_df = rise_exceedance(spark, data, output).filter("hour_local = 8")
    assert rows(morning_df, "rise_f", "samples", "at_least", "chance") == [
        (0, 1, 4, 1.0),
        (1, 1, 3, 0.75),
        (9, 2, 2, 0.5),
    ]
