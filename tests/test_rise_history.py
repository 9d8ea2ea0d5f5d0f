"""Tests for point-in-time models from stored histograms and incremental daily recomputation."""

import json
import random
from datetime import date, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from skyledger.jobs.weather import market_weather_lookup, polls_to_market_lookup
from skyledger.operators import observations, rise, rise_history
from skyledger.sources.tables import InputReader
from skyledger.streaming.weather import live_contract_outlook
from tests.support import (
    EAST,
    STATIONS,
    WEST,
    add_daily_rises,
    get_arrow_schema,
    assert_matches_reference_sql,
    contract,
    make_market_fetch,
    make_lake_file,
    metar,
    observation,
    polled,
    rows,
    corrupt_file,
    values,
)


def compute_changes_by_rec_no(spark, data):
    """Compute histogram changes, using each observation's ``rec_no`` as its step."""
    staged = observations.stage(
        *InputReader(spark, data).tables("observations", "stations")
    )
    reports = staged.withColumn("step", F.col("rec_no").cast("bigint"))
    return rise_history.compute_day_changes(rise_history.deduplicate_reports(reports))


def list_stored_files(output, pattern):
    return {
        file.parent.name: file.name
        for file in Path(output).glob(f"{pattern}/*.parquet")
    }


def test_new_maximum_and_correction_retract_stale_counts(spark, data):
    data.add(
        "observations",
        observation("2026-03-23 15:00", 10.0, "a", rec_no=1),
        observation("2026-03-23 21:00", 15.0, "b", rec_no=2),
        observation("2026-03-23 21:00", 15.0, "c", rec_no=3),
        observation("2026-03-23 21:00", 20.0, "d", rec_no=4),
        observation("2026-03-23 21:00", 99.0, "a", rec_no=5),
    )
    changes = compute_changes_by_rec_no(spark, data)
    assert rows(changes, "step", "hour_local", "bucket_id", "rise", "times") == [
        (1, 8, 0, 0, 1),
        (2, 8, 0, 0, -1),
        (2, 8, 0, 900, 1),
        (2, 14, 0, 0, 1),
        (4, 8, 0, 900, -1),
        (4, 8, 0, 1800, 1),
        (4, 14, 0, 0, -1),
        (4, 14, 1, 0, 1),
    ]


def test_point_in_time_models_match_full_recompute(spark, data):
    rng, reports = random.Random(2), []
    for i in range(2500):
        day = rng.randrange(30)
        observed_at = f"{date(2026, 3, 1) + timedelta(day)} {rng.randint(15, 17)}:{rng.randrange(6)}0"
        step = max(0, day + rng.choice([0] * 30 + [1, 2, 12, 25]) - 9 * (i % 400 == 0))
        overrides = dict(rec_no=step, icao_id=rng.choice([WEST, EAST]))
        reports.append(
            observation(
                observed_at, rng.randrange(80, 230) / 10, str(rng.random()), **overrides
            )
        )
    data.add("observations", *reports)
    runs = [(WEST, step) for step in (-1, 6, 7, 19, 99)] + [(EAST, 20), (EAST, 33)]
    models = rise_history.models_at(
        compute_changes_by_rec_no(spark, data),
        spark.createDataFrame(runs, rise_history.RUN_KEY),
    )
    columns = [*rise.MODEL_CELL_KEY, *rise.STATISTICS, "hist_samples"]
    observations_df, stations_df = InputReader(spark, data).tables(
        "observations", "stations"
    )
    expected = []
    for station, step in runs:
        asof_inputs = [
            observations_df.filter(f"icao_id = '{station}' AND rec_no <= {step}"),
            stations_df,
        ]
        samples = rise.compute_progression(
            observations.deduplicate_observations(*asof_inputs)
        )
        model = rise.build_blended_model(
            rise.summarize_by_hour(samples, observations.get_latest_dates(*asof_inputs))
        )
        expected += [(step, *row) for row in rows(model, *columns)]
    assert len({row[0] for row in expected}) == len(runs) - 1
    assert rows(models, "step", *columns) == sorted(expected)


def test_lookup_from_stored_histograms_matches_reference_sql(
    spark, sample_tables, output
):
    lookup = market_weather_lookup(spark, sample_tables, output)
    assert_matches_reference_sql(lookup, "market_weather_lookup", sample_tables)


def test_incremental_lookup_processes_only_new_files_and_affected_days(
    spark, data, output
):
    add_daily_rises(data, [5] * 10)
    data.add(
        "market_events",
        make_market_fetch(1, "2026-03-20 15:00", "26MAR20", contract("A", cap=60)),
    )
    market_weather_lookup(spark, data, output)
    initial_files = list_stored_files(output, "rises/*/histograms/*")
    original_contents = {
        file: file.read_bytes() for file in data.path.glob("observations.parquet/*")
    }
    for file in original_contents:
        corrupt_file(file)
    late_observation = observation("2026-03-11 22:00", 25.0)
    data.add("observations", late_observation, observation("2026-03-20 15:00", 10.0))
    lookup = market_weather_lookup(spark, data, output)

    changed_files = (
        list_stored_files(output, "rises/*/histograms/*").items()
        - initial_files.items()
    )
    assert sorted(day for day, _ in changed_files) == [
        "local_date=2026-03-11",
        "local_date=2026-03-20",
    ]
    for file, content in original_contents.items():
        file.write_bytes(content)
    assert_matches_reference_sql(lookup, "market_weather_lookup", data)


def test_rewritten_file_or_new_station_triggers_full_recompute(spark, data, output):
    add_daily_rises(data, range(11))
    new_station = dict(
        STATIONS[0], station_id="QNORD", alias="NORD", series_ticker="TNORD"
    )
    morning_reports = [
        observation(f"2026-03-{day} 15:00", 5.0, icao_id="QNORD")
        for day in range(10, 20)
    ]
    event = make_market_fetch(1, "2026-03-20 15:00", "26MAR20", contract("A", cap=60))
    data.add("observations", *morning_reports)
    data.add("market_events", event, dict(event, fetch_id=2, series_ticker="TNORD"))
    market_weather_lookup(spark, data, output)
    data.add("stations", new_station)
    assert_matches_reference_sql(
        market_weather_lookup(spark, data, output), "market_weather_lookup", data
    )
    empty_table = pa.Table.from_pylist([], get_arrow_schema("observations"))
    pq.write_table(empty_table, data.path / "observations.parquet/part-10.parquet")
    assert_matches_reference_sql(
        market_weather_lookup(spark, data, output), "market_weather_lookup", data
    )


def test_backfill_stores_each_day_once_and_matches_daily_runs(spark, data, tmp_path):
    def add_polled_day(day):
        reports = [
            metar(f"2026-03-{day} 15:00", 10),
            metar(f"2026-03-{day} 21:00", day),
        ]
        data.add("weather_polls", polled(day, f"2026-03-{day} 22:00", *reports))
        data.add(
            "market_events",
            make_market_fetch(day, f"2026-03-{day}", f"26MAR{day}", contract("A")),
        )

    for day in range(10, 30):
        add_polled_day(day)
    # Deliberately malformed (truncated) JSON.
    data.add(
        "lake_files",
        make_lake_file(f"raw/metar/{WEST}/cut.json", json.dumps([{"temp": 1}])[:-2]),
    )
    daily_rows = polls_to_market_lookup(spark, data, f"{tmp_path}/daily").collect()
    add_polled_day(30)
    daily_rows += polls_to_market_lookup(
        spark, data, f"{tmp_path}/daily", date(2026, 3, 30)
    ).collect()
    backfill_df = polls_to_market_lookup(spark, data, f"{tmp_path}/backfill")
    assert sorted(backfill_df.collect()) == sorted(daily_rows)
    for table in ("reports", "histograms"):
        assert (
            spark.read.parquet(
                f"{tmp_path}/backfill/rises/by_poll_date/{table}"
            ).count()
            == 42
        )
    assert (
        spark.read.parquet(f"{tmp_path}/daily/quarantine/observation_files").count()
        == 1
    )


def test_micro_batch_rebuilds_model_only_after_new_observations(spark, data, output):
    def poll_and_get_median(poll_id):
        polled_at = f"2026-03-20 15:0{poll_id}"
        data.add(
            "weather_polls",
            polled(poll_id, polled_at, metar(polled_at, 10, rawOb=str(poll_id))),
        )
        outlooks = live_contract_outlook(spark, data, output)
        return values(
            outlooks.filter(f"endswith(record_id, '{poll_id}')"), "projected_median_f"
        )

    add_daily_rises(data, [5] * 9)
    data.add(
        "market_events",
        make_market_fetch(1, "2026-03-20 15:00", "26MAR20", contract("A", cap=60)),
    )
    assert poll_and_get_median(1) == [None]
    initial_files = [
        list_stored_files(output, f"*/{name}") for name in ("model", "catalog")
    ]
    assert poll_and_get_median(2) == [None]
    assert (
        all(initial_files)
        and [list_stored_files(output, f"*/{n}") for n in ("model", "catalog")]
        == initial_files
    )
    data.add("observations", observation("2026-03-09 15:00", 10.0))
    assert poll_and_get_median(3) == [59]
