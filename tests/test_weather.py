import json
from datetime import date
from fractions import Fraction
from pathlib import Path

import pyarrow.parquet as pq

from skyledger.jobs.weather import (
    market_weather_lookup,
    read_lookup,
    scan_observation_files,
)
from skyledger.operators import observations, polls, rise
from skyledger.plans import weather
from skyledger.sources.tables import InputReader
from tests.support import (
    WEST,
    add_daily_rises,
    contract,
    to_epoch_seconds,
    make_market_fetch,
    make_lake_file,
    observation,
    rows,
    parse_utc,
    values,
)


def test_intraday_progression_handles_local_day_spanning_utc_midnight(spark, data):
    temps_by_time = {
        "23 15:56": 12.0,
        "23 18:56": 18.0,
        "23 21:56": 23.3,
        "24 00:56": 20.0,
    }
    data.add(
        "observations",
        *[observation(f"2026-03-{ts}", temp) for ts, temp in temps_by_time.items()],
    )
    progression_df = weather.intraday_progression(spark, data)
    assert rows(
        progression_df, "hour_local", "running_max_f", "remaining_delta_f", "bucket_id"
    ) == [
        (8, 53.6, 20.34, 0),
        (11, 64.4, 9.54, 1),
        (14, 73.94, 0.0, 2),
        (17, 73.94, 0.0, 2),
    ]
    ranges_df = weather.daily_temperature_range(spark, data)
    assert rows(ranges_df, *ranges_df.columns) == [
        (WEST, date(2026, 3, 23), 23, 12, 74, 54, 4)
    ]


def test_deduplication_prefers_corrections_with_non_null_temperature(spark, data):
    data.add(
        "observations",
        observation("2026-11-01 08:30", 10.0, "a"),
        observation("2026-11-01 08:30", 11.0, "b"),
        observation("2026-11-01 08:30", 11.0, "c"),
        observation("2026-11-01 08:30", None, "d"),
        observation(
            "2026-11-01 09:30", 9.0, landed_at=parse_utc("2026-11-01 10:30:01")
        ),
        observation("2026-11-01 10:30", 30.0, icao_id="qwest"),
    )
    cleaned_df = weather.clean_observations(spark, data)
    assert rows(cleaned_df, "hour(obs_local)", "temp_c") == [(1, 9.0), (1, 11.0)]
    quality_df = weather.observation_feed_quality(spark, data).drop("landed_date")
    assert rows(quality_df, *quality_df.columns) == [
        (WEST, 1, 2, 1, 1, 1, 3601),
        ("qwest", 1, 0, 0, 0, 0, None),
    ]


def test_blended_model_defaults_to_eight_recent_dates_and_30_percent_weight(
    spark, data
):
    add_daily_rises(data, [0, 0, *[5] * 8])
    shifts_df = weather.recent_rise_shift(spark, data).filter("hour_local = 8")
    assert rows(shifts_df, "has_recent", "avg_shift", "median_shift") == [
        (True, 1.8, 0.0)
    ]
    model_df = weather.blended_rise_model(spark, data).filter("hour_local = 8")
    assert rows(
        model_df, "temp_bucket", "bucket_avg", "avg_remaining", "hist_samples"
    ) == [("<60", 7.2, 7.74, 10)]


def test_model_settings_override_buckets_min_samples_and_weight(spark, data):
    add_daily_rises(data, [0, 5])
    settings = rise.RiseSettings(
        (40, 55, 80),
        2,
        recent_days=0,
        min_recent_samples=1,
        recent_weight=Fraction(1, 2),
    )
    tables = InputReader(spark, data).tables("observations", "stations")
    samples_df = rise.compute_progression(
        observations.deduplicate_observations(*tables), settings
    )
    summaries = rise.summarize_by_hour(
        samples_df, observations.get_latest_dates(*tables), settings
    )
    model_df = rise.build_blended_model(summaries, settings)
    assert rows(model_df, "hour_local", "temp_bucket", "avg_remaining") == [
        (8, "40-54", 6.75)
    ]


def test_lookup_is_sorted_and_rerun_overwrites_only_its_date_partition(
    spark, data, output
):
    add_daily_rises(data, [5] * 10)
    data.add(
        "market_events",
        make_market_fetch(
            1,
            "2026-03-20 15:00",
            "26MAR20",
            contract("A", cap=60),
            contract("B", floor=59),
        ),
        make_market_fetch(2, "2026-03-20 15:00", "26MAR21", contract("C", cap=60)),
    )
    market_weather_lookup(spark, data, output)
    market_weather_lookup(spark, data, output, now=parse_utc("2026-03-22 06:59"))
    data.add(
        "market_events",
        make_market_fetch(3, "2026-03-21 15:00", "26MAR21", contract("D", cap=60)),
    )
    stored_df = market_weather_lookup(spark, data, output)
    assert values(stored_df, "market_ticker") == list("DD")

    (file,) = Path(output).glob(
        "processed/current_day_market/event_date=2026-03-20/*.parquet"
    )
    written = pq.read_table(file, columns=["market_ticker", "hour_local"]).to_pydict()
    assert written == {"market_ticker": list("AABB"), "hour_local": [8, 14, 8, 14]}
    partition_df = read_lookup(
        spark, output, "processed/current_day_market/2026-03-21.parquet"
    )
    assert values(partition_df, "market_ticker") == ["D", "D"]


def make_poll(poll_id, body, product="metar"):
    text = body if isinstance(body, str) else json.dumps(body)
    source_fields = dict(
        station_id=WEST, product=product, request_url="https://reports.example"
    )
    return dict(
        poll_id=poll_id,
        polled_at=parse_utc(f"2026-03-{20 + poll_id} 12:00"),
        body=text,
        **source_fields,
    )


def test_watermark_accepts_corrections_and_drops_late_or_untimestamped_reports(
    spark, data
):
    def make_report(text, hour=None):
        return {
            "rawOb": text,
            "reportTime": f"2026-03-20T{hour:02}:00:00Z" if hour else "pending",
        }

    data.add(
        "weather_polls",
        make_poll(1, [make_report("A", 10), make_report("untimed")]),
        make_poll(
            2,
            [make_report("B", 11), make_report("A", 10), make_report("untimed again")],
        ),
        make_poll(
            3,
            [make_report("B fixed", 11), make_report("B", 11), make_report("late", 9)],
        ),
        make_poll(4, [make_report("beside a number", 23), 5]),
        make_poll(
            5, [make_report("C", 12), make_report("B", 11), make_report("B fixed", 11)]
        ),
    )
    responses_df = polls.parse_responses(
        InputReader(spark, data).table("weather_polls"), polls.METAR
    )
    new_records_df = polls.filter_new_records(responses_df, polls.METAR)
    assert rows(new_records_df, "poll_id", "record.rawOb") == [
        (1, "A"),
        (1, "untimed"),
        (2, "B"),
        (3, "B fixed"),
        (5, "C"),
    ]
    assert values(polls.find_unparseable_responses(responses_df), "poll_id") == [4]


def test_older_forecast_applies_outside_newer_forecast_validity_period(spark, data):
    def make_forecast(issue_time, valid_from, valid_to):
        return {
            "issueTime": f"2026-03-20T{issue_time}:00Z",
            "validTimeFrom": valid_from,
            "validTimeTo": valid_to,
        }

    long_taf = make_forecast(
        "05:00", to_epoch_seconds("2026-03-20 06:00"), to_epoch_seconds("9000-01-01")
    )
    short_taf = make_forecast(
        "07:00",
        to_epoch_seconds("2026-03-20 08:20"),
        to_epoch_seconds("2026-03-20 08:40"),
    )
    data.add(
        "weather_polls",
        make_poll(1, [make_forecast("07:30", None, None), short_taf, long_taf], "taf"),
    )
    obs_times = ["05:59", "08:19", "08:20", "08:40"]
    data.add(
        "observations", *[observation(f"2026-03-20 {ts}", 10.0) for ts in obs_times]
    )
    forecast_ages = rows(
        weather.taf_in_force(spark, data), "obs_ts", "age_seconds DIV 60"
    )
    assert [minutes for _, minutes in forecast_ages] == [None, 199, 80, 220]


def test_scan_reads_both_json_layouts_and_quarantines_truncated_files(
    spark, data, output
):
    data.add(
        "lake_files",
        make_lake_file(
            "raw/metar/X/bootstrap/a.json",
            '[{"wdir": 70, "temp": "warm"}, {"wdir": "VRB"}]',
        ),
        make_lake_file(
            "raw/metar/X/incremental/b.json",
            '{"product": "METAR", "records": [{"temp": 9}]}',
        ),
        # Intentionally truncated JSON.
        make_lake_file(
            "raw/metar/X/incremental/c.json",
            '{"product": "metar", "records": [{"temp": 9},',
        ),
        make_lake_file("raw/metar/X/incremental/d.json.tmp", "[{}]"),
    )
    records_df = scan_observation_files(spark, data, output)
    assert rows(records_df, "wdir", "temp_c") == [
        (None, 9.0),
        ("70", None),
        ("VRB", None),
    ]
    quarantined_df = spark.read.parquet(f"{output}/quarantine/observation_files")
    assert values(quarantined_df, "file_path") == ["raw/metar/X/incremental/c.json"]
