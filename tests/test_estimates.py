"""Test approximate aggregates and numeric fits against exact computations."""

import math
from statistics import NormalDist

import pandas as pd
import pytest

from skyledger.operators.implied import (
    fit_implied_temperatures,
    compute_volatility_ratios,
)
from skyledger.plans.flights import approx_departure_profile
from skyledger.plans.markets import (
    implied_temperature_fit,
    implied_vs_realized_volatility,
)
from skyledger.plans.weather import approx_rise_quartiles
from tests.support import STATIONS, WEST, run_reference_sql, rows, parse_utc


def assert_near_quantile(estimate, sample, quantile, rank_error):
    sorted_sample, size = sorted(sample), len(sample)
    min_rank = max(math.floor((quantile - rank_error) * size), 1)
    max_rank = min(math.ceil((quantile + rank_error) * size + 1), size)
    assert sorted_sample[min_rank - 1] <= estimate <= sorted_sample[max_rank - 1]


def test_approx_quartiles_are_within_one_percent_rank_error(spark, sample_tables):
    groups = {}
    for row in run_reference_sql("intraday_progression", sample_tables).to_pylist():
        for station in (row["station_id"], "ALL"):
            groups.setdefault(
                (station, row["hour_local"], row["bucket_id"]), []
            ).append(row["remaining_delta_f"])
    result = {
        row[:3]: row for row in approx_rise_quartiles(spark, sample_tables).collect()
    }
    assert set(result) == {key for key, rises in groups.items() if len(rises) >= 10}
    for key, row in result.items():
        rises = groups[key]
        assert row.samples == len(rises)
        assert row.avg_remaining == pytest.approx(sum(rises) / len(rises), abs=0.00501)
        for estimate, quantile in zip(row[5:], (0.25, 0.5, 0.75)):
            assert_near_quantile(estimate, rises, quantile, 0.01)


def test_approx_airline_profiles_are_close_to_exact_aggregates(spark, sample_tables):
    flights_by_airline = {}
    for row in run_reference_sql(
        "departures_silver_refresh", sample_tables
    ).to_pylist():
        flights_by_airline.setdefault(row["airline_name"], []).append(row)
    profiles = approx_departure_profile(spark, sample_tables).collect()
    assert len(profiles) == len(flights_by_airline)
    for profile in profiles:
        flights = flights_by_airline[profile.airline_name]
        delays = [row["dep_delay"] for row in flights if row["dep_delay"] is not None]
        aircraft_ids = {row["aircraft_icao24"] for row in flights} - {None}
        assert (profile.flights, profile.delays_known) == (len(flights), len(delays))
        assert profile.aircraft == pytest.approx(len(aircraft_ids), rel=0.05, abs=2)
        for estimate, quantile in zip(profile[4:], (0.5, 0.9, 0.99)):
            if delays:
                assert_near_quantile(estimate, delays, quantile, 0.005)
            else:
                assert estimate is None


def assert_maximizes_likelihood(fit, ladder):
    """Assert that ``fit`` is a local maximum, which is global as the log-likelihood is concave."""

    def log_likelihood(mean, stddev):
        def survival_function(temp_f):
            return math.erfc((temp_f - mean) / stddev / math.sqrt(2)) / 2

        total = 0.0
        for low, high, cents in ladder:
            start = -math.inf if low is None else low - 0.5
            end = math.inf if high is None else high + 0.5
            if end < mean:
                start, end = 2 * mean - end, 2 * mean - start
            total += cents * math.log(survival_function(start) - survival_function(end))
        return total

    steps = (-1e-4, 0, 1e-4)
    neighborhood = [
        log_likelihood(
            fit.implied_mean_f + a * fit.implied_sd_f, fit.implied_sd_f * (1 + b)
        )
        for a in steps
        for b in steps
    ]
    assert log_likelihood(fit.implied_mean_f, fit.implied_sd_f) == max(neighborhood)


def test_implied_fit_recovers_normal_parameters_and_handles_extreme_prices(spark):
    cdf = NormalDist(64.2, 2.5).cdf
    ladders = {
        "normal": [
            (None, 61, cdf(61.5)),
            (62, 65, cdf(65.5) - cdf(61.5)),
            (66, None, 1 - cdf(65.5)),
        ],
        "certain middle": [
            (None, 59, 0.5),
            (60, 61, 99.5),
            (62, 63, 0.5),
            (78, None, 0.5),
        ],
        "certain tail": [(None, -5, 0.5), (-4, -3, 0.5), (-2, None, 99.5)],
        "both tails": [(None, 59, 99.5), (60, 60, 0.5), (61, None, 99.5)],
        "far apart": [(10, 11, 0.5), (90, 91, 99.0), (92, 93, 99.0)],
        "overlapping": [(None, 60, 10.0), (60, 61, 10.0), (62, None, 10.0)],
        "too few": [(None, 59, 10.0), (60, 61, 0.0), (63, 62, 10.0), (64, None, 10.0)],
    }
    prices = spark.createDataFrame(
        [(name, *bracket) for name, ladder in ladders.items() for bracket in ladder],
        "station_id string, low_f int, high_f int, mid_cents double",
    ).selectExpr(
        "*",
        "true AS has_bracket",
        "DATE '2026-03-23' AS event_date",
        "now() AS hour_ts",
    )
    fits = {fit.station_id: fit for fit in fit_implied_temperatures(prices).collect()}
    assert set(ladders) - set(fits) == {"overlapping", "too few"}
    assert fits["normal"][-2:] == pytest.approx((64.2, 2.5), abs=1e-8)
    for name, fit in fits.items():
        assert_maximizes_likelihood(fit, ladders[name])


def test_every_implied_fit_maximizes_likelihood(spark, sample_tables):
    brackets = {
        row["market_ticker"]: row
        for row in run_reference_sql("contract_catalog", sample_tables).to_pylist()
    }
    ladders = {}
    for price in run_reference_sql("hourly_price_surface", sample_tables).to_pylist():
        bracket = brackets[price["market_ticker"]]
        if bracket["has_bracket"] and price["mid_cents"] > 0:
            station_hour = (
                price["station_id"],
                parse_utc(str(price["hour_ts"])).timestamp(),
            )
            ladders.setdefault(station_hour, []).append(
                (bracket["low_f"], bracket["high_f"], price["mid_cents"])
            )
    fits = implied_temperature_fit(spark, sample_tables).collect()
    assert len(fits) == sum(len(ladder) >= 3 for ladder in ladders.values())
    for fit in fits:
        assert_maximizes_likelihood(
            fit, ladders[fit.station_id, fit.hour_ts.timestamp()]
        )


def test_volatilities_match_reference_implementation(spark, sample_tables):
    reports = run_reference_sql("climate_report_backfill", sample_tables).to_pandas()
    final_reports = reports[reports.is_finalized].dropna(subset="max_temp_f")
    highs = final_reports.set_index(["station_id", "summary_date"]).max_temp_f.to_dict()
    time_zones = (
        pd.read_parquet(sample_tables / "stations.parquet").set_index("station_id").tz
    )
    groups = {}
    for fit in (
        implied_temperature_fit(spark, sample_tables).toArrow().to_pandas().itertuples()
    ):
        if (high := highs.get((fit.station_id, fit.event_date))) is not None:
            key = (
                fit.station_id,
                fit.hour_ts.tz_convert(time_zones[fit.station_id]).hour,
            )
            entry = (fit.event_date, fit.implied_sd_f, high - fit.implied_mean_f)
            groups.setdefault(key, []).append(entry)
    result = implied_vs_realized_volatility(spark, sample_tables).collect()
    assert {row[:2] for row in result} == set(groups) and len(result) == len(
        groups
    ) > 100
    for row in result:
        days, *series = zip(*groups[row[:2]])
        implied, realized = (
            math.hypot(*values) / math.sqrt(len(days)) for values in series
        )
        expected = (len(days), len(set(days)), implied, realized, realized / implied)
        assert row[2:] == pytest.approx(expected)


def test_volatility_counts_both_dst_fall_back_hours_and_excludes_preliminary_highs(
    spark,
):
    fits = spark.sql(
        f"""
        SELECT '{WEST}' AS station_id, timestamp(at) AS hour_ts, date(left(at, 10)) AS event_date, *
        FROM VALUES ('2026-11-01 08:00:00Z', 61D, 1D), ('2026-11-01 09:00:00Z', 53D, 1D),
                    ('2026-11-02 09:00:00Z', 0D, 9D) AS t (at, implied_mean_f, implied_sd_f)"""
    )
    reports = spark.sql(f"""
        VALUES ('{WEST}', DATE '2026-11-01', true, 60D), ('{WEST}', DATE '2026-11-02', false, 60D)
        AS t (station_id, summary_date, is_finalized, max_temp_f)""")
    ratios = compute_volatility_ratios(fits, reports, spark.createDataFrame(STATIONS))
    assert rows(ratios, *ratios.columns) == [(WEST, 1, 2, 1, 1, 5, 5)]
