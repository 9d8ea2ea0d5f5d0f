"""Small synthetic cases with hand-calculated results, covering ties, nulls and boundary values."""

from datetime import date, datetime
from pathlib import Path

import pytest

from skyledger.cli import get_available_queries
from tests.support import (
    EAST,
    WEST,
    add_daily_rises,
    bar,
    make_climate_page,
    contract,
    to_epoch_seconds,
    make_market_fetch,
    flight,
    make_flight_page,
    make_lake_file,
    metar,
    observation,
    polled,
    make_sensor_reading,
    rows,
    snapshot,
    parse_utc,
    values,
)


@pytest.fixture
def run(spark, data):
    return lambda name, *args, **kwargs: get_available_queries()[name](
        spark, data, *args, **kwargs
    )


def test_hourly_model_interpolates_quartiles_and_requires_five_recent_samples(
    run, data
):
    add_daily_rises(data, [0, 1, 1, 2.125])
    data.add(
        "observations",
        observation("2026-03-17 21:00", 9.0),
        observation("2026-03-18 15:00", None),
    )
    model_df = run("hourly_rise_model")
    assert rows(model_df, *model_df.columns[1:]) == [
        (8, "all", 1.86, 1.35, 1.8, 2.31, 4),
        (14, "all", 0, 0, 0, 0, 5),
        (14, "recent", 0, 0, 0, 0, 5),
    ]


def test_backtest_requires_ten_prior_samples_and_uses_inclusive_quartile_bounds(
    run, data
):
    add_daily_rises(data, [1] * 5 + [3] * 5 + [3, 0.5])
    scores_df = run("rise_model_backtest").filter("local_date >= '2026-03-19'")
    assert rows(scores_df, "day(local_date)", *scores_df.columns[2:]) == [
        (19, 2, 0, 0, 0, 0, None),
        (20, 2, 2, 0, 2, 0, 0.9),
        (21, 2, 2, 1, 1, 0, 2.25),
    ]


def test_daily_high_comparison_uses_only_latest_snapshot(run, data):
    data.add(
        "lake_files",
        snapshot("final", "t,99", at="2026-03-23 19:59"),
        snapshot("a", "t,80"),
        snapshot("b", "t,68", "u,68"),
        snapshot("a", "t,70", day="2026-03-24"),
        snapshot("b", "t,", day="2026-03-24"),
    )
    data.add(
        "observations", *[observation(f"2026-03-{day} 20:00", 20.0) for day in (23, 24)]
    )
    comparison_df = run("compare_daily_highs")
    assert rows(comparison_df, "day(day)", *comparison_df.columns[3:]) == [
        (23, 68, 2, 68, 0, False)
    ]


def test_lake_catalog_counts_bytes_and_groups_undated_files(run, data):
    paths = ["2026-03-22/a", "2026-03-22/b_2026-04-01", "2026-03-21/c", "2026-02-30/d"]
    data.add(
        "lake_files",
        *[make_lake_file(f"raw/x/S/{path}", "é") for path in paths],
        make_lake_file("raw", ""),
    )
    catalog_df = run("catalog_lake_files")
    assert rows(catalog_df, *catalog_df.columns) == [
        (None, None, None, 1, 0, "raw", False),
        ("x", "S", None, 1, 2, "raw/x/S/2026-02-30/d", False),
        ("x", "S", date(2026, 3, 21), 1, 2, "raw/x/S/2026-03-21/c", False),
        ("x", "S", date(2026, 3, 22), 2, 4, "raw/x/S/2026-03-22/b_2026-04-01", True),
    ]


def test_bulletin_section_uses_first_occurrence_and_ends_at_next_heading(run, data):
    body = " .short term...\r\n...more\n.25 inch\n&&\n./next\n.SHORT TERM\nagain"
    data.add(
        "lake_files",
        *[
            make_lake_file(f"raw/bulletin/S/{name}.txt", body)
            for name in ("a", "latest")
        ],
    )
    assert rows(run("bulletin_sections"), "section_name", "section_text") == [
        ("AVIATION", ""),
        ("SHORT TERM", ".short term...\n...more\n.25 inch\n&&"),
    ]


def test_climate_report_is_finalized_when_issued_at_or_after_local_midnight(run, data):
    issue_times = [
        "1159 PM XXX MON MAR 23",
        "1200 AM PDT TUE MAR 24",
        "130 AM PST SUN NOV 1",
        "160 AM PDT TUE MAR 24",
    ]
    data.add(
        "scraped_pages",
        *[
            make_climate_page(n, 23, 70, f"{ts} 2026")
            for n, ts in enumerate(issue_times)
        ],
    )
    assert rows(
        run("climate_report_versions"), "issued_local", "issued_at", "is_finalized"
    ) == [
        (datetime(2026, 3, 23, 23, 59), parse_utc("2026-03-24 06:59"), False),
        (datetime(2026, 3, 24), parse_utc("2026-03-24 07:00"), True),
        (datetime(2026, 11, 1, 1, 30), parse_utc("2026-11-01 08:30"), True),
    ]


def test_climate_sections_end_at_exact_heading_or_report_terminator(run, data):
    data.add(
        "scraped_pages",
        make_climate_page(
            1, 23, "70\nSky cover\nNORMALS\n first \n$$\nNORMALS\nsecond"
        ),
    )
    sections = dict(rows(run("climate_sections"), "section_name", "section_text"))
    assert (sections.pop("TEMPERATURE (F)"), sections.pop("NORMALS")) == (
        "MAXIMUM  70\nSky cover",
        "first",
    )
    assert list(sections.values()) == [""] * 8


def test_daily_high_reconciliation_flags_matching_differing_and_single_sources(
    run, data
):
    data.add(
        "observations",
        *[observation(f"2026-03-{day} 06:59", 20.0) for day in (22, 23, 24)],
    )
    data.add(
        "sensor_readings",
        make_sensor_reading("f", 0, "2026-03-22 07:00", 21.0),
        make_sensor_reading("f", 1, "2026-03-25 20:00", None),
    )
    data.add(
        "scraped_pages",
        make_climate_page(1, 21, 68),
        make_climate_page(2, 22, 69),
        make_climate_page(3, 23, "MM"),
    )
    highs_df = run("daily_high_reconciliation")
    assert rows(highs_df, "day(local_date)", *highs_df.columns[2:]) == [
        (21, 68, None, 68, 0, None, 0, "agree"),
        (22, 68, 70, 69, -1, 1, 2, "differ"),
        (23, 68, None, None, None, None, 0, "single"),
    ]


def test_settlement_audit_assigns_first_matching_verdict(run, data):
    results = {
        20: ("", ""),
        21: ("yes", "yes"),
        22: ("yes", "no"),
        23: ("yes", "no"),
        24: ("yes", "no"),
    }
    for day, (low, high) in results.items():
        contracts = contract(f"a{day}", cap=60, result=low), contract(
            f"b{day}", floor=59, result=high
        )
        data.add(
            "market_events",
            make_market_fetch(day, "2026-03-26", f"26MAR{day}", *contracts),
        )
    preliminary = make_climate_page(1, 22, 50, "500 PM PDT SUN MAR 22 2026")
    data.add(
        "scraped_pages",
        preliminary,
        make_climate_page(2, 23, 59),
        make_climate_page(3, 24, 60),
    )
    audit_df = run("settlement_audit")
    assert rows(audit_df, "day(event_date)", *audit_df.columns[2:]) == [
        (20, None, 0, None, None, "unsettled"),
        (21, None, 2, "a21", None, "several_winners"),
        (22, None, 1, "a22", None, "no_report"),
        (23, 59, 1, "a23", "a23", "match"),
        (24, 60, 1, "a24", "b24", "mismatch"),
    ]


def test_price_reaction_window_ends_exactly_one_hour_after_alert(run, data):
    data.add("lake_files", snapshot("a", "t,71"))
    data.add("observations", observation("2026-03-23 19:00", 20.0))
    contracts = (
        contract("A", 71, 72),
        contract("quiet", floor=70),
        contract("below", cap=71),
    )
    data.add("market_events", make_market_fetch(1, "2026-03-23", "26MAR23", *contracts))
    data.add(
        "candles",
        bar("A", "2026-03-20 10:00", 10, 13),
        bar("A", "2026-03-23 20:00", None, 50, volume=100),
        bar("A", "2026-03-23 21:00", 1, 2, volume=1),
        bar(
            "A",
            "2026-03-23 21:00",
            40,
            42,
            volume=7,
            fetched_at=parse_utc("2026-03-24"),
        ),
        bar("A", "2026-03-23 21:00:01", 90, 92, volume=100),
    )
    reactions_df = run("spike_price_reaction")
    assert rows(reactions_df, *reactions_df.columns[1:]) == [
        ("A", "first_alert", 11.5, 41, 29.5, 7),
        ("quiet", "first_alert", None, None, None, 0),
    ]


def test_offshore_flow_bias_uses_latest_bulletin_as_of_each_hour(run, data):
    def make_bulletin(name, issue_time, text):
        return make_lake_file(
            f"raw/bulletin/{WEST}/{name}.txt",
            f"{issue_time} PM PDT Mon Mar 23 2026\n.SHORT TERM\n{text}",
        )

    data.add(
        "lake_files",
        make_bulletin("a", "1000", "onshore"),
        make_bulletin("b", "1000", "OFFSHORE"),
        make_bulletin("c", "1001", "onshore, offshore"),
    )
    contracts = [
        contract(result or "open", 60, 61, result=result)
        for result in ("yes", "no", None)
    ]
    data.add("market_events", make_market_fetch(1, "2026-03-25", "26MAR23", *contracts))
    mid_prices = {"yes": 50, "no": 30, "open": 99}
    data.add(
        "candles",
        *[
            bar(ticker, "2026-03-24 04:00", mid, mid)
            for ticker, mid in mid_prices.items()
        ],
    )
    bias_df = run("offshore_flow_bias")
    assert rows(bias_df, "hour_local", "flow", *bias_df.columns[3:]) == [
        (21, "no_bulletin", 2, 40, 50, 10),
        (22, "offshore", 2, 40, 50, 10),
        (23, "mixed", 2, 40, 50, 10),
    ]


def test_dashboard_groups_null_as_a_dimension_value(run, data):
    flights = [flight("A", "B", "08:59", delay=10)] * 2 + [
        flight("A", None, "09:00", status="cancelled")
    ]
    data.add(
        "departure_pages",
        make_flight_page("p", *flights, flight("A", "B", None, delay=40)),
    )
    dashboard_df = run("departure_dashboard")
    assert rows(dashboard_df, *dashboard_df.columns[1:]) == [
        ("airline", None, 4, 1, 3, 20, 40),
        ("destination", None, 1, 1, 0, None, None),
        ("destination", "B", 3, 0, 3, 20, 40),
        ("hour", None, 1, 0, 1, 40, 40),
        ("hour", "08", 2, 0, 2, 10, 10),
        ("hour", "09", 1, 1, 0, None, None),
        ("total", "all", 4, 1, 3, 20, 40),
    ]


def test_standby_routes_deduplicate_codeshares_and_rank_ties_equally(run, data):
    schedule = {
        "B": ["08:00", "08:00", "11:00"],
        "C": ["00:00", "23:59"],
        "D": ["09:00", "10:00", None],
    }
    flights = [
        flight("A", dest, ts) for dest, times in schedule.items() for ts in times
    ]
    data.add(
        "departure_pages",
        make_flight_page("p", *flights, flight("A", "D", "10:00", status="cancelled")),
    )
    columns = ["arr_iata", "flight_options", "longest_wait_seconds", "route_rank"]
    assert rows(run("standby_route_options"), *columns) == [
        ("B", 2, 10_800, 1),
        ("C", 2, 86_340, 1),
        ("D", 1, None, 3),
    ]


def test_hourly_candles_apply_revisions_and_ignore_stale_fetches(run, data, output):
    def make_candle(ts, price, fetch_day):
        prices = dict.fromkeys(
            ["open_cents", "high_cents", "low_cents", "close_cents", "volume"], price
        )
        return bar(
            "A",
            f"2026-03-23 {ts}",
            1,
            2,
            fetched_at=parse_utc(f"2026-03-{fetch_day}"),
            **prices,
        )

    data.add(
        "candles",
        *[
            make_candle(*price_point, 24)
            for price_point in [
                ("20:00", None),
                ("20:01", 9),
                ("20:59", 5),
                ("21:00", None),
            ]
        ],
    )
    run("stream_hourly_candles", output)
    unaffected_files = sorted(
        Path(output).glob(
            f"*/hours/hour_no={to_epoch_seconds('2026-03-23 21:00') // 3600}/*"
        )
    )
    data.add("candles", make_candle("20:01", 3, 25), make_candle("20:59", 77, 23))
    hourly_df = run("stream_hourly_candles", output)
    assert rows(hourly_df, "hour(hour_ts)", *hourly_df.columns[2:]) == [
        (20, 3, 3, 5, 3, 5, 8, None),
        (21, 1, None, None, None, None, 0, None),
    ]
    assert unaffected_files and all(file.exists() for file in unaffected_files)


def test_observation_joins_first_fetched_quotes_within_next_900_seconds(run, data):
    ticker = "TWEST-26MAR23-B"
    data.add(
        "observations",
        observation("2026-03-23 23:50", 9.0),
        observation("2026-03-23 23:51", None),
    )
    quote_times = ["23 23:50:00", "23 23:50:01", "24 00:05:00", "24 00:05:01"]
    revised_candle = bar(
        ticker, "2026-03-24 00:05", 8, 9, fetched_at=parse_utc("2026-03-25")
    )
    next_day_candle = bar("TWEST-26MAR24-B", "2026-03-24 00:00", 1, 2)
    data.add(
        "candles",
        *[bar(ticker, f"2026-03-{ts}", None, 2) for ts in quote_times],
        revised_candle,
        next_day_candle,
    )
    joined_df = run("stream_observation_quotes")
    assert rows(joined_df, *joined_df.columns[6:]) == [(1, None, 2), (900, None, 2)]


def test_cloud_clearing_effect_includes_only_days_that_start_cloudy(run, data):
    reports_by_day = {
        20: [("12:59", 1, "VFR"), ("13:00", 10, "IFR"), ("17:00", 15, "VFR")],
        21: [("13:00", 1, None), ("14:00", 10, "MVFR"), ("17:59", 20, "VFR")],
        22: [("13:00", 10, "LIFR"), ("20:00", 11, "IFR")],
        23: [("13:00", 10, "VFR"), ("20:00", 30, "IFR")],
    }
    for day, reports in reports_by_day.items():
        data.add(
            "observations",
            *[
                observation(f"2026-03-{day} {ts}", temp_c, flt_cat=category)
                for ts, temp_c, category in reports
            ],
        )
    effect_df = run("cloud_clearing_effect")
    assert rows(effect_df, *effect_df.columns[1:]) == [
        (None, 1, 1.8, 1.8),
        (10, 2, 13.5, 18),
    ]


def test_trading_results_aggregate_settled_trades_and_track_drawdown(run, data):
    add_daily_rises(data, [0] * 10)
    for day, ask, result in [
        (20, 40, "yes"),
        (21, 90, "no"),
        (22, 10, None),
        (23, 91, "yes"),
    ]:
        ts = f"2026-03-{day} 15:00"
        data.add("observations", observation(ts, 10.0))
        data.add(
            "market_events",
            make_market_fetch(
                day, ts, f"26MAR{day}", contract(ts, cap=60, result=result)
            ),
        )
        data.add("candles", bar(ts, ts, ask - 1, ask))
    results_df = run("daily_trading_results")
    assert rows(results_df, "day(event_date)", *results_df.columns[2:]) == [
        (20, 1, 1, 40, 60, 60, 0),
        (21, 1, 0, 90, -90, -30, 90),
    ]


def test_basket_arbitrage_requires_full_bracket_coverage_and_active_quotes(run, data):
    complete_brackets = (
        contract("low", cap=60),
        contract("mid", 60, 61),
        contract("high", floor=61),
    )
    incomplete_brackets = contract("x", cap=60), contract("y", floor=60)
    data.add(
        "market_events",
        make_market_fetch(1, "2026-03-23", "26MAR23", *complete_brackets),
        make_market_fetch(2, "2026-03-23", "26MAR24", *incomplete_brackets),
    )
    quotes = [
        ("low", "10:00", 0, 0),
        ("mid", "10:30", 40, 50),
        ("high", "10:30", 40, 50),
        ("high", "10:40", 61, None),
        ("high", "11:00", 1, 49),
        ("high", "11:01", 1, 2),
        ("x", "10:00", 1, 2),
        ("y", "10:00", 1, 2),
    ]
    data.add(
        "candles",
        *[bar(ticker, f"2026-03-23 {ts}", *prices) for ticker, ts, *prices in quotes],
    )
    baskets_df = run("bracket_basket_arbitrage")
    assert rows(baskets_df, *baskets_df.columns[2:]) == [
        (to_epoch_seconds("2026-03-23 10:40"), "no", 3, 199, 200, 1, 2400),
        (to_epoch_seconds("2026-03-23 11:00"), "yes", 3, 99, 100, 1, 3600),
    ]


def test_sensor_trend_returns_a_response_even_when_data_is_missing(run, data):
    data.add(
        "lake_files",
        snapshot("a", "3/23/2026 9:05,58", "3/23/2026 9:00,61"),
        snapshot("b", day="2026-03-22"),
    )
    assert rows(
        run("sensor_trend_answers"), "station_id", "day(day)", "status", "latest_et"
    ) == [
        (EAST, 22, "no_files", None),
        (EAST, 23, "no_files", None),
        (WEST, 22, "no_rows", None),
        (WEST, 23, "ok", "12:05 PM ET"),
    ]
    expected_messages = {
        "23 06:59": f"No usable rows found in `raw/sensor/{WEST}/2026-03-22/b.csv`.",
        "23 07:00": "Latest: 9:05 AM PT / 12:05 PM ET\nToday high: 61°F\n"
        "Last Hour (5M Intervals): 61, 58",
        "24 07:00": "No CSV files found yet for 2026-03-24.",
    }
    for ts, text in expected_messages.items():
        response_df = run(
            "sensor_trend_answers", station_id=WEST, now=parse_utc(f"2026-03-{ts}")
        )
        assert values(response_df, "message") == [f"{WEST} MADIS\n{text}"]


def taf(text, issue_time="2026-03-31T17:30:00Z"):
    validity = dict(
        validTimeFrom=to_epoch_seconds("2026-03-31 18:00"),
        validTimeTo=to_epoch_seconds("2026-04-01 18:00"),
    )
    return dict(icaoId=WEST, issueTime=issue_time, rawTAF=text, **validity)


def test_forecast_periods_span_month_boundary(spark, run, data, output):
    text = """TAF 1/0SM 1 1/2SM OVC030 BKN010CB TEMPO 1/4SM VV001
        FM312300 P6SM BKN030 FM010100 SCT005 PROB30 1SM FM010200 VV004 fm010300"""
    forecasts = (
        taf(text),
        taf("FM011800 P6SM"),
        taf(None),
        taf("x") | {"validTimeTo": None},
    )
    data.add("weather_polls", polled(1, "2026-03-31 17:35", *forecasts, product="taf"))
    periods_df = run("taf_periods", output)
    assert rows(periods_df, *periods_df.columns[2:]) == [
        (
            parse_utc("2026-03-31 18:00"),
            parse_utc("2026-03-31 23:00"),
            1.5,
            1000,
            "IFR",
        ),
        (parse_utc("2026-03-31 23:00"), parse_utc("2026-04-01 01:00"), 6, 3000, "MVFR"),
        (
            parse_utc("2026-04-01 01:00"),
            parse_utc("2026-04-01 02:00"),
            None,
            None,
            None,
        ),
        (
            parse_utc("2026-04-01 02:00"),
            parse_utc("2026-04-01 18:00"),
            None,
            400,
            "LIFR",
        ),
    ]
    rejected_df = spark.read.parquet(f"{output}/errors/undecoded_forecasts")
    assert values(rejected_df, "reject_reason") == [
        "bad_change_time",
        "bad_validity",
        "no_text",
    ]


def test_taf_verification_uses_period_in_effect_at_observation_time(run, data):
    data.add(
        "weather_polls",
        polled(1, "2026-03-31 17:35", taf("2SM FM311830 P6SM"), product="taf"),
    )
    observed_categories = {
        "18:00": "LIFR",
        "18:10": "IFR",
        "18:20": None,
        "18:29": "VFR",
        "18:30": "VFR",
        "19:30": "MVFR",
    }
    data.add(
        "observations",
        *[
            observation(f"2026-03-31 {ts}", 9.0, flt_cat=category)
            for ts, category in observed_categories.items()
        ],
    )
    scores_df = run("taf_verification")
    assert rows(scores_df, *scores_df.columns[1:]) == [
        (0, 3, 1, 1, 1, 2, 0, 1, 2 / 3),
        (1, 1, 1, 0, 0, 0, 0, 0, None),
        (2, 1, 0, 1, 0, 0, 1, 0, 0),
    ]


def test_contract_outlook_uses_running_max_and_median_rise(run, data):
    add_daily_rises(data, [2.5] * 10)
    contracts = (
        contract("a", cap=55),
        contract("b", 55, 56),
        contract("c", floor=56),
        contract("d"),
    )
    data.add("market_events", make_market_fetch(1, "2026-03-23", "26MAR23", *contracts))
    ts = "2026-03-23 16:00"
    data.add(
        "weather_polls",
        polled(1, "2026-03-23 15:05", metar("2026-03-23 15:00", 10)),
        polled(2, ts, metar(ts, 14), metar(ts, 40, icaoId=EAST)),
    )
    columns = ["running_max_f", "projected_median_f", "market_ticker", "outlook"]
    assert rows(run("live_contract_outlook"), *columns) == [
        (50, 54.5, "a", "open"),
        (50, 54.5, "b", "expected"),
        (50, 54.5, "c", "open"),
        (57.2, None, "a", "ruled_out"),
        (57.2, None, "b", "ruled_out"),
        (57.2, None, "c", "secured"),
    ]


def test_daily_lookup_uses_only_polls_as_of_event_date(run, data, output):
    add_daily_rises(data, [0] * 9)
    data.add(
        "market_events",
        *[
            make_market_fetch(day, "2026-03-19", f"26MAR{day}", contract(None))
            for day in (19, 20)
        ],
    )
    data.add(
        "weather_polls",
        polled(
            1,
            "2026-03-20 06:59",
            metar("2026-03-18 21:00", 15),
            metar("2026-03-19 15:00", 10),
        ),
        polled(2, "2026-03-20 07:00", metar("2026-03-19 16:00", 15)),
    )
    columns = [
        "day(event_date)",
        "hour_local",
        "avg_remaining",
        "hist_samples",
        "polled_samples",
    ]
    # Ten-day mean with one, then two, 9 °F rises, blended with the mean of the last eight days.
    expected = [(19, 8, 0.97, 10, 1), (20, 8, 1.94, 10, 1)]
    assert rows(run("polls_to_market_lookup", output), *columns) == expected
    assert (
        rows(run("polls_to_market_lookup", output, day=date(2026, 3, 19)), *columns)
        == expected[:1]
    )
    assert len(list(Path(output).glob("raw/metar/*/*/*"))) == 2
    assert len(list(Path(output).glob("processed/*/event_date=*"))) == 2
