import random

import pytest

from skyledger.jobs.flights import departures_bronze_load, departures_gold_refresh
from skyledger.plans import flights
from tests.support import (
    assert_matches_reference_sql,
    flight,
    make_flight_page,
    observation,
    rows,
    parse_utc,
    values,
)


def test_medallion_layers_ingest_each_file_once_even_with_new_database_name(
    spark, data, output
):
    route_flights = [flight("A", "B", "08:10", delay=10), flight("A", "B", "08:40")]
    data.add(
        "departure_pages",
        make_flight_page("west_departures_20260323_210056", *route_flights, total=3),
    )
    departures_gold_refresh(spark, data, output)
    data.add(
        "departure_pages",
        make_flight_page(
            "west_departures_20261399_000000",
            flight("A", "B", "08:50", delay=15),
            flight("A", "B", "soon"),
        ),
        make_flight_page("notes"),
    )
    gold_df = departures_gold_refresh(spark, data, output)
    assert rows(gold_df, "dep_hour_utc", *gold_df.columns[5:]) == [
        (None, 1, None, None),
        (8, 3, 12.5, 15),
    ]
    bronze_df = departures_bronze_load(spark, data, output, database="renamed")
    assert rows(bronze_df, "airport_code", "loaded_at", "flight_count", "has_more") == [
        (None, None, 0, None),
        ("WEST", None, 2, None),
        ("WEST", parse_utc("2026-03-23 21:00:56"), 2, True),
    ]


def test_route_searches_respect_connections_and_cancellations(spark, data):
    timetable = [
        flight("HOME", "A", "06:00", "07:00"),
        flight("HOME", "A", "06:00", "07:30", code="codeshare"),
        flight("HOME", "C", "20:00", "21:00"),
        flight("HOME", "E", "06:00"),
        flight("HOME", "F", "06:00", "07:00"),
        flight("HOME", "F", "06:00", "07:00", status="cancelled"),
        flight("A", "B", "07:45", "09:00"),
        flight("B", "C", "10:00", "09:30"),
        flight("B", "D", "09:44", "11:00"),
        flight("ISLE", "HOME", "05:00", "05:10"),
    ]
    data.add("departure_pages", make_flight_page("all", *timetable))
    assert rows(
        flights.standby_fewest_legs(spark, data), "airport", "legs", "previous_iata"
    ) == [
        ("A", 1, "HOME"),
        ("B", 2, "A"),
        ("C", 1, "HOME"),
        ("D", 3, "B"),
        ("E", 1, "HOME"),
        ("HOME", 0, None),
        ("ISLE", None, None),
    ]
    arrivals_df = flights.standby_earliest_arrival(spark, data)
    assert rows(arrivals_df, "airport", "earliest_arrival", "legs") == [
        ("A", parse_utc("2026-03-23 07:00"), 1),
        ("B", parse_utc("2026-03-23 09:00"), 2),
        ("C", parse_utc("2026-03-23 09:30"), 3),
    ]


@pytest.mark.parametrize("stops", [4, 9])
def test_route_searches_traverse_entire_flight_chain(spark, data, stops):
    chain = [
        flight(f"A{n}", f"A{n + 1}", f"{n:02}:00", f"{n:02}:15") for n in range(stops)
    ]
    data.add("departure_pages", make_flight_page("all", *chain))
    assert values(flights.standby_fewest_legs(spark, data), "legs") == list(
        range(stops + 1)
    )
    assert values(flights.standby_earliest_arrival(spark, data), "legs") == list(
        range(1, stops + 1)
    )


@pytest.mark.parametrize("count", [40, 600])
def test_sweep_line_connections_match_reference_self_join(spark, data, count):
    rng = random.Random(count)
    time_slots = [
        f"{hour:02}:{minute:02}" for hour in range(24) for minute in (0, 15, 30, 45)
    ]
    timetable = [
        flight(*rng.choices("HHHABC", k=2), *rng.choices(time_slots, k=2))
        for _ in range(count)
    ]
    data.add("departure_pages", make_flight_page("all", *timetable))
    assert_matches_reference_sql(
        flights.standby_onward_options(spark, data), "standby_onward_options", data
    )


def test_weather_join_looks_back_two_hours_from_local_departure_time(spark, data):
    delay_by_time = {"07:59": 0, "08:00": 15, "10:00": 14, "10:01": None}
    departures = [
        flight("WEST", "B", dep_time, delay=delay)
        for dep_time, delay in delay_by_time.items()
    ]
    data.add("departure_pages", make_flight_page("all", *departures))
    data.add("observations", observation("2026-03-23 15:00", 10.0, flt_cat="IFR"))
    delays_df = flights.delay_by_flight_category(spark, data)
    assert rows(delays_df, *delays_df.columns[1:]) == [
        ("IFR", 2, 2, 1, 14.5),
        ("unknown", 2, 1, 0, 0.0),
    ]
