"""Standby travel: route ranking, onward connections and itinerary search over the timetable."""

from __future__ import annotations

from collections.abc import Callable
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions import times
from skyledger.operators.ordering import earlier, first_per_key, cumulative_frame
from skyledger.session import materialize

DEPARTURE_KEY = ["dep_iata", "arr_iata", "dep_scheduled_utc"]
MIN_CONNECTION_SECONDS = 45 * times.MINUTE
MAX_CONNECTION_SECONDS = 240 * times.MINUTE


def build_timetable(silver_flights: DataFrame) -> DataFrame:
    """Build the timetable, deduplicating codeshares and repeats and dropping cancelled flights."""
    return (
        silver_flights.dropna(subset=DEPARTURE_KEY)
        .groupBy(*DEPARTURE_KEY)
        .agg(
            F.min("arr_scheduled_utc").alias("arrives_at"),
            F.count_if(F.col("flight_status") == "cancelled").alias("cancellations"),
        )
        .filter("cancellations = 0")
        .select(
            *DEPARTURE_KEY,
            "arrives_at",
            times.local_date("dep_scheduled_utc", "UTC").alias("travel_date"),
        )
    )


def rank_routes(departures: DataFrame) -> DataFrame:
    """Rank each airport's routes by their number of departures per day; ties share a rank."""
    route_day_key = ["dep_iata", "arr_iata", "travel_date"]
    route_window = Window.partitionBy(*route_day_key).orderBy("dep_scheduled_utc")
    wait_seconds = times.seconds_between("previous", "dep_scheduled_utc")
    rank_window = Window.partitionBy("dep_iata", "travel_date").orderBy(
        F.desc("flight_options")
    )
    return (
        departures.withColumn("previous", F.lag("dep_scheduled_utc").over(route_window))
        .groupBy(*route_day_key)
        .agg(
            F.count("*").alias("flight_options"),
            F.min("dep_scheduled_utc").alias("first_departure"),
            F.max("dep_scheduled_utc").alias("last_departure"),
            F.max(wait_seconds).alias("longest_wait_seconds"),
        )
        .withColumn("route_rank", F.rank().over(rank_window))
    )


def onward_options(
    departures: DataFrame,
    min_wait: int = MIN_CONNECTION_SECONDS,
    max_wait: int = MAX_CONNECTION_SECONDS,
) -> DataFrame:
    """Count each flight's connections at its destination, excluding flights back to its origin.

    A sweep line avoids joining arrivals to departures. Each airport's events are partitioned into
    buckets of a few hours and scanned in reverse time order: a departure adds 1 on entering the
    connection window and subtracts 1 on leaving it, so a running sum gives the count. The first
    connection is the next departure or, if that is a return flight, the next to another airport.
    """
    window_seconds = max_wait - min_wait
    bucket_seconds = max(2 * window_seconds, times.HOUR)
    departs_at = F.col("dep_scheduled_utc")
    window_start = departs_at - times.seconds_interval(window_seconds)

    def make_event(timestamp: Column, delta: int) -> Column:
        return F.struct(timestamp.alias("at"), F.lit(delta).alias("change"))

    buckets = F.sequence(
        times.time_bucket(window_start, bucket_seconds),
        times.time_bucket(departs_at, bucket_seconds),
    )
    departure_events = departures.withColumn("slice_no", F.explode(buckets)).select(
        F.col("dep_iata").alias("airport"),
        F.col("arr_iata").alias("partner"),
        "slice_no",
        F.inline(F.array(make_event(departs_at, 1), make_event(window_start, -1))),
    )
    ready_at = F.col("arrives_at") + times.seconds_interval(min_wait)
    arrival_events = departures.filter("arrives_at IS NOT NULL").withColumns(
        {
            "airport": F.col("arr_iata"),
            "partner": F.col("dep_iata"),
            "slice_no": times.time_bucket(ready_at, bucket_seconds),
            "at": ready_at,
            "change": F.lit(0),
        }
    )

    sweep_order = [F.desc("at"), F.desc("change"), "partner"]
    airport_window = Window.partitionBy("airport", "slice_no").orderBy(*sweep_order)
    route_window = Window.partitionBy("airport", "slice_no", "partner").orderBy(
        *sweep_order
    )
    is_departure = F.col("change") == 1
    nearest = F.col("nearest")
    is_other_route = nearest["partner"] != F.col("partner")
    nearest_departure = F.last(
        F.when(is_departure, F.struct("at", "partner")), ignorenulls=True
    )
    fallback_at = F.min(F.when(is_departure & is_other_route, nearest["at"])).over(
        cumulative_frame(airport_window)
    )
    option_count = F.sum("change").over(cumulative_frame(airport_window)) - F.sum(
        "change"
    ).over(cumulative_frame(route_window))
    return (
        arrival_events.unionByName(departure_events, allowMissingColumns=True)
        .withColumn("nearest", nearest_departure.over(earlier(airport_window)))
        .withColumn(
            "next_elsewhere",
            F.when(is_other_route, nearest["at"]).otherwise(fallback_at),
        )
        .withColumn("onward_options", option_count)
        .filter("change = 0")
        .selectExpr(
            *DEPARTURE_KEY,
            "arrives_at",
            "onward_options",
            "if(onward_options > 0, next_elsewhere, NULL) AS first_onward",
        )
    )


def _count_route_departures(departures: DataFrame) -> DataFrame:
    return departures.groupBy("dep_iata", "arr_iata").agg(
        F.count("*").alias("departures")
    )


def _busiest_airport(routes: DataFrame) -> Column:
    """Return the airport with the most departures as a literal, breaking ties alphabetically."""
    totals = routes.groupBy("dep_iata").agg(F.sum("departures").alias("departures"))
    busiest = totals.orderBy(F.desc("departures"), "dep_iata").first()
    return F.lit(busiest and busiest["dep_iata"]).cast("string")


def _extend_until_converged(
    journeys: DataFrame,
    add_leg: Callable[[DataFrame, int], DataFrame],
    legs_per_write: int = 1,
) -> DataFrame:
    """Extend the best journeys one leg at a time until none of them improves.

    Intermediate results are materialized to shared storage to truncate the query plan and limit
    recomputation after an executor failure.
    """
    for legs in count(1):
        journeys = add_leg(journeys, legs)
        if legs % legs_per_write == 0:
            journeys = materialize(journeys, "journeys")
            if journeys.filter(F.col("legs") == legs).isEmpty():
                return journeys


def find_fewest_legs(departures: DataFrame) -> DataFrame:
    """Find the fewest legs from the busiest airport to each airport, and the preceding stop."""
    routes = materialize(_count_route_departures(departures), "routes")
    origin = _busiest_airport(routes)
    airports = routes.select(
        F.explode(F.array("dep_iata", "arr_iata")).alias("airport")
    ).distinct()

    def add_leg(journeys: DataFrame, legs: int) -> DataFrame:
        """Run one BFS step. It reads ``journeys`` only once, so several steps can share a write."""
        join_cond = (F.col("dep_iata") == F.col("airport")) & (
            F.col("legs") == legs - 1
        )
        current = F.struct("airport", "legs", "previous_iata")
        extended = F.expr(
            f"struct(arr_iata AS airport, {legs} AS legs, dep_iata AS previous_iata)"
        )
        candidates = journeys.join(routes, join_cond, "left").select(
            F.inline(F.array(current, extended))
        )
        return first_per_key(
            candidates.dropna(subset="airport"), ["airport"], ["legs", "previous_iata"]
        )

    initial_journeys = airports.filter(F.col("airport") == origin).selectExpr(
        "airport", "0 AS legs", "CAST(NULL AS string) AS previous_iata"
    )
    best_journeys = _extend_until_converged(initial_journeys, add_leg, legs_per_write=4)
    return airports.join(best_journeys, "airport", "left").select(
        "airport", origin.alias("home_iata"), "legs", "previous_iata"
    )


def find_earliest_arrivals(
    departures: DataFrame, min_wait: int = MIN_CONNECTION_SECONDS
) -> DataFrame:
    """Find each day's earliest arrival at every airport from the busiest one, and its leg count."""
    departures = materialize(departures, "departures")
    origin = _busiest_airport(_count_route_departures(departures))
    eligible = departures.filter("arrives_at IS NOT NULL").filter(
        F.col("arr_iata") != origin
    )

    def to_journeys(flights: DataFrame, legs: int) -> DataFrame:
        return flights.selectExpr(
            "travel_date",
            "arr_iata AS airport",
            "arrives_at AS earliest_arrival",
            f"{legs} AS legs",
        )

    def add_leg(journeys: DataFrame, legs: int) -> DataFrame:
        """Extend the journeys improved by the previous leg. The first leg is already seeded."""
        ready_at = (F.col("earliest_arrival") + times.seconds_interval(min_wait)).alias(
            "ready_at"
        )
        improved = journeys.filter(F.col("legs") == legs - 1)
        frontier = improved.select(
            "travel_date", F.col("airport").alias("dep_iata"), ready_at
        )
        connections = eligible.join(frontier, ["travel_date", "dep_iata"])
        candidates = journeys.unionByName(
            to_journeys(connections.filter("dep_scheduled_utc >= ready_at"), legs)
        )
        return first_per_key(
            candidates, ["travel_date", "airport"], ["earliest_arrival", "legs"]
        )

    best_journeys = _extend_until_converged(
        to_journeys(eligible.filter(F.col("dep_iata") == origin), 1), add_leg
    )
    return best_journeys.select(
        "travel_date", "airport", origin.alias("home_iata"), "earliest_arrival", "legs"
    )
