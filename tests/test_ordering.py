"""Compare sliced operators with plain Python loops on data with ties, nulls, gaps and a hot key."""

import random
from collections import Counter
from datetime import timedelta
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from skyledger.functions.times import HOUR, time_bucket
from skyledger.operators import ordering
from tests.support import rows, parse_utc

START = parse_utc("2026-11-01 00:00")


def make_random_events(seed, count):
    rng = random.Random(seed)
    return [
        (
            rng.choice("aaabc"),
            START + timedelta(minutes=30 * rng.randrange(250)),
            event_id,
            rng.choice([None, *range(-3, 9)]),
        )
        for event_id in range(count)
    ]


def make_events_df(spark, events):
    return spark.createDataFrame(events, "key string, at timestamp, id int, value int")


def group_by_key(events):
    return [
        list(group) for _, group in groupby(sorted(events), key=lambda event: event[0])
    ]


def test_range_slice_id_preserves_order_and_splits_identical_timestamps(spark):
    events_df = make_events_df(
        spark, [("a", START, event_id, None) for event_id in range(3000)]
    )
    sliced_df = events_df.withColumn(
        "slice_no", ordering.range_slice_id(events_df, ["at", "id"])
    )
    slice_ids = [slice_id for _, slice_id in rows(sliced_df, "id", "slice_no")]
    assert slice_ids == sorted(slice_ids)
    assert max(Counter(slice_ids).values()) < len(slice_ids) / 5


def test_previous_row_is_found_across_slices(spark):
    events = make_random_events(1, 300)
    result = ordering.with_previous(
        make_events_df(spark, events),
        ["key"],
        ["at", "id"],
        time_bucket("at", 3 * HOUR),
        ["id"],
    )
    expected = [
        (event[2], previous and previous[2])
        for group in group_by_key(events)
        for previous, event in zip([None, *group], group)
    ]
    assert rows(result, "id", "previous.id") == sorted(expected)


def test_running_totals_accumulate_across_slices(spark):
    events = make_random_events(2, 300)
    aggregations = {
        name: (fn, F.col("value"))
        for name, fn in dict(high=F.max, low=F.min, total=F.sum).items()
    }
    result = ordering.with_running_totals(
        make_events_df(spark, events),
        ["key"],
        ["at", "id"],
        time_bucket("at", HOUR),
        aggregations,
    )
    expected = []
    for group in group_by_key(events):
        for position, event in enumerate(group):
            seen = [value for *_, value in group[: position + 1] if value is not None]
            expected.append(
                (event[2], *([max(seen), min(seen), sum(seen)] if seen else [None] * 3))
            )
    assert rows(result, "id", "high", "low", "total") == sorted(expected)


@pytest.mark.parametrize("max_age", [HOUR, 5 * HOUR, None])
def test_asof_join_matches_latest_row_within_max_age(spark, max_age):
    probes = [*make_random_events(3, 200), ("without history", START, 200, None)]
    history = [event for event in make_random_events(4, 60) if event[1].day != 3]
    join_args = (
        make_events_df(spark, probes),
        make_events_df(spark, history),
        ["key"],
        "at",
        ["at", "id"],
    )
    result = (
        ordering.asof_join_within(*join_args, max_age)
        if max_age
        else ordering.asof_join(*join_args)
    )
    expected = []
    for key, probe_ts, probe_id, _ in probes:
        tolerance = timedelta(seconds=max_age) if max_age else timedelta.max
        matches = [
            event
            for event in history
            if event[0] == key and timedelta() <= probe_ts - event[1] <= tolerance
        ]
        expected.append((probe_id, max(matches)[2] if matches else None))
    assert rows(result, "id", "match.id") == expected
