"""Test that every query expressible in SQL matches its reference SQL definition."""

import pytest

from skyledger.cli import get_available_queries
from skyledger.definitions import definition, is_defined
from tests.support import assert_matches_reference_sql, connect_duckdb, rows

QUERIES = get_available_queries()

RUN_HISTORY_SQL = """
    WITH polled AS (
        SELECT station_id AS icao_id, obs_time, temp_c, 'zzz' AS file_path,
               row_number() OVER (ORDER BY i.polled_at, poll_id, record_id) AS rec_no
        FROM ingested i JOIN stations USING (station_id)
        WHERE starts_with(record_id, station_id || '|')
            AND timezone(tz, timezone('UTC', polled_at))::DATE <= $day
    )
    FROM stored UNION ALL BY NAME (SELECT *, record_pos AS rec_no FROM landed)
    UNION ALL BY NAME FROM polled"""


@pytest.mark.parametrize("name", list(filter(is_defined, QUERIES)))
def test_query_matches_reference_sql(spark, sample_tables, name):
    result = QUERIES[name](spark, str(sample_tables))
    assert_matches_reference_sql(result, name, sample_tables)


@pytest.mark.parametrize(
    "name",
    ["sensor_minutes", "scan_sensor_snapshots", "scan_bulletins", "observation_briefs"],
)
def test_results_do_not_depend_on_session_settings(spark, small_tables, name):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "America/Chicago")
    session.conf.set("spark.sql.ansi.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    assert_matches_reference_sql(
        QUERIES[name](session, str(small_tables)), name, small_tables
    )


def test_daily_lookup_matches_model_as_of_that_day(spark, small_tables):
    lookup = QUERIES["polls_to_market_lookup"](spark, str(small_tables))
    columns = "station_id hour_local bucket_id avg_remaining p25 median p75 hist_samples".split()
    actual = set(rows(lookup, "event_date", *columns))
    assert len({row[0] for row in actual}) > 1
    with connect_duckdb(small_tables) as connection:
        connection.execute(
            "CREATE TABLE stored AS FROM observations; DROP VIEW observations"
        )
        connection.execute(
            f"CREATE TABLE ingested AS {definition('metar_incremental_ingest')}"
        )
        connection.execute(
            f"CREATE TABLE landed AS {definition('scan_observation_files')}"
        )
        for day, station in {row[:2] for row in actual}:
            connection.execute(
                f"CREATE OR REPLACE TABLE observations AS {RUN_HISTORY_SQL}",
                {"day": day},
            )
            model = (
                connection.sql(definition("blended_rise_model"))
                .select(*columns)
                .fetchall()
            )
            expected = {(day, *row) for row in model if row[0] == station}
            assert {row for row in actual if row[:2] == (day, station)} == expected
