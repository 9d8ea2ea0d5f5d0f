"""Tests for the forecast pipeline. All model replies, the endpoint and its token are fake."""

import io
import json
import urllib.error
import urllib.request
from types import SimpleNamespace

import pytest

from skyledger.jobs import forecasts as jobs
from skyledger.plans import forecasts
from skyledger.sources.hosted_model import TOKEN_ENV_VAR, HostedModel
from tests.support import (
    WEST,
    make_climate_page,
    contract,
    make_market_fetch,
    make_lake_file,
    rows,
    parse_utc,
    values,
)

FIRST = f"raw/bulletin/{WEST}/1.txt"
SECOND = f"raw/bulletin/{WEST}/2.txt"
BULLETIN_TEMPLATE = (
    "{clock} PDT Mon Mar 23 2026\n.SHORT TERM...\nFog.\n.AVIATION...\nCalm."
)


@pytest.fixture
def desk(data):
    """Seed the inputs with one bulletin and market fetches from before and after it was stored."""
    low = contract(
        "low", cap=60, yes_sub_title="59° or below", last_price_dollars="0.28"
    )
    high = contract("high", floor=59, yes_sub_title="60° or above")
    data.add(
        "lake_files",
        make_lake_file(
            FIRST, BULLETIN_TEMPLATE.format(clock="900 AM"), "2026-03-23 16:05"
        ),
    )
    data.add(
        "market_events",
        make_market_fetch(1, "2026-03-21 15:00", "26MAR23", low, high),
        make_market_fetch(2, "2026-03-24 15:00", "26MAR23", contract("later")),
        make_market_fetch(3, "2026-03-23 16:05", "26MAR25"),
        make_market_fetch(4, "2026-03-23 15:00", "26MAR26", low),
    )
    return data


def answer(*entries, **overrides):
    field_names = ("ticker", "probability_pct", "yes_fair_value_cents")
    markets = [
        dict(zip(field_names, (*entry, entry[-1])))
        for entry in entries or [("low", 31), ("high", 69)]
    ]
    payload = {
        "target_event_date": "2026-03-23",
        "estimated_max_temp_f": 61.9,
        "estimated_range_f": {"low": 58, "high": 63},
        "physical_reasoning": " Fog lifts late.\n",
        "markets": markets,
    }
    return json.dumps(payload | overrides)


def reply(reply_id, text, bulletin_path=FIRST, at="2026-03-23 16:10"):
    return dict(
        reply_id=reply_id,
        bulletin_path=bulletin_path,
        replied_at=parse_utc(at),
        reply_text=text,
    )


def test_forecast_inputs_use_data_as_of_bulletin_storage_time(spark, desk):
    desk.add(
        "lake_files",
        make_lake_file(
            SECOND, BULLETIN_TEMPLATE.format(clock="900 AM"), "2026-03-20 00:00"
        ),
        make_lake_file(
            f"raw/bulletin/{WEST}/3.txt",
            BULLETIN_TEMPLATE.format(clock="900 AM").replace(".AVI", ""),
        ),
        make_lake_file(
            "raw/bulletin/QZZZZ/4.txt", BULLETIN_TEMPLATE.format(clock="900 AM")
        ),
    )
    accepted, *rejected = (
        forecasts.forecast_inputs(spark, desk).orderBy("bulletin_path").collect()
    )
    assert (accepted.candidate_dates, accepted.contract_count) == (
        "2026-03-23,2026-03-25",
        2,
    )
    assert accepted.weekday_map.startswith("monday=2026-03-23,tuesday=2026-03-24,")
    for substring in ("Fog.", "Calm.", accepted.weekday_map, '"mid_cents":28'):
        assert substring in accepted.model_input
    assert [row.reject_reason for row in rejected] == [
        "no_market",
        "no_aviation",
        "unknown_station",
    ]
    assert all(set(row[2:]) == {None} for row in rejected)


def test_reject_reason_is_first_failed_validation(spark, desk, output):
    inverted_range = {"low": 9, "high": 1}
    cases = {
        answer(("low", 31.9, 31), ("high", 69)): (None, ""),
        answer(
            ("low", 110), ("high", -5), ("high", -5), estimated_range_f=inverted_range
        ): (
            None,
            "repeated_ticker,percent_range,inverted_range",
        ),
        f"```json\n{answer()}\n```": ("bad_json", None),
        f"{answer()} Good luck!": ("bad_json", None),
        answer(estimated_max_temp_f="61"): ("missing_key", None),
        answer(target_event_date="2026-03-26"): ("bad_date", None),
        answer(("later", 50), ("low", 1, 2)): ("unknown_ticker", None),
        answer(("low", 1, 2), ("later", 50)): ("value_mismatch", None),
        answer(("low", 100)): ("missing_ticker", None),
        answer(("low", 30), ("high", 69)): ("bad_total", None),
        answer(target_event_date="2026-03-25", markets=[]): ("bad_total", None),
        answer(estimated_range_f={"low": 58}): ("bad_range", None),
    }
    desk.add(
        "forecast_replies",
        *[reply(n, text) for n, text in enumerate(cases)],
        reply(99, None, SECOND),
    )
    results = rows(
        jobs.validate_forecasts(spark, desk, output),
        "reply_id",
        "reject_reason",
        "warnings",
    )
    assert [result[1:] for result in results] == [*cases.values(), ("no_input", None)]
    assert spark.read.parquet(f"{output}/quarantine/replies").count() == len(cases) - 1


def test_incremental_run_adds_new_recommendations_and_preserves_existing(
    spark, desk, output
):
    desk.add(
        "forecast_replies",
        reply(1, answer(("low", 1), ("high", 99))),
        reply(2, answer()),
        reply(3, "{}"),
    )
    first_run = rows(
        jobs.bulletin_recommendations(spark, desk, output),
        "reply_id",
        "market_lines",
        "run_time",
    )
    assert first_run[0][:2] == (
        2,
        "60° or above: AI 69¢ | Mkt N/A¢\n59° or below: AI 31¢ | Mkt 28¢",
    )

    desk.add(
        "lake_files",
        make_lake_file(
            SECOND, BULLETIN_TEMPLATE.format(clock="200 PM"), "2026-03-23 21:05"
        ),
        make_lake_file(f"raw/bulletin/{WEST}/3.txt", "", "2026-03-23 21:05"),
    )
    desk.add(
        "forecast_replies",
        reply(4, answer(("low", 10), ("low", 10), ("high", 80)), SECOND),
    )
    stored_df = jobs.bulletin_recommendations(
        spark, desk, output, stored_after=parse_utc("2026-03-23 17:00")
    )
    existing_row, new_row = rows(stored_df, "reply_id", "market_lines", "run_time")
    assert ([existing_row], new_row[0]) == (first_run, 4)
    assert values(
        spark.read.parquet(f"{output}/quarantine/bulletins"), "reject_reason"
    ) == ["no_time"]
    assert values(
        spark.read.parquet(f"{output}/quarantine/bulletin_replies"), "reply_id"
    ) == [3]
    audit_df = spark.read.parquet(f"{output}/recommendations")
    assert values(audit_df, "short_term_text") == [".SHORT TERM...\nFog."] * 2
    assert rows(
        forecasts.forecast_revisions(spark, desk), "revision_pos", "mass_moved_pct"
    ) == [
        (0, None),
        (1, 11.0),
    ]


def test_late_reply_is_processed_and_orphan_reply_is_quarantined(spark, desk, output):
    assert jobs.bulletin_recommendations(spark, desk, output).isEmpty()
    late_time = "2026-03-24 09:00"
    desk.add(
        "forecast_replies",
        reply(1, answer(), at=late_time),
        reply(2, answer(), "unknown", late_time),
    )
    stored_df = jobs.bulletin_recommendations(
        spark, desk, output, stored_after=parse_utc("2026-03-24")
    )
    assert values(stored_df, "reply_id") == [1]
    quarantined_df = spark.read.parquet(f"{output}/quarantine/bulletin_replies")
    assert rows(quarantined_df, "reply_id", "reject_reason") == [(2, "no_input")]


def test_candidate_markets_cover_three_days_as_of_bulletin_storage_time(spark, desk):
    desk.add(
        "market_events",
        make_market_fetch(0, "2026-03-21 15:00", "26MAR23", contract("loses the tie")),
    )
    candidates_df = forecasts.candidate_markets(spark, desk)
    assert rows(
        candidates_df,
        "day(event_date)",
        "fetch_id",
        "contract_pos",
        "label",
        "mid_cents",
    ) == [
        (23, 1, 0, "59° or below", 28),
        (23, 1, 1, "60° or above", None),
        (25, 3, None, None, None),
    ]


def test_priced_entries_sort_by_floor_with_nulls_last_and_stable_ties(spark, desk):
    desk.add(
        "forecast_replies", reply(1, answer(("low", 110.9), ("low", -15), ("high", 5)))
    )
    columns = [
        "display_pos",
        "entry_pos",
        "yes_fair_value_cents",
        "no_fair_value_cents",
        "mid_cents",
    ]
    assert rows(forecasts.price_forecasts(spark, desk), *columns) == [
        (0, 2, 5, 95, None),
        (1, 0, 110, -10, 28),
        (2, 1, -15, 115, 28),
    ]


def test_skill_scores_use_inclusive_range_and_market_price_baseline(spark, desk):
    low = contract("low", cap=60, last_price_dollars="0.40", result="no")
    high = contract("high", floor=59, last_price_dollars="0.50", result="yes")
    desk.add(
        "market_events",
        *[
            make_market_fetch(n, f"2026-03-{n} 15:00", "26MAR23", low, high)
            for n in (22, 25)
        ],
    )
    desk.add(
        "forecast_replies",
        reply(1, answer()),
        reply(2, answer(("low", 30), ("high", 70))),
    )
    desk.add("scraped_pages", make_climate_page(1, day=23, high=63))
    (score,) = forecasts.forecast_skill_scores(spark, desk).collect()
    assert tuple(score) == (
        None,
        0,
        1,
        1,
        2.0,
        1,
        1,
        pytest.approx(0.18),
        pytest.approx(0.41),
    )


def test_missing_model_endpoint_raises(spark, desk):
    with pytest.raises(ValueError, match="spark.skyledger.model.url"):
        jobs.bulletin_model_forecasts(spark, desk)


def test_rerun_retries_only_failed_requests(spark, desk, output):
    def raise_connection_error(prompt):
        raise ConnectionError("no route")

    def run_job(ask):
        return jobs.bulletin_model_forecasts(
            spark, desk, output, SimpleNamespace(name="stand-in", ask=ask)
        )

    def read_errors():
        return values(spark.read.parquet(f"{output}/errors/model_requests"), "error")

    assert run_job(raise_connection_error).isEmpty()
    assert read_errors() == ["ConnectionError: no route"]
    reply_text = answer()
    run_job(lambda prompt: reply_text)
    assert values(run_job(raise_connection_error), "probability_pct") == [31, 69]
    assert read_errors() == []


def test_hosted_model_retries_transient_errors_but_not_auth_errors(monkeypatch):
    statuses, requests = [429, 503, 200, 401], []

    def fake_urlopen(request, timeout):
        requests.append(request)
        if (status := statuses.pop(0)) != 200:
            raise urllib.error.HTTPError(request.full_url, status, "", None, None)
        return io.BytesIO(b'{"choices": [{"message": {"content": "{}"}}]}')

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    monkeypatch.setenv(TOKEN_ENV_VAR, "made-up-token")
    model = HostedModel("https://model.example/chat", "reader", first_pause_seconds=0)
    assert model.ask("How warm?") == "{}"
    assert requests[0].get_header("Authorization") == "Bearer made-up-token"
    assert json.loads(requests[0].data)["messages"][0]["content"] == "How warm?"
    with pytest.raises(urllib.error.HTTPError):
        model.ask("How warm?")
    assert len(requests) == 4
