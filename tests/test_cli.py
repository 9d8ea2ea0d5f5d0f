import pytest

from skyledger import cli
from tests.support import contract, make_market_fetch, values


def test_query_runs_with_options_and_saves_result(spark, data, output, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    data.add(
        "market_events",
        *[
            make_market_fetch(
                day, "2026-03-20 15:00", f"26MAR{day}", contract(f"day {day}")
            )
            for day in (20, 21)
        ],
    )
    cli.main(
        [
            "current_day_contracts",
            "--data-dir",
            str(data),
            "--now",
            "2026-03-21T12:00",
            "--save",
            output,
        ]
    )
    assert values(spark.read.parquet(output), "market_ticker") == ["day 21"]


def test_query_rejects_unsupported_options(capsys):
    with pytest.raises(SystemExit):
        cli.main(["clean_observations", "--data-dir", "x", "--every", "5 minutes"])
    assert "--every" in capsys.readouterr().err


def test_boolean_flag_takes_no_value():
    command = ["sensor_snapshot_ingest", "--data-dir", "x", "--output-dir", "y"]
    assert cli.build_parser().parse_args([*command, "--resume"]).resume is True
    assert "resume" not in cli.build_parser().parse_args(command)


def test_help_describes_every_query():
    help_text = cli.build_parser().format_help()
    assert all(name in help_text for name in cli.get_available_queries())
