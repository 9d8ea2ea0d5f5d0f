from datetime import date

import pytest

from skyledger.jobs import climate
from skyledger.plans import texts
from tests.support import EAST, WEST, make_lake_file, page, rows, parse_utc, values

# Synthetic forecast bulletin and climate report.
BULLETIN_TEXT = """FXUS66 KQWO 232320
AFDQWO
420 PM PDT Mon Mar 23 2026

.SHORT TERM...
Fog clears by noon.
.25 inch of rain inland.
Dry near PEÑA COVE.

.AVIATION...
VFR at most terminals.
  Vicinity of WEST...Breeze after 21Z.
INNER HARBOR...
Low ceilings overnight.
"""
REPORT_TEMPLATE = """CLIMATE REPORT
{issued}
...CLIMATE SUMMARY FOR MARCH {day} 2026...
{note}
TEMPERATURE (F)
 MAXIMUM  {high}  256 PM
 MINIMUM\t-3.5\t12:05 am
 AVERAGE  MM
PRECIPITATION (IN)
 YESTERDAY  T
WEATHER CONDITIONS
 LIGHT RAIN
SUNRISE AND SUNSET
 SUNSET   610 PM
$$
 MAXIMUM  1
"""


def add_bulletins(data, *bodies):
    files = [
        make_lake_file(f"raw/bulletin/{WEST}/{n}.txt", body)
        for n, body in enumerate(bodies)
    ]
    data.add(
        "lake_files",
        *files,
        make_lake_file(f"raw/bulletin/{WEST}/latest.txt", "marker"),
    )


def report(
    page_id,
    at="2026-03-24 09:15",
    issued="130 AM PDT TUE MAR 24 2026",
    day=23,
    high="74R",
    note="",
    **overrides,
):
    text = REPORT_TEMPLATE.format(issued=issued, day=day, high=high, note=note)
    return page(page_id, "CLI", f"<PRE>{text}</PRE>", at, **overrides)


def make_preliminary_report(page_id, at):
    return report(
        page_id,
        at,
        "520 PM PDT MON MAR 23 2026",
        note="Valid today as of 0500 PM local time",
    )


def test_cleaning_extracts_bulletin_text_and_rejects_invalid_pages(spark, data):
    script = "<SCRIPT>\nFXUS00 KAAA 000000\n</script>"
    product = (
        "FXUS66 KQWO 232320 <BR/>AFD<b>QWO</b>\r\n\n\n\n&amp;lt;5&nbsp;kt &deg;</p >"
    )
    data.add(
        "scraped_pages",
        page(1, "AFD", f"{script}menu\n{product} Visit us at www.example.org\nfooter"),
        page(2, "AFD", product, source_key=EAST),
        page(3, "AFD", script),
        page(4, "AFD", None),
    )
    cleaned_df = texts.clean_bulletin_pages(spark, data)
    assert rows(cleaned_df, "page_id", "bulletin_text", "reject_reason") == [
        (1, "FXUS66 KQWO 232320\nAFDQWO\n\n\n<5 kt &deg;\n", None),
        (2, None, "no_marker"),
        (3, None, "no_header"),
        (4, None, "no_header"),
    ]


def test_issue_time_parsing_infers_dst_from_date_and_rejects_invalid_times(spark, data):
    cases = {
        BULLETIN_TEXT: (parse_utc("2026-03-23 23:20"), None),
        " 1205  am pdt thu jan 1 2026\r\n": (parse_utc("2026-01-01 08:05"), None),
        "130 AM EST Sun Nov 1 2026": (parse_utc("2026-11-01 05:30"), None),
        "130 AM AKST Sun Nov 1 2026\n130 AM EST Sun Nov 1 2026": (None, "bad_time"),
        "130 AM EST Mon Feb 30 2026": (None, "bad_time"),
        "Issued 130 AM EST Sun Nov 1 2026": (None, "no_time"),
    }
    add_bulletins(data, *cases)
    scanned = rows(
        texts.scan_bulletins(spark, data), "bulletin_path", "issued_at", "reject_reason"
    )
    assert [row[1:] for row in scanned] == list(cases.values())


def test_sections_are_filtered_by_station_relevance_with_fallbacks(spark, data):
    add_bulletins(
        data,
        BULLETIN_TEXT,
        "short term\nQuiet.\n.Aviation\nbridge approach clear\nCalm.",
        "Aviation\nCalm.",
    )
    assert rows(
        texts.short_term_relevant_lines(spark, data), "matched_lines", "filtered_text"
    ) == [
        (0, "short term\nQuiet."),
        (2, "Fog clears by noon.\nDry near PEÑA COVE."),
    ]
    assert rows(
        texts.aviation_station_blocks(spark, data), "method", "filtered_text"
    ) == [
        ("blocks", "Vicinity of WEST...Breeze after 21Z."),
        ("lines", "bridge approach clear"),
        ("whole", "Aviation\nCalm."),
    ]


def test_long_bulletins_are_not_truncated(spark, data):
    body = BULLETIN_TEXT.replace(
        "Fog clears by noon.", "Quiet.\n" * 50_000 + "Fog at last."
    )
    add_bulletins(data, body)
    data.add("scraped_pages", page(1, "AFD", body))
    assert values(texts.clean_bulletin_pages(spark, data), "length(bulletin_text)") == [
        len(body)
    ]
    assert values(
        texts.short_term_relevant_lines(spark, data), "left(filtered_text, 12)"
    ) == ["Fog at last."]


def test_report_text_uses_first_pre_element_or_falls_back_to_all_text_nodes(
    spark, data
):
    data.add(
        "scraped_pages",
        page(1, "CLI", "menu<pre id=x> A &amp;lt; <b>B</b></pre><pre>C</pre>"),
        page(2, "CLI", "A <style>p {}</style>B&nbsp;<pre>open"),
        page(3, "CLI", None),
    )
    assert rows(
        texts.climate_report_bodies(spark, data), "page_id", "has_pre", "report_text"
    ) == [
        (1, True, "A &lt; \nB\n"),
        (2, False, "A\nB\xa0\nopen\n"),
        (3, False, None),
    ]


def test_climate_values_include_codes_and_24_hour_times(spark, data):
    data.add("scraped_pages", report(1))
    assert rows(
        texts.climate_values(spark, data), "label", "value", "code", "clock_time"
    ) == [
        ("AVERAGE", None, "MM", None),
        ("LIGHT RAIN", None, None, None),
        ("MAXIMUM", 74.0, "R", "14:56"),
        ("MINIMUM", -3.5, None, "00:05"),
        ("SUNSET", None, None, "18:10"),
        ("YESTERDAY", None, "T", None),
    ]


def test_full_document_nests_the_canonical_report(spark, data):
    data.add("scraped_pages", report(1), make_preliminary_report(2, "2026-03-24 01:00"))
    (document,) = texts.climate_full_documents(spark, data).collect()
    assert (document.page_id, document.summary_date) == (1, date(2026, 3, 23))
    assert document.temperature.maximum == (74.0, "R", "14:56")
    assert document.precipitation.day.code == "T"
    assert document.sunrise_sunset.sunset.clock_time == "18:10"
    assert document.weather_conditions == ["LIGHT RAIN"]
    assert document.snowfall.day is None


def test_backfill_keeps_latest_issued_report_and_never_overwrites(spark, data, output):
    data.add(
        "scraped_pages",
        make_preliminary_report(1, "2026-03-24 01:00"),
        report(2, high="70", version_no=2),
        report(3),
        report(4, "2026-03-25 09:15", day=32),
    )
    stored_df = climate.climate_report_backfill(spark, data, output)
    assert rows(
        stored_df, "page_id", "max_temp_f", "max_temp_code", "is_finalized"
    ) == [(3, 74.0, "R", True)]
    assert values(
        spark.read.parquet(f"{output}/errors/unreadable_climate_pages"), "page_id"
    ) == [4]
    assert values(
        spark.read.parquet(f"{output}/errors/failed_climate_runs"), "fetched_at"
    ) == [parse_utc("2026-03-25 09:15")]

    data.add("scraped_pages", report(5, issued="900 AM PDT TUE MAR 24 2026"))
    assert (
        climate.climate_report_backfill(spark, data, output).inputFiles()
        == stored_df.inputFiles()
    )


def test_daily_sync_is_first_write_wins_across_runs(spark, data, output):
    data.add(
        "scraped_pages",
        page(1, "CLI", None, "2026-03-24 07:05"),
        make_preliminary_report(2, "2026-03-24 07:30"),
    )
    climate.climate_report_daily_sync(spark, data, output)
    data.add(
        "scraped_pages",
        report(3),
        page(4, "CLI", None, "2026-03-24 12:00"),
        report(5, "2026-03-26 09:15", day=24),
        report(6, "2026-03-26 09:15", day=25),
    )
    runs = rows(
        climate.climate_report_daily_sync(spark, data, output),
        "fetched_at",
        "status",
        "stored_page_id",
        "is_preliminary",
    )
    assert [run[1:] for run in runs] == [
        ("failed", None, None),
        ("written", 2, True),
        ("skipped", 2, True),
        ("failed", 2, True),
        ("written", 6, False),
    ]


def test_error_reports_persist_across_runs_and_failed_runs_clear_on_recovery(
    spark, data, output
):
    def sync_and_get_error_days(*pages):
        data.add("scraped_pages", *pages)
        climate.climate_report_daily_sync(spark, data, output)
        return [
            values(spark.read.parquet(f"{output}/errors/{name}"), "day(fetched_at)")
            for name in ("unreadable_climate_pages", "failed_climate_runs")
        ]

    assert sync_and_get_error_days(page(1, "CLI", None, "2026-03-24 09:15")) == [
        [24],
        [24],
    ]
    assert sync_and_get_error_days() == [[24], [24]]
    assert sync_and_get_error_days(page(2, "CLI", None, "2026-03-25 09:15")) == [
        [24, 25],
        [24, 25],
    ]
    assert sync_and_get_error_days(
        report(3), report(4, "2026-03-25 09:15", day=24)
    ) == [[24, 25], []]


def test_unknown_sync_mode_raises_value_error(spark, data):
    with pytest.raises(ValueError, match="weekly"):
        climate.sync_climate_reports(spark, data, mode="weekly")
