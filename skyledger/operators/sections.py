"""Extract bulletin sections and filter them to the text relevant to a station.

Each bulletin is a single row, so none of these transformations requires a shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.arrays import evaluate_once
from skyledger.functions.text import (
    INLINE_WHITESPACE_PATTERN,
    join_lines,
    build_lines_until_pattern,
    strip,
    normalize_line_endings,
)

SHORT_TERM = "SHORT TERM"
AVIATION = "AVIATION"

# Keywords that mark a line as relevant to a station's temperature, besides its city and alias.
TEMPERATURE_KEYWORDS = (
    "BAY AREA",
    "COAST",
    "PENINSULA",
    "MARINE LAYER",
    "OFFSHORE",
    "ONSHORE",
    "FOG",
    "STRATUS",
    "TEMPERATURE",
    "WARM",
    "COOL",
)

_TEXT_COLUMNS = {SHORT_TERM: "short_term_text", AVIATION: "aviation_text"}
_NEXT_HEADING_PATTERN = rf"\.(?:[A-Z/]| {INLINE_WHITESPACE_PATTERN}*+\S)"
_BLOCK_HEADER_PATTERN = r"\A[A-Za-z0-9 /.-]+\.\.\.\z"


def extract_section(text: Column | str, name: str) -> Column:
    """Extract the first section headed ``.NAME`` or ``NAME``, up to the next heading.

    The result is an empty string if the section is missing.
    """
    escaped_name = re.escape(name)
    heading_pattern = rf"(?imd)^{INLINE_WHITESPACE_PATTERN}*+(?:\.{escaped_name}.*+|{escaped_name}{INLINE_WHITESPACE_PATTERN}*+$)"
    return strip(
        normalize_line_endings(
            F.regexp_extract(
                text,
                heading_pattern + build_lines_until_pattern(_NEXT_HEADING_PATTERN),
                0,
            )
        )
    )


def section_rows(
    bulletins: DataFrame, names: Sequence[str] = (SHORT_TERM, AVIATION)
) -> DataFrame:
    """Explode bulletins into one row per bulletin and section name."""
    section_map = F.create_map(
        *[
            part
            for name in names
            for part in (F.lit(name), extract_section("body", name))
        ]
    )
    return bulletins.select(
        "bulletin_path", F.explode(section_map).alias("section_name", "section_text")
    )


def with_sections(bulletins: DataFrame, *names: str) -> DataFrame:
    """Replace ``body`` with ``short_term_text``, ``aviation_text`` or both."""
    for name in names:
        bulletins = bulletins.withColumn(
            _TEXT_COLUMNS[name], evaluate_once(extract_section("body", name))
        )
    return bulletins.drop("body")


def filter_short_term(
    bulletins: DataFrame, keywords: Sequence[str] = TEMPERATURE_KEYWORDS
) -> DataFrame:
    """Add ``short_term_filtered`` and the ``matched_lines`` count.

    A line matches if it contains a keyword or the row's ``city`` or ``alias``, ignoring case.
    Falls back to the whole section if no line matches.
    """
    keyword_pattern = "|".join(re.escape(word.upper()) for word in keywords) or "(?!)"

    def is_relevant(_: Column, pos: Column) -> Column:
        line = F.col("upper_lines")[pos]
        mentions_station = line.contains(F.upper("city")) | line.contains(
            F.col("alias")
        )
        return line.rlike(keyword_pattern) | mentions_station

    text = F.col("short_term_text")
    match_count = F.size("relevant")
    filtered_text = F.when(match_count > 0, join_lines("relevant")).otherwise(text)
    return (
        bulletins.withColumn("upper_lines", evaluate_once(F.split(F.upper(text), "\n")))
        .withColumn(
            "relevant", evaluate_once(F.filter(F.split(text, "\n"), is_relevant))
        )
        .withColumns(
            {"matched_lines": match_count, "short_term_filtered": filtered_text}
        )
        .drop("upper_lines", "relevant")
    )


def _is_block_header(line: Column) -> Column:
    stripped, alias = strip(line), F.col("alias")
    upper_line = F.upper(stripped)
    is_vicinity_header = upper_line.startswith(F.concat(F.lit("VICINITY OF "), alias))
    is_upper_or_has_alias = ~stripped.rlike("[a-z]") | upper_line.contains(alias)
    return is_vicinity_header | (
        stripped.rlike(_BLOCK_HEADER_PATTERN) & is_upper_or_has_alias
    )


def _split_blocks(lines: Column, start_positions: Column) -> Column:
    """Split ``lines`` into text blocks, one beginning at each of the ``start_positions``."""

    def extract_block(start: Column, index: Column) -> Column:
        end = F.coalesce(F.get(start_positions, index + 1), F.size(lines))
        return join_lines(F.slice(lines, start + 1, end - start))

    return F.transform(start_positions, extract_block)


def _mentions_station(block: Column) -> Column:
    text, alias = F.upper(block), F.col("alias")
    return (
        F.substring_index(text, "\n", 1).contains(alias)
        | text.contains(F.col("station_id"))
        | text.contains(F.concat(alias, F.lit(" BRIDGE APPROACH")))
        | text.contains(F.concat(F.lit("VICINITY OF "), alias))
    )


def filter_aviation(bulletins: DataFrame) -> DataFrame:
    """Add ``aviation_filtered`` and the ``method`` used to produce it.

    The first method that matches is used: ``blocks`` keeps the subsections about the row's station,
    ``lines`` keeps the lines that mention its alias or a bridge approach, and ``whole`` keeps the
    entire section.
    """
    text = F.col("aviation_text")
    lines = F.col("lines")
    is_header = F.col("is_header")

    def normalize_line(line: Column, header_flag: Column) -> Column:
        return F.when(header_flag | (strip(line) == ""), strip(line)).otherwise(line)

    def mentions_station(line: Column) -> Column:
        return F.upper(line).contains(F.col("alias")) | line.rlike(
            "(?i)BRIDGE APPROACH"
        )

    start_positions = F.array_compact(
        F.transform(is_header, lambda header_flag, pos: F.when(header_flag, pos))
    )
    blocks = _split_blocks(F.col("tidy_lines"), F.col("starts"))
    has_blocks = F.size("blocks") > 0
    has_lines = F.exists(lines, mentions_station)
    method = F.when(has_blocks, "blocks").when(has_lines, "lines").otherwise("whole")
    filtered_text = (
        F.when(has_blocks, F.array_join("blocks", "\n\n"))
        .when(has_lines, join_lines(F.filter(lines, mentions_station)))
        .otherwise(text)
    )
    return (
        bulletins.withColumn("lines", F.split(text, "\n"))
        .withColumn("is_header", evaluate_once(F.transform(lines, _is_block_header)))
        .withColumns(
            {
                "tidy_lines": F.zip_with(lines, is_header, normalize_line),
                "starts": start_positions,
            }
        )
        .withColumn("blocks", evaluate_once(F.filter(blocks, _mentions_station)))
        .withColumns({"method": method, "aviation_filtered": filtered_text})
        .drop("lines", "is_header", "tidy_lines", "starts", "blocks")
    )


def with_wind_flow(bulletins: DataFrame) -> DataFrame:
    """Add the ``flow`` mentioned in the short-term section: offshore, onshore, mixed or neither."""
    is_offshore = F.col("short_term_text").rlike("(?i)offshore")
    is_onshore = F.col("short_term_text").rlike("(?i)onshore")
    flow = (
        F.when(is_offshore & is_onshore, "mixed")
        .when(is_offshore, "offshore")
        .when(is_onshore, "onshore")
    )
    return with_sections(bulletins, SHORT_TERM).withColumn(
        "flow", flow.otherwise("neither")
    )
