"""Text helpers. Whitespace means ASCII whitespace, and lines end with LF or CRLF."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITESPACE = " \t\n\r\x0b\x0c"
INLINE_WHITESPACE_PATTERN = r"[ \t\r\x0B\f]"
NOT_AVAILABLE = "N/A"


def build_line_pattern(*words: str) -> str:
    """Build a regex for a line containing only ``words``, with any spacing. Requires ``(?md)``."""
    words_pattern = f"{INLINE_WHITESPACE_PATTERN}++".join(words)
    return (
        f"^{INLINE_WHITESPACE_PATTERN}*+{words_pattern}{INLINE_WHITESPACE_PATTERN}*+$"
    )


def build_lines_until_pattern(stop_pattern: str) -> str:
    """Build a regex for all following lines until one starts with ``stop_pattern``.

    Requires ``(?d)``. The regex never backtracks, so it matches text of any length in a single
    pass without overflowing the stack.
    """
    return rf"(?:\n(?!{INLINE_WHITESPACE_PATTERN}*+{stop_pattern}).*+)*+"


def strip(text: Column | str) -> Column:
    """Strip leading and trailing whitespace; Spark's ``trim`` would leave tabs and newlines."""
    return F.btrim(text, F.lit(WHITESPACE))


def strip_trailing_whitespace(text: Column | str) -> Column:
    """Strip trailing whitespace from every line."""
    return F.regexp_replace(
        text,
        rf"(?<!{INLINE_WHITESPACE_PATTERN}){INLINE_WHITESPACE_PATTERN}++(?=\n|\z)",
        "",
    )


def replace_all(text: Column | str, replacements: dict[str, str]) -> Column:
    """Apply literal replacements in order."""
    for old, new in replacements.items():
        text = F.replace(text, F.lit(old), F.lit(new))
    return text


def normalize_line_endings(text: Column | str) -> Column:
    """Convert CRLF to LF."""
    return replace_all(text, {"\r\n": "\n"})


def join_lines(lines: Column | str, separator: str = "\n") -> Column:
    """Join an array of lines and strip surrounding whitespace from the result."""
    return strip(F.array_join(lines, separator))


def null_if_empty(text: Column | str) -> Column:
    """Replace the empty string with null."""
    return F.nullif(text, F.lit(""))


def regexp_extract_or_null(text: Column | str, pattern: str, group: int = 1) -> Column:
    """Extract a group from the first match; null if there is no match or the group is empty."""
    return null_if_empty(F.regexp_extract(text, pattern, group))


def path_segment(path: Column | str, index: int) -> Column:
    """Return the segment of a slash-separated path at the zero-based ``index``, or null."""
    return F.get(F.split(path, "/"), index)


def format_or_na(value: Column | str) -> Column:
    """Format a value as a string for display, using ``N/A`` for null."""
    value = F.col(value) if isinstance(value, str) else value
    return F.coalesce(value.cast("string"), F.lit(NOT_AVAILABLE))


def message(template: str, *values: Column | str) -> Column:
    """Fill the ``%s`` placeholders in ``template``, rendering nulls as ``N/A``."""
    prefix, *literals = template.split("%s")
    parts = [F.lit(prefix)]
    for value, literal in zip(values, literals, strict=True):
        parts += [format_or_na(value), F.lit(literal)]
    return F.concat(*parts)
