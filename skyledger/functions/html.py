"""Plain-text extraction from the HTML pages of bulletins and climate reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from skyledger.functions.text import replace_all, strip_trailing_whitespace

_TAG = "<[^>]*+>"
_LINE_BREAK = r"(?i)<br\s*/?>|</p\s*>"
_PRE_ELEMENT = r"(?is)<pre\b[^>]*>(.*?)</pre\s*>"

# Entities are decoded in order. Decoding ``&amp;`` early turns ``&amp;lt;`` into ``<``.
_BULLETIN_ENTITIES = {"&nbsp;": " ", "&amp;": "&", "&lt;": "<", "&gt;": ">"}
# Decoding ``&amp;`` last ensures each entity is decoded exactly once.
_REPORT_ENTITIES = {
    "&lt;": "<",
    "&gt;": ">",
    "&quot;": '"',
    "&nbsp;": "\xa0",
    "&amp;": "&",
}


def strip_scripts_and_styles(html: Column | str, leaving: str = "") -> Column:
    """Normalize line endings to LF and replace each script and style element with ``leaving``."""
    page = replace_all(html, {"\r\n": "\n", "\r": "\n"})
    for tag in ("script", "style"):
        page = F.regexp_replace(page, rf"(?is)<{tag}\b[^>]*>.*?</{tag}\s*>", leaving)
    return page


def html_to_text(page: Column) -> Column:
    """Convert HTML to text, turning ``<br>`` and ``</p>`` into newlines and removing other tags."""
    text = F.regexp_replace(F.regexp_replace(page, _LINE_BREAK, "\n"), _TAG, "")
    return strip_trailing_whitespace(replace_all(text, _BULLETIN_ENTITIES))


def extract_text_nodes(page: Column) -> Column:
    """Extract the text nodes between tags and join them with newlines."""
    text_nodes = F.array_remove(F.split(page, _TAG), "")
    return replace_all(F.array_join(text_nodes, "\n"), _REPORT_ENTITIES)


def has_pre(page: Column) -> Column:
    """Return whether the page has a complete ``pre`` element."""
    return page.rlike(_PRE_ELEMENT)


def extract_first_pre(page: Column) -> Column:
    """Extract the inner HTML of the first ``pre`` element."""
    return F.regexp_extract(page, _PRE_ELEMENT, 1)
