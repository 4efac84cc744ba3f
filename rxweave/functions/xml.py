"""Escape arbitrary text for use as XML element content."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Everything outside the character ranges that XML 1.0 allows.
_FORBIDDEN = r"[^\t\n\r\x{20}-\x{D7FF}\x{E000}-\x{FFFD}\x{10000}-\x{10FFFF}]"
_REPLACEMENT = "\ufffd"

# The ampersand comes first because the other escapes contain one. Line breaks are escaped so that
# parsers do not normalise them and every element stays on one line.
_ESCAPES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", "\n": "&#10;", "\r": "&#13;"}


def escape_text(text: Column) -> Column:
    """Escape ``text`` to round-trip through an XML parser. Invalid characters become U+FFFD."""
    escaped = F.regexp_replace(text, _FORBIDDEN, _REPLACEMENT)
    for character, escape in _ESCAPES.items():
        escaped = F.replace(escaped, F.lit(character), F.lit(escape))
    return escaped
