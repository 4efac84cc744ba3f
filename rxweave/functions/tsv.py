"""Column expressions for parsing raw lines of loosely formatted TSV files."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_BOM_OR_TRAILING_CR = r"\A\x{FEFF}|\r\z"
_BLANK = r"\A[ \t]*\z"
_FIELD_AND_TAB = r'("[^"]*"|[^\t]*)\t'
_QUOTED_FIELD = r'\A"([^"]*)"\z'


def clean_line(line: Column) -> Column:
    """Strip a leading byte-order mark and a trailing carriage return."""
    return F.regexp_replace(line, _BOM_OR_TRAILING_CR, "")


def is_blank(line: Column) -> Column:
    """Return whether the line is empty or contains only spaces and tabs."""
    return line.rlike(_BLANK)


def split_fields(line: Column) -> Column:
    """Split a line on tabs, preserving empty fields.

    A double-quoted field with no embedded quotes is unquoted and may contain tabs. Any other
    quote is treated as a literal character, as in ``5" patch``.
    """
    fields = F.regexp_extract_all(F.concat(line, F.lit("\t")), F.lit(_FIELD_AND_TAB), 1)
    unquoted = F.transform(
        fields, lambda field: F.regexp_replace(field, _QUOTED_FIELD, "$1")
    )
    return F.when(line.contains('"'), unquoted).otherwise(F.split(line, "\t"))


def find_field_position(header: Column, name: str) -> Column:
    """Return the 1-based position of the first case-insensitive match for ``name``, or null."""
    position = F.array_position(F.transform(header, F.lower), name.lower())
    return F.nullif(position, F.lit(0)).cast("int")


def field_at(fields: Column, position: Column) -> Column:
    """Return the field at a 1-based position, or null if it is empty or missing."""
    return F.nullif(F.try_element_at(fields, position), F.lit(""))
