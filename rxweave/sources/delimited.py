"""A parallel reader for CSV and TSV files that resolves columns by header name.

Spark's CSV reader applies one header to all files, and reads each file in a single task when quoted
fields may contain line breaks. This reader uses each file's own header and keeps files splittable.
"""

from __future__ import annotations

import csv
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import groupby, starmap
from operator import and_, attrgetter

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from rxweave.functions import records
from rxweave.workspace import materialize


@dataclass(frozen=True)
class Dialect:
    """The delimiter and quoting rules of a file.

    A quote is only special at the start of a field. Inside a quoted field, doubling escapes it.
    With ``backslash_escapes`` (Spark's format), a backslash also escapes a quote or a backslash.
    """

    separator: str
    backslash_escapes: bool = True

    def open_patterns(self) -> tuple[str, str]:
        """Return regexes for lines that end inside quotes, as (starts outside, starts inside)."""
        quoted = self._quoted_text("")
        sep = self.separator
        rest = f'(?:[^"{sep}][^{sep}]*)?{sep}'
        fields = f'(?:(?:"{quoted}")?{rest})*'
        return (
            rf'(?s)^{fields}"{quoted}\\?$',
            rf'(?s)^(?:{quoted}"{rest}{fields}")?{quoted}\\?$',
        )

    def split(self, record: Column) -> Column:
        """Split a record into raw fields, stripping any trailing carriage return."""
        sep = self.separator
        line = F.when(
            record.endswith("\r"), F.left(record, F.length(record) - 1)
        ).otherwise(record)
        field_pattern = F.lit(f'(?s)((?:"{self._quoted_text("+")}")?[^{sep}]*){sep}')
        quote_aware_split = F.regexp_extract_all(
            F.concat(line, F.lit(sep)), field_pattern, 1
        )
        return F.when(record.contains('"'), quote_aware_split).otherwise(
            F.split(line, sep)
        )

    def value(self, field: Column) -> Column:
        """Unquote and unescape a field. Unquoted empty fields are null; malformed quoting fails."""
        escape_pattern = r'\\([\\"])|"(")' if self.backslash_escapes else '"(")()'
        inner = field.substr(F.lit(2), F.length(field) - 2)
        return (
            F.when(F.isnull(field) | (field == ""), None)
            .when(~field.startswith('"'), field)
            .when(
                field.endswith('"') & ~inner.contains('"') & ~inner.contains("\\"),
                inner,
            )
            .when(
                field.rlike(rf'(?s)\A"{self._quoted_text("+")}"\z'),
                F.regexp_replace(inner, escape_pattern, "$1$2"),
            )
            .otherwise(
                F.raise_error(F.concat(F.lit("Malformed quoted field: "), field))
            )
        )

    def may_continue(self, line: Column) -> Column:
        """Check whether any field starts with a quote but does not end with its closing quote."""
        pattern = rf'(?s)\A"{self._quoted_text("+")}"\z'
        unclosed = F.exists(
            self.split(line), lambda f: f.startswith('"') & ~f.rlike(pattern)
        )
        return line.contains('"') & unclosed

    def _quoted_text(self, possessive: str) -> str:
        """Build the quoted-text regex. Possessive quantifiers avoid a stack overflow in Java."""
        token = (
            rf'[^"\\]+{possessive}|\\.'
            if self.backslash_escapes
            else f'[^"]+{possessive}'
        )
        return f'(?:{token}|"")*{possessive}'


def read_delimited(
    spark: SparkSession, path: str, columns: Mapping[str, str], dialect: Dialect
) -> DataFrame:
    """Read and materialize ``columns`` (header name to data type) from a file or directory.

    Headers match in any case and order, and other columns are ignored. Lines may end in LF or CRLF,
    and blank lines are skipped. A missing column or unterminated quoted field raises
    ``ValueError``, and a missing or malformed number fails the job. Only one summary row per split
    is collected. Files with one header and one record per line are read without Python workers.
    """
    headers = list(columns)
    text = spark.read.text(path, lineSep="\n")
    file = F.xxhash64("_metadata.file_path")
    lines = text.select(file, "_metadata.file_block_start", "value").toDF(
        "file", "block", "line"
    )
    line, file_col = F.col("line"), F.col("file")
    non_blank = ~line.isin("", "\r")
    in_first_block = F.col("block") == 0
    matches_header = reduce(
        and_, [F.lower(line).contains(name.lower()) for name in headers], in_first_block
    )
    files = _describe_files(lines, in_first_block & non_blank, matches_header, dialect)
    complex_files = [file_info.file for file_info in files if not file_info.is_plain]
    complex_lines, summaries = lines.filter(file_col.isin(complex_files)), []
    patterns = {"open_patterns": dialect.open_patterns()}
    if complex_files:
        summarize = partial(records.summarize_splits, **patterns)
        summaries = sorted(
            complex_lines.mapInArrow(summarize, records.SUMMARY_SCHEMA).collect()
        )
    splits = {
        file_id: list(group)
        for file_id, group in groupby(summaries, attrgetter("file"))
    }

    layout_ids, layouts, continued = {}, {}, {}
    for file_id, first_line, _ in files:
        try:
            continued.update(_find_continued_splits(splits.get(file_id, ())))
            positions = _resolve_column_positions(first_line, headers, dialect)
        except ValueError as error:
            file_path = (
                text.filter(file == file_id).select("_metadata.file_path").first()[0]
            )
            raise ValueError(f"{file_path}: {error}") from None
        if layout := layout_ids.setdefault(positions, len(layout_ids)):
            layouts[file_id] = layout

    plain_lines = lines.filter(
        ~file_col.isin(complex_files) & non_blank & ~matches_header
    )
    df = plain_lines.select(_layout_of_file(layouts), line).toDF("layout", "record")
    if complex_files:
        assemble = partial(
            records.assemble_records, continued=continued, layouts=layouts
        )
        assembled = complex_lines.mapInArrow(
            partial(assemble, **patterns), records.RECORD_SCHEMA
        )
        df = df.union(
            (_join_fragments(assembled) if continued else assembled).select(*df.columns)
        )
    tokenized = df.select("layout", dialect.split(F.col("record")).alias("fields"))
    indices = [
        F.lit([positions[n] for positions in layout_ids] or [0])
        for n in range(len(headers))
    ]
    fields = tokenized.select(
        *[F.get("fields", idx[F.col("layout").cast("int")]) for idx in indices]
    )
    values = [dialect.value(F.col(name)).alias(name) for name in headers]
    unquoted = fields.toDF(*headers).select(*values)
    return materialize(unquoted.select(*starmap(_cast_or_raise, columns.items())))


def _describe_files(
    lines: DataFrame,
    may_be_first_line: Column,
    matches_header: Column,
    dialect: Dialect,
) -> list[Row]:
    """Collect ``(file, first_line, is_plain)`` for each file.

    A plain file has no multiline records and only its first line matches the header, so the header
    can be filtered out by content without knowing its position.
    """
    first = F.when(may_be_first_line, F.col("place"))
    header_pos = F.when(matches_header, F.col("place"))
    is_plain = F.min(first).eqNullSafe(F.max(header_pos)) & ~F.max("continues")
    helper_columns = {
        "place": F.monotonically_increasing_id(),
        "continues": dialect.may_continue(F.col("line")),
    }
    by_file = lines.withColumns(helper_columns).groupBy("file")
    return sorted(
        by_file.agg(F.min_by("line", first), is_plain.alias("is_plain")).collect()
    )


def _layout_of_file(layouts: Mapping[int, int]) -> Column:
    layout_expr = F.lit(0)
    for layout, files in groupby(sorted(layouts, key=layouts.get), layouts.get):
        layout_expr = F.when(F.col("file").isin(*files), layout).otherwise(layout_expr)
    return layout_expr


def _cast_or_raise(name: str, data_type: str) -> Column:
    if data_type == "string":
        return F.col(name)
    message = F.format_string(f"Not a {data_type} in the column {name}: %s", name)
    return F.coalesce(F.col(name).try_cast(data_type), F.raise_error(message)).alias(
        name
    )


def _resolve_column_positions(
    first_line: str | None, headers: Sequence[str], dialect: Dialect
) -> tuple[int, ...]:
    """Return each column's index in the header. Blank files have no rows, so any order works."""
    if first_line is None:
        return tuple(range(len(headers)))
    names = next(
        csv.reader([first_line.lower().removesuffix("\r")], delimiter=dialect.separator)
    )
    if missing := [header for header in headers if header.lower() not in names]:
        raise ValueError(f"the header lacks {', '.join(missing)}")
    return tuple(names.index(header.lower()) for header in headers)


def _find_continued_splits(splits: Sequence[Row]) -> dict[records.Split, int]:
    """Map each of a file's splits that starts mid-record to the block where that record starts."""
    continued, start_block = {}, None
    for split in splits:
        if in_quotes := start_block is not None:
            continued[split.file, split.block] = start_block
        if not split.ends_inside[in_quotes]:
            start_block = None
        elif split.closes or not in_quotes:
            start_block = split.block
    if start_block is not None:
        raise ValueError("a quoted field is never closed")
    return continued


def _join_fragments(df: DataFrame) -> DataFrame:
    sorted_fragments = F.sort_array(F.collect_list(F.struct("block", "record")))[
        "record"
    ]
    fragments = df.filter(F.isnotnull("begun_in")).groupBy("file", "begun_in", "layout")
    assembled = fragments.agg(F.array_join(sorted_fragments, "\n").alias("record"))
    return df.filter(F.isnull("begun_in")).drop("block").unionByName(assembled)
