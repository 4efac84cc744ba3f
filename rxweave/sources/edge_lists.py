"""Read and write well-formed TSV edge lists, the input to a graph build.

For directories that mix both list kinds with invalid files, see :mod:`rxweave.sources.deliveries`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rxweave.sources.delimited import Dialect, read_delimited

# Header names of the two code columns for each list kind.
CODE_HEADERS = {"treatments": ("Disease", "Drug"), "interactions": ("Drug1", "Drug2")}


def read_edge_list(spark: SparkSession, path: str, list_kind: str) -> DataFrame:
    """Read a list's two code columns using each file's own header, and lowercase their names.

    Codes are strings, so ``007`` differs from ``7``. Quoted fields may contain tabs and newlines.
    """
    headers = dict.fromkeys(CODE_HEADERS[list_kind], "string")
    return read_delimited(spark, path, headers, Dialect("\t")).toDF(
        *map(str.lower, headers)
    )


def write_edge_list(rows: DataFrame, path: str, list_kind: str) -> None:
    """Write an edge list with its standard headers, preserving any extra columns."""
    headers = {header.lower(): header for header in CODE_HEADERS[list_kind]}
    rows.withColumnsRenamed(headers).write.csv(
        path,
        sep="\t",
        header=True,
        lineSep="\n",
        emptyValue="",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
