"""Parse deliveries: directories of edge-list files, each with its own header.

Files are represented as ``(file_name, line_no, line_text)`` rows, so a large file can be parsed in
parallel. Headers are found by aggregation and joined back to the lines.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rxweave.functions import tsv
from rxweave.operators.ranking import rank_within
from rxweave.operators.skew import lookup
from rxweave.sources.edge_lists import CODE_HEADERS
from rxweave.workspace import materialize

REJECTED = "rejected"


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read all files under ``folder`` recursively, numbering each file's lines from 1."""
    lines = spark.read.text(folder, lineSep="\n", recursiveFileLookup=True).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("place"),
        F.col("value").alias("line_text"),
    )
    numbered = rank_within(lines, "file_name", ["block", "place"], "line_no")
    return numbered.select("file_name", "line_no", "line_text")


@dataclass(frozen=True)
class Delivery:
    """A delivery's cleaned lines, plus one row of header metadata per file."""

    lines: DataFrame
    files: DataFrame

    @classmethod
    def from_lines(cls, lines: DataFrame) -> Delivery:
        """Find each file's header (its first non-blank line) and resolve its code columns."""
        cleaned = lines.withColumn("line_text", tsv.clean_line(F.col("line_text")))
        cleaned = cleaned.withColumn("blank", tsv.is_blank(F.col("line_text")))
        non_blank_line_no = F.when(~F.col("blank"), F.col("line_no"))
        headers = cleaned.groupBy("file_name").agg(
            F.count_if("blank").alias("blank_lines"),
            F.min(non_blank_line_no).alias("header_no"),
            F.min_by("line_text", non_blank_line_no).alias("header_text"),
        )
        files = (
            headers.withColumn("header", tsv.split_fields(F.col("header_text")))
            .withColumn("binding", _resolve_header(F.col("header")))
            .select(
                *headers.columns,
                F.coalesce(F.array_size("header"), F.lit(0)).alias("header_fields"),
                F.coalesce("binding.list_kind", F.lit(REJECTED)).alias("list_kind"),
                "binding.left_at",
                "binding.right_at",
            )
        )
        return cls(cleaned, materialize(files))

    def edge_rows(self) -> DataFrame:
        """Extract the two codes from each data line in files with a valid header."""
        accepted_lines = self._data_lines().filter(F.col("list_kind") != REJECTED)
        return accepted_lines.select(
            "file_name",
            "line_no",
            "list_kind",
            tsv.field_at(F.col("fields"), F.col("left_at")).alias("left_code"),
            tsv.field_at(F.col("fields"), F.col("right_at")).alias("right_code"),
        )

    def raw_lists(self) -> tuple[DataFrame, DataFrame]:
        """Split the delivery into the treatment and interaction lists used to build a graph."""
        edges = materialize(self.edge_rows().drop("file_name", "line_no"))
        treatments, interactions = (
            edges.filter(F.col("list_kind") == list_kind)
            .drop("list_kind")
            .toDF(*[header.lower() for header in headers])
            for list_kind, headers in CODE_HEADERS.items()
        )
        return treatments, interactions

    def rejected_files(self) -> DataFrame:
        """Return the name and header of each file that is missing a required column."""
        return self.files.filter(F.col("list_kind") == REJECTED).select(
            "file_name", "header_text"
        )

    def audit(self) -> DataFrame:
        """Return each file's list kind and line counts: blank, data, too few or too many fields."""
        field_count_diff = F.size("fields") - F.col("header_fields")
        line_counts = (
            self._data_lines()
            .select("file_name", field_count_diff.alias("surplus"))
            .groupBy("file_name")
            .agg(
                F.count("*").alias("data_lines"),
                F.count_if(F.col("surplus") < 0).alias("short_lines"),
                F.count_if(F.col("surplus") > 0).alias("long_lines"),
            )
        )
        files = self.files.select(
            "file_name", "list_kind", "header_fields", "blank_lines"
        )
        return files.join(line_counts, "file_name", "left").fillna(0)

    def _data_lines(self) -> DataFrame:
        return (
            lookup(self.lines.filter(~F.col("blank")), self.files, "file_name")
            .filter(F.col("line_no") > F.col("header_no"))
            .withColumn("fields", tsv.split_fields(F.col("line_text")))
        )


def _resolve_header(header: Column) -> Column:
    """Return the first list kind with both code columns in the header, and their positions."""
    candidates = []
    for list_kind, names in CODE_HEADERS.items():
        left, right = (tsv.find_field_position(header, name) for name in names)
        binding = F.struct(
            F.lit(list_kind).alias("list_kind"),
            left.alias("left_at"),
            right.alias("right_at"),
        )
        candidates.append(F.when(left.isNotNull() & right.isNotNull(), binding))
    return F.coalesce(*candidates)
