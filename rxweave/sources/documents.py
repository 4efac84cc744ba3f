"""Read and write text documents that are too large for one task as ordered sections.

Each section is a numbered subdirectory, so ``cat <document>/*/part-*`` yields the whole text.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from rxweave.sources import filesystem


def write_document(
    spark: SparkSession, path: str, sections: Mapping[str, str | DataFrame]
) -> None:
    """Write named sections in order. Each is either a string or a DataFrame of unordered lines."""
    filesystem.require_absent(spark, path)
    for index, (name, content) in enumerate(sections.items()):
        section_dir = f"{path}/{index:02d}-{name}"
        if isinstance(content, str):
            filesystem.write_small_text(spark, f"{section_dir}/part-00000.txt", content)
        else:
            content.write.text(section_dir, compression="none")
    filesystem.write_small_text(spark, f"{path}/{filesystem.SUCCESS_MARKER}", "")


def read_document(spark: SparkSession, path: str) -> DataFrame:
    """Read the lines of all sections into a ``value`` column."""
    return spark.read.text(path, lineSep="\n", recursiveFileLookup=True)
