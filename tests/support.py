"""Helpers for building inputs and comparing results."""

from __future__ import annotations

from dataclasses import dataclass
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rxweave.sources.tables import SCHEMAS

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}

# Lower the thresholds so Spark plans small tables like large ones: nothing is broadcast or
# coalesced into a single partition, and skewed keys are split.
CLUSTER_LIKE_SETTINGS = {
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
    "spark.rxweave.minTaskRows": "4",
}


def create_cluster_like_session(spark):
    session = spark.newSession()
    for name, value in CLUSTER_LIKE_SETTINGS.items():
        session.conf.set(name, value)
    return session


class Dataset:
    """A directory of Parquet tables exposed as DuckDB views."""

    def __init__(self, folder: Path) -> None:
        self.folder = folder
        self._connection = duckdb.connect()
        for name in SCHEMAS:
            self._connection.sql(
                f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'"
            )

    def sql(self, query: str) -> list[tuple]:
        return self._connection.sql(query).fetchall()

    def column(self, query: str) -> list:
        return [row[0] for row in self.sql(query)]

    def column_types(self, query: str) -> dict[str, str]:
        columns = self.sql(f"DESCRIBE {query}")
        return {
            name: _SPARK_TYPES.get(dtype, dtype.lower()) for name, dtype, *_ in columns
        }


@dataclass(frozen=True)
class Result:
    """A DataFrame collected as an Arrow table, with its Spark column types."""

    types: dict[str, str]
    table: pa.Table

    @classmethod
    def of(cls, df: DataFrame) -> Result:
        return cls(dict(df.dtypes), df.toArrow())

    def select(self, *columns: str) -> list[tuple]:
        return list(
            zip(*(self.table[name].to_pylist() for name in columns), strict=True)
        )

    def rows(self, schema: str) -> list[tuple]:
        """Assert that the columns match ``schema`` exactly, then return all rows."""
        assert (
            ", ".join(f"{name} {dtype}" for name, dtype in self.types.items()) == schema
        )
        return self.select(*self.types)


def create_arrow_table(rows, schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def create_df(spark, rows, schema: str) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(rows, schema), schema)


def create_edges_df(spark, pairs) -> DataFrame:
    return create_df(spark, pairs, "src bigint, dst bigint")


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    return [tuple(row) for row in df.select(*(columns or df.columns)).collect()]


def read_document_text(path) -> str:
    """Read a document written in sections by concatenating its part files in path order."""
    return b"".join(
        part.read_bytes() for part in sorted(Path(path).glob("*/part-*"))
    ).decode()


def assert_same_rows(actual, expected) -> None:
    """Assert that rows match in any order, counting duplicates and allowing float tolerance."""
    actual = sorted(actual, key=_non_float_key)
    expected = sorted(expected, key=_non_float_key)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        approx_row = tuple(
            pytest.approx(v, rel=1e-9) if isinstance(v, float) else v
            for v in expected_row
        )
        assert (
            actual_row == expected_row or actual_row == approx_row
        ), f"Got {actual_row} in place of {expected_row}"
    assert len(actual) == len(
        expected
    ), f"Got {len(actual)} rows in place of {len(expected)}"


def _non_float_key(row: tuple) -> str:
    return repr([value for value in row if not isinstance(value, float)])
