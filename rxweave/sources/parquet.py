"""Write a DataFrame to Parquet and read it back for downstream use."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_parquet(df: DataFrame, path: str, **options: object) -> DataFrame:
    """Write ``df`` to a path that does not exist yet and return a DataFrame of the output."""
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
