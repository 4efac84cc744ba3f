"""Approximate queries for metrics that are too expensive to compute exactly on a large graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxweave.functions.codes import has_codes
from rxweave.operators import sketches
from rxweave.operators.triangles import estimate_transitivity
from rxweave.sources.parquet import write_parquet
from rxweave.sources.tables import Tables
from rxweave.workspace import resolve_output_folder


def approx_graph_size(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write monthly summaries and use them to estimate cumulative drug and pair counts."""
    summaries = sketches.monthly_summaries(Tables(spark, data_dir).read("interactions"))
    path = f"{resolve_output_folder(spark, output_dir)}/monthly_summaries"
    return sketches.compute_cumulative_totals(write_parquet(summaries, path))


def approx_heavy_drugs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: drugs with at least 1 in 500 of the mentions in interaction reports."""
    reports = Tables(spark, data_dir).read("interactions")
    mentions = reports.select(F.explode(F.array("drug1", "drug2")).alias("item"))
    heavy_hitters = sketches.find_heavy_hitters(
        mentions.filter(has_codes("item")), one_in=500
    )
    return heavy_hitters.toDF("drug", "mentions", "total_mentions")


def approx_two_hop_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of drugs within two hops of each drug in the interaction graph."""
    reach = sketches.estimate_two_hop_reach(
        Tables(spark, data_dir).saved_interactions()
    )
    return reach.withColumnRenamed("id", "drug_id")


def approx_distance_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of vertex pairs within each distance from one to eight hops."""
    return sketches.estimate_neighbourhood_function(
        Tables(spark, data_dir).saved_edges(), max_hops=8
    )


def approx_triangle_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the triangle count and transitivity of the interaction graph."""
    return estimate_transitivity(Tables(spark, data_dir).saved_interactions())
