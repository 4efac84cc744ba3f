"""Ingestion queries that build a graph from raw edge lists."""

from __future__ import annotations

import logging
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxweave.concurrency import run_concurrently
from rxweave.functions.vertices import type_name
from rxweave.jobs.build import (
    QUARANTINE_NAME,
    build_or_load,
    quarantine_rejected_rows,
    run_delivery_build,
)
from rxweave.operators.build import build_graph, assign_vertex_ids
from rxweave.operators.quality import build_pair_catalog
from rxweave.sources.deliveries import Delivery
from rxweave.sources.edge_lists import CODE_HEADERS, write_edge_list
from rxweave.sources.graph_csv import get_csv_dirs, load_graph, save_graph
from rxweave.sources.parquet import write_parquet
from rxweave.sources.tables import Tables
from rxweave.workspace import resolve_output_folder, new_scratch_path

logger = logging.getLogger(__name__)


def build_graph_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the raw edge lists as TSV, run the full build on them, and return a summary."""
    tables = Tables(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir)
    paths = {
        list_kind: new_scratch_path(spark, list_kind) for list_kind in CODE_HEADERS
    }
    exports = [
        partial(write_edge_list, tables.read(kind), paths[kind], kind) for kind in paths
    ]
    run_concurrently(spark, *exports)
    return build_or_load(spark, [*paths.values(), *get_csv_dirs(folder)], folder)


def build_save_restart_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build and save the graph, then reload it and count its parallel edges."""
    paths = get_csv_dirs(resolve_output_folder(spark, output_dir))
    save_graph(build_graph(*Tables(spark, data_dir).raw_lists()), *paths)
    return (
        load_graph(spark, *paths)
        .triplets()
        .groupBy(
            type_name("src_type").alias("src_type"), "src_code", "dst_code", "kind"
        )
        .agg(F.count("*").alias("copies"))
    )


def delivery_build_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Audit the delivered files, build and save a graph from valid rows, and return a summary."""
    return run_delivery_build(
        _load_delivery(spark, data_dir), resolve_output_folder(spark, output_dir)
    )


def read_edge_list_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the code pair from each delivered data line and report files missing a code column."""
    delivery = _load_delivery(spark, data_dir)
    report_path = f"{resolve_output_folder(spark, output_dir)}/rejected_files"
    rejected_count = write_parquet(delivery.rejected_files(), report_path).count()
    if rejected_count:
        logger.warning(
            "%d files lack a needed column; they are listed in %s",
            rejected_count,
            report_path,
        )
    return delivery.edge_rows()


def edge_list_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each delivered file's header type and its blank, short and long lines."""
    return _load_delivery(spark, data_dir).audit()


def vertex_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a dense, deterministic id to every disease and drug."""
    vertices = assign_vertex_ids(Tables(spark, data_dir).read("treatments"))
    return vertices.select(type_name("type"), "code", "id").toDF(
        "type_name", "code", "vertex_id"
    )


def graph_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine both raw edge lists into one typed edge table using the vertex dictionary's ids."""
    return build_graph(*Tables(spark, data_dir).raw_lists()).edges.toDF(
        "src_id", "dst_id", "kind"
    )


def rejected_edge_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine the raw rows that a build drops, and count them by codes and reason."""
    edge_lists = Tables(spark, data_dir).raw_lists()
    quarantine_path = f"{resolve_output_folder(spark, output_dir)}/{QUARANTINE_NAME}"
    quarantined = quarantine_rejected_rows(*edge_lists, quarantine_path)
    parts = (
        df.select(F.lit(list_kind), *map(str.lower, CODE_HEADERS[list_kind]), "reason")
        for list_kind, df in quarantined.items()
    )
    rejected = reduce(DataFrame.union, parts).toDF(
        "list_kind", "left_code", "right_code", "reason"
    )
    return (
        rejected.fillna("")
        .groupBy(*rejected.columns)
        .agg(F.count("*").alias("row_count"))
    )


def interaction_pair_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per drug pair, with the directions in which it was reported."""
    return build_pair_catalog(Tables(spark, data_dir).read("interactions"))


def _load_delivery(spark: SparkSession, data_dir: str) -> Delivery:
    return Delivery.from_lines(Tables(spark, data_dir).read("edge_list_lines"))
