"""Command-line interface for batch jobs and built-in queries."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import SparkSession

from rxweave.graph import Seeds
from rxweave.jobs import analysis, build, exchange, store
from rxweave.operators.paths import Direction
from rxweave.plans.catalog import available_queries
from rxweave.session import create_session
from rxweave.sources import filesystem
from rxweave.sources.deliveries import Delivery, read_lines
from rxweave.sources.graph_csv import load_graph
from rxweave.sources.store import GraphStore
from rxweave.workspace import scratch_scope

logger = logging.getLogger(__name__)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a CLI command, creating a Spark session if none is provided."""
    arguments = _parser().parse_args(argv)
    if arguments.command == "list":
        for name, query in available_queries().items():
            print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")
        return
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("rxweave").setLevel(logging.INFO)
    spark = spark or create_session()
    with scratch_scope(spark):
        arguments.run(spark, arguments)
    logger.info("Output is in %s", arguments.output)


def _run_graph(spark: SparkSession, arguments: argparse.Namespace) -> None:
    paths = [*arguments.inputs, *arguments.saves]
    summary = build.build_or_load(spark, paths, arguments.output)
    print(*build.summary_lines(summary.first()), sep="\n")


def _run_ingest(spark: SparkSession, arguments: argparse.Namespace) -> None:
    delivery = Delivery.from_lines(read_lines(spark, arguments.folder))
    summary = build.run_delivery_build(delivery, arguments.output)
    print(*build.summary_lines(summary.first()), sep="\n")


def _score(spark: SparkSession, arguments: argparse.Namespace) -> None:
    graph = load_graph(spark, arguments.vertices, arguments.edges)
    graph_store = GraphStore.open(spark, arguments.store)
    analysis.export_and_score(
        graph, _get_focus_seeds(spark, arguments), graph_store, arguments.output
    )


def _run_expand(spark: SparkSession, arguments: argparse.Namespace) -> None:
    search_fn = store.label_and_list_path_drugs
    if arguments.count:
        search_fn = store.label_and_count_path_drugs
    path_search = store.PathSearch(
        Direction(arguments.direction), *arguments.hops, (*arguments.labels,)
    )
    drugs = search_fn(
        GraphStore.open(spark, arguments.store),
        _get_focus_seeds(spark, arguments),
        path_search,
    )
    drugs.write.parquet(arguments.output)


def _run_import(spark: SparkSession, arguments: argparse.Namespace) -> None:
    graph = load_graph(
        spark, arguments.vertices, arguments.edges, arguments.backslash_escapes
    )
    exchange.import_graph(graph, arguments.output)


def _run_export_store(spark: SparkSession, arguments: argparse.Namespace) -> None:
    exchange.export_store_tables(
        _open_existing_store(spark, arguments.store), arguments.output
    )


def _run_restore(spark: SparkSession, arguments: argparse.Namespace) -> None:
    exchange.restore_graph(
        _open_existing_store(spark, arguments.store), arguments.output
    )


def _run_query(spark: SparkSession, arguments: argparse.Namespace) -> None:
    query = available_queries()[arguments.name]
    writes_files = "output_dir" in inspect.signature(query).parameters
    options = {"output_dir": arguments.output} if writes_files else {}
    query(spark, arguments.data_dir, **options).write.parquet(
        f"{arguments.output}/result"
    )


def _open_existing_store(spark: SparkSession, path: str) -> GraphStore:
    if not filesystem.exists(spark, path):
        raise FileNotFoundError(f"There is no store at {path}")
    return GraphStore.open(spark, path)


def _get_focus_seeds(spark: SparkSession, arguments: argparse.Namespace) -> Seeds:
    if arguments.focus_table:
        return spark.read.parquet(arguments.focus_table).select("vertex_id").toDF("id")
    return arguments.focus


def _parser() -> argparse.ArgumentParser:
    output_parser = argparse.ArgumentParser(add_help=False)
    output_parser.add_argument(
        "--output",
        default=f"rxweave-output/{datetime.now():%Y%m%d-%H%M%S}",
        help="folder for the results; nothing in it is ever overwritten (default: a new one)",
    )
    search_parser = argparse.ArgumentParser(add_help=False, parents=[output_parser])
    search_parser.add_argument(
        "--store", required=True, help="folder of the graph store"
    )
    focus_group = search_parser.add_mutually_exclusive_group(required=True)
    focus_group.add_argument(
        "--focus", type=int, nargs="+", metavar="ID", help="ids to start from"
    )
    focus_group.add_argument(
        "--focus-table", help="Parquet table of such ids, in the column vertex_id"
    )

    parser = argparse.ArgumentParser(
        prog="rxweave", description="Disease and drug graph analytics"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    graph_parser = subparsers.add_parser(
        "graph", parents=[output_parser], help="build or load, then summarise"
    )
    graph_parser.add_argument(
        "inputs", nargs=2, help="two edge lists, or two saved folders or files"
    )
    graph_parser.add_argument(
        "saves", nargs="*", help="to build: the vertex and edge folders to save to"
    )
    graph_parser.set_defaults(run=_run_graph)

    ingest_parser = subparsers.add_parser(
        "ingest", parents=[output_parser], help="audit a delivery and build it"
    )
    ingest_parser.add_argument(
        "folder", help="folder of edge-list files, each with its own header"
    )
    ingest_parser.set_defaults(run=_run_ingest)

    score_parser = subparsers.add_parser(
        "score", parents=[search_parser], help="export a graph and flag drugs"
    )
    score_parser.add_argument("vertices", help="saved vertex folder")
    score_parser.add_argument("edges", help="saved edge folder")
    score_parser.set_defaults(run=_score)

    default_search = store.TWO_DRUG_HOPS
    expand_parser = subparsers.add_parser(
        "expand", parents=[search_parser], help="find the drugs on paths"
    )
    expand_parser.add_argument(
        "--count", action="store_true", help="count per drug instead of listing"
    )
    expand_parser.add_argument(
        "--direction", choices=[direction.value for direction in Direction]
    )
    expand_parser.add_argument(
        "--hops", type=int, nargs=2, metavar=("LEAST", "MOST"), help="default: 2 2"
    )
    expand_parser.add_argument(
        "--labels", nargs="+", help="labels allowed on the way (default: Drug)"
    )
    expand_parser.set_defaults(
        run=_run_expand,
        direction=default_search.direction.value,
        hops=(default_search.min_hops, default_search.max_hops),
        labels=default_search.labels,
    )

    import_parser = subparsers.add_parser(
        "import", parents=[output_parser], help="take over a graph in CSV"
    )
    import_parser.add_argument("vertices", help="vertex file or folder")
    import_parser.add_argument("edges", help="edge file or folder")
    import_parser.add_argument(
        "--backslash-escapes",
        action=argparse.BooleanOptionalAction,
        help="whether a backslash protects a quote (default: in folders, but not in single files)",
    )
    import_parser.set_defaults(run=_run_import)

    for name, handler, help_text in (
        ("handover", _run_export_store, "write the store as two plain tables"),
        ("restore", _run_restore, "save the store as a graph"),
    ):
        command_parser = subparsers.add_parser(
            name, parents=[output_parser], help=help_text
        )
        command_parser.add_argument("store", help="folder of the graph store")
        command_parser.set_defaults(run=handler)

    query_parser = subparsers.add_parser(
        "query", parents=[output_parser], help="keep a query's result and files"
    )
    query_parser.add_argument("name", choices=available_queries(), metavar="name")
    query_parser.add_argument("data_dir", help="folder of Parquet tables")
    query_parser.set_defaults(run=_run_query)

    subparsers.add_parser("list", help="describe the ready-made queries")
    return parser
