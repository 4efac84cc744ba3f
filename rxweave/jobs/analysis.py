"""Analysis job that exports a graph, summarises it and reports the flagged drugs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxweave.concurrency import run_concurrently
from rxweave.functions.vertices import display_label
from rxweave.graph import Graph, Seeds
from rxweave.jobs.build import GRAPHML_NAME, summary_lines
from rxweave.jobs.store import export_graph
from rxweave.model import DRUG
from rxweave.operators.components import summarize_graph
from rxweave.operators.scoring import FLAG_SCORE, get_flagged_drugs
from rxweave.sources import filesystem
from rxweave.sources.documents import write_document
from rxweave.sources.graphml import write_graphml
from rxweave.sources.store import GraphStore
from rxweave.workspace import materialize

# Report name and line templates for the flagged drug count and for each flagged drug.
REPORT_NAME = "report"
FLAG_COUNT_LINE = "Arr size is: {count}"
FLAGGED_DRUG_LINE = "%s, %s, %s"


def export_and_score(
    graph: Graph,
    focus: Seeds,
    store: GraphStore,
    output_dir: str,
    flag_score: int = FLAG_SCORE,
) -> DataFrame:
    """Update the store, write GraphML and the report, and return every ``report_line``.

    The report has two sections: four lines of counts, followed by one line per flagged drug.
    """
    spark = graph.spark
    graphml_path = f"{output_dir}/{GRAPHML_NAME}"
    report_path = f"{output_dir}/{REPORT_NAME}"
    filesystem.require_absent(spark, graphml_path, report_path)
    flagged_drugs = get_flagged_drugs(graph, focus, flag_score).withColumn(
        "type", F.lit(DRUG)
    )
    line = F.format_string(FLAGGED_DRUG_LINE, "id", display_label(), "score")
    summary, drug_lines, *_ = run_concurrently(
        spark,
        lambda: summarize_graph(graph).first(),
        lambda: materialize(flagged_drugs.select(line.alias("report_line"))),
        lambda: export_graph(store, graph),
        lambda: write_graphml(graph, graphml_path),
    )
    count_lines = summary_lines(summary)
    count_lines.append(FLAG_COUNT_LINE.format(count=drug_lines.count()))
    sections = {"counts": "\n".join(count_lines) + "\n", "drugs": drug_lines}
    write_document(spark, report_path, sections)
    return spark.tvf.explode(F.lit(count_lines)).toDF("report_line").union(drug_lines)
