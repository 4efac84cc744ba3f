"""Distributed GraphML reader and writer for use with graph visualization tools."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rxweave.functions.vertices import display_label
from rxweave.functions.xml import escape_text
from rxweave.graph import Graph
from rxweave.model import DISEASE, DRUG
from rxweave.sources.documents import read_document, write_document

# The XML header (with the data keys visualization tools expect), footer and RGB node colours.
HEADER = """<?xml version="1.0" encoding="UTF-8"?>
<graphml xmlns="http://graphml.graphdrawing.org/xmlns">
<key id="label" for="node" attr.name="label" attr.type="string"/>
<key id="weight" for="edge" attr.name="weight" attr.type="int"/>
<key id="r" for="node" attr.name="r" attr.type="int"/>
<key id="g" for="node" attr.name="g" attr.type="int"/>
<key id="b" for="node" attr.name="b" attr.type="int"/>
<graph id="G" edgedefault="undirected">
"""
FOOTER = "</graph>\n</graphml>\n"
COLOURS = {DISEASE: (0, 0, 255), DRUG: (255, 0, 0)}

_ELEMENT_SCHEMA = "_id string, _source string, _target string, data array<struct<_key: string, _VALUE: string>>"


def write_graphml(graph: Graph, path: str) -> None:
    """Write a GraphML document in ordered sections: header, nodes, edges and footer."""
    sections = {
        "header": HEADER,
        "nodes": graph.vertices.select(_node_element()),
        "edges": graph.edges.select(_edge_element()),
        "footer": FOOTER,
    }
    write_document(graph.spark, path, sections)


def read_graphml_elements(spark: SparkSession, path: str) -> DataFrame:
    """Parse the XML written by :func:`write_graphml` into one row per node or edge."""
    options = {"ignoreSurroundingSpaces": "false", "mode": "FAILFAST"}
    parsed = (
        read_document(spark, path)
        .withColumn("element", F.regexp_extract("value", r"^<(node|edge) ", 1))
        .filter(F.col("element") != "")
        .select("element", F.from_xml("value", _ELEMENT_SCHEMA, options).alias("xml"))
    )
    is_edge = F.col("element") == "edge"
    data = F.map_from_entries("xml.data")
    return parsed.select(
        "element",
        F.when(is_edge, F.col("xml._source"))
        .otherwise(F.col("xml._id"))
        .alias("node_ref"),
        F.col("xml._target").alias("target_ref"),
        F.when(is_edge, F.col("xml._id")).alias("edge_ref"),
        data["label"].alias("node_label"),
        *[data[key].cast("int").alias(key) for key in ("r", "g", "b", "weight")],
    )


def _node_element() -> Column:
    colour = F.when(F.col("type") == DRUG, _colour_data(DRUG)).otherwise(
        _colour_data(DISEASE)
    )
    template = '<node id="n%s"><data key="label">%s</data>%s</node>'
    return F.format_string(template, "id", escape_text(display_label()), colour)


def _edge_element() -> Column:
    template = (
        '<edge id="e%s" source="n%s" target="n%s"><data key="weight">%s</data></edge>'
    )
    return F.format_string(
        template, F.monotonically_increasing_id(), "src", "dst", "kind"
    )


def _colour_data(vertex_type: int) -> str:
    channels = zip("rgb", COLOURS[vertex_type], strict=True)
    return "".join(f'<data key="{key}">{value}</data>' for key, value in channels)
