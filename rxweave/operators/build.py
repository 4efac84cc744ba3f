"""Build a graph from the two raw edge lists, which reference vertices by code.

``treatments`` has the columns ``disease`` and ``drug``; ``interactions`` has ``drug1`` and
``drug2``. Vertices are derived from treatments only, ignoring null or empty codes. Duplicate rows
and self-loops are kept as edges, and no reverse edges are added.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxweave.functions.codes import has_codes
from rxweave.functions.vertices import source_type
from rxweave.graph import Graph
from rxweave.model import DISEASE, DRUG, INTERACTS, TREATS
from rxweave.operators.ranking import with_dense_index
from rxweave.operators.skew import lookup, salted_lookup


def extract_vertex_mentions(treatments: DataFrame, *extra_cols: str) -> DataFrame:
    """Return one ``(type, code)`` row per code in each treatment, retaining ``extra_cols``."""
    mentions = F.array(
        F.struct(F.lit(DISEASE).alias("type"), F.col("disease").alias("code")),
        F.struct(F.lit(DRUG).alias("type"), F.col("drug").alias("code")),
    )
    return treatments.select(F.inline(mentions), *extra_cols).filter(has_codes("code"))


def get_known_drugs(treatments: DataFrame) -> DataFrame:
    """Return the distinct drug codes in a single ``drug`` column."""
    return treatments.filter(has_codes("drug")).select("drug").distinct()


def get_treatment_pairs(treatments: DataFrame) -> DataFrame:
    """Return the distinct ``(disease, drug)`` pairs where both codes are present."""
    return (
        treatments.filter(has_codes("disease", "drug"))
        .select("disease", "drug")
        .distinct()
    )


def assign_vertex_ids(treatments: DataFrame) -> DataFrame:
    """Assign deterministic zero-based vertex ids, ordered by type (diseases first) and code."""
    vertices = extract_vertex_mentions(treatments).distinct()
    return with_dense_index(vertices, ["type", "code"], "id").select(
        "id", "type", "code"
    )


def build_edges_by_code(treatments: DataFrame, interactions: DataFrame) -> DataFrame:
    """Return ``(kind, src_code, dst_code)`` edges, excluding interactions with unknown drugs."""
    drugs = get_known_drugs(treatments)
    for column in ("drug1", "drug2"):
        interactions = lookup(interactions, drugs.toDF(column), column, "left_semi")
    return _union_edge_lists(treatments, interactions)


def resolve_edges(
    treatments: DataFrame, interactions: DataFrame, vertices: DataFrame
) -> DataFrame:
    """Return ``(src, dst, kind)`` edges, dropping rows with a code missing from ``vertices``."""
    edges = _union_edge_lists(treatments, interactions).withColumn(
        "src_type", source_type("kind")
    )
    sources = vertices.select("id", "type", "code").toDF("src", "src_type", "src_code")
    drugs = (
        vertices.filter(F.col("type") == DRUG)
        .select("id", "code")
        .toDF("dst", "dst_code")
    )
    resolved = salted_lookup(edges, sources, ["src_type", "src_code"], "inner", edges)
    resolved = salted_lookup(resolved, drugs, ["dst_code"], "inner", edges)
    return resolved.select("src", "dst", "kind")


def build_graph(treatments: DataFrame, interactions: DataFrame) -> Graph:
    """Build a graph from both edge lists, using the ids from :func:`assign_vertex_ids`."""
    vertices = assign_vertex_ids(treatments)
    return Graph(vertices, resolve_edges(treatments, interactions, vertices))


def build_graph_by_code(treatments: DataFrame, interactions: DataFrame) -> Graph:
    """Build a graph with ``<type>:<code>`` string ids, avoiding sorts and joins.

    Suitable for operators that never order by id and that skip dangling edges, such as scoring.
    Interactions with unknown drugs are kept as dangling edges.
    """
    vertices = with_code_ids(extract_vertex_mentions(treatments).distinct())
    edges = _union_edge_lists(treatments, interactions).select(
        F.concat_ws(":", source_type("kind"), "src_code").alias("src"),
        F.concat_ws(":", F.lit(DRUG), "dst_code").alias("dst"),
        "kind",
    )
    return Graph(vertices, edges)


def with_code_ids(vertices: DataFrame) -> DataFrame:
    """Return the vertices with the string ids used by :func:`build_graph_by_code`."""
    return vertices.select(F.concat_ws(":", "type", "code").alias("id"), "type", "code")


def get_rejected_rows(
    treatments: DataFrame, interactions: DataFrame
) -> dict[str, DataFrame]:
    """Return the rows of each input that produce no edge, with all columns plus ``reason``."""
    drugs = get_known_drugs(treatments).withColumn("known", F.lit(True))
    joined = interactions
    for column in ("drug1", "drug2"):
        joined = lookup(joined, drugs.toDF(column, f"{column}_known"), column, "left")
    drug1_unknown = F.isnull("drug1_known")
    drug2_unknown = F.isnull("drug2_known")
    reason = (
        F.when(~has_codes("drug1", "drug2"), "missing_code")
        .when(drug1_unknown & drug2_unknown, "unknown_both")
        .when(drug1_unknown, "unknown_drug1")
        .when(drug2_unknown, "unknown_drug2")
    )
    with_reason = joined.select(*interactions.columns, reason.alias("reason"))
    invalid_treatments = treatments.filter(~has_codes("disease", "drug"))
    return {
        "treatments": invalid_treatments.withColumn("reason", F.lit("missing_code")),
        "interactions": with_reason.filter(F.col("reason").isNotNull()),
    }


def _union_edge_lists(treatments: DataFrame, interactions: DataFrame) -> DataFrame:
    return (
        treatments.select(F.lit(TREATS), "disease", "drug")
        .union(interactions.select(F.lit(INTERACTS), "drug1", "drug2"))
        .toDF("kind", "src_code", "dst_code")
        .filter(has_codes("src_code", "dst_code"))
    )
