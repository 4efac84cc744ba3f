"""Connected components by iterative graph contraction.

At each level, every task reduces bounded chunks of its edges to star forests, each vertex is
assigned its lowest-ranked root across all tasks, and the remaining edges between groups form the
next, smaller graph. With random ranks, a level keeps at most three quarters of the vertices in
expectation, so the number of levels is logarithmic regardless of graph diameter (Bögeholz, Brand
and Todor, "In-database connected component analysis", ICDE 2020).
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxweave.errors import NotConvergedError
from rxweave.functions.forest import star_forests
from rxweave.graph import Graph
from rxweave.model import DISEASE, DRUG, INTERACTS, TREATS
from rxweave.operators.edges import deduplicate_undirected_edges
from rxweave.operators.skew import lookup, join_endpoint_attributes, salted_lookup
from rxweave.workspace import materialize

MAX_LEVELS = 100

# Number of edges that a task holds in memory at a time.
CHUNK_ROWS = 1_000_000

# The first levels rank by id, so the largest tables need no extra pass to label by lowest id. Deeper
# levels rank by hash, because a chain of ascending ids would shrink by only one vertex per level.
_LEVELS_RANKED_BY_ID = 2


def label_components(
    edges: DataFrame, max_levels: int = MAX_LEVELS, chunk_rows: int = CHUNK_ROWS
) -> DataFrame:
    """Return ``(id, component)`` for every endpoint, labelling each component by its lowest id."""
    levels = []
    for level in range(max_levels):
        local_labels = _label_local_components(edges, level, chunk_rows)
        levels.append(local_labels.select("id", "component"))
        if local_labels.filter("disputed").isEmpty():
            return _resolve_final_labels(levels)
        contracted = join_endpoint_attributes(
            edges.select("src", "dst"), levels[-1], salted=True
        )
        contracted = contracted.select("src_component", "dst_component").toDF(
            "src", "dst"
        )
        edges = materialize(deduplicate_undirected_edges(contracted))
    raise NotConvergedError(f"Components were still merging after {max_levels} levels")


def connected_components(graph: Graph, max_levels: int = MAX_LEVELS) -> DataFrame:
    """Return ``(id, component)`` for every vertex and edge endpoint, ignoring edge direction."""
    endpoint_labels = label_components(graph.edges, max_levels)
    labels = graph.vertices.select("id").join(endpoint_labels, "id", "full")
    return labels.select("id", F.coalesce("component", "id").alias("component"))


def summarize_graph(graph: Graph) -> DataFrame:
    """Return one row with the counts of ``edges``, ``vertices`` and connected ``components``."""
    is_root = F.col("id") == F.col("component")
    combined = connected_components(graph).unionByName(
        graph.edges, allowMissingColumns=True
    )
    return combined.agg(
        F.count("src").alias("edges"),
        F.count("id").alias("vertices"),
        F.count_if(is_root).alias("components"),
    )


def profile_components(graph: Graph) -> DataFrame:
    """Count each component's vertices by type and its edge rows by kind."""
    out_degrees = graph.edges.groupBy(F.col("src").alias("id")).agg(
        F.count_if(F.col("kind") == TREATS).alias("treatments"),
        F.count_if(F.col("kind") == INTERACTS).alias("interactions"),
    )
    disease_count = F.count_if(F.col("type") == DISEASE)
    drug_count = F.count_if(F.col("type") == DRUG)
    return (
        connected_components(graph)
        .join(graph.vertices, "id", "left")
        .join(out_degrees, "id", "left")
        .groupBy("component")
        .agg(
            disease_count.alias("diseases"),
            drug_count.alias("drugs"),
            (F.count("*") - disease_count - drug_count).alias("untyped"),
            F.zeroifnull(F.sum("treatments")).alias("treatment_edges"),
            F.zeroifnull(F.sum("interactions")).alias("interaction_edges"),
        )
    )


def describe_vertices(graph: Graph) -> DataFrame:
    """Return each vertex with its treatment count, interaction in/out-degrees and component."""
    is_interaction = F.col("kind") == INTERACTS
    is_source = F.col("end") == 0
    counts = {
        "treatment_edges": F.count_if(F.col("kind") == TREATS),
        "out_interactions": F.count_if(is_interaction & is_source),
        "in_interactions": F.count_if(is_interaction & ~is_source),
    }
    endpoints = graph.edges.select(
        "kind", F.posexplode(F.array("src", "dst")).alias("end", "id")
    )
    degrees = endpoints.groupBy("id").agg(
        *[count.alias(name) for name, count in counts.items()]
    )
    vertex_stats = graph.vertices.join(degrees, "id", "left").fillna(0, list(counts))
    return vertex_stats.join(connected_components(graph), "id")


def get_largest_component(graph: Graph) -> Graph:
    """Return the component with the most vertices (lowest id on ties), excluding dangling edges."""
    valid_graph = Graph(graph.vertices, materialize(graph.resolved_edges()))
    labels = materialize(connected_components(valid_graph))
    sizes = labels.groupBy("component").count()
    largest = [
        row.component for row in sizes.orderBy(F.desc("count"), "component").take(1)
    ]
    members = labels.filter(F.col("component").isin(largest)).select("id")
    edges = salted_lookup(
        valid_graph.edges, members.toDF("src"), ["src"], "left_semi", valid_graph.edges
    )
    return Graph(valid_graph.among(members), edges)


def contract_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the ``(src, dst)`` edges between components; unlabelled endpoints keep their id."""
    endpoints = [
        F.coalesce(f"{end}_component", end).alias(end) for end in ("src", "dst")
    ]
    return (
        join_endpoint_attributes(edges, labels, "left")
        .select(*endpoints)
        .filter(F.col("src") != F.col("dst"))
    )


def with_component(
    df: DataFrame, labels: DataFrame, output_col: str, of: str = "id"
) -> DataFrame:
    """Add the component of the vertex in column ``of``, defaulting to its id if unlabelled."""
    return lookup(df, labels.toDF(of, output_col), of, "left").withColumn(
        output_col, F.coalesce(output_col, of)
    )


def merge_components(labels: DataFrame, new_edges: DataFrame) -> DataFrame:
    """Incrementally merge components connected by new edges, without rescanning existing edges.

    ``labels`` must contain ``(id, component)`` for every known endpoint of the new edges. Returns
    ``(id, component)``, where ``id`` is an affected component or a new vertex.
    """
    component_edges = join_endpoint_attributes(new_edges, labels, "left").select(
        F.coalesce("src_component", "src").alias("src"),
        F.coalesce("dst_component", "dst").alias("dst"),
    )
    return label_components(materialize(component_edges.distinct()))


def describe_merges(graph: Graph, new_edges: DataFrame) -> DataFrame:
    """Summarize the components that new edges create, extend or merge.

    Returns ``(component, nodes, new_nodes, old_components)``.
    """
    labels = materialize(connected_components(graph))
    old_sizes = labels.groupBy("component").count().toDF("id", "old_size")
    return (
        merge_components(labels, new_edges)
        .join(old_sizes, "id", "left")
        .groupBy("component")
        .agg(
            F.sum(F.coalesce("old_size", F.lit(1))).alias("nodes"),
            F.count_if(F.isnull("old_size")).alias("new_nodes"),
            F.count("old_size").alias("old_components"),
        )
        .filter((F.col("new_nodes") > 0) | (F.col("old_components") > 1))
    )


def _label_local_components(edges: DataFrame, level: int, chunk_rows: int) -> DataFrame:
    """Return ``(id, component, disputed)``, flagging vertices whose root differs across chunks.

    If no vertex is flagged, each group is a complete component.
    """
    ranked = edges.select(
        "src",
        "dst",
        _vertex_rank("src", level).alias("src_rank"),
        _vertex_rank("dst", level).alias("dst_rank"),
    )
    stars = ranked.mapInArrow(
        partial(star_forests, chunk_rows=chunk_rows),
        "id bigint, root bigint, root_rank bigint",
    )
    return materialize(
        stars.groupBy("id").agg(
            F.min_by("root", "root_rank").alias("component"),
            (F.min("root") != F.max("root")).alias("disputed"),
        )
    )


def _vertex_rank(column: str, level: int) -> Column:
    """Return a unique rank per id: for a fixed seed, the hash permutes the 64-bit integers."""
    if level < _LEVELS_RANKED_BY_ID:
        return F.col(column)
    return F.xxhash64(F.lit(level), column)


def _resolve_final_labels(levels: list[DataFrame]) -> DataFrame:
    """Propagate the final labels from the most contracted graph back to the original vertices."""
    labels = None
    for level, level_labels in reversed(list(enumerate(levels))):
        if labels is not None:
            level_labels = _relabel_components(level_labels, labels)
        if level == _LEVELS_RANKED_BY_ID:
            level_labels = _relabel_components(
                level_labels, level_labels.groupBy("component").agg(F.min("id"))
            )
        labels = (
            materialize(level_labels) if 0 < level < len(levels) - 1 else level_labels
        )
    return labels


def _relabel_components(labels: DataFrame, new_labels: DataFrame) -> DataFrame:
    mapping = new_labels.toDF("component", "new_name")
    joined = salted_lookup(labels, mapping, ["component"], "left", labels)
    return joined.select("id", F.coalesce("new_name", "component").alias("component"))
