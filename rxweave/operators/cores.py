"""K-core decomposition: compute the core number of each vertex."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rxweave.operators.components import (
    contract_edges,
    label_components,
    with_component,
)
from rxweave.operators.edges import (
    symmetrize_edges,
    deduplicate_undirected_edges,
    count_neighbours,
)
from rxweave.operators.iteration import MAX_STEPS, settle
from rxweave.operators.skew import lookup, join_endpoint_attributes
from rxweave.workspace import materialize


def compute_core_numbers(edges: DataFrame, max_steps: int = MAX_STEPS) -> DataFrame:
    """Return ``(id, partners, core)`` for every non-isolated vertex.

    Each vertex starts at its degree and repeatedly takes the h-index of its neighbours' values:
    the largest h such that h of them are at least h. This decreases to the core number (Montresor,
    De Pellegrini and Miorandi, "Distributed k-core decomposition", 2013). A chain of degree-2
    vertices shares one core number, so it is first contracted to one vertex. An isolated cycle has
    core number 2.
    """
    undirected_edges = materialize(deduplicate_undirected_edges(edges))
    degrees = materialize(count_neighbours(symmetrize_edges(undirected_edges)))
    chain_vertices = degrees.filter(F.col("partners") == 2).select("id")
    chains = label_components(
        join_endpoint_attributes(undirected_edges, chain_vertices, "left_semi")
    )
    arcs = materialize(symmetrize_edges(contract_edges(undirected_edges, chains)))

    cumulative_count = F.sum("neighbours").over(
        Window.partitionBy("id").orderBy(F.desc("value"))
    )
    cores = settle(
        arcs,
        materialize(count_neighbours(arcs).toDF("id", "value")),
        F.max(F.least("value", "at_least")),
        prepare=lambda histogram: histogram.withColumn("at_least", cumulative_count),
        max_steps=max_steps,
        falling=True,
    )
    members = with_component(degrees, chains, "chain")
    joined = lookup(members, cores.toDF("chain", "core"), "chain", "left")
    return joined.select(
        "id", "partners", F.coalesce("core", F.lit(2)).cast("int").alias("core")
    )
