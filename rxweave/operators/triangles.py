"""Exact and sampling-based triangle counting.

Every edge is oriented towards its higher-degree endpoint. This bounds the out-degree by
sqrt(2 * edges), leaves hubs with almost no outgoing arcs, and finds each triangle exactly once,
from its lowest-degree vertex.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxweave.functions.hashing import uniform
from rxweave.operators.edges import (
    symmetrize_edges,
    deduplicate_undirected_edges,
    count_neighbours,
)
from rxweave.operators.skew import (
    skew_join,
    lookup,
    join_endpoint_attributes,
    with_group_size,
)
from rxweave.workspace import materialize


def orient_by_degree(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return low-to-high-degree arcs ``(src, dst, dst_partners)`` and degrees ``(id, partners)``."""
    arcs = symmetrize_edges(deduplicate_undirected_edges(edges))
    degrees = materialize(count_neighbours(arcs))
    oriented = join_endpoint_attributes(arcs, degrees).filter(
        _degree_sort_key("src") < _degree_sort_key("dst")
    )
    return materialize(oriented.select("src", "dst", "dst_partners")), degrees


def count_triangles(edges: DataFrame) -> DataFrame:
    """Return ``(id, partners, triangles, clustering)`` for every non-isolated vertex."""
    arcs, degrees = orient_by_degree(edges)
    vertices = _find_triangles(arcs, arcs).select(
        F.explode(F.array("src", "dst", "top")).alias("id")
    )
    counts = vertices.groupBy("id").agg(F.count("*").alias("triangles"))
    clustering = F.try_divide("triangles", _n_choose_2("partners"))
    vertex_stats = degrees.join(counts, "id", "left").fillna(0, "triangles")
    return vertex_stats.withColumn("clustering", F.zeroifnull(clustering))


def estimate_transitivity(edges: DataFrame, relative_error: float = 0.02) -> DataFrame:
    """Return one row: exact ``links`` and ``wedges``, estimated ``triangles`` and ``transitivity``.

    Each arc is sampled with probability ``rate`` times an upper bound on its triangle count, which
    bounds the estimator's variance by ``triangles / rate`` on any graph. The rate increases until
    that bound meets the target standard error, ``relative_error``; at rate 1 the count is exact.
    """
    arcs, degrees = orient_by_degree(edges)
    with_out_degree = with_group_size(arcs, "src", "siblings")
    min_samples = relative_error**-2
    rate = min(1.0, 4 * min_samples / max(arcs.count(), 1))
    while True:
        probability = F.least(rate * F.col("siblings"), F.lit(1.0))
        sample = with_out_degree.withColumn("chance", probability).filter(
            uniform("src", "dst") < F.col("chance")
        )
        sampled_triangles = _find_triangles(materialize(sample), arcs)
        estimate = sampled_triangles.agg(F.sum(1 / F.col("chance"))).first()[0] or 0.0
        if rate == 1.0 or estimate * rate >= min_samples:
            break
        rate = min(1.0, 2 * min_samples / max(estimate, 1 / rate))
    triangles = F.lit(round(estimate)).cast("bigint")
    totals = degrees.agg(
        F.shiftright(F.zeroifnull(F.sum("partners")), 1).alias("links"),
        F.zeroifnull(F.sum(_n_choose_2("partners"))).alias("wedges"),
    )
    transitivity = F.try_divide(3 * triangles, F.col("wedges"))
    return totals.withColumns({"triangles": triangles, "transitivity": transitivity})


def _find_triangles(base_arcs: DataFrame, arcs: DataFrame) -> DataFrame:
    """Return each ``base_arcs`` row once per common out-neighbour (``top``) of its endpoints."""
    wedges = skew_join(base_arcs, arcs.toDF("src", "top", "top_partners"), "src")
    wedges = wedges.filter(_degree_sort_key("dst") < _degree_sort_key("top"))
    return lookup(
        wedges,
        arcs.select("src", "dst").toDF("dst", "top"),
        ["dst", "top"],
        "left_semi",
    )


def _degree_sort_key(endpoint: str) -> Column:
    """Build a total ordering by degree; the hash keeps ascending ids from forming long chains."""
    return F.struct(
        F.col(f"{endpoint}_partners").alias("partners"),
        F.hash(endpoint).alias("hash"),
        F.col(endpoint).alias("id"),
    )


def _n_choose_2(count_col: str) -> Column:
    return F.shiftright(F.col(count_col) * (F.col(count_col) - 1), 1)
