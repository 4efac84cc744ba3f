"""Therapeutic areas: clusters of diseases that are treated with the same drugs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxweave.model import DISEASE, DRUG
from rxweave.operators.build import assign_vertex_ids
from rxweave.operators.communities import build_louvain_hierarchy, relabel_communities
from rxweave.operators.ranking import collect_in_rank_order, top_k
from rxweave.operators.skew import lookup
from rxweave.workspace import materialize


def cluster_therapeutic_areas(pairs: DataFrame, typical_drugs: int = 5) -> DataFrame:
    """Cluster diseases into therapeutic areas, given distinct treatment pairs.

    Returns ``(disease, cluster_id, cluster_size, typical_drugs)``. Clusters are the Louvain
    communities of the disease-drug graph, so their number is determined by the data. A cluster's
    typical drugs are those that treat the most of its diseases, most frequent first.
    """
    pairs = materialize(pairs)
    vertices = assign_vertex_ids(pairs)
    diseases, drugs = (
        vertices.filter(F.col("type") == vertex_type).drop("type")
        for vertex_type in (DISEASE, DRUG)
    )
    edges = lookup(pairs, diseases.toDF("src", "disease"), "disease")
    edges = lookup(edges, drugs.toDF("dst", "drug"), "drug")
    members = build_louvain_hierarchy(edges)[-1].members
    clusters = relabel_communities(diseases.join(members, "id")).select(
        "code", "community", "size"
    )
    clusters = materialize(clusters.toDF("disease", "cluster_id", "cluster_size"))

    drug_counts = (
        lookup(pairs, clusters, "disease").groupBy("cluster_id", "drug").count()
    )
    top_drugs = top_k(
        drug_counts, "cluster_id", [F.desc("count"), "drug"], typical_drugs
    )
    cluster_drugs = top_drugs.groupBy("cluster_id").agg(
        collect_in_rank_order("drug").alias("typical_drugs")
    )
    return lookup(clusters, cluster_drugs, "cluster_id")
