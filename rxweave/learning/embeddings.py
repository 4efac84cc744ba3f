"""Vertex embeddings computed by smoothing random vectors over the graph."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from rxweave.functions.hashing import uniform
from rxweave.functions.vectors import dot, euclidean_length, pack, unpack
from rxweave.operators.neighbourhoods import aggregate_neighbour_states
from rxweave.operators.skew import join_endpoint_attributes

DIMENSIONS = 32
SMOOTHING_STEPS = 5


def embed_vertices(
    arcs: DataFrame,
    dimensions: int = DIMENSIONS,
    steps: int = SMOOTHING_STEPS,
    seed: int = 0,
) -> DataFrame:
    """Compute a unit-length embedding for each vertex, given symmetric, distinct arcs.

    Returns ``(id, partners, embedding, packed)``.

    Each vertex is initialized with a random vector, which is repeatedly replaced by the weighted
    sum of its own and its neighbours' vectors. This is a random projection of the destinations of
    short walks from the vertex (Chen et al., "Fast and accurate network embeddings via very sparse
    random projection", 2019). Messages are down-weighted by the sender's degree, because hubs would
    otherwise make all vectors similar.

    The initial vectors are derived from the ids, so receivers generate them locally. Later vectors
    are sent and stored with 16 bits per component, and summed in double precision. ``arcs`` should
    already be materialized.
    """
    if steps < 1:
        raise ValueError("An embedding takes at least one step")
    dim_cols = [f"x{dim}" for dim in range(dimensions)]
    initial_vector = [
        uniform("src", seed=seed * dimensions + dim) - 0.5 for dim in range(dimensions)
    ]
    unpacked_vector = unpack(dimensions)
    packed_cols = pack(dim_cols, F.col("scale"))
    norm = euclidean_length(dim_cols)
    weight = F.pow(F.col("partners") + 1, -0.5)
    degree = F.count_if(F.col("src") != F.col("id")).alias("partners")

    def aggregate_messages(vector: list[Column], messages: GroupedData) -> DataFrame:
        sums = [
            F.sum(x * weight).alias(name)
            for name, x in zip(dim_cols, vector, strict=True)
        ]
        aggregated = messages.agg(degree, *sums).withColumn("scale", 1 / norm)
        return aggregated.select("*", *packed_cols).drop("scale", *dim_cols)

    step_inputs = [initial_vector] + [unpacked_vector] * (steps - 1)
    vectors = aggregate_neighbour_states(
        arcs, [partial(aggregate_messages, vector) for vector in step_inputs]
    )
    packed = F.struct("length", *vectors.drop("id", "partners").columns).alias("packed")
    embedding = F.array(*[F.col(name) / F.col("length") for name in dim_cols]).alias(
        "embedding"
    )
    with_norm = vectors.withColumns(dict(zip(dim_cols, unpacked_vector))).withColumn(
        "length", norm
    )
    return with_norm.select("id", "partners", embedding, packed)


def with_cosine_similarity(
    pairs: DataFrame, embeddings: DataFrame, dimensions: int = DIMENSIONS
) -> DataFrame:
    """Add ``src_partners``, ``dst_partners`` and ``closeness`` from :func:`embed_vertices` output.

    ``closeness`` is the cosine similarity of the two embeddings, or null if either is missing.
    """
    joined = join_endpoint_attributes(
        pairs, embeddings.select("id", "partners", "packed.*"), "left"
    )
    dot_product = dot(unpack(dimensions, "src_"), unpack(dimensions, "dst_"))
    similarity = (dot_product / (F.col("src_length") * F.col("dst_length"))).alias(
        "closeness"
    )
    return joined.select(*pairs.columns, "src_partners", "dst_partners", similarity)
