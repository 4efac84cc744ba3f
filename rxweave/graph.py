"""The typed, directed multigraph that the operators work on."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxweave.model import EDGE_SCHEMA, VERTEX_SCHEMA
from rxweave.operators.skew import join_endpoint_attributes
from rxweave.workspace import materialize_concurrently

Seeds = DataFrame | Iterable[int]


@dataclass(frozen=True)
class Graph:
    """A graph of ``(id, type, code)`` vertices with unique ids and ``(src, dst, kind)`` edges.

    Duplicate edges, self-loops and dangling edges are allowed. Methods that take seeds accept
    either a list of ids or a DataFrame with an ``id`` column. Null, duplicate and unknown seed ids
    are ignored.
    """

    vertices: DataFrame
    edges: DataFrame

    @classmethod
    def from_rows(
        cls, spark: SparkSession, vertices: Iterable[tuple], edges: Iterable[tuple]
    ) -> Graph:
        """Create a graph from ``(id, type, code)`` and ``(src, dst, kind)`` tuples."""
        return cls(
            spark.createDataFrame(list(vertices), VERTEX_SCHEMA),
            spark.createDataFrame(list(edges), EDGE_SCHEMA),
        )

    @property
    def spark(self) -> SparkSession:
        """The session that the graph's DataFrames belong to."""
        return self.vertices.sparkSession

    def materialized(self) -> Graph:
        """Return a materialised copy of the graph to avoid recomputing it for each output."""
        return Graph(*materialize_concurrently(self.vertices, self.edges))

    def of_type(self, vertex_type: int) -> DataFrame:
        """Return the vertices of the given type."""
        return self.vertices.filter(F.col("type") == vertex_type)

    def among(self, seeds: Seeds, vertex_type: int | None = None) -> DataFrame:
        """Return the vertices listed in ``seeds``, optionally filtered by type."""
        vertices = self.vertices if vertex_type is None else self.of_type(vertex_type)
        return vertices.join(self._seed_ids(seeds), "id", "left_semi")

    def mark_seeds(self, seeds: Seeds, column: str = "value") -> Graph:
        """Set ``column`` to 1 for seeds. Other vertices keep their value, or get 0 if it is new."""
        default_value = F.col(column) if column in self.vertices.columns else F.lit(0)
        seed_flags = self._seed_ids(seeds).withColumn("_mark", F.lit(1))
        joined = self.vertices.join(seed_flags, "id", "left")
        return Graph(
            joined.withColumn(column, F.coalesce("_mark", default_value)).drop("_mark"),
            self.edges,
        )

    def resolved_edges(self) -> DataFrame:
        """Return the edges whose endpoints both exist in ``vertices``."""
        return join_endpoint_attributes(
            self.edges, self.vertices.select("id"), "left_semi", salted=True
        )

    def induced(self, vertices: DataFrame) -> Graph:
        """Return the subgraph induced by ``vertices``."""
        return Graph(vertices, Graph(vertices, self.edges).resolved_edges())

    def triplets(self, how: str = "inner") -> DataFrame:
        """Return the edges with ``src_type``, ``src_code``, ``dst_type`` and ``dst_code`` added.

        Dangling edges are dropped, or kept with null attributes if ``how`` is ``"left"``.
        """
        return join_endpoint_attributes(
            self.edges, self.vertices.select("id", "type", "code"), how, salted=True
        )

    def sources(self, src_type: int, dst_type: int) -> DataFrame:
        """Return the ids of ``src_type`` vertices that have an edge to a ``dst_type`` vertex."""
        types_match = (F.col("src_type") == src_type) & (F.col("dst_type") == dst_type)
        return (
            self.triplets()
            .filter(types_match)
            .select(F.col("src").alias("id"))
            .distinct()
        )

    def _seed_ids(self, seeds: Seeds) -> DataFrame:
        if not isinstance(seeds, DataFrame):
            seeds = self.spark.createDataFrame([(seed,) for seed in seeds], "id bigint")
        return seeds.select("id").distinct()
