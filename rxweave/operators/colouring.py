"""Greedy graph colouring: assign colours so that no two adjacent vertices share one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxweave.operators.iteration import MAX_STEPS, settle
from rxweave.operators.triangles import orient_by_degree


def compute_greedy_colouring(edges: DataFrame, max_steps: int = MAX_STEPS) -> DataFrame:
    """Return ``(id, partners, colour)``, with colours numbered from 1.

    In each iteration, every vertex takes the lowest colour not used by its higher-degree
    neighbours. This converges to the sequential largest-degree-first colouring, so the result is
    deterministic and each vertex has a neighbour of every lower colour. A vertex receives messages
    from at most sqrt(2 * edge count) neighbours, which bounds the size of its ``collect_set``.
    """
    low_to_high, degrees = orient_by_degree(edges)
    high_to_low = low_to_high.select(
        F.col("dst").alias("src"), F.col("src").alias("dst")
    )
    used_colours = F.collect_set(F.when(F.col("neighbours") > 0, F.col("value")))
    lowest_unused = F.array_min(
        F.array_except(F.sequence(F.lit(1), F.size(used_colours) + 1), used_colours)
    )
    initial_colours = degrees.select("id", F.lit(1).alias("value"))
    colours = settle(high_to_low, initial_colours, lowest_unused, max_steps=max_steps)
    return degrees.join(colours.toDF("id", "colour"), "id")
