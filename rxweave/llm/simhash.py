"""Near-duplicate detection using SimHash fingerprints and a range join on segment popcounts.

Each fingerprint is split into 32 two-bit segments and embedded as a point whose coordinates are
the segment popcounts. Flipping a bit changes one coordinate by one, so the Manhattan distance
between two points is a lower bound on the Hamming distance between their fingerprints.

A single grid over all 32 axes would have to probe hundreds of thousands of neighbouring cells.
Instead, several grids are used, each with cells of unit width along half the axes and unbounded
along the rest. They are chosen so that any two points within the distance threshold share a cell in
at least one grid (Pagh, "CoveringLSH", 2016). A sweep over each cell filters candidate pairs by
Manhattan distance, then verifies their Hamming distance. There are no false negatives.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxweave.functions.forest import find_component_roots
from rxweave.llm.batches import with_kernel_columns, encode_utf8
from rxweave.llm.words import LOWERCASE_WHITESPACE_TO_SPACE, Words
from rxweave.operators.components import CHUNK_ROWS, label_components
from rxweave.operators.ranking import top_k
from rxweave.operators.skew import lookup
from rxweave.workspace import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SEGMENTS = 32

# Cells with more points are split into shards of about this size; each pair of shards is a tile.
SHARD_POINTS = 4096

_SEED = 42
_LOW_BITS = 0x5555555555555555

# Capped because the number of grids doubles with each additional bit of distance.
_DISTANCE_LIMIT = 8


def add_fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Add a 64-bit SimHash ``fingerprint``: the strict bitwise majority of the shingle hashes.

    Text is split on ASCII whitespace and A-Z is lowercased. Text shorter than ``shingle_words``
    words forms a single shingle. Text that is null or has no words gets a fingerprint of zero.
    """
    return with_kernel_columns(
        docs, partial(_compute_fingerprints, size=shingle_words), "fingerprint bigint"
    )


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``(doc_id, fingerprint, component_id)`` for every row, dropping other columns.

    Fingerprints within Hamming distance ``max_distance`` share an edge, and each connected
    component is identified by its smallest ``doc_id``. All texts without words are in the same
    component. Rows with a null ``doc_id`` add no edges and get a null ``component_id``.
    """
    fingerprints_df = add_fingerprints(docs.select("doc_id", "text"), shingle_words)
    return group_fingerprints(materialize(fingerprints_df.drop("text")), max_distance)


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest id in each group from :func:`group_near_duplicates`.

    If several rows share that id, one whose text belongs to the group is kept, independent of
    row order. Rows with a null ``doc_id`` belong to no group and are always kept.
    """
    canonical_fingerprint = F.when(
        F.col("doc_id") == F.col("component_id"), F.col("fingerprint")
    )
    canonical_df = materialize(
        group_near_duplicates(docs, shingle_words, max_distance)
        .groupBy("doc_id")
        .agg(
            F.min(canonical_fingerprint).alias("leading"),
            (F.count("*") > 1).alias("repeated"),
        )
        .filter(F.isnotnull("leading"))
    )
    unique_id_docs = docs.join(
        canonical_df.filter(~F.col("repeated")).select("doc_id"), "doc_id", "left_semi"
    )
    # Materialize separately so Spark knows this side is small and avoids shuffling text to join it.
    duplicate_ids_df = materialize(
        canonical_df.filter("repeated").select("doc_id", "leading")
    )
    deduplicated_docs = _deduplicate_by_id(docs, duplicate_ids_df, shingle_words)
    return (
        docs.filter(F.isnull("doc_id"))
        .unionByName(unique_id_docs)
        .unionByName(deduplicated_docs)
    )


def group_fingerprints(
    fingerprints_df: DataFrame,
    max_distance: int = MAX_DISTANCE,
    shard_points: int = SHARD_POINTS,
) -> DataFrame:
    """Add ``component_id`` to materialized ``(doc_id, fingerprint)`` rows.

    Fingerprints are deduplicated first, so exact duplicates add no comparisons. Tasks emit a
    spanning forest of the edges they find rather than all matching pairs.
    """
    if not 0 <= max_distance <= _DISTANCE_LIMIT:
        raise ValueError(f"max_distance must be from 0 to {_DISTANCE_LIMIT}")
    valid_df = fingerprints_df.filter(F.isnotnull("doc_id"))
    min_id = F.min("doc_id").cast("bigint").alias("id")
    points_df = materialize(valid_df.groupBy("fingerprint").agg(min_id))
    edges_df = materialize(
        _assign_tiles(points_df, max_distance, shard_points)
        .repartition("tile")
        .select("*", popcount_embedding(F.col("fingerprint")).alias("point"))
        .sortWithinPartitions("tile", F.bit_count("point"))
        .mapInArrow(partial(_link_tiles, radius=max_distance), "src bigint, dst bigint")
        .distinct()
    )
    components_df = label_components(
        edges_df.coalesce(edges_df.count() // CHUNK_ROWS + 1)
    )
    groups_df = points_df.join(components_df, "id", "left").select(
        "fingerprint", F.coalesce("component", "id").alias("component_id")
    )
    component_id = F.when(F.isnotnull("doc_id"), F.col("component_id")).alias(
        "component_id"
    )
    return lookup(fingerprints_df, groups_df, "fingerprint", "left").select(
        "doc_id", "fingerprint", component_id
    )


def popcount_embedding(fingerprint: Column) -> Column:
    """Replace each two-bit segment with its unary-encoded popcount: 00, 01 or 11.

    In this encoding, the Manhattan distance between two points is the popcount of their XOR.
    """
    low = fingerprint.bitwiseAND(_LOW_BITS)
    high = F.shiftrightunsigned(fingerprint, 1).bitwiseAND(_LOW_BITS)
    return F.shiftleft(low.bitwiseAND(high), 1).bitwiseOR(low.bitwiseOR(high))


def grid_masks(radius: int) -> list[int]:
    """Return one bitmask per grid, selecting that grid's axes from the embedding.

    Axes and grids are indexed by non-zero vectors of ``radius + 1`` bits, and a grid includes an
    axis when their dot product is odd. Any ``radius`` vectors have a common non-zero orthogonal
    vector, so for any ``radius`` axes, at least one grid excludes them all.
    """
    num_grids = 2 ** (radius + 1) - 1
    masks = [
        sum(
            3 << 2 * axis
            for axis in range(SEGMENTS)
            if (grid & axis % num_grids + 1).bit_count() % 2
        )
        for grid in range(1, num_grids + 1)
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _deduplicate_by_id(
    docs: DataFrame, canonical_df: DataFrame, shingle_words: int
) -> DataFrame:
    """Keep one row matching each ``doc_id`` and ``leading`` fingerprint; break ties by row hash."""
    candidates_df = lookup(
        docs.select("doc_id", F.struct("*").alias("row")), canonical_df, "doc_id"
    )
    fingerprints_df = add_fingerprints(
        candidates_df.withColumn("text", F.col("row.text")), shingle_words
    )
    matches_df = fingerprints_df.filter(F.col("fingerprint") == F.col("leading"))
    return top_k(matches_df, "doc_id", [F.xxhash64(F.to_json("row"))], 1).select(
        "row.*"
    )


def _compute_fingerprints(texts: pa.Array, size: int) -> tuple[np.ndarray]:
    words = Words.split(encode_utf8(texts), LOWERCASE_WHITESPACE_TO_SPACE)
    starts, ends, shingle_counts = words.windows(size)
    shingles = words.phrases(starts, ends)
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), "<u8", len(shingles)
    )

    byte_to_bits = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)
    bin_offsets = np.repeat(np.arange(len(texts)) * 256, shingle_counts)
    bit_counts = [
        np.bincount(bin_offsets + byte, minlength=len(texts) * 256).reshape(-1, 256)
        @ byte_to_bits
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority_bits = 2 * np.hstack(bit_counts) > shingle_counts[:, None]
    return (np.packbits(majority_bits, axis=1, bitorder="little").view("<i8").ravel(),)


def _assign_tiles(points_df: DataFrame, radius: int, shard_points: int) -> DataFrame:
    """Return ``(tile, id, fingerprint)`` for each point in every grid, sharding oversized cells."""
    masks = F.array(*[F.lit(mask).cast("bigint") for mask in grid_masks(radius)])
    cell_coords = popcount_embedding(F.col("fingerprint")).bitwiseAND(F.col("mask"))
    point_cells_df = points_df.withColumn("mask", F.explode(masks)).select(
        "id", "fingerprint", F.xxhash64("mask", cell_coords).alias("cell")
    )
    shard_counts_df = point_cells_df.groupBy("cell").agg(
        F.ceil(F.count("*") / shard_points).alias("shards")
    )
    oversized_cells_df = materialize(shard_counts_df.filter(F.col("shards") > 1))
    num_shards = F.coalesce("shards", F.lit(1))
    shard_id = F.pmod(F.xxhash64("id"), num_shards)
    tile_id = F.xxhash64(
        "cell", F.least(shard_id, "other"), F.greatest(shard_id, "other")
    )
    return (
        lookup(point_cells_df, oversized_cells_df, "cell", "left")
        .withColumn("other", F.explode(F.sequence(F.lit(0), num_shards - 1)))
        .select(tile_id.alias("tile"), "id", "fingerprint")
    )


def _link_tiles(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    """Yield edges for complete tiles, buffering each batch's last tile as it may span batches."""
    buffer = np.empty((4, 0), np.int64)
    for batch in batches:
        buffer = np.hstack([buffer, [column.to_numpy() for column in batch.columns]])
        last_tile_start = np.searchsorted(buffer[0], buffer[0, -1])
        yield _sweep_tiles(*buffer[:, :last_tile_start], radius)
        buffer = buffer[:, last_tile_start:]
    yield _sweep_tiles(*buffer, radius)


def _sweep_tiles(
    tiles: np.ndarray,
    ids: np.ndarray,
    fingerprints: np.ndarray,
    points: np.ndarray,
    radius: int,
) -> pa.RecordBatch:
    """Return a spanning forest of the near-duplicate edges within each tile.

    Rows must be sorted by tile and coordinate sum. Each point is compared with subsequent points
    until their sums differ by more than ``radius``.
    """
    fingerprints = fingerprints.view(np.uint64)
    points = points.view(np.uint64)
    coord_sums = np.bitwise_count(points)
    roots = active = np.arange(len(ids))
    for offset in range(1, len(ids)):
        active = active[active + offset < len(ids)]
        in_range = coord_sums[active + offset] <= coord_sums[active] + radius
        active = active[in_range & (tiles[active] == tiles[active + offset])]
        if not len(active):
            break
        candidates = active[
            np.bitwise_count(points[active] ^ points[active + offset]) <= radius
        ]
        matches = candidates[
            np.bitwise_count(
                fingerprints[candidates] ^ fingerprints[candidates + offset]
            )
            <= radius
        ]
        to_merge = matches[roots[matches] != roots[matches + offset]]
        if len(to_merge):
            roots = find_component_roots(
                roots[to_merge], roots[to_merge + offset], len(ids)
            )[roots]
    is_non_root = ids != ids[roots]
    return pa.record_batch({"src": ids[is_non_root], "dst": ids[roots[is_non_root]]})
