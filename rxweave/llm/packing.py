"""Packs documents into training sequences using bulk-synchronous best-fit bin packing.

Each round processes all pending pieces and all gaps (unused sequence capacity) in four steps:

1. Range-sort pieces and gaps together by descending size.
2. Scan in that order, matching each piece to the smallest free gap that fits it.
3. Resolve conflicts by rank: when pieces compete for a gap, the first gets it and each subsequent
   piece gets the next larger gap.
4. Shrink the matched gaps, and open new sequences for the longest pieces that fit in no gap.

Each round opens sequences for only one length range, so that shorter pieces can fill the resulting
gaps first. The result is close to sequential best-fit decreasing, and the number of rounds depends
on the capacity rather than the corpus. Only counts by size are collected to the driver.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from dataclasses import dataclass, field
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxweave.functions.columns import get_unique_column_name
from rxweave.llm.batches import with_kernel_columns, binary_array, share
from rxweave.llm.tokenizer import ENCODING_CHUNK_BYTES, ID_TYPE, DocumentEncoder
from rxweave.operators.ranking import with_running_total
from rxweave.workspace import materialize

MAX_SEQUENCE_LENGTH = 2048


def tokenize_and_split(
    docs: DataFrame, encoder: DocumentEncoder, capacity: int = MAX_SEQUENCE_LENGTH
) -> DataFrame:
    """Tokenize into ``(doc_id, piece, start, length, ids)``, splitting texts over ``capacity``.

    ``ids`` holds little-endian uint32 token ids. A null or empty text yields only the end token.
    Every row is a document, even if its ``doc_id`` is null or duplicated; other columns are ignored.
    """
    broadcast_encoder = share(docs.sparkSession, encoder)
    id_bytes = ID_TYPE.itemsize

    def encode(texts: pa.Array) -> tuple[list[list[bytes]]]:
        ids, offsets = broadcast_encoder.value.encode(texts)
        stride = capacity * id_bytes
        encoded = binary_array(ids, offsets * id_bytes).to_pylist()
        return (
            [
                [doc[i : i + stride] for i in range(0, len(doc), stride)]
                for doc in encoded
            ],
        )

    texts = docs.select("doc_id", "text")
    tokenized = with_kernel_columns(
        texts, encode, "pieces array<binary>", chunk_bytes=ENCODING_CHUNK_BYTES
    )
    return tokenized.select(
        "doc_id", F.posexplode("pieces").alias("piece", "ids")
    ).select(
        "doc_id",
        "piece",
        (F.col("piece").cast("bigint") * capacity).alias("start"),
        (F.octet_length("ids") / id_bytes).cast("bigint").alias("length"),
        "ids",
    )


def pack_pieces(pieces: DataFrame, capacity: int = MAX_SEQUENCE_LENGTH) -> DataFrame:
    """Add ``sequence_id`` and a contiguous ``offset`` to rows ``(doc_id, piece, length, ...)``.

    Ties in length are broken by a hash of ``doc_id`` and ``piece``, so the packing does not depend
    on the partitioning. Duplicate rows are each packed. Raises ``ValueError`` if a length is null,
    below 1 or above the capacity.
    """
    join_key = get_unique_column_name(pieces, "key")
    keyed_pieces = materialize(
        pieces.drop("sequence_id", "offset").withColumn(
            join_key, F.monotonically_increasing_id()
        )
    )
    sizes = keyed_pieces.select(
        F.col(join_key).alias("key"),
        F.col("length").cast("bigint").alias("size"),
        F.xxhash64("doc_id", "piece").alias("tie"),
    )
    sequence_window = Window.partitionBy("sequence_id").orderBy(
        F.desc("size"), "tie", "key"
    )
    assignments = _assign_sequences(sizes, capacity).select(
        F.col("key").alias(join_key),
        "sequence_id",
        (F.sum("size").over(sequence_window) - F.col("size")).alias("offset"),
    )
    return keyed_pieces.join(assignments, join_key).drop(join_key)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed pieces into ``(sequence_id, ids, doc_ids, offsets)`` training rows."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("pieces")
    sequences = packed.groupBy("sequence_id").agg(sorted_pieces)
    return sequences.select(
        "sequence_id",
        F.aggregate(
            "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
    )


def match_pieces_to_gaps(pieces: DataFrame, gaps: DataFrame) -> DataFrame:
    """Match ``(key, size, tie)`` pieces to ``(sequence_id, size)`` gaps in a single pass.

    In descending size order, each gap is pushed on a stack and each piece pops one. The stack is
    implicit: its height is a running total, and a piece's gap is the previous row at that height.
    Each height has at most two rows per size, regardless of how many pieces share a length.

    Returns both piece and gap rows. A piece has the ``sequence_id`` of its gap or, if it has none,
    its ``rank`` among the unmatched pieces. A gap has the length ``used`` by its piece.
    """
    is_piece = F.isnotnull("key")
    entries = pieces.unionByName(gaps.withColumn("tie", F.col("sequence_id")), True)
    sort_keys = [F.desc("size"), is_piece, "tie"]
    with_height = with_running_total(
        entries, sort_keys, F.when(is_piece, -1).otherwise(1), "height"
    )
    window = Window.partitionBy(F.col("height") + (~is_piece).cast("int")).orderBy(
        *sort_keys
    )
    sequence_id = F.when(is_piece, F.lag("sequence_id").over(window)).otherwise(
        F.col("sequence_id")
    )
    return with_height.select(
        "key",
        "size",
        "tie",
        sequence_id.alias("sequence_id"),
        F.when(~is_piece, F.lead("size", 1, 0).over(window)).alias("used"),
        # Each unmatched piece (empty stack) lowers the minimum of the running total by one.
        (-F.col("height")).alias("rank"),
    )


def _assign_sequences(pending: DataFrame, capacity: int) -> DataFrame:
    """Run packing rounds until every ``(key, size, tie)`` piece has a ``sequence_id``."""
    usable_gaps = pending.select(F.col("key").alias("sequence_id"), "size").limit(0)
    assigned, num_sequences = [], 0
    while True:
        matched = materialize(
            match_pieces_to_gaps(pending.select("key", "size", "tie"), usable_gaps)
        )
        pieces = matched.filter(F.isnotnull("key"))
        assigned.append(pieces.filter(F.isnotnull("sequence_id")))
        pending = pieces.filter(F.isnull("sequence_id"))
        gaps = matched.filter(F.isnull("key")).groupBy("sequence_id")
        gaps = gaps.agg((F.max("size") - F.sum("used")).alias("size"))
        piece_counts, gap_counts = _count_sizes(pending, gaps, capacity)
        if not piece_counts:
            break

        plan = _NewSequencePlan.plan(piece_counts, max(gap_counts, default=0), capacity)
        planned = pending.filter(F.col("rank") < plan.pieces)
        assigned.append(
            planned.withColumn(
                "sequence_id", plan.sequence(F.col("rank")) + num_sequences
            )
        )
        pending = pending.filter(F.col("rank") >= plan.pieces)
        num_sequences += plan.rooms.total()
        if not plan.left:
            break

        new_gaps = (
            assigned[-1]
            .groupBy("sequence_id")
            .agg((capacity - F.sum("size")).alias("size"))
        )
        usable_gaps = _replicate_usable_gaps(
            gaps.union(new_gaps), gap_counts + plan.rooms, plan.left
        )
    columns = ["key", "size", "tie", "sequence_id"]
    return reduce(DataFrame.union, [df.select(columns) for df in assigned])


def _count_sizes(
    pending: DataFrame, gaps: DataFrame, capacity: int
) -> tuple[Counter, Counter]:
    """Count pieces and gaps by size, collecting at most two rows per size."""
    valid_length = F.when(F.col("size").between(1, capacity), F.col("size"))
    sizes = gaps.select("size", F.lit(True).alias("is_gap"))
    sizes = sizes.union(pending.select(valid_length, F.lit(False)))
    piece_counts, gap_counts = Counter(), Counter()
    for size, is_gap, count in sizes.groupBy("size", "is_gap").count().collect():
        (gap_counts if is_gap else piece_counts)[size] = count
    if None in piece_counts:
        raise ValueError(f"Every piece must have a length from 1 to {capacity}")
    return piece_counts, gap_counts


def _replicate_usable_gaps(
    gaps: DataFrame, gap_counts: Counter, piece_counts: Counter
) -> DataFrame:
    """Keep gaps that fit some piece, replicating each once per piece it is guaranteed to hold.

    This lets a large gap take many short pieces in one round. Replication is capped once there are
    enough slots for all pieces.
    """
    max_length = max(piece_counts)

    def count_slots(copies: int) -> int:
        return sum(
            count * min(size // max_length, copies)
            for size, count in gap_counts.items()
        )

    max_copies = bisect_left(
        range(max(gap_counts) // max_length), piece_counts.total(), key=count_slots
    )
    copies = F.greatest(
        F.least(F.floor(F.col("size") / max_length), F.lit(max_copies)), F.lit(1)
    )
    replicated_size = F.explode(F.array_repeat("size", copies.cast("int"))).alias(
        "size"
    )
    return gaps.filter(F.col("size") >= min(piece_counts)).select(
        "sequence_id", replicated_size
    )


@dataclass
class _NewSequencePlan:
    """A plan for new sequences, each filled greedily with pending pieces in rank order."""

    left: Counter
    pieces: int = 0
    rooms: Counter = field(default_factory=Counter)
    # Runs of sequences with equal piece counts: (first rank, first sequence, pieces per sequence).
    runs: list[tuple[int, int, int]] = field(default_factory=list)

    @classmethod
    def plan(
        cls, piece_counts: Counter, max_gap: int, capacity: int
    ) -> _NewSequencePlan:
        """Plan sequences for the pieces in the longest length range that fit no existing gap."""
        per_sequence = capacity // max(piece_counts)
        length_threshold = max(
            capacity // max(per_sequence + 1, 2 * per_sequence - 2), max_gap
        )
        plan = cls(piece_counts.copy())
        queue = sorted(piece_counts)
        while queue and queue[-1] > length_threshold:
            plan._open_alike(queue, capacity)
        return plan

    def sequence(self, rank: Column) -> Column:
        """Map a piece's rank to the zero-based index of its new sequence."""
        cases = [
            F.when(
                rank >= start,
                F.call_function("div", rank - start, F.lit(num_pieces)) + first_id,
            )
            for start, first_id, num_pieces in reversed(self.runs)
        ]
        return F.coalesce(*cases, F.lit(None).cast("bigint"))

    def _open_alike(self, queue: list[int], capacity: int) -> None:
        """Fill one sequence from the end of the queue, and repeat it while enough pieces remain."""
        layout, free_space = {}, capacity
        for length in reversed(queue):
            count = min(self.left[length], free_space // length)
            if count:
                layout[length] = count
                free_space -= count * length
            if count < self.left[length]:
                break
        copies = min(self.left[length] // count for length, count in layout.items())
        num_pieces = sum(layout.values())
        if not self.runs or self.runs[-1][2] != num_pieces:
            self.runs.append((self.pieces, self.rooms.total(), num_pieces))
        self.pieces += copies * num_pieces
        self.rooms[free_space] += copies
        self.left.subtract({length: copies * count for length, count in layout.items()})
        while queue and not self.left[queue[-1]]:
            del self.left[queue.pop()]
