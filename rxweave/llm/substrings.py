"""Exact substring deduplication using prefix-partitioned suffix trees.

The suffix tree of a corpus is too large for a single task, so it is partitioned into subtrees by
variable-length prefixes: a prefix with too many suffixes is extended until each group of prefixes
fits in memory (Mansour et al., "ERA", VLDB 2011). A task builds the subtrees of one group at a
time. An internal node at least ``window`` words deep is a repeat, and all of its leaves except the
earliest are duplicates. Overlapping or adjacent duplicates are merged into maximal spans.

Shuffling suffixes individually would send each word ``window`` times. Instead, each prefix starts
with a minimizer, the minimum hash of the short n-grams in the suffix's first window. Identical
windows share a minimizer, as do most adjacent suffixes, which are then shuffled as one text span.
Hashes are only used for partitioning: the trees compare the actual words, so the result is exact.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxweave.llm.batches import (
    with_kernel_columns,
    iter_chunk_slices,
    map_batches,
    share,
    encode_utf8,
)
from rxweave.llm.suffix_tree import Suffixes
from rxweave.operators.skew import lookup, get_shuffle_partitions

WINDOW_WORDS = 20

# Average number of suffixes per group. A task needs about 200 bytes per suffix.
GROUP_SUFFIXES = 500_000

# Caps the size of the prefix table, which uses eight bytes per skewed cell at each prefix length.
MAX_SKEWED_CELLS = 2_000_000

_MINIMIZER_WORDS = 3
_CHUNK_BYTES = 5 << 20
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# A prefix is extended if it has more than 1 / _PREFIXES_PER_GROUP of a group's suffixes.
_PREFIXES_PER_GROUP = 4

# A routed row holds either packed suffixes for a group or a repeated span found map-side.
_PACKED_SUFFIXES_ARROW_SCHEMA = pa.schema(
    {
        "group": pa.int64(),
        "size": pa.int64(),
        "places": pa.binary(),
        "text": pa.binary(),
    }
)
_REPEATS_ARROW_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "start": pa.int64(), "end": pa.int64()}
)
_REPEATS_SCHEMA = "doc_id bigint, start bigint, end bigint"
_ROUTED_SCHEMA = (
    f"group bigint, size bigint, places binary, text binary, {_REPEATS_SCHEMA}"
)
_REMOVAL_SCHEMA = (
    "n_words bigint, n_removed bigint, "
    "removed_spans array<struct<start: bigint, end: bigint>>, kept_text string"
)


@dataclass(frozen=True)
class PrefixTable:
    """Partitioning plan that determines each suffix's prefix length and group.

    Prefixes are counted in ``cells`` hash buckets, so collisions can only overestimate a count.
    ``crowded`` lists, for each prefix length, the skewed cells whose prefixes are extended. A prefix
    starts as the minimizer alone, then grows to include 1, 2, 4, ... words, up to the full window.
    """

    window: int
    cells: int
    groups: int = 1
    crowded: tuple[np.ndarray, ...] = ()

    def words_at(self, level: int) -> int:
        """Return the number of words in a prefix that has been extended ``level`` times."""
        return min(2**level // 2, self.window)

    def prefixes(self, suffixes: Suffixes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return prefix hashes, indices of the suffixes extended at every level, and a repeat mask.

        Suffixes with skewed minimizers are first deduplicated within their chunk using a local
        suffix tree, keeping only the earliest leaf of each node at least ``window`` deep. Even a
        passage found in a third of all documents is therefore shuffled only once per chunk.
        """
        word_hashes = suffixes.words.hashes()
        prefixes = _compute_minimizers(word_hashes, self.window)[suffixes.at]
        active = np.arange(len(suffixes))
        is_repeat = np.zeros(len(suffixes), bool)
        for level, skewed_cells in enumerate(self.crowded):
            active = active[
                np.isin(_hash_to_bucket(prefixes[active], self.cells), skewed_cells)
            ]
            if level == 0:
                is_repeat[active] = suffixes.take(active).repeats()
                active = active[~is_repeat[active]]
            for offset in range(self.words_at(level), self.words_at(level + 1)):
                prefixes[active] = (
                    _mix_hashes(prefixes[active])
                    + word_hashes[suffixes.at[active] + offset]
                )
        return prefixes, active, is_repeat


def remove_repeats(
    docs: DataFrame, window: int = WINDOW_WORDS, group_suffixes: int = GROUP_SUFFIXES
) -> DataFrame:
    """Remove every word in a ``window``-word sequence that also occurs earlier in the corpus.

    Words are split on ASCII whitespace and compared without normalization. Occurrences are ordered
    by ``doc_id``, then by start offset. Adds ``n_words``, ``n_removed``, ``removed_spans`` (maximal
    word ranges, end exclusive) and ``kept_text`` (the remaining words joined by single spaces).

    Null text is treated as empty. Rows that share a ``doc_id`` are treated as one document: they
    are not duplicates of each other, and the same spans are removed from each. Rows with a null
    ``doc_id`` cannot be ordered, so they are excluded from matching. No rows are dropped, and
    existing columns with the same name as an output column are overwritten.
    """
    sorted_spans = F.sort_array(F.collect_set(F.struct("start", "end"))).alias(
        "removed_spans"
    )
    spans_df = (
        find_repeats(docs, window, group_suffixes).groupBy("doc_id").agg(sorted_spans)
    )
    joined_df = lookup(docs.drop("removed_spans"), spans_df, "doc_id", "left")
    text_and_spans = F.struct(
        F.col("text").cast("string").alias("text"), "removed_spans"
    )
    return with_kernel_columns(
        joined_df, _remove_spans, _REMOVAL_SCHEMA, text_and_spans
    )


def find_repeats(
    docs: DataFrame, window: int = WINDOW_WORDS, group_suffixes: int = GROUP_SUFFIXES
) -> DataFrame:
    """Return ``(doc_id, start, end)`` word ranges covering all repeats after the first occurrence.

    The ranges may overlap.
    """
    spark = docs.sparkSession
    texts_df = docs.select(
        F.col("doc_id").cast("bigint"), F.col("text").cast("string")
    ).dropna()
    table = share(spark, partition_prefixes(texts_df, window, group_suffixes))
    # Groups are similar in size, so round-robin assignment balances better than hash partitioning.
    n_partitions = get_shuffle_partitions(spark)
    partition_id = F.pmod(
        F.coalesce("group", F.hash("doc_id")), F.lit(n_partitions)
    ).cast("int")
    return (
        map_batches(texts_df, partial(_route_suffixes, table=table), _ROUTED_SCHEMA)
        .repartitionById(n_partitions, partition_id)
        .sortWithinPartitions("group")
        .mapInArrow(
            partial(_search_groups, window=window, capacity=2 * group_suffixes),
            _REPEATS_SCHEMA,
        )
    )


def partition_prefixes(
    texts_df: DataFrame, window: int, group_suffixes: int
) -> PrefixTable:
    """Build the prefix table by repeatedly counting prefixes and extending the skewed ones."""
    spark = texts_df.sparkSession
    skew_threshold = math.ceil(group_suffixes / _PREFIXES_PER_GROUP)
    # A word takes at least two bytes, so the average cell stays well below the threshold.
    total_bytes = texts_df.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    table = PrefixTable(window, cells=2 * total_bytes // skew_threshold + 1)
    while table.words_at(len(table.crowded)) < window:
        count_prefixes = partial(_count_prefixes, table=share(spark, table))
        cell_counts = map_batches(
            texts_df, count_prefixes, "cell bigint, size bigint"
        ).groupBy("cell")
        cell_counts = cell_counts.agg(F.sum("size").alias("size"))
        skewed_cell = F.when(F.col("size") > skew_threshold, F.col("cell"))
        cell_sizes = dict(
            cell_counts.groupBy(skewed_cell)
            .agg(F.sum("size"))
            .take(MAX_SKEWED_CELLS + 1)
        )
        if len(cell_sizes) > MAX_SKEWED_CELLS:
            raise ValueError("Too many prefixes are crowded; raise group_suffixes")
        if not table.crowded:
            required_groups = math.ceil(sum(cell_sizes.values()) / group_suffixes)
            table = replace(
                table, groups=max(required_groups, 4 * get_shuffle_partitions(spark))
            )
        skewed_cells = [cell for cell in cell_sizes if cell is not None]
        if not skewed_cells:
            break
        table = replace(table, crowded=(*table.crowded, np.array(skewed_cells)))
    return table


def _mix_hashes(hashes: np.ndarray) -> np.ndarray:
    product = hashes * _HASH_MULTIPLIER
    return product ^ product >> np.uint64(32)


def _hash_to_bucket(prefixes: np.ndarray, n_buckets: int) -> np.ndarray:
    return (_mix_hashes(prefixes) % np.uint64(n_buckets)).view(np.int64)


def _compute_minimizers(word_hashes: np.ndarray, window: int) -> np.ndarray:
    """Return the minimum n-gram hash of the window starting at each position."""
    width = min(_MINIMIZER_WORDS, window)
    minimizers = word_hashes
    for offset in range(1, width):
        minimizers = minimizers[:-1] * _HASH_MULTIPLIER + word_hashes[offset:]
    ngram_count = 1
    while width < window:
        step = min(ngram_count, window - width)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        ngram_count = ngram_count + step
        width = width + step
    return minimizers


def _suffix_chunks(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[Suffixes]:
    for batch in batches:
        for chunk in iter_chunk_slices(batch["text"], _CHUNK_BYTES):
            doc_ids = batch["doc_id"][chunk].to_numpy()
            yield Suffixes.of(
                encode_utf8(batch["text"][chunk]),
                doc_ids,
                np.zeros_like(doc_ids),
                window,
            )


def _count_prefixes(
    batches: Iterator[pa.RecordBatch], table: Broadcast
) -> Iterator[pa.RecordBatch]:
    cell_sizes = Counter()
    for suffixes in _suffix_chunks(batches, table.value.window):
        prefixes, active, _ = table.value.prefixes(suffixes)
        cells, counts = np.unique(
            _hash_to_bucket(prefixes[active], table.value.cells), return_counts=True
        )
        cell_sizes.update(dict(zip(cells.tolist(), counts.tolist())))
    if cell_sizes:
        yield pa.record_batch(
            {"cell": list(cell_sizes), "size": list(cell_sizes.values())}
        )


def _route_suffixes(
    batches: Iterator[pa.RecordBatch], table: Broadcast
) -> Iterator[pa.RecordBatch]:
    for suffixes in _suffix_chunks(batches, table.value.window):
        prefixes, _, is_repeat = table.value.prefixes(suffixes)
        packed = suffixes.take(~is_repeat).pack(
            _hash_to_bucket(prefixes[~is_repeat], table.value.groups)
        )
        rows = [
            dict(zip(_PACKED_SUFFIXES_ARROW_SCHEMA.names, (group, size, *payload)))
            for group, size, payload in packed
        ]
        arrow_tables = [
            pa.Table.from_pylist(rows, _PACKED_SUFFIXES_ARROW_SCHEMA),
            pa.table(_build_repeats_batch(suffixes.take(is_repeat))),
        ]
        yield from pa.concat_tables(
            arrow_tables, promote_options="default"
        ).to_batches()


def _search_groups(
    batches: Iterator[pa.RecordBatch], window: int, capacity: int
) -> Iterator[pa.RecordBatch]:
    """Find repeats one group at a time, passing through rows with a null group."""
    for group, keyed_batches in groupby(
        _split_batches_by_group(batches), itemgetter(0)
    ):
        group_batches = (batch for _, batch in keyed_batches)
        if group < 0:
            yield from (
                batch.select(_REPEATS_ARROW_SCHEMA.names) for batch in group_batches
            )
        else:
            yield from _search_group(group_batches, window, capacity)


def _split_batches_by_group(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in batches:
        groups, offsets = np.unique(
            batch["group"].fill_null(-1).to_numpy(), return_index=True
        )
        for group, start, end in zip(groups, offsets, [*offsets[1:], len(batch)]):
            yield group, batch[start:end]


def _search_group(
    group_batches: Iterator[pa.RecordBatch], window: int, capacity: int
) -> Iterator[pa.RecordBatch]:
    """Yield the repeated spans in a single group.

    Identical windows always share a prefix, so they cannot be split across groups. If they push the
    buffer over ``capacity``, it is deduplicated early and only the first occurrences are retained.
    """
    payloads, n_buffered = [], 0
    for row in (row for batch in group_batches for row in batch.to_pylist()):
        if n_buffered > capacity:
            suffixes = Suffixes.unpack(payloads, window)
            is_repeat = suffixes.repeats()
            yield _build_repeats_batch(suffixes.take(is_repeat))
            deduplicated = suffixes.take(~is_repeat)
            [(_, n_buffered, payload)] = deduplicated.pack(
                np.zeros(len(deduplicated), np.int64)
            )
            payloads = [payload]
            capacity = max(capacity, 2 * n_buffered)
        payloads.append((row["places"], row["text"]))
        n_buffered += row["size"]
    suffixes = Suffixes.unpack(payloads, window)
    yield _build_repeats_batch(suffixes.take(suffixes.repeats()))


def _build_repeats_batch(repeats: Suffixes) -> pa.RecordBatch:
    run_starts, span_lengths = repeats.stretches()
    starts = repeats.starts[run_starts]
    return pa.record_batch(
        [repeats.doc_ids[run_starts], starts, starts + span_lengths],
        schema=_REPEATS_ARROW_SCHEMA,
    )


def _remove_spans(rows: pa.StructArray) -> list[tuple]:
    results = []
    for text, spans in zip(
        encode_utf8(rows.field("text")), rows.field("removed_spans").to_pylist()
    ):
        words = text.split()
        merged_spans = []
        kept_words = []
        position = 0
        for start, end in map(itemgetter("start", "end"), spans or ()):
            if start >= len(words):
                break
            if not merged_spans or start > position:
                kept_words += words[position:start]
                merged_spans.append({"start": start})
            position = merged_spans[-1]["end"] = max(position, min(end, len(words)))
        kept_words += words[position:]
        results.append(
            (
                len(words),
                len(words) - len(kept_words),
                merged_spans,
                b" ".join(kept_words),
            )
        )
    return list(zip(*results))
