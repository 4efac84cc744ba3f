"""Benchmark contamination detection using Wu-Manber multi-pattern search.

Documents and benchmark items are tokenized into words: A-Z is lowercased, and any non-alphanumeric
ASCII character is a delimiter. Each sliding window of ``window`` words in a benchmark item is a
pattern; a shorter item is a single pattern. Documents are searched within their partitions,
without a shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxweave.functions.columns import get_unique_column_name
from rxweave.llm.batches import (
    with_kernel_columns,
    lengths_to_offsets,
    share,
    encode_utf8,
)
from rxweave.llm.words import LOWERCASE_PUNCTUATION_TO_SPACE, Words
from rxweave.llm.wu_manber import Patterns, PatternSet
from rxweave.operators.skew import lookup
from rxweave.workspace import materialize

WINDOW_WORDS = 13

# A document is contaminated if at least one in this many of its words is part of a match.
WORDS_PER_HIT = 20

# Bytes of benchmark text per shard. The compiled pattern set is about five times that size.
SHARD_BYTES = 16 << 20

_SCHEMA = "n_words bigint, hit_words array<int>, item_ids array<string>"
_MATCH_COLUMNS = ("hit_words", "item_ids")


class BenchmarkIndex:
    """Searchable index of benchmark word windows that maps each window to its source items."""

    def __init__(self, items: Sequence[tuple[str | None, str]], window: int) -> None:
        words = Words.split(
            [text.encode() for _, text in items], LOWERCASE_PUNCTUATION_TO_SPACE
        )
        start, end, window_counts = words.windows(window)
        word_offsets = words.starts.astype(np.uint32)
        self._item_ids = pa.array([item_id for item_id, _ in items], pa.string())
        self._first_windows = lengths_to_offsets(window_counts)
        # Include the surrounding spaces so a window only matches whole words.
        self._windows = Patterns(words.text, word_offsets[start] - 1, word_offsets[end])
        self._patterns = PatternSet(self._windows)

    def search(self, texts: pa.Array) -> tuple[np.ndarray, pa.Array, list[list[str]]]:
        """Return the word count, matched word positions and matched item ids for each text."""
        words = Words.split(encode_utf8(texts), LOWERCASE_PUNCTUATION_TO_SPACE)
        start, end, window_ids = self._occurrences(words)
        size = end.max(initial=0) + 1
        coverage = np.cumsum(
            np.bincount(start, minlength=size) - np.bincount(end, minlength=size)
        )
        hits = np.flatnonzero(coverage)
        offsets = np.searchsorted(hits, words.firsts)
        positions = hits - np.repeat(words.firsts[:-1], np.diff(offsets))
        matches_by_text = np.split(window_ids, start.searchsorted(words.firsts[1:-1]))
        item_ids = [
            self._sources(matches) if len(matches) else []
            for matches in matches_by_text
        ]
        return words.counts, pa.ListArray.from_arrays(offsets, positions), item_ids

    def _occurrences(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each match's start and end word indices and window id, ordered by position.

        Matches that cross a text boundary are dropped.
        """
        matches = np.fromiter(self._patterns.search(words.text), (np.int64, 2))
        positions, window_ids = matches[np.argsort(matches[:, 0])].T
        lengths = self._windows.ends[window_ids] - self._windows.starts[window_ids]
        start, end = words.starts.searchsorted([positions + 1, positions + lengths])
        within_text = end <= words.firsts[words.firsts.searchsorted(start, "right")]
        return start[within_text], end[within_text], window_ids[within_text]

    def _sources(self, window_ids: np.ndarray) -> list[str]:
        with_duplicates = self._patterns.with_copies(np.unique(window_ids))
        item_indices = np.unique(
            self._first_windows.searchsorted(with_duplicates, "right") - 1
        )
        return sorted(set(self._item_ids.take(item_indices).drop_null().to_pylist()))


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    words_per_hit: int = WORDS_PER_HIT,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Match each document's full text against the ``(item_id, text)`` rows of ``benchmark``.

    Adds ``n_words``, ``hit_words`` (zero-based positions of the words covered by any matched
    window), ``n_hit``, ``item_ids`` (as sorted strings) and ``contaminated``.

    Null and empty texts have no words and are not contaminated. Duplicate items count once, items
    without words match nothing, and an item with a null id matches words but is omitted from
    ``item_ids``. The benchmark's size is computed first so it can be split into shards of about
    ``shard_bytes``, each requiring one pass over the texts. All document rows are preserved,
    including duplicates, and any column with the same name as an output is overwritten.
    """
    spark = docs.sparkSession
    items = benchmark.select(
        F.col("item_id").cast("string"), F.col("text").cast("string")
    )
    items = items.filter(F.isnotnull("text")).distinct()
    total_bytes = items.agg(F.sum(F.octet_length("text"))).first()[0] or 1
    num_shards = math.ceil(total_bytes / shard_bytes)

    def broadcast_index(shard: int) -> Broadcast:
        shard_items = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_shards)) == shard
        )
        return share(spark, BenchmarkIndex(shard_items.collect(), window))

    prior_matches = None
    for shard in range(1, num_shards):
        index = broadcast_index(shard)
        matches = _search_shard(docs.select("text"), index, prior_matches).filter(
            F.size("hit_words") > 0
        )
        prior_matches = materialize(
            matches.select(F.sha2("text", 256).alias("key"), *_MATCH_COLUMNS).distinct()
        )
        index.destroy()
    n_hit = F.size("hit_words").cast("bigint")
    return _search_shard(docs, broadcast_index(0), prior_matches).withColumns(
        {
            "n_hit": n_hit,
            "contaminated": (n_hit > 0) & (n_hit * words_per_hit >= F.col("n_words")),
        }
    )


def _search_shard(
    docs: DataFrame, index: Broadcast, prior_matches: DataFrame | None
) -> DataFrame:
    """Search one shard and merge the results with ``prior_matches``, keyed by text hash."""
    results = with_kernel_columns(
        docs, lambda texts: index.value.search(texts), _SCHEMA
    )
    if prior_matches is None:
        return results
    join_key = get_unique_column_name(results, "key")
    prior_col = get_unique_column_name(results, "before")
    prior_by_key = prior_matches.select(
        F.col("key").alias(join_key), F.struct(*_MATCH_COLUMNS).alias(prior_col)
    )
    joined = lookup(
        results.withColumn(join_key, F.sha2("text", 256)),
        prior_by_key,
        join_key,
        "left",
    )
    merged_cols = {
        name: F.coalesce(
            F.sort_array(F.array_union(name, F.col(prior_col)[name])), name
        )
        for name in _MATCH_COLUMNS
    }
    return joined.withColumns(merged_cols).drop(join_key, prior_col)
