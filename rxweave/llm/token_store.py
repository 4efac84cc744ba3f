"""Store token ids in flat binary files with Elias-Fano encoded document offsets.

A store is a directory of shards ordered by ascending ``doc_id``:

* ``<shard>.ids``: the concatenated token ids as little-endian unsigned integers, two bytes each if
  the vocabulary fits and four otherwise. A trainer can memory-map this file directly.
* ``<shard>.index``: a magic number and two Elias-Fano sequences. The first holds each document's
  start offset plus the final end offset; the second holds each ``doc_id`` minus the shard's first.
* ``manifest``: a Parquet table with one row per shard, including its global token offset.

Each task attempt writes to unique file names, and the manifest lists only the attempts that Spark
committed. Files from a lost executor are therefore never read, and a store without a manifest is
incomplete. The directory may be on any filesystem that PyArrow supports.
"""

from __future__ import annotations

import re
import uuid
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxweave.llm.batches import (
    binary_array,
    iter_chunk_slices,
    map_batches,
    lengths_to_offsets,
    share,
)
from rxweave.llm.elias_fano import EliasFano
from rxweave.llm.tokenizer import ENCODING_CHUNK_BYTES, ID_TYPE, DocumentEncoder
from rxweave.operators.ranking import with_running_total
from rxweave.operators.skew import get_shuffle_partitions
from rxweave.sources import filesystem
from rxweave.sources.parquet import write_parquet
from rxweave.workspace import materialize

# Soft limits: a shard is closed after writing the chunk that reaches either one.
SHARD_TOKENS = 1 << 27
SHARD_DOCUMENTS = 1 << 18

_MAGIC = b"RXEF\x01"
_TOKENS_PER_READ = 1 << 20
_SHARD_SCHEMA = (
    "shard string, first_doc_id bigint, last_doc_id bigint, "
    "n_docs bigint, n_tokens bigint, id_bytes bigint"
)

# A chunk's document ids, token ids, and document offsets into the token ids.
_EncodedChunk = tuple[np.ndarray, np.ndarray, np.ndarray]


def write_token_store(
    docs: DataFrame,
    folder: str,
    encoder: DocumentEncoder,
    shard_tokens: int = SHARD_TOKENS,
) -> DataFrame:
    """Tokenize each document in full, write a store to a new ``folder``, and return its manifest.

    Null or empty text is encoded as just the end-of-document token. Rows that share a ``doc_id`` are
    all stored, ordered by text; rows with a null ``doc_id`` cannot be looked up and are dropped.
    Other columns are ignored. Empty input produces a store with no shards.
    """
    spark = docs.sparkSession
    filesystem.require_absent(spark, folder)
    filesystem.make_dir(spark, folder)
    write_shards = partial(
        _write_shards,
        folder=filesystem.qualify(spark, folder),
        encoder=share(spark, encoder),
        shard_tokens=shard_tokens,
    )
    sorted_df = (
        docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
        .filter(F.isnotnull("doc_id"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    shards_df = materialize(map_batches(sorted_df, write_shards, _SHARD_SCHEMA))
    manifest_df = with_running_total(
        shards_df, ["first_doc_id", "shard"], F.col("n_tokens"), "start"
    )
    return write_parquet(manifest_df, f"{folder}/manifest")


def read_token_store(
    spark: SparkSession, folder: str, first_id: int = -(2**63), last_id: int = 2**63 - 1
) -> DataFrame:
    """Read ``(doc_id, start, n_tokens, ids)`` for documents ``first_id`` to ``last_id`` inclusive.

    ``start`` is the document's global token offset, and ``ids`` holds little-endian unsigned 32-bit
    integers. Only the shards and byte ranges containing the requested documents are read.
    """
    manifest_df = spark.read.schema(f"{_SHARD_SCHEMA}, start bigint").parquet(
        f"{folder}/manifest"
    )
    read_shards = partial(
        _read_shards,
        folder=filesystem.qualify(spark, folder),
        first_id=first_id,
        last_id=last_id,
    )
    return (
        manifest_df.filter(
            (F.col("last_doc_id") >= first_id) & (F.col("first_doc_id") <= last_id)
        )
        .repartition(get_shuffle_partitions(spark), "shard")
        .mapInArrow(
            read_shards, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
        )
    )


def _write_shards(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    encoder: Broadcast,
    shard_tokens: int,
) -> Iterator[pa.RecordBatch]:
    encoded_chunks = (
        (
            batch["doc_id"][chunk].to_numpy().copy(),
            *encoder.value.encode(batch["text"][chunk]),
        )
        for batch in batches
        for chunk in iter_chunk_slices(
            batch["text"], min(ENCODING_CHUNK_BYTES, shard_tokens)
        )
    )
    attempt_id = uuid.uuid4().hex
    for shard_idx, first_chunk in enumerate(encoded_chunks):
        id_bytes = 2 if encoder.value.largest_id < 2**16 else 4
        shard_name = f"{attempt_id}-{shard_idx:06}"
        yield _write_shard(
            chain([first_chunk], encoded_chunks),
            folder,
            shard_name,
            id_bytes,
            shard_tokens,
        )


def _write_shard(
    encoded_chunks: Iterator[_EncodedChunk],
    folder: str,
    shard_name: str,
    id_bytes: int,
    shard_tokens: int,
) -> pa.RecordBatch:
    """Write chunks until the shard is full, and return its manifest row."""
    arrow_fs, path = _resolve_filesystem(f"{folder}/{shard_name}")
    doc_id_chunks = []
    length_chunks = []
    n_docs = 0
    n_tokens = 0
    with arrow_fs.open_output_stream(f"{path}.ids") as stream:
        for doc_ids, token_ids, doc_offsets in encoded_chunks:
            stream.write(token_ids.astype(f"<u{id_bytes}").tobytes())
            doc_id_chunks.append(doc_ids)
            length_chunks.append(np.diff(doc_offsets))
            n_docs, n_tokens = n_docs + len(doc_ids), n_tokens + len(token_ids)
            if n_tokens >= shard_tokens or n_docs >= SHARD_DOCUMENTS:
                break
    doc_ids = np.concatenate(doc_id_chunks)
    with arrow_fs.open_output_stream(f"{path}.index") as stream:
        stream.write(_MAGIC)
        stream.write(
            EliasFano.encode(
                lengths_to_offsets(np.concatenate(length_chunks))
            ).to_bytes()
        )
        stream.write(
            EliasFano.encode((doc_ids - doc_ids[0]).view(np.uint64)).to_bytes()
        )
    manifest_row = {
        "shard": shard_name,
        "first_doc_id": doc_ids[0],
        "last_doc_id": doc_ids[-1],
    }
    sizes = {"n_docs": n_docs, "n_tokens": n_tokens, "id_bytes": id_bytes}
    return pa.RecordBatch.from_pylist([manifest_row | sizes])


def _read_shards(
    batches: Iterator[pa.RecordBatch], folder: str, first_id: int, last_id: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for shard in batch.to_pylist():
            yield from _read_shard(shard, folder, first_id, last_id)


def _read_shard(
    shard: dict, folder: str, first_id: int, last_id: int
) -> Iterator[pa.RecordBatch]:
    arrow_fs, path = _resolve_filesystem(f"{folder}/{shard['shard']}")
    with arrow_fs.open_input_stream(f"{path}.index") as stream:
        if stream.read(len(_MAGIC)) != _MAGIC:
            raise ValueError(f"Not a token index: {path}.index")
        offset_index = EliasFano.read(stream)
        relative_doc_ids = EliasFano.read(stream)
    base_doc_id = shard["first_doc_id"]
    id_bytes = shard["id_bytes"]
    first_idx = bisect_left(relative_doc_ids, first_id - base_doc_id)
    end_idx = bisect_right(relative_doc_ids, last_id - base_doc_id)
    doc_ids = (
        relative_doc_ids.select(np.arange(first_idx, end_idx)).view(np.int64)
        + base_doc_id
    )
    doc_offsets = offset_index.select(np.arange(first_idx, end_idx + 1)).view(np.int64)
    batch_starts = np.flatnonzero(
        np.diff(doc_offsets[:-1] // _TOKENS_PER_READ, prepend=-1)
    )
    with arrow_fs.open_input_file(f"{path}.ids") as file:
        for start, end in zip(batch_starts, [*batch_starts[1:], len(doc_ids)]):
            local_offsets = doc_offsets[start : end + 1] - doc_offsets[start]
            buffer = file.read_at(
                local_offsets[-1] * id_bytes, doc_offsets[start] * id_bytes
            )
            token_ids = np.frombuffer(
                buffer, f"<u{id_bytes}", local_offsets[-1]
            ).astype(ID_TYPE)
            yield pa.record_batch(
                {
                    "doc_id": doc_ids[start:end],
                    "start": doc_offsets[start:end] + shard["start"],
                    "n_tokens": np.diff(local_offsets),
                    "ids": binary_array(
                        token_ids, local_offsets * ID_TYPE.itemsize
                    ).cast(pa.binary()),
                }
            )


def _resolve_filesystem(qualified_path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified Hadoop path to a PyArrow filesystem and path."""
    if qualified_path.startswith("file:"):
        return fs.LocalFileSystem(), qualified_path.removeprefix("file:")
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", qualified_path))
