"""Language identification with hyperdimensional profiles.

Each letter maps to a fixed random vector of +1 and -1. A trigram is encoded by binding (element-wise
multiplying) its letter vectors, with the first rotated twice and the second once to preserve order.
A text profile bundles (sums) its trigram vectors, and a language prototype bundles the profiles of
its training texts. The predicted language is the one whose prototype has the highest cosine
similarity (Joshi, Halseth and Kanerva, "Language geometry using random indexing", 2016).
"""

from __future__ import annotations

import hashlib
import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxweave.llm.batches import (
    with_kernel_columns,
    iter_chunk_slices,
    map_batches,
    lengths_to_offsets,
    share,
)
from rxweave.llm.words import SPACE

UNDETERMINED = "und"
DIMENSIONS = 2048

# Limits the model size, since the model stores one vector per language.
MAX_LANGUAGES = 1000

_NGRAM_SIZE = 3
_CODE_POINT_BITS = 21

# Maximum number of trigram vectors held in memory at a time.
_GRAMS_PER_BLOCK = 4096


@dataclass(frozen=True)
class LanguageModel:
    """Sorted language labels and an L2-normalized prototype vector for each."""

    languages: tuple[str, ...]
    prototypes: np.ndarray

    @property
    def chance_score(self) -> float:
        """Cosine similarity that unrelated profiles rarely reach (three standard deviations)."""
        return 3 / math.sqrt(self.prototypes.shape[1])

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """Return each text's language and cosine similarity; ties go to the first language."""
        if not self.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        profiles = bundle_trigrams(
            texts, np.arange(len(texts)), self.prototypes.shape[1]
        )
        similarities = np.einsum("td,ld->tl", _l2_normalize(profiles), self.prototypes)
        nearest = np.array(self.languages, object)[similarities.argmax(axis=1)]
        predictions = np.where(profiles.any(axis=1), nearest, UNDETERMINED)
        return predictions.tolist(), similarities.max(axis=1).clip(0, 1)


def train_language_model(
    docs: DataFrame, dimensions: int = DIMENSIONS
) -> LanguageModel:
    """Train one prototype per ``lang`` on the full ``text``, skipping rows with a null language.

    Each task pre-aggregates to one integer vector per language, so a dominant language causes no
    skew and the model does not depend on the partitioning.
    """
    labelled_df = docs.select(
        F.col("lang").cast("string"), F.col("text").cast("string")
    )
    labelled_df = labelled_df.filter(F.isnotnull("lang"))
    language_rows = labelled_df.select("lang").distinct().take(MAX_LANGUAGES + 1)
    if len(language_rows) > MAX_LANGUAGES:
        raise ValueError(f"The column lang has more than {MAX_LANGUAGES} values")
    languages = tuple(sorted(row.lang for row in language_rows))
    aggregate_partition = partial(_bundle_by_language, dimensions=dimensions)
    sums_df = (
        map_batches(labelled_df, aggregate_partition, "lang string, sums array<bigint>")
        .select("lang", F.posexplode("sums").alias("axis", "value"))
        .groupBy("lang", "axis")
        .agg(F.sum("value"))
    )
    language_to_index = {language: index for index, language in enumerate(languages)}
    prototypes = np.zeros((len(languages), dimensions))
    for language, axis, value in sums_df.collect():
        prototypes[language_to_index[language], axis] = value
    return LanguageModel(languages, _l2_normalize(prototypes))


def collect_alphabet(docs: DataFrame) -> str:
    """Return the distinct lowercased letters of all texts with a non-null ``lang``."""
    texts_df = docs.filter(F.isnotnull("lang")).select(F.col("text").cast("string"))
    letters_df = map_batches(texts_df, _distinct_letters, "letter string").distinct()
    return "".join(sorted(row.letter for row in letters_df.collect()))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its cosine similarity ``score`` (0 to 1), using only the full text.

    Null texts and texts without letters get ``und`` with score 0, as do all texts if the model has
    no languages. Ties go to the language that sorts first. All rows are preserved, including
    duplicates, and existing columns with an output name are overwritten.
    """
    broadcast_model = share(docs.sparkSession, model)
    return with_kernel_columns(
        docs,
        lambda texts: broadcast_model.value.predict(texts),
        "lang_pred string, score double",
    )


def bundle_trigrams(
    texts: pa.Array, group_ids: np.ndarray, dimensions: int
) -> np.ndarray:
    """Sum the trigram vectors of the texts in each group, given zero-based group ids.

    Each distinct trigram is encoded once, then weighted by its count in a matrix product.
    """
    trigrams, lengths = _extract_trigrams(texts)
    encoded = pa.array(trigrams).dictionary_encode()
    trigram_ids = encoded.indices.to_numpy()
    vocabulary = encoded.dictionary.to_numpy()
    num_groups = int(group_ids.max()) + 1
    flat_ids = np.repeat(group_ids * _GRAMS_PER_BLOCK, lengths) + trigram_ids
    profiles = np.zeros((num_groups, dimensions))
    for start in range(0, len(vocabulary), _GRAMS_PER_BLOCK):
        vectors = _bind_trigrams(
            vocabulary[start : start + _GRAMS_PER_BLOCK], dimensions
        )
        in_block = (trigram_ids >= start) & (trigram_ids < start + len(vectors))
        counts = np.bincount(
            flat_ids[in_block] - start, minlength=num_groups * _GRAMS_PER_BLOCK
        )
        profiles += (
            counts.reshape(num_groups, -1)[:, : len(vectors)].astype(np.float32)
            @ vectors
        )
    return profiles


def letter_vector(code_point: int, dimensions: int) -> np.ndarray:
    """Return the deterministic pseudorandom vector for a letter of any script."""
    digest = hashlib.shake_128(code_point.to_bytes(4, "little")).digest(
        math.ceil(dimensions / 8)
    )
    return 1 - 2 * np.unpackbits(
        np.frombuffer(digest, np.uint8), count=dimensions
    ).astype(np.int8)


def _bind_trigrams(grams: np.ndarray, dimensions: int) -> np.ndarray:
    shifts = _CODE_POINT_BITS * np.arange(_NGRAM_SIZE)[:, None]
    alphabet, indices = np.unique(
        grams >> shifts & (2**_CODE_POINT_BITS - 1), return_inverse=True
    )
    letter_vectors = np.stack(
        [letter_vector(letter, dimensions) for letter in alphabet.tolist()]
    )
    trigram_vectors = np.ones((len(grams), dimensions), np.int8)
    for rotations, letter_ids in enumerate(indices.reshape(_NGRAM_SIZE, -1)):
        trigram_vectors *= np.roll(letter_vectors, rotations, axis=1)[letter_ids]
    return trigram_vectors.astype(np.float32)


def _extract_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return all trigrams as packed code points, and the trigram count of each text.

    Texts are lowercased and space-padded at both ends. Runs of non-letters collapse to one space.
    """
    padded = [f" {text or ''} " for text in texts.to_pylist()]
    starts = lengths_to_offsets([len(text) for text in padded])[:-1]
    codes = np.frombuffer("".join(padded).encode("utf-32-le"), np.int32).astype(
        np.int64
    )
    translation_table = np.bincount(codes)
    for code in np.flatnonzero(translation_table).tolist():
        translation_table[code] = (
            ord(chr(code).lower()[0]) if chr(code).isalpha() else SPACE
        )
    codes = translation_table[codes]
    keep_mask = codes != SPACE
    keep_mask[1:] |= keep_mask[:-1]
    keep_mask[starts] = True
    codes = codes[keep_mask]
    lengths = np.add.reduceat(keep_mask, starts, dtype=np.int64)
    trigrams = (
        codes[:-2] << _CODE_POINT_BITS | codes[1:-1]
    ) << _CODE_POINT_BITS | codes[2:]
    # Consecutive spaces occur only at the boundary between two texts.
    is_letter = codes != SPACE
    within_text = is_letter[1:-1] | (is_letter[:-2] & is_letter[2:])
    return trigrams[within_text], np.maximum(lengths - (_NGRAM_SIZE - 1), 0)


def _bundle_by_language(
    batches: Iterator[pa.RecordBatch], dimensions: int
) -> Iterator[pa.RecordBatch]:
    sums = defaultdict(lambda: np.zeros(dimensions, np.int64))
    for batch in batches:
        for chunk in iter_chunk_slices(batch["text"]):
            languages = batch["lang"][chunk].dictionary_encode()
            profiles = bundle_trigrams(
                batch["text"][chunk], languages.indices.to_numpy(), dimensions
            )
            for language, profile in zip(languages.dictionary.to_pylist(), profiles):
                sums[language] += profile.astype(np.int64)
    if sums:
        yield pa.record_batch({"lang": list(sums), "sums": list(sums.values())})


def _distinct_letters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    seen = set()
    for batch in batches:
        for chunk in iter_chunk_slices(batch["text"]):
            joined = "".join(batch["text"][chunk].drop_null().to_pylist())
            codes = np.frombuffer(joined.encode("utf-32-le"), np.int32)
            seen.update(np.flatnonzero(np.bincount(codes)).tolist())
    letters = {chr(code).lower()[0] for code in seen if chr(code).isalpha()}
    yield pa.record_batch({"letter": pa.array(sorted(letters), pa.string())})


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
