"""A document quality classifier, co-trained on two views (Blum and Mitchell, COLT 1998).

* The *content* view uses the text's words and their prefixes and suffixes.
* The *metadata* view uses the page's source, language, size, line layout and character class
  distribution. It has no word features.

Each view has its own logistic regression. In every round, each model scores all unlabelled
documents and passes its most confident predictions to the other as pseudo-labels. Both are then
calibrated on a labelled holdout set, and a weighted sum of their log-odds gives one probability.

Texts are read once. Each round scans materialized features, and fitting uses only bounded samples.
"""

from __future__ import annotations

import math
import string
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxweave.llm.batches import (
    with_kernel_columns,
    binary_array,
    sample_rows,
    share,
    encode_utf8,
)
from rxweave.llm.logistic import (
    FEATURE_TYPE,
    FEATURES,
    FeatureMatrix,
    fit_calibration,
    fit_logistic,
)
from rxweave.llm.words import WHITESPACE_TO_SPACE, Words
from rxweave.operators.skew import lookup
from rxweave.workspace import materialize

VIEWS = ("content", "metadata")
METADATA_COLUMNS = ("source", "lang")

# Maximum number of labelled documents to use. Every fourth is held out for calibration.
MAX_LABELLED = 12_000
ROUNDS = 3

# Pseudo-label quota per view and round, and the minimum confidence for a pseudo-label.
LABELS_PER_ROUND = 500
MIN_CONFIDENCE = 0.9

_CALIBRATION_SHARE = 4
_STEPS_PER_FIT = 15
_CHUNK_BYTES = 5 << 20
_AFFIX_BYTES = 3
_CHARACTER_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " \t",
    "\r\n",
    ".,;:'\"-()",
    "!?",
    "|/\\<>[]{}=_",
    "#$%&*+@^`~",
)


@dataclass(frozen=True)
class QualityModel:
    """Per-view weights, calibrations and received pseudo-label counts, plus ensemble weights."""

    weights: dict[str, np.ndarray]
    calibrations: dict[str, np.ndarray]
    combination: np.ndarray
    pseudo_labels: dict[str, int]


def classify_quality(
    docs: DataFrame, labels_df: DataFrame, threshold: float = 0.5
) -> DataFrame:
    """Co-train on the ``(doc_id, quality)`` rows of ``labels_df`` and score every document.

    Returns ``(doc_id, content_score, metadata_score, score, keep)``. Scores are probabilities of
    good quality, and ``keep`` is true when ``score >= threshold``. Null text is treated as empty,
    and a null source or language as its own category. Without labels, all scores are 0.5. Every
    row is scored, including those with null or duplicate ids, and other columns are ignored.
    See :func:`co_train` for how invalid or conflicting labels are handled.
    """
    features_df = materialize(extract_views(docs))
    scored_df = score_quality(features_df, co_train(features_df, labels_df))
    return scored_df.withColumn("keep", F.col("score") >= threshold)


def extract_views(
    docs: DataFrame, metadata_cols: Sequence[str] = METADATA_COLUMNS
) -> DataFrame:
    """Extract both views' hashed features from full texts as ``(doc_id, content, metadata)``."""
    tags = F.array(*[F.xxhash64(F.lit(name), name) for name in metadata_cols]).cast(
        "array<bigint>"
    )
    page = F.struct(F.col("text").cast("string").alias("text"), tags.alias("tags"))
    features_df = with_kernel_columns(
        docs,
        _extract_view_features,
        "content binary, metadata binary",
        page,
        _CHUNK_BYTES,
    )
    return features_df.select("doc_id", *VIEWS)


def co_train(
    features_df: DataFrame,
    labels_df: DataFrame,
    rounds: int = ROUNDS,
    labels_per_round: int = LABELS_PER_ROUND,
    max_labelled: int = MAX_LABELLED,
) -> QualityModel:
    """Train both views on up to ``max_labelled`` labelled documents and each other's pseudo-labels.

    ``features_df`` should be materialized. Labels other than 0 and 1, and labels for unknown
    documents, are ignored. Conflicting labels resolve to 0 (low quality). Ties in pseudo-label
    confidence are broken by ascending id.
    """
    valid_labels_df = labels_df.filter(F.col("quality").isin(0, 1))
    doc_labels_df = valid_labels_df.groupBy("doc_id").agg(
        F.min("quality").cast("int").alias("label")
    )
    doc_labels_df = materialize(
        lookup(
            doc_labels_df,
            features_df.select("doc_id").distinct(),
            "doc_id",
            "left_semi",
        )
    )
    labelled = _collect_with_features(
        sample_rows(doc_labels_df, "doc_id", max_labelled), features_df
    )
    is_holdout = np.arange(len(labelled)) % _CALIBRATION_SHARE == _CALIBRATION_SHARE - 1
    seed_set = labelled.filter(~is_holdout)
    positive_rate = (seed_set["label"].to_numpy().sum() + 1) / (len(seed_set) + 2)

    train_sets = {view: seed_set.select(["doc_id", "label", view]) for view in VIEWS}
    weights = {
        view: _fit_view(train_sets[view], view, np.zeros(FEATURES + 1))
        for view in VIEWS
    }
    pseudo_labelled_ids = []
    for _ in range(rounds):
        scored_df = _with_logits(features_df, weights).filter(
            ~F.col("doc_id").isin(pseudo_labelled_ids)
        )
        unlabelled_df = lookup(scored_df.dropna(), doc_labels_df, "doc_id", "left_anti")
        pseudo_labels = _collect_with_features(
            _select_pseudo_labels(unlabelled_df, labels_per_round, positive_rate),
            features_df,
        )
        if not len(pseudo_labels):
            break
        pseudo_labelled_ids += pseudo_labels["doc_id"].to_pylist()
        for teacher, student in (VIEWS, VIEWS[::-1]):
            new_examples = pseudo_labels.filter(
                pseudo_labels["teacher"].to_numpy() == teacher
            )
            new_examples = new_examples.select(["doc_id", "label", student]).cast(
                train_sets[student].schema
            )
            train_sets[student] = pa.concat_tables([train_sets[student], new_examples])
            weights[student] = _fit_view(train_sets[student], student, weights[student])
    pseudo_label_counts = {
        view: len(train_sets[view]) - len(seed_set) for view in VIEWS
    }
    return QualityModel(
        weights, *_calibrate(weights, labelled.filter(is_holdout)), pseudo_label_counts
    )


def score_quality(features_df: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``(doc_id, content_score, metadata_score, score)`` for each row of ``features_df``."""
    logits = {}
    for view in VIEWS:
        slope, intercept = model.calibrations[view].tolist()
        logits[f"{view}_score"] = slope * F.col(view) + intercept
    *view_weights, intercept = model.combination.tolist()
    logits["score"] = (
        sum(weight * logit for weight, logit in zip(view_weights, logits.values()))
        + intercept
    )
    scores = [(1 / (1 + F.exp(-logit))).alias(name) for name, logit in logits.items()]
    return _with_logits(features_df, model.weights).select("doc_id", *scores)


def _with_logits(features_df: DataFrame, weights: dict[str, np.ndarray]) -> DataFrame:
    """Replace each view's features with its classifier's log-odds."""
    broadcast_weights = share(features_df.sparkSession, weights)

    def compute_logits(rows: pa.StructArray) -> list[np.ndarray]:
        return [
            FeatureMatrix.of(rows.field(view)).logits(broadcast_weights.value[view])
            for view in VIEWS
        ]

    return with_kernel_columns(
        features_df, compute_logits, "content double, metadata double", F.struct(*VIEWS)
    )


def _select_pseudo_labels(
    logits_df: DataFrame, labels_per_view: int, positive_rate: float
) -> DataFrame:
    """Return each view's most confident predictions as ``(doc_id, teacher, label)``.

    Per-class quotas follow the class balance of the labelled data. Documents are deduplicated on
    their pair of logits so that duplicates cannot fill an entire quota.
    """
    deduplicated_df = materialize(
        logits_df.groupBy(*VIEWS).agg(F.min("doc_id").alias("doc_id"))
    )
    min_logit = math.log(MIN_CONFIDENCE / (1 - MIN_CONFIDENCE))
    pseudo_label_dfs = [
        deduplicated_df.filter(F.col(view) * (1 if label else -1) >= min_logit)
        .orderBy(F.abs(view).desc(), "doc_id")
        .limit(math.ceil(labels_per_view * proportion))
        .select("doc_id", F.lit(view).alias("teacher"), F.lit(label).alias("label"))
        for view in VIEWS
        for label, proportion in enumerate([1 - positive_rate, positive_rate])
    ]
    return reduce(DataFrame.union, pseudo_label_dfs)


def _collect_with_features(sample_df: DataFrame, features_df: DataFrame) -> pa.Table:
    """Join a bounded sample to its document features and collect it in deterministic order."""
    joined_df = features_df.join(F.broadcast(materialize(sample_df)), "doc_id")
    deduplicated_df = joined_df.groupBy(*sample_df.columns).agg(
        *[F.min(view).alias(view) for view in VIEWS]
    )
    return deduplicated_df.toArrow().sort_by(
        [(name, "ascending") for name in sample_df.columns]
    )


def _fit_view(
    train_set: pa.Table, view: str, initial_weights: np.ndarray
) -> np.ndarray:
    matrix = FeatureMatrix.of(train_set[view])
    return fit_logistic(
        matrix, train_set["label"].to_numpy(), initial_weights, _STEPS_PER_FIT
    )


def _calibrate(
    weights: dict[str, np.ndarray], holdout_set: pa.Table
) -> tuple[dict[str, np.ndarray], np.ndarray]:
    labels = holdout_set["label"].to_numpy()
    calibrations, calibrated_logits = {}, []
    for view in VIEWS:
        logits = FeatureMatrix.of(holdout_set[view]).logits(weights[view])
        slope, intercept = calibrations[view] = fit_calibration(logits[:, None], labels)
        calibrated_logits.append(slope * logits + intercept)
    return calibrations, fit_calibration(np.column_stack(calibrated_logits), labels)


def _extract_view_features(pages: pa.StructArray) -> tuple[pa.Array, list[bytes]]:
    texts = encode_utf8(pages.field("text"))
    return _extract_content_features(texts), _extract_metadata_features(
        texts, pages.field("tags").to_pylist()
    )


def _extract_content_features(texts: list[bytes]) -> pa.Array:
    """Hash each text's distinct words, prefixes and suffixes. Feature 0 is always included."""
    words = Words.split(texts, WHITESPACE_TO_SPACE)
    word_ids, distinct_words = words.vocabulary()
    vocabulary = distinct_words.to_pylist()
    row_starts = np.arange(len(texts) + 1, dtype=np.uint32) * FEATURES
    flat_idx = [row_starts[:-1]]
    for seed, word_slice in enumerate(
        [slice(None), slice(_AFFIX_BYTES), slice(-_AFFIX_BYTES - 1, None)]
    ):
        hashes = [
            xxhash.xxh32_intdigest(word[word_slice], seed) % FEATURES
            for word in vocabulary
        ]
        flat_idx.append(
            np.repeat(row_starts[:-1], words.counts)
            + np.array(hashes, np.uint32)[word_ids]
        )
    flat_idx = np.sort(np.concatenate(flat_idx))
    flat_idx = flat_idx[np.concatenate([[True], flat_idx[1:] != flat_idx[:-1]])]
    byte_offsets = np.searchsorted(flat_idx, row_starts) * FEATURE_TYPE.itemsize
    return binary_array(flat_idx.astype(FEATURE_TYPE), byte_offsets)


def _extract_metadata_features(
    texts: list[bytes], tags: list[list[int]]
) -> list[bytes]:
    """Encode each page's hashed tags and its log2-binned size, layout and character statistics."""
    char_classes = [
        np.frombuffer(characters.encode(), np.uint8)
        for characters in _CHARACTER_CLASSES
    ]
    membership = np.array(
        [np.isin(np.arange(256), members) for members in char_classes], float
    )
    features = []
    for text, hashed_tags in zip(texts, tags):
        lines = text.split(b"\n")
        class_counts = membership @ np.bincount(
            np.frombuffer(text, np.uint8), minlength=256
        )
        duplicate_line_ratio = 1 - len(set(lines)) / len(lines)
        sizes = [len(text), len(lines), max(map(len, lines))]
        stats = np.array(
            [
                *sizes,
                256 * duplicate_line_ratio,
                *(256 * class_counts / max(len(text), 1)),
            ]
        )
        bins = np.log2(stats + 1).astype(int) * len(stats) + np.arange(len(stats))
        features.append(np.array([*hashed_tags, *bins]).astype(FEATURE_TYPE).tobytes())
    return features
