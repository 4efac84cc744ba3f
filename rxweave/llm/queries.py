"""Predefined queries that run the corpus operators on a table directory and summarise results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rxweave.llm import pii
from rxweave.llm.decontamination import find_contamination
from rxweave.llm.language import identify_languages, train_language_model
from rxweave.llm.packing import tokenize_and_split, pack_pieces
from rxweave.llm.pivot_search import PivotIndex, quantize
from rxweave.llm.quality import classify_quality
from rxweave.llm.simhash import group_near_duplicates
from rxweave.llm.substrings import remove_repeats
from rxweave.llm.tables import read_table
from rxweave.llm.token_store import read_token_store, write_token_store
from rxweave.llm.tokenizer import DocumentEncoder, tokenizer_path
from rxweave.workspace import new_scratch_path

STORE_VOCABULARY = "byte_bpe_50k.json"
PACKING_VOCABULARY = "word_bpe_49k.json"


def is_held_out() -> Column:
    """Return a predicate for the third of documents held out from training for evaluation."""
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's pattern span counts and digest, plus all pattern and tagger spans."""

    def serialize_spans(spans_col: str) -> Column:
        parts = F.transform(
            spans_col, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(parts, ",")

    def count_pattern_spans(kind: str) -> Column:
        return F.size(F.filter("pattern_spans", lambda span: span.kind == kind)).cast(
            "bigint"
        )

    docs = read_table(spark, data_dir, "documents")
    return pii.find_personal_data(docs, pii.bootstrap_tagger(docs)).select(
        "doc_id",
        *[count_pattern_spans(kind).alias(f"n_{kind}") for kind in pii.KINDS],
        F.sha2(serialize_spans("pattern_spans"), 256).alias("base_sha256"),
        serialize_spans("spans").alias("spans"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding held-out documents from training."""
    docs = read_table(spark, data_dir, "documents")
    model = train_language_model(docs.filter(~is_held_out()))
    return identify_languages(docs, model).select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document's benchmark overlap by matched words and benchmark items."""
    docs, benchmark_df = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark_df).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint in hexadecimal, and its group of near duplicates."""
    groups_df = group_near_duplicates(read_table(spark, data_dir, "documents"))
    return groups_df.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def stored_token_ids(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all documents to a token store, then read it back and summarise each document."""
    store_dir = output_dir or new_scratch_path(spark, "tokens")
    encoder = DocumentEncoder(tokenizer_path(STORE_VOCABULARY))
    write_token_store(read_table(spark, data_dir, "documents"), store_dir, encoder)
    tokens_df = read_token_store(spark, store_dir)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    encoder = DocumentEncoder(tokenizer_path(PACKING_VOCABULARY))
    pieces_df = tokenize_and_split(read_table(spark, data_dir, "documents"), encoder)
    return pack_pieces(pieces_df.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of good quality, training without held-out labels."""
    docs, labels_df = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    scored_df = classify_quality(docs, labels_df.filter(~is_held_out()))
    return scored_df.withColumn("held_out", is_held_out())


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five neighbours by quantised inner product for every 50th ``vec_id``."""
    embeddings_df = read_table(spark, data_dir, "embeddings")
    vectors_df = embeddings_df.select(
        "vec_id", quantize(F.col("embedding")).alias("vector")
    )
    return PivotIndex.build(vectors_df).search(
        vectors_df.filter(F.col("vec_id") % 50 == 0), k=5
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages; return each document's word counts and a digest of its kept text."""
    deduplicated_df = remove_repeats(read_table(spark, data_dir, "documents"))
    digest = F.sha2("kept_text", 256).alias("kept_sha256")
    return deduplicated_df.select("doc_id", "n_words", "n_removed", digest)
