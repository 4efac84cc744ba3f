"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage reads the full output of the previous one and is written to Parquet before the next runs.
All but the last preserve their input columns, regardless of column names. Every stage processes
the full document text and returns an empty table for empty input.
"""

from __future__ import annotations

import argparse
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxweave.llm import pii
from rxweave.llm.batches import filter_by_operator
from rxweave.llm.decontamination import find_contamination
from rxweave.llm.language import (
    identify_languages,
    train_language_model,
    collect_alphabet,
)
from rxweave.llm.packing import tokenize_and_split, pack_pieces
from rxweave.llm.queries import PACKING_VOCABULARY
from rxweave.llm.simhash import drop_near_duplicates
from rxweave.llm.tables import read_table
from rxweave.llm.tokenizer import DocumentEncoder, tokenizer_path
from rxweave.session import create_session
from rxweave.sources import filesystem
from rxweave.workspace import new_scratch_path, scratch_scope

# Shorter texts have too few trigrams for a low score to be reliable.
MIN_EVALUATION_CHARS = 50


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that contain no letters or score below chance for every labelled language.

    Short texts can score below chance even in a known language, so texts under 50 characters are
    also kept if most of their letters occur in the labelled texts.

    The model is trained on the ``lang`` labels. If all are null, every text with a letter is kept.
    Null and empty texts are dropped. Duplicate rows are either all kept or all dropped.
    """
    model = train_language_model(docs)
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    letters = F.regexp_replace(F.lower("text"), r"\P{L}", "")
    unknown_letters = F.translate(letters, collect_alphabet(docs), "")
    in_known_script = 2 * F.length(unknown_letters) < F.length(letters)
    is_short = F.length("text") < MIN_EVALUATION_CHARS
    is_known = (F.col("score") >= model.chance_score) | F.when(
        is_short, in_known_script
    )
    return filter_by_operator(
        docs, lambda texts: identify_languages(texts, model), is_known
    )


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each SimHash group.

    Null and empty texts form one group. Duplicate rows are kept once; rows with a null id are kept.
    """
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the text overlaps benchmark passages.

    Null and empty texts are kept. Duplicate rows are either all kept or all dropped.
    """
    benchmark = read_table(spark, sf_dir, "benchmark")
    is_clean = ~F.col("contaminated")
    return filter_by_operator(
        docs, lambda texts: find_contamination(texts, benchmark), is_clean
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace personal data by marks, and bring ``n_chars`` up to date.

    Every row stays. A null text stays null, and so does its length.
    """
    redacted = pii.redact(docs, pii.bootstrap_tagger(docs))
    return redacted.withColumn("n_chars", F.length("text").cast("bigint"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ids and position in a packed sequence.

    All rows are packed, including duplicates. Null and empty texts encode to just the end token.
    """
    pieces = tokenize_and_split(
        docs, DocumentEncoder(tokenizer_path(PACKING_VOCABULARY))
    )
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")))


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_of_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("pii_redaction", redact_personal_data),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final result.

    If ``output_dir`` is given, each stage's output is persisted there. Rerunning with the same
    directory resumes after the last completed stage.
    """
    base_dir = output_dir or new_scratch_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = f"{base_dir}/{name}"
        if not filesystem.exists(spark, path):
            staging_path = f"{path}-unfinished-{uuid.uuid4().hex}"
            stage(spark, docs, sf_dir).write.parquet(staging_path)
            filesystem.move(spark, staging_path, path)
        docs = spark.read.parquet(path)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output_dir", help="folder for one table per stage")
    arguments = parser.parse_args()
    session = create_session()
    with scratch_scope(session):
        run(session, arguments.data_dir, arguments.output_dir)
