"""Tests for all document operators and pipeline stages on table-level edge cases."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from rxweave.llm import pii
from rxweave.llm.decontamination import find_contamination
from rxweave.llm.language import identify_languages, train_language_model
from rxweave.llm.quality import classify_quality
from rxweave.llm.queries import STORE_VOCABULARY
from rxweave.llm.simhash import group_near_duplicates
from rxweave.llm.substrings import remove_repeats
from rxweave.llm.tables import SCHEMAS
from rxweave.llm.token_store import read_token_store, write_token_store
from rxweave.llm.tokenizer import DocumentEncoder, tokenizer_path
from rxweave.workspace import new_scratch_path
from tests.llm.support import generate_text, table

ROWS = [
    (1, generate_text(1, 30), "aa", "web", 0),
    (1, generate_text(1, 30), "aa", "web", 0),
    (2, generate_text(2, 30), None, None, None),
    (3, None, "aa", "web", 0),
    (None, generate_text(3, 30), "aa", "web", 0),
]

# Column names that collide with output or intermediate columns, or that need quoting.
CONFLICTING_COLUMNS = (
    "result Score lang_pred spans n_words item_ids contaminated fingerprint component_id "
    "removed_spans start ids length offset content label key row before _lookup_doc_id a.b"
).split()


def round_trip(docs):
    store_path = new_scratch_path(docs.sparkSession, "tokens")
    write_token_store(
        docs, store_path, DocumentEncoder(tokenizer_path(STORE_VOCABULARY))
    )
    return read_token_store(docs.sparkSession, store_path)


OPERATORS = {
    "personal data": lambda df: pii.find_personal_data(
        df, pii.bootstrap_tagger(df, 20, steps=2)
    ),
    "language": lambda df: identify_languages(df, train_language_model(df)),
    "contamination": lambda df: find_contamination(
        df, df.withColumnRenamed("doc_id", "item_id"), shard_bytes=300
    ),
    "near duplicates": group_near_duplicates,
    "token store": round_trip,
    "quality": lambda df: classify_quality(
        df, df.withColumn("quality", F.col("doc_id") % 2)
    ),
    "repeats": remove_repeats,
}


@pytest.fixture(scope="module")
def docs(spark):
    return table(spark, ROWS, SCHEMAS["documents"]).withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, F.lit("x"))
    )


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    benchmark = table(spark, [(1, generate_text(2, 30))], SCHEMAS["benchmark"])
    benchmark.write.parquet(str(path / "benchmark.parquet"))
    return str(path)


@pytest.mark.parametrize("name", OPERATORS)
def test_operators_handle_nulls_duplicates_column_conflicts_and_empty_input(docs, name):
    result = OPERATORS[name](docs)
    assert len({column.lower() for column in result.columns}) == len(result.columns)
    assert len(result.collect()) == len(ROWS) - (name == "token store")
    assert OPERATORS[name](docs.limit(0)).collect() == []


@pytest.mark.parametrize(
    ("stage", "kept"),
    list(zip(corpus_pipeline.STAGES, [4, 4, 4, 5, 5])),
    ids=dict(corpus_pipeline.STAGES),
)
def test_stages_handle_nulls_duplicates_column_conflicts_and_empty_input(
    spark, docs, folder, stage, kept
):
    _, run_stage = stage
    result = run_stage(spark, docs, folder)
    rows = result.collect()
    assert len(rows) == kept
    if stage != corpus_pipeline.STAGES[-1]:
        assert result.dtypes == docs.dtypes
        assert {row[5:] for row in rows} == {("x",) * len(CONFLICTING_COLUMNS)}
    assert run_stage(spark, docs.limit(0), folder).collect() == []


def test_language_filter_without_labels_drops_only_texts_without_letters(
    spark, docs, folder
):
    unlabelled = docs.withColumn("lang", F.lit(None))
    assert (
        corpus_pipeline.keep_known_languages(spark, unlabelled, folder).count()
        == len(ROWS) - 1
    )
