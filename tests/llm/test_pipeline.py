"""End-to-end pipeline tests on a synthetic corpus with injected dirty documents."""

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from rxweave.llm.queries import PACKING_VOCABULARY
from rxweave.llm.tables import SCHEMAS
from rxweave.llm.tokenizer import tokenizer_path
from tests.llm import brute_force
from tests.llm.support import collect_by_doc_id, count_sequences, generate_text, table

BENCHMARK_ITEM = generate_text(100, 20)
CLEAN_DOCUMENTS = {
    doc_id: generate_text(doc_id, 150 * doc_id) for doc_id in range(1, 13)
}
DIRTY_DOCUMENTS = {
    20: None,
    21: "1234 !!!",
    22: generate_text(22, 200, "αβ γδ εζ ηθ ικ"),
    30: CLEAN_DOCUMENTS[3],
    31: f"{CLEAN_DOCUMENTS[12].upper()} ka",
    40: f"{generate_text(40, 100)} {BENCHMARK_ITEM}",
    41: f"{generate_text(41, 900)} {BENCHMARK_ITEM}",
    50: f"{generate_text(50, 60)} mi.lo@example.org {generate_text(51, 9)}",
}


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("corpus")
    rows = [
        (doc_id, text, None if doc_id == 22 else "aa", "web", len(text or ""))
        for doc_id, text in (CLEAN_DOCUMENTS | DIRTY_DOCUMENTS).items()
    ]
    for name, table_rows in {
        "documents": rows,
        "benchmark": [(1, BENCHMARK_ITEM)],
    }.items():
        table(spark, table_rows, SCHEMAS[name]).write.parquet(
            f"{folder}/{name}.parquet"
        )
    return (
        str(folder),
        corpus_pipeline.run(spark, str(folder), f"{folder}/out").collect(),
    )


def test_each_stage_drops_only_expected_documents(spark, run):
    expected_ids = set(CLEAN_DOCUMENTS | DIRTY_DOCUMENTS)
    for (name, _), dropped_ids in zip(
        corpus_pipeline.STAGES, [{20, 21, 22}, {30, 31}, {40}, {0}, {0}]
    ):
        expected_ids -= dropped_ids
        assert (
            collect_by_doc_id(spark.read.parquet(f"{run[0]}/out/{name}")).keys()
            == expected_ids
        )


def test_language_filter_drops_unseen_script_at_any_length_and_keeps_short_rare_words(
    spark,
):
    unseen_script_texts = [
        DIRTY_DOCUMENTS[22][:length] for length in (2, 20, 49, 50)
    ] + ["αβγδ εζηθ ικ a"]
    known_script_texts = ["ka lo", "OK!", "Drum 7"]
    rows = [(text, "aa") for text in CLEAN_DOCUMENTS.values()]
    rows += [
        (text, None) for text in [*unseen_script_texts, *known_script_texts, "", "12"]
    ]
    docs = table(spark, rows, "text string, lang string")

    def collect_retained_unlabelled_texts(docs):
        retained_docs = corpus_pipeline.keep_known_languages(spark, docs, "").filter(
            "lang IS NULL"
        )
        return {row.text for row in retained_docs.collect()}

    assert collect_retained_unlabelled_texts(docs) == set(known_script_texts)
    assert collect_retained_unlabelled_texts(docs.filter("lang IS NULL")) == {
        *unseen_script_texts,
        *known_script_texts,
    }


def test_packed_sequences_contain_redacted_texts(spark, run):
    folder, pieces = run
    expected_texts = CLEAN_DOCUMENTS | {
        41: DIRTY_DOCUMENTS[41],
        50: DIRTY_DOCUMENTS[50].replace("mi.lo@example.org", "[EMAIL]"),
    }
    redacted = collect_by_doc_id(spark.read.parquet(f"{folder}/out/pii_redaction"))
    tokenizer = Tokenizer.from_file(tokenizer_path(PACKING_VOCABULARY))
    for doc_id, text in expected_texts.items():
        assert redacted[doc_id] == (doc_id, text, "aa", "web", len(text))
        ids = b"".join(piece.ids for piece in sorted(pieces) if piece.doc_id == doc_id)
        assert ids == brute_force.id_bytes([*tokenizer.encode(text).ids, 0])
    lengths = [piece.length for piece in pieces]
    assert count_sequences(pieces, 2048) == brute_force.best_fit_decreasing(
        lengths, 2048
    )


def test_rerun_skips_completed_stages(spark, run, monkeypatch):
    folder, pieces = run
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(n, None) for n, _ in corpus_pipeline.STAGES]
    )
    assert sorted(
        corpus_pipeline.run(spark, folder, f"{folder}/out").collect()
    ) == sorted(pieces)
