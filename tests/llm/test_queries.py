"""Test the built-in corpus queries on sample tables against brute force and held-out labels."""

import math
import os
import zlib
from itertools import accumulate

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from rxweave.llm import queries
from rxweave.llm.tokenizer import tokenizer_path
from tests.llm import brute_force
from tests.llm.support import collect_by_doc_id, count_sequences


@pytest.fixture(
    scope="module", params=os.environ.get("CORPUS_DATASETS", "sf0.01").split(",")
)
def folder(request):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR is not set")
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def column(folder, table_name, key_col, value_col):
    rows = pq.read_table(f"{folder}/{table_name}.parquet").sort_by(key_col)
    return dict(zip(rows[key_col].to_pylist(), rows[value_col].to_pylist()))


@pytest.fixture(scope="module")
def texts(folder):
    return column(folder, "documents", "doc_id", "text")


def encode(texts, vocabulary):
    tokenizer = Tokenizer.from_file(tokenizer_path(vocabulary))
    encodings = tokenizer.encode_batch(
        [t or "" for t in texts.values()], add_special_tokens=False
    )
    return {doc_id: [*encoding.ids, 0] for doc_id, encoding in zip(texts, encodings)}


def collect_sorted_rows(df):
    return sorted(map(tuple, df.collect()))


def test_personal_data_spans(spark, folder, texts):
    actual = collect_by_doc_id(queries.personal_data_spans(spark, folder))
    assert actual.keys() == texts.keys()
    for doc_id, text in texts.items():
        spans = brute_force.pattern_spans(text)
        span_strings = [":".join(map(str, span)) for span in spans]
        counts = [
            sum(s[0] == kind for s in spans)
            for kind in ("email", "ip", "card", "phone")
        ]
        assert actual[doc_id][1:6] == (
            *counts,
            brute_force.sha256(",".join(span_strings)),
        )
        assert set(span_strings) <= set(actual[doc_id].spans.split(","))
    false_positives = [
        i for i, row in actual.items() if row.spans and not sum(row[1:5])
    ]
    assert len(false_positives) <= 0.002 * len(texts)


def test_document_languages(spark, folder):
    languages = column(folder, "documents", "doc_id", "lang")
    actual = collect_by_doc_id(queries.document_languages(spark, folder))
    assert actual.keys() == languages.keys()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % i) % 3 == 1) for i, row in actual.items()
    )
    assert all(0 <= row.score <= 1 for row in actual.values())
    eval_ids = [
        i for i, row in actual.items() if row.held_out and languages[i] and row.score
    ]
    assert sum(actual[i].lang_pred == languages[i] for i in eval_ids) >= 0.98 * len(
        eval_ids
    )


def test_benchmark_contamination(spark, folder, texts):
    items = column(folder, "benchmark", "item_id", "text").items()
    expected = [
        (
            i,
            n,
            len(hits),
            len(ids),
            brute_force.sha256(",".join(ids)),
            0 < n <= 20 * len(hits),
        )
        for i, (n, hits, ids) in zip(
            texts, brute_force.contamination(texts.values(), items)
        )
    ]
    assert any(row[-1] for row in expected)
    assert (
        collect_sorted_rows(queries.benchmark_contamination(spark, folder)) == expected
    )


def test_near_duplicate_groups(spark, folder, texts):
    fingerprints = {doc_id: brute_force.simhash(text) for doc_id, text in texts.items()}
    groups = brute_force.hamming_components(fingerprints, 4)
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", groups[doc_id]) for doc_id in texts
    ]
    assert collect_sorted_rows(queries.near_duplicate_groups(spark, folder)) == expected


def test_stored_token_ids(spark, folder, texts):
    encoded = encode(texts, queries.STORE_VOCABULARY)
    starts = accumulate(map(len, encoded.values()), initial=0)
    expected = [
        (doc_id, start, len(ids), brute_force.crc32(ids))
        for (doc_id, ids), start in zip(encoded.items(), starts)
    ]
    assert collect_sorted_rows(queries.stored_token_ids(spark, folder)) == expected


def test_packed_sequences(spark, folder, texts):
    expected = [
        (
            doc_id,
            start // 2048,
            start,
            len(chunk := ids[start:][:2048]),
            brute_force.crc32(chunk),
        )
        for doc_id, ids in encode(texts, queries.PACKING_VOCABULARY).items()
        for start in range(0, len(ids), 2048)
    ]
    chunks = queries.packed_sequences(spark, folder).collect()
    assert sorted(chunk[:5] for chunk in chunks) == expected
    baseline_count = brute_force.best_fit_decreasing([row[3] for row in expected], 2048)
    assert count_sequences(chunks, 2048) <= 1.001 * baseline_count + 1


def test_document_quality(spark, folder, texts):
    labels = column(folder, "labels", "doc_id", "quality")
    actual = collect_by_doc_id(queries.document_quality(spark, folder))
    assert actual.keys() == texts.keys()
    for label in (0, 1):
        eval_rows = [
            row for i, row in actual.items() if row.held_out and labels.get(i) == label
        ]
        assert sum(row.keep == label for row in eval_rows) >= 0.9 * len(eval_rows) > 0


def test_nearest_embeddings(spark, folder):
    vectors = {
        vec_id: [math.floor(256 * x) for x in vector]
        for vec_id, vector in column(
            folder, "embeddings", "vec_id", "embedding"
        ).items()
        if vector is not None
        and all(x is not None and math.isfinite(x) for x in vector)
    }
    query_vectors = {
        vec_id: vector for vec_id, vector in vectors.items() if vec_id % 50 == 0
    }
    expected = brute_force.exact_top_k(query_vectors, vectors, 5)
    assert collect_sorted_rows(queries.nearest_embeddings(spark, folder)) == expected


def test_repeated_passages(spark, folder, texts):
    n_words = {
        doc_id: len(brute_force.split_words(text)) for doc_id, text in texts.items()
    }
    expected = [
        (
            doc_id,
            n_words[doc_id],
            n_words[doc_id] - len(kept_words),
            brute_force.sha256(" ".join(kept_words)),
        )
        for doc_id, kept_words in brute_force.remove_duplicate_spans(texts).items()
    ]
    assert any(row[2] for row in expected)
    assert collect_sorted_rows(queries.repeated_passages(spark, folder)) == expected
