"""Tests for tokenization, Elias-Fano offset encoding and token store round trips."""

import io
import math
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from rxweave.llm.elias_fano import EliasFano
from rxweave.llm.queries import PACKING_VOCABULARY, STORE_VOCABULARY
from rxweave.llm.token_store import read_token_store, write_token_store
from rxweave.llm.tokenizer import DocumentEncoder, tokenizer_path
from tests.llm import brute_force
from tests.llm.support import EDGE_CASE_TEXTS, generate_text, table
from tests.support import create_cluster_like_session

FRAGMENTS = [*" \n\t\r.,!'saB7é中🙂Σİ\x00\x1c\x85\xa0́ 　", "'ll", "<|endoftext|>"]
DOCUMENT_SCHEMA = "doc_id bigint, text string"


@pytest.fixture(scope="module", params=[STORE_VOCABULARY, PACKING_VOCABULARY])
def encoders(request):
    path = tokenizer_path(request.param)
    return DocumentEncoder(path), Tokenizer.from_file(path)


@settings(deadline=None, database=None, max_examples=500)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1, max_size=4
    )
)
@example(texts=["\n\n<|endoftext|>"])
def test_per_word_encoding_matches_full_text_encoding(encoders, texts):
    encoder, tokenizer = encoders
    ids, bounds = encoder.encode(pa.array(texts))
    expected = [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 0] for text in texts
    ]
    assert [ids[start:end].tolist() for start, end in pairwise(bounds)] == expected


def test_encoder_matches_tokenizer_across_code_points(encoders):
    encoder, tokenizer = encoders
    text = "".join(f" {chr(code)} a{chr(code)}{chr(code + 1)}" for code in range(0x500))
    assert encoder.encode(pa.array([text]))[0].tolist() == [
        *tokenizer.encode(text).ids,
        0,
    ]


def test_falls_back_to_full_text_when_tokenizer_merges_across_spaces(tmp_path):
    Tokenizer(models.BPE({"a": 1, " ": 2, "a ": 3}, [("a", " ")])).save(
        str(tmp_path / "t.json")
    )
    ids, _ = DocumentEncoder(str(tmp_path / "t.json")).encode(pa.array(["a a a"]))
    assert ids.tolist() == [3, 3, 1, 0]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 40) | st.integers(0, 2**64 - 1), min_size=1).map(sorted))
def test_elias_fano_round_trips_sorted_sequences(values):
    stream = io.BytesIO(EliasFano.encode(values).to_bytes() + b"rest")
    assert EliasFano.read(stream).select(range(len(values))).tolist() == values
    assert stream.read() == b"rest"


def test_elias_fano_uses_near_minimal_space_and_supports_random_access():
    rng = np.random.default_rng(1)
    offsets = np.cumsum(rng.lognormal(6, 1.5, 50_000).astype(int))
    encoded = EliasFano.encode(offsets)
    assert (
        8 * len(encoded.to_bytes()) / len(offsets)
        < math.log2(offsets[-1] / len(offsets)) + 2.2
    )
    positions = rng.integers(len(offsets), size=2000)
    assert np.array_equal(encoded.select(positions), offsets[positions])
    with pytest.raises(IndexError):
        encoded.select([len(offsets)])
    with pytest.raises(ValueError, match="non-decreasing"):
        EliasFano.encode([2, 1])


@pytest.mark.parametrize("end_id", [0, 70_000])
def test_multi_shard_store_round_trips_documents_in_id_order(spark, tmp_path, end_id):
    texts = [*EDGE_CASE_TEXTS, *(generate_text(n, n) for n in range(40))]
    rows = [(7 * n - 40, text) for n, text in enumerate(texts)]
    rows += [
        (-(2**63), "first"),
        (2**63 - 1, "last"),
        (1, "twin b"),
        (1, "twin a"),
        (1, "twin a"),
    ]
    session = create_cluster_like_session(spark)
    folder = tmp_path / "token store"
    docs = table(session, [*rows, (None, "no id")], DOCUMENT_SCHEMA)
    encoder = DocumentEncoder(tokenizer_path(STORE_VOCABULARY), end_id)
    manifest = write_token_store(docs, str(folder), encoder, shard_tokens=100).collect()

    tokenizer = Tokenizer.from_file(tokenizer_path(STORE_VOCABULARY))
    encoded = [
        (i, [*tokenizer.encode(text or "").ids, end_id]) for i, text in sorted(rows)
    ]
    starts = accumulate((len(ids) for _, ids in encoded), initial=0)
    expected = [
        (doc_id, start, len(ids), brute_force.id_bytes(ids))
        for (doc_id, ids), start in zip(encoded, starts)
    ]
    (folder / "from-a-lost-attempt.ids").write_bytes(b"never read")
    assert (
        sorted(map(tuple, read_token_store(session, str(folder)).collect())) == expected
    )
    rows_in_range = read_token_store(
        session, str(folder), first_id=1, last_id=30
    ).collect()
    assert sorted(map(tuple, rows_in_range)) == [
        row for row in expected if 1 <= row[0] <= 30
    ]

    shards = sorted(manifest, key=lambda shard: shard.start)
    token_arrays = [
        np.fromfile(folder / f"{shard.shard}.ids", f"<u{shard.id_bytes}")
        for shard in shards
    ]
    assert len(shards) > 10 and shards[0].id_bytes == (4 if end_id else 2)
    assert np.concatenate(token_arrays).tolist() == [
        token for _, ids in encoded for token in ids
    ]


def test_single_shard_spans_full_id_range_and_rejects_overwrite(spark, tmp_path):
    docs = table(spark, [(-(2**63), "a"), (0, None), (2**63 - 1, "b")], DOCUMENT_SCHEMA)
    encoder = DocumentEncoder(tokenizer_path(STORE_VOCABULARY))
    folder = str(tmp_path / "store")
    assert write_token_store(docs, folder, encoder).count() == 1
    stored = sorted(row[:3] for row in read_token_store(spark, folder).collect())
    assert stored == [(-(2**63), 0, 2), (0, 2, 1), (2**63 - 1, 3, 2)]
    assert read_token_store(spark, folder, first_id=5, last_id=9).isEmpty()
    with pytest.raises(FileExistsError):
        write_token_store(docs, folder, encoder)
