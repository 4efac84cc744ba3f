"""Tokenize text with a pretrained ``tokenizers`` file, caching token ids per distinct word."""

from __future__ import annotations

import os
import re
import struct

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from rxweave.llm.batches import binary_array, lengths_to_offsets, encode_utf8

END_ID = 0

# Token ids are passed between operators as binary values with this dtype.
ID_TYPE = np.dtype("<u4")

# Bytes of text to encode at a time. Larger chunks have a lower proportion of distinct words.
ENCODING_CHUNK_BYTES = 2_500_000

# Per-worker cache limits. Frequent words appear early, so a full cache never evicts entries.
_MAX_CACHED_WORDS = 500_000
_MAX_CACHED_WORD_BYTES = 32

_PIECES_PER_CALL = 2048

# Fast path: a space followed by these Latin and Cyrillic letters is never split and is normalized
# per character, so it can go straight to the BPE model. This saves most of the encoding time.
_PLAIN_LETTERS = "".join(
    filter(str.isalpha, map(chr, [*range(0x100), *range(0x400, 0x460)]))
)
_PLAIN_WORD = re.compile(f" [{_PLAIN_LETTERS}]+")

# Possible leading bytes of a UTF-8 whitespace character.
_SPACE_STARTS = (*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3)

_PROBE_TEXT = "It's  a test:\n\n 12345 déjà vu,\nin the  end.\nA ́ 中文 !\n"


def tokenizer_path(filename: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], filename)


class DocumentEncoder:
    """Encodes full documents without special tokens and appends ``end_id`` to each.

    Byte-level and word-level BPE never merge across the last space or newline before a word, or
    merge a letter with a following period or comma. Text is split at those boundaries, and each
    distinct piece is read from the cache or tokenized once. If splitting changes how a probe text
    is encoded, the encoder falls back to tokenizing whole texts.
    """

    def __init__(self, path: str, end_id: int = END_ID) -> None:
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known: dict[bytes, bytes] = {}
        self._end_id = end_id
        self.largest_id = max(end_id, *self._tokenizer.get_vocab().values())
        self._cut_words = True
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        non_word_starts = [
            *_SPACE_STARTS,
            *(content.encode()[0] for content in added_tokens),
        ]
        self._starts_word = ~np.isin(np.arange(256), non_word_starts)
        self._spelling = {
            ord(letter): self._model_input(letter) for letter in f" {_PLAIN_LETTERS}"
        }
        expected_ids = self._tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids
        self._cut_words = self.encode(pa.array([_PROBE_TEXT]))[0].tolist() == [
            *expected_ids,
            end_id,
        ]
        self._known.clear()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and each text's offset, plus a final end offset."""
        utf8_texts = encode_utf8(texts)
        data = np.frombuffer(b"".join(utf8_texts), np.uint8)
        text_offsets = lengths_to_offsets([len(text) for text in utf8_texts])
        piece_offsets = self._piece_bounds(data, text_offsets)
        pieces = binary_array(data, piece_offsets).dictionary_encode()
        encoded_pieces = pa.array(
            self._look_up(pieces.dictionary.to_pylist()), pa.large_binary()
        )
        _, byte_offsets, token_buffer = encoded_pieces.take(pieces.indices).buffers()
        doc_offsets = np.frombuffer(byte_offsets, np.int64)[
            np.searchsorted(piece_offsets, text_offsets)
        ]
        doc_offsets //= ID_TYPE.itemsize
        token_ids = np.insert(
            np.frombuffer(token_buffer, ID_TYPE, doc_offsets[-1]),
            doc_offsets[1:],
            self._end_id,
        )
        return token_ids, doc_offsets + np.arange(len(doc_offsets))

    def _piece_bounds(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[text_offsets] = True
        if self._cut_words:
            separators = np.flatnonzero(
                (data[:-1] == ord(" ")) | (data[:-1] == ord("\n"))
            )
            is_boundary[
                separators[
                    self._starts_word[data[separators + 1]]
                    & ~is_boundary[separators + 1]
                ]
            ] = True
            before_punct = np.flatnonzero(
                (data[1:] == ord(".")) | (data[1:] == ord(","))
            )
            is_boundary[
                before_punct[
                    (data[before_punct] >= ord("a")) & (data[before_punct] <= ord("z"))
                ]
                + 1
            ] = True
        return np.flatnonzero(is_boundary)

    def _look_up(self, pieces: list[bytes]) -> list[bytes]:
        encoded_pieces = list(map(self._known.get, pieces))
        slow_path_indices = []
        cache_misses = [
            idx for idx, token_ids in enumerate(encoded_pieces) if token_ids is None
        ]
        apply_bpe = self._tokenizer.model.tokenize
        for idx in cache_misses:
            word = pieces[idx].decode(errors="replace")
            if self._cut_words and _PLAIN_WORD.fullmatch(word):
                token_ids = [
                    token.id for token in apply_bpe(word.translate(self._spelling))
                ]
                encoded_pieces[idx] = struct.pack(f"<{len(token_ids)}I", *token_ids)
            else:
                slow_path_indices.append(idx)
        for start in range(0, len(slow_path_indices), _PIECES_PER_CALL):
            batch_indices = slow_path_indices[start : start + _PIECES_PER_CALL]
            for idx, token_ids in zip(
                batch_indices, self._tokenize([pieces[idx] for idx in batch_indices])
            ):
                encoded_pieces[idx] = token_ids
        for idx in cache_misses[: _MAX_CACHED_WORDS - len(self._known)]:
            if len(pieces[idx]) <= _MAX_CACHED_WORD_BYTES:
                self._known[pieces[idx]] = encoded_pieces[idx]
        return encoded_pieces

    def _tokenize(self, pieces: list[bytes]) -> list[bytes]:
        words = [piece.decode(errors="replace") for piece in pieces]
        encoding = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        offsets = np.searchsorted(encoding.word_ids, np.arange(len(words) + 1))
        return binary_array(
            np.array(encoding.ids, ID_TYPE), offsets * ID_TYPE.itemsize
        ).to_pylist()

    def _model_input(self, text: str) -> str:
        """Normalize and pre-tokenize ``text`` into the form the BPE model receives."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        if normalizer is not None:
            text = normalizer.normalize_str(text)
        if pre_tokenizer is not None:
            text = "".join(part for part, _ in pre_tokenizer.pre_tokenize_str(text))
        return text
