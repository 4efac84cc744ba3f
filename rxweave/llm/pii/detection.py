"""Applies the regex patterns and a tagger to the full text of each document, without a shuffle."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from rxweave.llm.batches import with_kernel_columns, share, encode_utf8
from rxweave.llm.pii.patterns import (
    REQUIRED_CHARACTER,
    Span,
    is_plausible,
    pattern_spans,
)
from rxweave.llm.pii.tagger import Tagger

_SPANS_TYPE = "array<struct<kind: string, start: bigint, end: bigint>>"


def find_personal_data(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Add ``pattern_spans`` and ``spans``: ``(kind, start, end)`` arrays sorted by kind and start.

    Offsets are in code points, end exclusive. ``spans`` contains all pattern spans, plus each
    tagger span that overlaps none of them and passes validation for its kind. Null and empty texts
    have no spans. All rows are preserved, including duplicates, and existing columns with an output
    name are overwritten.
    """
    broadcast_tagger = share(docs.sparkSession, tagger)

    def detect_batch(texts: pa.Array) -> tuple[tuple, tuple]:
        _, regex_spans, spans = zip(*_detect_spans(texts, broadcast_tagger.value))
        return regex_spans, spans

    return with_kernel_columns(
        docs, detect_batch, f"pattern_spans {_SPANS_TYPE}, spans {_SPANS_TYPE}"
    )


def redact(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Replace each :func:`find_personal_data` span in ``text`` with a placeholder like ``[EMAIL]``.

    Overlapping spans are merged and use the first span's placeholder. A null text stays null.
    """
    broadcast_tagger = share(docs.sparkSession, tagger)

    def redact_batch(texts: pa.Array) -> tuple[pa.Array]:
        redacted = [
            _mark(text, spans)
            for text, _, spans in _detect_spans(texts, broadcast_tagger.value)
        ]
        return (pc.if_else(texts.is_valid(), pa.array(redacted, pa.string()), None),)

    return with_kernel_columns(docs, redact_batch, "text string")


def _detect_spans(
    texts: pa.Array, tagger: Tagger
) -> Iterator[tuple[str, list[Span], list[Span]]]:
    utf8_texts = encode_utf8(texts)
    prefilter_mask = pc.match_substring_regex(texts, REQUIRED_CHARACTER).to_pylist()
    for utf8_text, may_match, predicted in zip(
        utf8_texts, prefilter_mask, tagger.find(utf8_texts)
    ):
        text = utf8_text.decode(errors="replace")
        regex_spans = pattern_spans(text) if may_match else []
        covered = bytearray(len(text))
        for _, start, end in regex_spans:
            covered[start:end] = b"\1" * (end - start)
        tagger_spans = [
            Span(kind, start, end)
            for kind, start, end in predicted
            if not any(covered[start:end]) and is_plausible(kind, text[start:end])
        ]
        yield text, regex_spans, sorted(
            regex_spans + tagger_spans, key=Span.listing_order
        )


def _mark(text: str, spans: list[Span]) -> str:
    parts, position = [], 0
    for kind, start, end in sorted(spans, key=lambda span: span.start):
        if start >= position:
            parts += [text[position:start], f"[{kind.upper()}]"]
        position = max(position, end)
    return "".join([*parts, text[position:]])
