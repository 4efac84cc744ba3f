"""BiLSTM-CRF tagger, trained on labelled spans and applied to full texts with a sliding window."""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from rxweave.llm.batches import expand_runs, lengths_to_offsets
from rxweave.llm.pii import crf
from rxweave.llm.pii.bilstm import BiLstm
from rxweave.llm.pii.patterns import KINDS, Span

# Each window reports only spans that overlap its core. The margin adds context on both sides.
CORE_CHARS = 336
MARGIN_CHARS = 24

EMBEDDING_WIDTH = 8
HIDDEN_UNITS = 12
TRAINING_STEPS = 400

_TRAINING_CHARS = 64
_TRAINING_BATCH = 64
_LEARNING_RATE = 0.03
_DECODING_BATCH = 512

# BIO tagging: tag 0 is O (outside). For kind k, 2k + 1 is B (begin) and 2k + 2 is I (inside).
_TAGS = 1 + 2 * len(KINDS)

# A character's symbol is its lowercased ASCII code, with all digits mapped to one code. Non-ASCII
# characters share a single symbol, and texts are padded with line feeds.
_OTHER = 128
_SYMBOLS = bytes(
    min(byte, _OTHER) for byte in bytes.maketrans(b"123456789", b"0" * 9).lower()
)
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
_PADDING = b"\n"

Example = tuple[str, Sequence[Span]]


@dataclass(frozen=True)
class Tagger:
    """A trained BiLSTM and its CRF transition scores, a few thousand parameters in total."""

    network: BiLstm
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        examples: Sequence[Example],
        num_steps: int = TRAINING_STEPS,
        hidden_dim: int = HIDDEN_UNITS,
        seed: int = 0,
    ) -> Tagger:
        """Maximize the likelihood of the labelled spans with Adam, on random crops of the texts."""
        rng = np.random.default_rng(seed)
        network = BiLstm.random(_OTHER + 1, EMBEDDING_WIDTH, hidden_dim, _TAGS, rng)
        transitions = np.zeros((_TAGS, _TAGS), np.float32)
        params = [*network, transitions]
        first_moments, second_moments = (
            [np.zeros_like(param) for param in params] for _ in range(2)
        )
        for step, (symbols, tags) in zip(
            range(1, num_steps + 1), _training_batches(examples, rng)
        ):
            activations = list(network.run(symbols))
            emissions = network.emissions(activations, symbols.shape)
            _, d_emissions, d_transitions = crf.loss_and_gradients(
                emissions, transitions, tags
            )
            gradients = [
                *network.gradients(symbols, activations, d_emissions),
                d_transitions,
            ]
            norm = (
                np.sqrt(sum(np.square(gradient).sum() for gradient in gradients))
                + 1e-12
            )
            lr = _LEARNING_RATE * min(1, 2.05 - 2 * step / num_steps)
            for param, gradient, m, v in zip(
                params, gradients, first_moments, second_moments
            ):
                m += 0.1 * (gradient / norm - m)
                v += 0.01 * (np.square(gradient / norm) - v)
                param -= (
                    lr * m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.99**step)) + 1e-6)
                )
        return cls(network, transitions)

    def find(
        self, texts: Sequence[bytes], stride: int = CORE_CHARS
    ) -> list[list[Span]]:
        """Return sorted, non-overlapping spans for each full UTF-8 text."""
        margin = _PADDING * MARGIN_CHARS
        encoded = [_encode_symbols(text) for text in texts]
        counts = np.array([-(-len(text) // stride) for text in encoded], np.int64)
        padded = [
            text.ljust(count * stride, _PADDING) + margin
            for text, count in zip(encoded, counts)
        ]
        stream = np.frombuffer(
            b"".join([margin, *padded, _PADDING * stride, margin]), np.uint8
        )
        windows = sliding_window_view(stream, stride + 2 * MARGIN_CHARS)
        rows = np.repeat(np.arange(len(texts)), counts)
        core_starts = expand_runs(np.zeros_like(counts), counts) * stride
        offsets = lengths_to_offsets([len(text) for text in padded])[rows] + core_starts

        candidates = [[] for _ in texts]
        for batch_start in range(0, len(offsets), _DECODING_BATCH):
            for window, span, score in self._decode(
                windows[offsets[batch_start:][:_DECODING_BATCH]].T
            ):
                row = rows[batch_start + window]
                core_start = int(core_starts[batch_start + window])
                start = max(core_start + span.start - MARGIN_CHARS, 0)
                end = min(core_start + span.end - MARGIN_CHARS, len(encoded[row]))
                if max(start, core_start) < min(end, core_start + stride):
                    candidates[row].append((Span(span.kind, start, end), score))
        return [resolve_overlapping_spans(scored_spans) for scored_spans in candidates]

    def _decode(self, symbols: np.ndarray) -> Iterator[tuple[int, Span, float]]:
        """Yield the spans on each window's Viterbi path, scored relative to the O tag."""
        emissions = self.network.emissions(self.network.run(symbols), symbols.shape)
        paths = crf.viterbi(emissions, self.transitions)
        for window in np.flatnonzero(paths.any(axis=0)).tolist():
            tags = paths[:, window].astype(int)
            scores = emissions[:, :, window]
            deltas = scores[np.arange(len(tags)), tags] - scores[:, 0]
            kinds = (tags + 1) // 2
            starts = np.flatnonzero(
                (np.diff(kinds, prepend=-1) != 0) | (tags % 2 == 1)
            ).tolist()
            for start, end in zip(starts, [*starts[1:], len(tags)]):
                if kinds[start]:
                    yield window, Span(KINDS[kinds[start] - 1], start, end), deltas[
                        start:end
                    ].sum()


def resolve_overlapping_spans(candidates: Sequence[tuple[Span, float]]) -> list[Span]:
    """Resolve the scored spans from all windows of a text into a non-overlapping set.

    Overlapping spans of the same kind are detections of the same entity and are merged. Weighted
    interval scheduling then selects the non-overlapping subset with the highest total score.
    """
    merged = []
    for span, score in sorted(candidates):
        if (
            merged
            and (last := merged[-1][0]).kind == span.kind
            and span.start < last.end
        ):
            merged[-1] = last._replace(end=max(last.end, span.end)), max(
                merged[-1][1], score
            )
        else:
            merged.append((span, score))
    merged.sort(key=lambda candidate: candidate[0].end)
    ends = [span.end for span, _ in merged]
    totals = [0.0]
    for span, score in merged:
        totals.append(
            max(totals[-1], totals[bisect_right(ends, span.start)] + max(score, 1.0))
        )
    selected, index = [], len(merged)
    while index:
        if totals[index] == totals[index - 1]:
            index -= 1
        else:
            selected.append(merged[index - 1][0])
            index = bisect_right(ends, selected[-1].start)
    return selected[::-1]


def _encode_symbols(text: bytes) -> bytes:
    """Encode UTF-8 text as one symbol per code point."""
    return text.translate(_SYMBOLS, _CONTINUATION_BYTES)


def _training_batches(
    examples: Sequence[Example], rng: np.random.Generator
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of (position, window) symbols and tags indefinitely.

    Spans are rare, so they are oversampled by centering half of the crops inside one.
    """
    separator = _PADDING * 4
    encoded = [_encode_symbols(text.encode()) + separator for text, _ in examples]
    symbols = np.frombuffer(b"".join(encoded) + _PADDING * _TRAINING_CHARS, np.uint8)
    tags = np.zeros_like(symbols)
    for offset, (_, spans) in zip(
        lengths_to_offsets([len(text) for text in encoded]), examples
    ):
        for kind, start, end in spans:
            tags[offset + start : offset + end] = 2 * KINDS.index(kind) + 2
            tags[offset + start] -= 1
    span_positions = np.flatnonzero(tags)
    while True:
        centers = rng.integers(len(symbols), size=_TRAINING_BATCH)
        if len(span_positions):
            centers[::2] = rng.choice(span_positions, _TRAINING_BATCH // 2)
        starts = np.clip(
            centers - _TRAINING_CHARS // 2, 0, len(symbols) - _TRAINING_CHARS
        )
        crop_indices = starts + np.arange(_TRAINING_CHARS)[:, None]
        yield symbols[crop_indices], tags[crop_indices]
