"""Brute-force reference implementations of the corpus operators in plain Python."""

import hashlib
import re
import struct
import zlib
from bisect import bisect_left, insort
from collections import defaultdict
from itertools import combinations

import xxhash


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def id_bytes(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


def crc32(ids):
    return zlib.crc32(id_bytes(ids))


def lower_ascii(text):
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def is_luhn_valid(digits):
    doubled = [2 * digit - 9 * (digit > 4) for digit in digits[-2::-2]]
    return (sum(digits[::-2]) + sum(doubled)) % 10 == 0


def pattern_spans(text):
    def extract_digits(value):
        return [int(digit) for digit in re.findall("[0-9]", value)]

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (r"[0-9]+(\.[0-9]+){3}", lambda s: max(map(int, s.split("."))) <= 255),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda s: 13 <= len(extract_digits(s)) <= 19
            and is_luhn_valid(extract_digits(s)),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda s: 9 <= len(extract_digits(s)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def contamination(texts, items, window=13):
    """Return the word count, matched word positions and matched item IDs for each text."""

    def tokenize(text):
        return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text)))

    ngram_index = defaultdict(set)
    for item_id, text in items:
        item_words = tokenize(text)
        for start in range(max(len(item_words) - window, 0) + 1 if item_words else 0):
            ngram_index[item_words[start : start + window]].add(item_id)
    ngram_sizes = set(map(len, ngram_index))
    results = []
    for text in map(tokenize, texts):
        matched_positions, matched_ids = set(), set()
        for size in ngram_sizes:
            for start in range(len(text) - size + 1):
                if text[start : start + size] in ngram_index:
                    matched_positions.update(range(start, start + size))
                    matched_ids |= ngram_index[text[start : start + size]]
        results.append(
            (
                len(text),
                sorted(matched_positions),
                sorted(map(str, matched_ids - {None})),
            )
        )
    return results


def simhash(text, size=4):
    words = split_words(lower_ascii(text))
    starts = range(max(len(words) - size, 0) + 1 if words else 0)
    hashes = [
        xxhash.xxh64_intdigest(" ".join(words[i : i + size]).encode(), 42)
        for i in starts
    ]
    bit_columns = zip(*(f"{value:064b}" for value in hashes))
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in bit_columns),
        2,
    )


def hamming_components(fingerprints, max_distance):
    """Map each ID to the smallest ID in its connected component.

    Unsigned fingerprints are linked when their Hamming distance is at most ``max_distance``.
    """
    parent = {doc_id: doc_id for doc_id in fingerprints}

    def find_root(doc_id):
        while parent[doc_id] != doc_id:
            doc_id = parent[doc_id]
        return doc_id

    for left_id, right_id in combinations(fingerprints, 2):
        if (fingerprints[left_id] ^ fingerprints[right_id]).bit_count() <= max_distance:
            min_root, max_root = sorted([find_root(left_id), find_root(right_id)])
            parent[max_root] = min_root
    return {doc_id: find_root(doc_id) for doc_id in fingerprints}


def remove_duplicate_spans(texts, window=20):
    """Return each document's words after removing windows that occur earlier in the corpus."""
    seen, deduplicated = set(), {}
    for doc_id in sorted(texts):
        words, duplicate_positions = tuple(split_words(texts[doc_id])), set()
        for start in range(len(words) - window + 1):
            if words[start : start + window] in seen:
                duplicate_positions.update(range(start, start + window))
            seen.add(words[start : start + window])
        deduplicated[doc_id] = [
            word for pos, word in enumerate(words) if pos not in duplicate_positions
        ]
    return deduplicated


def best_fit_decreasing(lengths, capacity):
    """Return the number of sequences used by sequential best-fit-decreasing packing."""
    remaining_capacities = []
    for length in sorted(lengths, reverse=True):
        index = bisect_left(remaining_capacities, length)
        insort(
            remaining_capacities,
            (
                remaining_capacities.pop(index)
                if index < len(remaining_capacities)
                else capacity
            )
            - length,
        )
    return len(remaining_capacities)


def exact_top_k(queries, vectors, k):
    """Score every pair and return the top-k ``(query_id, rank, vec_id, score)`` rows per query."""
    rows = []
    for query_id, query in queries.items():
        candidates = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        )
        rows += [
            (query_id, rank, i, -neg_score)
            for rank, (neg_score, i) in enumerate(candidates[:k], 1)
        ]
    return sorted(rows)
