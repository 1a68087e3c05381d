"""Exact brute-force reference implementations for verifying the corpus operators."""

import math
import re
import string
import struct
import zlib
from collections import Counter, defaultdict
from itertools import combinations

from tokenizers import Tokenizer

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def build_shingle_set(text: str | None, width: int = 5) -> frozenset[tuple[str, ...]]:
    words = split_words((text or "").translate(_LOWER))
    starts = range(max(len(words) - width + 1, 1)) if words else ()
    return frozenset(tuple(words[start : start + width]) for start in starts)


def find_similar_pairs(
    sets: dict[int, frozenset], percent: int = 80
) -> dict[tuple[int, int], float]:
    """Return the Jaccard similarity of every id pair that meets the ``percent`` threshold."""
    inverted_index = defaultdict(list)
    for doc_id in sorted(sets):
        for shingle in sets[doc_id]:
            inverted_index[shingle].append(doc_id)
    overlaps = Counter()
    for ids, count in Counter(map(tuple, inverted_index.values())).items():
        overlaps.update(dict.fromkeys(combinations(ids, 2), count))
    unions = {
        pair: len(sets[pair[0]]) + len(sets[pair[1]]) - n
        for pair, n in overlaps.items()
    }
    return {
        pair: n / unions[pair]
        for pair, n in overlaps.items()
        if 100 * n >= percent * unions[pair]
    }


def groups(
    texts: dict[int, str | None], percent: int = 80, width: int = 5
) -> list[tuple]:
    """Return each document's id, shingle count and the lowest id in its connected component."""
    sets = {doc_id: build_shingle_set(text, width) for doc_id, text in texts.items()}
    parent = {doc_id: doc_id for doc_id in sets}

    def find_root(node: int) -> int:
        while parent[node] != node:
            node = parent[node]
        return node

    for pair in find_similar_pairs(sets, percent):
        min_root, max_root = sorted(map(find_root, pair))
        parent[max_root] = min_root
    return sorted(
        (doc_id, len(shingles), find_root(doc_id)) for doc_id, shingles in sets.items()
    )


def split_token_pieces(
    tokenizer: Tokenizer, text: str | None, capacity: int = 4096
) -> list[tuple]:
    """Tokenize and split ``text``, returning each piece's index, start, length and checksum."""
    ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
    pieces = [ids[start : start + capacity] for start in range(0, len(ids), capacity)]
    return [
        (
            index,
            index * capacity,
            len(piece),
            zlib.crc32(struct.pack(f"<{len(piece)}I", *piece)),
        )
        for index, piece in enumerate(pieces)
    ]


def summarize_license_matches(text: str | None) -> tuple:
    """Return the word count, exact match count, first and last match positions, and labels."""
    words = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_LOWER)
    )
    phrases = {
        "mit": "mit license",
        "apache": "apache license",
        "gpl": "general public license",
    }
    matches = [
        (pos, label)
        for label, phrase in zip(phrases, map(str.split, phrases.values()))
        for pos in range(len(words))
        if words[pos : pos + len(phrase)] == phrase
    ]
    positions = [pos for pos, _ in matches]
    labels = sorted({label for _, label in matches})
    first = min(positions, default=None)
    last = max(positions, default=None)
    return len(words), len(matches), first, last, ",".join(labels)


def find_certain_spans(text: str | None) -> list[tuple[str, int, int]]:
    def extract_digits(value: str) -> list[int]:
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def is_valid_card(value: str) -> bool:
        digits = extract_digits(value)[::-1]
        luhn_sum = sum(digits[::2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in digits[1::2]
        )
        return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0

    detectors = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (
            "ip",
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        ("card", r"[0-9]([\x20-]?[0-9])+", is_valid_card),
        (
            "phone",
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 8 <= len(extract_digits(value)) <= 15,
        ),
    ]
    return [
        (kind, *match.span())
        for kind, pattern, is_valid in detectors
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def compute_text_counts(text: str | None) -> tuple:
    """Count words, word characters, symbols, duplicate lines and words in repeated trigrams.

    The last element of the result is true if the text fails the fixed quality rules.
    """
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        i + offset
        for i, key in enumerate(trigrams)
        if counts[key] > 1
        for offset in range(3)
    }
    symbols = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    duplicate_lines = len(lines) - len(set(lines))
    return (
        len(words),
        sum(map(len, words)),
        symbols,
        duplicate_lines,
        len(repeated),
        failed,
    )


def compute_mix_targets(sizes: dict[str | None, int]) -> dict[str | None, float]:
    """Allocate the total size across sources using cyclic weights 1, 2, 3.

    Each target is capped at three times its source's size, and the excess is redistributed.
    """
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights = {name: index % 3 + 1 for index, name in enumerate(names)}
    capped = {}
    while True:
        remaining, total_weight = sum(sizes.values()) - sum(capped.values()), sum(
            weights.values()
        )
        targets = {
            name: remaining * weight / total_weight for name, weight in weights.items()
        }
        over_cap = [
            name for name, target in targets.items() if target > 3 * sizes[name]
        ]
        if not over_cap:
            return targets | capped
        for name in over_cap:
            capped[name] = 3.0 * sizes[name]
            del weights[name]


def find_top_k(embeddings: list[tuple], every: int = 50, k: int = 5) -> list[tuple]:
    vectors = [
        (vec_id, [math.floor(256 * x) for x in vector])
        for vec_id, vector in embeddings
        if vec_id is not None and vector is not None
        if all(x is not None and math.isfinite(x) for x in vector)
    ]
    results = []
    for query_id, query in (row for row in vectors if row[0] % every == 0):
        neg_scores = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in vectors
            if vec_id != query_id
        ]
        top_k = enumerate(sorted(neg_scores)[:k], 1)
        results += [
            (query_id, rank, vec_id, -neg_score) for rank, (neg_score, vec_id) in top_k
        ]
    return sorted(results)
