"""Fuzzy matching of short license notices in full document text.

A notice that allows k edits is split into k + 1 seeds, at least one of which must match exactly.
A single Aho-Corasick pass finds the seeds, and the ``regex`` library's fuzzy matching verifies a
small window around each. No shuffle is needed.

Text is normalized to lowercase words separated by single spaces. A word is a run of ASCII letters,
digits and non-ASCII characters, so punctuation and line breaks never count as edits.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from tokenmeter.llm.frames import sanitize_utf8
from tokenmeter.llm.words import as_bytes, iter_chunks


@dataclass(frozen=True)
class Notice:
    """A ``phrase`` that identifies the license ``label``, matched within edit distance ``edits``."""

    phrase: str
    label: str
    edits: int


# The names of the three most common license families.
FAMILY_NOTICES = (
    Notice("mit license", "mit", 1),
    Notice("apache license", "apache", 2),
    Notice("general public license", "gpl", 3),
)

# The family notices, plus other license names and the opening words of well-known license texts.
NOTICES = (
    *FAMILY_NOTICES,
    Notice("affero general public license", "agpl", 2),
    Notice("lesser general public license", "lgpl", 2),
    Notice("mozilla public license", "mpl", 2),
    Notice("eclipse public license", "epl", 2),
    Notice("bsd license", "bsd", 1),
    Notice("redistribution and use in source and binary forms", "bsd", 4),
    Notice("permission is hereby granted free of charge", "mit", 4),
    Notice("creative commons attribution", "cc-by", 3),
    Notice("cc by nc", "cc-by-nc", 0),
    Notice("cc by sa", "cc-by-sa", 0),
    Notice("released into the public domain", "public-domain", 2),
    Notice("all rights reserved", "proprietary", 2),
)

_MATCH_TYPE = pa.struct(
    {
        "word": pa.int64(),
        "start": pa.int64(),
        "end": pa.int64(),
        "phrase": pa.string(),
        "label": pa.string(),
        "edits": pa.int32(),
    }
)
_SCAN_RESULT_TYPE = pa.struct({"n_words": pa.int64(), "notices": pa.list_(_MATCH_TYPE)})

# Lowercases ASCII letters and maps non-alphanumeric ASCII characters to a space.
_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 else ord(chr(byte).lower() if chr(byte).isalnum() else " ")
    for byte in range(256)
)
_SPACE = ord(" ")


def find_notices(
    documents: DataFrame, notices: Sequence[Notice] = NOTICES
) -> DataFrame:
    """Add ``n_words`` and ``notices``, the spans of ``text`` that match a notice, in text order.

    A match covers whole words. It holds the index of its first ``word``, its ``start`` and ``end``
    code point offsets in the original text (zero-based, end exclusive), the notice's ``phrase`` and
    ``label``, and its ``edits``. Where matches of one notice overlap, all exact matches are kept,
    or else the first with the fewest edits. Null text is treated as empty.
    """
    scanner = _NoticeScanner(notices)

    @F.arrow_udf(from_arrow_type(_SCAN_RESULT_TYPE))
    def scan(texts: pa.Array) -> pa.Array:
        results = [
            scanner.scan(text)
            for chunk in iter_chunks(texts)
            for text in as_bytes(texts[chunk])
        ]
        return pa.array(results, _SCAN_RESULT_TYPE)

    scanned = documents.withColumn("notices", scan(sanitize_utf8()))
    return scanned.withColumns(
        {name: F.col("notices")[name] for name in _SCAN_RESULT_TYPE.names}
    )


class _NoticeScanner:
    """Matches a list of notices using a seed automaton and fuzzy verification patterns."""

    def __init__(self, notices: Sequence[Notice]) -> None:
        self._notices, self._patterns = list(notices), []
        seeds = defaultdict(list)
        for notice_idx, notice in enumerate(notices):
            normalized = _normalize_spaces(
                notice.phrase.encode().translate(_NORMALIZATION_TABLE)
            )
            if not 0 <= notice.edits < len(normalized) - 2:
                raise ValueError(
                    f"{notice.phrase!r} must be longer than its number of edits"
                )
            boundaries = [
                len(normalized) * i // (notice.edits + 1)
                for i in range(notice.edits + 2)
            ]
            for start, end in zip(boundaries, boundaries[1:]):
                window_extent = (
                    end + notice.edits,
                    len(normalized) - end + notice.edits,
                )
                seeds[normalized[start:end]].append((notice_idx, *window_extent))
            phrase = regex.escape(normalized.strip(" "))
            self._patterns.append(
                [
                    regex.compile(f"(?<= )(?! )(?:{phrase}){{e<={edits}}}(?<! )(?= )")
                    for edits in range(notice.edits + 1)
                ]
            )
        self._seeds = ahocorasick.Automaton()
        for seed, entries in seeds.items():
            self._seeds.add_word(seed, entries)
        self._seeds.make_automaton()

    def scan(self, text: bytes) -> tuple[int, list[tuple]]:
        """Return the word count and notice matches of a text."""
        translated = text.translate(_NORMALIZATION_TABLE)
        normalized = _normalize_spaces(translated)
        matches = sorted(self._verified(normalized))
        return normalized.count(" ") - 1, list(
            self._located(matches, normalized, translated)
        )

    def _verified(self, normalized: str) -> Iterator[tuple[int, int, int, int]]:
        windows = {
            (
                notice_idx,
                max(seed_end + 1 - chars_before, 0),
                seed_end + 1 + chars_after,
            )
            for seed_end, entries in (
                self._seeds.iter(normalized) if self._notices else ()
            )
            for notice_idx, chars_before, chars_after in entries
        }
        candidates, covered = set(), set()
        for notice_idx, start, end in windows:
            window = normalized[start:end]
            patterns = self._patterns[notice_idx]
            if patterns[-1].search(window):
                for edits, pattern in enumerate(patterns):
                    for match in pattern.finditer(window, overlapped=True):
                        candidates.add(
                            (
                                edits,
                                start + match.start(),
                                start + match.end(),
                                notice_idx,
                            )
                        )
        for edits, start, end, notice_idx in sorted(candidates):
            positions = {(notice_idx, offset) for offset in range(start, end)}
            if edits == 0 or covered.isdisjoint(positions):
                covered |= positions
                yield start, end, notice_idx, edits

    def _located(
        self, matches: list[tuple], normalized: str, translated: bytes
    ) -> Iterator[tuple]:
        """Map offsets in the normalized text to word indices and offsets in the original text."""
        if not matches:
            return
        space_offsets = np.flatnonzero(_to_code_points(normalized) == _SPACE)
        in_word = _to_code_points(translated.decode()) != _SPACE
        word_spans = np.flatnonzero(
            np.diff(in_word, prepend=False, append=False)
        ).reshape(-1, 2)
        for start, end, notice_idx, edits in matches:
            first_word, last_word = np.searchsorted(space_offsets, (start, end)) - 1
            notice = self._notices[notice_idx]
            yield first_word, word_spans[first_word, 0], word_spans[
                last_word, 1
            ], notice.phrase, notice.label, edits


def _normalize_spaces(text: bytes) -> str:
    """Decode a text with exactly one space before, between and after its words."""
    return b" ".join([b"", *text.split(), b""]).decode()


def _to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")
