"""Exact counts of words, symbols and repetition in whole texts."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from tokenmeter.llm.frames import sanitize_utf8
from tokenmeter.llm.words import TokenizedTexts, as_bytes, iter_chunks, split_words

SYMBOLS = b"#*$%&|<>"

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_upper_words",
    "n_doubled_words",
)


def text_counts(column: str) -> Column:
    """Return a struct of ``COUNT_COLUMNS`` for a text column, all zero for null or blank text.

    ``word_chars`` counts the code points in words and ``n_symbols`` the ``SYMBOLS``. ``n_lines``
    counts non-blank lines, and ``n_dup_lines`` those that duplicate an earlier line.
    ``n_repeat_words`` counts words inside any repeated trigram, ``n_upper_words`` counts uppercase
    words and ``n_doubled_words`` counts words equal to the previous word.
    """

    @F.arrow_udf(", ".join(f"{name} long" for name in COUNT_COLUMNS))
    def count(texts: pa.Array) -> pa.Array:
        counts = np.zeros((len(COUNT_COLUMNS), len(texts)), np.int64)
        for chunk in iter_chunks(texts):
            chunk_counts = _compute_counts(texts[chunk])
            counts[:, chunk] = [chunk_counts[name] for name in COUNT_COLUMNS]
        return pa.StructArray.from_arrays(list(counts), COUNT_COLUMNS)

    return count(sanitize_utf8(column))


def _compute_counts(texts: pa.Array) -> dict[str, np.ndarray | list[int]]:
    words = split_words(texts)
    encoded = as_bytes(texts)
    lines_per_text = [
        [line for line in text.split(b"\n") if line.strip()] for text in encoded
    ]
    is_doubled = (np.diff(words.codes, prepend=-1) == 0) & (
        np.diff(words.owners, prepend=-1) == 0
    )
    return {
        "n_words": words.counts,
        "word_chars": words.total_of(pc.utf8_length(words.vocabulary)),
        "n_symbols": [
            len(text) - len(text.translate(None, SYMBOLS)) for text in encoded
        ],
        "n_dup_lines": [len(lines) - len(set(lines)) for lines in lines_per_text],
        "n_repeat_words": words.total(_in_repeated_window(words)),
        "n_lines": [len(lines) for lines in lines_per_text],
        "n_upper_words": words.total_of(pc.utf8_is_upper(words.vocabulary)),
        "n_doubled_words": words.total(is_doubled),
    }


def _in_repeated_window(words: TokenizedTexts) -> np.ndarray:
    """Return a mask of the words in any trigram that occurs more than once in the same text."""
    starts = np.flatnonzero(words.owners[:-2] == words.owners[2:])
    vocab_size = len(words.vocabulary)
    bigram_keys = (
        words.owners[starts] * vocab_size + words.codes[starts]
    ) * vocab_size + words.codes[starts + 1]
    trigram_ids = _factorize(
        _factorize(bigram_keys) * vocab_size + words.codes[starts + 2]
    )
    repeated_starts = starts[np.bincount(trigram_ids)[trigram_ids] > 1]
    is_covered = np.zeros(len(words.codes), bool)
    for offset in range(3):
        is_covered[repeated_starts + offset] = True
    return is_covered


def _factorize(keys: np.ndarray) -> np.ndarray:
    """Dictionary-encode keys as small integers so another word code fits without overflow."""
    return pa.array(keys).dictionary_encode().indices.to_numpy().astype(np.int64)
