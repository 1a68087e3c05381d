"""Tokenize Arrow batches of text into words, in chunks that bound a task's memory usage."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class TokenizedTexts:
    """The flattened, dictionary-encoded words of a batch of texts.

    Attributes:
        vocabulary: The distinct words.
        codes: The vocabulary index of each word.
        owners: The index of the text that each word belongs to.
        counts: The word count of each text.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    owners: np.ndarray
    counts: np.ndarray

    def total(self, word_values: np.ndarray) -> np.ndarray:
        """Sum per-word values by text."""
        return np.bincount(self.owners, word_values, len(self.counts)).astype(np.int64)

    def total_of(self, vocab_values: pa.Array) -> np.ndarray:
        """Look up each word's value by vocabulary index and sum the values by text."""
        return self.total(vocab_values.to_numpy(zero_copy_only=False)[self.codes])


def iter_chunks(
    texts: pa.Array, max_bytes: int = 2 << 20, max_rows: int = 1024
) -> Iterator[slice]:
    """Yield consecutive slices within the size limits; an oversized text gets its own slice.

    Unused memory is released after the last chunk, since the worker is reused for other tasks.
    """
    end_offsets = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64
    )
    start = 0
    while start < len(texts):
        byte_limit_stop = np.searchsorted(
            end_offsets, (end_offsets[start - 1] if start else 0) + max_bytes, "right"
        )
        stop = min(max(int(byte_limit_stop), start + 1), start + max_rows)
        yield slice(start, stop)
        start = stop
    release_memory()


def release_memory() -> None:
    """Release unused memory held by the Arrow and C library allocators to the OS."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split each text into words matching ``WORD_PATTERN``; null texts have no words."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    is_word = pc.binary_length(tokens).to_numpy() > 0
    encoded = tokens.dictionary_encode()
    text_indices = pc.list_parent_indices(token_lists).to_numpy()[is_word]
    codes = encoded.indices.to_numpy()[is_word]
    return TokenizedTexts(
        encoded.dictionary,
        codes,
        text_indices,
        np.bincount(text_indices, minlength=len(texts)),
    )


def as_bytes(strings: pa.Array) -> np.ndarray:
    """Encode each string as UTF-8, treating null as the empty string."""
    return strings.fill_null("").cast(pa.binary()).to_numpy(zero_copy_only=False)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string that is stable across machines."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, as_bytes(strings)), np.uint64, len(strings)
    )
