"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

import os
from collections.abc import Callable, Iterator
from functools import partial
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import Tokenizer, pre_tokenizers

from tokenmeter.llm.frames import sanitize_utf8
from tokenmeter.llm.words import as_bytes, iter_chunks

_TOKEN_ID_DTYPE = np.dtype("<u4")

# Larger chunks of text have fewer distinct words for their size, but need more memory.
_CHUNK_BYTES, _CHUNK_ROWS = 13 << 20, 1 << 16

_PIECE_TYPE = pa.struct(
    {
        "doc_id": pa.int64(),
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
        "ids": pa.binary(),
    }
)

# Latin letters, plus any trailing punctuation that cannot start a contraction or a special token.
_PLAIN_WORD_PATTERN = r"^(?P<letters>[A-Za-zÀ-ÖØ-öø-ÿ]+)(?P<marks>[!-&(-/:;?]*)$"

# Per-word encoding is only used if it matches the tokenizer's output on this text.
_PROBE_TEXT = "The  QUICK fox's,\tÉlan... x9y z-z über!!\n(a) 12 Straße$$$ . done?"


def get_default_tokenizer_path() -> str:
    """Return the path of the word-level vocabulary in the ``TOKENIZER_DIR`` directory."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def tokenize_into_pieces(
    documents: DataFrame, tokenizer_file: str, capacity: int = 4096, eos_id: int = 1
) -> DataFrame:
    """Tokenize each ``text``, append ``eos_id`` and split into pieces of at most ``capacity`` ids.

    Each piece has ``doc_id``, a zero-based ``piece`` index, its ``start`` offset in the document's
    ids, its ``length``, and ``ids`` as little-endian unsigned 32-bit integers. Null or empty text
    yields one piece containing only ``eos_id``. Every row is tokenized, including those with null
    or duplicate ids, and other columns are dropped. ``tokenizer_file`` must be in the
    ``tokenizers`` format and is read only on the driver.
    """
    sc = documents.sparkSession.sparkContext
    tokenizer_json = sc.broadcast(Path(tokenizer_file).read_text(encoding="utf-8"))
    bytes_per_piece = capacity * _TOKEN_ID_DTYPE.itemsize
    packed_eos = np.array([eos_id], _TOKEN_ID_DTYPE).tobytes()

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = None
        for batch in batches:
            encode = encode or _build_encoder(tokenizer_json.value)
            for rows in map(
                batch.__getitem__, iter_chunks(batch["text"], _CHUNK_BYTES, _CHUNK_ROWS)
            ):
                encoded = rows.drop_columns("text").append_column(
                    "ids", encode(rows["text"])
                )
                for chunk in iter_chunks(encoded["ids"]):
                    yield pa.RecordBatch.from_struct_array(
                        pa.array(split_into_pieces(encoded[chunk]), _PIECE_TYPE)
                    )

    def split_into_pieces(encoded: pa.RecordBatch) -> list[tuple]:
        pieces = []
        for doc_id, ids in zip(encoded["doc_id"].to_pylist(), as_bytes(encoded["ids"])):
            ids += packed_eos
            for piece_index, start in enumerate(range(0, len(ids), bytes_per_piece)):
                piece_bytes = ids[start : start + bytes_per_piece]
                pieces.append(
                    (
                        doc_id,
                        piece_index,
                        piece_index * capacity,
                        len(piece_bytes) // _TOKEN_ID_DTYPE.itemsize,
                        piece_bytes,
                    )
                )
        return pieces

    texts = documents.select(F.col("doc_id").cast("long"), sanitize_utf8())
    return texts.mapInArrow(tokenize_batches, from_arrow_schema(pa.schema(_PIECE_TYPE)))


def _build_encoder(tokenizer_json: str) -> Callable[[pa.Array], pa.Array]:
    """Build an encoder from texts to packed ids, per word if the tokenizer supports it."""
    # Each task has one core, and extra threads would each hold additional memory.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    text_encoder = partial(_encode_texts, tokenizer)
    if not getattr(tokenizer.model, "end_of_word_suffix", None):
        return text_encoder
    word_encoder = _WordEncoder(tokenizer)
    probe = pa.array([_PROBE_TEXT])
    return word_encoder if word_encoder(probe) == text_encoder(probe) else text_encoder


def _encode_texts(tokenizer: Tokenizer, texts: pa.Array) -> pa.Array:
    packed = [
        _encode_text(tokenizer, text.decode()).tobytes() for text in as_bytes(texts)
    ]
    return pa.array(packed, pa.binary())


def _encode_text(tokenizer: Tokenizer, text: str) -> np.ndarray:
    (encoding,) = tokenizer.encode_batch_fast([text], add_special_tokens=False)
    return np.array(encoding.ids, _TOKEN_ID_DTYPE)


class _WordEncoder:
    """Encodes each distinct word once, for tokenizers that ignore case and whitespace.

    Plain words need no normalization or splitting, so they are passed directly to the tokenizer's
    model in batches. The end-of-word suffix is used to map the resulting ids back to words.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        # Words are already deduplicated, and the cache would retain several MB after the task ends.
        tokenizer.model._resize_cache(0)
        self._tokenizer = tokenizer
        self._bare = Tokenizer(tokenizer.model)
        byte_level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        steps = [pre_tokenizers.WhitespaceSplit(), byte_level]
        self._bare.pre_tokenizer = pre_tokenizers.Sequence(steps)
        suffix = tokenizer.model.end_of_word_suffix
        vocabulary = map(tokenizer.id_to_token, range(tokenizer.get_vocab_size(False)))
        self._ends_word = np.array([token.endswith(suffix) for token in vocabulary])

    def __call__(self, texts: pa.Array) -> pa.Array:
        word_lists = pc.ascii_split_whitespace(texts.fill_null(""))
        offsets = word_lists.offsets
        words = word_lists.flatten().dictionary_encode()
        del word_lists
        plain_matches = pc.extract_regex(words.dictionary, _PLAIN_WORD_PATTERN)
        letters = pc.utf8_lower(
            pc.struct_field(plain_matches, "letters")
        ).dictionary_encode()
        remainders = pc.coalesce(
            pc.struct_field(plain_matches, "marks"), words.dictionary
        ).dictionary_encode()
        ids_per_word = pc.binary_join_element_wise(
            self._encode_plain(letters.dictionary).take(letters.indices).fill_null(b""),
            _encode_texts(self._tokenizer, remainders.dictionary).take(
                remainders.indices
            ),
            b"",
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, ids_per_word.take(words.indices)), b""
        )

    def _encode_plain(self, words: pa.Array) -> pa.Array:
        batches = batched(words.to_numpy(zero_copy_only=False), 256)
        ids = np.concatenate(
            [
                np.empty(0, _TOKEN_ID_DTYPE),
                *(_encode_text(self._bare, " ".join(batch)) for batch in batches),
            ]
        )
        offsets = (
            np.append(0, np.flatnonzero(self._ends_word[ids]) + 1)
            * _TOKEN_ID_DTYPE.itemsize
        )
        buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(ids)]
        return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
