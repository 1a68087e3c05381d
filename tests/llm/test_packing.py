"""Test tokenization against the reference tokenizer, and packing bounds and round trips."""

import os
import random
from collections import defaultdict
from itertools import accumulate
from math import ceil
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.compare import collect_sorted_rows
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_TEXTS, prose, read_rows
from tokenmeter.llm import queries
from tokenmeter.llm.packing import _assign_to_sequences, assemble_sequences, pack_pieces
from tokenmeter.llm.tokens import (
    _build_encoder,
    get_default_tokenizer_path,
    tokenize_into_pieces,
)

PIECE_COLUMNS = ("doc_id", "piece", "start", "length", "ids_crc32")

FRAGMENTS = ["<|endoftext|>", "<|ENDOFTEXT|>", "'s", "'LL", "e\u0301", *"ÉßΣİ\u00a0"]
TRICKY_TEXTS = st.lists(
    st.sampled_from([*FRAGMENTS, *"aB .,!-'=<7\n"]) | st.characters(codec="utf-8")
).map("".join)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(get_default_tokenizer_path())


@pytest.fixture(scope="module")
def encode():
    return _build_encoder(
        Path(get_default_tokenizer_path()).read_text(encoding="utf-8")
    )


def validate_and_count_sequences(placements: list[tuple], capacity: int) -> int:
    """Assert that sequences have no gaps and fit the capacity, then return their count.

    Each placement is a (sequence ID, offset, length) tuple.
    """
    sequences = defaultdict(list)
    for sequence_id, offset, length in sorted(placements):
        sequences[sequence_id].append((offset, length))
    for pieces in sequences.values():
        *offsets, total = accumulate((length for _, length in pieces), initial=0)
        assert [offset for offset, _ in pieces] == offsets and total <= capacity
    return len(sequences)


@settings(deadline=None, max_examples=1000)
@given(TRICKY_TEXTS)
def test_per_word_encoding_matches_full_text_encoding(tokenizer, encode, text):
    ids = np.frombuffer(encode(pa.array([text]))[0].as_py(), "<u4").tolist()
    assert ids == tokenizer.encode(text, add_special_tokens=False).ids


def test_whitespace_preserving_tokenizer_encodes_full_text(documents):
    tokenizer_path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    text = f"  {prose(1)}\n\n"
    pieces_df = tokenize_into_pieces(
        documents([(1, text)]), tokenizer_path, 64
    ).withColumn("ids_crc32", F.crc32("ids"))
    assert collect_sorted_rows(
        pieces_df, *PIECE_COLUMNS[1:]
    ) == brute_force.split_token_pieces(Tokenizer.from_file(tokenizer_path), text, 64)


def test_pairs_large_pieces_and_places_small_pieces_by_best_fit():
    assert _assign_to_sequences([70, 60, 50, 45, 40, 30, 5, 4], 100) == (
        [0, 1, 2, 2, 1, 0, 2, 7],
        [0, 0, 0, 50, 60, 70, 95, 0],
    )


@given(st.lists(st.integers(1, 60), min_size=1))
def test_packing_is_valid_and_sequence_count_is_bounded(lengths):
    lengths = sorted(lengths, reverse=True)
    num_sequences = validate_and_count_sequences(
        list(zip(*_assign_to_sequences(lengths, 60), lengths)), 60
    )
    assert num_sequences <= 2 * sum(lengths) / 60 + 1


def test_sample_tokenization_is_exact_and_packing_is_near_optimal(
    spark, sample_dir, tokenizer
):
    packed_df = queries.packed_pieces(spark, sample_dir("sf0.01"))
    texts = sorted(read_rows(sample_dir("sf0.01"), "documents", "doc_id", "text"))
    expected = [
        (n, *piece)
        for n, text in texts
        for piece in brute_force.split_token_pieces(tokenizer, text)
    ]
    assert collect_sorted_rows(packed_df, *PIECE_COLUMNS) == expected
    min_sequences = ceil(sum(piece[3] for piece in expected) / 4096)
    assert (
        validate_and_count_sequences(
            collect_sorted_rows(packed_df, "sequence_id", "offset", "length"), 4096
        )
        <= min_sequences + 2
    )


def test_packs_edge_case_boundary_length_and_duplicate_documents(documents, tokenizer):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, "a " * 4095, "a " * 4096]),
        (99, "same"),
        (99, "same"),
    ]
    conflicting_columns = {
        "piece": F.lit("x"),
        "length": F.lit(-1),
        "offset": F.lit("y"),
    }
    documents_df = documents([(None, ""), *rows]).withColumns(conflicting_columns)
    packed_df = pack_pieces(
        queries.checksummed_pieces(documents_df).withColumn("offset", F.lit("z"))
    )
    expected = [
        (n, *piece)
        for n, text in rows
        for piece in brute_force.split_token_pieces(tokenizer, text)
    ]
    assert collect_sorted_rows(packed_df, *PIECE_COLUMNS) == [
        (None, *expected[0][1:]),
        *expected,
    ]
    assert validate_and_count_sequences(
        collect_sorted_rows(packed_df, "sequence_id", "offset", "length"), 4096
    )


def test_documents_round_trip_when_packed_in_multiple_pools(documents, tokenizer):
    texts = {n: prose(n, 1 + n % 45) for n in range(300)}
    pieces_df = tokenize_into_pieces(
        documents(texts.items()), get_default_tokenizer_path(), 256
    )
    sequences_df = assemble_sequences(pack_pieces(pieces_df, 256, pool_size=40))
    token_ids_by_doc = {}
    for row in sequences_df.collect():
        parts = np.split(np.frombuffer(row.ids, "<u4"), row.offsets[1:])
        token_ids_by_doc.update(zip(row.doc_ids, (part.tolist() for part in parts)))
    assert token_ids_by_doc == {
        n: [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
        for n, text in texts.items()
    }


def test_packing_overhead_is_at_most_one_sequence_per_pool(spark):
    rng = random.Random(1)
    rows = [
        (min(4096, ceil(rng.lognormvariate(6, 1.2))), "same") for _ in range(20_000)
    ]
    packed_df = pack_pieces(
        spark.createDataFrame(rows, "length int, row string"), pool_size=2000
    )
    num_sequences = validate_and_count_sequences(
        collect_sorted_rows(packed_df, "sequence_id", "offset", "length"), 4096
    )
    assert num_sequences <= sum(length for length, _ in rows) / 4096 + 10


def test_empty_input_returns_no_sequences_and_oversized_piece_raises(spark, documents):
    assert (
        collect_sorted_rows(pack_pieces(queries.checksummed_pieces(documents([]))))
        == []
    )
    with pytest.raises(PythonException, match="from 0 to 10"):
        pack_pieces(spark.createDataFrame([(None,), (11,)], "length int"), 10).collect()
