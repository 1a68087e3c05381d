"""Helpers for building small test corpora. All text, names, addresses and numbers are synthetic."""

import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
LABELS_SCHEMA = pa.schema({"doc_id": pa.int64(), "quality": pa.int32()})

# Edge cases for splitting text into words, lines and characters.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "Ünï\u00a0çode ǅ İ e\u0301 😀😀 \x00 \x1c \x85 \u2028 end",
    "a b c a b c a b c\n\na b c a b c a b c\r\n \n \n",
    "x" * 50_000,
]

_SYLLABLES = "an ble ce do en fa ge hi in jo ka le mo nu or pe qui ra so tu".split()
_STOP_WORDS = "the of and to in a is that it for".split()


def prose(seed: int, num_words: int = 120) -> str:
    """Generate random sentences of synthetic words from ``seed``."""
    rng, words = random.Random(seed), []
    for _ in range(num_words):
        synthetic_word = "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4)))
        word = rng.choice(_STOP_WORDS) if rng.random() < 0.3 else synthetic_word
        capitalize = not words or words[-1].endswith(".")
        words.append(
            (word.title() if capitalize else word) + rng.choice([*[""] * 10, ",", "."])
        )
    return " ".join(words)


def make_low_quality_text(seed: int, num_words: int = 120) -> str:
    """Generate text corrupted with symbols, uppercase or repetition, depending on ``seed``."""
    words = prose(seed, num_words).split()
    corrupted_variants = [
        (f"{word}###" for word in words),
        (f"{word.upper()}!!" for word in words),
        (words[index // 20] for index in range(num_words)),
    ]
    return " ".join(corrupted_variants[seed % 3])


def make_near_duplicate(text: str, seed: int, num_edits: int) -> str:
    """Return a near duplicate of ``text`` with ``num_edits`` words replaced."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"new{rng.randrange(3)}"
    return " ".join(words)


def make_labelled_texts(count: int) -> tuple[dict[int, str], list[tuple[int, int]]]:
    """Return texts keyed by id and their labels. Every fourth text is low quality."""
    texts = {
        n: prose(n, 60 + n % 90) if n % 4 else make_low_quality_text(n)
        for n in range(count)
    }
    return texts, [(n, int(n % 4 > 0)) for n in texts]


def make_document_table(rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table of documents from ``(id, text[, source])`` rows."""
    records = [
        {
            "doc_id": doc_id,
            "text": text,
            "source": source[0] if source else "web",
            "n_chars": None if text is None else len(text),
        }
        for doc_id, text, *source in rows
    ]
    return pa.Table.from_pylist(records, DOCUMENTS_SCHEMA)


def table(schema: pa.Schema, rows: Iterable[tuple]) -> pa.Table:
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def write_corpus(folder: Path, **tables: pa.Table) -> str:
    for name, arrow_table in tables.items():
        pq.write_table(arrow_table, folder / f"{name}.parquet")
    return str(folder)


def read_rows(data_dir: str, name: str, *columns: str) -> list[tuple]:
    arrow_table = pq.read_table(f"{data_dir}/{name}.parquet", columns=list(columns))
    return list(zip(*(column.to_pylist() for column in arrow_table.columns)))
