"""Test exact license matches against brute force and fuzzy matches against edit distance."""

import random
from itertools import combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.compare import collect_sorted_rows
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_document_table,
    prose,
    read_rows,
    write_corpus,
)
from tokenmeter.llm import queries
from tokenmeter.llm.licenses import Notice, _NoticeScanner, find_notices

BASE_COLUMNS = ("doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels")


def edit_distance(source: str, target: str) -> int:
    row = list(range(len(target) + 1))
    for source_char in source:
        prev_row, row = row, [row[0] + 1]
        for i, target_char in enumerate(target):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[i + 1] + 1,
                    prev_row[i] + (source_char != target_char),
                )
            )
    return row[-1]


def test_exact_match_positions_equal_brute_force(spark, sample_dir, tmp_path):
    rng = random.Random(1)
    parts = (
        "MIT mit license License licence apache general public é K 3 . , _ -".split()
    )
    random_texts = [
        "".join(
            word + rng.choice([" ", " ", "\n", ""]) for word in rng.choices(parts, k=60)
        )
        for _ in range(400)
    ]
    sample_texts = [
        text for (text,) in read_rows(sample_dir("sf0.01"), "documents", "text")
    ]
    long_text = f"{prose(1, 400_000)} {'MIT-license; ' * 3000}"
    texts = [*EDGE_CASE_TEXTS, *random_texts, *sample_texts, "mit license", long_text]
    data_dir = write_corpus(tmp_path, documents=make_document_table(enumerate(texts)))
    rows = sorted(queries.license_notices(spark, data_dir).collect())
    assert [row[: len(BASE_COLUMNS)] for row in rows] == [
        (n, *brute_force.summarize_license_matches(text))
        for n, text in enumerate(texts)
    ]
    for row in rows:
        assert set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        assert 0 <= row.score <= 1 and (row.score > 0) == bool(row.labels)


@settings(deadline=None, max_examples=1500)
@given(st.lists(st.text("abc", min_size=1, max_size=4), max_size=8), st.integers(0, 3))
def test_best_match_has_minimum_edit_distance_over_all_word_spans(words, max_edits):
    phrase, text = "abc cab", " ".join(words)
    spans = [
        " ".join(words[start:end])
        for start, end in combinations(range(len(words) + 1), 2)
    ]
    distances = [
        distance
        for span in spans
        if (distance := edit_distance(span, phrase)) <= max_edits
    ]
    _, matches = _NoticeScanner([Notice(phrase, "x", max_edits)]).scan(text.encode())
    assert min((match[-1] for match in matches), default=None) == min(
        distances, default=None
    )
    assert all(
        edit_distance(text[start:end], phrase) == edits
        for _, start, end, *_, edits in matches
    )


def test_misspelled_notices_report_edit_count_and_original_span(documents):
    # The misspellings are deliberate.
    text = "Çà 😀: the MIT  Licence;\nGNU Genral-Public Lisense. Permit licenses. Apache Lisence"
    (row,) = find_notices(documents([(1, text)])).collect()
    assert [
        (notice.label, notice.word, text[notice.start : notice.end], notice.edits)
        for notice in row.notices
    ] == [
        ("mit", 3, "MIT  Licence", 1),
        ("gpl", 6, "Genral-Public Lisense", 2),
        ("apache", 11, "Apache Lisence", 2),
    ]


def test_scans_rows_independently_and_overwrites_conflicting_columns(
    documents, plan_of
):
    documents_df = documents([(None, "All rights reserved")] * 2 + [(1, None)])
    notices_df = find_notices(
        documents_df.withColumns({"notices": F.lit(1), "n_words": F.lit("x")})
    )
    actual = collect_sorted_rows(notices_df, "doc_id", "n_words", "notices.label")
    assert actual == [(None, 3, ["proprietary"])] * 2 + [(1, 0, [])]
    assert "Exchange" not in plan_of(notices_df)
    assert collect_sorted_rows(find_notices(documents([]))) == []
    assert collect_sorted_rows(find_notices(documents_df, []), "notices") == [([],)] * 3


def test_rejects_notice_no_longer_than_its_edit_limit(documents):
    with pytest.raises(ValueError, match="longer than its number of edits"):
        find_notices(documents([]), [Notice("gpl", "gpl", 3)])
