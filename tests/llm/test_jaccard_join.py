"""Tests that the Jaccard join matches the brute-force reference regardless of partitioning."""

from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.compare import collect_sorted_rows
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_document_table,
    make_near_duplicate,
    prose,
    read_rows,
)
from tokenmeter.llm import queries
from tokenmeter.llm.divide_skip import divide_skip
from tokenmeter.llm.jaccard_join import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
    similar_pairs,
)

SMALL_TASKS = {"postings_per_task": 3000, "shard_documents": 12}

WEIGHTED_LISTS = st.lists(
    st.tuples(st.sets(st.integers(0, 40)).map(sorted), st.integers(1, 5))
)


def make_number_text(start: int, count: int) -> str:
    return " ".join(map(str, range(start, start + count)))


def make_near_duplicate_corpus() -> dict[int, str | None]:
    """Build a corpus with near duplicates above and below the similarity threshold.

    It also includes a long transitive chain, exact duplicates and documents sharing a passage.
    """
    base, passage = prose(1, 150), prose(2, 60)
    texts = [
        *(make_near_duplicate(base, seed, 1 + seed % 4) for seed in range(160)),
        *(make_number_text(8 * step, 100) for step in range(40)),
        *(f"{passage} {prose(seed, 1 + seed % 25)}" for seed in range(100, 220)),
        *[prose(3)] * 30,
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    return {(index * 7919) % 1009 - 500: text for index, text in enumerate(texts)}


@settings(deadline=None, max_examples=300)
@given(WEIGHTED_LISTS, st.integers(1, 15), st.sets(st.integers(0, 40)))
def test_divide_skip_matches_naive_counting(posting_lists, threshold, excluded):
    def next_candidate(record: int) -> int:
        return next_candidate(record + 1) if record in excluded else record

    weights = sum(
        (Counter(dict.fromkeys(records, weight)) for records, weight in posting_lists),
        Counter(),
    )
    matches = [item for item in weights.items() if item[1] >= threshold]
    expected = sorted(item for item in matches if item[0] not in excluded)
    assert list(divide_skip(posting_lists, threshold, next_candidate)) == expected


def test_sample_data_groups_match_brute_force(spark, sample_dir):
    texts = dict(read_rows(sample_dir("sf0.01"), "documents", "doc_id", "text"))
    groups_df = queries.near_duplicate_groups(spark, sample_dir("sf0.01"))
    assert collect_sorted_rows(groups_df) == brute_force.groups(texts)


@pytest.mark.parametrize(("percent", "width"), [(80, 5), (90, 2)])
def test_sharding_and_skew_handling_preserve_groups(
    scattered, monkeypatch, percent, width
):
    monkeypatch.setattr("tokenmeter.llm.shingles._SCOUTED_ONE_IN", 20)
    monkeypatch.setattr("tokenmeter.llm.frames.BROADCAST_ROWS", -1)
    texts = make_near_duplicate_corpus()
    docs_df = scattered.createDataFrame(make_document_table(texts.items()))
    groups_df = find_near_duplicate_groups(
        docs_df, SimilarityConfig(percent, width, **SMALL_TASKS)
    )
    assert collect_sorted_rows(groups_df) == brute_force.groups(texts, percent, width)


def test_standalone_passage_connects_documents_with_high_overlap(documents):
    passage = make_number_text(0, 88)
    texts = {n: f"{passage} {prose(n, 12 + n % 12)}" for n in range(300)} | {
        999: passage
    }
    groups = collect_sorted_rows(
        find_near_duplicate_groups(
            documents(texts.items()), SimilarityConfig(**SMALL_TASKS)
        )
    )
    assert groups == brute_force.groups(texts)
    assert Counter(component for _, _, component in groups).most_common(1) == [(0, 251)]


def test_finds_all_similar_pairs_of_distinct_shingle_sets(documents):
    texts = make_near_duplicate_corpus()
    sets = {
        doc_id: brute_force.build_shingle_set(text)
        for doc_id, text in sorted(texts.items())
    }
    min_ids = {shingles: doc_id for doc_id, shingles in reversed(sets.items())}
    pairs_df, members_df = similar_pairs(
        documents(texts.items()), SimilarityConfig(shard_documents=50)
    )
    expected = brute_force.find_similar_pairs(
        {doc_id: shingles for shingles, doc_id in min_ids.items()}
    )
    assert collect_sorted_rows(pairs_df) == sorted(
        (*pair, jaccard) for pair, jaccard in expected.items()
    )
    assert collect_sorted_rows(members_df) == [
        (n, min_ids[shingles] if shingles else n) for n, shingles in sets.items()
    ]


def test_handles_threshold_casing_whitespace_and_length_edge_cases(documents):
    long_text = prose(5, 300_000)
    texts = {
        1: make_number_text(0, 14),
        2: make_number_text(0, 12),
        3: make_number_text(100, 103),
        4: make_number_text(100, 83),
        5: "Two  WORDS",
        6: "\ttwo\nwords ",
        7: "two words more",
        8: "École",
        9: "école",
        10: long_text,
        11: make_near_duplicate(long_text, 1, 50),
        12: f"{long_text[:500_000]} {prose(6, 200_000)}",
    }
    groups = collect_sorted_rows(find_near_duplicate_groups(documents(texts.items())))
    assert [component for _, _, component in groups] == [
        1,
        1,
        3,
        4,
        5,
        5,
        7,
        8,
        9,
        10,
        10,
        12,
    ]
    assert [size for _, size, _ in groups[:9]] == [10, 8, 99, 79, 1, 1, 1, 1, 1]


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(documents):
    text = prose(1)
    rows = [
        (5, text),
        (5, text),
        (3, make_near_duplicate(text, 1, 1)),
        (None, text),
        (7, "a"),
        (7, "b"),
    ]
    conflicting_columns = {
        "component_id": F.lit("x"),
        "chosen": F.lit(1),
        "block": F.lit(2),
    }
    docs_df = documents([*rows, (8, None), (9, None)]).withColumns(conflicting_columns)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == [
        rows[3],
        rows[2],
        rows[5],
        (8, None),
        (9, None),
    ]


def test_empty_table_has_no_groups(documents):
    assert collect_sorted_rows(find_near_duplicate_groups(documents([]))) == []


def test_rejects_invalid_similarity_threshold():
    with pytest.raises(ValueError, match="percent"):
        SimilarityConfig(percent=0)
