"""Test mix targets against iterative redistribution, and sampling against expected rates."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.compare import collect_sorted_rows
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_document_table,
    read_rows,
    write_corpus,
)
from tokenmeter.llm import queries
from tokenmeter.llm.mixing import (
    compute_document_sizes,
    mix_sources,
    plan_mix,
    with_copies,
)


def assert_matches_mix_targets(
    result: list, rows: list[tuple], tolerance: float
) -> None:
    source_sizes, sampled_sizes = Counter(), Counter()
    for _, text, source in rows:
        source_sizes[source] += len(brute_force.split_words(text))
    targets = brute_force.compute_mix_targets(source_sizes)
    assert Counter((row.doc_id, row.size) for row in result) == Counter(
        (doc_id, len(brute_force.split_words(text))) for doc_id, text, _ in rows
    )
    for row in result:
        assert row.source_size == source_sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert row.taken == row.copies * row.size <= 3 * row.size
        assert abs(row.copies - row.target / max(row.source_size, 1)) < 1
        sampled_sizes[row.source] += row.taken
    assert sampled_sizes == pytest.approx(targets, rel=tolerance)


def test_sample_mix_meets_targets_and_is_deterministic(spark, scattered, sample_dir):
    data_dir = sample_dir("sf0.01")
    result = sorted(queries.source_mix(spark, data_dir).collect())
    assert_matches_mix_targets(
        result, read_rows(data_dir, "documents", "doc_id", "text", "source"), 0.1
    )
    assert sorted(queries.source_mix(scattered, data_dir).collect()) == result


def test_redistributes_excess_with_skewed_tiny_empty_and_null_sources(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("tokenmeter.llm.frames.BROADCAST_ROWS", -1)
    counts = {
        "hot": 3000,
        "Z": 1,
        "a": 40,
        "é": 150,
        "": 400,
        "\uffff": 300,
        "😀": 500,
        None: 200,
    }
    sources = [source for source, count in counts.items() for _ in range(count)]
    rows = [(n, "w " * (1 + n % 9), source) for n, source in enumerate(sources)]
    rows += [
        *((None, text, "odd") for text in EDGE_CASE_TEXTS),
        (7, None, "void"),
        rows[0],
    ]
    data_dir = write_corpus(tmp_path, documents=make_document_table(rows))
    assert_matches_mix_targets(
        queries.source_mix(spark, data_dir).collect(), rows, 0.02
    )


def test_single_seed_samples_extra_copies_at_fractional_rate(spark, documents):
    documents_df = documents((n, "word", "ab"[n % 2]) for n in range(20_000))
    weights_df = spark.createDataFrame(
        [("a", 7.0), ("b", 1.0)], "source string, weight double"
    )
    plan = plan_mix(compute_document_sizes(documents_df), weights_df, seeds=[5])
    copy_counts = Counter(
        collect_sorted_rows(with_copies(documents_df, plan), "source", "copies")
    )
    expected = {("a", 1): 2500, ("a", 2): 7500, ("b", 0): 7500, ("b", 1): 2500}
    assert copy_counts == pytest.approx(expected, abs=175)


def test_upsampling_preserves_columns_and_drops_unweighted_sources(spark, documents):
    documents_df = documents(
        [(1, "a b", "small"), (2, "c " * 50, "unlisted"), (3, "d", "zero")]
    )
    documents_df = documents_df.withColumns(
        {name: F.lit("kept") for name in ("copies", "rate", "key", "row")}
    )
    weights_df = spark.createDataFrame(
        [("small", 1), ("zero", 0)], "source string, weight int"
    )
    mixed_df = mix_sources(
        documents_df, plan_mix(compute_document_sizes(documents_df), weights_df)
    )
    assert mixed_df.columns == documents_df.columns
    assert collect_sorted_rows(mixed_df) == collect_sorted_rows(documents_df)[:1] * 3


def test_empty_table_returns_empty_mix(spark, tmp_path):
    data_dir = write_corpus(tmp_path, documents=make_document_table([]))
    assert collect_sorted_rows(queries.source_mix(spark, data_dir)) == []
