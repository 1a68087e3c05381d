"""Test top-k search against brute force, and check that pruning skips most exact vector reads."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import collect_sorted_rows
from tests.llm import brute_force
from tests.llm.corpus import read_rows
from tokenmeter.llm import queries, vector_search
from tokenmeter.llm.vector_search import (
    build_vector_index,
    quantize_embeddings,
    search_top_k,
)


@pytest.fixture
def search(spark):
    def run_search(
        rows: list[tuple], query_stride: int, components: int = 1 << 16
    ) -> list[tuple]:
        embeddings_df = spark.createDataFrame(
            rows, "vec_id long, embedding array<double>"
        )
        vectors_df = quantize_embeddings(
            embeddings_df.withColumns({"vector": F.lit(1), "shard": F.lit(2)})
        )
        index_df = build_vector_index(vectors_df, components)
        return collect_sorted_rows(
            search_top_k(
                vectors_df.filter(F.col("vec_id") % query_stride == 0),
                index_df,
                5,
                components,
            )
        )

    return run_search


def test_sample_results_match_brute_force(spark, sample_dir):
    rows = read_rows(sample_dir("sf0.1"), "embeddings", "vec_id", "embedding")
    assert collect_sorted_rows(
        queries.nearest_vectors(spark, sample_dir("sf0.1"))
    ) == brute_force.find_top_k(rows)


@pytest.mark.parametrize("components", [200, 1 << 16])
def test_handles_ties_duplicates_and_edge_case_vectors_across_shard_counts(
    search, components
):
    rng = random.Random(1)
    coarse_vectors = [[rng.randint(-2, 2) / 3 for _ in range(4)] for _ in range(400)]
    edge_case_vectors = [
        None,
        [],
        [0.0],
        [1.0, None],
        [math.nan],
        [math.inf],
        [-1e-9] * 6,
        [4e6, -4e6],
    ]
    rows = list(
        enumerate([*edge_case_vectors * 3, *coarse_vectors, *[[0.5] * 4] * 200])
    )
    rows += [(None, [9.0] * 4), rows[100]]
    assert search(rows, 3, components) == brute_force.find_top_k(rows, every=3)


def test_small_or_empty_input_returns_fewer_than_k_results(search):
    rows = [(0, [1.0]), (1, [-1.0]), (2, [1e30])]
    assert search(rows, 50) == [(0, 1, 1, -65536)]
    assert search(rows[:1], 50) == search(rows[1:], 50) == search([], 50) == []


def test_score_bounds_prune_most_exact_vector_reads(spark, sample_dir, monkeypatch):
    vectors_df = quantize_embeddings(
        spark.read.parquet(f"{sample_dir('sf0.1')}/embeddings.parquet")
    )
    shard = build_vector_index(vectors_df).toArrow()
    query_block = vectors_df.limit(50).toArrow()
    accessed_rows = []
    original_refine = vector_search._refine

    class AccessTrackingArray(np.ndarray):
        def __getitem__(self, rows):
            accessed_rows.extend(rows)
            return np.asarray(self)[rows]

    def refine_spy(query, lower_bounds, upper_bounds, exact_vectors, ids, k):
        return original_refine(
            query,
            lower_bounds,
            upper_bounds,
            exact_vectors.view(AccessTrackingArray),
            ids,
            k,
        )

    monkeypatch.setattr(vector_search, "_refine", refine_spy)
    vector_search._search_shard(query_block, shard, 5)
    assert 50 * 5 <= len(accessed_rows) < 0.05 * 50 * vectors_df.count()
