"""Test k-NN quality scoring: held-out accuracy, vote weighting, and small or edge-case inputs."""

import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import collect_sorted_rows
from tests.llm.corpus import (
    LABELS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_document_table,
    make_labelled_texts,
    make_low_quality_text,
    prose,
    read_rows,
    table,
    write_corpus,
)
from tokenmeter.llm import queries
from tokenmeter.llm.quality_votes import (
    KnnModel,
    _weighted_vote,
    fit_knn_model,
    keep_good_documents,
    score_quality,
)

TEXTS, GRADES = make_labelled_texts(120)


@pytest.fixture(scope="module")
def model(documents, labels):
    return fit_knn_model(documents(TEXTS.items()), labels(GRADES))


def test_classifies_held_out_sample_documents_accurately(spark, sample_dir):
    data_dir = sample_dir("sf0.01")
    true_labels = dict(read_rows(data_dir, "labels", "doc_id", "quality"))
    scores = collect_sorted_rows(queries.quality_scores(spark, data_dir))
    assert [row[:1] for row in scores] == sorted(
        read_rows(data_dir, "documents", "doc_id")
    )
    for doc_id, held_out, score, predicted in scores:
        assert held_out == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        assert 0 <= score <= 1 and predicted == (score >= 0.5)
    for label in (0, 1):
        predictions = [
            row[3] for row in scores if row[1] and true_labels.get(row[0]) == label
        ]
        assert predictions.count(label) >= 0.95 * len(predictions) > 0


def test_held_out_labels_do_not_affect_scores(spark, tmp_path_factory):
    def compute_scores(label_rows: list[tuple]) -> list[tuple]:
        tables = {
            "documents": make_document_table(TEXTS.items()),
            "labels": table(LABELS_SCHEMA, label_rows),
        }
        data_dir = write_corpus(tmp_path_factory.mktemp("corpus"), **tables)
        return collect_sorted_rows(queries.quality_scores(spark, data_dir))

    flipped_labels = [
        (n, label ^ (zlib.crc32(str(n).encode()) % 3 == 1)) for n, label in GRADES
    ]
    assert compute_scores(flipped_labels) == compute_scores(GRADES)


def test_votes_are_weighted_by_cosine_similarity_and_include_ties():
    points = np.array([[1, 0], [0.6, 0.8], [0.6, -0.8], [0.28, 0.96], [-1, 0]])
    knn_model = KnnModel(np.eye(2), points, np.array([1, 0, 1, 0, 0]), prior=0.25)
    scores = _weighted_vote(np.array([[1.0, 0.0], [0.0, 0.0]]), knn_model, voters=2)
    assert scores == pytest.approx([(1 + 0.6) / (1 + 0.6 + 0.6), 0.25])


def test_end_of_long_text_affects_prediction(documents, model):
    prefix = prose(1, 2000)
    rows = [
        (1, f"{prefix} {prose(2, 400_000)}"),
        (2, f"{prefix} {make_low_quality_text(3, 400_000)}"),
    ]
    assert collect_sorted_rows(
        keep_good_documents(documents(rows), model), "doc_id"
    ) == [(1,)]


def test_scores_edge_case_and_duplicate_rows_and_overwrites_conflicting_columns(
    documents, model
):
    documents_df = documents(
        [*enumerate(EDGE_CASE_TEXTS), (None, TEXTS[1]), (None, TEXTS[1])]
    )
    scored_df = score_quality(
        documents_df.withColumns({"score": F.lit("x"), "predicted": F.lit("y")}), model
    )
    assert scored_df.columns == [*documents_df.columns, "score", "predicted"]
    scores = collect_sorted_rows(scored_df, "doc_id", "score")
    assert scores[:5] == [(None, 1.0), (None, 1.0), (0, 0.75), (1, 0.75), (2, 0.75)]
    assert len(scores) == len(EDGE_CASE_TEXTS) + 2 and all(
        0 <= score <= 1 for _, score in scores
    )


def test_fit_caps_sample_size_merges_duplicate_labels_and_ignores_invalid_labels(
    documents, labels
):
    documents_df = documents([(1, "a"), (1, "b"), (2, None), (3, "c"), (None, "d")])
    labels_df = labels([(1, 1), (1, 0), (2, 1), (3, None), (4, 0), (None, 0)])
    assert fit_knn_model(documents_df, labels_df).labels.tolist() == [0.5, 1]
    assert len(fit_knn_model(documents_df, labels_df, sample_size=1).points) == 1


def test_model_without_labels_keeps_all_documents_and_handles_empty_input(
    documents, labels
):
    empty_model = fit_knn_model(documents([]), labels([]))
    assert (
        keep_good_documents(
            documents([(1, make_low_quality_text(1))]), empty_model
        ).count()
        == 1
    )
    assert collect_sorted_rows(score_quality(documents([]), empty_model)) == []


def test_scoring_does_not_shuffle(documents, model, plan_of):
    assert "Exchange" not in plan_of(score_quality(documents(TEXTS.items()), model))
