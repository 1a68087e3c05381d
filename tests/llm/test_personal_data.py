"""Test rule-based PII spans against reference patterns and learned spans against known cases.

All names, addresses, numbers and keys in this module are synthetic.
"""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest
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
from tokenmeter.llm.personal_data import (
    find_personal_data,
    fit_span_classifier,
    mask_personal_data,
)
from tokenmeter.llm.personal_data_labelers import CERTAIN_KINDS, LABELERS
from tokenmeter.llm.weak_labels import estimate_reliabilities, fit_logistic, logistic

HEX = "0123456789abcdef" * 2

MASKING_CASES = {
    "😀 write to ann.lee@mail.example, é": "😀 write to [EMAIL], é",
    "from 203.0.113.7 with 4111 1111 1111 1111": "from [IP] with [CARD]",
    "+1 (415) 555-0100": "[PHONE]",
    "+14155550100@mail.example!": "[EMAIL]!",
    "Call me on 020 7946 0000.": "Call me on [PHONE].",
    "or (415) 555-0100 today": "or [PHONE] today",
    "ann [at] mail [dot] example": "[EMAIL]",
    "SSN: 123-45-6789": "SSN: [NATIONAL_ID]",
    "pay DE89 3704 0044 0532 0130 00 soon": "pay [BANK_ACCOUNT] soon",
    f'token = "{HEX}"': 'token = "[SECRET]"',
    "Dear Zorvan Quelby, meet Maria Vantrell.": "Dear [PERSON], meet [PERSON].",
}

NON_PII_TEXTS = [
    "order 4111111111111112 shipped",
    "a bare 4111111111111112 here",
    "version 1.2.3.400",
    f"commit {HEX}",
    f"a bare {HEX} here",
    "part 800-555-0100x",
    "The Grand Library stands on James Street.",
    "000-12-3456 on 2024-01-25",
]


@pytest.fixture(scope="module")
def model(documents):
    return fit_span_classifier(
        documents(enumerate([*MASKING_CASES, *NON_PII_TEXTS] * 5))
    )


def test_rule_based_spans_match_reference_patterns(
    spark, sample_dir, tmp_path, plan_of
):
    rng = random.Random(1)
    parts = [
        *"0125 .-+()@_aé😀\n",
        "255",
        "256",
        "007",
        "4111 1111 ",
        "1111",
        "a@b.c",
        "1.2.3",
    ]
    random_texts = ["".join(rng.choices(parts, k=80)) for _ in range(1000)]
    sample_texts = [
        text for (text,) in read_rows(sample_dir("sf0.01"), "documents", "text")
    ]
    texts = [
        *EDGE_CASE_TEXTS[:-1],
        *MASKING_CASES,
        *NON_PII_TEXTS,
        *random_texts,
        *sample_texts,
        "a@b.c_d@e.f",
    ]
    data_dir = write_corpus(tmp_path, documents=make_document_table(enumerate(texts)))
    spans_df = queries.personal_data_spans(spark, data_dir)
    plan = plan_of(spans_df)
    assert not [
        node for node in ("Python", "Arrow", "Pandas", "Exchange") if node in plan
    ]
    for row, text in zip(sorted(spans_df.collect()), texts, strict=True):
        expected = brute_force.find_certain_spans(text)
        serialized_spans = [":".join(map(str, span)) for span in expected]
        counts = Counter(kind for kind, _, _ in expected)
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        ), text
        assert row[1:5] == tuple(counts[kind] for kind in CERTAIN_KINDS)
        assert [
            span for span in row.spans.split(",") if span in serialized_spans
        ] == serialized_spans


def test_masks_pii_and_leaves_non_pii_unchanged(documents, model):
    clean_texts = [*NON_PII_TEXTS, *EDGE_CASE_TEXTS, prose(1)]
    masked_df = mask_personal_data(
        documents(enumerate([*MASKING_CASES, *clean_texts])), model
    )
    texts = [text for _, text in collect_sorted_rows(masked_df, "doc_id", "text")]
    assert texts == [*MASKING_CASES.values(), *clean_texts]


def test_handles_long_repetitive_texts_and_many_spans_without_stack_overflow(
    documents, model
):
    repetitive_texts = [
        "7" * 300_000,
        "7 " * 200_000,
        "a." * 200_000 + "@",
        "+1" + " " * 300_000,
    ]
    dense_pii_text = "é a@b.example 10.1.2.3 " * 10_000
    masked_df = mask_personal_data(
        documents(enumerate([*repetitive_texts, dense_pii_text])), model
    )
    texts = [text for _, text in collect_sorted_rows(masked_df, "doc_id", "text")]
    assert texts == [*repetitive_texts, "é [EMAIL] [IP] " * 10_000]


def test_processes_rows_independently_and_overwrites_conflicting_columns(
    documents, model
):
    documents_df = documents([(None, "a@b.example")] * 2 + [(1, None)]).withColumn(
        "spans", F.lit(7)
    )
    actual = collect_sorted_rows(
        find_personal_data(documents_df, model), "doc_id", "spans.kind", "spans.end"
    )
    assert actual == [(None, ["email"], [11])] * 2 + [(1, [], [])]


def test_empty_corpus_falls_back_to_priors(documents):
    prior_model = fit_span_classifier(documents([]))
    assert prior_model.reliabilities == pytest.approx(LABELERS)
    assert collect_sorted_rows(mask_personal_data(documents([]), prior_model)) == []


def test_labeler_reliability_drops_when_other_labelers_disagree(documents):
    ambiguous_text = "card 9999999999999999x"
    reliabilities = fit_span_classifier(
        documents(enumerate([ambiguous_text] * 200))
    ).reliabilities
    assert (
        reliabilities["cue"] < 0.6
        and reliabilities["gazetteer"] > LABELERS["gazetteer"]
    )


def test_recovers_reliabilities_without_ground_truth_labels():
    rng = np.random.default_rng(1)
    true_reliabilities = np.array([0.95, 0.8, 0.65, 0.9])
    labels = rng.choice([-1, 1], (20_000, 1))
    votes = np.where(rng.random((20_000, 4)) < true_reliabilities, labels, -labels)
    patterns, counts = np.unique(
        votes * (rng.random(votes.shape) < 0.7), axis=0, return_counts=True
    )
    estimate = estimate_reliabilities(patterns, counts, np.full(4, 0.7))
    assert estimate == pytest.approx(true_reliabilities, abs=0.02)


def test_recovers_logistic_weights_from_soft_labels():
    features = np.random.default_rng(1).normal(size=(200, 3))
    true_weights = np.array([2, -1, 0.5])
    weights = fit_logistic(
        features, logistic(features @ true_weights), np.ones(200), np.zeros(3), 1e-6
    )
    assert weights == pytest.approx(true_weights, abs=1e-3)
