"""Test text statistics against brute-force counts and learned decision lists against known rules."""

import random

from pyspark.sql import functions as F

from tests.compare import collect_sorted_rows
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_TEXTS, make_labelled_texts, prose, read_rows
from tokenmeter.llm import queries
from tokenmeter.llm.labels import is_held_out
from tokenmeter.llm.quality_rules import Rule, Threshold, apply_rules, learn_rules

BASE_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def test_counts_match_brute_force_on_edge_case_random_and_long_texts(documents):
    rng = random.Random(1)
    parts = ["a", "b", "é", "A", "#", "<|>", " ", " ", " ", "\n", "\r\n"]
    random_texts = [
        "".join(rng.choices(parts, k=rng.randrange(300))) for _ in range(1500)
    ]
    texts = [*EDGE_CASE_TEXTS, *random_texts, "p q", "r p q r", prose(1, 500_000)]
    counts = collect_sorted_rows(
        apply_rules(documents(enumerate(texts)), []), "doc_id", *BASE_COLUMNS
    )
    assert counts == [
        (n, *brute_force.compute_text_counts(text)) for n, text in enumerate(texts)
    ]


def test_base_rules_at_threshold_boundaries(documents):
    def make_text(num_distinct: int, num_repeated: int) -> str:
        return " ".join([*map(str, range(num_distinct)), *["again"] * num_repeated])

    documents_df = documents(
        enumerate(
            [make_text(49, 0), make_text(50, 0), make_text(30, 30), make_text(30, 31)]
        )
    )
    actual = collect_sorted_rows(apply_rules(documents_df, []), "doc_id", "kept")
    assert actual == [(0, False), (1, True), (2, True), (3, False)]


def test_verdicts_match_labels_on_held_out_sample_documents(spark, sample_dir):
    data_dir = sample_dir("sf0.01")
    texts = dict(read_rows(data_dir, "documents", "doc_id", "text"))
    true_labels = dict(read_rows(data_dir, "labels", "doc_id", "quality"))
    verdicts_df = queries.quality_rule_verdicts(spark, data_dir).withColumn(
        "held_out", is_held_out()
    )
    is_correct = []
    for row in verdicts_df.collect():
        assert tuple(
            row[name] for name in BASE_COLUMNS
        ) == brute_force.compute_text_counts(texts.pop(row.doc_id))
        assert not (row.base_failed and row.kept)
        if row.held_out and row.doc_id in true_labels and not row.base_failed:
            is_correct.append(row.kept == true_labels[row.doc_id])
    assert not texts and sum(is_correct) >= 0.98 * len(is_correct) > 0


def test_recovers_conjunction_despite_label_noise(documents, labels):
    def make_text(num_words: int, symbol: str) -> str:
        return " ".join(f"w{i:03}{symbol}" for i in range(num_words))

    cases = {n: (60 + 40 * (n % 2), "#x"[n // 2 % 2]) for n in range(400)}
    label_rows = [
        (n, int((case != (100, "#")) ^ (n % 37 == 0))) for n, case in cases.items()
    ]
    rules = learn_rules(
        documents((n, make_text(*case)) for n, case in cases.items()),
        labels(label_rows),
    )
    assert [sorted(map(str, rule.tests)) for rule in rules] == [
        ["symbols_per_word > 0.5", "words > 80"]
    ]


def test_learned_rules_reject_all_types_of_unseen_low_quality_text(documents, labels):
    texts, label_rows = make_labelled_texts(360)
    documents_df = documents(texts.items())
    rules = learn_rules(documents_df, labels(label_rows[:240]))
    verdicts = collect_sorted_rows(
        apply_rules(documents_df, rules), "doc_id", "rejected_by"
    )
    assert 2 <= len(rules) <= 3
    assert [(n, int(rule is None)) for n, rule in verdicts[240:]] == label_rows[240:]


def test_reports_first_matching_rule_and_overwrites_conflicting_columns(documents):
    rules = [
        Rule((Threshold("words", True, 100),)),
        Rule((Threshold("words", True, 70),)),
    ]
    documents_df = documents(
        [(1, prose(1, 60)), (2, prose(2, 80)), *[(None, prose(3, 120))] * 2]
    )
    verdicts_df = apply_rules(
        documents_df.withColumns({"n_words": F.lit("x"), "kept": F.lit(7)}), rules
    )
    assert collect_sorted_rows(
        verdicts_df, "doc_id", "n_words", "rejected_by", "kept"
    ) == [
        *[(None, 120, "words > 100", False)] * 2,
        (1, 60, None, True),
        (2, 80, "words > 70", False),
    ]


def test_learns_no_rules_from_empty_or_single_class_input(documents, labels):
    assert learn_rules(documents([]), labels([])) == []
    assert (
        learn_rules(
            documents(enumerate(EDGE_CASE_TEXTS)), labels((n, 0) for n in range(7))
        )
        == []
    )
    assert collect_sorted_rows(apply_rules(documents([]), [])) == []


def test_computes_text_counts_once_without_shuffle(documents, plan_of):
    plan = plan_of(
        apply_rules(documents([(1, "a")]), [Rule((Threshold("words", True, 1),))])
    )
    assert plan.count("count(") == 1 and "Exchange" not in plan
