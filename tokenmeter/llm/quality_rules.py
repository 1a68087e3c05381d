"""Interpretable quality rules, learned from labelled text statistics.

Sequential covering (Fürnkranz and Widmer, 1994; Cohen, 1995) grows one conjunction of thresholds
at a time on two thirds of the examples, prunes it on the held-out third, and removes the examples
that it covers. The resulting rule list is compiled into one Spark ``CASE`` expression.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tokenmeter.llm.labels import sample_labelled_documents
from tokenmeter.llm.text_statistics import COUNT_COLUMNS, text_counts

MIN_WORDS, MAX_REPEATED_PERCENT = 50, 50

# The statistics that a rule can test, as (numerator count, denominator count or None).
STATISTICS = {
    "words": ("n_words", None),
    "mean_word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "repeated_word_share": ("n_repeat_words", "n_words"),
    "doubled_word_share": ("n_doubled_words", "n_words"),
    "upper_word_share": ("n_upper_words", "n_words"),
    "duplicate_line_share": ("n_dup_lines", "n_lines"),
    "words_per_line": ("n_words", "n_lines"),
}


@dataclass(frozen=True)
class Threshold:
    """The condition ``statistic > value`` if ``above`` is set, else ``statistic <= value``."""

    statistic: str
    above: bool
    value: float

    def holds(self, statistics: np.ndarray | dict[str, Column]) -> np.ndarray | Column:
        """Evaluate the condition on an array of examples or on Spark columns."""
        observed = statistics[self.statistic]
        return observed > self.value if self.above else observed <= self.value

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.value:.4g}"


@dataclass(frozen=True)
class Rule:
    """A rule that rejects documents satisfying every condition in ``tests``."""

    tests: tuple[Threshold, ...]

    def covers(self, statistics: np.ndarray | dict[str, Column]) -> np.ndarray | Column:
        """Evaluate the rule on an array of examples or on Spark columns."""
        return reduce(and_, (condition.holds(statistics) for condition in self.tests))

    def __str__(self) -> str:
        return " and ".join(map(str, self.tests))


def learn_rules(
    documents: DataFrame,
    labels: DataFrame,
    sample_size: int = 20_000,
    min_covered: int = 3,
) -> list[Rule]:
    """Learn an ordered list of rejection rules from at most ``sample_size`` labelled documents.

    Learning stops at the first rule that covers fewer than ``min_covered`` bad examples, or more
    good than bad held-out examples. Returns an empty list unless both classes are present.
    """
    sample = sample_labelled_documents(documents, labels, sample_size)
    sample_counts = sample.select(
        "doc_id", "quality", text_counts("text").alias("counts")
    )
    is_bad = F.col("quality") < 0.5
    is_holdout = F.pmod(F.hash("doc_id"), F.lit(3)) == 0
    rows = sample_counts.select(
        is_bad, is_holdout, *_compute_statistics(F.col("counts")).values()
    ).collect()
    fields = [("bad", bool), ("prunes", bool), *((name, float) for name in STATISTICS)]
    examples = np.array([tuple(row) for row in rows], fields)
    rules = []
    while conditions := _grow_rule(examples[~examples["prunes"]]):
        rule = _prune_rule(conditions, examples[examples["prunes"]])
        covered = rule.covers(examples)
        covered_holdout = examples[covered & examples["prunes"]]
        if examples["bad"][covered].sum() < min_covered or _margin(covered_holdout) < 0:
            break
        rules.append(rule)
        examples = examples[~covered]
    return rules


def apply_rules(documents: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add ``COUNT_COLUMNS`` for the full ``text``, ``base_failed``, ``rejected_by`` and ``kept``.

    ``base_failed`` flags texts under ``MIN_WORDS``, including null and empty ones, and texts with
    over ``MAX_REPEATED_PERCENT`` of their words in repeated windows. ``rejected_by`` is the first
    matching learned rule, as a string. A text is ``kept`` if neither check rejects it.
    """
    counts = F.col("n_words")
    statistics = _compute_statistics(counts)
    first_rule = F.when(F.lit(False), F.lit(""))
    for rule in rules:
        first_rule = first_rule.when(rule.covers(statistics), str(rule))
    is_repetitive = (
        100 * counts["n_repeat_words"] > MAX_REPEATED_PERCENT * counts["n_words"]
    )
    base_failed = (counts["n_words"] < MIN_WORDS) | is_repetitive
    # Reuse an output column name for the temporary struct so it cannot shadow an input column.
    return documents.withColumn("n_words", text_counts("text")).withColumns(
        {
            **{name: counts[name] for name in COUNT_COLUMNS},
            "base_failed": base_failed,
            "rejected_by": first_rule,
            "kept": ~base_failed & first_rule.isNull(),
        }
    )


def _compute_statistics(counts: Column) -> dict[str, Column]:
    return {
        name: counts[numerator]
        / (F.greatest(counts[denominator], F.lit(1)) if denominator else 1)
        for name, (numerator, denominator) in STATISTICS.items()
    }


def _grow_rule(examples: np.ndarray) -> list[Threshold]:
    """Add the highest-gain condition until no good example is covered or no gain is positive."""
    conditions = []
    while 0 < examples["bad"].sum() < len(examples):
        candidates = (
            _find_best_threshold(examples, name, above)
            for name in STATISTICS
            for above in (True, False)
        )
        gain, condition = max(candidates, key=lambda candidate: candidate[0])
        if gain <= 0:
            break
        conditions.append(condition)
        examples = examples[condition.holds(examples)]
    return conditions


def _find_best_threshold(
    examples: np.ndarray, statistic: str, above: bool
) -> tuple[float, Threshold | None]:
    """Find the split between adjacent values with the highest FOIL information gain."""
    values, value_indices = np.unique(examples[statistic], return_inverse=True)
    if len(values) < 2:
        return 0.0, None
    num_covered = np.cumsum(np.bincount(value_indices))[:-1]
    num_bad = np.cumsum(np.bincount(value_indices, examples["bad"]))[:-1]
    if above:
        num_covered = len(examples) - num_covered
        num_bad = examples["bad"].sum() - num_bad
    gains = num_bad * np.log2(
        np.maximum(num_bad, 1) / num_covered / examples["bad"].mean()
    )
    best = int(gains.argmax())
    return gains[best], Threshold(
        statistic, above, float(values[best : best + 2].mean())
    )


def _prune_rule(conditions: list[Threshold], holdout: np.ndarray) -> Rule:
    """Keep the shortest prefix of ``conditions`` with the best margin on the held-out examples."""
    if holdout["bad"].all():
        return Rule(tuple(conditions))
    prefix_rules = (
        Rule(tuple(conditions[:length])) for length in range(1, len(conditions) + 1)
    )
    return max(prefix_rules, key=lambda rule: _margin(holdout[rule.covers(holdout)]))


def _margin(covered: np.ndarray) -> int:
    """Return the number of bad examples minus the number of good ones."""
    return 2 * int(covered["bad"].sum()) - len(covered)
