"""Detect and mask personal data (PII) using weak supervision and built-in Spark functions only.

High-recall patterns generate candidate spans, and format, gazetteer and context labelers vote on
each. One pass counts the candidates by their votes and shape features. From this table, whose size
does not depend on the corpus, expectation-maximisation estimates each labeler's reliability, and
the resulting soft labels train a logistic span classifier. The classifier is applied as a column
expression, with no shuffle. Rows are processed independently, and a null text has no spans.
"""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import groupby

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tokenmeter.llm.frames import nested_literal, let, sanitize_utf8
from tokenmeter.llm.personal_data_labelers import (
    FINDERS,
    KINDS,
    LABELERS,
    CandidateFinder,
)
from tokenmeter.llm.spans import find_matches, replace_spans
from tokenmeter.llm.weak_labels import (
    estimate_reliabilities,
    fit_logistic,
    log_odds,
    logistic,
)

# Candidate features that the classifier uses in addition to the labeler votes.
SHAPE_FEATURES: dict[str, Callable[[Column], Column]] = {
    "long": lambda match: F.length(match["value"]) >= 24,
    "grouped": lambda match: match["value"].rlike("[0-9)][ -][0-9(]"),
    "mixed": lambda match: match["value"].rlike("[0-9][A-Za-z]|[A-Za-z][0-9]"),
    "assigned": lambda match: match["before"].rlike(r"[:=]\W{0,3}\z"),
    "quoted": lambda match: match["after"].rlike(r"""\A["'>]"""),
}


@dataclass(frozen=True)
class SpanClassifier:
    """The estimated labeler ``reliabilities``, and one weight per labeler and shape feature."""

    reliabilities: dict[str, float]
    weights: dict[str, float]


def fit_span_classifier(documents: DataFrame) -> SpanClassifier:
    """Fit the classifier on all candidates in the full texts, using the priors if there are none.

    Collects one row per combination of votes and shape features, so at most 7,776 rows.
    """
    candidates = documents.select(
        F.explode_outer(let(sanitize_utf8(), _find_candidates)["features"])
    )
    rows = sorted(candidates.dropna().groupBy("col").count().collect())
    feature_names = [*LABELERS, *SHAPE_FEATURES]
    features = np.array([row[0] for row in rows], float).reshape(-1, len(feature_names))
    counts = np.array([row[1] for row in rows], float)
    votes = features[:, : len(LABELERS)]
    reliabilities = estimate_reliabilities(
        votes, counts, np.array(list(LABELERS.values()))
    )
    prior_weights = np.concatenate(
        [log_odds(reliabilities), np.zeros(len(SHAPE_FEATURES))]
    )
    soft_labels = np.where(votes.any(axis=1), logistic(features @ prior_weights), 0.0)
    # Scale regularization with the corpus so frequent shapes never outweigh a rare, reliable vote.
    weights = fit_logistic(
        features, soft_labels, counts, prior_weights, pull=10 + counts.sum() / 2
    )
    return SpanClassifier(
        dict(zip(LABELERS, reliabilities.tolist())),
        dict(zip(feature_names, weights.tolist())),
    )


def find_personal_data(documents: DataFrame, model: SpanClassifier) -> DataFrame:
    """Add ``spans``, ordered by kind as in ``KINDS`` and then by position.

    A span has its ``kind``, its ``start`` and ``end`` in code points (0-based, end exclusive), the
    classifier's ``probability``, and whether it is ``certain``. A well-formed email address, IP
    address, card number or international phone number is certain and always reported. Any other
    candidate needs at least one positive vote and a probability above 0.5. Spans may overlap.
    """
    return documents.withColumn(
        "spans", let(sanitize_utf8(), lambda text: _detect_spans(text, model))
    )


def mask_personal_data(documents: DataFrame, model: SpanClassifier) -> DataFrame:
    """Replace each span in ``text`` with a placeholder like ``[EMAIL]``, leaving the rest as is."""

    def build_placeholder(span: Column) -> Column:
        return F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))

    masked = let(
        sanitize_utf8(),
        lambda text: replace_spans(text, _detect_spans(text, model), build_placeholder),
    )
    return documents.withColumn("text", masked)


def _detect_spans(text: Column, model: SpanClassifier) -> Column:
    weights = nested_literal(list(model.weights.values()), "array<double>")

    def score_candidate(candidate: Column) -> Column:
        terms = F.zip_with(
            candidate["features"], weights, lambda feature, weight: feature * weight
        )
        logit = F.aggregate(terms, F.lit(0.0), lambda acc, term: acc + term)
        return F.struct(
            nested_literal(KINDS, "array<string>")[candidate["kind"]].alias("kind"),
            candidate["start"].alias("start"),
            candidate["end"].alias("end"),
            (1 / (1 + F.exp(-logit))).alias("probability"),
            candidate["certain"].alias("certain"),
        )

    supported_candidates = F.filter(
        _find_candidates(text),
        lambda candidate: F.array_contains(
            F.slice(candidate["features"], 1, len(LABELERS)), 1
        ),
    )
    return F.filter(
        F.transform(F.sort_array(supported_candidates), score_candidate),
        lambda span: span["certain"] | (span["probability"] > 0.5),
    )


def _find_candidates(text: Column) -> Column:
    """Return the candidates from all finders. A required-character check skips most searches."""
    candidate_arrays = []
    for required_chars, finders in groupby(
        sorted(FINDERS, key=_get_required_chars), _get_required_chars
    ):
        group_candidates = F.concat(*(_run_finder(text, finder) for finder in finders))
        has_required_char = (
            F.lit(True)
            if not required_chars
            else text.rlike(rf"[\Q{required_chars}\E]")
        )
        candidate_arrays.append(
            F.when(has_required_char, group_candidates).otherwise(F.array())
        )

    def extract_features(candidate: Column) -> Column:
        match = candidate["match"]
        shape_features = F.array(
            *(feature_fn(match).cast("int") for feature_fn in SHAPE_FEATURES.values())
        )
        return F.struct(
            candidate["kind"].alias("kind"),
            match["start"].alias("start"),
            match["end"].alias("end"),
            (candidate["certain"] & (candidate["votes"][0] == 1)).alias("certain"),
            F.concat(candidate["votes"], shape_features).alias("features"),
        )

    return F.transform(F.concat(*candidate_arrays), extract_features)


def _get_required_chars(finder: CandidateFinder) -> str:
    return finder.needs


def _run_finder(text: Column, finder: CandidateFinder) -> Column:
    return F.transform(
        find_matches(text, finder.pattern),
        lambda match: F.struct(
            F.lit(KINDS.index(finder.kind)).alias("kind"),
            F.lit(finder.certain).alias("certain"),
            match.alias("match"),
            finder.votes(match).alias("votes"),
        ),
    )
