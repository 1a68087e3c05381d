"""Allow or block URLs with site rules and mined association rules, using only built-in functions.

Each URL is treated as a basket of tokens from its host, path and query. Frequent itemsets for each
verdict are extended one token at a time while their confidence can still improve, and those that
meet the confidence threshold become rules. Rules are indexed by token, so a URL is only checked
against rules indexed under its own tokens. A small index is inlined in the query plan as a literal,
which avoids a shuffle; a large one is joined. Each row is classified independently.
"""

import string
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tokenmeter.llm.frames import BROADCAST_ROWS, nested_literal, let
from tokenmeter.operators.skew import salted_join
from tokenmeter.sources.folders import Scratch, checkpointed, scratch_space

VERDICTS = ("allow", "block")

# Rule tables up to this size are inlined in the query plan as a literal. Larger ones are joined.
MAX_INLINE_RULES = 2000

# Captures host, path and query after the first "://", delimited by "/", "?" and "#".
_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"

_RULE_COLUMNS = ["tokens", "verdict"]


@dataclass(frozen=True)
class SiteRule:
    """A verdict for URLs on a host or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __str__(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class TokenRule:
    """A verdict for URLs containing all ``tokens``, backed by ``support`` labelled examples."""

    tokens: Sequence[str]
    verdict: str
    confidence: float
    support: int


def apply_site_rules(pages: DataFrame, rules: Sequence[SiteRule]) -> DataFrame:
    """Add ``host``, ``path``, the longest matching ``rule`` and its ``verdict`` (null if no match).

    ASCII letters in the host are lowercased. A null ``url``, or one without "://", has an empty
    host and path. Ties between rules of equal length go to the first one listed.
    """
    host, path = F.col("host"), F.col("path")
    matched_rule, verdict = (F.when(F.lit(False), F.lit("")) for _ in range(2))
    for rule in sorted(rules, key=lambda rule: -len(str(rule))):
        is_match = (
            (host == rule.host) | host.endswith(f".{rule.host}")
        ) & path.startswith(rule.path)
        matched_rule = matched_rule.when(is_match, str(rule))
        verdict = verdict.when(is_match, rule.verdict)
    parsed = pages.withColumns(
        {"host": _ascii_lower(_extract_url_part(1)), "path": _extract_url_part(2)}
    )
    return parsed.withColumns({"rule": matched_rule, "verdict": verdict})


def mine_token_rules(
    labelled: DataFrame,
    min_support: float = 0.005,
    min_count: int = 5,
    min_confidence: float = 0.9,
) -> list[TokenRule]:
    """Collect all rules from ``mine_rule_table`` into a list, highest confidence first."""
    return _collect_rules(
        mine_rule_table(labelled, min_support, min_count, min_confidence)
    )


def mine_rule_table(
    labelled: DataFrame,
    min_support: float = 0.005,
    min_count: int = 5,
    min_confidence: float = 0.9,
) -> DataFrame:
    """Mine association rules from ``url`` and ``verdict`` and return them as ``TokenRule`` rows.

    Support and confidence are computed over all tokens of every example. A rule is pruned unless
    its confidence exceeds that of every rule obtained by removing one of its tokens.

    Args:
        labelled: Training examples. Rows whose verdict is not one of ``VERDICTS`` are ignored.
        min_support: Minimum fraction of examples that have both a rule's tokens and its verdict.
        min_count: Minimum number of such examples, regardless of dataset size.
        min_confidence: Minimum fraction of examples with a rule's tokens that have its verdict.
    """
    valid_rows = labelled.filter(F.col("verdict").isin(*VERDICTS))
    with scratch_space(labelled.sparkSession) as scratch:
        examples = scratch.keep(
            valid_rows.select(_tokens(), "verdict").toDF("basket", "label")
        )
        min_support_count = max(min_count, ceil(min_support * examples.count()))
        candidates = reduce(
            DataFrame.unionByName,
            _mine_candidate_rules(examples, min_support_count, scratch),
        )
        confidence = F.col("confidence")
        accepted_rules = candidates.filter(
            (confidence >= min_confidence) & (confidence > F.col("to_beat"))
        )
        return checkpointed(
            accepted_rules.select(*_RULE_COLUMNS, "confidence", "support")
        )


def classify_urls(
    pages: DataFrame,
    site_rules: Sequence[SiteRule],
    token_rules: Sequence[TokenRule] | DataFrame,
    default: str = "allow",
) -> DataFrame:
    """Like ``apply_site_rules``, but give every row a ``verdict`` and add ``mined_rule``.

    If no site rule matches, the first matching token rule applies and ``mined_rule`` lists its
    tokens. If no token rule matches either, e.g. for a null ``url``, the verdict is ``default``.
    A table from ``mine_rule_table`` is ranked by descending confidence, then descending support.
    """
    site_verdicts = apply_site_rules(pages, site_rules)
    if isinstance(token_rules, DataFrame) and token_rules.count() <= MAX_INLINE_RULES:
        token_rules = _collect_rules(token_rules)
    if isinstance(token_rules, DataFrame):
        matched = _join_first_matching_rule(site_verdicts, token_rules)
    else:
        mined_rule = F.when(
            F.col("rule").isNull(), _lookup_first_matching_rule(token_rules)
        )
        matched = site_verdicts.withColumn("mined_rule", mined_rule)
    return matched.withColumns(
        {
            "verdict": F.coalesce("verdict", "mined_rule.verdict", F.lit(default)),
            "mined_rule": F.array_join("mined_rule.tokens", " "),
        }
    )


def _extract_url_part(group_index: int) -> Column:
    return F.regexp_extract(
        F.coalesce("url", F.lit("")), _URL_PARTS_PATTERN, group_index
    )


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _tokens() -> Column:
    """Return a URL's distinct words, each prefixed with its URL part. Numbers are excluded."""

    def tokenize_part(group_index: int, prefix: str) -> Column:
        words = F.regexp_extract_all(
            _ascii_lower(_extract_url_part(group_index)),
            F.lit(r"\p{L}[\p{L}\p{N}]*"),
            0,
        )
        return F.transform(words, lambda word: F.concat(F.lit(f"{prefix}:"), word))

    return F.array_distinct(
        F.concat(
            tokenize_part(1, "host"),
            tokenize_part(2, "path"),
            tokenize_part(3, "query"),
        )
    )


def _mine_candidate_rules(
    examples: DataFrame, min_support_count: int, scratch: Scratch
) -> Iterator[DataFrame]:
    """Yield frequent rules by increasing length, with their best parent confidence in ``to_beat``.

    A token that excludes no counterexample cannot raise the confidence of a rule or any extension
    of it. Such rules are not extended, which avoids enumerating 2**n itemsets for a repeated URL.

    Each row of ``prefixes`` aggregates the examples that contain a rule's ``tokens`` and have the
    same candidate extensions in ``rest``. ``support`` counts those with the rule's verdict and
    ``against`` those with the opposite verdict.
    """
    label_matches = F.col("label") == F.col("verdict")
    prefixes = examples.withColumn("verdict", F.explode(F.lit(list(VERDICTS)))).select(
        F.array().cast("array<string>").alias("tokens"),
        "verdict",
        F.col("basket").alias("rest"),
        label_matches.cast("long").alias("support"),
        (~label_matches).cast("long").alias("against"),
    )
    rules = scratch.keep(
        _extend_rules(prefixes, min_support_count).withColumn("to_beat", F.lit(-1.0))
    )
    while True:
        yield rules
        extendable_rules = rules.filter(F.col("against") > 0)
        token_count = extendable_rules.agg(F.sum(F.size("tokens"))).first()[0]
        if not token_count:
            return
        prefixes = scratch.keep(
            _build_rule_prefixes(
                extendable_rules, prefixes, token_count <= BROADCAST_ROWS
            )
        )
        rules = scratch.keep(
            _prune_redundant_rules(
                _extend_rules(prefixes, min_support_count), extendable_rules
            )
        )


def _sum_rule_counts(prefixes: DataFrame, *group_columns: str) -> DataFrame:
    return prefixes.groupBy(*group_columns).agg(
        *(F.sum(name).alias(name) for name in ("support", "against"))
    )


def _extend_rules(prefixes: DataFrame, min_support_count: int) -> DataFrame:
    extended = prefixes.withColumn("token", F.explode("rest")).withColumn(
        "tokens", F.array_append("tokens", F.col("token"))
    )
    support = F.col("support")
    frequent = _sum_rule_counts(extended, *_RULE_COLUMNS).filter(
        support >= min_support_count
    )
    return frequent.withColumn("confidence", support / (support + F.col("against")))


def _build_rule_prefixes(
    rules: DataFrame, parent_prefixes: DataFrame, use_broadcast: bool
) -> DataFrame:
    """Build the next level's prefixes, adding tokens in sorted order to visit each itemset once."""
    prefix = F.slice("tokens", 1, F.size("tokens") - 1).alias("tokens")
    extensions = rules.groupBy(prefix, "verdict").agg(
        F.collect_list(F.element_at("tokens", -1)).alias("endings")
    )
    if use_broadcast:
        joined = parent_prefixes.join(F.broadcast(extensions), _RULE_COLUMNS)
    else:
        joined = salted_join(parent_prefixes, extensions, _RULE_COLUMNS, "inner")
    pruned = joined.withColumn(
        "rest", F.sort_array(F.array_intersect("rest", "endings"))
    )
    extended = pruned.select(
        "*", F.posexplode("rest").alias("place", "token")
    ).withColumns(
        {
            "tokens": F.array_append("tokens", F.col("token")),
            "rest": F.slice("rest", F.col("place") + 2, F.size("rest")),
        }
    )
    return _sum_rule_counts(extended.filter(F.size("rest") > 0), *_RULE_COLUMNS, "rest")


def _prune_redundant_rules(rules: DataFrame, parent_rules: DataFrame) -> DataFrame:
    """Keep only rules in which every token excludes a counterexample that the others do not."""
    parent_tokens = F.explode(
        F.transform("tokens", lambda token: F.array_remove("tokens", token))
    )
    parents = parent_rules.select(*_RULE_COLUMNS, "against", "confidence").toDF(
        "shorter", "verdict", "let_through", "to_beat"
    )
    return (
        rules.withColumn("shorter", parent_tokens)
        .join(parents, ["shorter", "verdict"])
        .filter(F.col("against") < F.col("let_through"))
        .groupBy(*rules.columns)
        .agg(F.max("to_beat").alias("to_beat"), F.count("*").alias("needed"))
        .filter(F.col("needed") == F.size("tokens"))
        .drop("needed")
    )


def _precedence_key() -> Column:
    """Return the rule as a struct that sorts highest precedence first."""
    return F.struct(
        *((-F.col(name)).alias(name) for name in ("confidence", "support")),
        *_RULE_COLUMNS,
    )


def _collect_rules(rules: DataFrame) -> list[TokenRule]:
    return [
        TokenRule(**row.asDict()) for row in rules.orderBy(_precedence_key()).collect()
    ]


def _join_first_matching_rule(site_verdicts: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``mined_rule`` by joining distinct baskets to rules on each rule's rarest token."""
    pages = site_verdicts.withColumn(
        "_basket", F.when(F.col("rule").isNull(), F.sort_array(_tokens()))
    )
    baskets = checkpointed(pages.select("_basket").distinct())
    basket_tokens = baskets.withColumn("token", F.explode("_basket"))
    rule_tokens = rules.select(
        _precedence_key().alias("mined_rule"), F.explode("tokens").alias("token")
    )
    rule_index = (
        salted_join(
            rule_tokens, basket_tokens.groupBy("token").count(), ["token"], "left"
        )
        .groupBy("mined_rule")
        .agg(
            F.min(F.struct(F.coalesce("count", F.lit(0)), "token"))["token"].alias(
                "token"
            )
        )
    )
    first_matches = (
        salted_join(basket_tokens, rule_index, ["token"], "inner")
        .filter(F.size(F.array_except("mined_rule.tokens", "_basket")) == 0)
        .groupBy("_basket")
        .agg(F.min("mined_rule").alias("mined_rule"))
    )
    return salted_join(
        pages.drop("mined_rule"), first_matches, ["_basket"], "left"
    ).drop("_basket")


def _lookup_first_matching_rule(rules: Sequence[TokenRule]) -> Column:
    """Find the first matching rule in an inline index keyed by each rule's least used token."""
    token_counts = Counter(token for rule in rules for token in rule.tokens)
    rules_by_token = defaultdict(list)
    for rank, rule in enumerate(rules):
        entry = {"rank": rank, "tokens": list(rule.tokens), "verdict": rule.verdict}
        rules_by_token[min(rule.tokens, key=token_counts.get)].append(entry)
    rule_index = nested_literal(
        rules_by_token,
        "map<string, array<struct<rank: int, tokens: array<string>, verdict: string>>>",
    )

    def find_first_match(tokens: Column) -> Column:
        candidates = F.flatten(
            F.array_compact(F.transform(tokens, lambda token: rule_index[token]))
        )
        matches = F.filter(
            candidates, lambda rule: F.size(F.array_except(rule["tokens"], tokens)) == 0
        )
        return F.array_min(matches)

    return let(_tokens(), find_first_match)
