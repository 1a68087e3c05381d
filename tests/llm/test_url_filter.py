"""Test site rule matching, and mined token rules against known rules. All URLs are synthetic."""

import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tests.compare import collect_sorted_rows
from tests.llm.corpus import read_rows
from tokenmeter.llm import queries, url_filter
from tokenmeter.llm.queries import SITE_RULES
from tokenmeter.llm.url_filter import (
    TokenRule,
    apply_site_rules,
    classify_urls,
    mine_token_rules,
)

# Maps each URL to its expected (host, path, rule, verdict).
CASES = {
    "https://A.Example.ORG/es/1?x#y": (
        "a.example.org",
        "/es/1",
        "example.org/es/",
        "block",
    ),
    "http://example.org/en/12": ("example.org", "/en/12", "example.org/en/1", "block"),
    "http://example.org/en/21": ("example.org", "/en/21", "org/", "allow"),
    "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
    "http://myexample.org/es/": ("myexample.org", "/es/", "org/", "allow"),
    "http://example.org?to=/es/": ("example.org", "", None, None),
    "http://example.org:80/es/": ("example.org:80", "/es/", None, None),
    "://com/fr/\nx#/de/": ("com", "/fr/\nx", "com/fr/", "allow"),
    "a://É.example.com/de/?u=b://org/": ("É.example.com", "/de/", "com/de/", "block"),
    "example.org/es/": ("", "", None, None),
    "": ("", "", None, None),
    None: ("", "", None, None),
    f"x://org/{'a/' * 100_000}": ("org", f"/{'a/' * 100_000}", "org/", "allow"),
}


@pytest.fixture
def pages(spark):
    return lambda urls: spark.createDataFrame(
        list(enumerate(urls)), "page_id long, url string"
    )


@pytest.fixture
def labelled(spark):
    return lambda rows: spark.createDataFrame(rows, "url string, verdict string")


def make_labelled_urls(seed: int, count: int) -> list[tuple[str, str]]:
    """Generate labelled URLs, blocking those that contain "casino" or both "free" and "pills"."""
    rng, rows = random.Random(seed), []
    for i in range(count):
        host = rng.choice(["casino", "free", "news", "shop"])
        topic = rng.choice(["pills", "books", "maps"])
        is_blocked = host == "casino" or (host, topic) == ("free", "pills")
        url = f"https://{host}-{i}.example/{topic}/{i}"
        rows.append((url, "block" if is_blocked else "allow"))
    return rows


def make_path_url(words) -> str:
    return "x:///" + "/".join(words)


def mine_rules_brute_force(examples: list[tuple[list[str], str]]) -> list[TokenRule]:
    """Mine rules by counting every combination of path tokens. Valid for up to 1,000 paths."""
    itemset_counts = Counter()
    support_counts = Counter()
    for words, verdict in examples:
        for size in range(1, len(words) + 1):
            for tokens in combinations(sorted(f"path:{word}" for word in words), size):
                itemset_counts[tokens] += 1
                support_counts[tokens, verdict] += 1
    confidences = {
        rule: support / itemset_counts[rule[0]]
        for rule, support in support_counts.items()
    }
    rules = [
        TokenRule(list(tokens), verdict, confidence, support_counts[tokens, verdict])
        for (tokens, verdict), confidence in confidences.items()
        if support_counts[tokens, verdict] >= 5
        and confidence >= 0.9
        and all(
            confidence > confidences.get((subset, verdict), 0)
            for subset in combinations(tokens, len(tokens) - 1)
        )
    ]
    return sorted(
        rules, key=lambda rule: (-rule.confidence, -rule.support, rule.tokens)
    )


def test_longest_matching_site_rule_takes_precedence(pages):
    pages_df = pages(CASES).withColumns(
        {name: F.lit(7) for name in ("host", "rule", "verdict")}
    )
    verdicts_df = apply_site_rules(pages_df, SITE_RULES)
    actual = collect_sorted_rows(
        verdicts_df, "page_id", "host", "path", "rule", "verdict"
    )
    assert [row[1:] for row in actual] == list(CASES.values())


def test_mines_known_token_combinations_and_classifies_unseen_urls(pages, labelled):
    train_rows = make_labelled_urls(1, 600)
    test_rows = make_labelled_urls(2, 200)
    rules = mine_token_rules(
        labelled([*train_rows, (None, "block"), ("x://casino/", None)])
    )
    casino_count = sum("casino" in url for url, _ in train_rows)
    free_pills_count = (
        sum(verdict == "block" for _, verdict in train_rows) - casino_count
    )
    assert [rule for rule in rules if rule.verdict == "block"] == [
        TokenRule(["host:casino"], "block", 1.0, casino_count),
        TokenRule(["host:free", "path:pills"], "block", 1.0, free_pills_count),
    ]
    actual = collect_sorted_rows(
        classify_urls(pages(url for url, _ in test_rows), [], rules),
        "page_id",
        "verdict",
    )
    assert [verdict for _, verdict in actual] == [verdict for _, verdict in test_rows]


def test_rules_require_minimum_support_and_confidence(labelled):
    counts = [
        ("rare", "block", 4),
        ("torn", "block", 8),
        ("torn", "allow", 2),
        ("bad", "block", 5),
    ]
    rows = [(f"x://{host}/", verdict) for host, verdict, n in counts for _ in range(n)]
    assert mine_token_rules(labelled(rows)) == [
        TokenRule(["host:bad"], "block", 1.0, 5)
    ]


def test_duplicate_long_urls_do_not_cause_combinatorial_explosion(pages, labelled):
    long_url = "x://spam.example/" + "/".join(f"w{i}" for i in range(60))
    rules = mine_token_rules(
        labelled([*make_labelled_urls(1, 100), *[(long_url, "block")] * 50])
    )
    assert collect_sorted_rows(
        classify_urls(pages([long_url]), [], rules), "verdict"
    ) == [("block",)]


def test_counts_every_token_in_deeply_nested_paths(labelled):
    words = [f"w{i}" for i in range(40)]
    rows = [(make_path_url(words[:depth]), "block") for depth in range(1, 41)] * 5
    rules = mine_token_rules(labelled([*rows, (make_path_url(words), "allow")]))
    assert rules == [
        TokenRule([f"path:{word}"], "block", support / (support + 1), support)
        for word, support in zip(words, range(200, 5, -5))
    ]


def test_rules_mined_from_long_urls_match_brute_force(labelled):
    rng = random.Random(3)
    examples = [(list("abcdefghijklm"), "block")] * 30
    for _ in range(150):
        words = rng.sample("abcdefghijklm", rng.randint(1, 12))
        is_blocked = {"a", "b"} <= set(words) or rng.random() < 0.1
        examples.append((words, "block" if is_blocked else "allow"))
    rows = [(make_path_url(words), verdict) for words, verdict in examples]
    assert mine_token_rules(labelled(rows)) == mine_rules_brute_force(examples)


def test_applies_site_rules_then_ordered_mined_rules_then_default(pages):
    rules = [
        TokenRule(["host:shop", "query:ok"], "allow", 1.0, 9),
        TokenRule(["host:shop"], "block", 0.9, 90),
    ]
    urls = [
        "x://shop.org/",
        "x://shop.example/?ok",
        "x://shop.example/ok",
        "x://example/",
        None,
    ]
    verdicts_df = classify_urls(
        pages(urls * 2).withColumn("mined_rule", F.lit(7)), SITE_RULES, rules
    )
    assert [
        row[1:]
        for row in collect_sorted_rows(verdicts_df, "page_id", "verdict", "mined_rule")
    ] == 2 * [
        ("allow", None),
        ("allow", "host:shop query:ok"),
        ("block", "host:shop"),
        ("allow", None),
        ("allow", None),
    ]


def test_large_rule_set_is_not_truncated(spark, pages, tmp_path):
    paths = [[f"w{page}x{word}" for word in range(21)] for page in range(100)]
    blocklisted_urls = [f"x://com/de/{'/'.join(words)}" for words in paths] * 5
    words = [word for path in paths for word in path]
    unlisted_urls = [make_path_url([word]) for word in words]
    pages([*unlisted_urls, *blocklisted_urls]).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    verdicts_df = queries.url_verdicts(spark, str(tmp_path)).where(
        F.col("rule").isNull()
    )
    assert collect_sorted_rows(verdicts_df, "page_id", "verdict", "mined_rule") == [
        (page_id, "block", f"path:{word}") for page_id, word in enumerate(words)
    ]


def test_joined_rule_table_matches_inline_rule_list(scattered):
    rng = random.Random(4)
    words = "abcdefghijklmnopqrstuvwxyz"
    rows = [
        (
            list(tokens),
            rng.choice(["allow", "block"]),
            rng.choice([0.9, 1.0]),
            5 + i % 3,
        )
        for i, tokens in enumerate(combinations([f"path:{word}" for word in words], 3))
    ]
    assert len(rows) > url_filter.MAX_INLINE_RULES
    rules_df = scattered.createDataFrame(
        rows, ["tokens", "verdict", "confidence", "support"]
    )
    rules = [
        TokenRule(*row)
        for row in sorted(rows, key=lambda row: (-row[2], -row[3], row[0]))
    ]
    urls = [
        make_path_url(rng.sample(words[:-1], rng.randint(0, 8))) for _ in range(200)
    ]
    urls += [None, "", "x://org/a/b/c", *["x:///a/b/c/d"] * 100]
    pages_df = scattered.createDataFrame(
        [(page_id, url, 7) for page_id, url in enumerate(urls)] * 2,
        "page_id long, url string, mined_rule int",
    )
    expected_df = classify_urls(pages_df, SITE_RULES, rules)
    joined_df = classify_urls(pages_df, SITE_RULES, rules_df)
    assert sorted(joined_df.columns) == sorted(expected_df.columns)
    assert collect_sorted_rows(joined_df, *expected_df.columns) == collect_sorted_rows(
        expected_df, *expected_df.columns
    )


def test_empty_table_returns_no_rules_or_verdicts(pages, labelled):
    assert mine_token_rules(labelled([])) == []
    assert collect_sorted_rows(classify_urls(pages([]), SITE_RULES, [])) == []


def test_classifies_all_sample_pages_without_python_udfs_or_shuffle(
    spark, sample_dir, plan_of
):
    verdicts_df = queries.url_verdicts(spark, sample_dir("sf0.1"))
    plan = plan_of(verdicts_df)
    rows = sorted(verdicts_df.collect())
    assert not [
        node for node in ("Python", "Arrow", "Pandas", "Exchange") if node in plan
    ]
    assert [row[:1] for row in rows] == sorted(
        read_rows(sample_dir("sf0.1"), "pages", "page_id")
    )
    assert {row.verdict for row in rows if row.rule is None} == {"allow", "block"}
