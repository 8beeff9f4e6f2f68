"""Tests for static and mined URL rules. All URLs are synthetic."""

import random
from itertools import combinations, product

import pytest

from questmill.llm import queries
from questmill.llm.url_filter import (
    filter_urls,
    match_rules,
    mine_rules,
    create_rules_df,
)
from tests.llm.support import create_df, write_corpus
from tests.support import assert_rows_equal, get_physical_plan

URL_LABELS_SCHEMA = "url string, blocked boolean"


def create_labelled_urls(spark, paths: list[tuple]):
    """Create one unique URL per (words, blocked) pair, with those words as its only tokens."""
    rows = [
        (f"x:///{'/'.join(words)}#{n}", blocked)
        for n, (words, blocked) in enumerate(paths)
    ]
    return create_df(spark, rows, URL_LABELS_SCHEMA)


def test_longest_static_rule_takes_precedence(spark, tmp_path):
    expected = {
        "http://WWW.Example.ORG/es/1?a#b": (
            "www.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        "http://example.org/en/12": (
            "example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/EN/12": ("example.org", "/EN/12", "org/", "allow"),
        "http://myexample.org/es/": ("myexample.org", "/es/", "org/", "allow"),
        "x://com/de/#http://a.org/": ("com", "/de/", "com/de/", "block"),
        "http://É.com/fr/a\nb": ("É.com", "/fr/a\nb", "com/fr/", "allow"),
        "http://example.org?/es/": ("example.org", "", None, "allow"),
        "http://example.org:80/es/": ("example.org:80", "/es/", None, "allow"),
        "://" + "a." * 50_000 + "org/": ("a." * 50_000 + "org", "/", "org/", "allow"),
        "example.org/es/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    verdicts_df = queries.url_verdicts(
        spark, write_corpus(tmp_path, pages=[*enumerate(expected)] * 2)
    )
    assert not any(
        keyword in get_physical_plan(verdicts_df)
        for keyword in ("Python", "Pandas", "Arrow")
    )
    expected_rows = [(n, *values) for n, values in enumerate(expected.values())]
    assert_rows_equal(verdicts_df.drop("mined_rule", "confidence"), expected_rows * 2)


def test_rule_mining_and_matching_agree_with_brute_force(spark, spread_out):
    rng = random.Random(1)
    words = "buy cheap news pills sport win".split()
    paths = {f"x://{n}/": rng.sample(words, rng.randrange(5)) for n in range(300)}
    url_tokens = {
        url + "-".join(path): {f"path:{word}" for word in path}
        for url, path in paths.items()
    }
    blocked = {
        url: "win" in url or "buy" in url and "pills" in url for url in url_tokens
    }
    blocked |= {url: not blocked[url] for url in rng.sample(list(url_tokens), 9)}

    def score_rule(rule: tuple) -> tuple | None:
        labels = [
            blocked[url]
            for url, tokens in url_tokens.items()
            if tokens.issuperset(rule)
        ]
        if rule and sum(labels) >= 15 and sum(labels) / len(labels) >= 0.9:
            return sum(labels) / len(labels), sum(labels) / len(url_tokens)

    tokens = [f"path:{word}" for word in words]
    expected = {
        rule: score_rule(rule)
        for size in range(1, 5)
        for rule in combinations(tokens, size)
        if score_rule(rule) and not any(map(score_rule, combinations(rule, size - 1)))
    }
    assert {("path:win",), ("path:buy", "path:pills")} <= expected.keys()
    labels_df = create_df(
        spark,
        [*blocked.items(), *list(blocked.items())[:9], ("x://", None)],
        URL_LABELS_SCHEMA,
    )
    rules_df = mine_rules(labels_df, min_support=0.05)
    actual = {
        tuple(sorted(row.tokens)): (row.confidence, row.support)
        for row in rules_df.collect()
    }
    assert actual == expected
    matches_by_url = {
        url: [
            (*expected[rule], " ".join(rule))
            for rule in expected
            if tokens.issuperset(rule)
        ]
        for url, tokens in url_tokens.items()
    }
    best_matches = [
        (url, max(matches)[2], max(matches)[0])
        for url, matches in matches_by_url.items()
        if matches
    ]
    assert_rows_equal(match_rules(labels_df, rules_df), best_matches)


def test_falls_back_to_mined_rules_even_with_many_shared_tokens(spark):
    shared_path = "/".join(
        first + second for first in "abcdefgh" for second in "abcdef"
    )
    labels = [(f"http://spam.test/{shared_path}/{n}", True) for n in range(9)]
    labels += [(f"http://shop.test/{n}", False) for n in range(9)]
    urls = [
        f"http://spam.test/{shared_path}",
        f"http://ok.spam.test/{shared_path}",
        "http://other.test/",
    ]
    schema = "url string, key int, verdict int, host int"
    pages_df = create_df(spark, [(url, n, 0, 0) for n, url in enumerate(urls)], schema)
    rules_df = create_rules_df(
        spark, [("allow", "OK.spam.test"), ("maybe", "test/"), ("block", None)]
    )
    verdicts_df = filter_urls(
        pages_df, rules_df, create_df(spark, labels, URL_LABELS_SCHEMA)
    )
    expected = [(0, None, "block"), (1, "ok.spam.test", "allow"), (2, None, "allow")]
    assert_rows_equal(verdicts_df.select("key", "rule", "verdict"), expected)


def test_rule_metrics_are_computed_over_all_tokens(spark):
    url_groups = [("pills/shop", True, 19), ("pills/news", False, 2), ("news", True, 4)]
    labels = [
        (f"x://{n}/{path}", blocked)
        for path, blocked, count in url_groups
        for n in range(count)
    ]
    labels += [(f"x://{n}/pills", True) for n in range(100, 119)]
    rules_df = mine_rules(create_df(spark, labels, URL_LABELS_SCHEMA), min_urls=4)
    assert_rows_equal(
        rules_df, [(["path:shop"], 19 / 44, 1.0), (["path:pills"], 38 / 44, 38 / 40)]
    )


@pytest.mark.parametrize("mining", [{}, {"max_itemsets": 0}])
def test_mining_with_many_frequent_tokens_matches_brute_force(spark, mining):
    rng = random.Random(2)
    site_words = list("abcdefghij")
    paths = [([*site_words, "buy", "pills"], True), (site_words, False)] * 30
    paths += [(["buy"], False), (["pills"], False)] * 70
    for _ in range(120):
        words = rng.sample(["a", "b", "c", "buy", "win", "now"], rng.randrange(2, 7))
        paths.append((words, {"a", "win", "now"} <= set(words) or rng.random() < 0.2))
    paths += [([*site_words, "win"], True)] * 8
    samples = [
        ({f"path:{word}" for word in words}, blocked) for words, blocked in paths
    ]
    tokens = sorted(set().union(*(tokens for tokens, _ in samples)))
    rules = {}
    for size in range(1, len(tokens) + 1):
        for rule in combinations(tokens, size):
            labels = [blocked for tokens, blocked in samples if tokens.issuperset(rule)]
            if sum(labels) >= 0.01 * len(samples) and sum(labels) / len(labels) >= 0.9:
                rules[rule] = sum(labels) / len(samples), sum(labels) / len(labels)

    def frequency_key(token: str) -> tuple:
        return sum(token in tokens for tokens, _ in samples), token

    expected = [
        (sorted(rule, key=frequency_key), *metrics)
        for rule, metrics in rules.items()
        if not any(map(rules.get, combinations(rule, len(rule) - 1)))
    ]
    assert (["path:pills", "path:buy"], 30 / len(samples), 1.0) in expected
    expanded_rules = [
        (sorted(itemset, key=frequency_key), *metrics)
        for items, *metrics in mine_rules(
            create_labelled_urls(spark, paths), **mining
        ).collect()
        for itemset in product(*(item.split("|") for item in items))
    ]
    assert_rows_equal(expanded_rules, expected)


def test_cooccurring_token_groups_collapse_into_one_rule_with_alternatives(spark):
    groups = [[first + second for second in "abcdefghij"] for first in "abcdef"]
    paths = [(sum(groups, []), True)] * 5
    paths += [(sum(subset, []), False) for subset in combinations(groups, 5)] * 3
    rules_df = mine_rules(create_labelled_urls(spark, paths))
    items = ["|".join(f"path:{word}" for word in group) for group in groups]
    assert_rows_equal(rules_df, [(items, 5 / 23, 1.0)])
    urls_df = create_df(
        spark, [("x:///aa/bj/cc/dd/ee/ff",), ("x:///aa/ab/cc/dd/ee/ff",)], "url string"
    )
    assert_rows_equal(
        match_rules(urls_df, rules_df).select("url"), [("x:///aa/bj/cc/dd/ee/ff",)]
    )


def test_rule_length_ties_prefer_longer_host_then_block(spark):
    static_rules = [("allow", "a.test/"), ("block", "test/xy")]
    static_rules += [("allow", "b.test/"), ("block", "b.test/")]
    pages_df = create_df(spark, [("x://a.test/xy",), ("x://b.test/",)], "url string")
    verdicts_df = filter_urls(pages_df, create_rules_df(spark, static_rules)).select(
        "rule", "verdict"
    )
    assert_rows_equal(verdicts_df, [("a.test/", "allow"), ("b.test/", "block")])


def test_finds_rule_in_long_template_whose_tokens_also_occur_separately(spark):
    template = [first + second for first in "abcdefgh" for second in "abcdef"]
    paths = [([*template, "buy", "pills"], True)] * 10
    paths += [([*template, word], False) for word in ("buy", "pills")] * 5
    paths += [([word], False) for word in template + ["buy", "pills"] * 20]
    rules_df = mine_rules(create_labelled_urls(spark, paths))
    assert_rows_equal(rules_df, [(["path:buy", "path:pills"], 10 / len(paths), 1.0)])


def test_locally_minimal_rule_is_not_pruned_by_much_shorter_rule(spark):
    paths = [(["a"], True)] * 90 + [(["a", "b", "c"], True)] * 4
    paths += [(pair, False) for pair in combinations("abc", 2)] * 3
    expected = [
        (["path:a"], 94 / 103, 0.94),
        (["path:b", "path:c", "path:a"], 4 / 103, 1.0),
    ]
    assert_rows_equal(mine_rules(create_labelled_urls(spark, paths)), expected)
