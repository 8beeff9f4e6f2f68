"""Allow or block URLs using a rule list and association rules mined from labels.

Spark's FP-growth finds the URL token itemsets associated with blocked URLs. Those with enough
support and confidence go into an inverted index keyed by their rarest token, so that each URL is
only compared with candidate rules. Everything runs in the JVM.
"""

import math
import string
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from questmill.llm.association_rules import (
    MAX_ITEMSETS,
    confidence,
    label_counts,
    mine_minimal_rules,
)
from questmill.llm.steps import (
    join_results,
    store,
    materialize_with_stats,
    materialize_summary,
    workspace,
)
from questmill.operators.common.joins import balanced_join, salted_join

ALLOW, BLOCK = "allow", "block"

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"


def create_rules_df(spark: SparkSession, rules: Iterable[tuple[str, str]]) -> DataFrame:
    """Build a DataFrame from a short list of (verdict, rule), e.g. ("block", "example.org/ads/")."""
    pairs = F.array(*(F.array(F.lit(verdict), F.lit(rule)) for verdict, rule in rules))
    pair = F.explode(pairs.cast("array<array<string>>")).alias("pair")
    verdict, rule = F.col("pair")[0], F.col("pair")[1]
    host = F.substring_index(rule, "/", 1)
    path = F.regexp_extract(rule, "(?s)/.*", 0)
    pairs_df = spark.range(1, numPartitions=1).select(pair)
    return pairs_df.select(
        host.alias("host"), path.alias("path"), verdict.alias("verdict")
    )


def filter_urls(
    pages: DataFrame,
    rules: DataFrame,
    labels: DataFrame | None = None,
    **mining_options: float,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``mined_rule``, ``confidence`` and ``verdict`` columns.

    A row of ``rules`` (``host``, ``path``, ``verdict``) matches its host and all subdomains by
    path prefix. The longest rule wins; ties go to the longer host, then to a block. Rules with a
    null field or an unknown verdict are ignored. A URL that matches no listed rule is blocked if a
    mined rule matches. Rules are mined from ``labels`` (see ``mine_rules``), which default to the
    URLs matched by the rule list. A null ``url``, or one without ``://``, has an empty host and
    path. Very long URLs are not truncated.
    """
    url = F.coalesce("url", F.lit(""))
    with workspace(pages.sparkSession) as scratch:
        urls = store(
            _match_listed_rules(pages.select(url.alias("url")), rules), scratch
        )
        listed = urls.filter("verdict IS NOT NULL")
        unlisted = urls.filter("verdict IS NULL")
        if labels is None:
            labels = listed.select("url", (F.col("verdict") == BLOCK).alias("blocked"))
            mining_options["are_distinct"] = True
        matched = match_rules(unlisted, mine_rules(labels, **mining_options))
        matched = matched.withColumn("verdict", F.lit(BLOCK))
        verdicts = listed.unionByName(matched, allowMissingColumns=True)
        verdicts = store(verdicts.withColumnRenamed("url", "key"))
    host, path, _ = parse_url_parts(url)
    verdict = F.coalesce("verdict", F.lit(ALLOW))
    pages = join_results(pages, url, verdicts, salted_join)
    return pages.withColumns({"host": host, "path": path, "verdict": verdict})


def mine_rules(
    labels: DataFrame,
    min_support: float = 0.01,
    min_confidence: float = 0.9,
    min_urls: int = 3,
    max_itemsets: int = MAX_ITEMSETS,
    are_distinct: bool = False,
) -> DataFrame:
    """Mine token itemsets that predict a block: ``tokens``, ``support`` and ``confidence``.

    ``labels`` has ``url`` and the boolean ``blocked``. Each URL counts once, as blocked if any of
    its rows is; null labels are ignored. A rule must meet both ``min_support`` and ``min_urls``,
    and is pruned if it still qualifies with one token removed. Its tokens are sorted rarest first.
    Set ``are_distinct`` to skip deduplication; ``labels`` is then scanned several times.

    All tokens of every URL are mined. Equivalent tokens, which occur in exactly the same URLs, are
    merged into one item: ``a|b`` matches either. ``max_itemsets`` selects the mining strategy and
    does not affect the result; see ``association_rules``.
    """
    labeled = labels.selectExpr("url", "blocked AS is_hit").filter("is_hit IS NOT NULL")
    with workspace(labels.sparkSession) as scratch:
        if not are_distinct:
            labeled = store(
                labeled.groupBy("url").agg(F.bool_or("is_hit").alias("is_hit")), scratch
            )
        n_labeled = labeled.count()
        min_count = max(math.ceil(min_support * n_labeled - 1e-6), min_urls, 1)
        url_tokens = labeled.withColumn("token", F.explode(tokenize_url("url")))
        items = materialize_summary(
            _find_frequent_items(url_tokens, min_count), scratch
        )
        url_items = balanced_join(url_tokens, items, "token")
        baskets = url_items.groupBy("url", "is_hit").agg(
            _collect_rarest_first("token").alias("items")
        )
        baskets = store(baskets.drop("url"), scratch)
        rules = mine_minimal_rules(
            baskets, min_count, min_confidence, max_itemsets, scratch
        )
        rule_items = balanced_join(
            rules.withColumn("token", F.explode("items")), items, "token"
        )
        token_rules = rule_items.groupBy(rules.columns).agg(
            _collect_rarest_first("twins").alias("tokens")
        )
        support = (F.col("hits") / max(n_labeled, 1)).alias("support")
        return materialize_summary(
            token_rules.select("tokens", support, confidence().alias("confidence"))
        ).rows


def match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return each distinct ``url`` that contains all items of a rule, with its best ``mined_rule``.

    The highest confidence wins; ties go to the highest support, then to the name that sorts last.
    """
    rule_name = F.array_join(F.array_sort("tokens"), " ").alias("mined_rule")
    matches = _join_matching_rules(
        urls.select("url"), rules.select("tokens", "confidence", "support")
    )
    best_rule = F.max(F.struct("confidence", "support", rule_name)).alias("best")
    return (
        matches.groupBy("url")
        .agg(best_rule)
        .select("url", "best.mined_rule", "best.confidence")
    )


def parse_url_parts(url: Column | str) -> tuple[Column, Column, Column]:
    """Extract the host (with A-Z lowercased), path and query that follow the first ``://``."""
    host, path, query = (
        F.regexp_extract(url, _URL_PARTS_PATTERN, group) for group in (1, 2, 3)
    )
    return _lower_ascii(host), path, query


def tokenize_url(url: Column | str) -> Column:
    """Return a URL's distinct lowercased words and numbers, each prefixed with its URL part."""

    def tokenize_part(part_name: str, part: Column) -> Column:
        words = F.regexp_extract_all(F.lower(part), F.lit(r"[\p{L}\p{M}]+|\p{N}+"), 0)
        return F.transform(words, lambda word: F.concat(F.lit(f"{part_name}:"), word))

    return F.array_distinct(
        F.concat(*map(tokenize_part, ("host", "path", "query"), parse_url_parts(url)))
    )


def _lower_ascii(text: Column | str) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _join_matching_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each ``url`` to the rules whose ``tokens`` it contains, keyed on a rule's first item."""

    def split_alternatives(item: Column) -> Column:
        return F.split(item, r"\|")

    inverted_index = rules.withColumn(
        "token", F.explode(split_alternatives(F.get("tokens", 0)))
    )
    url_tokens = urls.withColumn("held", tokenize_url("url")).withColumn(
        "token", F.explode("held")
    )
    has_all_items = F.forall(
        "tokens", lambda item: F.arrays_overlap(split_alternatives(item), "held")
    )
    return (
        balanced_join(url_tokens, materialize_with_stats(inverted_index), "token")
        .filter(has_all_items)
        .drop("token", "held")
    )


def _match_listed_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return each distinct ``url`` with its best ``rule`` and ``verdict``; null if none matches."""
    rules = rules.filter(F.col("verdict").isin(ALLOW, BLOCK)).dropna(
        subset=["host", "path"]
    )
    domain = _lower_ascii("host").alias("domain")
    prefix = F.col("path").alias("prefix")
    rules = materialize_with_stats(rules.select(domain, prefix, "verdict"))
    (max_depth,) = rules.rows.agg(F.max(F.size(F.split("domain", r"\.")))).first()
    host, path, _ = parse_url_parts("url")
    parsed_urls = urls.select("url", host.alias("host"), path.alias("path"))
    depths = F.sequence(
        F.lit(1), F.least(F.size(F.split("host", r"\.")), F.lit(max_depth or 1))
    )
    domains = parsed_urls.withColumn("depth", F.explode(depths))
    domains = domains.withColumn("domain", F.expr("substring_index(host, '.', -depth)"))
    candidates = balanced_join(domains, rules, "domain", "left")
    rule = F.concat("domain", "prefix")
    priority = F.struct(
        F.length(rule), F.length("domain"), "verdict", rule.alias("rule")
    )
    best_rule = F.max(F.when(F.startswith("path", "prefix"), priority))
    return (
        candidates.groupBy("url")
        .agg(best_rule.alias("best"))
        .select("url", "best.rule", "best.verdict")
    )


def _find_frequent_items(url_tokens: DataFrame, min_count: int) -> DataFrame:
    """Find frequent tokens, merging those whose URL sets have the same size and 128-bit digest."""
    digest = F.struct(*(F.bit_xor(F.xxhash64(F.lit(seed), "url")) for seed in (1, 2)))
    counts = url_tokens.groupBy("token").agg(*label_counts(), digest.alias("digest"))
    by_url_set = counts.filter(F.col("hits") >= min_count).groupBy(
        F.expr("hits + misses AS urls"), "digest"
    )
    equivalent_tokens = F.array_join(F.sort_array(F.collect_list("token")), "|").alias(
        "twins"
    )
    return by_url_set.agg(F.min("token").alias("token"), equivalent_tokens).drop(
        "digest"
    )


def _collect_rarest_first(column: str) -> Column:
    sortable_item = F.struct("urls", "token", F.col(column).alias("value"))
    return F.sort_array(F.collect_list(sortable_item))["value"]
