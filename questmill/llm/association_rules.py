"""Mine the minimal itemsets that predict a label, using FP-growth over complete baskets.

Spark's FP-growth enumerates every frequent itemset, which blows up exponentially when baskets
share dozens of items. If an upper bound on the itemset count is too high, the same conditional
pattern bases are instead grown breadth-first in DataFrames, which allows pruning branches that
contain no minimal rule. Both strategies produce the same rules.
"""

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from questmill.llm.steps import (
    compute_num_partitions,
    store,
    materialize_with_stats,
    materialize_summary,
)
from questmill.operators.common.joins import balanced_join, skew_join, union_all

MAX_ITEMSETS = 100_000_000

# Sentinel item that represents the label in a basket.
_LABEL_ITEM = ""
_BASKETS_PER_TREE = 250_000


def mine_minimal_rules(
    baskets: DataFrame,
    min_hits: int,
    min_confidence: float,
    max_itemsets: int,
    scratch_dir: str,
) -> DataFrame:
    """Return the ``items``, ``hits`` and ``misses`` of each rule that has no redundant item.

    ``baskets`` is a materialized table of consistently ordered ``items`` and a boolean ``is_hit``.
    A rule needs at least ``min_hits`` hits, and a hit rate of at least ``min_confidence`` among
    the baskets that contain its items.
    """
    subset_count = F.sum(F.pow(F.lit(2), F.size("items") + 1))
    n_baskets, n_subsets = baskets.agg(F.count("*"), subset_count).first()
    if n_baskets < min_hits:
        return baskets.groupBy("items").agg(*label_counts()).limit(0)
    # Each frequent itemset is a subset of at least min_hits baskets, which bounds their number.
    if n_subsets / min_hits > max_itemsets:
        return _mine_rules_levelwise(baskets, min_hits, min_confidence, scratch_dir)
    frequent_itemsets = _mine_frequent_itemsets(baskets, n_baskets, min_hits)
    rules = materialize_summary(
        frequent_itemsets.filter(confidence() >= min_confidence), scratch_dir
    )
    subsets = rules.rows.select(
        "items", F.explode(_leave_one_out_subsets()).alias("parent")
    )
    redundant = skew_join(
        subsets, rules.hinted().selectExpr("items AS parent"), "parent", "semi"
    )
    redundant = materialize_summary(redundant.select("items"), scratch_dir)
    return rules.rows.join(redundant.hinted(), "items", "anti")


def label_counts() -> list[Column]:
    """Return aggregates that count ``hits`` and ``misses`` from the ``is_hit`` column."""
    return [
        F.count_if("is_hit").alias("hits"),
        F.count_if(~F.col("is_hit")).alias("misses"),
    ]


def confidence() -> Column:
    """Return the rule confidence: the fraction of matching baskets that are hits."""
    return F.col("hits") / (F.col("hits") + F.col("misses"))


def _mine_frequent_itemsets(
    baskets: DataFrame, n_baskets: int, min_hits: int
) -> DataFrame:
    """Find the itemsets that frequently co-occur with the label in one Spark FP-growth run."""
    labelled_items = F.when(
        F.col("is_hit"), F.array_append("items", _LABEL_ITEM)
    ).otherwise(F.col("items"))
    n_partitions = compute_num_partitions(
        baskets.sparkSession, n_baskets, _BASKETS_PER_TREE
    )
    fp_growth = FPGrowth(
        minSupport=(min_hits - 0.5) / n_baskets, numPartitions=n_partitions
    )
    itemsets = fp_growth.fit(baskets.select(labelled_items.alias("items"))).freqItemsets
    # The label alone would form an empty rule, making every single-item rule non-minimal.
    itemsets = itemsets.filter(F.col("items") != F.array(F.lit(_LABEL_ITEM)))
    hits = F.max(F.when(F.array_contains("items", _LABEL_ITEM), F.col("freq")))
    grouped = itemsets.groupBy(
        F.sort_array(F.array_remove("items", _LABEL_ITEM)).alias("items")
    )
    return grouped.agg(
        hits.alias("hits"), (F.max("freq") - hits).alias("misses")
    ).dropna()


def _leave_one_out_subsets() -> Column:
    return F.transform("items", lambda item: F.array_remove("items", item))


def _mine_rules_levelwise(
    baskets: DataFrame, min_hits: int, min_confidence: float, scratch_dir: str
) -> DataFrame:
    """Mine minimal rules level by level, in order of increasing itemset size."""
    is_rule = confidence() >= min_confidence
    # With fewer misses, an itemset and all its frequent supersets are rules, so no superset is
    # minimal and the branch can be pruned.
    is_extendable = min_hits / (min_hits + F.col("misses")) < min_confidence
    sums = [F.sum(name).alias(name) for name in ("hits", "misses")]

    def find_frequent_extensions(bases: DataFrame) -> DataFrame:
        return (
            _extend_itemsets(bases)
            .groupBy("items")
            .agg(*sums)
            .filter(F.col("hits") >= min_hits)
        )

    bases = baskets.groupBy(F.col("items").alias("rest")).agg(*label_counts())
    bases = bases.withColumn("items", F.array().cast("array<string>"))
    level = store(find_frequent_extensions(bases), scratch_dir)
    rules = [level.filter(is_rule)]
    while not (parents := level.filter(is_extendable)).isEmpty():
        bases = _extend_itemsets(_prune_extensions(bases, parents, scratch_dir)).filter(
            F.size("rest") > 0
        )
        bases = store(bases.groupBy("items", "rest").agg(*sums), scratch_dir)
        level = store(
            _filter_improving_itemsets(
                find_frequent_extensions(bases), parents.withColumn("is_rule", is_rule)
            ),
            scratch_dir,
        )
        rules.append(
            level.filter(is_rule & ~F.col("extends_rule")).drop("extends_rule")
        )
    return union_all(rules)


def _extend_itemsets(bases: DataFrame) -> DataFrame:
    """Emit one row per item in ``rest``, moving it to ``items`` and keeping the items after it."""
    exploded = bases.select("*", F.posexplode("rest").alias("position", "item"))
    items = F.array_append("items", F.col("item")).alias("items")
    rest = F.slice("rest", F.col("position") + 2, F.size("rest")).alias("rest")
    return exploded.select(items, rest, "hits", "misses")


def _prune_extensions(
    bases: DataFrame, itemsets: DataFrame, scratch_dir: str
) -> DataFrame:
    """Restrict ``rest`` to the items that extend ``items`` to one of the given ``itemsets``."""
    prefix = F.array_join(F.slice("items", 1, F.size("items") - 1), " ").alias("stem")
    last_items = F.array_join(F.collect_list(F.element_at("items", -1)), " ").alias(
        "ends"
    )
    extensions = materialize_with_stats(
        itemsets.groupBy(prefix).agg(last_items), scratch_dir
    )
    joined = balanced_join(
        bases.withColumn("stem", F.array_join("items", " ")), extensions, "stem"
    )
    rest = F.array_intersect("rest", F.split("ends", " "))
    return joined.withColumn("rest", rest).drop("stem", "ends")


def _filter_improving_itemsets(itemsets: DataFrame, parents: DataFrame) -> DataFrame:
    """Keep itemsets whose leave-one-out subsets are all parents with more misses.

    Adds ``extends_rule``, which is true if any of those parents is already a rule. An item that
    excludes no miss (allowed URL) excludes none in any superset either. A rule containing it is at
    least as confident without it, and so is not minimal.
    """
    subsets = _leave_one_out_subsets()
    parents = parents.select(
        F.col("items").alias("parent"),
        F.col("misses").alias("parent_misses"),
        "is_rule",
    )
    pairs = skew_join(
        itemsets.withColumn("parent", F.explode(subsets)), parents, "parent", "inner"
    )
    pairs = pairs.filter(F.col("misses") < F.col("parent_misses")).groupBy(
        *itemsets.columns
    )
    parent_stats = pairs.agg(
        F.count("*").alias("parents"), F.bool_or("is_rule").alias("extends_rule")
    )
    return parent_stats.filter(F.col("parents") == F.size("items")).drop("parents")
