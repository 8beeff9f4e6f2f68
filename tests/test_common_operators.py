"""Test common operators against brute-force results, using skewed keys and multiple partitions."""

import itertools
import random
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from questmill.functions.basics import bind
from questmill.operators.common import (
    audits,
    bitmaps,
    columns,
    ordering,
    set_similarity,
)
from questmill.operators.common.edit_distance import fuzzy_join
from questmill.operators.common.joins import (
    balanced_join,
    broadcast_if_small,
    skew_join,
    salted_join,
)
from questmill.operators.common.keyed import first_per_key, last_per_key
from questmill.runtime.measured import materialize_and_measure
from tests.support import assert_rows_equal, get_physical_plan, settings

pytestmark = pytest.mark.usefixtures("spread_out")


@pytest.fixture
def skewed(spark):
    """Create a DataFrame with about half its rows on one key and many ties in the sort column."""
    rng = random.Random(0)
    rows = [
        (
            n,
            rng.choice(["hot", str(rng.randrange(30))]),
            rng.randrange(9),
            rng.choice([None, rng.randrange(n + 1)]),
        )
        for n in range(600)
    ]
    return spark.createDataFrame(rows, "id int, key string, place int, value bigint")


def test_hot_key_is_split_across_range_slices(skewed):
    sliced_df = ordering.with_range_slices(skewed, ["key", "place", "id"])
    assert (
        sliced_df.filter("key = 'hot'").select(ordering.SLICE_COL).distinct().count()
        > 1
    )


def test_preceding_max_matches_window_function(skewed):
    window = (
        Window.partitionBy("key")
        .orderBy("place", "id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    sliced_df = ordering.with_range_slices(skewed, ["key", "place", "id"])
    actual = ordering.with_preceding_max(
        sliced_df, ["key"], ["place", "id"], F.col("value"), "before"
    )
    assert_rows_equal(
        actual.select("id", "before"), skewed.select("id", F.max("value").over(window))
    )


def test_preceding_sum_matches_window_function(skewed):
    order_by = [F.desc("place"), "id"]
    window = Window.orderBy(*order_by).rowsBetween(Window.unboundedPreceding, -1)
    actual = ordering.with_preceding_sum(skewed, order_by, "value", "before")
    assert_rows_equal(
        actual.select("id", "before"),
        skewed.select("id", F.zeroifnull(F.sum("value").over(window))),
    )


@pytest.mark.parametrize("keys", [[], ["key"]])
def test_row_index_matches_window_function(skewed, keys):
    expected = F.row_number().over(Window.partitionBy(*keys).orderBy("place", "id")) - 1
    actual = ordering.with_row_index(skewed, ["place", "id"], keys)
    assert_rows_equal(actual.select("id", "position"), skewed.select("id", expected))


def test_first_and_last_per_key_preserve_nulls(spark):
    df = spark.createDataFrame(
        [(None, 1, None, "a"), (None, 2, "b", None)],
        "key int, n int, x string, y string",
    )
    assert_rows_equal(
        first_per_key(df, ["key"], ["n"], count_as="rows"), [(None, 1, None, "a", 2)]
    )
    assert_rows_equal(last_per_key(df, ["key"], ["n"]), [(None, 2, "b", None)])


def test_skew_join_lets_aqe_split_skewed_partition(spark):
    df = spark.range(0, 60_000, 1, 8).select(
        F.expr("if(id % 2 = 0, 0, id)").alias("key"), F.md5(F.bin("id"))
    )
    lookup_df = spark.range(60_000).groupBy(F.expr("id div 2").alias("key")).count()
    skew_conf = {
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with settings(spark, skew_conf):
        joins = df.join(lookup_df, "key", "left"), skew_join(df, lookup_df, "key")
        baseline_df, skew_join_df = (
            joined_df.groupBy("key").agg(F.max(F.struct("*"))) for joined_df in joins
        )
        assert_rows_equal(skew_join_df, baseline_df)
        assert "skew=true" in get_physical_plan(skew_join_df)
        assert "skew=true" not in get_physical_plan(baseline_df)


@pytest.mark.parametrize(
    ("row_key", "table_key", "n_joined"),
    [
        ("if(id % 2 = 0, 0, id)", "id", 8_000),
        ("if(id % 2 = 0, null, id)", "id", 8_000),
        ("if(id < 200, 0, id)", "if(id < 200, 0, id)", 47_800),
    ],
    ids=["many rows", "many nulls", "few rows with many matches"],
)
def test_balanced_join_spreads_hot_key_across_partitions(
    spark, row_key, table_key, n_joined
):
    df = spark.range(8_000).selectExpr(f"{row_key} AS key", "id")
    lookup_df = spark.range(8_000).selectExpr(f"int({table_key}) AS key", "id AS match")
    no_aqe_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "32",
    }
    with settings(spark, no_aqe_conf):
        joins = df.join(lookup_df, "key", "left"), balanced_join(
            df, lookup_df, "key", "left"
        )
        baseline_rows, salted_rows = (
            joined_df.select("*", F.spark_partition_id()).collect()
            for joined_df in joins
        )
    assert_rows_equal(
        (row[:-1] for row in salted_rows), (row[:-1] for row in baseline_rows)
    )
    assert len(salted_rows) == n_joined
    assert max(Counter(row[-1] for row in baseline_rows).values()) >= n_joined / 2
    assert max(Counter(row[-1] for row in salted_rows).values()) <= n_joined / 6


def test_salted_join_spreads_duplicate_rows_across_partitions(spark):
    df = spark.range(0, 6_400, numPartitions=16).selectExpr("7 AS key")
    no_aqe_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "32",
    }
    with settings(spark, no_aqe_conf):
        joined_df = salted_join(df, spark.range(9).selectExpr("int(id) AS key"), "key")
        partition_sizes = Counter(joined_df.select(F.spark_partition_id()).collect())
    assert (
        partition_sizes.total() == 6_400 and max(partition_sizes.values()) <= 6_400 / 4
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_preserves_edge_case_rows_and_columns(spark, how):
    rows = [("a", n, n, {n: n}, n) for n in range(20)] + [
        (None,) * 5,
        ("b", 0, 0, {}, 0),
    ] * 2
    schema = "key string, Salt int, digest int, salts map<int, int>, `a.b` int"
    df = spark.createDataFrame(rows, schema)
    lookup_df = spark.createDataFrame(
        [("a", 1), ("a", 1), (None, 2), ("c", 3)], ["key", "salt_"]
    )
    for left_df, right_df in [
        (df, lookup_df),
        (df, lookup_df.limit(0)),
        (df.limit(0), lookup_df.limit(0)),
    ]:
        baseline_df = left_df.join(right_df, "key", how)
        salted_df = salted_join(left_df, right_df, "key", how)
        assert salted_df.columns == baseline_df.columns
        assert_rows_equal(salted_df, baseline_df)


@pytest.mark.parametrize(
    ("max_bytes", "join"), [(10**7, "BroadcastHashJoin"), (10**5, "SortMergeJoin")]
)
def test_broadcast_uses_measured_size_instead_of_estimate(spark, max_bytes, join):
    lookup_df = spark.range(100).withColumn("text", F.repeat(F.lit("x"), 10_000))
    exploded_df = spark.range(1).select(
        F.explode(F.sequence(F.lit(0), F.lit(999))).alias("id")
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10m"}):
        joined_df = exploded_df.join(broadcast_if_small(lookup_df, max_bytes), "id")
        assert join in get_physical_plan(
            joined_df
        ) and "BuildLeft" not in get_physical_plan(joined_df)
        assert joined_df.count() == 100


def test_materialize_and_measure_runs_single_job(spark):
    df = spark.range(10).selectExpr(
        "id AS `a.b`",
        "if(id = 0, NULL, repeat('é', 100)) AS text",
        "array(named_struct('parts', array(x'0102', NULL))) AS nested",
        "if(id = 0, map('key', 1), NULL) AS pairs",
    )
    spark.sparkContext.setJobGroup("measuring", "")
    measured = materialize_and_measure(df)
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("measuring")) == 1
    assert (measured.count, measured.size) == (
        10,
        10 * (4 * 16 + 4 * 16 + 2) + 9 * 200 + 35,
    )
    assert_rows_equal(measured.rows, df)
    for empty_df in (df.limit(0), df.join(df.filter("text = ''"), "text", "semi")):
        measured_empty = materialize_and_measure(empty_df)
        assert (measured_empty.count, measured_empty.size) == (0, 0)


def test_bitmap_operations_match_brute_force(spark):
    rng = random.Random(0)

    def make_sparse_bytes(size):
        return bytes(
            rng.randrange(256) if n % 61 < 2 or n == size - 1 else 0
            for n in range(size)
        )

    def get_set_bits(data):
        return {n for n in range(8 * len(data or b"")) if data[n // 8] & 128 >> n % 8}

    samples = [
        None,
        b"",
        b"\xff" * 9,
        bytes(70),
        *map(make_sparse_bytes, (1, 5, 64, 4096, 4099)),
    ]
    pairs = list(enumerate(itertools.product(samples, repeat=2)))
    df = spark.createDataFrame(
        [(n, *pair) for n, pair in pairs], "n int, a binary, b binary"
    )
    df = df.withColumns({name: bind(F.col(name), bitmaps.sparse) for name in "ab"})
    assert_rows_equal(
        bitmaps.explode_set_bits(df, ["n"], "a"),
        [(n, bit) for n, (a, _) in pairs for bit in get_set_bits(a)],
    )
    difference = [
        (n, bit) for n, (a, b) in pairs for bit in get_set_bits(a) - get_set_bits(b)
    ]
    assert_rows_equal(bitmaps.explode_set_bits(df, ["n"], "a", unless="b"), difference)
    truncated = [
        (n, bit)
        for n, (a, b) in pairs
        for bit in get_set_bits((a or b"")[: len(b or b"")])
    ]
    assert_rows_equal(
        bitmaps.explode_set_bits(
            df, ["n"], bitmaps.truncate_bitmap("a", F.col("b.size"))
        ),
        truncated,
    )
    probe_bits = [0, 7, 71, 72, 489, 511, 512, 32_780]
    expected = [
        (n, bit, bit in set_bits if bit < 8 * len(a or b"") else None)
        for n, (a, _) in pairs
        for set_bits in [get_set_bits(a)]
        for bit in probe_bits
    ]
    probes_df = df.withColumn("bit", F.explode(F.lit(probe_bits)))
    assert_rows_equal(
        probes_df.select("n", "bit", bitmaps.has_bit("a", "bit")), expected
    )


def test_fuzzy_join_finds_all_pairs_within_edit_distance_two(spark):
    rng = random.Random(0)

    def apply_random_edits(text):
        for _ in range(rng.randrange(4)):
            pos = rng.randrange(len(text) + 1)
            text = (
                text[:pos]
                + rng.choice(["", "a", "😀"])
                + text[pos + rng.randrange(2) :]
            )
        return text

    entries = {
        "".join(rng.choices("ab霜😀", k=size))
        for size in [*range(20), 33, 500]
        for _ in range(4)
    }
    probes = {apply_random_edits(text) for text in sorted(entries) for _ in range(6)}
    left_df = spark.createDataFrame([(text,) for text in probes], "probe string")
    right_df = spark.createDataFrame([(text,) for text in entries], "entry string")
    all_pairs_df = (
        left_df.coalesce(1)
        .crossJoin(right_df)
        .withColumn("distance", F.levenshtein("probe", "entry"))
    )
    assert_rows_equal(
        fuzzy_join(left_df, "probe", right_df, "entry").distinct(),
        all_pairs_df.filter("distance <= 2"),
    )


@pytest.mark.parametrize("threshold", [0.5, 0.9, 1.0])
def test_jaccard_similarity_join_matches_brute_force(spark, threshold):
    rng = random.Random(0)
    right_sets = [
        set(rng.sample(range(3000), size))
        for size in (1, 9, 10, 10, 20, 100, 300, 2000, 2900)
    ]
    left_sets = [
        set(sorted(members)[start:]) | extra
        for members in right_sets
        for start in (0, 1, 2, 10, 200)
        for extra in (set(), {-1})
    ]

    def pack_sets(sets, id_col):
        rows = [(n, member) for n, members in enumerate(sets) for member in members]
        memberships_df = spark.createDataFrame(rows, f"{id_col} int, member bigint")
        packed_df = set_similarity.pack_members(memberships_df, id_col, "member")
        return packed_df.join(set_similarity.summarize_sets(packed_df, id_col), id_col)

    expected = [
        (i, j, len(a & b), len(a & b) / len(a | b))
        for (i, a), (j, b) in itertools.product(
            enumerate(left_sets), enumerate(right_sets)
        )
        if len(a & b) / len(a | b) >= threshold
    ]
    assert_rows_equal(
        set_similarity.jaccard_similarity_join(
            pack_sets(left_sets, "a"), "a", pack_sets(right_sets, "b"), "b", threshold
        ),
        expected,
    )


def test_prefixed_columns_nest_and_unnest(spark):
    df = spark.createDataFrame(
        [(1, "a", None)], "text int, text_en string, text_zh string"
    )
    renamed_df = columns.rename_prefix(df, "text", "name")
    nested_df = columns.nest_columns(renamed_df, "name")
    assert nested_df.first().asDict(True) == {
        "text": 1,
        "name": {"en": "a", "zh": None},
    }
    assert (
        columns.unnest_column(nested_df, "name").first().asDict()
        == renamed_df.first().asDict()
    )
    assert columns.rename_prefix(df, "text", "name", only=["zh"]).columns == [
        "text",
        "text_en",
        "name_zh",
    ]


def test_row_count_mismatch_raises_audit_error(spark):
    with pytest.raises(audits.AuditError, match="4 rows, but its input has 3"):
        audits.require_same_row_count(spark.range(3), spark.range(4), "the sheet")
