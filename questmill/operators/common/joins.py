"""Join and union helpers.

A side is broadcast only when it is known to be small. Otherwise both sides are shuffled. Expected
hot keys are salted, and Spark's adaptive query execution (AQE) handles any remaining skew.
"""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from questmill.runtime.measured import (
    MAX_BROADCAST_BYTES,
    MeasuredDataFrame,
    materialize_and_measure,
)
from questmill.runtime.scratch import materialize

_MAX_PARTITIONS = 1 << 24


def broadcast_if_small(
    table: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Materialize a table and add a join hint based on its uncompressed size.

    Use this for a table that is joined to exploded rows. Spark estimates their size from before the
    explode and might broadcast them instead. Nothing is broadcast if the session disables it.
    """
    return materialize_and_measure(table).hinted(max_bytes)


def prefilter_by_keys(rows: DataFrame, *key_tables: DataFrame) -> DataFrame:
    """Drop most wide rows that a later join would discard, without shuffling them.

    ``key_tables`` go from finest to coarsest, such as chunks and then packs. The rows are
    semi-joined to the first whose distinct keys can be broadcast, or left unfiltered if none can.
    """
    for keys in key_tables:
        if (distinct_keys := materialize_and_measure(keys.distinct())).is_small():
            return rows.join(distinct_keys.hinted(), keys.columns, "left_semi")
    return rows


def skew_join(
    rows: DataFrame, summary: DataFrame, on: str | list[str] | Column, how: str = "left"
) -> DataFrame:
    """Join potentially skewed rows to a table with few rows per key, such as an aggregate.

    Spark only splits a skewed join if both sides come directly from a shuffle and nothing
    downstream relies on its partitioning. An aggregation on the join keys, before or after, would
    share the join's stage and send all rows of a hot key to one task. A no-op coalesce separates
    them without moving any data.
    """
    joined = rows.join(summary.coalesce(_MAX_PARTITIONS), on, how)
    return joined.coalesce(_MAX_PARTITIONS)


def balanced_join(
    rows: DataFrame,
    table: DataFrame | MeasuredDataFrame,
    key: str,
    how: str = "inner",
    costly: bool = False,
) -> DataFrame:
    """Materialize ``table``, then use a broadcast join if it is small and a salted join otherwise.

    Salting reads ``rows`` twice, so set ``costly`` to materialize expensive input before salting.
    """
    table = (
        table
        if isinstance(table, MeasuredDataFrame)
        else materialize_and_measure(table)
    )
    if table.is_small():
        return rows.join(table.hinted(), key, how)
    return salted_join(materialize(rows) if costly else rows, table.rows, key, how)


def salted_join(
    rows: DataFrame, table: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Run an inner or left join, salting hot keys (including null) to spread them across tasks.

    A key gets one salt per average partition's worth of *output* rows, so keys with few rows but a
    high fan-out also count as hot. Its rows in ``table`` are replicated once per salt. A row's salt
    is a hash of its values offset by its partition ID, so retried tasks assign the same salt and
    duplicate rows in different partitions are spread out. Counting the keys requires an extra scan
    of both sides.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"a {how} join cannot be salted")
    salt_col = "salt"
    while salt_col in map(str.lower, rows.columns + table.columns):
        salt_col += "_"
    keys = rows.select(key, F.lit(True)).union(table.select(key, F.lit(False)))
    hot_keys = _find_hot_keys(keys.toDF("key", "is_row"))

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        key_hash = F.xxhash64(df[key].cast(keys.schema[0].dataType))
        return df.join(hot_keys, key_hash == hot_keys.digest, "left").select(
            df["*"], salt.alias(salt_col)
        )

    hashable_cols = [
        name
        for name, dtype in rows.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    row_hash = F.xxhash64(
        *(rows[f"`{name.replace('`', '``')}`"] for name in hashable_cols)
    )
    raw_salt = F.pmod(row_hash, hot_keys.salts) + F.spark_partition_id()
    salted_rows = with_salt(rows, F.zeroifnull(F.pmod(raw_salt, hot_keys.salts)))
    replicated_table = with_salt(
        table, F.explode(F.sequence(F.lit(0), F.zeroifnull(hot_keys.salts - 1)))
    )
    return salted_rows.join(replicated_table.hint("merge"), [key, salt_col], how).drop(
        salt_col
    )


def get_pending_rows(
    candidates: DataFrame, processed: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the candidate rows whose keys are not in ``processed`` (a left anti join)."""
    return candidates.join(processed.select(*keys), list(keys), "left_anti")


def union_all(tables: Iterable[DataFrame], fill_missing: bool = False) -> DataFrame:
    """Union one or more tables by column name, keeping duplicate rows."""
    return reduce(lambda acc, df: acc.unionByName(df, fill_missing), tables)


def _find_hot_keys(keys: DataFrame) -> DataFrame:
    """Return each hot key's hash (``digest``) and number of ``salts``.

    There are fewer hot keys than shuffle partitions, so the result is safe to broadcast.
    """
    n_partitions = int(keys.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_rows = F.count_if("is_row")
    n_matches = F.greatest(F.count_if(~F.col("is_row")), F.lit(1.0))
    key_loads = keys.groupBy(F.xxhash64("key").alias("digest"))
    key_loads = materialize(
        key_loads.agg(n_rows.alias("n_rows"), (n_rows * n_matches).alias("load"))
    )
    avg_partition_load = (key_loads.agg(F.sum("load")).first()[0] or 1) / n_partitions
    n_salts = F.least(F.ceil(F.col("load") / avg_partition_load), "n_rows").alias(
        "salts"
    )
    return F.broadcast(
        key_loads.filter(F.col("load") > avg_partition_load).select("digest", n_salts)
    )
