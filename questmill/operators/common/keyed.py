"""Deduplicate to one row per key.

These functions use aggregations instead of windows: partial aggregation before the shuffle
reduces a hot key to one row per task. Each column is aggregated separately, which lets Spark prune
unused columns from the scan. This requires ``order_by`` to be non-null and to have no ties
between distinct rows with the same key.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from questmill.functions.basics import ColumnOrName, as_column


def first_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    count_as: str | None = None,
) -> DataFrame:
    """Return the first row per key, optionally with the key's row count in column ``count_as``."""
    return _select_row_per_key("min_by", rows, keys, order_by, count_as)


def last_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    count_as: str | None = None,
) -> DataFrame:
    """Return the last row per key, optionally with the key's row count in column ``count_as``."""
    return _select_row_per_key("max_by", rows, keys, order_by, count_as)


def _select_row_per_key(
    agg_func: str,
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    count_as: str | None,
) -> DataFrame:
    sort_key = as_column(order_by[0]) if len(order_by) == 1 else F.struct(*order_by)
    value_cols = [name for name in rows.columns if name not in keys]
    agg_exprs = [
        F.expr(f"{agg_func}(`{name}`, _rank) AS `{name}`") for name in value_cols
    ]
    if count_as:
        agg_exprs.append(F.count("*").alias(count_as))
    return rows.withColumn("_rank", sort_key).groupBy(*keys).agg(*agg_exprs)
