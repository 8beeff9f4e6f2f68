"""Row indexes and running aggregates over groups that are too large for one task.

A regular window sends a whole group to one task. Here the ordered rows are split into slices, each
slice is scanned independently, and per-slice aggregates carry the result across slice boundaries.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from questmill.functions.basics import ColumnOrName
from questmill.runtime.scratch import checkpoint

SLICE_COL = "_slice"

# The low bits of Spark's monotonically increasing id hold the row index within a partition.
_ROW_INDEX_MASK = (1 << 33) - 1


def with_range_slices(df: DataFrame, order_by: Sequence[ColumnOrName]) -> DataFrame:
    """Range-partition into slices of about equal size and add the slice id as ``SLICE_COL``.

    Range boundaries are sampled, so the result is checkpointed to keep them stable across reads.
    """
    return checkpoint(
        df.repartitionByRange(*order_by).withColumn(SLICE_COL, F.spark_partition_id())
    )


def with_preceding_max(
    sliced_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    value: Column,
    name: str,
) -> DataFrame:
    """Add the maximum ``value`` over the preceding rows of each key; null for its first row."""
    return with_preceding_maxima(sliced_df, keys, order_by, {name: value})


def with_preceding_maxima(
    sliced_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    values: Mapping[str, Column],
) -> DataFrame:
    """Add one column per entry in ``values`` with its maximum over the preceding rows of each key.

    ``sliced_df`` must have non-null keys and a ``SLICE_COL`` that is non-decreasing in each key's
    sort order, from :func:`with_range_slices` or from a coarser sort key, such as the day.
    """
    slice_keys = [*keys, SLICE_COL]
    carry_cols = {name: f"_carried_{name}" for name in values}
    slice_window = _preceding_rows_window(keys, [SLICE_COL])
    row_window = _preceding_rows_window(slice_keys, order_by)
    carry_df = (
        sliced_df.groupBy(*slice_keys)
        .agg(*(F.max(value).alias(name) for name, value in values.items()))
        .select(
            *slice_keys,
            *(F.max(n).over(slice_window).alias(carry_cols[n]) for n in values),
        )
        .dropna("all", subset=list(carry_cols.values()))
    )
    return (
        sliced_df.withColumns(
            {name: F.max(values[name]).over(row_window) for name in values}
        )
        .join(carry_df, slice_keys, "left")
        .withColumns({name: F.greatest(name, carry_cols[name]) for name in values})
        .drop(SLICE_COL, *carry_cols.values())
    )


def with_preceding_sum(
    df: DataFrame, order_by: Sequence[ColumnOrName], value: ColumnOrName, name: str
) -> DataFrame:
    """Add the sum of an integer ``value`` over all preceding rows; 0 for the first row."""
    sliced_df = with_range_slices(df, order_by)
    local_sum = F.zeroifnull(
        F.sum(value).over(_preceding_rows_window([SLICE_COL], order_by))
    )
    return sliced_df.withColumn(
        name, _slice_offset(sliced_df, F.sum(value)) + local_sum
    ).drop(SLICE_COL)


def with_row_index(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    keys: Sequence[str] = (),
    name: str = "position",
) -> DataFrame:
    """Add a consecutive zero-based row index, globally or within non-null ``keys``."""
    sort_cols = [*keys, *order_by]
    local_index = F.monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK)
    sliced_df = checkpoint(
        df.repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .withColumns({SLICE_COL: F.spark_partition_id(), name: local_index})
    )
    if not keys:
        offset = _slice_offset(sliced_df, F.count("*"))
        return sliced_df.withColumn(name, offset + F.col(name)).drop(SLICE_COL)
    slice_keys = [*keys, SLICE_COL]
    preceding_count = F.zeroifnull(
        F.sum(F.count("*")).over(_preceding_rows_window(keys, [SLICE_COL]))
    )
    offsets_df = sliced_df.groupBy(*slice_keys).agg(
        (preceding_count - F.min(name)).alias("_shift")
    )
    row_index = F.col(name) + F.col("_shift")
    return sliced_df.join(offsets_df, slice_keys).select(
        *df.columns, row_index.alias(name)
    )


def _preceding_rows_window(
    keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> WindowSpec:
    window = Window.partitionBy(*keys).orderBy(*order_by)
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _slice_offset(sliced_df: DataFrame, agg_expr: Column) -> Column:
    """Sum ``agg_expr`` over each row's preceding slices; collects one value per slice."""
    slice_totals = dict(sliced_df.groupBy(SLICE_COL).agg(agg_expr).collect())
    offsets = [0]
    for slice_id in range(max(slice_totals, default=0)):
        offsets.append(offsets[-1] + (slice_totals.get(slice_id) or 0))
    return F.lit(offsets).cast("array<bigint>")[F.col(SLICE_COL)]
