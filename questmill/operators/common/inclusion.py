"""Discover candidate foreign keys (inclusion dependencies) from overlapping column values.

All columns are compared at once. Each value is mapped to the set of columns that contain it, and
values with the same set are counted together. Only these counts are expanded into column pairs,
so after one shuffle of the distinct values, the cost depends on the schemas, not the row count.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from questmill.runtime.scratch import materialize

COLUMN_KEY = ["source", "table_name", "column_name"]


def unpivot_integer_columns(
    df: DataFrame, source: str, table_col: str, skip: Sequence[str] = ()
) -> DataFrame:
    """Unpivot integer columns to ``COLUMN_KEY`` and ``value``; ``table_col`` holds the table name."""
    integer_cols = [
        f.name for f in df.drop(*skip).schema if isinstance(f.dataType, IntegralType)
    ]
    cells = df.unpivot(table_col, integer_cols, "column_name", "value")
    return cells.select(F.lit(source), "*").toDF(*COLUMN_KEY, "value")


def find_column_overlaps(
    cells: DataFrame, is_searched: Column, is_target: Column
) -> DataFrame:
    """Pair each searched column with every other target column that shares values with it.

    Both predicates refer to the ``COLUMN_KEY`` columns. Only distinct values are counted.
    ``containment`` is the fraction of the column's values found in the target. ``rank`` orders
    targets by most matched values, breaking ties by fewest distinct values and then by name.
    """
    role_flags = is_searched.alias("is_searched"), is_target.alias("is_target")
    column_set = F.sort_array(F.collect_set(F.struct(*COLUMN_KEY, *role_flags))).alias(
        "holders"
    )
    column_set_counts = materialize(
        cells.groupBy("value").agg(column_set).groupBy("holders").count()
    )
    exploded = column_set_counts.withColumn("column", F.explode("holders"))
    cardinalities = exploded.groupBy("column").agg(
        F.sum("count").alias("distinct_values")
    )

    column, target = F.col("column"), F.col("target")
    targets = F.filter("holders", lambda other: other["is_target"] & (other != column))
    pairs = exploded.filter(column["is_searched"]).withColumn(
        "target", F.explode(targets)
    )
    match_counts = pairs.groupBy("column", "target").agg(
        F.sum("count").alias("matched_values")
    )
    rank_window = Window.partitionBy(column).orderBy(
        F.desc("matched_values"), "target_ids", target
    )
    return (
        match_counts.join(cardinalities, "column")
        .join(cardinalities.toDF("target", "target_ids"), "target")
        .select(
            *(column[name].alias(name) for name in COLUMN_KEY),
            target["source"].alias("target_source"),
            target["table_name"].alias("target_name"),
            "distinct_values",
            "target_ids",
            "matched_values",
            (F.col("matched_values") / F.col("distinct_values")).alias("containment"),
            F.row_number().over(rank_window).alias("rank"),
        )
    )
