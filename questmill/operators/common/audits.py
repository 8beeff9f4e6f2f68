"""Data quality checks that apply to any table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    FloatType,
    IntegralType,
    NumericType,
    StructField,
)

from questmill.functions.basics import matching_names
from questmill.runtime.actions import run_concurrently


class AuditError(ValueError):
    """Raised when a data quality check fails and the job must stop."""


def compute_key_counts(df: DataFrame, key: str, by: Sequence[str] = ()) -> DataFrame:
    """Count rows and distinct, null and duplicate values of ``key``; null counts as one value."""
    value_counts = df.groupBy(*by, key).agg(F.count("*").alias("_rows"))
    counts = value_counts.groupBy(*by).agg(
        F.zeroifnull(F.sum("_rows")).alias("row_count"),
        F.count("*").alias("distinct_keys"),
        F.zeroifnull(F.sum(F.when(F.col(key).isNull(), F.col("_rows")))).alias(
            "null_keys"
        ),
        F.count_if(F.col("_rows") > 1).alias("repeated_keys"),
    )
    return counts.withColumn("is_unique", F.col("row_count") == F.col("distinct_keys"))


def require_same_row_count(
    input_df: DataFrame, output_df: DataFrame, label: str
) -> None:
    """Raise :class:`AuditError` if enriching a table changed its row count."""
    expected, actual = run_concurrently(
        input_df.sparkSession, input_df.count, output_df.count
    )
    if expected != actual:
        raise AuditError(f"{label} has {actual:,} rows, but its input has {expected:,}")


def find_mismatches(df: DataFrame, left_col: str, right_col: str) -> DataFrame:
    """Return rows where two numeric columns differ (null-safe), adding their ``difference``."""
    mismatches = df.filter(~F.col(left_col).eqNullSafe(F.col(right_col)))
    return mismatches.withColumn("difference", F.col(left_col) - F.col(right_col))


def find_matching_cells(df: DataFrame, columns: Sequence[str], text: str) -> DataFrame:
    """Return one row per cell in ``columns`` whose string value is ``text``, with ``column_name``.

    Floating-point columns are skipped because they have no canonical string representation.
    """
    conditions = {
        name: F.col(name).cast("string") == text
        for name in columns
        if not isinstance(df.schema[name].dataType, FloatType | DoubleType)
    }
    return df.withColumn("column_name", F.explode(matching_names(conditions)))


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's position, type, empty and distinct counts, minimum and maximum.

    Null, NaN and empty strings count as empty. All columns are profiled in one pass.
    """

    def build_cell(position: int, field: StructField) -> Column:
        is_integer = isinstance(field.dataType, IntegralType)
        is_numeric = isinstance(field.dataType, NumericType)
        column_type = "integer" if is_integer else "float" if is_numeric else "text"
        value = F.col(f"c{position}")
        typed_values = {
            "integer": value.try_cast("bigint"),
            "float": F.nanvl(value.try_cast("double"), F.lit(None)),
            "text": F.nullif(value.cast("string"), F.lit("")),
        }
        metadata = {
            "column_name": field.name,
            "position": position,
            "column_type": column_type,
        }
        return F.struct(
            *(F.lit(literal).alias(name) for name, literal in metadata.items()),
            *(
                F.when(F.lit(name == column_type), expr).alias(name)
                for name, expr in typed_values.items()
            ),
        )

    group_cols = ["column_name", "position", "column_type"]
    renamed = df.toDF(*(f"c{position}" for position in range(len(df.columns))))
    cells = renamed.select(
        F.inline(F.array(*(build_cell(*field) for field in enumerate(df.schema))))
    )
    numeric_value = F.coalesce("float", F.col("integer").cast("double"))
    is_empty = numeric_value.isNull() & F.isnull("text")
    value_counts = cells.groupBy(cells.columns).count()
    return value_counts.groupBy(group_cols).agg(
        F.sum("count").alias("records"),
        F.sum(F.when(is_empty, F.col("count")).otherwise(0)).alias("empty_cells"),
        F.count_if(~is_empty).alias("distinct_values"),
        F.min(numeric_value).alias("min_number"),
        F.max(numeric_value).alias("max_number"),
        F.min("text").alias("min_text"),
        F.max("text").alias("max_text"),
    )
