"""Reshape groups of columns that share a prefix, such as one column per language."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def rename_prefix(
    df: DataFrame, old: str, new: str, only: Sequence[str] | None = None
) -> DataFrame:
    """Rename ``<old>_<suffix>`` to ``<new>_<suffix>`` for all suffixes, or those in ``only``."""
    suffixes = _get_column_suffixes(df, old) if only is None else only
    return df.withColumnsRenamed(
        {f"{old}_{suffix}": f"{new}_{suffix}" for suffix in suffixes}
    )


def nest_columns(df: DataFrame, prefix: str) -> DataFrame:
    """Nest the ``<prefix>_<suffix>`` columns in a ``<prefix>`` struct with one field per suffix."""
    column_to_field = {
        f"{prefix}_{suffix}": suffix for suffix in _get_column_suffixes(df, prefix)
    }
    struct_col = F.struct(
        *(F.col(column).alias(field) for column, field in column_to_field.items())
    )
    return df.withColumn(prefix, struct_col).drop(*column_to_field)


def unnest_column(df: DataFrame, name: str) -> DataFrame:
    """Flatten a struct into ``<name>_<field>`` columns; the inverse of :func:`nest_columns`."""
    fields = df.schema[name].dataType.names
    return df.withColumns(
        {f"{name}_{field}": F.col(name)[field] for field in fields}
    ).drop(name)


def _get_column_suffixes(df: DataFrame, prefix: str) -> list[str]:
    full_prefix = f"{prefix}_"
    return [
        column.removeprefix(full_prefix)
        for column in df.columns
        if column.startswith(full_prefix)
    ]
