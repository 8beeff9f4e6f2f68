"""Scratch tables whose row count and in-memory size are measured during the write.

File size is a poor proxy for broadcast cost because strings and keys compress heavily. Observing
the write captures the uncompressed size without a second scan.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from questmill.runtime.scratch import materialize

MAX_BROADCAST_BYTES = 64 << 20

_BYTES_PER_VALUE = 16
_VARIABLE_LENGTH_TYPES = (ArrayType, BinaryType, MapType, StringType, StructType)


@dataclass(frozen=True)
class MeasuredDataFrame:
    """A materialized DataFrame with its row ``count`` and uncompressed ``size`` in bytes."""

    rows: DataFrame
    count: int
    size: int

    def is_small(self, max_bytes: int = MAX_BROADCAST_BYTES) -> bool:
        """Return whether the DataFrame can be broadcast; always false if broadcasts are disabled."""
        threshold = self.rows.sparkSession.conf.get(
            "spark.sql.autoBroadcastJoinThreshold"
        )
        return self.size <= max_bytes and not threshold.startswith("-")

    def strategy(self, max_bytes: int = MAX_BROADCAST_BYTES) -> str:
        """Return the join hint for this DataFrame.

        The hint also applies to any table with similarly sized rows for a subset of these rows.
        """
        return "broadcast" if self.is_small(max_bytes) else "merge"

    def hinted(self, max_bytes: int = MAX_BROADCAST_BYTES) -> DataFrame:
        """Return the DataFrame with a broadcast hint if small, otherwise a sort-merge join hint."""
        return self.rows.hint(self.strategy(max_bytes))


def materialize_and_measure(
    df: DataFrame, store: Callable[[DataFrame], DataFrame] = materialize
) -> MeasuredDataFrame:
    """Materialize and measure ``df`` using ``store``, which must run exactly one action on it."""
    observation = Observation()
    size = F.zeroifnull(F.sum(row_bytes(df))).alias("size")
    materialized = store(df.observe(observation, F.count("*").alias("count"), size))
    return MeasuredDataFrame(materialized, **observation.get)


def row_bytes(df: DataFrame) -> Column:
    """Estimate each row's in-memory size in bytes, including nested values."""
    quoted_names = {
        field.name: f"`{field.name.replace('`', '``')}`" for field in df.schema
    }
    return _estimate_struct_bytes(lambda name: df[quoted_names[name]], df.schema)


def _estimate_struct_bytes(
    get_field: Callable[[str], Column], schema: StructType
) -> Column:
    variable_length_fields = [
        field for field in schema if isinstance(field.dataType, _VARIABLE_LENGTH_TYPES)
    ]
    sizes = (
        _estimate_content_bytes(get_field(field.name), field.dataType)
        for field in variable_length_fields
    )
    return sum(sizes, F.lit(_BYTES_PER_VALUE * len(schema)).cast("bigint"))


def _estimate_content_bytes(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StructType):
        return _estimate_struct_bytes(value.getField, data_type)
    if isinstance(data_type, MapType):
        key_bytes = _estimate_content_bytes(
            F.map_keys(value), ArrayType(data_type.keyType)
        )
        return key_bytes + _estimate_content_bytes(
            F.map_values(value), ArrayType(data_type.valueType)
        )
    if not isinstance(data_type, ArrayType):
        return F.zeroifnull(F.octet_length(value))
    total_bytes = F.array_size(value).cast("bigint") * _BYTES_PER_VALUE
    element_type = data_type.elementType
    if isinstance(element_type, _VARIABLE_LENGTH_TYPES):
        total_bytes = F.aggregate(
            value,
            total_bytes,
            lambda acc, x: acc + _estimate_content_bytes(x, element_type),
        )
    return F.coalesce(total_bytes, F.lit(0))
