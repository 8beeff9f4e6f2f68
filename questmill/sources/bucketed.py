"""Read and write hash-bucketed Parquet directories that can be joined without a shuffle.

Spark tracks bucketing metadata only in its catalog. Each directory is registered as an external
table just long enough to write it or plan a read, so no persistent metastore is required.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from questmill.runtime.filesystem import FileSystem


def write_bucketed(
    df: DataFrame, folder: str, keys: Sequence[str], num_buckets: int
) -> None:
    """Write ``df`` to a new directory, bucketed and sorted by ``keys``, one file per bucket."""
    spark = df.sparkSession
    writer = (
        df.repartition(num_buckets, *keys)
        .write.bucketBy(num_buckets, *keys)
        .sortBy(*keys)
    )
    with _temp_table_name(spark) as table_name:
        writer.saveAsTable(
            table_name, "parquet", path=FileSystem(spark, folder).qualify(folder)
        )


def read_bucketed(
    spark: SparkSession, folder: str, schema: str, keys: Sequence[str], num_buckets: int
) -> DataFrame:
    """Read the output of :func:`write_bucketed`. The keys and bucket count must match the write."""
    location = (
        FileSystem(spark, folder)
        .qualify(folder)
        .replace("\\", "\\\\")
        .replace("'", "\\'")
    )
    columns = ", ".join(keys)
    with _temp_table_name(spark) as table_name:
        spark.sql(f"""CREATE TABLE {table_name} ({schema}) USING parquet
                CLUSTERED BY ({columns}) SORTED BY ({columns}) INTO {num_buckets:d} BUCKETS
                LOCATION '{location}'""")
        return spark.table(table_name)


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit. External table files are preserved."""
    table_name = f"questmill_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
