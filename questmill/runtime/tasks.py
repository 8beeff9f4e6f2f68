"""Arrow-batched Python transforms for codecs and file operations with no Spark built-in."""

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

MAX_ROWS_PER_BATCH = 10_000
MAX_BYTES_PER_BATCH = 16 << 20


def flat_map_records(
    rows: DataFrame, expand: Callable[[dict], Iterable[dict]], schema: str
) -> DataFrame:
    """Flat-map each row to the records yielded by ``expand``. Missing keys become null.

    Output batches are bounded in size, regardless of how many records a single row produces.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for batch in batches:
            for row in batch.to_pylist():
                for record in expand(row):
                    buffer.append(record)
                    buffered_bytes += sum(
                        len(v) for v in record.values() if isinstance(v, bytes)
                    )
                    if (
                        len(buffer) >= MAX_ROWS_PER_BATCH
                        or buffered_bytes >= MAX_BYTES_PER_BATCH
                    ):
                        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                        buffer, buffered_bytes = [], 0
        if buffer:
            yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    return rows.mapInArrow(process_partition, schema)
