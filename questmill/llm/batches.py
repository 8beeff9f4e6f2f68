"""Helpers for running NumPy code over Arrow batches in size-bounded chunks."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

CHUNK_SIZE = 1 << 20


def columns_except(df: DataFrame, excluded: Iterable[str]) -> list[Column]:
    """Return the columns of ``df`` that are not in ``excluded``, ignoring case."""
    excluded_lower = {name.lower() for name in excluded}
    names = [name for name in df.columns if name.lower() not in excluded_lower]
    return [F.col(f"`{name.replace('`', '``')}`") for name in names]


def add_arrow_columns(
    df: DataFrame,
    inputs: Sequence[Column | str],
    func_factory: Callable[[], Callable[..., Sequence]],
    schema: str,
    chunk_size: int = CHUNK_SIZE,
) -> DataFrame:
    """Add the columns in ``schema``, computed by an Arrow UDF that receives only ``inputs``.

    ``func_factory`` runs once per task and returns a function that takes one Arrow array per input
    and returns one array or list per new column. Each call receives about ``chunk_size`` bytes, or
    list elements, of the first input.
    """
    output_schema = StructType.fromDDL(schema)
    fields = list(to_arrow_type(output_schema))

    @F.arrow_udf(output_schema)
    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        func = func_factory()
        for batch in batches:
            columns = batch.flatten()
            for chunk in chunks(columns[0], chunk_size):
                results = zip(
                    func(*(column[chunk] for column in columns)), fields, strict=True
                )
                arrays = [pa.array(values, field.type) for values, field in results]
                yield pa.StructArray.from_arrays(arrays, fields=fields)

    # Wrap the UDF in a generator so a later filter on a new column cannot make Spark run it twice.
    new_columns = F.inline(F.array(compute(F.struct(*inputs))))
    return df.select(*columns_except(df, output_schema.names), new_columns)


def chunks(values: pa.Array, size: int = CHUNK_SIZE) -> list[slice]:
    """Return consecutive slices of about ``size`` bytes or elements, never splitting a value."""
    length_func = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    lengths = length_func(values).fill_null(0).to_numpy()
    starts = np.flatnonzero(
        np.diff(lengths_to_offsets(lengths)[:-1] // size, prepend=-1)
    ).tolist()
    return [slice(start, end) for start, end in zip(starts, [*starts[1:], len(values)])]


def rebatch_by_key(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Regroup batches sorted by an integer ``key`` so that no key is split across tables."""
    pending, pending_key = [], None
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        last_key_start = int(np.searchsorted(keys, keys[-1]))
        if last_key_start or (pending and pending_key != keys[0]):
            yield pa.Table.from_batches([*pending, batch[:last_key_start]])
            pending = []
        pending = [*pending, batch[last_key_start:]]
        pending_key = keys[-1]
    if pending:
        yield pa.Table.from_batches(pending)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to Arrow-style offsets: each start position, followed by the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def flatten_bytes(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and offsets of a string or binary array, treating nulls as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    if not len(values):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from the bytes of ``values``, split at the given element offsets."""
    buffers = [
        pa.py_buffer(offsets * values.itemsize),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    large_array = pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, [None, *buffers]
    )
    return large_array.cast(pa.binary())


def to_string_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a string array from UTF-8 bytes, split at the given offsets."""
    return to_binary_array(data, offsets).view(pa.string())


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build a list array from ``values``, split at the given offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
