"""A stateful per-key filter that accepts an event only if its level has increased enough.

Accepting only newer saves and deduplicating in-flight requests follow the same rule: in arrival
order, an event is accepted if its level exceeds the last accepted level by at least a given gap.
Spark's state store holds one small row per key. A micro-batch accesses only the keys it contains,
and neither updates state nor emits rows for a key whose events are all rejected.

All events for a key must be shuffled to one task. To limit skew, each partition first drops events
that cannot be accepted and packs the rest into rows of flat arrays. Even for a hot key, the task
then receives few rows and creates Python objects only for the events it emits.

An event's remaining columns, its *payload*, may be large. Payloads are therefore prefiltered,
packed and emitted in size-bounded chunks, and those of a hot key spill to a task-local temp file.
"""

from bisect import bisect_left
from collections.abc import Iterable, Iterator
from contextlib import closing
from dataclasses import dataclass
from tempfile import SpooledTemporaryFile

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructType

# For streams with large payloads: by default, Arrow batches hold up to 10,000 rows or 64 MB.
LARGE_PAYLOAD_SETTINGS = {
    "spark.sql.execution.arrow.maxRecordsPerBatch": "512",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(4 << 20),
}

_STATE_SCHEMA = "level bigint, passes bigint, payload string"
_ACCEPTED_SCHEMA = f"key string, arrival bigint, {_STATE_SCHEMA}, previous string"
# The numbers column holds each event's arrival, level and payload size.
_PACKED_EVENTS_SCHEMA = "key string, numbers binary, payloads binary"
_PREFILTER_BUFFER_BYTES = 8 << 20
_EVENTS_AT_ONCE, _BYTES_AT_ONCE = 4096, 1 << 20


@dataclass(frozen=True)
class Gate:
    """Accepts the first event per ``key``, then any whose ``level`` increased by at least ``gap``.

    ``key`` is a string column, ``arrival`` and ``level`` are integer columns, and none may be null.
    Rejected events leave the state unchanged, so duplicates are harmless. State never expires and
    no watermark is used, so the result does not depend on micro-batch boundaries.
    """

    key: str
    arrival: str
    level: str
    gap: int = 1

    def __post_init__(self):
        if self.gap < 1:
            raise ValueError("the gap must be at least 1")

    def passing(self, events: DataFrame) -> DataFrame:
        """Return a stream's accepted events, with their running count per key as ``passes``."""
        return self._run(events, last_only=False, remember=False).drop("previous")

    def last_passing(self, events: DataFrame) -> DataFrame:
        """Like :meth:`passing`, but return only the last accepted event per key and micro-batch."""
        return self._run(events, last_only=True, remember=False).drop("previous")

    def steps(self, events: DataFrame) -> DataFrame:
        """Like :meth:`passing`, but add the previous accepted event's payload as ``previous``.

        ``previous`` is null for a key's first event. The payload is kept in the state store.
        """
        return self._run(events, last_only=False, remember=True)

    def _run(self, events: DataFrame, last_only: bool, remember: bool) -> DataFrame:
        column_map = {"key": self.key, "arrival": self.arrival, "level": self.level}
        payload_schema = events.drop(*column_map.values()).schema
        output_columns = pd.Index(StructType.fromDDL(_ACCEPTED_SCHEMA).names)

        def process_group(
            key: tuple, parts: Iterable[pd.DataFrame], state: GroupState
        ) -> Iterator:
            with closing(EventBuffer(parts)) as buffer:
                for rows in _batch_accepted_rows(accept_events(key[0], buffer, state)):
                    yield pd.DataFrame(np.array(rows, object), columns=output_columns)

        def accept_events(
            key: str, buffer: EventBuffer, state: GroupState
        ) -> Iterator[tuple]:
            level, prev_count, prev_payload = state.getOption or (None, 0, None)
            order = np.argsort(buffer.arrivals)
            positions = np.fromiter(
                find_accepted_positions(buffer.levels[order], level, self.gap), np.int64
            )
            if not len(accepted := order[positions]):
                return
            last_level, last_payload = buffer.at(accepted[-1])[1:]
            state.update(
                (
                    last_level,
                    prev_count + len(accepted),
                    last_payload if remember else None,
                )
            )
            start = len(accepted) - 1 if last_only else 0
            for count, index in enumerate(accepted[start:], start + 1):
                arrival, level, payload = buffer.at(index)
                yield key, arrival, level, prev_count + count, payload, prev_payload
                prev_payload = payload if remember else None

        def prefilter_and_pack(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return map(parcels, prefilter_events(batches))

        # Serialize the payload as JSON so that pandas cannot alter its types or nulls.
        serialized = events.select(
            *column_map.values(), F.to_json(F.struct(*payload_schema.names))
        )
        serialized = serialized.toDF(*column_map, "payload")
        grouped = serialized.mapInArrow(
            prefilter_and_pack, _PACKED_EVENTS_SCHEMA
        ).groupBy("key")
        accepted_df = grouped.applyInPandasWithState(
            process_group,
            _ACCEPTED_SCHEMA,
            _STATE_SCHEMA,
            "update",
            GroupStateTimeout.NoTimeout,
        )
        parsed = accepted_df.withColumns(
            {c: F.from_json(c, payload_schema) for c in ("payload", "previous")}
        )
        restored_columns = (
            F.col(internal).alias(name) for internal, name in column_map.items()
        )
        return parsed.select(
            *restored_columns, "payload.*", "passes", "previous"
        ).select(*events.columns, "passes", "previous")


class EventBuffer:
    """Buffers one key's packed events: numeric fields in arrays, payloads in a spooled file."""

    def __init__(self, parts: Iterable[pd.DataFrame]):
        numbers = bytearray()
        self._payloads = SpooledTemporaryFile(_BYTES_AT_ONCE)
        for part in parts:
            for _, packed_numbers, packed_payloads in part.to_numpy():
                numbers += packed_numbers
                self._payloads.write(packed_payloads)
        self.arrivals, self.levels, self._sizes = (
            np.frombuffer(numbers, "<i8").reshape(-1, 3).T
        )
        self._ends = self._sizes.cumsum()

    def at(self, index: int) -> tuple[int, int, str]:
        """Return the arrival, level and payload of the event at ``index``."""
        self._payloads.seek(self._ends[index] - self._sizes[index])
        payload = self._payloads.read(self._sizes[index])
        return int(self.arrivals[index]), int(self.levels[index]), payload.decode()

    def close(self) -> None:
        """Close the temporary payload file."""
        self._payloads.close()


def parcels(events: pa.RecordBatch) -> pa.RecordBatch:
    """Pack each run of events with the same key into one row, splitting runs by count and size."""
    is_first = (
        np.diff(events["key"].dictionary_encode().indices.to_numpy(), prepend=-1) != 0
    )
    is_first[::_EVENTS_AT_ONCE] = True
    payloads = events["payload"].cast(pa.binary())
    sizes = pc.binary_length(payloads).to_numpy()
    offsets = sizes.cumsum() - sizes
    offsets_in_run = offsets - np.maximum.accumulate(offsets * is_first)
    is_first |= np.diff(offsets_in_run // _BYTES_AT_ONCE, prepend=0) > 0
    bounds = pa.array(np.append(np.flatnonzero(is_first), len(events)), pa.int32())
    numbers = np.column_stack([events["arrival"], events["level"], sizes])
    buffers = [None, pa.py_buffer(numbers.astype("<i8", copy=False))]
    numbers = pa.Array.from_buffers(pa.binary(3 * 8), len(events), buffers).cast(
        pa.binary()
    )
    runs = (
        pc.binary_join(pa.ListArray.from_arrays(bounds, c), b"")
        for c in (numbers, payloads)
    )
    return pa.record_batch(
        [events["key"].filter(is_first), *runs], ["key", "numbers", "payloads"]
    )


def find_accepted_positions(
    levels: np.ndarray, last_level: int | None, gap: int
) -> Iterator[int]:
    """Yield the positions of a key's levels accepted after ``last_level``, using binary search."""
    running_max = memoryview(np.maximum.accumulate(levels, dtype=np.int64))
    position = 0 if last_level is None else bisect_left(running_max, last_level + gap)
    while position < len(running_max):
        yield position
        position = bisect_left(running_max, running_max[position] + gap, position)


def prefilter_events(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Filter a partition before the shuffle to reduce skew from hot keys.

    Regardless of state, an event is rejected if an earlier event with the same key has an equal or
    higher level.
    """
    buffered, buffered_bytes = [], 0
    for batch in batches:
        buffered.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= _PREFILTER_BUFFER_BYTES:
            yield _keep_running_maxima(pa.concat_batches(buffered))
            buffered, buffered_bytes = [], 0
    if buffered:
        yield _keep_running_maxima(pa.concat_batches(buffered))


def _batch_accepted_rows(accepted_rows: Iterable[tuple]) -> Iterator[list[tuple]]:
    """Yield the accepted rows in batches bounded by row count and payload size."""
    rows, size = [], 0
    for row in accepted_rows:
        *_, payload, _ = row
        rows.append(row)
        size += len(payload)
        if len(rows) >= _EVENTS_AT_ONCE or size >= _BYTES_AT_ONCE:
            yield rows
            rows, size = [], 0
    if rows:
        yield rows


def _keep_running_maxima(events: pa.RecordBatch) -> pa.RecordBatch:
    keys = events["key"].dictionary_encode().indices.to_numpy().astype(np.int64)
    order = np.lexsort((events["arrival"].to_numpy(), keys))
    _, ranks = np.unique(events["level"].to_numpy(), return_inverse=True)
    # Offset each key's ranks above the previous key's, so one running maximum covers all keys.
    running_max = np.maximum.accumulate((keys * len(keys) + ranks)[order])
    return events.take(order[np.diff(running_max, prepend=-1) > 0])
