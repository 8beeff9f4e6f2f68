"""Distributed key lookups in hash arrays too large for a single worker to memory-map in full.

Keys are shuffled by volume, so workers do not have to load every volume. Each *block* of rows
deduplicates its keys before requesting them, so hot keys do not cause skew.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from questmill.llm.batches import to_binary_array, flatten_bytes, lengths_to_offsets
from questmill.llm.hash_arrays import LookupRequest, ShardStore, group_by_volume
from questmill.llm.hashing import distinct, is_run_start

LOOKUP_REQUEST_SCHEMA = "block bigint, table string, volume bigint, width bigint, places binary, data binary"


def pack_lookup_requests(
    block_id: pa.Scalar, questions: Iterable[LookupRequest]
) -> pa.Table:
    """Pack the distinct keys into one ``LOOKUP_REQUEST_SCHEMA`` row per table and volume."""
    request_tables = []
    for request in questions:
        unique = distinct(request.keys)
        order, shard_indices, volumes, offsets = group_by_volume(
            request.shards[unique.firsts]
        )
        constants = {"block": block_id, "table": request.table, "width": request.width}
        columns = {
            name: pa.repeat(value, len(volumes)) for name, value in constants.items()
        }
        payload = {
            "places": to_binary_array(shard_indices, offsets),
            "data": to_binary_array(unique.keys[order], offsets),
        }
        request_tables.append(pa.table({**columns, "volume": volumes, **payload}))
    return pa.concat_tables(request_tables)


def answer_questions(questions: DataFrame, folder: str, spread: int) -> DataFrame:
    """Replace each row's keys with their looked-up values, using up to ``spread`` tasks per volume.

    All rows in a batch that target the same volume are resolved with a single lookup.
    """

    def resolve_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        shard_store = ShardStore(folder)
        for batch in batches:
            table_ids = batch["table"].dictionary_encode().indices.to_numpy()
            run_starts = np.flatnonzero(
                is_run_start(table_ids) | is_run_start(batch["volume"].to_numpy())
            )
            for start, end in pairwise([*run_starts.tolist(), len(batch)]):
                yield _resolve_lookups(batch[start:end], shard_store)

    partitioned = questions.repartition("table", "volume", F.col("block") % spread)
    return partitioned.sortWithinPartitions("table", "volume").mapInArrow(
        resolve_partition, LOOKUP_REQUEST_SCHEMA
    )


def unpack_answer(answers: pa.Table, question: LookupRequest) -> np.ndarray:
    """Unpack a block's lookup responses into the array ``ShardStore.answer`` would return."""
    unique = distinct(question.keys)
    responses = answers.filter(pc.field("table") == question.table).sort_by("volume")
    values = np.empty((len(unique.keys), question.width), np.int64)
    order = group_by_volume(question.shards[unique.firsts])[0]
    values[order] = (
        flatten_bytes(responses["data"])[0].view(np.int64).reshape(values.shape)
    )
    return values.T.take(unique.inverse, axis=1)


def _resolve_lookups(
    requests: pa.RecordBatch, shard_store: ShardStore
) -> pa.RecordBatch:
    table, volume_id, width = (
        requests[name][0].as_py() for name in ("table", "volume", "width")
    )
    keys = flatten_bytes(requests["data"])[0].view(np.uint64)
    shard_indices = flatten_bytes(requests["places"])[0]
    values = np.zeros((len(keys), width), np.int64)
    shard_store.volume(table, volume_id).look_up(
        keys, shard_indices, values.T, np.arange(len(keys))
    )
    offsets = (
        lengths_to_offsets(pc.binary_length(requests["places"]).to_numpy()) * width
    )
    responses = requests.drop_columns(["places", "data"])
    responses = responses.append_column("places", pa.nulls(len(requests), pa.binary()))
    return responses.append_column("data", to_binary_array(values.ravel(), offsets))
