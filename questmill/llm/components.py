"""Connected components, by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from questmill.llm.steps import store, materialize_with_stats, workspace
from questmill.runtime.measured import MeasuredDataFrame

EDGE_SCHEMA = "node bigint, parent bigint"

_BATCHES_PER_MERGE = 100


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to the smallest node in its component, returned as ``parent``.

    The smallest node itself gets no row. Edges are undirected; self-loops and edges with a null
    endpoint are ignored. No step increases the edge count or collects a node's neighbours, and
    each step also merges components locally within bounded chunks of edges.
    """
    with workspace(edges.sparkSession) as scratch_dir:
        return store(connected_components_with_stats(edges, scratch_dir).rows)


def connected_components_with_stats(
    edges: DataFrame, scratch_dir: str
) -> MeasuredDataFrame:
    """Like ``connected_components``, but use the caller's workspace and include statistics."""
    edges = edges.filter("node <> parent").mapInArrow(_merge_edge_batches, EDGE_SCHEMA)
    materialized = materialize_with_stats(edges, scratch_dir)
    while materialized.count:
        updates = Observation()
        edges = _small_star(_large_star(materialized)).observe(
            updates, F.count_if("moved").alias("count")
        )
        materialized = materialize_with_stats(
            edges.mapInArrow(_merge_edge_batches, EDGE_SCHEMA), scratch_dir
        )
        if not updates.get["count"]:
            break
    return materialized


def to_star_edges(src: np.ndarray, dst: np.ndarray) -> pa.Table:
    """Return a minimal edge set that connects each node to the smallest node in its component."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    src, dst = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        is_unmerged = roots[src] != roots[dst]
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
    is_child = nodes[roots] != nodes
    return pa.table([nodes[is_child], nodes[roots[is_child]]], ["node", "parent"])


def _merge_edge_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    while chunk := list(islice(batches, _BATCHES_PER_MERGE)):
        edges = pa.Table.from_batches(chunk)
        yield from to_star_edges(
            edges["node"].to_numpy(), edges["parent"].to_numpy()
        ).to_batches()


def _large_star(edges: MeasuredDataFrame) -> DataFrame:
    """Repoint each edge to its parent's minimum parent, flagging changed edges as ``moved``.

    If the minimum parents are too large to broadcast, the join key is salted to avoid skew from
    high-degree nodes, and each node's minimum parent is looked up once per salt.
    """
    df, join_keys = edges.rows, ["parent"]
    min_parents = df.groupBy("node").agg(F.min("parent")).toDF("parent", "lowest")
    if not edges.is_small():
        num_salts = F.lit(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
        df = df.withColumn("salt", F.pmod(F.xxhash64("node"), num_salts))
        join_keys = ["parent", "salt"]
        min_parents = df.select(join_keys).distinct().join(min_parents, "parent")
    joined = df.join(min_parents.hint(edges.strategy()), join_keys, "left")
    return joined.selectExpr(
        "node", "coalesce(lowest, parent) parent", "lowest IS NOT NULL moved"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node, and all its other parents, to its minimum parent.

    Each merged chunk gives a node at most one parent, so the window partitions stay small.
    """
    min_parent = F.min("parent").over(Window.partitionBy("node"))
    grouped = edges.withColumn("lowest", min_parent).groupBy("node", "parent", "lowest")
    return grouped.agg(F.bool_or("moved").alias("moved")).selectExpr(
        "if(parent = lowest, node, parent) node",
        "lowest parent",
        "moved OR parent > lowest moved",
    )
