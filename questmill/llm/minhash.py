"""Near-duplicate detection with MinHash LSH, verified against the full shingle sets.

1. Each text is sketched, and identical shingle sets are deduplicated into a single *node*.
2. Nodes that share a band hash go into the same bucket, where those with matching signatures form
   a candidate *group*. Oversized buckets, such as those caused by shared boilerplate, are instead
   grouped by each node's rarest shingles (prefix filtering), which never separates a similar pair.
3. Each group is split into blocks, and tasks verify the edges within and between blocks, first on
   the signatures and then on the full shingle sets.
4. The large-star/small-star algorithm computes connected components from the verified edges.

No stage outputs all candidate pairs. Each task emits only the edges needed to connect its nodes.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from questmill.llm.batches import add_arrow_columns, rebatch_by_key
from questmill.llm.components import (
    EDGE_SCHEMA,
    connected_components_with_stats,
    to_star_edges,
)
from questmill.llm.hashing import is_run_start
from questmill.llm.sketches import SHINGLE_SET_SCHEMA, SKETCH_SCHEMA, MinHash
from questmill.llm.steps import document_key, store, materialize_with_stats, workspace
from questmill.operators.common.joins import balanced_join
from questmill.runtime.measured import MeasuredDataFrame

MAX_BUCKET_NODES = 64
BLOCK_NODES = 1000

# When sizing blocks, a text with more shingles than this counts as multiple nodes.
_SHINGLES_PER_NODE = 1000


def find_near_duplicates(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    max_bucket_nodes: int = MAX_BUCKET_NODES,
    block_nodes: int = BLOCK_NODES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    The component id is the smallest id reachable through edges between similar shingle sets, and
    that document is marked ``kept``. Null or empty texts have no shingles and match nothing. Rows
    with the same id are treated as one document, which can match on any of its texts. Rows with a
    null id are excluded from matching, get a null component and are kept. A very long text is
    processed whole by one task, which needs about 16 times its size in memory.
    ``max_bucket_nodes`` and ``block_nodes`` limit the work per task and do not affect the result.
    """
    texts = docs.select(document_key().alias("key"), "text")
    doc_id = F.col("node")
    with workspace(docs.sparkSession) as scratch:
        search = _NearDuplicateSearch(
            minhash, max_bucket_nodes, block_nodes * _SHINGLES_PER_NODE, scratch
        )
        sketches = add_arrow_columns(
            texts, ["text"], lambda: minhash.sketch, SKETCH_SCHEMA
        ).drop("text")
        sketches = store(sketches, scratch)
        nodes = store(_deduplicate_shingle_sets(sketches), scratch)
        doc_digests = sketches.selectExpr("key.id AS node", "n_shingles", "digest")
        duplicated_sets = nodes.filter("copies > 1").selectExpr(
            "digest", "key.id AS parent"
        )
        exact_edges = search.join(doc_digests, duplicated_sets, "digest").select(
            "node", "parent"
        )
        components = connected_components_with_stats(
            exact_edges.union(search.links(nodes, texts)), scratch
        )

        component_id = F.coalesce("parent", doc_id)
        columns = [
            doc_id.alias("doc_id"),
            "n_shingles",
            component_id.alias("component_id"),
        ]
        clustered = balanced_join(doc_digests, components, "node", "left")
        return store(
            clustered.select(*columns, doc_id.eqNullSafe(component_id).alias("kept"))
        )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return the rows that ``find_near_duplicates`` marks as kept, with all input columns."""
    duplicate_ids = materialize_with_stats(
        find_near_duplicates(docs, minhash).filter("NOT kept").select("doc_id")
    )
    has_id = F.col("doc_id").isNotNull()
    deduplicated = docs.filter(has_id).join(duplicate_ids.hinted(), "doc_id", "anti")
    return docs.filter(~has_id).unionByName(deduplicated)


@dataclass(frozen=True)
class _NearDuplicateSearch:
    """The stages of one near-duplicate search. Intermediate tables are written to ``scratch``."""

    minhash: MinHash
    max_bucket_nodes: int
    block_shingles: int
    scratch: str

    def join(self, rows: DataFrame, table: DataFrame, key: str) -> DataFrame:
        """Join ``rows``, which may be heavily skewed on ``key``, to a table with unique keys."""
        return balanced_join(rows, self._store(table), key)

    def links(self, nodes: DataFrame, texts: DataFrame) -> DataFrame:
        """Return edges between document ids that connect all similar shingle sets."""
        bucketed = self._store(self._placed(nodes))
        signatures = nodes.drop("digest", "copies", "bands").join(
            bucketed.hinted(), "node"
        )
        signature_groups = self._store(self._groups_by_signature(signatures))
        matched = signatures.filter("NOT is_crowded").join(
            signature_groups.hinted(), "node", "semi"
        )
        candidates = self._store(
            signatures.filter("is_crowded").union(matched).drop("buckets", "signature")
        )
        shingle_sets = store(self._full_sets(candidates, texts), self.scratch)

        members = signature_groups.rows.union(
            self._groups_by_rare_shingles(shingle_sets.filter("is_crowded"))
        )
        node_stats = candidates.hinted().select(
            "node", "key.id", "n_shingles", "company"
        )
        return self._confirm(
            self._store(members.distinct().join(node_stats, "node")), shingle_sets
        )

    def _store(self, rows: DataFrame) -> MeasuredDataFrame:
        return materialize_with_stats(rows, self.scratch)

    def _placed(self, nodes: DataFrame) -> DataFrame:
        """Return the LSH bucket assignments of each node that shares a band with another.

        ``company`` is the total size of the node's buckets, ``buckets`` lists those within the size
        limit, and ``is_crowded`` is true if any exceeds it. Near-duplicates collide in many bands,
        so bucket ids are derived from their members to deduplicate identical buckets.
        """
        node_bands = nodes.select("node", F.explode("bands").alias("band"))
        bucket_id = F.xxhash64(F.min("node"), F.bit_xor(F.xxhash64("node"))).alias(
            "bucket"
        )
        buckets = (
            node_bands.groupBy("band")
            .agg(bucket_id, F.count("*").alias("size"))
            .filter("size > 1")
        )
        is_oversized = F.col("size") > self.max_bucket_nodes
        return (
            self.join(node_bands, buckets, "band")
            .groupBy("node")
            .agg(
                F.sum("size").alias("company"),
                F.collect_set(F.when(~is_oversized, F.col("bucket"))).alias("buckets"),
                F.bool_or(is_oversized).alias("is_crowded"),
            )
        )

    def _groups_by_signature(self, signed: DataFrame) -> DataFrame:
        find_matching_pairs = self.minhash.agreeing_pairs

        def assign_groups(buckets: pa.Table) -> tuple[np.ndarray, np.ndarray]:
            children, roots = to_star_edges(*find_matching_pairs(buckets))
            return np.append(children, roots.unique()), np.append(roots, roots.unique())

        rows = signed.selectExpr(
            "explode(buckets) bucket", "node", "is_crowded", "signature"
        )
        return _links_by(rows, ["bucket"], assign_groups).toDF("node", "group")

    def _full_sets(self, candidates: MeasuredDataFrame, texts: DataFrame) -> DataFrame:
        """Re-read the candidate nodes' texts to compute their ``shingles`` and ``signature``."""
        candidate_texts = texts.join(candidates.hinted(), "key").dropDuplicates(
            ["node"]
        )
        build_shingle_set = self.minhash.full_set
        shingle_sets = add_arrow_columns(
            candidate_texts, ["text"], lambda: build_shingle_set, SHINGLE_SET_SCHEMA
        )
        return shingle_sets.select("node", "is_crowded", "signature", "shingles")

    def _groups_by_rare_shingles(self, shingle_sets: DataFrame) -> DataFrame:
        """Build candidate groups by prefix filtering, so that any two similar sets share a group.

        With shingles sorted rarest first, the first shingle that two similar sets share must be
        followed in both by the rest of their intersection. Each set therefore only joins the groups
        of its prefix shingles, and boilerplate outside the prefix generates no candidates. A
        shingle's group id is the smallest node containing it. Each group is then merged into the
        lowest group of any of its members, so that a cluster of near-duplicates is not compared
        once per edit.
        """
        node_shingles = shingle_sets.select(
            "node", F.size("shingles").alias("size"), F.explode("shingles")
        )
        counts = node_shingles.groupBy("col").agg(
            F.count("*").alias("n"), F.min("node").alias("holder")
        )
        shared_shingles = self.join(node_shingles, counts.filter("n > 1"), "col")
        group_ids = F.sort_array(F.collect_list(F.struct("n", "col", "holder")))[
            "holder"
        ]
        min_overlap = F.ceil(F.col("size").cast("bigint") * self.minhash.percent / 100)
        prefix = F.slice(
            group_ids,
            1,
            F.greatest(F.count("*") - min_overlap + 1, F.lit(0)).cast("int"),
        )
        prefixes = shared_shingles.groupBy("node", "size").agg(
            F.array_distinct(prefix).alias("holders")
        )
        members = prefixes.selectExpr(
            "node", "array_min(holders) lowest", "explode(holders) holder"
        )
        members = store(members, self.scratch)
        merged_group = F.when(F.count("*") > 1, F.min("lowest")).alias("group")
        group_mapping = members.groupBy("holder").agg(merged_group).dropna()
        return self.join(members, group_mapping, "holder").select("node", "group")

    def _confirm(
        self, members: MeasuredDataFrame, shingle_sets: DataFrame
    ) -> DataFrame:
        """Verify the candidates in each group and return the edges between similar sets.

        The first pass compares every block with its group's first block, which contains the *hub*:
        the node with the largest total bucket size (``company``). This fully resolves single-block
        groups and connects most of a large near-duplicate cluster in linear time. The second pass
        compares only the nodes still disconnected from the hub against the remaining members.
        """
        groups = members.rows.groupBy("group").agg(
            self._blocks(F.lit(True)).alias("blocks"),
            F.max(F.struct("company", "node", "id")).alias("hub"),
            F.min("n_shingles").alias("smallest"),
        )
        large_groups = self._store(groups.filter("blocks > 1"))
        is_hub = F.col("node").eqNullSafe(F.col("hub.node"))
        block = F.when(is_hub, 0).otherwise(_node_salt(F.col("blocks")))
        assignments = balanced_join(members.rows, large_groups, "group", "left").fillna(
            1, ["blocks"]
        )
        assignments = assignments.withColumns(
            {"block": block, "leading": F.lit(1), "is_apart": ~is_hub}
        )
        first_pass = self._compare_blocks(
            assignments.hint(members.strategy()), shingle_sets
        )
        if not large_groups.count:
            return first_pass
        first_pass = self._store(first_pass)
        remaining = self._within_reach(
            assignments.filter("block > 0"), shingle_sets, members.strategy()
        )
        hub_edges = first_pass.hinted().selectExpr(
            "node AS id", "parent AS hub", "true AS is_linked"
        )
        remaining = remaining.withColumn("hub", F.col("hub.id")).join(
            hub_edges, ["id", "hub"], "left"
        )
        columns = [
            "group",
            "node",
            "id",
            "n_shingles",
            F.isnull("is_linked").alias("is_apart"),
        ]
        remaining = self._store(remaining.select(columns).distinct())
        second_pass = self._compare_blocks(
            self._apart_first(remaining.rows).hint(remaining.strategy()), shingle_sets
        )
        return first_pass.rows.union(second_pass)

    def _within_reach(
        self, members: DataFrame, shingle_sets: DataFrame, join_hint: str
    ) -> DataFrame:
        """Prune members with too many unshared shingles to reach the similarity threshold."""
        member_sets = shingle_sets.join(
            members.select("group", "node").hint(join_hint), "node"
        )
        by_shingle = member_sets.select("group", "node", F.explode("shingles")).groupBy(
            "group", "col"
        )
        sole_node = F.when(F.count("*") == 1, F.min("node")).alias("node")
        unshared_counts = (
            by_shingle.agg(sole_node).dropna().groupBy("group", "node").count()
        )
        max_overlap = F.col("n_shingles") - F.zeroifnull("count")
        min_union = F.col("n_shingles") + F.greatest(
            F.col("smallest") - max_overlap, F.lit(0)
        )
        with_counts = members.join(
            unshared_counts.hint(join_hint), ["group", "node"], "left"
        )
        return with_counts.filter(100 * max_overlap >= self.minhash.percent * min_union)

    def _apart_first(self, members: DataFrame) -> DataFrame:
        """Assign members disconnected from the hub to ``leading`` blocks, the rest to later ones."""
        is_disconnected = F.col("is_apart")
        n_leading = F.col("leading")
        n_blocks = F.col("blocks")
        block_counts = members.groupBy("group").agg(
            self._blocks(is_disconnected).alias("leading"),
            (self._blocks(is_disconnected) + self._blocks(~is_disconnected)).alias(
                "blocks"
            ),
        )
        block = F.when(is_disconnected, _node_salt(n_leading)).otherwise(
            n_leading + _node_salt(n_blocks - n_leading)
        )
        return self.join(
            members, block_counts.filter(n_leading > 0), "group"
        ).withColumn("block", block)

    def _compare_blocks(self, members: DataFrame, shingle_sets: DataFrame) -> DataFrame:
        """Return the edges found in each tile.

        A tile pairs a ``leading`` block with itself or with a later block of the same group.
        """
        block = F.col("block")
        other_block = F.col("other")
        n_tiles = F.when(block < F.col("leading"), F.col("blocks")).otherwise(
            F.col("leading")
        )
        other_blocks = F.explode(F.sequence(F.lit(0), n_tiles - 1))
        replicated = shingle_sets.join(members, "node").withColumn(
            "other", other_blocks
        )
        tile = F.xxhash64(
            "group", F.least(block, other_block), F.greatest(block, other_block)
        ).alias("tile")
        side = F.sign(block - other_block).alias("side")
        connect = self.minhash.connect

        def find_edges(tiles: pa.Table) -> np.ndarray:
            offsets = [
                *np.flatnonzero(is_run_start(tiles["tile"].to_numpy())),
                len(tiles),
            ]
            return np.hstack(
                [connect(tiles[start:end]) for start, end in pairwise(offsets)]
            )

        rows = replicated.select(tile, side, "is_apart", "id", "signature", "shingles")
        return _links_by(rows, ["tile", "side", "is_apart"], find_edges)

    def _blocks(self, condition: Column) -> Column:
        """Return an aggregate for the number of blocks needed by members matching ``condition``."""
        weight = F.when(
            condition, F.greatest("n_shingles", F.lit(_SHINGLES_PER_NODE))
        ).otherwise(0)
        return F.ceil(F.sum(weight) / self.block_shingles)


def _deduplicate_shingle_sets(sketches: DataFrame) -> DataFrame:
    """Assign a ``node`` id to each distinct set, keeping its first document's sketch and ``key``."""
    valid_sketches = sketches.filter(
        F.col("key.id").isNotNull() & (F.col("n_shingles") > 0)
    )
    first_doc = F.min(F.struct("key", "n_shingles", "signature", "bands")).alias(
        "first"
    )
    distinct_sets = valid_sketches.groupBy("digest").agg(
        first_doc, F.count("*").alias("copies")
    )
    return distinct_sets.select(
        "digest", "copies", "first.*", F.monotonically_increasing_id().alias("node")
    )


def _links_by(rows: DataFrame, order: list[str], find: Callable) -> DataFrame:
    """Partition by ``order[0]``, sort by ``order`` and return the edges produced by ``find``."""

    def emit_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in rebatch_by_key(batches, order[0]):
            yield pa.record_batch(list(find(table)), ["node", "parent"])

    return (
        rows.repartition(order[0])
        .sortWithinPartitions(order)
        .mapInArrow(emit_edges, EDGE_SCHEMA)
    )


def _node_salt(n_salts: Column) -> Column:
    return F.pmod(F.xxhash64("node"), n_salts)
