"""Build a table's Merkle manifest: a root hash over all rows and an inclusion proof for each row.

Digests are lowercase hex SHA-256 strings, and parents hash that hex text. Each tree level is a
table of indexed nodes. It is self-joined on computed sibling indices, and the node in slot zero of
each sibling group (``run``) emits the parent. Proofs are then propagated down from the root, so the
long shared part is shuffled once per sibling group rather than per leaf. All work runs in the JVM.

Each node is shuffled once in the bottom-up pass and once in the top-down pass. The top levels are
narrow regardless of table size and are joined without a shuffle.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from questmill.functions.basics import ColumnOrName, as_column
from questmill.llm.batches import columns_except
from questmill.llm.steps import store, workspace
from questmill.operators.common.ordering import with_row_index

# The sibling digests to the left and right of a node at each level, from leaf to root.
PROOF_SCHEMA = "array<struct<before string, after string>>"

# A level is narrow if its nodes hold at most this many child digests in total (4 MB).
MAX_NARROW_DIGESTS = 1 << 16

_MANIFEST_COLUMNS = ["position", "subroot", "root", "proof"]


class _TreeLevel(NamedTuple):
    nodes: DataFrame
    is_narrow: bool


def leaf_digest(*fields: ColumnOrName) -> Column:
    """Hash a row, encoding each field as ``<UTF-8 byte length>:<text>``, or ``-`` if it is null.

    The encoding distinguishes null from empty and makes field boundaries unambiguous. A very long
    text is hashed in one piece, using about four times its size in memory.
    """
    texts = [as_column(field).cast("string") for field in fields]
    encoded = (
        F.concat(F.octet_length(text).cast("string"), F.lit(":"), text)
        for text in texts
    )
    return F.sha2(F.concat(*(F.coalesce(field, F.lit("-")) for field in encoded)), 256)


def build_manifest(
    leaves: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    arity: int = 2,
    max_narrow_digests: int = MAX_NARROW_DIGESTS,
) -> DataFrame:
    """Add ``position``, ``subroot``, ``root`` and ``proof`` columns to rows with a ``leaf`` digest.

    Each group gets its own tree over its sorted leaves. Every ``arity`` consecutive nodes are
    hashed into a parent, as is any shorter remainder, until one node is left. That node is the
    ``subroot``. The subroots are combined in group order to produce the ``root``.

    Nulls sort first and form their own group. Ties are broken by ``leaf``, and duplicate rows are
    separate leaves. Empty input gives empty output. Groups of any size are distributed across
    tasks, and ``max_narrow_digests`` does not affect the result. Other columns are carried through
    the sort, so drop wide ones first.
    """
    if arity < 2:
        raise ValueError("the arity must be at least 2")
    entries = leaves.select(
        _null_safe_key(F.lit(0), *group_by).alias("tree"),
        _null_safe_key(*order_by, "leaf", F.monotonically_increasing_id()).alias(
            "order"
        ),
        F.col("leaf").alias("digest"),
        F.struct(*columns_except(leaves, _MANIFEST_COLUMNS)).alias("row"),
    )
    with workspace(leaves.sparkSession) as scratch_dir:
        indexed_leaves = with_row_index(
            store(entries, scratch_dir), ["order"], ["tree"], "index"
        )
    *levels, group_roots = _build_levels(
        indexed_leaves.drop("order"), arity, max_narrow_digests
    )

    subroots = group_roots.nodes.selectExpr(
        "tree AS group", "0 AS tree", "digest", "run"
    )
    *upper_levels, root = _build_levels(
        with_row_index(subroots, ["group"], name="index"), arity, max_narrow_digests
    )
    root = root.nodes.withColumns(
        {"root": F.col("digest"), "proof": F.array().cast(PROOF_SCHEMA)}
    )
    group_root_cols = {
        "tree": F.col("group"),
        "index": F.lit(0),
        "subroot": F.col("digest"),
    }
    group_roots = _propagate_proofs(root, upper_levels, arity, ["root"]).withColumns(
        group_root_cols
    )
    leaf_proofs = _propagate_proofs(group_roots, levels, arity, ["subroot", "root"])
    return leaf_proofs.withColumnRenamed("index", "position").select(
        "row.*", *_MANIFEST_COLUMNS
    )


def compute_root_from_proof(leaf: ColumnOrName, proof: ColumnOrName) -> Column:
    """Recompute the root from a leaf and its inclusion proof; return null if either is null."""

    def hash_parent(node: Column, step: Column) -> Column:
        return F.sha2(F.concat(step["before"], node, step["after"]), 256)

    return F.aggregate(proof, as_column(leaf), hash_parent)


def audit_manifest(leaves: DataFrame, manifest: DataFrame, root: str) -> DataFrame:
    """Return each ``leaf`` whose table (``found``) and manifest (``proven``) counts differ.

    Only ``root`` is trusted: an entry counts if its proof verifies against it, and duplicate
    entries count once. A modified row appears twice, as an added leaf and a missing one. A null
    leaf never verifies. A row deleted along with its entry is only detected by rebuilding the
    manifest.
    """
    valid_entries = manifest.filter(compute_root_from_proof("leaf", "proof") == root)
    distinct_entries = valid_entries.select(
        "leaf", F.sha2(F.to_json("proof"), 256)
    ).distinct()
    actual_leaves = leaves.select("leaf", F.lit(True).alias("is_found"))
    return (
        actual_leaves.union(distinct_entries.select("leaf", F.lit(False)))
        .groupBy("leaf")
        .agg(
            F.count_if("is_found").alias("found"),
            F.count_if(~F.col("is_found")).alias("proven"),
        )
        .filter("found <> proven")
    )


def proof_digest(proof: ColumnOrName) -> Column:
    """Hash all sibling digests in a proof, level by level and left to right."""
    siblings = F.transform(proof, lambda step: F.concat(step["before"], step["after"]))
    return F.sha2(F.array_join(siblings, ""), 256)


def _null_safe_key(*fields: ColumnOrName) -> Column:
    """Build a struct key in which null fields compare equal and sort first."""
    return F.struct(
        *(as_column(field).alias(f"field_{n}") for n, field in enumerate(fields))
    )


def _build_levels(
    nodes: DataFrame, arity: int, max_narrow_digests: int
) -> list[_TreeLevel]:
    """Materialize the input level and at least one parent level, until each ``tree`` has one node."""
    levels = []
    metrics = [F.count("*").alias("count"), F.max("index").alias("last")]
    while True:
        nodes = store(nodes.observe(observation := Observation(), *metrics))
        levels.append(
            level := _TreeLevel(
                nodes, observation.get["count"] * arity <= max_narrow_digests
            )
        )
        if len(levels) > 1 and not observation.get["last"]:
            return levels
        nodes = _build_parent_level(
            nodes.coalesce(1) if level.is_narrow else nodes, arity
        )


def _build_parent_level(nodes: DataFrame, arity: int) -> DataFrame:
    """Build the parent level, with child digests in ``run``. Completed trees keep their root.

    Nodes in other slots are re-keyed to their sibling in slot zero, so the join co-locates siblings.
    """
    index = F.col("index")
    children = F.col("run")
    slot = F.col("index") % arity
    join_key = (index.bitwiseXOR(1) if arity == 2 else index - slot).alias("index")
    first_siblings = nodes.filter(slot == 0).select("tree", "index", "digest")
    other_siblings = nodes.filter(slot > 0).select(
        "tree", join_key, F.struct(slot, "digest").alias("node")
    )
    sibling_groups = (
        first_siblings.join(other_siblings.hint("merge"), ["tree", "index"], "left")
        .groupBy("tree", "index", "digest")
        .agg(
            F.concat(
                F.array("digest"), F.sort_array(F.collect_list("node")).digest
            ).alias("run")
        )
    )
    is_root = (index == 0) & (F.size(children) == 1)
    digest = F.when(is_root, F.col("digest")).otherwise(
        F.sha2(F.array_join(children, ""), 256)
    )
    return sibling_groups.select(
        "tree", _parent_index(arity).alias("index"), digest.alias("digest"), children
    )


def _propagate_proofs(
    proofs: DataFrame, levels: list[_TreeLevel], arity: int, inherited_cols: list[str]
) -> DataFrame:
    """Propagate proofs top-down, prepending each node's sibling digests to its parent's proof."""
    slot = (F.col("index") % arity).cast("int")
    siblings = F.col("siblings")
    step = F.struct(
        F.array_join(F.slice(siblings, 1, slot), "").alias("before"),
        F.array_join(F.slice(siblings, slot + 2, arity), "").alias("after"),
    )
    is_root = (F.col("index") == 0) & (F.size(siblings) == 1)
    proof = F.when(is_root, F.col("proof")).otherwise(F.array_prepend("proof", step))
    for nodes, is_narrow in reversed(levels):
        parents = proofs.selectExpr(
            "tree", "index AS parent", "run AS siblings", "proof", *inherited_cols
        )
        parents = parents.hint("broadcast" if is_narrow else "merge")
        children = nodes.withColumn("parent", _parent_index(arity))
        proofs = children.join(parents, ["tree", "parent"], "left").withColumn(
            "proof", proof
        )
    return proofs


def _parent_index(arity: int) -> Column:
    return F.expr(f"index div {arity:d}")
