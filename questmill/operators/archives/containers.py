"""Recursively expand nested containers into a table with one row per node.

Python only runs the codecs. Spark handles paths, hashes, formats and all aggregation.
"""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from questmill.functions.binary import byte_length, slice_bytes
from questmill.functions.formats import (
    CONTAINER_SIGNATURES,
    SIGNATURE_BYTES,
    Signature,
    detect_format,
)
from questmill.operators.archives.codecs import (
    DECODE_ERRORS,
    DECODERS,
    Decoder,
    decode_container,
)
from questmill.operators.archives.contents import Content, iter_blocks
from questmill.operators.common.iteration import expand_fully
from questmill.runtime.scratch import materialize
from questmill.runtime.tasks import flat_map_records

LEAF = "leaf"
OPENED = "opened"
DAMAGED = "damaged"
CHUNK = "chunk"
_DEFERRED = "deferred"

MAX_TASK_BYTES = 128 << 20
MAX_ROW_BYTES = 4 << 20
LEAF_CHUNK_BYTES = 64 << 10

_NODE_SCHEMA = """
    origin string, names array<string>, positions array<int>, method string, is_member boolean,
    state string, error string, size bigint, head binary, sha256 string, content binary,
    chunk_no bigint, around array<string>
"""


@dataclass(frozen=True)
class Unpacker:
    """Unpacks containers within a task. To support another format, add a signature and a decoder.

    A task recurses into a file until it has unpacked ``task_bytes``, then defers the remaining
    containers to another pass distributed across the cluster. Typical files therefore need a
    single pass. Depth is unlimited; a container identical to an ancestor is marked as damaged.

    Size is also unlimited. A container larger than ``task_bytes`` is streamed, and a leaf larger
    than ``row_bytes`` is emitted in chunks.
    """

    keep_content: bool = False
    signatures: Sequence[Signature] = CONTAINER_SIGNATURES
    decoders: Mapping[str, Decoder] = field(default_factory=DECODERS.copy)
    task_bytes: int = MAX_TASK_BYTES
    row_bytes: int = MAX_ROW_BYTES

    def walk(self, root: dict) -> Iterator[dict]:
        """Yield the nodes of one file in depth-first order.

        ``stack`` holds a member iterator per open container, and ``ancestors`` their digests in order.
        """
        root["content"] = Content.of(root["content"])
        unpacked_bytes, stack = 0, [iter([root])]
        ancestors = dict.fromkeys(root.pop("around", None) or [])
        while stack:
            node = next(stack[-1], None)
            if node is None:
                stack.pop()
                if stack:
                    ancestors.popitem()
                continue
            content = node.pop("content")
            node.update(size=content.size, head=content.head, sha256=content.sha256)
            unpacked_bytes += content.size
            fits_in_memory = content.size <= max(self.task_bytes, self.row_bytes)
            file_format = (
                None if node.get("is_plain") else self._format_of(content.head)
            )
            if file_format is None:
                yield from self._leaf(node, content)
            elif content.sha256 in ancestors:
                yield {
                    **node,
                    "state": DAMAGED,
                    "error": f"{file_format}: contains itself",
                }
            elif (
                node is not root and fits_in_memory and unpacked_bytes > self.task_bytes
            ):
                yield {
                    **node,
                    "state": _DEFERRED,
                    "content": content.read(),
                    "around": [*ancestors],
                }
            else:
                files = [content.held() if fits_in_memory else content]
                if (companion := node.get("companion")) is not None:
                    files.append(Content.of(companion))
                try:
                    remaining_bytes = self.task_bytes - unpacked_bytes
                    members = decode_container(
                        self.decoders[file_format], files, remaining_bytes
                    )
                except DECODE_ERRORS as error:
                    yield {**node, "state": DAMAGED, "error": f"{file_format}: {error}"}
                else:
                    yield {**node, "state": OPENED}
                    stack.append(self._children(node, file_format, members))
                    ancestors[content.sha256] = None

    def _leaf(self, node: dict, content: Content) -> Iterator[dict]:
        is_inline = self.keep_content and content.size <= self.row_bytes
        yield {**node, "state": LEAF, "content": content.read() if is_inline else None}
        if self.keep_content and not is_inline:
            leaf_key = {name: node[name] for name in ("origin", "positions", "sha256")}
            for chunk_no, chunk in enumerate(
                iter_blocks(content.open(), LEAF_CHUNK_BYTES)
            ):
                yield {
                    **leaf_key,
                    "state": CHUNK,
                    "chunk_no": chunk_no,
                    "content": chunk,
                }

    def _format_of(self, data: bytes) -> str | None:
        return next(
            (s.label for s in self.signatures if data.startswith(s.magic, s.offset)),
            None,
        )

    def _children(
        self, parent: dict, method: str, members: Iterable[dict]
    ) -> Iterator[dict]:
        for position, member in enumerate(members):
            name_parts = [member["name"]] if "name" in member else []
            yield {
                "origin": parent["origin"],
                "names": parent["names"] + name_parts,
                "positions": [*parent["positions"], position],
                "method": method,
                "is_member": bool(name_parts),
                "is_plain": member.get("is_plain"),
                "content": member["content"],
            }


def filter_containers(files: DataFrame, unpacker: Unpacker = Unpacker()) -> DataFrame:
    """Return the files that match a container signature, with ``path`` renamed to ``origin``."""
    is_container = detect_format("content", unpacker.signatures).isNotNull()
    return files.filter(is_container).select(F.col("path").alias("origin"), "content")


def expand_containers(files: DataFrame, unpacker: Unpacker = Unpacker()) -> DataFrame:
    """Return one node per input file (``origin``, ``content``) and one per file nested inside it.

    ``positions`` is the index path from the root file to the node, and ``names`` holds the member
    names along it. ``method`` is the parent container's format, and ``is_member`` is false if the
    parent is a wrapper; both are null for the root. ``state`` is ``LEAF``, ``OPENED`` or
    ``DAMAGED``; damaged nodes have an ``error`` and no children. Every node has its ``size``,
    ``sha256`` and leading bytes (``head``). Leaves may keep their ``content``, which for large
    leaves is emitted in separate ``CHUNK`` rows. A split archive's header row can supply its data
    file in ``companion``.
    """
    roots = files.select(
        *(name for name in files.columns if name in ("origin", "content", "companion")),
        F.array().cast("array<string>").alias("names"),
        F.array().cast("array<int>").alias("positions"),
    )
    expand_once = partial(flat_map_records, expand=unpacker.walk, schema=_NODE_SCHEMA)
    return expand_fully(roots, expand_once, F.col("state") == _DEFERRED).drop("around")


def get_leaf_chunks(nodes: DataFrame) -> DataFrame:
    """Return the numbered chunks of large leaves, each with its leaf's location and digest."""
    return nodes.filter(F.col("state") == CHUNK).select(
        F.col("origin").alias("root_path"), "positions", "sha256", "chunk_no", "content"
    )


def get_damaged_containers(nodes: DataFrame) -> DataFrame:
    """Return the containers that could not be fully read, with their location and error."""
    return nodes.filter(F.col("state") == DAMAGED).select(
        "origin",
        "positions",
        "names",
        detect_format("head").alias("format"),
        "size",
        "error",
    )


def count_leaves_by_format(files: DataFrame) -> DataFrame:
    """Count leaves and bytes per ``origin`` and format. A damaged container counts as one leaf.

    Plain files are classified by their magic bytes in the JVM; only containers are sent to Python.
    """
    is_container = detect_format("content", CONTAINER_SIGNATURES).isNotNull()
    classified = materialize(
        files.select(
            "origin",
            byte_length("content").alias("size"),
            slice_bytes("content", 0, SIGNATURE_BYTES).alias("head"),
            F.when(is_container, F.col("content")).alias("content"),
        )
    )
    plain_files = classified.filter(F.col("content").isNull()).withColumn(
        "state", F.lit(LEAF)
    )
    expanded = expand_containers(classified.filter(F.col("content").isNotNull()))
    nodes = expanded.unionByName(plain_files, allowMissingColumns=True)
    file_format = F.when(F.col("state") == DAMAGED, "DAMAGED").otherwise(
        F.coalesce(detect_format("head"), F.lit("UNKNOWN"))
    )
    return (
        nodes.filter(F.col("state") != OPENED)
        .groupBy("origin", file_format.alias("format"))
        .agg(F.count("*").alias("leaves"), F.sum("size").alias("total_bytes"))
    )
