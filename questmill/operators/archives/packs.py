"""Read archive packs: byte ranges indexed by path hash over data stored in fixed-size chunks.

Packs are never reassembled. Each entry is joined only to the chunks it overlaps, so the entries
of one large pack are distributed across the cluster.
"""

from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from questmill.functions.basics import (
    any_of,
    matching_names,
    trunc_div,
    coalesce_sentinel,
)
from questmill.functions.binary import byte_length, slice_bytes, concat_in_order
from questmill.functions.paths import relative_path
from questmill.operators.common.joins import (
    balanced_join,
    skew_join,
    prefilter_by_keys,
    get_pending_rows,
)
from questmill.operators.common.keyed import first_per_key
from questmill.operators.common.ordering import with_range_slices, with_preceding_max
from questmill.runtime.measured import MeasuredDataFrame, materialize_and_measure
from questmill.runtime.scratch import materialize

CHUNK_BYTES = 4096
REGION_CHUNKS = 4096
CHUNK_KEY = ["pack", "chunk_no"]

# Contiguous byte ranges present in a pack, with offsets relative to the start of their region.
RUN_SCHEMA = "pack string, region bigint, run_start bigint, run_end bigint"

# Maximum number of per-pack chunk ranges to push down to the Parquet reader.
_MAX_PUSHDOWN_RANGES = 100


@dataclass(frozen=True)
class PackData:
    """Pack ``chunks`` and, if available, the stored output of :func:`compute_readable_runs`."""

    chunks: DataFrame
    runs: DataFrame | None = None
    is_bucketed: bool = False

    @cached_property
    def capacities(self) -> MeasuredDataFrame:
        """Each pack's ``capacity``, an upper bound on readable entry size. Reads no content."""
        if self.runs is None:
            df = self.chunks
            capacity = F.count("*") * CHUNK_BYTES
        else:
            df = self.runs
            capacity = F.sum(F.col("run_end") - F.col("run_start"))
        return materialize_and_measure(
            df.groupBy("pack").agg(capacity.alias("capacity"))
        )


def resolve_paths(index: DataFrame, path_lookup: DataFrame) -> DataFrame:
    """Add each entry's ``path`` and its ``target`` in the unpacked tree; null if unknown."""
    return index.join(path_lookup, "path_hash", "left").withColumn(
        "target", relative_path("path")
    )


def with_payloads(entries: DataFrame, packs: PackData) -> DataFrame:
    """Add each distinct entry's ``payload``, including padding; null if any byte is missing.

    Bucketed chunks are read once, and only the slices extracted from them are shuffled.
    Unbucketed chunks are shuffled, and only entries that span multiple chunks are shuffled again.
    """
    slices = (
        _spans(entries, packs, CHUNK_BYTES)
        # Force a sort-merge join: chunks compress so well that Spark might otherwise broadcast them.
        .join(packs.chunks.hint("merge"), CHUNK_KEY, "left").withColumn(
            "piece", slice_bytes("content", F.col("span_start"), F.col("span_size"))
        )
    )
    concatenated_payload = concat_in_order("piece", "chunk_no").alias("payload")
    if packs.is_bucketed:
        payloads = slices.groupBy(*entries.columns).agg(concatenated_payload)
    else:
        is_split = F.col("span_size") < F.col("padded_size")
        single_chunk_payload = F.coalesce("piece", F.lit(b"")).alias("payload")
        unsplit = slices.filter(~is_split).select(
            *entries.columns, single_chunk_payload
        )
        payloads = unsplit.unionByName(
            slices.filter(is_split).groupBy(*entries.columns).agg(concatenated_payload)
        )
    is_complete = byte_length("payload") == F.col("padded_size")
    return payloads.withColumn("payload", F.when(is_complete, F.col("payload")))


def with_payloads_pruned(entries: DataFrame, packs: PackData) -> DataFrame:
    """Apply :func:`with_payloads` to a subset of the index, pruning unneeded chunks first."""
    entries = materialize(entries)
    first_chunk = trunc_div("file_offset", CHUNK_BYTES)
    last_chunk = first_chunk + trunc_div("padded_size", CHUNK_BYTES) + 1
    chunks = prune_chunks(
        packs.chunks, entries.groupBy("pack").agg(F.min(first_chunk), F.max(last_chunk))
    )
    required_keys = _spans(entries, replace(packs, chunks=chunks), CHUNK_BYTES).select(
        CHUNK_KEY
    )
    chunks = prefilter_by_keys(chunks, required_keys, entries.select("pack"))
    return with_payloads(entries, replace(packs, chunks=chunks))


def prune_chunks(chunks: DataFrame, ranges: DataFrame) -> DataFrame:
    """Push ``ranges`` of (pack, first chunk, last chunk) down to the chunk scan as a filter.

    With too many packs, only the minimum and maximum pack names are used. This reduces I/O but is
    not an exact filter.
    """
    pack = F.col("pack")
    collected_ranges = ranges.take(_MAX_PUSHDOWN_RANGES + 1)
    if len(collected_ranges) > _MAX_PUSHDOWN_RANGES:
        return chunks.filter(
            pack.between(*ranges.agg(F.min(pack), F.max(pack)).first())
        )
    predicates = [
        (pack == name) & F.col("chunk_no").between(first, last)
        for name, first, last in collected_ranges
    ]
    return chunks.filter(any_of([F.lit(False), *predicates]))


def compute_readable_runs(chunks: DataFrame) -> DataFrame:
    """Merge adjacent chunks into contiguous byte ranges, following ``RUN_SCHEMA``.

    An intact pack has one row per 16 MiB region, and each gap adds a row. Runs never cross region
    boundaries, which bounds the group size and provides a join key for interval joins.
    """
    start = F.col("chunk_no") % REGION_CHUNKS * CHUNK_BYTES
    region = trunc_div("chunk_no", REGION_CHUNKS)
    spans = chunks.select("pack", region, start, start + byte_length("content"))
    spans = spans.toDF("pack", "region", "start", "end").filter("start < end")
    starts, ends = (F.sort_array(F.collect_list(name)) for name in ("start", "end"))
    bounds = F.arrays_zip(F.array_except(starts, ends), F.array_except(ends, starts))
    regions = spans.groupBy("pack", "region").agg(bounds.alias("runs"))
    return regions.select(
        "pack", "region", F.inline("runs").alias("run_start", "run_end")
    )


def unpadded_payload() -> Column:
    """Strip the padding from an entry's payload if the index records its unpadded size."""
    size = F.least(coalesce_sentinel("unpadded_size", 0), byte_length("payload"))
    return slice_bytes("payload", 0, size)


def with_readability(entries: DataFrame, packs: PackData) -> DataFrame:
    """Add ``is_readable``: whether all of an entry's bytes exist. Stored runs avoid a chunk scan."""
    runs = compute_readable_runs(packs.chunks) if packs.runs is None else packs.runs
    run_contains_span = F.expr("""pack = run_pack AND chunk_no = region
           AND run_start <= span_start AND span_start + span_size <= run_end""")
    spans = _spans(entries, packs, REGION_CHUNKS * CHUNK_BYTES)
    spans = spans.join(
        runs.withColumnRenamed("pack", "run_pack"), run_contains_span, "left"
    )
    readable_bytes = F.zeroifnull(
        F.sum(F.when(F.col("run_pack").isNotNull(), F.col("span_size")))
    )
    return spans.groupBy(*entries.columns).agg(
        (readable_bytes == F.col("padded_size")).alias("is_readable")
    )


def verify_checksums(index: DataFrame, packs: PackData) -> DataFrame:
    """Compute each entry's SHA-256 and compare it with the checksum in the index."""
    entries = index.select("entry_id", "pack", "file_offset", "padded_size", "checksum")
    computed = F.col("computed_sha256")
    status = (
        F.when(computed.isNull(), "unreadable")
        .when(F.col("checksum").isNull(), "unchecked")
        .when(F.upper("checksum") == computed, "ok")
        .otherwise("mismatch")
    )
    return (
        with_payloads(entries, packs)
        .withColumn("computed_sha256", F.upper(F.sha2("payload", 256)))
        .select("entry_id", "pack", "computed_sha256", status.alias("status"))
    )


def get_pending_targets(entries: DataFrame, stored_files: DataFrame) -> DataFrame:
    """Return the first entry and ``entries`` count of each target not yet in ``stored_files``."""
    resolved = entries.filter(F.col("target").isNotNull())
    first_entries = first_per_key(
        resolved, ["target"], ["entry_id"], count_as="entries"
    )
    return get_pending_rows(
        first_entries, stored_files.select(F.col("path").alias("target")), ["target"]
    )


def find_conflicting_targets(entries: DataFrame, packs: PackData) -> DataFrame:
    """Return targets whose readable entries differ in content, with the entry that is unpacked.

    Payloads are extracted only for entries with a duplicate target.
    """
    resolved = entries.filter(F.col("target").isNotNull()).drop(
        "path", "path_hash", "checksum"
    )
    duplicate_targets = resolved.groupBy("target").count().filter(F.col("count") > 1)
    candidates = with_payloads_pruned(
        skew_join(resolved, duplicate_targets, "target", "left_semi"), packs
    )
    return (
        candidates.select(
            "target",
            "entry_id",
            "pack",
            F.sha2(unpadded_payload(), 256).alias("sha256"),
        )
        .filter(F.col("sha256").isNotNull())
        .groupBy("target")
        .agg(
            F.count("*").alias("entries"),
            F.count_distinct("sha256").alias("contents"),
            F.min("entry_id").alias("entry_id"),
            F.min_by("pack", "entry_id").alias("pack"),
        )
        .filter(F.col("contents") > 1)
    )


def build_manifest(entries: DataFrame, stored_files: DataFrame) -> DataFrame:
    """Build one manifest row per entry, with the size and hash of the file stored at its target."""
    file_metadata = stored_files.select(
        F.col("path").alias("target"),
        F.col("size").alias("on_disk_size"),
        F.upper("sha256").alias("stored_sha256"),
    )
    return entries.join(file_metadata, "target", "left").select(
        "entry_id",
        "pack",
        "path",
        F.col("padded_size").alias("size"),
        coalesce_sentinel("unpadded_size", 0).alias("actual_size"),
        "on_disk_size",
        "checksum",
        "path_hash",
        "file_offset",
        "stored_sha256",
    )


def find_entry_problems(entries: DataFrame) -> DataFrame:
    """Return one row per entry and reason it cannot be unpacked.

    ``entries`` must come from :func:`with_readability`.
    """
    conditions = {
        "unknown_hash": F.col("path").isNull(),
        "unreadable": ~F.col("is_readable"),
    }
    problem = F.explode(matching_names(conditions)).alias("problem")
    return entries.select("entry_id", problem, "pack", "path_hash", "path")


def get_written_entries(
    manifest: DataFrame, problems: DataFrame, written_files: DataFrame
) -> DataFrame:
    """Return the source ``pack`` and ``entry_id`` of each ``path`` in ``written_files``."""
    entries = manifest.select(relative_path("path").alias("path"), "pack", "entry_id")
    valid_entries = get_pending_rows(
        entries.join(written_files, "path", "semi"), problems, ["entry_id"]
    )
    return first_per_key(valid_entries, ["path"], ["entry_id"])


def summarize_packs(entries: DataFrame) -> DataFrame:
    """Aggregate size, padding and path resolution statistics per pack."""
    is_unknown = F.col("path").isNull()
    padding = F.col("padded_size") - coalesce_sentinel("unpadded_size", 0)
    return entries.groupBy("pack").agg(
        F.count("*").alias("entries"),
        F.sum("padded_size").alias("total_bytes"),
        F.count("path").alias("named_entries"),
        F.count_distinct(F.when(is_unknown, F.col("path_hash"))).alias(
            "unknown_hashes"
        ),
        F.zeroifnull(F.sum(F.when(is_unknown, F.col("padded_size")))).alias(
            "unknown_bytes"
        ),
        F.zeroifnull(F.sum(padding)).alias("padding_bytes"),
    )


def find_layout_issues(index: DataFrame) -> DataFrame:
    """Find gaps and overlaps between each entry and the maximum preceding end offset in its pack."""
    start = F.col("file_offset")
    end = F.col("end")
    prev_max_end = F.col("reach")
    ranges = index.filter(F.col("padded_size") > 0).select(
        "entry_id", "pack", "file_offset", (start + F.col("padded_size")).alias("end")
    )
    order_by = ["file_offset", "entry_id"]
    with_max_end = with_preceding_max(
        with_range_slices(ranges, ["pack", *order_by]), ["pack"], order_by, end, "reach"
    )
    return with_max_end.filter(start != prev_max_end).select(
        "entry_id",
        "pack",
        "file_offset",
        F.when(start > prev_max_end, "gap").otherwise("overlap").alias("issue"),
        F.abs(F.least(prev_max_end, end) - start).alias("bytes"),
    )


def _spans(entries: DataFrame, packs: PackData, chunk_bytes: int) -> DataFrame:
    """Explode each entry into one row per overlapping chunk, with its byte range in that chunk.

    An entry that is empty or larger than its pack yields one row with a null ``chunk_no``.
    """
    size = F.col("padded_size")
    offset_in_chunk = F.col("file_offset") % chunk_bytes
    steps = F.when(
        size.between(1, F.col("capacity")),
        F.sequence(F.lit(0), trunc_div(offset_in_chunk + size - 1, chunk_bytes)),
    )
    step = F.col("step")
    span_start = F.when(step == 0, offset_in_chunk).otherwise(0)
    span_end = F.least(offset_in_chunk + size - step * chunk_bytes, F.lit(chunk_bytes))
    return (
        balanced_join(entries, packs.capacities, "pack", "left")
        .withColumn("step", F.explode_outer(steps))
        .select(
            *entries.columns,
            (trunc_div("file_offset", chunk_bytes) + step).alias("chunk_no"),
            span_start.alias("span_start"),
            (span_end - span_start).alias("span_size"),
        )
    )
