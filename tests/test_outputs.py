"""Tests that output commits are atomic and idempotent, and never delete the caller's files."""

from collections import Counter
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from questmill.runtime.actions import collect_metadata
from questmill.runtime.scratch import materialize, scratch_scope, get_shared_dir
from questmill.sources.file_store import FileStore
from questmill.sources.keyed_table import KeyedTable
from questmill.sources.ledger import Ledger
from questmill.sources.outputs import OutputFolder
from questmill.sources.work_log import MAX_BATCHES, WorkLog
from tests.support import assert_rows_equal, iter_plan_nodes, settings


@pytest.fixture
def output(spark, out_dir):
    return OutputFolder(spark, out_dir)


def test_failed_write_leaves_output_unchanged(spark, output):
    output.publish(a=spark.range(2), b=spark.range(3))
    Path(output.root, "a", "notes.txt").write_text("someone else's")
    paths_before = sorted(Path(output.root).rglob("*"))
    with pytest.raises(Exception, match="disk full"):
        output.publish(
            a=spark.range(9),
            b=spark.range(9).filter(F.raise_error("disk full").isNull()),
        )
    assert sorted(Path(output.root).rglob("*")) == paths_before
    assert OutputFolder(spark, output.root).read_latest("a", "id bigint").count() == 2


def test_uncommitted_data_from_interrupted_job_is_ignored(spark, output):
    with pytest.raises(KeyboardInterrupt), output.commit() as commit:
        spark.range(5).write.parquet(commit.folder("a"))
        raise KeyboardInterrupt
    restarted = OutputFolder(spark, output.root)
    restarted.publish("a/b - c", a=spark.range(2))
    assert restarted.read("a", "id bigint").count() == 2
    assert OutputFolder(spark, output.root).has("a/b - c")


def test_file_store_add_does_not_overwrite(spark, output):
    store = FileStore(output)
    schema = "path string, content binary"
    store.add(spark.createDataFrame([("a", b"")], schema))
    store.add(spark.createDataFrame([("a", b"new"), ("A", b"xy")], schema))
    assert_rows_equal(
        store.read().select("path", "size", "content"), [("a", 0, b""), ("A", 2, b"xy")]
    )


def test_latest_file_replacement_takes_precedence(spark, output):
    store = FileStore(output)
    schema = "path string, content binary"
    store.add(spark.createDataFrame([("a", b"added"), ("b", b"added")], schema))
    store.replace(spark.createDataFrame([("a", b"first"), ("c", b"first")], schema))
    store.replace(spark.createDataFrame([("a", b"second")], schema))
    input_df = spark.createDataFrame([(path, b"given") for path in "bcd"], schema)
    expected = [("a", b"second"), ("b", b"given"), ("c", b"first"), ("d", b"given")]
    assert_rows_equal(store.together_with(input_df).select("path", "content"), expected)


def test_single_key_reads_and_compacts_only_its_bucket(spark, output):
    table = KeyedTable(
        output, ["id"], "id bigint, value int", compact_after=2, buckets=5
    )
    table.upsert("all", spark.range(100).withColumn("value", F.lit(0)))
    key_df = spark.range(7, 8)
    for value in (1, 2):
        table = KeyedTable(
            output, ["id"], "id bigint, value int", compact_after=2, buckets=3
        )
        assert (
            len(
                {
                    Path(file).parent.name
                    for file in table.read(only=key_df).inputFiles()
                }
            )
            == 1
        )
        table.upsert(f"one-{value}", key_df.withColumn("value", F.lit(value)))
    compaction = output.commits[-1]
    assert compaction.label == "compacted"
    assert len(list(Path(compaction.folder("rows")).glob("bucket=*-of-5"))) == 1
    assert_rows_equal(table.read(), [(n, 2 if n == 7 else 0) for n in range(100)])


@pytest.mark.parametrize("buckets", [1, 3])
def test_upserts_replace_rows_and_details_across_compactions(spark, output, buckets):
    schema = "key int, value string"

    def open_table():
        reopened = OutputFolder(spark, output.root)
        return KeyedTable(reopened, ["key"], schema, {"parts": schema}, 2, buckets)

    def upsert(label, rows, parts):
        open_table().upsert(
            label,
            spark.createDataFrame(rows, schema),
            parts=spark.createDataFrame(parts, schema),
        )

    upsert(
        "one", [(1, "a"), (2, "b"), (3, "c")], [(1, "x"), (1, "y"), (2, "x"), (3, "x")]
    )
    upsert("two", [(1, None)], [])
    upsert("three", [(2, "B")], [(2, "z")])
    upsert("two", [(1, "again")], [(1, "again")])
    upsert("four", [(4, "d")], [(4, "x")])
    assert_rows_equal(open_table().read(), [(1, None), (2, "B"), (3, "c"), (4, "d")])
    assert_rows_equal(open_table().read_detail("parts"), [(2, "z"), (3, "x"), (4, "x")])
    assert_rows_equal(
        open_table().read(only=spark.createDataFrame([(2,), (2,), (9,)], "key int")),
        [(2, "B")],
    )
    assert open_table().changes().count() == 6
    bucket_dirs = {Path(file).parent for file in open_table().read().inputFiles()}
    assert max(Counter(bucket_dir.name for bucket_dir in bucket_dirs).values()) == 2


def test_ledger_accepts_late_ids_and_deduplicates(spark, output):
    def append(label, *ids):
        ledger = Ledger(OutputFolder(spark, output.root), "id", {"rows": "id bigint"})
        commit = ledger.append(
            label, rows=spark.createDataFrame([(n,) for n in ids], "id bigint")
        )
        return sorted(row.id for row in ledger.read("rows", commit).collect())

    assert append("a", -5, -3, -3) == [-5, -3]
    assert append("b") == []
    assert append("c", -3, 7) == [7]
    assert append("d", -5, -4, 7, 8) == [-4, 8]
    assert append("c", 99) == [7]


@pytest.mark.parametrize("threshold", ["10m", "-1"])
def test_ledger_sorts_only_rows_with_duplicate_ids(
    spark, output, monkeypatch, threshold
):
    ledger = Ledger(output, "id", {"rows": "id bigint, data binary"})
    publish = output.publish

    def append(label, *ids):
        """Append the IDs and return the largest output row count of any sort-based plan node."""
        row_counts = [0]

        def count_and_publish(label, rows):
            for node in iter_plan_nodes(rows):
                if node.nodeName() in ("SortAggregate", "SortMergeJoin"):
                    row_counts.append(node.metrics().apply("numOutputRows").value())
            return publish(label, rows=rows)

        monkeypatch.setattr(output, "publish", count_and_publish)
        df = spark.createDataFrame(
            [(n, b"wide") for n in ids], "id bigint, data binary"
        )
        with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
            ledger.append(label, rows=df)
        return max(row_counts)

    assert append("new", *range(100)) == 0
    assert append("overlapping", *range(50, 150)) == 0
    assert append("repeating", *range(140, 200), 140, 199, None, None) <= 4
    assert_rows_equal(ledger.read("rows"), [(n, b"wide") for n in [*range(200), None]])


def test_batches_cover_each_pending_unit_once(spark, output):
    log = WorkLog(output, "unit")
    units_df = spark.range(200).select(F.expr("string(id div 2)").alias("unit"))
    batches = log.pending_shares(units_df, units_per_share=3)
    assert len(batches) == MAX_BATCHES
    with log.finish(batches[0]):
        pass
    pending_rows = [
        row
        for batch in log.pending_shares(units_df, units_per_share=50)
        for row in batch.collect()
    ]
    assert_rows_equal(pending_rows + batches[0].collect(), units_df.distinct())


def test_scratch_tables_are_written_to_shared_dir(spark):
    shared_dir = get_shared_dir(spark).removeprefix("file:")
    assert (
        spark.conf.get("spark.checkpoint.dir", "").removeprefix("file:") in shared_dir
    )
    assert all(shared_dir in file for file in materialize(spark.range(3)).inputFiles())


def test_scratch_scope_removes_only_its_own_tables(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope(spark):
        scoped_file, *_ = materialize(spark.range(3)).inputFiles()
        assert Path(scoped_file.removeprefix("file:")).exists()
    assert not Path(scoped_file.removeprefix("file:")).exists()
    assert outer_df.count() == 3


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_collect_metadata_raises_instead_of_truncating(spark):
    assert len(collect_metadata(spark.range(3), "fields", limit=3)) == 3
    with pytest.raises(ValueError, match="at most 3 fields"):
        collect_metadata(spark.range(4), "fields", limit=3)
