"""Test save files whose total size exceeds the heap, without the recommended Spark settings."""

import json
import subprocess
import sys
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests import tiny_game
from tests.support import NOON
from tests.test_native_formats import sha256_hex
from tests.test_stream_state import build_raw_save

FILES = 700
BITMAP = b"\x80\0\x80".ljust(1 << 20, b"\0")

RUN_JOB_SCRIPT = """
import json, pkgutil, sys
from pyspark.sql import SparkSession

job, data_dir, out_dir = sys.argv[1:]
settings = {
    "spark.driver.memory": "700m",
    "spark.checkpoint.dir": f"{out_dir}/scratch",
    "spark.sql.shuffle.partitions": "2",
    "spark.ui.enabled": "false",
}
spark = SparkSession.builder.master("local[1]").config(map=settings).getOrCreate()
before = spark.conf.getAll
rows = pkgutil.resolve_name(job)(spark, data_dir, out_dir).collect()
assert spark.conf.getAll == before
print(json.dumps([row.asDict() for row in rows]))
"""


@pytest.fixture
def run_in_small_heap(make_tables, out_dir):
    """Return a function that runs a job by import path on synthetic files in a single row group."""
    data_dir = make_tables(**tiny_game.TABLES)
    contents = pa.chunked_array(
        [[build_raw_save(account, BITMAP)] for account in range(FILES)]
    )
    files = pa.table(
        {"file_id": range(FILES), "modified": [NOON] * FILES, "content": contents}
    )
    pq.write_table(files, f"{data_dir}/save_files.parquet", compression="zstd")

    def run(job: str) -> list[dict]:
        command = [sys.executable, "-c", RUN_JOB_SCRIPT, job, data_dir, out_dir]
        repo_root = Path(__file__).parent.parent
        result = subprocess.run(
            command, cwd=repo_root, capture_output=True, text=True, timeout=900
        )
        assert result.returncode == 0, result.stderr
        return sorted(
            json.loads(result.stdout.splitlines()[-1]), key=lambda row: row["file_id"]
        )

    return run


def test_watch_save_files_handles_input_larger_than_heap(run_in_small_heap):
    rows = run_in_small_heap("questmill.streaming.progress:watch_save_files")
    actual = [(row["account_id"], row["loads"], row["boss_ids"]) for row in rows]
    assert actual == [(str(account), 1, [5016]) for account in range(FILES)]


def test_parse_save_files_handles_input_larger_than_heap(run_in_small_heap):
    rows = run_in_small_heap("questmill.plans.native:parse_save_files")
    assert [row["account_id"] for row in rows] == [
        str(account) for account in range(FILES)
    ]
    assert {(row["flags_size"], row["flags_sha256"]) for row in rows} == {
        (1 << 20, sha256_hex(BITMAP))
    }
