"""Tests for per-pack manifests and shuffle volume when unpacking."""

import os
import re

import pytest

from questmill.operators.archives.packs import PackData, with_payloads_pruned
from questmill.plans import packs
from questmill.sources.tables import Tables
from tests.support import get_latest_table_dir, get_shuffle_row_counts
from tests.tiny_game import table

INDEX_COLUMNS = "entry_id pack path_hash padded_size unpadded_size file_offset"


def test_long_pack_names_with_common_prefix_get_separate_manifests(
    spark, make_tables, out_dir
):
    index = table(INDEX_COLUMNS, *(("p" * 300 + suffix, 0, 0, 0, 0) for suffix in "12"))
    assert (
        packs.unpack_archives(spark, make_tables(pack_index=index), out_dir).count()
        == 2
    )
    manifests_dir = get_latest_table_dir(
        spark, f"{out_dir}/unpack_archives/packs", "manifests"
    )
    assert len(list(manifests_dir.glob("unit=*"))) == 2


def test_shuffles_only_chunks_referenced_by_selected_entries(spark, medium_dir):
    tables = Tables(spark, medium_dir)
    entry_df = (
        tables.pack_index.filter("padded_size BETWEEN 1 AND 4096")
        .orderBy("entry_id")
        .limit(1)
    )
    shuffle_counts = get_shuffle_row_counts(
        with_payloads_pruned(entry_df, PackData(tables.pack_chunks))
    )
    assert (
        1
        <= sum(
            count
            for columns, count in shuffle_counts
            if re.search(r"\bcontent#", columns)
        )
        <= 4
    )
    shuffle_counts = get_shuffle_row_counts(
        packs.conflicting_entries(spark, medium_dir)
    )
    max_shuffled_rows = max(
        count for columns, count in shuffle_counts if re.search(r"\bcontent#", columns)
    )
    assert max_shuffled_rows < tables.pack_chunks.count() / 2
