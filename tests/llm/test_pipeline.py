"""Test the corpus pipeline on synthetic low-quality, duplicate, overlapping and contaminated documents."""

import hashlib
import random
import re

import pytest
from pyspark.sql import DataFrameWriter

import corpus_pipeline
from questmill.runtime.filesystem import FileSystem
from questmill.runtime.scratch import get_shared_dir
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    SCHEMAS,
    create_df,
    generate_text,
    write_corpus,
)
from tests.support import assert_rows_equal


def test_applies_all_stages_and_preserves_clean_documents(spark, tmp_path):
    rng = random.Random(1)
    clean_texts = {n: generate_text(rng, 300) for n in range(60)}
    low_quality_texts = {
        n: " | ".join(generate_text(rng, 90).split()) for n in range(100, 125)
    }
    unique_text = f"{generate_text(rng, 300)} end"
    benchmark_text = generate_text(rng, 20)
    passage = " ".join(clean_texts[1].split()[9:70])
    texts = (
        clean_texts
        | low_quality_texts
        | {
            200: clean_texts[0],
            201: clean_texts[2].capitalize(),
            202: f"{unique_text} {passage}",
        }
    )
    texts |= {203: f"{generate_text(rng, 200)} {benchmark_text}", 204: passage}
    data_dir = write_corpus(
        tmp_path,
        documents=[(n, text, "xx", "made-up", len(text)) for n, text in texts.items()],
        labels=[(n, int(n in clean_texts)) for n in (*range(10, 60), *range(105, 125))],
        benchmark=[(1, benchmark_text)],
    )
    rows = corpus_pipeline.run(spark, data_dir).collect()
    shared_dir = get_shared_dir(spark)
    materialized_names = {
        name.rpartition("-")[0]
        for name in FileSystem(spark, shared_dir).list_names(shared_dir)
    }
    assert materialized_names & dict(corpus_pipeline.STAGES).keys() == {
        "byte_level_bpe"
    }
    assert sorted(row[:2] for row in rows) == [
        *clean_texts.items(),
        (202, f"{unique_text} "),
    ]
    for row in rows:
        assert row.decoded_sha256 == hashlib.sha256(row.text.encode()).hexdigest()
        assert row.n_chars == len(row.text) == row.token_ends[row.n_tokens - 1]


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_cases_conflicting_columns_and_empty_input(
    spark, tmp_path, name, stage
):
    extra_columns = (
        "score row key n_words n_removed fingerprint component_id label place".split()
    )
    schema = ", ".join(
        [SCHEMAS["documents"], *(f"{column} string" for column in extra_columns)]
    )
    docs = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(random.Random(1), 100_000)]),
        (3, "One"),
        (None, None),
    ]
    rows = [(*doc, None, None, None, *extra_columns) for doc in docs]
    docs_df = create_df(spark, rows, schema)
    data_dir = write_corpus(tmp_path)
    result_df = stage(spark, docs_df, data_dir)
    empty_result_df = stage(spark, docs_df.limit(0), data_dir)
    assert (
        empty_result_df.collect() == [] and empty_result_df.dtypes == result_df.dtypes
    )
    assert result_df.dtypes == docs_df.dtypes or stage is corpus_pipeline.STAGES[-1][1]
    # SimHash treats texts with no words as duplicates, and the input has one duplicate row.
    expected = [rows[0], *rows[4:]] if name == "simhash_near_dedup" else rows
    assert_rows_equal(result_df.select(docs_df.columns), expected)


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_task_uses_at_most_one_python_worker(
    spark, tmp_path, monkeypatch, name, stage
):
    """Check for a second Python worker, which would stay alive and hold memory in all later stages."""
    worker_counts = []
    original_write = DataFrameWriter.parquet

    def count_workers(node) -> int:
        child_counts = [
            count_workers(node.children().apply(n))
            for n in range(node.children().size())
        ]
        uses_python = bool(re.search("Python|InArrow|InPandas", node.nodeName()))
        worker_counts.append(
            uses_python
            + (max(child_counts) if node.nodeName() == "Union" else sum(child_counts))
        )
        return 0 if node.nodeName().endswith("Exchange") else worker_counts[-1]

    def count_and_write(writer, *args, **options):
        plan = writer._df._jdf.queryExecution().executedPlan()
        count_workers(
            plan.executedPlan() if plan.nodeName() == "AdaptiveSparkPlan" else plan
        )
        original_write(writer, *args, **options)

    rows = [
        (n, generate_text(random.Random(n % 5), 100), "xx", "made-up", 0)
        for n in range(10)
    ]
    data_dir = write_corpus(
        tmp_path, labels=[(1, 0), (2, 1)], benchmark=[(1, rows[0][1])]
    )
    monkeypatch.setattr(DataFrameWriter, "parquet", count_and_write)
    result_df = stage(spark, create_df(spark, rows, SCHEMAS["documents"]), data_dir)
    result_df.write.parquet(str(tmp_path / name))
    assert max(worker_counts) == 1
