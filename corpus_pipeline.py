"""Turn raw documents into training tokens: filter, deduplicate, decontaminate and encode.

Every stage takes (spark, docs, sf_dir), where ``sf_dir`` is the input table directory, and
processes the full output of the previous stage. All stages but the last preserve their input
columns. Empty input yields empty output, and null text is treated as empty. Very long texts are
never truncated: each is processed by a single task, which needs up to about 40 times the text's
size in memory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from questmill.llm import queries
from questmill.llm.decontamination import drop_contaminated
from questmill.llm.quality import score_quality
from questmill.llm.simhash import drop_near_duplicates
from questmill.llm.steps import store
from questmill.llm.substring_dedup import remove_duplicate_substrings
from questmill.runtime.filesystem import FileSystem
from questmill.runtime.scratch import new_scratch_dir


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier. Without labels, none are dropped."""
    packed_df = docs.select("text", F.struct("*").alias("row"))
    scored_df = score_quality(packed_df, queries.fit_quality_classifier(docs, sf_dir))
    return scored_df.filter(F.col("score") >= queries.QUALITY_THRESHOLD).select("row.*")


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate group (the smallest id), plus all rows with a null id."""
    return drop_near_duplicates(
        docs, shingle_words=queries.SHINGLE_WORDS, max_distance=queries.MAX_BIT_DISTANCE
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that occur in an earlier document, and drop documents that lose every word.

    ``n_chars`` is recomputed where the text changes. Duplicate rows are not matched to each other.
    """
    metadata = F.struct("*").withField("text", F.lit("")).alias("row")
    deduped_df = remove_duplicate_substrings(
        docs.select("doc_id", "text", metadata), queries.MIN_REPEAT_WORDS
    )
    is_unchanged = F.col("n_removed") == 0
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        n_chars = F.when(is_unchanged, F.col("row.n_chars")).otherwise(F.length("text"))
        row = row.withField("n_chars", n_chars)
    filtered_df = deduped_df.filter(
        is_unchanged | (F.col("n_removed") < F.col("n_words"))
    )
    return filtered_df.select(row.alias("row")).select("row.*")


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop every row that contains a passage from a benchmark item."""
    benchmark_df = queries.read_table(spark, sf_dir, "benchmark")
    return drop_contaminated(docs, benchmark_df, queries.BENCHMARK_WINDOW_WORDS)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add each row's token ids and offsets, plus digests of the ids and of the decoded bytes."""
    return queries.tokenize(docs)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("simhash_near_dedup", keep_one_of_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("byte_level_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents, writing each output as Parquet to shared scratch storage.

    A stage's output is deleted once the next stage completes, so at most two exist at a time.
    """
    docs = queries.read_table(spark, sf_dir, "documents")
    previous_dir = None
    for name, stage in STAGES:
        output_dir = new_scratch_dir(spark, name)
        docs = store(stage(spark, docs, sf_dir), output_dir)
        if previous_dir:
            FileSystem(spark, previous_dir).discard(previous_dir)
        previous_dir = output_dir
    return docs
