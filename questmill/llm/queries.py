"""Jobs that run each operator on its full input table with production settings.

Every job takes a SparkSession and a directory containing these tables as ``<name>.parquet``:
``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality, toxic),
``benchmark`` (item_id, text), ``pages`` (page_id, url, html) and
``embeddings`` (vec_id, embedding).
"""

import math
import os
import string
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from questmill.llm import bpe, merkle, minhash
from questmill.llm.decontamination import find_contamination
from questmill.llm.html_extraction import extract_main_text
from questmill.llm.language_model import score_texts, train_ngram_model
from questmill.llm.quality import QualityModel, score_quality, train_quality_model
from questmill.llm.resampling import NgramFeaturizer, fit_importance_model, resample
from questmill.llm.simhash import near_duplicates
from questmill.llm.sketches import MinHash
from questmill.llm.substring_dedup import remove_duplicate_substrings
from questmill.llm.top_k import to_sparse_vector, top_k
from questmill.llm.toxicity import learn_lexicon, score_toxicity
from questmill.llm.url_filter import ALLOW, BLOCK, filter_urls, create_rules_df

TOXICITY_THRESHOLD = 0.7
QUALITY_THRESHOLD = 0.3
MIN_REPEAT_WORDS = 13
BENCHMARK_WINDOW_WORDS = 10
SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 2
MIN_SIMILARITY_PERCENT = 85
DRAWN_PERCENT = 10
DRAW_SEED = 2024
DRAWN_MIN_WORDS = 20
MANIFEST_ARITY = 8
NUM_NEIGHBOURS = 10
QUERY_ID_STEP = 100
QUANTISATION_STEPS = 1024
RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
URL_RULES = [
    (ALLOW, "org/"),
    (BLOCK, "example.org/es/"),
    (BLOCK, "example.org/en/1"),
    (ALLOW, "com/fr/"),
    (BLOCK, "com/de/"),
]

# Holdout split for each model: (number of folds, index of the fold excluded from training).
TOXICITY_FOLD = (3, 1)
QUALITY_FOLD = (5, 0)
LANGUAGE_MODEL_FOLD = (10, 0)
# The fold whose Merkle proofs are verified against tampered text.
TAMPERED_FOLD = (3, 0)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, using a lexicon trained on two thirds of the labels."""
    docs = _read_texts(spark, data_dir)
    lexicon = learn_lexicon(
        docs, _read_training_labels(spark, data_dir, "toxic", TOXICITY_FOLD)
    )
    scored = score_toxicity(docs, lexicon)
    return scored.select(
        *_prediction_columns(TOXICITY_FOLD, TOXICITY_THRESHOLD), "n_matches"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages that also occur in earlier documents, and hash the remaining words."""
    deduped = remove_duplicate_substrings(
        _read_texts(spark, data_dir), MIN_REPEAT_WORDS
    )
    text = F.trim(
        F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " ")
    )
    return deduped.select(
        "doc_id", "n_words", "n_removed", F.sha2(text, 256).alias("kept_sha256")
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a trigram model trained on 90% of the corpus."""
    docs = _read_texts(spark, data_dir).withColumn(
        "held_out", _is_held_out(LANGUAGE_MODEL_FOLD)
    )
    model = train_ngram_model(docs.filter(~F.col("held_out")))
    train_tokens = F.lit(model.n_tokens).cast("bigint").alias("train_tokens")
    base_columns = ["doc_id", "held_out", "n_tokens", "n_known", train_tokens]
    return score_texts(docs, model).select(
        *base_columns, "base_score", "score", "perplexity"
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 neighbours of every 100th embedding by quantised dot product."""
    is_finite = F.forall("embedding", lambda component: F.abs(component) < math.inf)
    quantised = F.transform(
        "embedding", lambda x: F.floor(x.cast("double") * QUANTISATION_STEPS)
    )
    vectors = read_table(spark, data_dir, "embeddings").filter(is_finite)
    vectors = vectors.select(
        F.col("vec_id").alias("id"), to_sparse_vector(quantised).alias("vector")
    )
    queries = vectors.filter(F.col("id") % QUERY_ID_STEP == 0)
    return top_k(queries, vectors, NUM_NEIGHBOURS, skip_own_id=True).withColumnRenamed(
        "id", "vec_id"
    )


def token_round_trips(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, and hash its token ids and decoded bytes."""
    tokenized = tokenize(_read_texts(spark, data_dir), tokenizer_dir)
    return tokenized.select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality, using a classifier trained on 80% of the labels."""
    docs = _read_texts(spark, data_dir)
    scored = score_quality(docs, fit_quality_classifier(docs, data_dir))
    return scored.select(*_prediction_columns(QUALITY_FOLD, QUALITY_THRESHOLD))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's contaminated word count and the benchmark items it overlaps."""
    items = read_table(spark, data_dir, "benchmark")
    item_ids_csv = F.array_join(
        F.array_sort(F.col("item_ids").cast("array<string>")), ","
    )
    return find_contamination(
        _read_texts(spark, data_dir), items, BENCHMARK_WINDOW_WORDS
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by URL rule, falling back to patterns mined from blocked URLs."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    verdicts = filter_urls(pages, create_rules_df(spark, URL_RULES))
    return verdicts.select(
        "page_id", "host", "path", "rule", "verdict", "mined_rule", "confidence"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text from each page's HTML."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    n_chars = F.length("text").cast("bigint").alias("n_chars")
    return extract_main_text(pages).select(
        "page_id", "url", "text", n_chars, "content_path"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate cluster."""
    clusters = near_duplicates(
        _read_texts(spark, data_dir), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return clusters.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def similar_document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents with at least 85% shingle Jaccard similarity, keeping one per cluster."""
    return minhash.find_near_duplicates(
        _read_texts(spark, data_dir), MinHash(SHINGLE_WORDS, MIN_SIMILARITY_PERCENT)
    )


def importance_draw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight each document by its unigram similarity to the benchmark, and sample 10%."""
    docs = _read_texts(spark, data_dir)
    target = read_table(spark, data_dir, "benchmark")
    model = fit_importance_model(docs, target, NgramFeaturizer(max_words=1))
    resampled = resample(docs, model, DRAWN_PERCENT, DRAW_SEED, DRAWN_MIN_WORDS)
    return resampled.select("doc_id", "n_features", "weight", "score", "rank")


def document_proofs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and verify each document's Merkle proof, with per-language subtrees under one root.

    For a third of the documents the proof is verified against the lower-cased text, so it must
    fail whenever that differs from the original.
    """

    def hash_leaf(text: Column | str) -> Column:
        return merkle.leaf_digest("doc_id", "source", "lang", "n_chars", text)

    lowercased = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    tampered = F.when(_is_held_out(TAMPERED_FOLD), hash_leaf(lowercased)).alias(
        "tampered"
    )
    docs = read_table(spark, data_dir, "documents")
    leaves = docs.select("doc_id", "lang", hash_leaf("text").alias("leaf"), tampered)
    manifest = merkle.build_manifest(leaves, ["lang"], ["doc_id"], MANIFEST_ARITY)
    proofs = manifest.select(
        *("doc_id", "leaf", "subroot", "root"),
        merkle.proof_digest("proof").alias("proof_sha256"),
        merkle.compute_root_from_proof(F.coalesce("tampered", "leaf"), "proof").alias(
            "folded_root"
        ),
    )
    return proofs.withColumn("verified", F.col("folded_root") == F.col("root"))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of the named Parquet table in ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def fit_quality_classifier(docs: DataFrame, data_dir: str) -> QualityModel:
    """Train the quality classifier on ``docs`` using the labels in ``data_dir``."""
    labels = _read_training_labels(docs.sparkSession, data_dir, "quality", QUALITY_FOLD)
    return train_quality_model(docs, labels)


def tokenize(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize each text and add SHA-256 digests of the token ids and the decoded bytes.

    BPE ranks are read from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``.
    """
    ranks = bpe.read_ranks(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / RANKS_FILE
    )
    digests = {
        "ids_sha256": F.sha2("packed_ids", 256),
        "decoded_sha256": F.sha2("decoded", 256),
    }
    encoded = bpe.encode(docs, ranks, round_trip=True)
    return encoded.withColumns(digests).drop("packed_ids", "decoded")


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _is_held_out(fold: tuple[int, int]) -> Column:
    n_folds, held_out_fold = fold
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds
        == held_out_fold
    )


def _read_training_labels(
    spark: SparkSession, data_dir: str, label_column: str, fold: tuple[int, int]
) -> DataFrame:
    labels = read_table(spark, data_dir, "labels").filter(~_is_held_out(fold))
    return labels.select("doc_id", F.col(label_column).alias("label"))


def _prediction_columns(fold: tuple[int, int], threshold: float) -> list[Column | str]:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return ["doc_id", _is_held_out(fold).alias("held_out"), "score", predicted]
