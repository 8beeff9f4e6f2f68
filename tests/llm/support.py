"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
import string
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.support import assert_rows_equal, write_rows

DOCS_SCHEMA = "doc_id bigint, text string"
LABELS_SCHEMA = "doc_id bigint, label int"
SCHEMAS = {
    "documents": f"{DOCS_SCHEMA}, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<float>",
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "One",
    "Élan\xa0ÉLAN İ \0 😀",
    "x" * 70 + "a",
    "x" * 70 + "b",
]

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_DIGIT_TO_SYLLABLE = str.maketrans(
    dict(zip(string.digits, "ka ne ro mu se da vo pe zu ti".split()))
)


def create_df(spark, rows: list[tuple], schema: str = DOCS_SCHEMA) -> DataFrame:
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema))
    ).coalesce(3)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWERCASE_TABLE)


def generate_text(rng: random.Random, num_words: int, vocab_size: int = 5000) -> str:
    """Generate random text with a Zipf-like word frequency distribution."""
    word_ids = (int(vocab_size ** rng.random()) for _ in range(num_words))
    return " ".join(str(word_id).translate(_DIGIT_TO_SYLLABLE) for word_id in word_ids)


def generate_overlapping_docs(seed: int, count: int) -> list[tuple[int, str | None]]:
    """Generate documents with shared passages, plus edge cases and duplicates, with random IDs."""
    rng = random.Random(seed)
    shared_words = generate_text(rng, 300).split()

    def make_passage() -> str:
        start = rng.randrange(len(shared_words))
        passage = rng.choice([" ", " ", "\n", " \t"]).join(
            shared_words[start : start + rng.randrange(30)]
        )
        return rng.choice(
            [
                passage,
                passage,
                passage.upper(),
                generate_text(rng, 9),
                "la " * rng.randrange(20),
            ]
        )

    texts = [
        " ".join(make_passage() for _ in range(rng.randrange(6))) for _ in range(count)
    ]
    texts += [*EDGE_CASE_TEXTS, *texts[:5]]
    return list(zip(rng.sample(range(-50, 10 * count), len(texts)), texts))


def write_corpus(folder: Path, **tables: list[tuple]) -> str:
    """Write the corpus tables; omitted tables are empty and omitted trailing columns are null."""
    for name, schema in SCHEMAS.items():
        columns = StructType.fromDDL(schema).names
        rows = [dict(zip(columns, row)) for row in tables.get(name, [])]
        write_rows(folder / f"{name}.parquet", rows, schema)
    return str(folder)


def assert_matches_sql(actual_df: DataFrame, data_dir: str, sql: str) -> None:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        result = connection.execute(sql)
        assert actual_df.columns == [column[0] for column in result.description]
        assert_rows_equal(actual_df, result.fetchall())
