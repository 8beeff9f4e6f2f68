"""Read and write CSV with headers, preserving nulls, empty strings and surrounding whitespace.

A null is an unquoted empty field and an empty string is ``""``. Quotes inside a field are doubled,
and quoted fields may span lines.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DecimalType,
    IntegralType,
    StructField,
    StructType,
)

from questmill.functions.basics import any_of

# Multiline CSV files are not splittable on read, so cap the number of rows per file.
ROWS_PER_FILE = 1_000_000

_DIALECT_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

_READ_OPTIONS = {
    **_DIALECT_OPTIONS,
    # Spark also reads "" as null unless nullValue is set to a different sentinel.
    "nullValue": "\0null\0",
    # The default is the NUL character, which would be stripped from string values.
    "charToEscapeQuoteEscaping": '"',
}

# A record ends at the first line break outside quotes.
_FIELD_PATTERN = r'(?:"[^"]*+"?+)*+[^,\n]*+'
_RECORD_PATTERN = rf"(?!\z)({_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+)\n?"

# Reject blank records and unterminated quotes, both of which Spark's parser accepts.
_WELL_FORMED_FIELD_PATTERN = r'(?:(?:"[^"]*+")++|(?!")[^,]*+)'
_WELL_FORMED_RECORD_PATTERN = (
    rf"^(?!\z){_WELL_FORMED_FIELD_PATTERN}(?:,{_WELL_FORMED_FIELD_PATTERN})*+\z"
)


def write_csv(df: DataFrame, folder: str, partition_by: Sequence[str] = ()) -> None:
    """Write a DataFrame to a new folder of CSV files."""
    writer = df.write.partitionBy(*partition_by).option(
        "maxRecordsPerFile", ROWS_PER_FILE
    )
    writer.options(**_DIALECT_OPTIONS).csv(folder, header=True, lineSep="\n")


def read_csv(
    spark: SparkSession,
    folders: str | list[str],
    schema: StructType | str,
    nested: bool = False,
) -> DataFrame:
    """Read the output of :func:`write_csv`, failing on any record that does not match the schema.

    Partition folders become columns unless ``nested`` is set, which enables recursive file lookup.
    """
    reader = spark.read.schema(schema).options(**_READ_OPTIONS, mode="FAILFAST")
    return reader.csv(
        folders, header=True, multiLine=True, lineSep="\n", recursiveFileLookup=nested
    )


def read_csv_inferred(
    spark: SparkSession,
    paths: str | list[str],
    overrides: Mapping[str, DataType] | None = None,
    line_sep: str | None = None,
) -> DataFrame:
    """Read CSV with a header, inferring the types of columns not listed in ``overrides``.

    Schema inference scans every row. The line separator is detected unless ``line_sep`` is given.
    """
    reader = spark.read.options(**_READ_OPTIONS, header=True, multiLine=True)
    if line_sep:
        reader = reader.option("lineSep", line_sep)
    inferred_schema = reader.csv(paths, inferSchema=True).schema
    column_types = {field.name: field.dataType for field in inferred_schema} | dict(
        overrides or {}
    )
    schema = StructType(
        [StructField(name, column_types[name]) for name in inferred_schema.names]
    )
    return reader.csv(paths, schema=schema)


def parse_csv_files(files_df: DataFrame, schema: str) -> DataFrame:
    """Parse CSV files with headers from a DataFrame of ``path`` and ``content``.

    Returns ``source_file``, ``record_no``, the raw ``record``, the columns of ``schema`` and
    ``is_valid``. A valid record is well-formed and matches the schema's field count and types.
    """
    fields = StructType.fromDDL(schema).fields
    raw_schema = ", ".join(
        [*(f"`{field.name}` string" for field in fields), "_miscounted string"]
    )
    options = {**_READ_OPTIONS, "columnNameOfCorruptRecord": "_miscounted"}
    records_df = _split_records(files_df)
    parsed_df = records_df.select(
        "*", F.inline(F.array(F.from_csv("record", raw_schema, options)))
    )

    is_well_formed = F.col("_miscounted").isNull() & F.col("record").rlike(
        _WELL_FORMED_RECORD_PATTERN
    )
    typed_columns = {field.name: _strict_cast(field) for field in fields}
    has_cast_error = any_of(
        F.col(name).isNotNull() & value.isNull()
        for name, value in typed_columns.items()
    )
    return parsed_df.withColumns(
        {**typed_columns, "is_valid": is_well_formed & ~has_cast_error}
    ).drop("_miscounted")


def _split_records(files_df: DataFrame) -> DataFrame:
    """Split each file into raw records, skipping the header."""
    records = F.regexp_extract_all(
        F.col("content").cast("string"), F.lit(_RECORD_PATTERN)
    )
    return (
        files_df.select("path", F.posexplode(records))
        .filter(F.col("pos") > 0)
        .select(
            F.col("path").alias("source_file"),
            (F.col("pos") - 1).cast("bigint").alias("record_no"),
            F.regexp_replace("col", r"\r\z", "").alias("record"),
        )
    )


def _strict_cast(field: StructField) -> Column:
    """Cast a string to its declared type, or null. A plain cast would trim and round numbers."""
    text = F.col(field.name)
    data_type = field.dataType
    if isinstance(data_type, IntegralType) or (
        isinstance(data_type, DecimalType) and data_type.scale == 0
    ):
        text = F.when(text.rlike(r"^[+-]?[0-9]+\z"), text)
    return text.try_cast(data_type)
