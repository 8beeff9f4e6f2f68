"""Strict parsing and compact serialization of JSON document columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from questmill.functions.basics import ColumnOrName, as_column, bind

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "malformed",
}


def parse_document(content: ColumnOrName, data_type: str) -> Column:
    """Parse UTF-8 JSON as ``data_type``, returning null unless the entire document conforms.

    Spark stops parsing after the first JSON value. To detect trailing content, the document is
    wrapped in an object whose last field is a sentinel that the parser must reach.
    """
    text = as_column(content).cast("string")
    size = F.octet_length(content)
    wrapped = F.concat(F.lit('{"document":'), text, F.lit(',"size":'), size, F.lit("}"))
    parsed = F.from_json(
        wrapped,
        f"document {data_type}, size int, malformed string",
        _STRICT_JSON_OPTIONS,
    )

    def unwrap_if_valid(result: Column) -> Column:
        return F.when(
            result["malformed"].isNull() & (result["size"] == size), result["document"]
        )

    return F.when(F.is_valid_utf8(text), bind(parsed, unwrap_if_valid))


def serialize_document(value: Column) -> Column:
    """Serialize a column as compact JSON with explicit nulls and unescaped non-ASCII text."""
    return F.to_json(value, {"ignoreNullFields": "false"})
