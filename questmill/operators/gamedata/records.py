"""Decode the binary records of settings tables using external, versioned field definitions.

The fields valid at a schema version are stored contiguously in ``field_no`` order. Definitions
are small and do not grow with the data; records are scanned and decoded entirely in the JVM.
"""

from collections import defaultdict
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from questmill.functions.basics import (
    is_null_or_empty,
    map_of,
    text_before_last,
    strip_suffix,
)
from questmill.functions.binary import (
    byte_length,
    slice_bytes,
    to_float32,
    to_signed,
    uint_le,
    decode_null_terminated_utf8,
)
from questmill.operators.common.keyed import first_per_key

# Spark type that each field type is decoded to.
VALUE_TYPES = {
    "uint": "bigint",
    "int": "bigint",
    "float": "double",
    "bytes": "string",
    "text": "string",
}

# Value column for each Spark type in the long-format cell table.
CELL_COLUMNS = {"bigint": "int_value", "double": "float_value", "string": "text_value"}

_FIELD_COLUMNS = ["field_no", "field_name", "field_type", "width", "offset"]


def count_records(records: DataFrame) -> DataFrame:
    """Count records per table and ``record_width``, which is all that layout matching needs."""
    grouped = records.groupBy("param", byte_length("payload").alias("record_width"))
    return grouped.agg(F.count("*").alias("records"))


def resolve_definitions(
    tables: DataFrame, fields: DataFrame, aliases: DataFrame
) -> DataFrame:
    """Add ``def_name``, the matching ``rule`` and ``latest_version`` to each distinct ``param``.

    Definitions are looked up by several variants of the table name, falling back to the table's
    alias and then to its own name. The version is null if the fallback has no definition.
    """
    latest_versions = fields.groupBy("def_name").agg(
        F.max(F.greatest("first_version", "removed_version")).alias("latest_version")
    )
    variants = {
        "exact": F.col("param"),
        "minus_param": strip_suffix("param", "Param"),
        "plus_param": F.concat("param", F.lit("Param")),
        "minus_part": text_before_last("param", "_"),
    }
    fallbacks = {"alias": F.col("alias"), "none": F.col("param")}
    names_by_rule = map_of(variants | fallbacks)
    candidates = (
        tables.join(
            aliases.select(F.col("text").alias("param"), "alias"), "param", "left"
        )
        .select(
            *tables.columns,
            F.posexplode(names_by_rule).alias("preference", "rule", "def_name"),
        )
        .filter(F.col("def_name").isNotNull())
        .join(latest_versions, "def_name", "left")
        .filter(F.col("latest_version").isNotNull() | F.col("rule").isin(*fallbacks))
    )
    return first_per_key(candidates, ["param"], ["preference"]).drop("preference")


def clear_version_bounds(fields: DataFrame) -> DataFrame:
    """Reset the version bounds so that every field is valid at every version."""
    return fields.withColumns(
        dict.fromkeys(["first_version", "removed_version"], F.lit(0))
    )


def build_layouts(fields: DataFrame) -> DataFrame:
    """Build one layout per definition and ``version`` at which it changed, including version 0.

    ``fields`` lists the fields valid as of that version, each with its ``offset``, and
    ``record_width`` is their total width.
    """
    change_versions = F.array(
        F.lit(0).cast("bigint"), "first_version", "removed_version"
    )
    versions = fields.select(
        "def_name", F.explode(change_versions).alias("version")
    ).distinct()
    version = F.col("version")
    removed = F.col("removed_version")
    is_valid = (F.col("first_version") <= version) & (
        (removed == 0) | (version < removed)
    )
    valid_width = F.when(is_valid, F.col("width")).otherwise(0)
    field_window = Window.partitionBy("def_name", "version").orderBy("field_no")
    return (
        versions.join(fields, "def_name")
        .withColumn("offset", F.sum(valid_width).over(field_window) - valid_width)
        .groupBy("def_name", "version")
        .agg(
            F.sort_array(
                F.collect_list(F.when(is_valid, F.struct(*_FIELD_COLUMNS)))
            ).alias("fields"),
            F.sum(valid_width).alias("record_width"),
        )
    )


def get_layouts_at_version(
    definitions: DataFrame, fields: DataFrame, version: int | None = None
) -> DataFrame:
    """Return the layout as of ``version`` (default: latest) for each table with a definition."""
    layouts = build_layouts(fields)
    if version is not None:
        layouts = layouts.filter(F.col("version") <= version)
    latest_layout = F.max_by(F.struct("fields", "record_width"), "version")
    effective_layouts = layouts.groupBy("def_name").agg(latest_layout.alias("layout"))
    return definitions.join(effective_layouts, "def_name").select("param", "layout.*")


def count_records_by_version(
    definitions: DataFrame, fields: DataFrame, counts: DataFrame
) -> DataFrame:
    """Return every layout version of each table with the number of records matching its width."""
    return (
        definitions.select("param", "def_name")
        .join(build_layouts(fields), "def_name")
        .join(counts, ["param", "record_width"], "left")
        .select(
            "param",
            "version",
            F.array_join("fields.field_name", ",").alias("field_names"),
            "record_width",
            F.zeroifnull("records").alias("fitting_records"),
        )
    )


def with_layouts(records: DataFrame, table_layouts: DataFrame) -> DataFrame:
    """Inner join records to their table's layout and add ``fits``, true if the widths match."""
    return records.join(table_layouts, "param").withColumns(
        {
            "row_name": F.coalesce("row_name", F.lit("")),
            "fits": byte_length("payload") == F.col("record_width"),
        }
    )


def decode_cells(records_with_layouts: DataFrame) -> DataFrame:
    """Decode records that match their layout into one row per field, with typed value columns."""
    values = [
        _cell_value(value_type).alias(name) for value_type, name in CELL_COLUMNS.items()
    ]
    return (
        records_with_layouts.filter("fits")
        .select("*", F.inline("fields"))
        .withColumn("cell", slice_bytes("payload", F.col("offset"), F.col("width")))
        .select(
            "record_no", "field_no", "param", "id", "row_name", "field_name", *values
        )
    )


def decode_table(
    records: DataFrame, fields: Sequence[Row], keep_cols: Sequence[str]
) -> DataFrame:
    """Decode records of a single layout into ``keep_cols`` plus one typed column per field."""
    values = [_field_value(field, field.offset) for field in fields]
    return records.select(*keep_cols, *values).toDF(
        *keep_cols, *_make_unique_names(fields, taken=keep_cols)
    )


def get_text_columns(fields: Sequence[Row]) -> list[str]:
    """Return the string columns of a decoded table, based on field types rather than values."""
    named_fields = zip(_make_unique_names(fields, taken=["id", "row_name"]), fields)
    return [
        "row_name",
        *(name for name, f in named_fields if VALUE_TYPES[f.field_type] == "string"),
    ]


def with_matching_version(records: DataFrame, layouts: Sequence[Row]) -> DataFrame:
    """Add the ``version`` of the latest layout matching the record's width, or null if none does."""
    newest_first = sorted(layouts, key=lambda layout: layout.version, reverse=True)
    matches = (
        F.when(byte_length("payload") == v.record_width, v.version)
        for v in newest_first
    )
    return records.withColumn(
        "version", F.coalesce(*matches, F.lit(None)).cast("bigint")
    )


def decode_versioned_records(
    records: DataFrame, layouts: Sequence[Row], keep_cols: Sequence[str]
) -> DataFrame:
    """Decode records by ``version`` into a merged schema with one typed column per field name."""
    fields = {field.field_no: field for layout in layouts for field in layout.fields}
    fields_by_name = defaultdict(list)
    for _, field in sorted(fields.items()):
        fields_by_name[field.field_name].append(field)

    def decode_field(field: Row) -> Column:
        offsets = {
            layout.version: F.lit(layout_field.offset)
            for layout in layouts
            for layout_field in layout.fields
            if layout_field.field_no == field.field_no
        }
        return _field_value(field, F.try_element_at(map_of(offsets), "version"))

    def coalesce_fields(variants: list[Row]) -> Column:
        common_type = _get_common_type(
            VALUE_TYPES[field.field_type] for field in variants
        )
        return F.coalesce(
            *(decode_field(field).cast(common_type) for field in variants)
        )

    columns = [
        coalesce_fields(variants).alias(name)
        for name, variants in fields_by_name.items()
    ]
    return records.select(*keep_cols, *columns)


def count_empty_values(records_with_layouts: DataFrame) -> DataFrame:
    """Count empty values per table and column among the records that match their layout."""

    def check_empty(field: Column) -> Column:
        text = decode_null_terminated_utf8(
            slice_bytes("payload", field["offset"], field["width"])
        )
        is_empty = (field["width"] == 0) | (
            (field["field_type"] == "text") & is_null_or_empty(text)
        )
        return F.struct(
            field["field_name"].alias("column_name"), is_empty.alias("is_empty")
        )

    row_name_check = F.struct(
        F.lit("row_name").alias("column_name"),
        is_null_or_empty("row_name").alias("is_empty"),
    )
    return (
        records_with_layouts.filter("fits")
        .select(
            "param",
            F.inline(
                F.array_prepend(F.transform("fields", check_empty), row_name_check)
            ),
        )
        .groupBy("param", "column_name")
        .agg(F.count("*").alias("records"), F.count_if("is_empty").alias("empty_cells"))
        .withColumn("droppable", F.col("empty_cells") == F.col("records"))
    )


def _decode_cell(cell: Column, field_type: str, width: Column | int) -> Column:
    if field_type == "bytes":
        return F.hex(cell)
    if field_type == "text":
        return decode_null_terminated_utf8(cell)
    if field_type == "float":
        return to_float32(uint_le(cell))
    if field_type == "int":
        return to_signed(uint_le(cell), width)
    if field_type == "uint":
        return uint_le(cell)
    raise ValueError(f"unknown field type {field_type!r}")


def _field_value(field: Row, offset: Column | int) -> Column:
    return _decode_cell(
        slice_bytes("payload", offset, field.width), field.field_type, field.width
    )


def _cell_value(value_type: str) -> Column:
    """Decode ``cell`` if its ``field_type`` maps to ``value_type``; otherwise return null."""
    cell, width = F.col("cell"), F.col("width")
    decoded_values = [
        F.when(F.col("field_type") == field_type, _decode_cell(cell, field_type, width))
        for field_type in VALUE_TYPES
        if VALUE_TYPES[field_type] == value_type
    ]
    return F.coalesce(*decoded_values)


def _get_common_type(value_types: Iterable[str]) -> str:
    """Return the narrowest type that all of ``value_types`` can be widened to."""
    return max(value_types, key=list(CELL_COLUMNS).index)


def _make_unique_names(fields: Sequence[Row], taken: Sequence[str]) -> list[str]:
    """Return the field names, appending the field number on a case-insensitive collision."""
    names = []
    used_names = {name.lower() for name in taken}
    for field in fields:
        is_unique = field.field_name.lower() not in used_names
        names.append(
            field.field_name if is_unique else f"{field.field_name}_{field.field_no}"
        )
        used_names.add(names[-1].lower())
    return names
