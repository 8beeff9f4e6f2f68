"""Jobs that decode and search the game's binary settings tables."""

from collections.abc import Sequence
from functools import partial
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from questmill.operators.common.audits import profile_columns, find_matching_cells
from questmill.operators.common.inclusion import (
    COLUMN_KEY,
    unpivot_integer_columns,
    find_column_overlaps,
)
from questmill.operators.common.joins import union_all
from questmill.operators.gamedata import name_lists, records
from questmill.operators.gamedata.messages import LANGUAGES, with_tag
from questmill.runtime.actions import collect_metadata, run_concurrently
from questmill.runtime.filesystem import FileSystem
from questmill.runtime.scratch import materialize
from questmill.sources.csv_files import read_csv_inferred, write_csv
from questmill.sources.outputs import (
    OutputFolder,
    create_empty_df,
    make_parquet_write_action,
)
from questmill.sources.tables import Tables

# Fields that downstream consumers depend on, regardless of the table's current definition.
DECLARED_FIELDS = {"ArmorParam": """
        price bigint, weight double, defense bigint, wear bigint, body_part bigint, poise double,
        model_code string, resist bigint, pad string
    """}

_PARAM_PARTITION_PREFIX = "param="


def resolve_definitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each settings table to its record definition and that definition's latest version."""
    definitions = _load_definitions(Tables(spark, data_dir))
    return definitions.select("param", "def_name", "rule", "latest_version", "records")


def decode_param_tables(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    version: int | None = None,
    all_fields: bool = False,
) -> DataFrame:
    """Decode every settings table into a typed CSV table and return all decoded cells.

    Records are decoded with the fields valid at ``version`` (default: the definition's latest),
    or with every field ever defined if ``all_fields`` is set. Tables without a definition are
    reported, and records of the wrong length are quarantined.
    """
    output = OutputFolder.for_job(spark, out_dir, "decode_param_tables")
    return records.decode_cells(
        _export_all_tables(Tables(spark, data_dir), output, version, all_fields)
    )


def reload_param_tables(
    spark: SparkSession,
    data_dir: str,
    csv_dir: str | None = None,
    as_text: Sequence[str] = (),
) -> DataFrame:
    """Reload the decoded CSV tables with schema inference and profile every column.

    ``csv_dir`` contains one ``param=<name>`` directory per table, as published by
    ``decode_param_tables``. If it is omitted, the tables are decoded first. Columns defined as text
    or bytes, and those in ``as_text``, are read as strings to preserve digits and leading zeros.
    """
    tables = Tables(spark, data_dir)
    if not csv_dir:
        output = OutputFolder.for_job(spark, None, "decode_param_tables")
        _export_all_tables(tables, output)
        csv_dir = output.commits[-1].folder("tables")
    layouts = records.get_layouts_at_version(
        _load_definitions(tables), tables.param_fields
    )
    fields_by_param = dict(
        collect_metadata(layouts.select("param", "fields"), "settings tables")
    )

    def profile_table(folder: str) -> DataFrame:
        param = unquote(folder.removeprefix(_PARAM_PARTITION_PREFIX))
        text_columns = [
            *records.get_text_columns(fields_by_param.get(param, [])),
            *as_text,
        ]
        table = read_csv_inferred(
            spark,
            f"{csv_dir}/{folder}",
            dict.fromkeys(text_columns, StringType()),
            "\n",
        )
        return profile_columns(table).select(F.lit(param).alias("param"), "*")

    names = FileSystem(spark, csv_dir).list_names(csv_dir)
    actions = [
        partial(profile_table, name)
        for name in names
        if name.startswith(_PARAM_PARTITION_PREFIX)
    ]
    empty_profile = profile_columns(create_empty_df(spark, "id bigint")).select(
        F.lit("").alias("param"), "*"
    )
    return union_all([empty_profile, *run_concurrently(spark, *actions)])


def record_version_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each table's layout and matching record count for every schema version."""
    tables = Tables(spark, data_dir)
    counts = records.count_records(tables.param_records)
    return records.count_records_by_version(
        _load_definitions(tables), tables.param_fields, counts
    )


def decode_mixed_versions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    param: str = "ArmorParam",
    declared: str | None = None,
) -> DataFrame:
    """Decode a table whose records were written with different schema versions.

    Each record's version is inferred from its length; records matching no version are quarantined.
    Output fields come from ``declared`` (DDL such as ``"price bigint, name string"``), falling back
    to ``DECLARED_FIELDS``, and are null if missing from the definition. If neither provides a
    schema, all fields in the definition are returned.
    """
    tables = Tables(spark, data_dir)
    fields = tables.param_fields.filter(F.col("def_name") == param)
    versions = collect_metadata(records.build_layouts(fields), "schema versions")
    table_records = tables.param_records.filter(F.col("param") == param)
    versioned_records = records.with_matching_version(table_records, versions)
    has_version = F.col("version").isNotNull()
    output = OutputFolder.for_job(spark, out_dir, "decode_mixed_versions")
    output.publish(quarantine=versioned_records.filter(~has_version).drop("version"))
    passthrough_columns = ["record_no", "id", "version"]
    decoded = records.decode_versioned_records(
        versioned_records.filter(has_version), versions, passthrough_columns
    )
    if not (declared := declared or DECLARED_FIELDS.get(param)):
        return decoded
    columns_by_name = {name: decoded[i] for i, name in enumerate(decoded.columns)}
    schema = StructType.fromDDL(declared)
    typed_columns = (
        columns_by_name.get(f.name, F.lit(None)).try_cast(f.dataType).alias(f.name)
        for f in schema
    )
    return decoded.select(*passthrough_columns, *typed_columns)


def find_empty_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find empty columns that can be dropped from the decoded settings tables."""
    return records.count_empty_values(
        _load_records_with_layouts(Tables(spark, data_dir))
    )


def search_cells(spark: SparkSession, data_dir: str, value: str = "1000") -> DataFrame:
    """Find every cell in the settings and entity tables whose string form equals ``value``."""
    tables = Tables(spark, data_dir)
    param_records = _load_records_with_layouts(tables)
    entities = tables.entity_rows
    cell_text = F.coalesce(F.col("int_value").cast("string"), "text_value")
    field_matches = records.decode_cells(param_records).filter(cell_text == value)
    key_matches = find_matching_cells(
        param_records.filter("fits"), ["id", "row_name"], value
    )
    entity_matches = find_matching_cells(
        entities, entities.drop("row_no", "kind").columns, value
    )
    matches = (
        field_matches.select(F.lit("param"), "record_no", "field_name", "param", "id"),
        key_matches.select(F.lit("param"), "record_no", "column_name", "param", "id"),
        entity_matches.select(F.lit("entity"), "row_no", "column_name", "kind", "id"),
    )
    return union_all(
        df.toDF("source", "row_no", "column_name", "table_name", "id") for df in matches
    )


def discover_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank candidate foreign key targets (tables and message tags) for every integer column.

    Covers the entity tables and the decoded settings tables. Values of 0 or less mean "no
    reference" and are excluded.
    """
    tables = Tables(spark, data_dir)
    param_records = _load_records_with_layouts(tables)
    fields = records.decode_cells(param_records).select(
        "param", "field_name", "int_value"
    )
    messages = with_tag(tables.messages.filter(F.col("lang").isin(*LANGUAGES)))
    cells = union_all(
        [
            unpivot_integer_columns(
                tables.entity_rows, "entity", "kind", skip=["row_no"]
            ),
            unpivot_integer_columns(
                param_records.filter("fits").select("param", "id"), "param", "param"
            ),
            fields.select(F.lit("param"), "*").toDF(*COLUMN_KEY, "value"),
            unpivot_integer_columns(messages.select("tag", "id"), "message", "tag"),
        ]
    )
    is_candidate = F.col("source") != "message"
    is_target = F.col("column_name") == "id"
    return find_column_overlaps(
        cells.filter(F.col("value") > 0), is_candidate, is_target
    )


def _load_definitions(tables: Tables) -> DataFrame:
    record_counts = tables.param_records.groupBy("param").agg(
        F.count("*").alias("records")
    )
    aliases = name_lists.parse_aliases(tables.name_lists, "definition")
    return records.resolve_definitions(record_counts, tables.param_fields, aliases)


def _load_records_with_layouts(tables: Tables) -> DataFrame:
    layouts = records.get_layouts_at_version(
        _load_definitions(tables), tables.param_fields
    )
    return records.with_layouts(tables.param_records, materialize(layouts))


def _export_all_tables(
    tables: Tables,
    output: OutputFolder,
    version: int | None = None,
    all_fields: bool = False,
) -> DataFrame:
    """Publish the CSV tables and reports, and return the valid records with their layouts."""
    fields = (
        records.clear_version_bounds(tables.param_fields)
        if all_fields
        else tables.param_fields
    )
    definitions = materialize(_load_definitions(tables))
    layouts = materialize(records.get_layouts_at_version(definitions, fields, version))
    param_records = records.with_layouts(tables.param_records, layouts).drop("fields")

    # Partition by table in a single pass so that each export scans only its own records.
    hashed = param_records.withColumn("param_hash", F.xxhash64("param"))
    partitioned = materialize(hashed, partition_by=["fits", "param_hash"])
    valid_records = partitioned.filter("fits")
    invalid_records = partitioned.filter("NOT fits").drop("fits", "param_hash")
    name_flags = valid_records.groupBy("param").agg(
        F.bool_or(F.col("row_name") != "").alias("has_names")
    )
    exports = collect_metadata(
        layouts.join(name_flags, "param", "left"), "settings tables"
    )
    undefined = definitions.filter(F.col("latest_version").isNull()).drop(
        "latest_version"
    )

    with output.commit() as commit:
        run_concurrently(
            tables.spark,
            *(
                partial(_export_table, valid_records, table, commit.folder("tables"))
                for table in exports
            ),
            make_parquet_write_action(undefined, commit.folder("undefined")),
            make_parquet_write_action(invalid_records, commit.folder("quarantine")),
        )
    return valid_records.join(layouts.select("param", "fields"), "param")


def _export_table(fitting: DataFrame, table: Row, root: str) -> None:
    passthrough_columns = ["id", "row_name"] if table.has_names else ["id"]
    table_name = F.lit(table.param)
    table_records = fitting.filter(
        (F.col("param_hash") == F.xxhash64(table_name)) & (F.col("param") == table_name)
    )
    folder = f"{root}/{_PARAM_PARTITION_PREFIX}{quote(table.param, safe='')}"
    write_csv(
        records.decode_table(table_records, table.fields, passthrough_columns), folder
    )
