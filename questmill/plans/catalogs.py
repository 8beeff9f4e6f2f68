"""Jobs that build and publish the sheets and catalogs, and load mod catalogs."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from questmill.operators.common.audits import compute_key_counts, require_same_row_count
from questmill.operators.common.joins import union_all
from questmill.operators.gamedata import catalogs, matching, sheets
from questmill.operators.gamedata.entities import (
    FLAGGED_KINDS,
    ITEM_KINDS,
    filter_by_kind,
)
from questmill.operators.gamedata.messages import get_language_columns
from questmill.plans.derived_tables import DerivedTables
from questmill.runtime.actions import run_concurrently
from questmill.runtime.scratch import checkpoint, materialize
from questmill.sources.bundles import (
    ROWS_PER_SHARD,
    Bundles,
    find_bundle_files,
    parse_bundle_files,
    write_bundle,
)
from questmill.sources.csv_files import read_csv, write_csv
from questmill.sources.outputs import Commit, OutputFolder, make_parquet_write_action
from questmill.sources.tables import Tables

KINDS = (*FLAGGED_KINDS, *ITEM_KINDS)

_FLAG_ADDRESS_COLUMNS = ["eventflag_id", "block", "byte_offset", "bit_mask"]
_NAME_COLUMNS = get_language_columns("name")
_PLACE_NAME_COLUMNS = get_language_columns("mapname")
_BUILD_COUNT_COLUMNS = [
    "source_rows",
    "sheet_rows",
    "data_rows",
    "declared_count",
    "distinct_keys",
    "text_entries",
]


def waypoint_sheet(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the waypoints with their names and area names as CSV, one row per waypoint."""
    with OutputFolder.for_job(spark, out_dir, "waypoint_sheet").commit() as commit:
        return _write_waypoint_sheet(DerivedTables(spark, data_dir), commit)


def boss_sheet(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the bosses with their resolved names as CSV, and report unresolved labels."""
    with OutputFolder.for_job(spark, out_dir, "boss_sheet").commit() as commit:
        return _write_boss_sheet(DerivedTables(spark, data_dir), commit)


def item_sheet(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the weapons and the goods with their names and icon paths, as one CSV table each."""
    with OutputFolder.for_job(spark, out_dir, "item_sheet").commit() as commit:
        return _write_item_sheets(DerivedTables(spark, data_dir), commit)


def waypoint_catalog(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the unlockable waypoints as a bundle, and return its entries."""
    columns = [
        F.col("place_id").alias("map_id"),
        *_FLAG_ADDRESS_COLUMNS,
        *_NAME_COLUMNS,
        *_PLACE_NAME_COLUMNS,
    ]
    return _publish_single_catalog(spark, data_dir, out_dir, "waypoint", columns)


def boss_catalog(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish one named boss per defeat flag as a bundle, and return its entries."""
    columns = [
        F.col("place_id").alias("map_text_id"),
        *_FLAG_ADDRESS_COLUMNS,
        *_NAME_COLUMNS,
        *_PLACE_NAME_COLUMNS,
    ]
    return _publish_single_catalog(spark, data_dir, out_dir, "boss", columns)


def weapon_catalog(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the non-placeholder weapons as a bundle, and return its entries."""
    columns = [
        "icon_id",
        F.col("item_type").cast("int").alias("type_code"),
        "icon_path",
        *_NAME_COLUMNS,
    ]
    return _publish_single_catalog(spark, data_dir, out_dir, "weapon", columns)


def goods_catalog(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the non-placeholder goods of known type as a bundle, and return its entries."""
    columns = [
        "icon_id",
        F.col("item_type").alias("type_name"),
        "icon_path",
        *_NAME_COLUMNS,
    ]
    return _publish_single_catalog(spark, data_dir, out_dir, "goods", columns)


def catalog_text_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the names in all catalogs as one lookup table keyed by kind, language, map and id."""
    tables = DerivedTables(spark, data_dir)
    catalog_dfs = [tables.data_rows(kind, tables.sheet(kind)) for kind in KINDS]
    return union_all(catalogs.build_text_lookup(df) for df in catalog_dfs)


def build_all_catalogs(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rows_per_shard: int = ROWS_PER_SHARD,
) -> DataFrame:
    """Write all sheets, build and reload their bundles, and return the row counts of each step.

    All outputs are committed atomically: readers see the previous release until this one completes.
    """
    tables = DerivedTables(spark, data_dir)
    with OutputFolder.for_job(spark, out_dir, "build_all_catalogs").commit() as commit:
        stored_sheets = _write_all_sheets(tables, commit)
        publish_actions = [
            partial(
                _publish, tables.data_rows(kind, sheet), kind, commit, rows_per_shard
            )
            for kind, sheet in stored_sheets.items()
        ]
        bundles = run_concurrently(spark, *publish_actions)
    reloaded = Bundles(union_all(bundle.shards for bundle in bundles))
    return _audit_build(tables.entity_rows, stored_sheets, reloaded)


def load_bundles(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the staged mod bundles into one typed table, and quarantine malformed ones."""
    parsed = _load_mod_bundles(spark, data_dir)
    malformed = parsed.filter(F.col("document").isNull()).select("bundle", "content")
    OutputFolder.for_job(spark, out_dir, "load_bundles").publish(quarantine=malformed)
    return Bundles(parsed).data_rows().drop("shard")


def localize_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve mod entry names in every language, falling back to English and then to the id."""
    return Bundles(_load_mod_bundles(spark, data_dir)).localized()


def _load_mod_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(
        parse_bundle_files(find_bundle_files(Tables(spark, data_dir).stage_files))
    )


def _write_sheet(
    sheet: DataFrame, folder: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    write_csv(sheet, folder, partition_by)
    return read_csv(sheet.sparkSession, folder, sheet.schema).select(*sheet.columns)


def _write_waypoint_sheet(tables: DerivedTables, commit: Commit) -> DataFrame:
    stored_sheet = _write_sheet(
        tables.sheet("waypoint"), commit.folder("waypoint_sheet")
    )
    require_same_row_count(
        sheets.waypoints(tables.entity_rows), stored_sheet, "the waypoint sheet"
    )
    return stored_sheet


def _write_boss_sheet(tables: DerivedTables, commit: Commit) -> DataFrame:
    unresolved = matching.unresolved_labels(tables.resolved_bosses)
    stored_sheet, _ = run_concurrently(
        tables.spark,
        partial(_write_sheet, tables.sheet("boss"), commit.folder("boss_sheet")),
        make_parquet_write_action(unresolved, commit.folder("unresolved_labels")),
    )
    return stored_sheet


def _write_item_sheets(tables: DerivedTables, commit: Commit) -> DataFrame:
    return _write_sheet(
        tables.item_sheet(*ITEM_KINDS), commit.folder("item_sheets"), ["kind"]
    )


def _write_all_sheets(tables: DerivedTables, commit: Commit) -> dict[str, DataFrame]:
    waypoints, bosses, items = run_concurrently(
        tables.spark,
        partial(_write_waypoint_sheet, tables, commit),
        partial(_write_boss_sheet, tables, commit),
        partial(_write_item_sheets, tables, commit),
    )
    item_sheets = {kind: filter_by_kind(items, kind) for kind in ITEM_KINDS}
    return {"waypoint": waypoints, "boss": bosses, **item_sheets}


def _audit_build(
    entities: DataFrame, stored_sheets: dict[str, DataFrame], bundles: Bundles
) -> DataFrame:
    """Return one row per kind with all ``_BUILD_COUNT_COLUMNS``, using 0 for steps with no rows."""
    sheet_kinds = union_all(
        df.select(F.lit(kind).alias("kind")) for kind, df in stored_sheets.items()
    )
    step_counts = [
        filter_by_kind(entities, *KINDS)
        .groupBy("kind")
        .agg(F.count("*").alias("source_rows")),
        sheet_kinds.groupBy("kind").agg(F.count("*").alias("sheet_rows")),
        *bundles.tallies(),
    ]
    totals = [F.zeroifnull(F.sum(name)).alias(name) for name in _BUILD_COUNT_COLUMNS]
    return union_all(step_counts, fill_missing=True).groupBy("kind").agg(*totals)


def _publish(
    data_rows: DataFrame, kind: str, commit: Commit, rows_per_shard: int
) -> Bundles:
    """Write a bundle and an audit of its row and distinct key counts, then reload the bundle."""
    spark = data_rows.sparkSession
    folder = commit.folder(f"{kind}_bundle")
    data_rows = checkpoint(data_rows)
    audit = compute_key_counts(
        data_rows, "eventflag_id" if kind in FLAGGED_KINDS else "id"
    )
    run_concurrently(
        spark,
        partial(write_bundle, data_rows, kind, folder, rows_per_shard),
        make_parquet_write_action(audit, commit.folder(f"{kind}_key_audit")),
    )
    return Bundles.read(spark, kind, folder)


def _publish_single_catalog(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    kind: str,
    columns: Sequence[Column | str],
) -> DataFrame:
    tables = DerivedTables(spark, data_dir)
    sheet = tables.item_sheet(kind) if kind in ITEM_KINDS else tables.sheet(kind)
    with OutputFolder.for_job(spark, out_dir, f"{kind}_catalog").commit() as commit:
        bundle = _publish(tables.data_rows(kind, sheet), kind, commit, ROWS_PER_SHARD)
    return bundle.entries().select("id", *columns, "copies")
