"""Profiling and data quality reports on the entity tables, for review before building catalogs."""

from pyspark.sql import DataFrame, SparkSession

from questmill.operators.gamedata import entities, name_lists
from questmill.operators.gamedata.entities import FLAGGED_KINDS, filter_by_kind
from questmill.operators.gamedata.messages import DISPLAY_LANGUAGE
from questmill.plans.derived_tables import DerivedTables
from questmill.sources.tables import Tables


def location_hierarchy(
    spark: SparkSession, data_dir: str, lang: str = DISPLAY_LANGUAGE
) -> DataFrame:
    """Denormalize waypoints and signs into one table with their area and tab names."""
    tables = Tables(spark, data_dir)
    locations = filter_by_kind(tables.entity_rows, "waypoint", "sign")
    named_locations = name_lists.attach_names(locations, tables.name_lists)
    return entities.build_location_hierarchy(
        named_locations, tables.entity_rows, tables.messages, lang
    )


def areas_per_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the areas referenced by signs in each map cell; more than one indicates a border."""
    return entities.count_areas_per_cell(
        filter_by_kind(Tables(spark, data_dir).entity_rows, "sign")
    )


def boss_redirects(spark: SparkSession, data_dir: str) -> DataFrame:
    """List boss rows whose defeat is recorded under another id, along with the target rows."""
    return entities.find_redirects(DerivedTables(spark, data_dir).labelled_bosses())


def redirect_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve boss redirect chains to find ids that refer to the same fight, and broken chains."""
    return entities.resolve_redirect_chains(
        filter_by_kind(Tables(spark, data_dir).entity_rows, "boss")
    )


def flag_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the address of every waypoint and boss flag in the save bitmap."""
    tables = Tables(spark, data_dir)
    flagged_entities = filter_by_kind(tables.entity_rows, *FLAGGED_KINDS)
    return entities.with_flag_addresses(flagged_entities, tables.flag_blocks).select(
        "row_no", "kind", "id", "eventflag_id", "block", "byte_offset", "bit_mask"
    )


def key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check key uniqueness by comparing each kind's row count to its distinct id and flag counts."""
    return entities.audit_keys(Tables(spark, data_dir).entity_rows)


def reference_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find entity foreign keys that would cause a join to drop or duplicate rows."""
    tables = Tables(spark, data_dir)
    return entities.audit_links(tables.entity_rows, tables.messages, tables.flag_blocks)
