"""Jobs that match the manually curated name lists to in-game names."""

from pyspark.sql import DataFrame, SparkSession

from questmill.operators.gamedata import matching, name_lists
from questmill.plans.derived_tables import DerivedTables
from questmill.sources.outputs import OutputFolder
from questmill.sources.tables import Tables


def attach_row_names(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Join the name list labels to the entities and report malformed lines."""
    tables = Tables(spark, data_dir)
    output = OutputFolder.for_job(spark, out_dir, "attach_row_names")
    output.publish(malformed_lines=name_lists.malformed_lines(tables.name_lists))
    named_entities = name_lists.attach_names(tables.entity_rows, tables.name_lists)
    return named_entities.select("row_no", "line_no", "kind", "id", "row_name")


def split_boss_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each boss row's label, split into place and character."""
    bosses = DerivedTables(spark, data_dir).labelled_bosses()
    return bosses.select("row_no", "id", "label", "place_label", "character_label")


def name_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate candidate names for each boss label, ranked best first."""
    return matching.number_candidates(DerivedTables(spark, data_dir).name_candidates())


def match_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each place and character label to one message id."""
    return DerivedTables(spark, data_dir).name_matches()


def unresolved_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unmatched boss labels so that aliases can be added manually."""
    return matching.unresolved_labels(DerivedTables(spark, data_dir).resolved_bosses)


def suggest_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the nearest name within edit distance 2 as an alias for each unresolved label."""
    tables = DerivedTables(spark, data_dir)
    return matching.find_nearest_names(
        tables.name_matches(), matching.name_dictionary(tables.messages)
    )
