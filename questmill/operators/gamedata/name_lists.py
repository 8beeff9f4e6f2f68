"""Parse manually maintained lists of entity names (``id label``) and aliases (``text<tab>alias``)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from questmill.functions.basics import text_after, text_before, strip_prefix
from questmill.functions.labels import split_label
from questmill.functions.paths import base_name, strip_extension
from questmill.operators.common.joins import skew_join
from questmill.operators.common.keyed import first_per_key, last_per_key

ALIAS_LIST_PREFIX = "alias_"


def parse_name_lists(
    files_df: DataFrame, list_name: Column | None = None, keep_bom: bool = False
) -> DataFrame:
    """Parse name lists from UTF-8 text files with LF, CRLF or CR line endings.

    ``list_name`` defaults to the file name without its directory and extension.
    """
    text = F.regexp_replace(F.col("content").cast("string"), r"(?:\r\n|\r|\n)\z", "")
    text = text if keep_bom else F.regexp_replace(text, r"^\uFEFF", "")
    name = strip_extension(base_name("path")) if list_name is None else list_name
    lines_df = files_df.filter(F.octet_length("content") > 0).select(
        name.alias("list_name"),
        F.posexplode(F.split(text, r"\r\n|\r|\n")).alias("line_no", "line"),
    )
    return lines_df.select(F.col("line_no").cast("bigint"), "list_name", "line")


def parse_id_labels(name_lists_df: DataFrame) -> DataFrame:
    """Parse well-formed lines into ``kind``, ``id``, ``line_no`` and the untrimmed ``row_name``."""
    return name_lists_df.filter(_starts_with_id()).select(
        F.col("list_name").alias("kind"),
        text_before("line", " ").try_cast("bigint").alias("id"),
        "line_no",
        text_after("line", " ").alias("row_name"),
    )


def malformed_lines(name_lists_df: DataFrame) -> DataFrame:
    """Return the unparseable lines of the id lists, with the reason in ``problem``."""
    problem = (
        F.when(F.col("line").rlike(r"^\s*\z"), "blank")
        .when(F.col("line").startswith("#"), "comment")
        .otherwise("no_id")
    )
    in_id_list = ~F.col("list_name").startswith(ALIAS_LIST_PREFIX)
    return name_lists_df.filter(in_id_list & ~_starts_with_id()).withColumn(
        "problem", problem
    )


def parse_aliases(name_lists_df: DataFrame, *kinds: str) -> DataFrame:
    """Parse the ``alias_<kind>`` lists, keeping the last ``alias`` per ``kind`` and ``text``."""
    lines_df = name_lists_df.filter(
        F.col("list_name").isin([ALIAS_LIST_PREFIX + kind for kind in kinds])
        & F.col("line").contains("\t")
    )
    aliases_df = lines_df.select(
        strip_prefix("list_name", ALIAS_LIST_PREFIX).alias("kind"),
        text_before("line", "\t").alias("text"),
        text_after("line", "\t").alias("alias"),
        "line_no",
    )
    return last_per_key(aliases_df, ["kind", "text"], ["line_no"]).drop("line_no")


def attach_names(entities_df: DataFrame, name_lists_df: DataFrame) -> DataFrame:
    """Left-join entities to their names: one row per matching line, or nulls if unmatched."""
    return entities_df.join(parse_id_labels(name_lists_df), ["kind", "id"], "left")


def labelled_bosses(entities_df: DataFrame, name_lists_df: DataFrame) -> DataFrame:
    """Return the boss rows with their first ``label``, split into place and character."""
    lines_df = parse_id_labels(name_lists_df.filter(F.col("list_name") == "boss"))
    labels_df = first_per_key(lines_df, ["id"], ["line_no"]).select(
        "id", F.col("row_name").alias("label")
    )
    place, character = split_label("label")
    bosses_df = skew_join(entities_df.filter(F.col("kind") == "boss"), labels_df, "id")
    return bosses_df.withColumns({"place_label": place, "character_label": character})


def _starts_with_id() -> Column:
    return F.col("line").rlike("^[0-9]{1,18} ")
