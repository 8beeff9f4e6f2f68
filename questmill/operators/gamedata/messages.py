"""Localized game texts, keyed by language, message file and id.

A file name consists of a tag, such as ``PlaceName``, and the add-on it belongs to, if any. When
an id is duplicated within a file and language, the game displays the last entry.
"""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from questmill.functions.basics import any_of, is_null_or_empty, map_of, matching_names
from questmill.functions.labels import split_file_name
from questmill.operators.common.columns import rename_prefix
from questmill.operators.common.joins import skew_join
from questmill.operators.common.keyed import first_per_key, last_per_key

LANGUAGES = ("zhocn", "jpnjp", "engus")
ENGLISH = "engus"
DISPLAY_LANGUAGE = "zhocn"

# Placeholder texts that mark nonexistent content.
PLACEHOLDERS = ("[ERROR]", "DLC dummy")


def get_language_columns(
    prefix: str, languages: Sequence[str] = LANGUAGES
) -> list[str]:
    """Return the ``<prefix>_<language>`` column names."""
    return [f"{prefix}_{lang}" for lang in languages]


def localized_text(prefix: str, lang: str) -> Column:
    """Return ``<prefix>_<lang>``, falling back to English when it is null."""
    return F.coalesce(f"{prefix}_{lang}", f"{prefix}_{ENGLISH}")


def with_tag(df: DataFrame) -> DataFrame:
    """Add ``tag`` and ``dlc``, parsed from ``file_name``."""
    tag, dlc = split_file_name("file_name")
    return df.withColumns({"tag": tag, "dlc": dlc})


def filter_by_tags(messages_df: DataFrame, *tags: str) -> DataFrame:
    """Return the entries in the base and add-on files of the given tags."""
    # Redundant with the tag filter, but can be pushed down to skip Parquet row groups.
    has_prefix = any_of(F.col("file_name").startswith(tag) for tag in tags)
    return messages_df.filter(has_prefix & split_file_name("file_name")[0].isin(*tags))


def get_effective_entries(messages_df: DataFrame) -> DataFrame:
    """Return the last entry per language, file and id."""
    return last_per_key(messages_df, ["lang", "file_name", "id"], ["entry_no"])


def pivot_languages(
    messages_df: DataFrame, languages: Sequence[str] = LANGUAGES
) -> DataFrame:
    """Pivot to one row per file and id, with a ``text_<language>`` column for each language."""
    text_exprs = [
        _last_value_for_language(lang, F.col("text")).alias(f"text_{lang}")
        for lang in languages
    ]
    pivoted_df = with_tag(
        _group_by_file_and_id(messages_df, languages).agg(*text_exprs)
    )
    return pivoted_df.select(
        "file_name", "id", "tag", "dlc", *get_language_columns("text", languages)
    )


def localize(
    df: DataFrame,
    messages_df: DataFrame,
    join_key: str,
    tag: str,
    prefix: str,
    files: Literal["all", "first", "last"] = "all",
) -> DataFrame:
    """Add ``<prefix>_<language>`` texts by looking up ``join_key`` under ``tag``; null if missing.

    An id can appear in several files of a tag. ``all`` returns a row for each, with its
    ``<prefix>_file`` and ``<prefix>_dlc``. ``first`` and ``last`` take all texts from one file,
    ordered by name, and report the number of candidate files in ``<prefix>_files``.
    """
    lookup_df = pivot_languages(filter_by_tags(messages_df, tag)).select(
        "id",
        F.col("file_name").alias("text_file"),
        F.col("dlc").alias("text_dlc"),
        *get_language_columns("text"),
    )
    if files != "all":
        deduplicate = first_per_key if files == "first" else last_per_key
        lookup_df = deduplicate(lookup_df, ["id"], ["text_file"], count_as="text_files")
    return skew_join(
        df,
        rename_prefix(lookup_df, "text", prefix).withColumnRenamed("id", join_key),
        join_key,
    )


def text_matches(pattern: str, languages: Sequence[str] = LANGUAGES) -> Column:
    """Check whether a regex is found in a pivoted row's text in any of the given languages."""
    return any_of(F.col(f"text_{lang}").rlike(pattern) for lang in languages)


def search(pivoted_df: DataFrame, **searches: Column) -> DataFrame:
    """Run several named searches in one pass: one row per ``search_name`` and matching row."""
    return pivoted_df.select(
        F.explode(matching_names(searches)).alias("search_name"), "*"
    )


def compute_translation_coverage(messages_df: DataFrame) -> DataFrame:
    """Count the missing, blank, placeholder and translated ids per file and language."""
    # The struct distinguishes an entry with null text from a missing entry.
    entries_by_lang = {
        lang: _last_value_for_language(lang, F.struct("text")) for lang in LANGUAGES
    }
    entry, text = F.col("entry"), F.col("entry.text")
    is_translated = ~text.isin("", *PLACEHOLDERS)
    return (
        _group_by_file_and_id(messages_df, LANGUAGES)
        .agg(
            map_of(entries_by_lang).alias("entries"),
            entries_by_lang[ENGLISH]["text"].alias("english"),
        )
        .select("file_name", "english", F.explode("entries").alias("lang", "entry"))
        .groupBy("file_name", "lang")
        .agg(
            F.count("*").alias("ids"),
            F.count_if(entry.isNull()).alias("missing"),
            F.count_if(entry.isNotNull() & is_null_or_empty(text)).alias("blank"),
            F.count_if(text.isin(*PLACEHOLDERS)).alias("placeholders"),
            F.count_if(is_translated).alias("translated"),
            F.count_if(is_translated & (text == F.col("english"))).alias(
                "same_as_english"
            ),
        )
    )


def find_addon_changes(messages_df: DataFrame) -> DataFrame:
    """Find texts that differ from the same message in the previous file, base file first."""
    # Each window partition has one row per file of a tag, regardless of duplicate input ids.
    file_window = Window.partitionBy("lang", "tag", "id").orderBy("file_name")
    entries_df = with_tag(get_effective_entries(messages_df))
    return (
        entries_df.withColumn("old", F.lag(F.struct("dlc", "text")).over(file_window))
        .filter(F.col("old").isNotNull() & ~F.col("old.text").eqNullSafe(F.col("text")))
        .select(
            "lang",
            "tag",
            "id",
            "dlc",
            F.col("old.dlc").alias("old_dlc"),
            F.col("old.text").alias("old_text"),
            F.col("text").alias("new_text"),
        )
    )


def get_layer_upserts(stored_df: DataFrame, layer_df: DataFrame) -> DataFrame:
    """Return the rows to upsert when merging one layer of effective entries into ``stored_df``.

    A layer is the base game or one add-on. Stored text from a later add-on takes precedence, so
    layers can arrive out of order or be replayed. ``layers`` lists those containing the message.
    """
    join_keys = ["lang", "tag", "id"]
    existing_df = stored_df.select(
        *join_keys, F.struct("dlc", "text").alias("stored"), "layers"
    )
    incoming_layer = F.coalesce("dlc", F.lit(""))
    latest_entry = F.when(
        F.col("stored.dlc") > incoming_layer, F.col("stored")
    ).otherwise(F.struct("dlc", "text"))
    return layer_df.join(existing_df, join_keys, "left").select(
        *join_keys,
        latest_entry["text"].alias("text"),
        latest_entry["dlc"].alias("dlc"),
        F.array_union(F.coalesce("layers", F.array()), F.array(incoming_layer)).alias(
            "layers"
        ),
    )


def _group_by_file_and_id(
    messages_df: DataFrame, languages: Sequence[str]
) -> GroupedData:
    return messages_df.filter(F.col("lang").isin(*languages)).groupBy("file_name", "id")


def _last_value_for_language(lang: str, value: Column) -> Column:
    return F.max_by(value, F.when(F.col("lang") == lang, F.col("entry_no")))
