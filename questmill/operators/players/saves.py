"""Flatten nested uploads into saves, slots and characters.

An upload is *readable* if it has both ``profiles`` and ``slot_data``. Its *slots* are the
indices present in both arrays, and a *character* is a slot with a level above 0.

A *save* is a readable upload with one array column per slot field. This schema enables column
pruning, so Spark neither reads nor shuffles unused fields. Its ``flags`` are the bitmaps in
sparse form, so a full bitmap never leaves the task that read it.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from questmill.functions.basics import descending_sort_key
from questmill.functions.binary import uint_le
from questmill.functions.times import age_in_units
from questmill.operators.common.bitmaps import sparse
from questmill.operators.common.keyed import last_per_key
from questmill.runtime.measured import MeasuredDataFrame, materialize_and_measure

# The columns that uniquely identify a save.
SAVE_KEY = ["account_id", "upload_id", "version"]
SAVE_KEY_SCHEMA = "account_id string, upload_id bigint, version bigint"

# Maps each slot field to its nested source column in the uploads.
SLOT_FIELDS = {
    "name": "profiles.name",
    "level": "profiles.level",
    "seconds_played": "profiles.seconds_played",
    "profile_total": "profiles.total_runes",
    "map_id": "profiles.map_id",
    "active": "active_flags",
    "runes": "slot_data.runes",
    "detail_total": "slot_data.total_runes",
    "deaths": "slot_data.deaths",
    "last_waypoint_id": "slot_data.last_waypoint_id",
    "attrs": "slot_data.attrs",
    "hp": "slot_data.hp",
    "fp": "slot_data.fp",
    "sp": "slot_data.sp",
    "lefthand": "slot_data.lefthand",
    "righthand": "slot_data.righthand",
    "arrows": "slot_data.arrows",
    "bolts": "slot_data.bolts",
    "spells": "slot_data.spells",
    "flags": "slot_data.event_flags",
}


def is_readable() -> Column:
    """Return whether an upload has both ``profiles`` and ``slot_data``."""
    # A nested field is null exactly when its array is, and checking one lets Spark prune the rest.
    return F.col("profiles.level").isNotNull() & F.col("slot_data.deaths").isNotNull()


def slot_count() -> Column:
    """Return the number of slots in a readable upload."""
    return F.least(F.size("profiles.level"), F.size("slot_data.deaths"))


def recency_key() -> Column:
    """Return a sort key that orders saves by version; on ties the earliest upload ranks highest."""
    return F.struct("version", descending_sort_key("upload_id").alias("earliness"))


def get_readable_saves(
    uploads: DataFrame, pieces: Sequence[int] | None = None
) -> DataFrame:
    """Convert readable uploads to saves with a ``slots`` count, without deduplicating.

    If ``pieces`` are given, only those chunks of the bitmaps are processed.
    """
    readable = uploads.filter(is_readable()).withColumn("slots", slot_count())
    saves = readable.selectExpr(
        "upload_id",
        "account_id",
        "version",
        "received_at",
        "file_size",
        "format_version",
        "selected_slot",
        "slots",
        *(f"{source} AS {field}" for field, source in SLOT_FIELDS.items()),
    )
    return saves.withColumn(
        "flags", F.transform("flags", lambda bitmap: sparse(bitmap, pieces))
    )


def get_distinct_saves(uploads: DataFrame) -> DataFrame:
    """Return readable uploads as saves, deduplicated by ``upload_id``."""
    return get_readable_saves(uploads).dropDuplicates(["upload_id"])


def select_latest_per_account(saves: DataFrame) -> DataFrame:
    """Return the latest save for each account."""
    return last_per_key(saves, ["account_id"], [recency_key()])


def get_latest_saves(uploads: DataFrame) -> DataFrame:
    """Return each account's latest readable upload as a save.

    If flags are needed, prefer ``get_latest_upload_ids`` with ``get_saves_by_upload_id``.
    """
    return select_latest_per_account(get_readable_saves(uploads))


def get_latest_upload_ids(uploads: DataFrame) -> MeasuredDataFrame:
    """Return the ``upload_id`` of each account's latest save, without reading any bitmaps."""
    return materialize_and_measure(get_latest_saves(uploads).select("upload_id"))


def get_saves_by_upload_id(
    uploads: DataFrame,
    upload_ids: MeasuredDataFrame,
    pieces: Sequence[int] | None = None,
) -> DataFrame:
    """Return the saves matching ``upload_ids``, which must hold at most one id per account.

    Other uploads are filtered out during the scan, before their bitmaps are processed. If there are
    too many ids to broadcast, bitmaps are sliced before the join to avoid shuffling them in full.
    """
    ids = upload_ids.hinted().select("upload_id")
    if upload_ids.is_small():
        return select_latest_per_account(
            get_readable_saves(uploads.join(ids, "upload_id", "semi"), pieces)
        )
    return select_latest_per_account(
        get_readable_saves(uploads, pieces).join(ids, "upload_id")
    )


def apply_slot_choices(saves: DataFrame, choices: DataFrame) -> DataFrame:
    """Replace ``selected_slot`` with each account's latest choice, ordered by ``upload_id``."""
    valid_choices = choices.select("account_id", "upload_id", "selected_slot").dropna()
    latest_choices = last_per_key(
        valid_choices, ["account_id"], ["upload_id", "selected_slot"]
    ).drop("upload_id")
    return saves.drop("selected_slot").join(latest_choices, "account_id", "left")


def filter_newer_saves(saves: DataFrame, stored_saves: DataFrame) -> DataFrame:
    """Keep saves that are newer than their account's stored save, or whose account has none."""
    stored_recency = stored_saves.select("account_id", recency_key().alias("_stored"))
    is_newer = F.coalesce(recency_key() > F.col("_stored"), F.lit(True))
    return (
        saves.join(stored_recency, "account_id", "left")
        .filter(is_newer)
        .drop("_stored")
    )


def explode_slot_numbers(count: Column) -> Column:
    """Return a generator column of ``slot`` indices from 0 to ``count`` (exclusive)."""
    return F.explode(F.when(count > 0, F.sequence(F.lit(0), count - 1))).alias("slot")


def explode_slots(saves: DataFrame) -> DataFrame:
    """Explode each save into one row per ``slot``."""
    return _extract_slot_fields(saves.select("*", explode_slot_numbers(F.col("slots"))))


def characters(saves: DataFrame) -> DataFrame:
    """Explode each save into one row per ``slot`` with a level above 0."""
    return explode_slots(saves).filter(F.col("level") > 0)


def select_displayed_slots(saves: DataFrame) -> DataFrame:
    """Select the ``slot`` shown on the dashboard, dropping saves where it is out of range."""
    with_slot = saves.withColumn("slot", _displayed_slot())
    return _extract_slot_fields(
        with_slot.filter(F.col("slot").between(0, F.col("slots") - 1))
    )


def summarize_saves(saves: DataFrame) -> DataFrame:
    """Return each save's slot names, character count, active slot and displayed slot."""
    levels = F.slice("level", 1, F.col("slots"))
    return saves.select(
        "account_id",
        "upload_id",
        "version",
        F.slice("name", 1, F.col("slots")).alias("slot_names"),
        F.size(F.filter(levels, lambda level: level > 0)).alias("slot_count"),
        active_slot().alias("active_slot"),
        _displayed_slot().alias("shown_slot"),
    )


def flat_slots(saves: DataFrame) -> DataFrame:
    """Return the scalar fields of every slot, with ``map_id`` decoded to an integer."""
    return explode_slots(saves).select(
        "upload_id",
        "slot",
        "account_id",
        "version",
        F.coalesce("active", F.lit(False)).alias("active"),
        "name",
        "level",
        "seconds_played",
        F.col("profile_total").alias("total_runes"),
        "runes",
        "deaths",
        "last_waypoint_id",
        F.when(F.octet_length("map_id") == 4, uint_le("map_id")).alias("map_id"),
    )


def compute_save_ages(uploads: DataFrame) -> DataFrame:
    """Compute the age of each account's latest file, readable or not.

    Ages are relative to the latest ``received_at`` across all uploads.
    """
    as_of_seconds = uploads.select(F.unix_seconds(F.max("received_at"))).scalar()
    return (
        uploads.filter("file_exists")
        .groupBy("account_id")
        .agg(F.max("version").alias("version"))
        .withColumn("age_seconds", as_of_seconds - F.col("version"))
        .withColumn("age", age_in_units("age_seconds"))
        .select(
            "account_id",
            F.timestamp_seconds("version").alias("saved_at"),
            "age_seconds",
            "age.*",
        )
    )


def active_slot() -> Column:
    """Return the index of a save's first active slot, defaulting to 0."""
    return F.greatest(F.array_position("active", True) - 1, F.lit(0)).cast("int")


def _displayed_slot() -> Column:
    return F.coalesce("selected_slot", active_slot())


def _extract_slot_fields(saves: DataFrame) -> DataFrame:
    """Replace each slot field's array with its element at index ``slot``."""
    columns = [
        f"get({c}, slot) AS {c}" if c in SLOT_FIELDS else c for c in saves.columns
    ]
    return saves.selectExpr(*columns)
