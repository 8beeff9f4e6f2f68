"""Jobs that build tables and run checks over the full history of uploaded saves."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from questmill.functions.times import utc_date
from questmill.operators.common.audits import AuditError, find_mismatches
from questmill.operators.players import history, saves
from questmill.operators.players.saves import SAVE_KEY, SAVE_KEY_SCHEMA
from questmill.plans.served_catalogs import get_catalog_provider
from questmill.runtime.actions import collect_metadata
from questmill.runtime.scratch import checkpoint, materialize
from questmill.sources.keyed_table import KeyedTable
from questmill.sources.outputs import OutputFolder
from questmill.sources.tables import Tables

_CHARACTER_FIELDS = ["name", "level", "seconds_played", "deaths"]

CHARACTERS_SCHEMA = """
    account_id string, slot int, upload_id bigint, version bigint, name string, level bigint,
    seconds_played bigint, deaths bigint
"""


def flatten_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the nested uploads into one row per upload and slot."""
    return saves.flat_slots(saves.get_distinct_saves(Tables(spark, data_dir).saves))


def reconcile_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report slots whose profile and detail totals for lifetime currency earned do not match."""
    slots = saves.explode_slots(saves.get_readable_saves(Tables(spark, data_dir).saves))
    total_columns = ("profile_total", "detail_total")
    slot_totals = slots.select(
        "upload_id", "slot", "account_id", "version", *total_columns
    )
    return find_mismatches(slot_totals, *total_columns).distinct()


def validate_bitmaps(
    spark: SparkSession,
    data_dir: str,
    catalog_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Find slots whose bitmaps are too short for the catalog flags.

    If ``strict`` is set, raise ``AuditError`` when any are found.
    """
    flag_rows = get_catalog_provider(spark, data_dir, catalog_dir).flag_rows()
    short_bitmaps = history.find_short_bitmaps(Tables(spark, data_dir).saves, flag_rows)
    if strict and (violation := short_bitmaps.orderBy("upload_id", "slot").first()):
        raise AuditError(
            f"upload {violation.upload_id}, slot {violation.slot}: "
            f"the bitmap ends before offset {violation.first_offset}"
        )
    return short_bitmaps


def progress_rollbacks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect saves where play time or flags regressed, e.g. after restoring a backup."""
    return history.find_rollbacks(Tables(spark, data_dir).saves)


def play_sessions(
    spark: SparkSession, data_dir: str, gap_seconds: int = 1800
) -> DataFrame:
    """Group each account's save times into play sessions."""
    return history.sessionize_saves(Tables(spark, data_dir).saves, gap_seconds)


def deaths_by_waypoint(
    spark: SparkSession, data_dir: str, catalog_dir: str | None = None
) -> DataFrame:
    """Count deaths by the waypoint where the player last rested."""
    names = get_catalog_provider(spark, data_dir, catalog_dir).english_names("waypoint")
    return (
        history.count_deaths_by_waypoint(Tables(spark, data_dir).saves)
        .join(names, "waypoint_id", "left")
        .select("waypoint_id", "name", "deaths", "intervals", "accounts")
    )


def approx_playtime_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate play time quantiles per level band over the full save history."""
    return history.estimate_playtime_quantiles(Tables(spark, data_dir).saves)


def merge_current_characters(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert uploads into the current characters table in monthly batches.

    A newer save replaces all of its account's characters, even if it contains none. Each month is
    one commit. A restart skips months already merged, unless they have received new uploads.
    """
    output = OutputFolder.for_job(spark, out_dir, "merge_current_characters")
    accounts = KeyedTable(
        output, ["account_id"], SAVE_KEY_SCHEMA, {"characters": CHARACTERS_SCHEMA}
    )
    month_column = F.date_format(utc_date("received_at"), "yyyy-MM").alias("month")
    uploads = saves.get_readable_saves(Tables(spark, data_dir).saves).select(
        *SAVE_KEY, "slots", *_CHARACTER_FIELDS, month_column
    )
    monthly_counts = collect_metadata(uploads.groupBy("month").count(), "months")
    commit_labels = {
        month: f"{month}.{count}" for month, count in sorted(monthly_counts)
    }
    pending_months = [
        month for month, label in commit_labels.items() if not output.has(label)
    ]

    pending_uploads = materialize(
        uploads.filter(F.col("month").isin(pending_months)), partition_by=["month"]
    )
    for month in pending_months:
        batch = saves.select_latest_per_account(
            pending_uploads.filter(F.col("month") == month)
        )
        newer_saves = checkpoint(saves.filter_newer_saves(batch, accounts.read()))
        characters = saves.characters(newer_saves).select(
            *SAVE_KEY, "slot", *_CHARACTER_FIELDS
        )
        accounts.upsert(
            commit_labels[month], newer_saves.select(*SAVE_KEY), characters=characters
        )
    return accounts.read_detail("characters")
