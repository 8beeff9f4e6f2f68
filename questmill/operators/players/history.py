"""Track how an account's saves change over time.

Many players share one default account, making it a hot key, so no operator here sends all of an
account's rows to one task. Versions are timestamps in seconds and are sliced by calendar period.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from questmill.functions.basics import descending_sort_key, floor_div
from questmill.functions.binary import byte_length
from questmill.functions.characters import level_band
from questmill.functions.flags import bit_byte_offset
from questmill.functions.times import SECONDS_PER_DAY
from questmill.operators.common.bitmaps import truncate_bitmap, explode_nonzero_words
from questmill.operators.common.joins import broadcast_if_small, skew_join, union_all
from questmill.operators.common.keyed import first_per_key
from questmill.operators.common.ordering import (
    SLICE_COL,
    with_range_slices,
    with_preceding_max,
    with_preceding_maxima,
)
from questmill.operators.players.saves import (
    SAVE_KEY,
    active_slot,
    characters,
    is_readable,
    get_readable_saves,
    recency_key,
    explode_slot_numbers,
    slot_count,
)
from questmill.runtime.scratch import materialize

# Bounds the rank error of approximate quantiles to 0.01 percent.
_QUANTILE_ACCURACY = 10_000


def build_save_history(uploads: DataFrame) -> DataFrame:
    """Deduplicate saves by account and version, keeping the earliest readable upload."""
    return first_per_key(
        get_readable_saves(uploads), ["account_id", "version"], ["upload_id"]
    )


def link_consecutive_saves(uploads: DataFrame) -> DataFrame:
    """Return saves that have a predecessor, with ``previous_version`` and ``previous_upload_id``."""
    versions = build_save_history(uploads).select(*SAVE_KEY)
    # Versions are distinct seconds, so an account's daily slice has at most 86,400 rows.
    by_day = versions.withColumn(SLICE_COL, floor_div("version", SECONDS_PER_DAY))
    save = F.struct("version", "upload_id")
    linked = with_preceding_max(by_day, ["account_id"], ["version"], save, "previous")
    return linked.filter(F.col("previous").isNotNull()).select(
        *versions.columns,
        F.col("previous.version").alias("previous_version"),
        F.col("previous.upload_id").alias("previous_upload_id"),
    )


def get_slot_transitions(
    save_pairs: DataFrame, saves: DataFrame, fields: Sequence[str]
) -> DataFrame:
    """Return ``<field>`` and ``previous_<field>`` for each ``slot`` in both saves of a pair.

    Saves are ordered using only their key columns, and their fields are joined in by id afterwards.
    The fields are never broadcast, as they may be far larger than their file sizes suggest.
    """
    save_data = saves.select("upload_id", "slots", *fields).dropDuplicates(
        ["upload_id"]
    )
    previous_data = save_data.toDF(*(f"previous_{name}" for name in save_data.columns))
    all_fields = [*fields, *(f"previous_{field}" for field in fields)]
    return (
        save_pairs.join(save_data.hint("merge"), "upload_id")
        .join(previous_data.hint("merge"), "previous_upload_id")
        .select("*", explode_slot_numbers(F.least("slots", "previous_slots")))
        .select(
            *save_pairs.columns,
            "slot",
            *(F.get(field, F.col("slot")).alias(field) for field in all_fields),
        )
    )


def find_rollbacks(uploads: DataFrame) -> DataFrame:
    """Find slots that lost play time or flags between two consecutive saves."""
    fields = ["seconds_played", "flags"]
    transitions = get_slot_transitions(
        link_consecutive_saves(uploads), get_readable_saves(uploads), fields
    )
    seconds_lost = F.greatest(
        F.col("previous_seconds_played") - F.col("seconds_played"), F.lit(0)
    )
    truncated_previous_flags = truncate_bitmap("previous_flags", F.col("flags.size"))
    keys = ["account_id", "version", "slot", "previous_version", "seconds_lost"]
    lost_flag_words = explode_nonzero_words(
        transitions.withColumn("seconds_lost", seconds_lost),
        keys,
        truncated_previous_flags,
        unless="flags",
        keep=F.col("seconds_lost") > 0,
    )
    return lost_flag_words.groupBy(*keys).agg(
        F.sum(F.bit_count("word")).alias("flags_lost")
    )


def count_deaths_by_waypoint(uploads: DataFrame) -> DataFrame:
    """Count deaths between saves of the same character by the earlier save's last waypoint."""
    fields = ["name", "deaths", "last_waypoint_id"]
    return (
        get_slot_transitions(
            link_consecutive_saves(uploads), get_readable_saves(uploads), fields
        )
        .withColumnRenamed("previous_last_waypoint_id", "waypoint_id")
        .withColumn("new_deaths", F.col("deaths") - F.col("previous_deaths"))
        .filter((F.col("name") == F.col("previous_name")) & (F.col("new_deaths") > 0))
        .filter(F.col("waypoint_id").isNotNull())
        .groupBy("waypoint_id")
        .agg(
            F.sum("new_deaths").alias("deaths"),
            F.count("*").alias("intervals"),
            F.count_distinct("account_id").alias("accounts"),
        )
    )


def sessionize_saves(uploads: DataFrame, gap_seconds: int) -> DataFrame:
    """Group each account's save times into sessions, splitting on gaps over ``gap_seconds``.

    Saves are pre-aggregated into buckets of ``gap_seconds``, since a bucket cannot span two
    sessions. Gaps are counted within evenly sized range slices of the buckets, then across slices.
    """
    buckets = (
        uploads.filter("file_exists")
        .groupBy("account_id", floor_div("version", gap_seconds).alias("stretch"))
        .agg(
            F.min("version").alias("first"),
            F.max("version").alias("last"),
            F.size(F.collect_set("version")).alias("saves"),
        )
    )
    sliced = with_range_slices(buckets, ["account_id", "first"])
    slice_keys = ["account_id", SLICE_COL]

    def count_gaps(*keys: str) -> Column:
        window = Window.partitionBy(*keys).orderBy("first")
        return F.count_if(
            F.col("first") - F.lag("last").over(window) > gap_seconds
        ).over(window)

    with_gap_counts = sliced.withColumn("pauses", count_gaps(*slice_keys))
    slice_stats = with_gap_counts.groupBy(slice_keys).agg(
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        F.max("pauses").alias("inner"),
    )
    cumulative_inner_gaps = F.sum("inner").over(
        Window.partitionBy("account_id").orderBy("first")
    )
    session_offset = cumulative_inner_gaps - F.col("inner") + count_gaps("account_id")
    return (
        with_gap_counts.join(
            slice_stats.select(*slice_keys, session_offset.alias("before")), slice_keys
        )
        .withColumn("session_no", F.col("before") + F.col("pauses"))
        .groupBy("account_id", "session_no")
        .agg(
            F.min("first").alias("first_version"),
            F.max("last").alias("last_version"),
            (F.max("last") - F.min("first")).alias("duration_seconds"),
            F.sum("saves").alias("save_count"),
        )
    )


def get_views_at_refreshes(
    refreshes: DataFrame, uploads: DataFrame, choices: DataFrame
) -> DataFrame:
    """Return the displayed save and character per distinct ``account_id`` and ``requested_at``.

    ``choices`` has ``account_id``, ``received_at``, ``upload_id`` and ``selected_slot``; the choice
    with the highest id as of the refresh applies. The as-of join unions saves, choices and
    refreshes into one narrow timeline per account and scans it in range slices.
    """
    saves = get_readable_saves(uploads)
    event_time = F.col("received_at").alias("requested_at")
    choice_cols = ["upload_id", "selected_slot"]
    valid_choices = choices.dropna(subset=["account_id", "received_at", *choice_cols])
    events = [
        saves.select("account_id", event_time, recency_key().alias("save")),
        valid_choices.select(
            "account_id", event_time, F.struct(*choice_cols).alias("choice")
        ),
        refreshes.select(
            "account_id", "requested_at", F.lit(True).alias("is_refresh")
        ).distinct(),
    ]
    # Nulls sort first, so a refresh includes saves and choices with the same timestamp.
    order_cols = ["requested_at", "is_refresh"]
    timeline = union_all(events, fill_missing=True).dropna(subset="account_id")
    with_state = with_preceding_maxima(
        with_range_slices(timeline, ["account_id", *order_cols, "save", "choice"]),
        ["account_id"],
        order_cols,
        {"loaded": F.col("save"), "holding": F.col("choice")},
    )
    refresh_states = with_state.filter("is_refresh").select(
        "account_id",
        "requested_at",
        descending_sort_key("loaded.earliness").alias("upload_id"),
        "loaded.version",
        "holding.selected_slot",
    )
    fields = ["name", "level", "seconds_played"]
    save_data = saves.select(
        "upload_id", "slots", active_slot().alias("active_slot"), *fields
    )
    has_save = F.col("upload_id").isNotNull()
    slot = F.coalesce("selected_slot", "active_slot")
    has_slot = slot.between(0, F.col("slots") - 1)
    return skew_join(refresh_states, save_data.distinct(), "upload_id").select(
        "account_id",
        "requested_at",
        F.when(has_slot, "ok")
        .when(has_save, "no_slot")
        .otherwise("no_save")
        .alias("status"),
        "upload_id",
        "version",
        F.when(has_save, slot).alias("slot"),
        F.when(has_save, F.col("selected_slot").isNotNull()).alias("chosen"),
        *(F.when(has_slot, F.get(field, slot)).alias(field) for field in fields),
    )


def find_short_bitmaps(uploads: DataFrame, catalog_rows: DataFrame) -> DataFrame:
    """Find slots whose bitmap is too short for the catalog and count the out-of-range rows.

    The result depends only on bitmap size, so distinct sizes and distinct byte offsets are combined
    in a single running total. The number of each is bounded by the byte length of a full bitmap.
    """
    sizes = F.transform(
        "slot_data.event_flags", lambda flags: F.zeroifnull(byte_length(flags))
    )
    slot_sizes = F.posexplode(F.slice(sizes, 1, slot_count())).alias(
        "slot", "bitmap_size"
    )
    slots = materialize(uploads.filter(is_readable()).select(*SAVE_KEY, slot_sizes))
    counts_by_offset = catalog_rows.groupBy(bit_byte_offset("bit").alias("offset")).agg(
        F.count_if(F.col("kind") == "boss").alias("bosses"),
        F.count_if(F.col("kind") == "waypoint").alias("waypoints"),
    )
    combined = union_all(
        [counts_by_offset, slots.select("bitmap_size").distinct()], fill_missing=True
    )
    offset_window = Window.orderBy(F.coalesce("offset", "bitmap_size").desc())
    out_of_range = combined.select(
        "bitmap_size",
        F.sum("bosses").over(offset_window).alias("bosses_beyond"),
        F.sum("waypoints").over(offset_window).alias("waypoints_beyond"),
        F.min("offset").over(offset_window).alias("first_offset"),
        (F.max("offset").over(offset_window) + 1 - F.col("bitmap_size")).alias(
            "missing_bytes"
        ),
    )
    short_bitmaps = slots.join(
        broadcast_if_small(out_of_range.dropna()), "bitmap_size"
    ).distinct()
    return short_bitmaps.select(
        "upload_id", "slot", "account_id", "version", *out_of_range.columns
    )


def estimate_playtime_quantiles(uploads: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of play time per level band."""
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    estimates = F.percentile_approx(
        "seconds_played", list(quantiles.values()), _QUANTILE_ACCURACY
    )
    return (
        characters(build_save_history(uploads))
        .filter(F.col("seconds_played").isNotNull())
        .groupBy(level_band("level").alias("level_band"))
        .agg(
            F.count("*").alias("observations"),
            *(estimates[i].alias(name) for i, name in enumerate(quantiles)),
        )
    )
