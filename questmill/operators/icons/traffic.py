"""Build responses to dashboard icon requests and estimate traffic metrics."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from questmill.functions.binary import data_uri
from questmill.functions.labels import icon_path
from questmill.functions.times import utc_date
from questmill.operators.common.joins import balanced_join

PNG_MIME_TYPE = "image/png"

# 2**14 registers give a standard error of 0.8 percent.
_SKETCH_PRECISION = 14

# Tracking this many icons bounds the error of each count to 0.04 percent of all requests.
_MAX_TRACKED_ICONS = 10_000
_NUM_SKETCH_GROUPS = 64


def build_icon_responses(requests: DataFrame, icons: DataFrame) -> DataFrame:
    """Return each distinct request with its icon as a data URI, encoding each icon only once."""
    icon_uris = icons.select(
        "path", data_uri("content", PNG_MIME_TYPE).alias("data_uri")
    )
    distinct_requests = requests.select("request_id", "icon_id").distinct()
    distinct_requests = distinct_requests.withColumn("path", icon_path("icon_id"))
    return balanced_join(
        distinct_requests, icon_uris, "path", "left", costly=True
    ).select(
        "request_id",
        "icon_id",
        F.col("data_uri").isNotNull().alias("found"),
        F.coalesce("data_uri", data_uri(F.lit(b""), PNG_MIME_TYPE)).alias("data_uri"),
    )


def estimate_active_accounts(requests: DataFrame) -> DataFrame:
    """Estimate distinct accounts for each UTC day and its trailing 7-day window.

    Requests are scanned once into daily HyperLogLog sketches, which are merged for weekly counts.
    """
    daily_sketches = (
        requests.filter(F.col("account_id").isNotNull())
        .groupBy(utc_date("requested_at").alias("day"))
        .agg(
            F.hll_sketch_agg(F.xxhash64("account_id"), _SKETCH_PRECISION).alias(
                "sketch"
            )
        )
    )
    window_end_dates = F.explode(F.sequence("day", F.date_add("day", 6))).alias(
        "request_date"
    )
    daily_estimate = F.when(
        F.col("day") == F.col("request_date"), _sketch_estimate(F.col("sketch"))
    )
    return (
        daily_sketches.select("*", window_end_dates)
        .groupBy("request_date")
        .agg(
            F.max(daily_estimate).alias("daily_accounts"),
            _sketch_estimate(F.hll_union_agg("sketch")).alias("weekly_accounts"),
        )
        .filter(F.col("daily_accounts").isNotNull())
    )


def estimate_hot_icons(requests: DataFrame, min_share: float) -> DataFrame:
    """Estimate request counts for icons with roughly ``min_share`` or more of all requests.

    Only fixed-size frequent-item sketches are shuffled. They are merged in two stages so that no
    task receives one from every input partition. The threshold is 10 percent below ``min_share``,
    so sketch error cannot exclude a qualifying icon.
    """
    threshold = 0.9 * min_share
    max_tracked = F.lit(max(_MAX_TRACKED_ICONS, math.ceil(40 / min_share)))
    partial_sketches = requests.groupBy(
        F.spark_partition_id() % _NUM_SKETCH_GROUPS
    ).agg(
        F.call_function("approx_top_k_accumulate", F.col("icon_id"), max_tracked).alias(
            "sketch"
        ),
        F.count("*").alias("total"),
    )
    # Group by a constant so that empty input yields no rows; Spark cannot merge zero sketches.
    merged = partial_sketches.groupBy(F.lit("all")).agg(
        F.call_function("approx_top_k_combine", F.col("sketch"), max_tracked).alias(
            "sketch"
        ),
        F.sum("total").alias("total"),
    )
    top_k = F.call_function(
        "approx_top_k_estimate", F.col("sketch"), F.lit(math.ceil(2 / threshold))
    )
    return (
        merged.select("total", F.inline(top_k))
        .filter(F.col("count") >= threshold * F.col("total"))
        .select(F.col("item").alias("icon_id"), F.col("count").alias("requests"))
    )


def _sketch_estimate(sketch: Column) -> Column:
    """Estimate cardinality after a self-union, since unmerged estimates depend on input order."""
    return F.hll_sketch_estimate(F.hll_union(sketch, sketch))
