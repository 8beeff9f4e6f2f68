"""Find missing icons and download them from their items' wiki pages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from questmill.functions.basics import strip_prefix, strip_suffix
from questmill.functions.labels import icon_path
from questmill.operators.common.joins import (
    balanced_join,
    broadcast_if_small,
    skew_join,
    get_pending_rows,
)
from questmill.operators.common.keyed import first_per_key
from questmill.operators.gamedata.messages import PLACEHOLDERS
from questmill.runtime.scratch import materialize
from questmill.sources.http import HTTP_OK, HttpClient

WIKI_FOLDER = "wiki/"
WIKI_LANGUAGE = "zhocn"

# Type codes of the goods shown on dashboards: sorceries and incantations.
SPELL_TYPE_CODES = (5, 16, 17, 18)


def find_missing_icons(items: DataFrame, icons: DataFrame) -> DataFrame:
    """Return weapon and spell icons missing from ``icons``, each with its first valid item name."""
    name = F.col(f"name_{WIKI_LANGUAGE}")
    is_displayed = (F.col("kind") == "weapon") | F.col("type_code").isin(
        *SPELL_TYPE_CODES
    )
    valid_items = items.filter(is_displayed & F.col("icon_id").isNotNull())
    for placeholder in PLACEHOLDERS:
        valid_items = valid_items.filter(~name.contains(placeholder))
    required = first_per_key(
        valid_items, ["kind", "icon_id"], ["row_no", "file_name"]
    ).select(
        "kind", "icon_id", name.alias("name"), icon_path("icon_id").alias("target_path")
    )
    existing = icons.select(F.col("path").alias("target_path"))
    return get_pending_rows(required, existing, ["target_path"]).select(
        *required.columns
    )


def get_stored_pages(files: DataFrame) -> DataFrame:
    """Return the item ``name`` and page ``content`` of each stored wiki page."""
    path = F.col("path")
    return files.filter(path.startswith(WIKI_FOLDER) & path.endswith(".html")).select(
        strip_suffix(strip_prefix(path, WIKI_FOLDER), ".html").alias("name"), "content"
    )


def extract_image_url(page: Column, name: Column) -> Column:
    """Extract the last URL (the largest size) from the first image tag for ``<name>.png``."""
    start = F.position(F.concat(F.lit('<img alt="'), name, F.lit('.png"')), page)
    tag = F.substring_index(F.substr(page, F.nullif(start, F.lit(0))), "/>", 1)
    return F.try_element_at(
        F.regexp_extract_all(tag, F.lit('https:[^ "]*'), 0), F.lit(-1)
    )


def with_image_urls(missing_icons: DataFrame, pages: DataFrame) -> DataFrame:
    """Add ``status`` and ``image_url``, extracting URLs before the join to avoid shuffling pages."""
    urls = pages.select(
        "name",
        F.lit(True).alias("has_page"),
        extract_image_url(F.col("content").cast("string"), F.col("name")).alias(
            "image_url"
        ),
    )
    status = (
        F.when(F.col("has_page").isNull(), "no_page")
        .when(F.col("image_url").isNull(), "no_image")
        .otherwise("found")
    )
    return missing_icons.join(urls, "name", "left").select(
        *missing_icons.columns, status.alias("status"), "image_url"
    )


def fetch_images(
    missing_icons: DataFrame, client: HttpClient, wiki_url: str
) -> DataFrame:
    """Fetch each missing icon's wiki page and then its image, requesting each distinct URL once.

    Adds ``status``, ``image_url``, the ``url`` and ``http_status`` of the last request and, if the
    status is ``downloaded``, the ``content``. Pages are parsed in the tasks that fetch them, and
    icons that share a placeholder image are spread across tasks to avoid skew.
    """
    is_ok = F.col("status") == HTTP_OK
    body = F.coalesce("body", F.lit(b""))
    page_urls = missing_icons.select(
        "name", client.address(wiki_url, F.col("name")).alias("url")
    ).distinct()
    pages = client.answers(page_urls.select("url")).join(
        broadcast_if_small(page_urls), "url"
    )
    image_url = F.when(
        is_ok, extract_image_url(F.make_valid_utf8(body.cast("string")), F.col("name"))
    )
    image_urls = pages.select(
        "name", F.col("status").alias("page_status"), image_url.alias("image_url")
    )
    with_urls = materialize(skew_join(missing_icons, image_urls, "name"))

    images = client.answers(
        with_urls.select(F.col("image_url").alias("url")).dropna().distinct()
    )
    images = images.select(
        F.col("url").alias("image_url"),
        F.col("status").alias("image_status"),
        F.when(is_ok, body).alias("content"),
    )
    has_image_url = F.col("image_url").isNotNull()
    status = (
        F.when(F.col("content").isNotNull(), "downloaded")
        .when(has_image_url, "image_failed")
        .when(F.col("page_status") == HTTP_OK, "no_image")
        .otherwise("page_failed")
    )
    http_status = F.when(has_image_url, F.col("image_status")).otherwise(
        F.col("page_status")
    )
    return balanced_join(with_urls, images, "image_url", "left").select(
        *missing_icons.columns,
        status.alias("status"),
        http_status.alias("http_status"),
        "image_url",
        F.coalesce("image_url", client.address(wiki_url, F.col("name"))).alias("url"),
        "content",
    )
