"""Jobs that convert and download item icons and serve them to the dashboards."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from questmill.functions.binary import byte_length
from questmill.operators.common.joins import get_pending_rows, union_all
from questmill.operators.gamedata import sheets
from questmill.operators.gamedata.entities import ITEM_KINDS, filter_by_kind
from questmill.operators.icons import textures, traffic, wiki
from questmill.runtime.actions import run_concurrently
from questmill.runtime.scratch import materialize
from questmill.sources.file_store import FileStore
from questmill.sources.http import LiveHttpClient, RecordedHttpClient
from questmill.sources.outputs import OutputFolder
from questmill.sources.tables import Tables

ICON_STORE = "icon_store"
WIKI_URL = "https://wiki.example/items/"
DOWNLOAD_SCHEMA = """
    kind string, icon_id bigint, name string, status string, http_status int, image_url string,
    path string, size bigint, sha256 string
"""


def convert_icons(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Convert the texture of every referenced icon to a PNG in the icon store.

    Existing staged or stored icons are preserved. Missing and invalid textures are reported.
    """
    tables = Tables(spark, data_dir)
    store = _get_icon_store(spark, out_dir)
    items = filter_by_kind(tables.entity_rows, *ITEM_KINDS)
    conversion_plan = textures.plan_conversions(
        items, tables.stage_files, _get_existing_icons(tables, store)
    )
    icons = materialize(textures.convert_textures(conversion_plan, tables.stage_files))
    failures = icons.filter(F.col("path").isNull()).select("icon_id", "status")
    run_concurrently(
        spark,
        lambda: store.add(icons.filter(F.col("status") == "converted")),
        lambda: OutputFolder.for_job(spark, out_dir, "convert_icons").publish(
            failures=failures
        ),
    )
    return icons.drop("content")


def icon_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the weapon and spell icons that are not staged, each with an item name for lookup."""
    tables = Tables(spark, data_dir)
    return _build_icon_worklist(tables, textures.filter_icon_files(tables.stage_files))


def icon_image_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the URL of each missing icon from its item's staged wiki page."""
    pages = wiki.get_stored_pages(Tables(spark, data_dir).stage_files)
    return wiki.with_image_urls(
        icon_worklist(spark, data_dir).drop("target_path"), pages
    )


def download_icons(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    wiki_url: str = WIKI_URL,
    live: bool = False,
) -> DataFrame:
    """Download each missing icon from its ``<wiki_url><item name>`` page into the icon store.

    Responses are replayed from ``http_responses``. If ``live`` is set or that table is missing, real
    HTTP requests are sent. Each icon's ``status`` is ``downloaded``, ``page_failed``, ``no_image`` or
    ``image_failed``; goods are ``skipped`` if the same icon was downloaded for a weapon. Failures are
    reported with their URL and retried on the next run. Stored icons are never requested.
    """
    tables = Tables(spark, data_dir)
    has_recorded_responses = tables.has("http_responses")
    http_client = (
        RecordedHttpClient(tables.http_responses)
        if has_recorded_responses and not live
        else LiveHttpClient()
    )
    store = _get_icon_store(spark, out_dir)
    missing_icons = materialize(
        _build_icon_worklist(tables, _get_existing_icons(tables, store))
    )

    is_downloaded = F.col("status") == "downloaded"
    weapon_results = materialize(
        wiki.fetch_images(
            filter_by_kind(missing_icons, "weapon"), http_client, wiki_url
        )
    )
    goods = filter_by_kind(missing_icons, "goods")
    weapon_downloads = weapon_results.filter(is_downloaded)
    goods_results = materialize(
        wiki.fetch_images(
            get_pending_rows(goods, weapon_downloads, ["icon_id"]),
            http_client,
            wiki_url,
        )
    )
    skipped = goods.join(weapon_downloads, "icon_id", "left_semi").withColumn(
        "status", F.lit("skipped")
    )
    results = union_all(
        [weapon_results, goods_results, skipped], fill_missing=True
    ).withColumns(
        {
            "path": F.when(is_downloaded, F.col("target_path")),
            "size": byte_length("content"),
            "sha256": F.sha2("content", 256),
        }
    )
    store.add(results.filter(is_downloaded))
    failures = results.filter(~is_downloaded & (F.col("status") != "skipped"))
    output = OutputFolder.for_job(spark, out_dir, "download_icons")
    output.publish(
        report=results.drop("content", "target_path", "url"),
        failures=failures.select("kind", "icon_id", "status", "url", "http_status"),
    )
    return output.read_latest("report", DOWNLOAD_SCHEMA)


def serve_icons(
    spark: SparkSession, data_dir: str, icon_dir: str | None = None
) -> DataFrame:
    """Build a response for every icon request, with the image encoded as a data URI.

    Serves the staged icons plus any that were converted or downloaded into ``icon_dir``.
    """
    tables = Tables(spark, data_dir)
    icons = textures.filter_icon_files(tables.stage_files)
    if icon_dir:
        store = FileStore(OutputFolder.of_earlier_job(spark, icon_dir, ICON_STORE))
        icons = store.together_with(icons)
    return traffic.build_icon_responses(tables.icon_requests, icons)


def approx_active_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of active dashboard accounts per day and per rolling week."""
    return traffic.estimate_active_accounts(Tables(spark, data_dir).icon_requests)


def approx_hot_icons(
    spark: SparkSession, data_dir: str, min_share: float = 0.005
) -> DataFrame:
    """Find cache candidates: icons estimated to receive at least ``min_share`` of all requests."""
    return traffic.estimate_hot_icons(Tables(spark, data_dir).icon_requests, min_share)


def _get_icon_store(spark: SparkSession, out_dir: str | None) -> FileStore:
    """Return the icon store, shared by conversions and downloads to avoid duplicate work."""
    return FileStore(OutputFolder.for_job(spark, out_dir, ICON_STORE))


def _get_existing_icons(tables: Tables, store: FileStore) -> DataFrame:
    return store.together_with(textures.filter_icon_files(tables.stage_files))


def _build_icon_worklist(tables: Tables, existing_icons: DataFrame) -> DataFrame:
    return wiki.find_missing_icons(
        sheets.join_item_names(tables.entity_rows, tables.messages), existing_icons
    )
