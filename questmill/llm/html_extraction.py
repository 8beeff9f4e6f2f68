"""Extract the main text of web pages using per-host voting on DOM paths.

Each page scores its containers and votes for the best one, identified by its path of tags and
classes with numbers stripped. Spark aggregates the votes per host. Each page is then extracted at
its host's winning paths, which corrects pages where, say, a long comment thread outscores a short
article. The same aggregation detects suspected boilerplate blocks that repeat verbatim across a
host's articles.
"""

import json
import re
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from questmill.llm.batches import add_arrow_columns
from questmill.llm.html_page import Page
from questmill.llm.steps import join_results, store, workspace
from questmill.llm.url_filter import parse_url_parts
from questmill.operators.common.joins import balanced_join, skew_join

_SIBLING_INDEX_PATTERN = re.compile(r":\d+")
# A boilerplate vote is this prefix plus the hash of the block's text. No DOM path starts with it.
_BOILERPLATE_PREFIX = "#"
_MIN_BOILERPLATE_VOTES = 3


def extract_main_text(pages: DataFrame, min_share: float = 0.2) -> DataFrame:
    """Add each page's article ``text`` and ``content_path``, derived from ``url`` and ``html``.

    Menus, headers, footers, sidebars, notices, ads, forms, scripts, styles and comments are
    removed. Character references are decoded, whitespace within a block is collapsed to one space,
    and blocks are joined with newlines.

    A path wins if it gets at least ``min_share`` of its host's votes. Votes are deduplicated by
    text, so neither duplicate pages nor a long notice on every page can dominate. If several paths
    win, a page uses the one with the highest score times squared share, breaking ties by share and
    then by the path that sorts last. A page with none of the winning paths, or no host, falls back
    to its own best path. If there is no article (e.g. null ``html``), the text is empty and the
    path is null.

    Within the article, a link list or a block with a boilerplate-like name is kept unless its exact
    text appears in at least ``min_share`` of the host's articles and in at least three. Each page,
    however long, is parsed by a single task, which needs on the order of a hundred bytes per tag.
    """
    host = F.nullif(parse_url_parts("url")[0], F.lit(""))
    host_pages = pages.select(host.alias("key"), "html").dropna()
    page_votes = add_arrow_columns(
        host_pages,
        ["html"],
        lambda: _compute_votes,
        "votes array<string>, digest binary",
    )
    votes = page_votes.select(
        "key", "digest", F.explode("votes").alias("name")
    ).distinct()
    is_path = ~F.col("name").startswith(_BOILERPLATE_PREFIX)
    count = F.col("count")
    with workspace(pages.sparkSession) as scratch_dir:
        votes = store(votes.groupBy("key", "name").count(), scratch_dir)
        totals = votes.filter(is_path).groupBy("key").agg(F.sum(count).alias("total"))
        votes_with_totals = skew_join(
            votes.filter(is_path | (count >= _MIN_BOILERPLATE_VOTES)), totals, "key"
        )
        share = count / F.col("total")
        shares_json = F.to_json(
            F.map_from_entries(F.collect_list(F.struct("name", share)))
        )
        winners = (
            votes_with_totals.filter(share >= min_share)
            .groupBy("key")
            .agg(shares_json.alias("content_path"))
        )
        pages_with_shares = join_results(pages, host, winners, balanced_join)
    schema = "text string, content_path string"
    return add_arrow_columns(
        pages_with_shares, ["html", "content_path"], lambda: _extract_texts, schema
    )


def _parse_pages(htmls: pa.Array) -> Iterator[Page]:
    sources = htmls.cast(pa.large_binary()).fill_null(b"").to_pylist()
    return map(Page, (source.decode("utf-8-sig", "replace") for source in sources))


def _compute_votes(htmls: pa.Array) -> tuple:
    def compute_page_votes(page: Page) -> tuple[list[str], bytes | None]:
        if (path := page.best_path()) is None:
            return [], None
        boilerplate_keys = map(_boilerplate_key, page.doubts_at(path))
        return [path, *boilerplate_keys], xxhash.xxh64_digest(
            page.text_at(path).encode()
        )

    return tuple(zip(*map(compute_page_votes, _parse_pages(htmls))))


def _boilerplate_key(text: str) -> str:
    return _BOILERPLATE_PREFIX + xxhash.xxh64_hexdigest(text.encode())


def _extract_texts(htmls: pa.Array, winners: pa.Array) -> tuple:
    def extract_page_text(
        page: Page, shares_json: str | None
    ) -> tuple[str, str | None]:
        shares = json.loads(shares_json or "{}")
        if (path := _choose_content_path(page, shares)) is None:
            return "", None
        return (
            page.text_at(
                path, is_furniture=lambda text: _boilerplate_key(text) in shares
            ),
            path,
        )

    return tuple(zip(*map(extract_page_text, _parse_pages(htmls), winners.to_pylist())))


def _choose_content_path(page: Page, shares: dict[str, float]) -> str | None:
    page_best_path = page.best_path()
    candidates = {
        path: share for path, share in shares.items() if page.score_at(path) is not None
    }
    if not candidates:
        return page_best_path
    if page_best_path is not None:
        # An extra element can shift the article's sibling index; give that path half the share.
        normalized_path = _SIBLING_INDEX_PATTERN.sub("", page_best_path)
        matching_shares = [
            share
            for path, share in candidates.items()
            if _SIBLING_INDEX_PATTERN.sub("", path) == normalized_path
        ]
        if matching_shares:
            candidates.setdefault(page_best_path, max(matching_shares) / 2)
    scored_paths = [
        (page.score_at(path) * share**2, share, path)
        for path, share in candidates.items()
    ]
    score, _, path = max(scored_paths)
    # Trust the host's path if it has text, even when a boilerplate-like wrapper zeroes its score.
    return path if score or page.text_at(path) else None
