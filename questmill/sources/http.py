"""HTTP clients that replay recorded responses or fetch URLs on the executors."""

import time
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.parse import quote, urlsplit
from urllib.request import Request, urlopen

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from questmill.operators.common.joins import broadcast_if_small
from questmill.runtime.scratch import materialize
from questmill.runtime.tasks import flat_map_records

HTTP_OK = 200
TIMEOUT_SECONDS = 30

_URL_SAFE_CHARS = "%/:?#[]@!$&'()*+,;="
_HTTP_TOO_MANY_REQUESTS = 429


def http_get(url: str) -> tuple[int, bytes]:
    """Fetch a URL and return its status and body.

    Only HTTP and HTTPS are allowed because the URLs come from web pages.
    """
    if urlsplit(url).scheme not in ("http", "https"):
        raise ValueError("not an HTTP address")
    encoded_url = quote(url.replace("&amp;", "&"), safe=_URL_SAFE_CHARS)
    request = Request(encoded_url, headers={"User-Agent": "questmill"})
    try:
        with urlopen(request, timeout=TIMEOUT_SECONDS) as response:
            return response.status, response.read()
    except HTTPError as error:
        return error.code, b""


class HttpClient(ABC):
    """Base class for clients that resolve URLs to HTTP responses."""

    def address(self, prefix: str, page_name: Column) -> Column:
        """Build the URL for ``page_name``."""
        return F.concat(F.lit(prefix), page_name)

    @abstractmethod
    def answers(self, urls_df: DataFrame) -> DataFrame:
        """Return ``url``, ``status`` and ``body`` for the given distinct URLs.

        A URL with no response is either omitted or has a null status.
        """


@dataclass(frozen=True)
class RecordedHttpClient(HttpClient):
    """Replays responses from a table with one row per exact URL, such as crawler output."""

    responses: DataFrame

    def answers(self, urls_df: DataFrame) -> DataFrame:
        return self.responses.join(broadcast_if_small(urls_df), "url", "left_semi")


@dataclass(frozen=True)
class LiveHttpClient(HttpClient):
    """Fetches URLs with at most ``connections`` concurrent requests across the cluster.

    Timeouts, connection errors and 429 or 5xx responses are retried with exponential backoff.
    """

    get: Callable[[str], tuple[int, bytes]] = http_get
    connections: int = 8
    attempts: int = 3
    pause_seconds: float = 1.0

    def address(self, prefix: str, page_name: Column) -> Column:
        return super().address(
            prefix, F.replace(F.url_encode(page_name), F.lit("+"), F.lit("%20"))
        )

    def answers(self, urls_df: DataFrame) -> DataFrame:
        # Materialize the responses eagerly so that later actions do not repeat the requests.
        partitioned_df = urls_df.repartition(self.connections, "url")
        schema = "url string, status int, body binary"
        pauses = [
            0,
            *(self.pause_seconds * 2**retry for retry in range(self.attempts - 1)),
        ]
        return materialize(
            flat_map_records(
                partitioned_df, partial(_fetch_with_retries, self.get, pauses), schema
            )
        )


def _fetch_with_retries(
    get: Callable, pauses: list[float], row: dict
) -> Iterator[dict]:
    for pause in pauses:
        time.sleep(pause)
        try:
            status, body = get(row["url"])
        except (OSError, HTTPException):
            status, body = None, None
        except ValueError:
            return
        if status is not None and status < 500 and status != _HTTP_TOO_MANY_REQUESTS:
            break
    yield {**row, "status": status, "body": body}
