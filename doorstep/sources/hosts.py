"""Download hosts. Each takes a DataFrame of links and returns a DataFrame of outcomes.

`fetch` writes each response body to its row's `file_path` in the task that receives it, so an
interrupted run keeps its downloads and the next run resumes partial transfers. It preserves the
input columns and adds:

- `outcome`: `no_link`, `too_many_redirects`, `unreachable`, `http_error` or `ok`;
- `final_url` and `redirects`, unless the link is null or the redirect limit is exceeded;
- `http_status`, if the host returned a final response;
- `size_bytes` and `sha256` of the body, for `ok` only.
"""

import hashlib
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from email.utils import format_datetime, mktime_tz, parsedate_tz
from functools import partial
from urllib.parse import urljoin

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, lit, when

from doorstep.operators.chains import follow_chains
from doorstep.operators.joins import (
    broadcast_if_small,
    measure_size_bytes,
    union_by_name,
)
from doorstep.session import materialise
from doorstep.sources.file_tree import READ_CHUNK_BYTES, Folder
from doorstep.sources.row_tasks import flat_map_rows
from doorstep.sources.transfers import Transfer

try:
    import requests
except ImportError:
    requests = None

MAX_REDIRECTS = 30
REDIRECT_STATUSES = [301, 302, 303, 307, 308]

_DIGEST_SCHEMA = "size_bytes bigint, sha256 string"


class Host(ABC):
    """Base class for download hosts."""

    def fetch(self, links_df: DataFrame, root: str) -> DataFrame:
        """Fetch each row's `link`. Failures are recorded in `outcome` and don't stop other rows."""
        requests_df = links_df.withColumn("stored_at", lit(None).cast("timestamp"))
        return self.fetch_if_newer(requests_df, root).drop(
            "stored_at", "released_at", "is_current"
        )

    @abstractmethod
    def fetch_if_newer(self, links_df: DataFrame, root: str) -> DataFrame:
        """Like `fetch`, but conditional on `stored_at`, the timestamp of the stored copy, if any.

        Adds `released_at`, the remote modification time, to `ok` rows where known. If the remote
        file is no newer than the copy, `is_current` is true and no body is downloaded or hashed.
        """


@dataclass(frozen=True)
class RecordedHost(Host):
    """Replays recorded responses from a `host_responses` table, such as a crawl."""

    responses: DataFrame

    def fetch_if_newer(self, links_df: DataFrame, root: str) -> DataFrame:
        """Resolve the links, then read each body once. Small download lists are broadcast."""
        is_ok = col("outcome") == "ok"
        tree = Folder(root)
        log_df = self.look_up(links_df, col("modified_at").alias("released_at"))
        log_df = log_df.withColumn("released_at", when(is_ok, col("released_at")))
        log_df = materialise(
            log_df.selectExpr("*", "(released_at <= stored_at) IS TRUE AS is_current")
        )

        def save_body(row: dict) -> Iterator[dict]:
            body = row["body"] or b""
            transfer = Transfer(
                tree, row["file_path"], hashlib.sha256(body).hexdigest()
            )
            offset = transfer.received_bytes()
            yield transfer.complete([body[offset:]], offset)

        needs_download = is_ok & ~col("is_current")
        pending_df = broadcast_if_small(
            log_df.filter(needs_download), measure_size_bytes(log_df)
        )
        bodies_df = self.responses.select(col("url").alias("final_url"), "body")
        saved_df = flat_map_rows(
            bodies_df.join(pending_df, "final_url"),
            save_body,
            _DIGEST_SCHEMA,
            log_df.columns,
        )
        return materialise(union_by_name([saved_df, log_df.filter(~needs_download)]))

    def look_up(self, links_df: DataFrame, *extra_cols: Column) -> DataFrame:
        """Return the outcomes without saving files, adding `extra_cols` from the final response."""
        redirects_df = self.responses.filter(
            col("http_status").isin(REDIRECT_STATUSES)
        ).select(col("url").alias("start"), col("redirect_to").alias("next"))
        targets_df = follow_chains(redirects_df.dropna(), max_hops=MAX_REDIRECTS)
        is_direct = isnull("start") & isnotnull("link")
        resolved_df = links_df.join(
            targets_df, col("link") == col("start"), "left"
        ).select(
            *links_df.columns,
            when(is_direct, col("link")).otherwise(col("end")).alias("final_url"),
            when(is_direct, 0).otherwise(col("hops")).alias("redirects"),
        )
        responses_df = self.responses.select(
            col("url").alias("final_url"), "http_status", *extra_cols
        )
        outcome = (
            when(isnull("link"), "no_link")
            .when(isnull("final_url"), "too_many_redirects")
            .when(isnull("http_status"), "unreachable")
            .when(col("http_status") == 200, "ok")
            .otherwise("http_error")
        )
        return resolved_df.join(responses_df, "final_url", "left").withColumn(
            "outcome", outcome
        )


@dataclass(frozen=True)
class WebHost(Host):
    """Requests links over HTTP from the executors, at most `connections` at a time.

    `new_session` is an optional session factory, e.g. for authentication, retries or a proxy.
    """

    connections: int = 16
    timeout_seconds: float = 60
    new_session: Callable[[], "requests.Session"] | None = None

    def __post_init__(self) -> None:
        if requests is None:
            raise ImportError(
                "downloading over HTTP needs Requests: install doorstep[web]"
            )

    def fetch_if_newer(self, links_df: DataFrame, root: str) -> DataFrame:
        """Request every link once, and stream each body to its file."""
        schema = (
            "outcome string, final_url string, redirects int, http_status int, "
            f"released_at timestamp, is_current boolean, {_DIGEST_SCHEMA}"
        )
        partitioned_df = links_df.repartition(self.connections)
        fetch_link = partial(self._request, Folder(root))
        return materialise(
            flat_map_rows(partitioned_df, fetch_link, schema, links_df.columns)
        )

    def _request(self, tree: Folder, row: dict) -> Iterator[dict]:
        if row["link"] is None:
            yield {"outcome": "no_link", "is_current": False}
            return
        with (self.new_session or requests.Session)() as session:
            # Range offsets refer to the encoded bytes, so disable HTTP compression.
            session.headers["Accept-Encoding"] = "identity"
            options = {
                "allow_redirects": False,
                "timeout": self.timeout_seconds,
                "stream": True,
            }
            yield {"is_current": False} | _fetch_with_redirects(
                partial(session.get, **options), tree, row
            )


def _fetch_with_redirects(http_get: Callable, tree: Folder, row: dict) -> dict:
    url = row["link"]
    stored_at = row["stored_at"]
    headers = {}
    if stored_at:
        headers["If-Modified-Since"] = format_datetime(
            stored_at.astimezone(UTC), usegmt=True
        )
    for redirect_count in range(MAX_REDIRECTS + 1):
        redirect_info = {"final_url": url, "redirects": redirect_count}
        try:
            with http_get(url, headers=headers) as response:
                status, released_at = response.status_code, _parse_last_modified(
                    response
                )
                if status == 200 or (status == 304 and stored_at):
                    result = {
                        "outcome": "ok",
                        "http_status": status,
                        "released_at": released_at,
                    }
                    if status == 304 or (
                        stored_at and released_at and released_at <= stored_at
                    ):
                        return redirect_info | result | {"is_current": True}
                    return (
                        redirect_info
                        | result
                        | _download_body(
                            http_get, url, response, tree, row["file_path"]
                        )
                    )
        except (requests.RequestException, ValueError):
            return redirect_info | {"outcome": "unreachable"}
        if status not in REDIRECT_STATUSES or "location" not in response.headers:
            return redirect_info | {"outcome": "http_error", "http_status": status}
        url = urljoin(url, response.headers["location"])
    return {"outcome": "too_many_redirects"}


def _download_body(
    http_get: Callable, url: str, response: "requests.Response", tree: Folder, path: str
) -> dict:
    """Resume a partial download of this version if the host allows, or else save the full body."""
    version = response.headers.get("ETag") or response.headers.get("Last-Modified")
    transfer = Transfer(tree, path, version)
    if offset := transfer.received_bytes():
        with http_get(
            url, headers={"Range": f"bytes={offset}-", "If-Range": version}
        ) as range_response:
            content_range = range_response.headers.get("Content-Range", "")
            if range_response.status_code == 206 and content_range.startswith(
                f"bytes {offset}-"
            ):
                return transfer.complete(
                    range_response.iter_content(READ_CHUNK_BYTES), offset
                )
    return transfer.complete(response.iter_content(READ_CHUNK_BYTES))


def _parse_last_modified(response: "requests.Response") -> datetime | None:
    date_tuple = parsedate_tz(response.headers.get("Last-Modified"))
    return date_tuple and datetime.fromtimestamp(mktime_tz(date_tuple), UTC)
