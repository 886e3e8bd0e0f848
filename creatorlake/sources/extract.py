"""Extraction of raw API responses onto the landing table.

Requests are spread over executors (``repartition`` by request key, then
``mapInPandas``), so concurrency is bounded by the partition count. For every
channel id two calls are made: the channel resource and the channel's videos,
following ``nextPageToken`` until the API stops returning one. Only URLs whose
host is on the allow-list are fetched; others land as refused rows. The
caller supplies ``fetch(url, request) -> (status, body)`` and keeps credentials
inside it, never in columns. Spark may retry a task, so the result should be
written to landing before anything else reads it.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from urllib.parse import urlencode, urlparse

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creatorlake.operators.incremental import load_id_of

# API endpoints and the parts requested from them.
API_BASE = "https://www.googleapis.com/youtube/v3"
CHANNEL_PARTS = "snippet,statistics"
VIDEO_PARTS = "snippet,contentDetails,statistics"
PAGE_SIZE = 50

EXTRACT_SCHEMA = (
    "resource STRING, request_key STRING, page_no INT, url STRING, http_status INT, payload STRING, error STRING"
)

Fetch = Callable[[str, dict], tuple[int, str]]


def request_url(resource: str, key: str, page_token: str | None = None, base: str = API_BASE) -> str:
    """URL of one API call for a channel id."""
    if resource == "channels":
        query = {"part": CHANNEL_PARTS, "id": key}
    else:
        query = {"part": VIDEO_PARTS, "channelId": key, "maxResults": PAGE_SIZE}
    if page_token:
        query["pageToken"] = page_token
    return f"{base}/{resource}?{urlencode(query)}"


def _next_token(body: str) -> str | None:
    try:
        doc = json.loads(body)
    except (ValueError, TypeError):
        return None
    token = doc.get("nextPageToken") if isinstance(doc, dict) else None
    return token if isinstance(token, str) and token else None


def _calls(fetch: Fetch, allowed: frozenset[str], base: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for request in batch.to_dict("records"):
                key = request["request_key"]
                for resource in ("channels", "videos"):
                    token, page, seen = None, 0, set()
                    while True:
                        url = request_url(resource, key, token, base)
                        host = urlparse(url).hostname or ""
                        if host not in allowed:
                            out.append((resource, key, page, url, None, None, f"host {host} is not allowed"))
                            break
                        try:
                            status, body = fetch(url, request)
                            error = None if 200 <= status < 300 else f"HTTP {status}"
                        except Exception as exc:  # a failed call lands as an error row
                            status, body, error = None, None, f"{type(exc).__name__}: {exc}"
                        out.append((resource, key, page, url, status, body, error))
                        token = _next_token(body) if error is None and resource == "videos" else None
                        if token is None or token in seen:
                            break
                        seen.add(token)
                        page += 1
            yield pd.DataFrame(out, columns=["resource", "request_key", "page_no", "url", "http_status",
                                             "payload", "error"])

    return run


def api_extract(
    requests: DataFrame,
    fetch: Fetch,
    allowed_hosts: list[str],
    extracted_at: Column,
    partitions: int = 8,
    base: str = API_BASE,
) -> DataFrame:
    """Fetch channel and video responses for ``requests`` (one row per ``request_key``).

    Returns landing rows: ``load_id, resource, request_key, page_no, extracted_at,
    extract_date, url, http_status, payload, error``. Successful calls have a
    payload and no error.
    """
    calls = _calls(fetch, frozenset(allowed_hosts), base)
    fetched = requests.repartition(partitions, "request_key").mapInPandas(calls, EXTRACT_SCHEMA)
    stamped = fetched.withColumn("extracted_at", extracted_at.cast("timestamp_ntz"))
    return stamped.select(
        load_id_of(F.col("resource"), F.col("extracted_at"), F.col("payload")).alias("load_id"),
        "resource",
        "request_key",
        "page_no",
        "extracted_at",
        F.to_date("extracted_at").alias("extract_date"),
        "url",
        "http_status",
        "payload",
        "error",
    )
