"""API extraction with a made-up fetch function (no network; responses are invented for the test)."""

import json
from urllib.parse import parse_qs, urlparse

from pyspark.sql import functions as F

from creatorlake.sources.extract import api_extract


def fake_fetch(url, request):
    q = parse_qs(urlparse(url).query)
    if "channels" in url:
        if request["request_key"] == "UCbad":
            raise TimeoutError("no answer")
        return 200, json.dumps({"items": [{"id": request["request_key"]}]})
    page = int(q.get("pageToken", ["0"])[0])
    body = {"items": [{"id": f"v{page}"}]}
    if page < 2:
        body["nextPageToken"] = str(page + 1)
    return 200, json.dumps(body)


def test_extract_follows_pages_and_lands_errors(spark):
    ids = spark.createDataFrame([("UC1",), ("UCbad",)], "request_key string")
    at = F.lit("2025-04-01 06:00:00").cast("timestamp_ntz")
    rows = api_extract(ids, fake_fetch, ["www.googleapis.com"], at, partitions=2).collect()
    got = sorted((r.request_key, r.resource, r.page_no, r.error is None) for r in rows)
    assert got == [
        ("UC1", "channels", 0, True), ("UC1", "videos", 0, True), ("UC1", "videos", 1, True),
        ("UC1", "videos", 2, True), ("UCbad", "channels", 0, False), ("UCbad", "videos", 0, True),
        ("UCbad", "videos", 1, True), ("UCbad", "videos", 2, True),
    ]
    assert all(r.load_id is not None and str(r.extract_date) == "2025-04-01" for r in rows if r.payload)


def test_extract_refuses_hosts_off_the_allow_list(spark):
    ids = spark.createDataFrame([("UC1",)], "request_key string")
    rows = api_extract(ids, fake_fetch, ["api.example.invalid"], F.lit("2025-04-01 00:00:00"), partitions=1).collect()
    assert rows and all(r.payload is None and "not allowed" in r.error for r in rows)
