"""Staging: parse raw API responses, explode items, flatten, rename and cast.

Every function takes the raw history DataFrame (``api_responses`` layout) and
is a narrow transformation up to the final de-duplication: a payload is parsed
once into a VARIANT and all fields are read from it. Replayed responses are
exact copies sharing a ``load_id``; they are removed on the small projected
rows (keyed by ``load_id`` and item position) rather than by shuffling whole
payloads. Downstream jobs that are insensitive to exact copies (latest-per-day,
history, facts) call the ``*_items`` variants and skip that shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creatorlake.functions.durations import duration_seconds
from creatorlake.functions.durations import DURATION_PATTERN
from creatorlake.functions.json import (
    COUNTER_PATTERN, counter_ok, counter_value, is_json_object, is_json_object_sql, parse_json, vget,
)
from creatorlake.functions.text import trim_outer
from creatorlake.functions.timestamps import iso_to_utc

# Counters validated per resource, as named in the API payload.
CHANNEL_COUNTERS = ("viewCount", "subscriberCount", "videoCount")
VIDEO_COUNTERS = ("viewCount", "likeCount", "commentCount")
COUNTERS_BY_RESOURCE = {"channels": CHANNEL_COUNTERS, "videos": VIDEO_COUNTERS}

# Top-level item keys the staging schema understands, per resource.
KNOWN_ITEM_KEYS = {
    "channels": ("kind", "etag", "id", "snippet", "statistics"),
    "videos": ("kind", "etag", "id", "snippet", "statistics", "contentDetails"),
}

_META = ("load_id", "resource", "request_key", "page_no", "extracted_at", "extract_date", "loaded_at")


def parse_responses(raw: DataFrame) -> DataFrame:
    """Raw rows with the payload parsed: ``doc`` (VARIANT) and ``is_valid`` (a JSON object)."""
    doc = parse_json(F.col("payload"))
    return raw.select(*_META, doc.alias("doc"), is_json_object(F.col("payload"), doc).alias("is_valid"))


def response_envelopes(raw: DataFrame) -> DataFrame:
    """One row per ``load_id``: envelope fields and item count, or ``is_corrupt``."""
    p = parse_responses(raw)
    valid = F.col("is_valid")

    def field(path: str, type_: str) -> Column:
        return F.when(valid, vget(F.col("doc"), path, type_))

    items = vget(F.col("doc"), "$.items", "array<variant>")
    return p.select(
        "load_id",
        "resource",
        "request_key",
        "extracted_at",
        field("$.kind", "string").alias("kind"),
        field("$.etag", "string").alias("etag"),
        field("$.pageInfo.totalResults", "int").alias("total_results"),
        field("$.pageInfo.resultsPerPage", "int").alias("results_per_page"),
        field("$.nextPageToken", "string").alias("next_page_token"),
        F.when(valid, F.coalesce(F.size(items), F.lit(0))).cast("int").alias("item_count"),
        (~valid).alias("is_corrupt"),
    ).dropDuplicates(["load_id"])


def _fields(item: Column, paths: dict[str, tuple[str, str]]) -> Column:
    """Values read from an item; the type ``schema`` asks for the JSON types of what is at a path."""
    return F.struct(*[
        (F.schema_of_variant(vget(item, path, "variant")) if type_ == "schema" else vget(item, path, type_)).alias(name)
        for name, (path, type_) in paths.items()
    ])


def exploded_items(
    raw: DataFrame, resource: str | None = None, fields: dict[str, tuple[str, str]] | None = None
) -> DataFrame:
    """One row per item of every valid payload (no de-duplication).

    ``item_index`` is the 0-based position. With ``fields`` (``name -> (path,
    type)``) the named values are read from each item inside the generator and
    returned as columns; otherwise ``item`` is the element as a VARIANT. Each
    payload is parsed once and each field read once: the generator's output
    cannot be re-derived by a filter pushed below it. Absent, NULL or empty
    ``items`` give no rows.
    """
    src = raw if resource is None else raw.filter(F.col("resource") == resource)
    p = parse_responses(src)
    items = F.when(F.col("is_valid"), vget(F.col("doc"), "$.items", "array<variant>"))
    if fields is not None:
        items = F.transform(items, lambda x: _fields(x, fields))
    out = p.select(*_META, F.posexplode(items).alias("item_index", "item")).withColumn(
        "item_index", F.col("item_index").cast("int")
    )
    if fields is not None:
        out = out.select(*_META, "item_index", "item.*")
    return out


def response_items(raw: DataFrame) -> DataFrame:
    """One row per item with its kind, id and sorted distinct top-level keys."""
    fields = {
        "item_kind": ("$.kind", "string"),
        "item_id": ("$.id", "string"),
        "_keys": ("$", "map<string,variant>"),
    }
    items = exploded_items(raw, fields=fields)
    return items.select(
        "load_id",
        "item_index",
        "resource",
        "request_key",
        "extracted_at",
        "item_kind",
        "item_id",
        F.coalesce(F.array_sort(F.array_distinct(F.map_keys("_keys"))), F.array().cast("array<string>")).alias(
            "field_names"
        ),
    ).dropDuplicates(["load_id", "item_index"])


def _fractions(counters: tuple[str, ...]) -> str:
    """Matches the types of statistics where a counter is a number such as 1.0, whose text would be 1."""
    return f"({'|'.join(counters)}): DECIMAL"


def _reject_reason(counters: tuple[str, ...]) -> Column:
    """'missing_key', 'bad_counter' or NULL from the item's ``_id``, ``_types`` and ``_c_*`` columns."""
    ok = ~F.coalesce(F.col("_types").rlike(_fractions(counters)), F.lit(False))
    for name in counters:
        ok = ok & counter_ok(F.col(f"_c_{name}"))
    has_key = F.col("_id").isNotNull() & (F.col("_id") != "")
    return F.when(~has_key, F.lit("missing_key")).when(~ok, F.lit("bad_counter"))


def _check_fields(counters: tuple[str, ...]) -> dict[str, tuple[str, str]]:
    out = {"_id": ("$.id", "string"), "_types": ("$.statistics", "schema")}
    for name in counters:
        out[f"_c_{name}"] = (f"$.statistics.{name}", "string")
    return out


CHANNEL_FIELDS = {
    **_check_fields(CHANNEL_COUNTERS),
    "_title": ("$.snippet.title", "string"),
    "description": ("$.snippet.description", "string"),
    "custom_url": ("$.snippet.customUrl", "string"),
    "_published": ("$.snippet.publishedAt", "string"),
    "localized_title": ("$.snippet.localized.title", "string"),
    "localized_description": ("$.snippet.localized.description", "string"),
    "country": ("$.snippet.country", "string"),
    "is_subscriber_count_hidden": ("$.statistics.hiddenSubscriberCount", "boolean"),
    "thumbnails": ("$.snippet.thumbnails", "map<string,variant>"),
}

VIDEO_FIELDS = {
    **_check_fields(VIDEO_COUNTERS),
    "channel_id": ("$.snippet.channelId", "string"),
    "_title": ("$.snippet.title", "string"),
    "_published": ("$.snippet.publishedAt", "string"),
    "duration_text": ("$.contentDetails.duration", "string"),
}


def channel_items(raw: DataFrame) -> DataFrame:
    """Accepted channel observations without removing replayed copies."""
    items = exploded_items(raw, "channels", CHANNEL_FIELDS)
    hidden = F.col("is_subscriber_count_hidden")
    return items.filter(_reject_reason(CHANNEL_COUNTERS).isNull()).select(
        "load_id",
        F.col("_id").alias("channel_id"),
        "extracted_at",
        "loaded_at",
        "extract_date",
        "item_index",
        trim_outer(F.col("_title")).alias("title"),
        "description",
        "custom_url",
        iso_to_utc(F.col("_published")).alias("published_at"),
        "localized_title",
        "localized_description",
        "country",
        counter_value(F.col("_c_viewCount")).alias("view_count"),
        F.when(~F.coalesce(hidden, F.lit(False)), counter_value(F.col("_c_subscriberCount"))).alias(
            "subscriber_count"
        ),
        hidden.alias("is_subscriber_count_hidden"),
        counter_value(F.col("_c_videoCount")).alias("video_count"),
        "thumbnails",
    )


CHANNEL_OBSERVATION_COLUMNS = (
    "load_id", "channel_id", "extracted_at", "loaded_at", "title", "description", "custom_url",
    "published_at", "localized_title", "localized_description", "country", "view_count",
    "subscriber_count", "is_subscriber_count_hidden", "video_count",
)


def channel_observations(raw: DataFrame) -> DataFrame:
    """Channel staging (``stg_channels``): one typed row per accepted channel item."""
    return (
        channel_items(raw)
        .select(*CHANNEL_OBSERVATION_COLUMNS, "item_index")
        .dropDuplicates(["load_id", "item_index"])
        .drop("item_index")
    )


def video_items(raw: DataFrame) -> DataFrame:
    """Accepted video observations without removing replayed copies."""
    items = exploded_items(raw, "videos", VIDEO_FIELDS)
    duration = F.col("duration_text")
    return items.filter(_reject_reason(VIDEO_COUNTERS).isNull()).select(
        "load_id",
        F.col("_id").alias("video_id"),
        "channel_id",
        "extracted_at",
        "loaded_at",
        "extract_date",
        "item_index",
        trim_outer(F.col("_title")).alias("title"),
        iso_to_utc(F.col("_published")).alias("published_at"),
        "duration_text",
        duration_seconds(duration).alias("duration_seconds"),
        counter_value(F.col("_c_viewCount")).alias("view_count"),
        counter_value(F.col("_c_likeCount")).alias("like_count"),
        counter_value(F.col("_c_commentCount")).alias("comment_count"),
    )


VIDEO_OBSERVATION_COLUMNS = (
    "load_id", "video_id", "channel_id", "extracted_at", "loaded_at", "title", "published_at",
    "duration_text", "duration_seconds", "view_count", "like_count", "comment_count",
)


def video_observations(raw: DataFrame) -> DataFrame:
    """Video staging (``stg_videos``): one typed row per accepted video item."""
    return (
        video_items(raw)
        .select(*VIDEO_OBSERVATION_COLUMNS, "item_index")
        .dropDuplicates(["load_id", "item_index"])
        .drop("item_index")
    )


def staging_rejects(raw: DataFrame) -> DataFrame:
    """Responses and items staging cannot accept, each with one reason.

    One pass: each payload is parsed once and exploded with an outer generator,
    so a corrupt payload yields one row (no item) and a valid one yields its
    items, checked against its resource's counters.
    """
    counters = sorted({c for cs in COUNTERS_BY_RESOURCE.values() for c in cs})
    p = parse_responses(raw)
    items = F.when(
        F.col("is_valid"),
        F.transform(vget(F.col("doc"), "$.items", "array<variant>"), lambda x: _fields(x, _check_fields(tuple(counters)))),
    )
    e = p.select("load_id", "resource", "is_valid", F.posexplode_outer(items).alias("item_index", "item")).select(
        "load_id", "resource", "is_valid", F.col("item_index").cast("int").alias("item_index"), "item.*"
    )
    by_resource = None
    for resource, cs in COUNTERS_BY_RESOURCE.items():
        reason = F.when(F.col("resource") == resource, _reject_reason(cs))
        by_resource = reason if by_resource is None else F.coalesce(by_resource, reason)
    reason = F.when(~F.col("is_valid"), F.lit("corrupt_json")).when(F.col("item_index").isNotNull(), by_resource)
    return (
        e.select(
            "load_id",
            F.when(F.col("is_valid"), F.col("item_index")).alias("item_index"),
            "resource",
            F.when(F.col("is_valid"), F.col("_id")).alias("item_id"),
            reason.alias("reject_reason"),
        )
        .filter(F.col("reject_reason").isNotNull())
        .dropDuplicates(["load_id", "item_index"])
    )


def channel_thumbnails(raw: DataFrame) -> DataFrame:
    """One row per accepted channel observation and thumbnail size."""
    obs = channel_items(raw)
    t = obs.select("load_id", "item_index", "channel_id", F.explode("thumbnails").alias("size", "thumb"))
    return (
        t.select(
            "load_id",
            "item_index",
            "channel_id",
            "size",
            vget(F.col("thumb"), "$.url", "string").alias("url"),
            vget(F.col("thumb"), "$.width", "int").alias("width"),
            vget(F.col("thumb"), "$.height", "int").alias("height"),
        )
        .dropDuplicates(["load_id", "item_index", "size"])
        .drop("item_index")
    )


def schema_drift_fields(raw: DataFrame) -> DataFrame:
    """Unknown top-level item keys per resource, with first appearance and response count."""
    items = exploded_items(raw, fields={"_keys": ("$", "map<string,variant>")})
    k = items.select(
        "resource", "load_id", "extracted_at", F.explode(F.array_distinct(F.map_keys("_keys"))).alias("field_name")
    )
    known = F.lit(False)
    for resource, names in KNOWN_ITEM_KEYS.items():
        known = known | ((F.col("resource") == resource) & F.col("field_name").isin(*names))
    # A field present in every response must not gather all load ids in one
    # task: de-duplicate on (resource, field, load_id), then count partially.
    per_response = (
        k.filter(~known)
        .groupBy("resource", "field_name", "load_id")
        .agg(F.min("extracted_at").alias("_first"))
    )
    return per_response.groupBy("resource", "field_name").agg(
        F.min("_first").alias("first_seen"), F.count(F.lit(1)).alias("responses")
    )


def _sql_fields(fields: dict[str, tuple[str, str]]) -> str:
    parts = [
        f"'{name}', schema_of_variant(try_variant_get(x, '{path}', 'variant'))" if type_ == "schema"
        else f"'{name}', try_variant_get(x, '{path}', '{type_}')"
        for name, (path, type_) in fields.items()
    ]
    return "named_struct(" + ", ".join(parts) + ")"


def _counter_sql(name: str) -> str:
    return f"(it.`_c_{name}` IS NULL OR it.`_c_{name}` RLIKE '{COUNTER_PATTERN}')"


def _value_sql(name: str) -> str:
    return f"CASE WHEN it.`_c_{name}` RLIKE '{COUNTER_PATTERN}' THEN CAST(it.`_c_{name}` AS BIGINT) END"


def _items_sql(source: str, resource: str, fields: dict[str, tuple[str, str]]) -> str:
    return f"""
  SELECT load_id, extracted_at, loaded_at, CAST(pos AS INT) AS item_index, it
  FROM (
    SELECT load_id, extracted_at, loaded_at, payload, try_parse_json(payload) AS doc
    FROM {source} WHERE resource = '{resource}'
  ) p
  LATERAL VIEW posexplode(
    CASE WHEN {is_json_object_sql('payload', 'doc')}
         THEN transform(try_variant_get(doc, '$.items', 'array<variant>'), x -> {_sql_fields(fields)}) END
  ) e AS pos, it"""


def _accept_sql(counters: tuple[str, ...]) -> str:
    whole = f"NOT coalesce(it._types RLIKE '{_fractions(counters)}', false)"
    return "it._id IS NOT NULL AND it._id <> '' AND " + " AND ".join([whole, *map(_counter_sql, counters)])


def _once_sql(columns: tuple[str, ...], items: str) -> str:
    """One row per response and item position: a query that only counts carries no other column."""
    kept = ", ".join(f"first({c}) AS {c}" for c in columns if c != "load_id")
    return f"SELECT load_id, {kept} FROM ({items}) GROUP BY load_id, item_index"


def stg_channels_view_sql(source: str) -> str:
    """Spark SQL text of the ``stg_channels`` view over a raw history table.

    Same rules as ``channel_observations``; a persistent view cannot hold a
    DataFrame plan, so published environments define staging by this text.
    """
    fields = {k: v for k, v in CHANNEL_FIELDS.items() if k != "thumbnails"}
    return _once_sql(CHANNEL_OBSERVATION_COLUMNS, f"""SELECT load_id, it._id AS channel_id, extracted_at, loaded_at,
  regexp_replace(it._title, '^\\\\s+|\\\\s+$', '') AS title, it.description, it.custom_url,
  timestampadd(MICROSECOND, unix_micros(try_to_timestamp(it._published)), TIMESTAMP_NTZ'1970-01-01 00:00:00')
    AS published_at,
  it.localized_title, it.localized_description, it.country, {_value_sql('viewCount')} AS view_count,
  CASE WHEN NOT coalesce(it.is_subscriber_count_hidden, false) THEN {_value_sql('subscriberCount')} END
    AS subscriber_count,
  it.is_subscriber_count_hidden, {_value_sql('videoCount')} AS video_count, item_index
FROM ({_items_sql(source, 'channels', fields)}
) i WHERE {_accept_sql(CHANNEL_COUNTERS)}""")


def stg_videos_view_sql(source: str) -> str:
    """Spark SQL text of the ``stg_videos`` view over a raw history table."""
    d = "it.duration_text"
    valid = (f"({d} RLIKE '{DURATION_PATTERN}' "
             f"AND {d} <> 'P' AND NOT endswith({d}, 'T'))")
    comps = " + ".join(
        f"{sec} * coalesce(try_cast(nullif(regexp_extract({d}, '([0-9]+){u}', 1), '') AS BIGINT), 0)"
        for u, sec in (("W", 604800), ("D", 86400), ("H", 3600), ("M", 60), ("S", 1))
    )
    return _once_sql(VIDEO_OBSERVATION_COLUMNS, f"""SELECT load_id, it._id AS video_id, it.channel_id, extracted_at, loaded_at,
  regexp_replace(it._title, '^\\\\s+|\\\\s+$', '') AS title,
  timestampadd(MICROSECOND, unix_micros(try_to_timestamp(it._published)), TIMESTAMP_NTZ'1970-01-01 00:00:00')
    AS published_at,
  {d} AS duration_text, CASE WHEN {valid} THEN {comps} END AS duration_seconds,
  {_value_sql('viewCount')} AS view_count, {_value_sql('likeCount')} AS like_count,
  {_value_sql('commentCount')} AS comment_count, item_index
FROM ({_items_sql(source, 'videos', VIDEO_FIELDS)}
) i WHERE {_accept_sql(VIDEO_COUNTERS)}""")
