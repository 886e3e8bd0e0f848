"""Incremental maintenance: append-only history, upserts and delta refresh.

History is append-only and partitioned by ``extract_date``; appends compare digests
of the stored responses on the batch's dates. Upserts rewrite
only the touched ``metric_date`` partitions. Channel-day rows carry the set of
their ``load_ids``, which makes every merge idempotent: applying a batch twice
gives the same rows and the same pull counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creatorlake.operators import models

HISTORY_COLUMNS = (
    "load_id", "resource", "request_key", "page_no", "extracted_at", "extract_date", "loaded_at",
    "source_file", "payload",
)
# Drop-folder prefixes whose files are appended to history.
HISTORY_PREFIXES = ("landing/channels/", "landing/videos/")


def load_id_of(resource: Column, extracted_at: Column, payload: Column) -> Column:
    """Replay-stable 64-bit identity of one response."""
    return F.xxhash64(resource, extracted_at, payload)


def history_rows_from_files(files: DataFrame, run_time: Column) -> DataFrame:
    """History rows for drop-folder files under the loadable prefixes."""
    loadable = F.lit(False)
    for prefix in HISTORY_PREFIXES:
        loadable = loadable | F.col("file_path").startswith(prefix)
    name = F.element_at(F.split(F.col("file_path"), "/"), -1)
    resource = F.split(F.col("file_path"), "/").getItem(1)
    payload = F.col("content").cast("string")
    return files.filter(loadable).select(
        load_id_of(resource, F.col("modified_at"), payload).alias("load_id"),
        resource.alias("resource"),
        F.regexp_extract(name, r"^(.*)_p([0-9]+)", 1).alias("request_key"),
        F.regexp_extract(name, r"^(.*)_p([0-9]+)", 2).try_cast("int").alias("page_no"),
        F.col("modified_at").alias("extracted_at"),
        F.to_date("modified_at").alias("extract_date"),
        run_time.cast("timestamp_ntz").alias("loaded_at"),
        F.col("file_path").alias("source_file"),
        payload.alias("payload"),
    )


# What tells one stored response from another, without its text.
RESPONSE_KEYS = (
    "load_id BIGINT, resource STRING, extracted_at TIMESTAMP_NTZ, payload_digest BINARY, extract_date DATE"
)


def payload_digest() -> Column:
    """SHA-256 of the payload's bytes; a null payload has an empty one."""
    return F.unhex(F.coalesce(F.sha2("payload", 256), F.lit("")))


def response_keys(rows: DataFrame) -> DataFrame:
    """The keys of history rows."""
    return rows.select(
        "load_id", "resource", "extracted_at", payload_digest().alias("payload_digest"), "extract_date"
    )


def new_history_rows(history: DataFrame, batch: DataFrame) -> DataFrame:
    """Batch rows whose (resource, extracted_at, payload) is not yet in history."""
    return unseen_responses(response_keys(history), batch)


def unseen_responses(keys: DataFrame, batch: DataFrame) -> DataFrame:
    """Batch rows whose response is not among the stored ``keys``, once each.

    Keys are pruned to the batch's extract dates first (partition pruning when they are partitioned
    by date), and no stored payload is compared or moved. A new load_id that collides with a stored
    one is re-derived with a salt.
    """
    same = ["resource", "extracted_at", "payload_digest"]
    known = keys.join(batch.select("extract_date").distinct(), "extract_date", "left_semi").select(*same)
    keyed = batch.withColumn("payload_digest", payload_digest())
    fresh = keyed.join(known, same, "left_anti").dropDuplicates(same)
    # Probe stored ids with the batch's ids only (the batch side is the small one).
    taken = (
        keys.select(F.col("load_id").alias("_taken"))
        .join(fresh.select(F.col("load_id").alias("_taken")), "_taken", "left_semi")
        .distinct()
    )
    checked = fresh.join(taken, fresh["load_id"] == taken["_taken"], "left")
    return checked.select(
        F.when(F.col("_taken").isNull(), F.col("load_id"))
        .otherwise(F.xxhash64(F.col("load_id"), F.lit("creatorlake-salt")))
        .alias("load_id"),
        *[c for c in HISTORY_COLUMNS if c != "load_id"],
    )


def since_watermark(raw: DataFrame, watermark: Column) -> DataFrame:
    """Rows that arrived after ``watermark`` on arrival time (all rows when it is NULL)."""
    return raw.filter(watermark.isNull() | (F.col("loaded_at") > watermark))


DAILY_STATE_COLUMNS = (*models.LATEST_COLUMNS, "load_ids")


def daily_state(channel_obs: DataFrame) -> DataFrame:
    """Channel-day rows with the set of load ids behind them (the upsert state)."""
    row = F.struct("load_id", "extracted_at", "title", "view_count", "subscriber_count", "video_count")
    g = channel_obs.groupBy("channel_id", F.to_date("extracted_at").alias("metric_date")).agg(
        F.max_by(row, F.struct("extracted_at", "load_id")).alias("_r"),
        # A channel-day holds one or two pulls, so the set stays tiny.
        F.array_sort(F.collect_set("load_id")).alias("load_ids"),
    )
    return g.select(
        "channel_id", "metric_date", "_r.load_id", "_r.extracted_at", "_r.title", "_r.view_count",
        "_r.subscriber_count", "_r.video_count", F.size("load_ids").cast("bigint").alias("pulls_in_day"), "load_ids",
    )


def upsert_daily(target: DataFrame, batch: DataFrame) -> DataFrame:
    """Merged rows for every key in ``batch``: the later observation wins, load ids unite."""
    both = target.join(batch.select("channel_id", "metric_date"), ["channel_id", "metric_date"], "left_semi")
    u = both.unionByName(batch)
    row = F.struct(*[F.col(c) for c in ("load_id", "extracted_at", "title", "view_count",
                                         "subscriber_count", "video_count")])
    g = u.groupBy("channel_id", "metric_date").agg(
        F.max_by(row, F.struct("extracted_at", "load_id")).alias("_r"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("load_ids")))).alias("load_ids"),
    )
    return g.select(
        "channel_id", "metric_date", "_r.load_id", "_r.extracted_at", "_r.title", "_r.view_count",
        "_r.subscriber_count", "_r.video_count", F.size("load_ids").cast("bigint").alias("pulls_in_day"), "load_ids",
    )


def apply_upsert(target: DataFrame, merged: DataFrame) -> DataFrame:
    """The whole table after the upsert (for checking; jobs rewrite touched partitions)."""
    kept = target.join(merged.select("channel_id", "metric_date"), ["channel_id", "metric_date"], "left_anti")
    return kept.unionByName(merged)


TITLE_STATE_COLUMNS = ("channel_id", "extracted_at", "load_id", "title")


def title_state(channel_obs: DataFrame, *more: str) -> DataFrame:
    """The compact history-building state: one row per channel observation's title.

    Rows appended twice (a replayed batch) change no version: an identical
    observation is never a change point.
    """
    return channel_obs.select(*TITLE_STATE_COLUMNS, *more).dropDuplicates(["channel_id", "load_id"])


def upsert(target: DataFrame, batch: DataFrame, key: list[str], order_by: list[str]) -> DataFrame:
    """Generic keyed upsert: new keys are inserted, for existing keys the row
    with the larger ``order_by`` wins, other target rows are untouched.

    Only target rows whose key appears in the batch take part in the shuffle
    (a semi join first), so history that the batch does not touch is not
    re-processed.
    """
    touched = target.join(batch.select(*key).distinct(), key, "left_semi")
    both = touched.unionByName(batch)
    cols = [c for c in target.columns if c not in key]
    winner = both.groupBy(*key).agg(
        F.max_by(F.struct(*[F.col(c) for c in cols]), F.struct(*[F.col(c) for c in order_by])).alias("_w")
    ).select(*key, *[F.col(f"_w.{c}").alias(c) for c in cols])
    kept = target.join(batch.select(*key).distinct(), key, "left_anti")
    return kept.unionByName(winner.select(*target.columns))
