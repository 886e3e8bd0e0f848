"""Data expectations. Each check returns the violating rows: empty means pass.

``quality_report`` counts the violations of a named set of checks in one row
per check; publication is gated on every count being zero.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creatorlake.functions.timestamps import hours_between, metric_day

# Columns an accepted channel observation must carry, in report order.
REQUIRED_CHANNEL_COLUMNS = ("title", "published_at", "view_count", "video_count")
# Counters checked for decreases, with their delta columns.
ANOMALY_COUNTERS = (("views", "daily_views"), ("subscribers", "daily_subscribers"), ("videos", "daily_videos"))


def check_unique(df: DataFrame, key: str) -> DataFrame:
    """Non-NULL keys occurring more than once, with their count."""
    return df.filter(F.col(key).isNotNull()).groupBy(key).count().filter(F.col("count") > 1)


def check_not_null(df: DataFrame, keys: list[str], columns: tuple[str, ...]) -> DataFrame:
    """Rows with at least one required column NULL, listing the NULL ones in order."""
    missing = F.filter(
        F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in columns]), lambda x: x.isNotNull()
    )
    return df.select(*keys, missing.alias("missing_columns")).filter(F.size("missing_columns") > 0)


def check_relationships(child: DataFrame, parent_keys: DataFrame, key: str) -> DataFrame:
    """Child rows whose non-NULL key has no parent."""
    return child.filter(F.col(key).isNotNull()).join(parent_keys, key, "left_anti")


def check_expression(df: DataFrame, condition: str) -> DataFrame:
    """Rows where ``condition`` is false; NULL passes."""
    return df.filter(F.expr(f"NOT ({condition})"))


def required_value_check(channel_obs: DataFrame) -> DataFrame:
    """Accepted channel observations missing a required value."""
    return check_not_null(channel_obs, ["load_id", "channel_id"], REQUIRED_CHANNEL_COLUMNS)


def orphan_video_check(videos: DataFrame, channel_obs: DataFrame) -> DataFrame:
    """Videos whose channel never appears in an accepted channel observation."""
    known = channel_obs.select("channel_id").distinct()
    return check_relationships(videos.select("video_id", "channel_id"), known, "channel_id").select(
        "video_id", "channel_id"
    )


def negative_daily_views_check(fact: DataFrame) -> DataFrame:
    """Channel fact rows whose daily views fell."""
    return check_expression(fact, "daily_views >= 0").select(
        "channel_id", "metric_date", "gap_days", "view_count", "daily_views"
    )


def quality_report(checks: Mapping[str, DataFrame]) -> DataFrame:
    """One row per check: ``check_name``, ``failures`` and ``passed``."""
    parts = [df.agg(F.count(F.lit(1)).alias("failures")).select(F.lit(name).alias("check_name"), "failures")
             for name, df in checks.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("passed", F.col("failures") == 0)


def late_arrivals_report(raw: DataFrame, hours: int = 24) -> DataFrame:
    """History rows loaded more than ``hours`` after extraction, with the day they change."""
    delay = hours_between(F.col("loaded_at"), F.col("extracted_at"))
    return (
        raw.select("load_id", "resource", "request_key", "extracted_at", "loaded_at")
        .filter(delay > hours)
        .dropDuplicates(["load_id"])
        .select("*", hours_between(F.col("loaded_at"), F.col("extracted_at")).alias("delay_hours"),
                metric_day(F.col("extracted_at")).alias("metric_date"))
    )


def replayed_raw_rows(raw: DataFrame) -> DataFrame:
    """Load ids stored more than once, and whether the copies disagree."""
    # Copies are compared through a SHA-256 of the payload so that only small
    # rows are shuffled; every other column is compared as is (NULL-safe).
    row = F.struct(*[F.sha2(F.col(c), 256).alias(c) if c == "payload" else F.col(c) for c in raw.columns])
    return (
        raw.groupBy("load_id")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct(row).alias("_versions"),
        )
        .filter(F.col("copies") > 1)
        .select("load_id", "copies", (F.col("_versions") > 1).alias("has_conflict"))
    )


def counter_anomalies(fact: DataFrame, min_views: int = 1000, factor: int = 10) -> DataFrame:
    """Channel days whose counters fell, or whose views spiked above the usual gain."""
    stacked = fact.select(
        "channel_id",
        "metric_date",
        F.explode(F.array(*[F.struct(F.lit(n).alias("counter"), F.col(c).alias("delta")) for n, c in ANOMALY_COUNTERS])).alias("_c"),
    ).select("channel_id", "metric_date", "_c.counter", "_c.delta")
    decreases = stacked.filter(F.col("delta") < 0).withColumn("anomaly", F.lit("decrease"))
    w = Window.partitionBy("channel_id")
    spikes = (
        fact.select("channel_id", "metric_date", "daily_views", F.avg("daily_views").over(w).alias("_mean"))
        .filter((F.col("daily_views") > min_views) & (F.col("daily_views") > factor * F.col("_mean")))
        .select("channel_id", "metric_date", F.lit("views").alias("counter"), F.col("daily_views").alias("delta"),
                F.lit("spike").alias("anomaly"))
    )
    return decreases.select("channel_id", "metric_date", "counter", "anomaly", "delta").unionByName(
        spikes.select("channel_id", "metric_date", "counter", "anomaly", "delta")
    )


def channel_video_count_reconciliation(fact: DataFrame, video_obs: DataFrame) -> DataFrame:
    """Reported video count against distinct videos returned for the channel that day."""
    # Distinct first on the full key (spread over tasks), then a count that is
    # partially aggregated: one channel's many videos never meet in one task.
    seen = (
        video_obs.select("channel_id", metric_day(F.col("extracted_at")).alias("metric_date"), "video_id")
        .distinct()
        .groupBy("channel_id", "metric_date")
        .agg(F.count(F.lit(1)).alias("observed_videos"))
    )
    j = fact.select("channel_id", "metric_date", "video_count").join(seen, ["channel_id", "metric_date"], "left")
    obs = F.coalesce(F.col("observed_videos"), F.lit(0)).cast("bigint")
    return j.select("channel_id", "metric_date", "video_count", obs.alias("observed_videos"),
                    (F.col("video_count") - obs).alias("difference"))


def channel_views_reconciliation(fact: DataFrame, video_fact: DataFrame) -> DataFrame:
    """Channel daily view gain against the sum of its videos' daily gains."""
    v = video_fact.groupBy("channel_id", "metric_date").agg(F.sum("daily_views").alias("video_daily_views"))
    j = fact.select("channel_id", "metric_date", "daily_views").join(v, ["channel_id", "metric_date"], "left")
    return j.select("channel_id", "metric_date", "daily_views", "video_daily_views",
                    (F.col("daily_views") - F.col("video_daily_views")).alias("difference"))


def table_changes(
    before: DataFrame, after: DataFrame, key: str, columns: list[str], carry: tuple[str, ...] = ()
) -> DataFrame:
    """Inserts, updates and deletes between two versions of a table keyed by ``key``.

    Returns ``key, change_type`` and ``before_<c>``/``after_<c>`` for every
    compared column (and for the ``carry`` columns, which are not compared);
    comparison is NULL-safe and unchanged keys are dropped.
    """
    shown = [*columns, *carry]
    b = before.select(F.col(key).alias("_k"), F.lit(True).alias("_b"), *[F.col(c).alias(f"before_{c}") for c in shown])
    a = after.select(F.col(key).alias("_k"), F.lit(True).alias("_a"), *[F.col(c).alias(f"after_{c}") for c in shown])
    j = b.join(a, "_k", "full_outer")
    same = F.lit(True)
    for c in columns:
        same = same & F.col(f"before_{c}").eqNullSafe(F.col(f"after_{c}"))
    change = (
        F.when(F.col("_b").isNull(), "insert")
        .when(F.col("_a").isNull(), "delete")
        .when(~same, "update")
    )
    return j.select(
        F.col("_k").alias(key), change.alias("change_type"),
        *[F.col(f"before_{c}") for c in shown], *[F.col(f"after_{c}") for c in shown],
    ).filter(F.col("change_type").isNotNull())
