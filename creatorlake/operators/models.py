"""Channel and video models: the star schema built from staged observations.

These are thin compositions of the generic operators in ``deltas`` and
``history``. Inputs are the ``*_items`` staging outputs, which may still hold
replayed copies of a response: every step here is insensitive to exact copies
(``max_by`` picks equal rows, distinct counts count a ``load_id`` once, an
identical title is no change), so the shuffle that removes copies is skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creatorlake.functions.durations import duration_is_valid, duration_seconds
from creatorlake.operators.deltas import daily_deltas, latest_per_day
from creatorlake.operators.history import point_in_time_join, scd2_backfill, version_key
from creatorlake.sources.seed import enrich_with_hierarchy, with_niche_at

CHANNEL_COUNTERS = {
    "view_count": "daily_views",
    "subscriber_count": "daily_subscribers",
    "video_count": "daily_videos",
}
VIDEO_COUNTERS = {
    "view_count": "daily_views",
    "like_count": "daily_likes",
    "comment_count": "daily_comments",
}

CHANNEL_FACT_COLUMNS = (
    "channel_id", "metric_date", "channel_key", "extracted_at", "load_id", "gap_days",
    "view_count", "subscriber_count", "video_count", "daily_views", "daily_subscribers", "daily_videos",
)
VIDEO_FACT_COLUMNS = (
    "video_id", "metric_date", "channel_id", "extracted_at", "load_id", "gap_days",
    "view_count", "like_count", "comment_count", "daily_views", "daily_likes", "daily_comments",
)
DIM_CHANNEL_COLUMNS = (
    "channel_key", "channel_id", "title", "niche", "channel_name", "studio", "organization",
    "valid_from", "valid_to", "is_current",
)
LATEST_COLUMNS = (
    "channel_id", "metric_date", "load_id", "extracted_at", "title", "view_count",
    "subscriber_count", "video_count", "pulls_in_day",
)


def by_entity(obs: DataFrame, key: str) -> DataFrame:
    """Hash-partition observations by entity once.

    The day aggregate (entity, day), the delta window (entity) and the history
    window (entity) are all satisfied by this partitioning, so the fact costs
    one shuffle instead of three, and branches reading the same observations
    reuse the exchange instead of parsing the payloads again. An entity's
    observations are bounded by its pulls per day, so the partitioning cannot
    concentrate a large share of the data in one task.
    """
    return obs.repartition(key)


def channel_latest_per_day(channel_obs: DataFrame, tz: str | None = None) -> DataFrame:
    """Each channel's last pull per day (UTC, or the reporting zone ``tz``)."""
    return latest_per_day(
        by_entity(channel_obs, "channel_id"), "channel_id", ["title", "view_count", "subscriber_count", "video_count"],
        tz=tz,
    ).select(*LATEST_COLUMNS)


def channel_history(channel_obs: DataFrame) -> DataFrame:
    """Title versions of every channel, rebuilt from all observations."""
    return scd2_backfill(by_entity(channel_obs, "channel_id"), "channel_id", ["title"])


def channel_niche_history(channel_obs: DataFrame, editions: DataFrame) -> DataFrame:
    """Versions of every channel's title and niche, from observations and dated seed editions.

    A new edition shows at the channel's next observation.
    """
    obs = with_niche_at(channel_obs.select("channel_id", "extracted_at", "load_id", "title"), editions, "extracted_at")
    return scd2_backfill(by_entity(obs, "channel_id"), "channel_id", ["title", "niche"])


def finish_dim_channel(history: DataFrame, hierarchy: DataFrame) -> DataFrame:
    """Add the version key, ``is_current`` and business names to a title history."""
    h = history.select(
        version_key(F.col("channel_id"), F.col("valid_from")).alias("channel_key"),
        "channel_id",
        "title",
        "valid_from",
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )
    return enrich_with_hierarchy(h, hierarchy).select(*DIM_CHANNEL_COLUMNS)


def dim_channel(channel_obs: DataFrame, hierarchy: DataFrame) -> DataFrame:
    """Versioned channel dimension (type 2 on the title) with business names."""
    return finish_dim_channel(channel_history(channel_obs), hierarchy)


def channel_daily_from_latest(latest: DataFrame, dim: DataFrame) -> DataFrame:
    """Channel x day fact from the daily rows and the channel dimension."""
    deltas = daily_deltas(latest.drop("pulls_in_day", "title"), "channel_id", CHANNEL_COUNTERS)
    keyed = point_in_time_join(deltas, dim, "channel_id", "extracted_at", ["channel_key"])
    return keyed.select(*CHANNEL_FACT_COLUMNS)


def fct_channel_daily(channel_obs: DataFrame, dim: DataFrame) -> DataFrame:
    """Channel x day: closing totals, deltas against the previous observed day, version key."""
    return channel_daily_from_latest(channel_latest_per_day(channel_obs), dim)


def fct_video_daily(video_obs: DataFrame) -> DataFrame:
    """Video x day: closing views, likes and comments with their deltas."""
    latest = latest_per_day(
        by_entity(video_obs, "video_id"),
        "video_id",
        ["channel_id", "view_count", "like_count", "comment_count"],
        count_pulls=False,
    )
    return daily_deltas(latest, "video_id", VIDEO_COUNTERS).select(*VIDEO_FACT_COLUMNS)


def dim_video(video_obs: DataFrame) -> DataFrame:
    """One row per video: latest attributes and the span it was observed."""
    latest = F.max_by(
        F.struct("channel_id", "title", "published_at", "duration_seconds"),
        F.struct("extracted_at", "load_id"),
    )
    return by_entity(video_obs, "video_id").groupBy("video_id").agg(
        latest.alias("_l"),
        F.min("extracted_at").alias("first_seen_at"),
        F.max("extracted_at").alias("last_seen_at"),
        F.count_distinct("load_id").alias("observations"),
    ).select(
        "video_id",
        "_l.channel_id",
        "_l.title",
        "_l.published_at",
        "_l.duration_seconds",
        "first_seen_at",
        "last_seen_at",
        "observations",
    )


def video_durations(video_obs: DataFrame) -> DataFrame:
    """Each video's latest duration text, its seconds and whether it is valid."""
    latest = video_obs.groupBy("video_id").agg(
        F.max_by(F.col("duration_text"), F.struct("extracted_at", "load_id")).alias("duration_text")
    )
    d = F.col("duration_text")
    return latest.select(
        "video_id",
        "duration_text",
        duration_seconds(d).alias("duration_seconds"),
        duration_is_valid(d).alias("is_valid"),
    )


def dim_date(fact: DataFrame, date: str = "metric_date") -> DataFrame:
    """Gapless calendar from the fact's first to last day, with ISO attributes."""
    bounds = fact.agg(F.min(date).alias("_lo"), F.max(date).alias("_hi"))
    days = bounds.filter(F.col("_lo").isNotNull()).select(
        F.explode(F.sequence("_lo", "_hi")).alias("date_day")
    )
    d = F.col("date_day")
    iso_dow = ((F.dayofweek(d) + 5) % 7 + 1).cast("int")
    # The ISO year is the year of the Thursday of the date's week.
    thursday = F.date_add(d, (4 - iso_dow))
    return days.select(
        "date_day",
        F.year(d).alias("year"),
        F.month(d).alias("month"),
        F.dayofmonth(d).alias("day_of_month"),
        iso_dow.alias("iso_day_of_week"),
        F.weekofyear(d).alias("iso_week"),
        F.year(thursday).alias("iso_year"),
        F.trunc(d, "month").alias("month_start"),
        (iso_dow >= 6).alias("is_weekend"),
    )
