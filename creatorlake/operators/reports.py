"""Reporting aggregates over the facts and dimensions.

Every report aggregates with hash aggregation (map-side partial aggregation
first, so one very large channel costs no more than its number of partial
rows) and joins small per-group results rather than raw rows. Top-k reports use
a rank filter, which Spark turns into a partial per-partition group limit
before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creatorlake.functions.timestamps import days_between, hours_between, month_start
from creatorlake.operators.history import point_in_time_join
from creatorlake.sources.seed import enrich_with_hierarchy

# Reporting period of launch and cadence reports: videos published from this time on.
PERIOD_START = "2025-01-01 00:00:00"
# Upper bounds (seconds) of the short and medium duration buckets.
SHORT_MAX_SECONDS = 60
MEDIUM_MAX_SECONDS = 1200
# A day is a view spike when it gains more than this many views and more than
# SPIKE_FACTOR times the channel's mean daily gain.
SPIKE_MIN_VIEWS = 1000
SPIKE_FACTOR = 10
# Subscriber counts celebrated as milestones.
SUBSCRIBER_MILESTONES = (1_000, 10_000, 100_000, 1_000_000, 10_000_000)
# Minimum views gained in a month for the engagement leaderboard, and its size.
LEADERBOARD_MIN_VIEWS = 1000
LEADERBOARD_SIZE = 10
# Channels kept per studio and week in the weekly top list.
TOP_CHANNELS = 3
# A channel is dormant when its newest video is older than this many days.
DORMANT_DAYS = 30


def _ratio(num: Column, den: Column) -> Column:
    """num / den as a double; NULL when either is NULL or den is 0."""
    return F.when(den != 0, num.cast("double") / den.cast("double"))


def _engagement(likes: Column, comments: Column, views: Column) -> Column:
    return _ratio(F.coalesce(likes, F.lit(0)) + F.coalesce(comments, F.lit(0)), views)


def hierarchy_daily_rollup(fact: DataFrame, hierarchy: DataFrame) -> DataFrame:
    """Per day: channel, studio, organization and total sums through the hierarchy."""
    f = enrich_with_hierarchy(fact, hierarchy)
    keys = ["metric_date", "organization", "studio", "channel_id"]
    g = f.groupingSets(
        [keys, keys[:3], keys[:2], keys[:1]], *keys
    ).agg(
        F.grouping_id(*keys).alias("_gid"),
        F.count(F.lit(1)).alias("channels"),
        F.sum("daily_views").alias("daily_views"),
        F.sum("daily_subscribers").alias("daily_subscribers"),
        F.sum("view_count").alias("view_count"),
    )
    level = (
        F.when(F.col("_gid") == 0, "channel")
        .when(F.col("_gid") == 1, "studio")
        .when(F.col("_gid") == 3, "organization")
        .otherwise("total")
    )
    return g.select(
        "metric_date", level.alias("level"), "organization", "studio", "channel_id",
        "channels", "daily_views", "daily_subscribers", "view_count",
    )


def channel_growth_monthly(fact: DataFrame) -> DataFrame:
    """Per channel and month: gains, closing totals and growth rate."""
    g = fact.groupBy("channel_id", month_start(F.col("metric_date")).alias("month_start")).agg(
        F.sum("daily_views").alias("views_gained"),
        F.sum("daily_subscribers").alias("subscribers_gained"),
        F.max_by("view_count", "metric_date").alias("closing_view_count"),
        F.max_by("subscriber_count", "metric_date").alias("closing_subscriber_count"),
    )
    return g.withColumn(
        "growth_rate", _ratio(F.col("views_gained"), F.col("closing_view_count") - F.col("views_gained"))
    )


def audience_engagement(video_fact: DataFrame) -> DataFrame:
    """Per channel and month: likes and comments gained relative to views gained."""
    g = video_fact.groupBy("channel_id", month_start(F.col("metric_date")).alias("month_start")).agg(
        F.sum("daily_views").alias("views_gained"),
        F.sum("daily_likes").alias("likes_gained"),
        F.sum("daily_comments").alias("comments_gained"),
    )
    return g.withColumn(
        "engagement_rate", _engagement(F.col("likes_gained"), F.col("comments_gained"), F.col("views_gained"))
    )


def organization_monthly_summary(
    fact: DataFrame, video_fact: DataFrame, videos: DataFrame, hierarchy: DataFrame
) -> DataFrame:
    """Per organization and month: channel and video gains and videos published."""
    ch = (
        enrich_with_hierarchy(fact, hierarchy)
        .groupBy("organization", month_start(F.col("metric_date")).alias("month_start"))
        .agg(
            F.count_distinct("channel_id").alias("channels"),
            F.sum("daily_views").alias("views_gained"),
            F.sum("daily_subscribers").alias("subscribers_gained"),
        )
    )
    vid_month = video_fact.groupBy("channel_id", month_start(F.col("metric_date")).alias("month_start")).agg(
        F.sum("daily_likes").alias("likes_gained"),
        F.sum("daily_comments").alias("comments_gained"),
    )
    vid = (
        enrich_with_hierarchy(vid_month, hierarchy)
        .groupBy("organization", "month_start")
        .agg(F.sum("likes_gained").alias("likes_gained"), F.sum("comments_gained").alias("comments_gained"))
    )
    pub_ch = (
        videos.filter(F.col("published_at").isNotNull())
        .groupBy("channel_id", month_start(F.col("published_at")).alias("month_start"))
        .agg(F.count(F.lit(1)).alias("videos_published"))
    )
    pub = (
        enrich_with_hierarchy(pub_ch, hierarchy)
        .groupBy("organization", "month_start")
        .agg(F.sum("videos_published").alias("videos_published"))
    )
    # Channels listed without an organization are one group, under NULL.
    same = lambda other: ch["organization"].eqNullSafe(other["organization"]) & (ch["month_start"] == other["month_start"])
    return (
        ch.join(vid, same(vid), "left")
        .join(pub, same(pub), "left")
        .select(
            ch["organization"], ch["month_start"], "channels", "views_gained", "subscribers_gained",
            "likes_gained", "comments_gained",
            F.coalesce(F.col("videos_published"), F.lit(0)).cast("bigint").alias("videos_published"),
        )
    )


def studio_top_channels(fact: DataFrame, hierarchy: DataFrame, top: int = TOP_CHANNELS) -> DataFrame:
    """Per studio and ISO week: the channels with the most views gained, ties kept."""
    f = enrich_with_hierarchy(fact, hierarchy)
    g = (
        f.groupBy("studio", F.date_trunc("week", F.col("metric_date")).cast("date").alias("week_start"), "channel_id")
        .agg(F.sum("daily_views").alias("views_gained"))
        .filter(F.col("views_gained").isNotNull())
    )
    w = Window.partitionBy("studio", "week_start").orderBy(F.desc("views_gained"))
    return g.withColumn("rank", F.rank().over(w).cast("int")).filter(F.col("rank") <= top)


def video_launch_performance(video_obs: DataFrame, videos: DataFrame) -> DataFrame:
    """Views, likes and comments reached within seven days of publishing."""
    v = videos.filter(F.col("published_at") >= F.lit(PERIOD_START).cast("timestamp_ntz")).select(
        "video_id", "channel_id", "published_at"
    )
    o = video_obs.select("video_id", "extracted_at", "load_id", "view_count", "like_count", "comment_count")
    joined = o.join(v, "video_id")
    early = F.col("extracted_at") < F.timestamp_add("DAY", F.lit(7), F.col("published_at"))
    by = F.struct("extracted_at", "load_id")
    g = joined.groupBy("video_id", "channel_id", "published_at").agg(
        F.min("extracted_at").alias("first_seen_at"),
        F.max_by(F.when(early, F.struct("view_count", "like_count", "comment_count")), F.when(early, by)).alias("_d7"),
    )
    return g.select(
        "video_id", "channel_id", "published_at", "first_seen_at",
        hours_between(F.col("first_seen_at"), F.col("published_at")).alias("hours_to_first_seen"),
        F.col("_d7.view_count").alias("views_day_7"),
        F.col("_d7.like_count").alias("likes_day_7"),
        F.col("_d7.comment_count").alias("comments_day_7"),
    )


def duration_bucket(seconds: Column) -> Column:
    return (
        F.when(seconds.isNull(), "unknown")
        .when(seconds <= SHORT_MAX_SECONDS, "short")
        .when(seconds <= MEDIUM_MAX_SECONDS, "medium")
        .otherwise("long")
    )


def duration_bucket_performance(video_fact: DataFrame, videos: DataFrame) -> DataFrame:
    """Monthly views and engagement of short, medium and long videos."""
    per_video = video_fact.groupBy("video_id", month_start(F.col("metric_date")).alias("month_start")).agg(
        F.sum("daily_views").alias("v"), F.sum("daily_likes").alias("l"), F.sum("daily_comments").alias("c")
    )
    b = per_video.join(videos.select("video_id", "duration_seconds"), "video_id", "left").withColumn(
        "bucket", duration_bucket(F.col("duration_seconds"))
    )
    g = b.groupBy("bucket", "month_start").agg(
        F.count(F.lit(1)).alias("videos"),
        F.sum("v").alias("views_gained"),
        F.sum("l").alias("likes_gained"),
        F.sum("c").alias("comments_gained"),
    )
    return g.withColumn(
        "engagement_rate", _engagement(F.col("likes_gained"), F.col("comments_gained"), F.col("views_gained"))
    )


def upload_cadence(videos: DataFrame) -> DataFrame:
    """Uploads since the period start and mean days between consecutive uploads."""
    v = videos.filter(
        F.col("channel_id").isNotNull()
        & F.col("published_at").isNotNull()
        & (F.col("published_at") >= F.lit(PERIOD_START).cast("timestamp_ntz"))
    )
    g = v.groupBy("channel_id").agg(
        F.count(F.lit(1)).alias("uploads"),
        F.min("published_at").alias("first_upload"),
        F.max("published_at").alias("last_upload"),
    )
    return g.withColumn(
        "mean_days_between",
        F.when(
            F.col("uploads") > 1,
            days_between(F.col("last_upload"), F.col("first_upload")) / (F.col("uploads") - 1),
        ),
    )


def dormant_channels(channel_obs: DataFrame, videos: DataFrame, days: int = DORMANT_DAYS) -> DataFrame:
    """Observed channels whose newest video is older than ``days`` at the end of history."""
    as_of = channel_obs.select(F.max("extracted_at")).scalar()
    observed = channel_obs.select("channel_id").distinct()
    newest = videos.groupBy("channel_id").agg(F.max("published_at").alias("last_published_at"))
    j = observed.join(newest, "channel_id", "left")
    cutoff = F.timestamp_add("DAY", F.lit(-days), as_of)
    return j.filter(
        F.col("last_published_at").isNull() | (F.col("last_published_at") < cutoff)
    ).select(
        "channel_id",
        "last_published_at",
        F.floor(days_between(as_of, F.col("last_published_at"))).cast("int").alias("days_since_upload"),
    )


def channel_country(channel_obs: DataFrame) -> DataFrame:
    """Each channel's country from its latest observation, 'unknown' when NULL."""
    return channel_obs.groupBy("channel_id").agg(
        F.coalesce(F.max_by("country", F.struct("extracted_at", "load_id")), F.lit("unknown")).alias("country")
    )


def country_breakdown(fact: DataFrame, channel_obs: DataFrame) -> DataFrame:
    """Monthly views and subscribers gained by channel country."""
    f = fact.join(channel_country(channel_obs), "channel_id", "left").withColumn(
        "country", F.coalesce(F.col("country"), F.lit("unknown"))
    )
    return f.groupBy("country", month_start(F.col("metric_date")).alias("month_start")).agg(
        F.count_distinct("channel_id").alias("channels"),
        F.sum("daily_views").alias("views_gained"),
        F.sum("daily_subscribers").alias("subscribers_gained"),
    )


def daily_kpi_overview(fact: DataFrame, video_fact: DataFrame, videos: DataFrame) -> DataFrame:
    """One dashboard row per fact day."""
    ch = fact.groupBy("metric_date").agg(
        F.count(F.lit(1)).alias("channels"),
        F.sum("daily_views").alias("views_gained"),
        F.sum("daily_subscribers").alias("subscribers_gained"),
    )
    vd = video_fact.groupBy("metric_date").agg(
        F.sum("daily_likes").alias("likes_gained"), F.sum("daily_comments").alias("comments_gained")
    )
    pub = (
        videos.filter(F.col("published_at").isNotNull())
        .groupBy(F.to_date("published_at").alias("metric_date"))
        .agg(F.count(F.lit(1)).alias("videos_published"))
    )
    return ch.join(vd, "metric_date", "left").join(pub, "metric_date", "left").select(
        "metric_date", "channels", "views_gained", "subscribers_gained", "likes_gained", "comments_gained",
        F.coalesce(F.col("videos_published"), F.lit(0)).cast("bigint").alias("videos_published"),
    )


def title_change_impact(dim: DataFrame, fact: DataFrame, days: int = 7) -> DataFrame:
    """Views gained in the ``days`` before and after each title change."""
    w = Window.partitionBy("channel_id").orderBy("valid_from")
    changes = (
        dim.select("channel_id", "valid_from", "title", F.lag("title").over(w).alias("old_title"),
                   F.lag("valid_from").over(w).alias("_prev_from"))
        .filter(F.col("_prev_from").isNotNull())
        .select("channel_id", F.col("valid_from").alias("change_at"), "old_title",
                F.col("title").alias("new_title"), F.to_date("valid_from").alias("_cd"))
    )
    f = fact.select(F.col("channel_id").alias("_fc"), "metric_date", "daily_views")
    lo = F.date_sub(F.col("_cd"), days)
    hi = F.date_add(F.col("_cd"), days)
    j = changes.join(
        f,
        (changes["channel_id"] == f["_fc"]) & (f["metric_date"] >= lo) & (f["metric_date"] <= hi),
        "left",
    )
    before = F.when(F.col("metric_date") < F.col("_cd"), F.col("daily_views"))
    after = F.when(F.col("metric_date") > F.col("_cd"), F.col("daily_views"))
    return j.groupBy("channel_id", "change_at", "old_title", "new_title").agg(
        F.sum(before).alias("views_before"), F.sum(after).alias("views_after")
    )


def engagement_leaderboard(video_fact: DataFrame, min_views: int = LEADERBOARD_MIN_VIEWS,
                           size: int = LEADERBOARD_SIZE) -> DataFrame:
    """Monthly top videos by engagement rate among videos with enough views gained."""
    g = video_fact.groupBy("video_id", month_start(F.col("metric_date")).alias("month_start")).agg(
        F.coalesce(F.sum("daily_views"), F.lit(0)).alias("views_gained"),
        F.coalesce(F.sum("daily_likes"), F.lit(0)).alias("_l"),
        F.coalesce(F.sum("daily_comments"), F.lit(0)).alias("_c"),
        F.max_by("channel_id", "metric_date").alias("channel_id"),
    ).filter(F.col("views_gained") >= min_views)
    g = g.withColumn("engagement_rate", (F.col("_l") + F.col("_c")).cast("double") / F.col("views_gained"))
    w = Window.partitionBy("month_start").orderBy(F.desc("engagement_rate"))
    return g.withColumn("rank", F.rank().over(w).cast("int")).filter(F.col("rank") <= size).select(
        "month_start", "video_id", "channel_id", "views_gained", "engagement_rate", "rank"
    )


def video_lifetime_curve(video_obs: DataFrame) -> DataFrame:
    """Views of each video by whole days since publishing (latest observation per age)."""
    o = video_obs.filter(F.col("view_count").isNotNull() & F.col("published_at").isNotNull()).withColumn(
        "age_days", F.floor(days_between(F.col("extracted_at"), F.col("published_at"))).cast("int")
    ).filter(F.col("age_days") >= 0)
    return o.groupBy("video_id", "age_days").agg(
        F.max_by("view_count", F.struct("extracted_at", "load_id")).alias("view_count")
    )


def channel_report_wide(fact: DataFrame, dim: DataFrame, hierarchy: DataFrame, dates: DataFrame) -> DataFrame:
    """Channel fact joined to its version title, business names and calendar."""
    titles = dim.select("channel_key", "title")
    f = fact.join(titles, "channel_key", "left")
    f = enrich_with_hierarchy(f, hierarchy)
    d = dates.select(F.col("date_day").alias("metric_date"), "iso_day_of_week", "month_start")
    return f.join(d, "metric_date", "left").select(
        "channel_id", "metric_date", "title", "channel_name", "studio", "organization", "niche",
        "iso_day_of_week", "month_start", "daily_views", "daily_subscribers", "view_count",
    )


def hierarchy_enrichment(videos: DataFrame, hierarchy: DataFrame) -> DataFrame:
    """Business names of every video's channel; 'Unmapped' when unknown."""
    return enrich_with_hierarchy(videos.select("video_id", "channel_id"), hierarchy).select(
        "video_id", "channel_id", "channel_name", "studio", "organization", "niche"
    )


def tracked_scope_filter(fact: DataFrame, hierarchy: DataFrame, organization: str) -> DataFrame:
    """Fact rows of channels mapped to one organization (normalised comparison)."""
    org = organization.strip(" \t\r\n").lower()
    scope = hierarchy.filter(F.col("organization") == F.lit(org)).select("channel_id")
    return fact.join(scope, "channel_id", "left_semi").select(
        "channel_id", "metric_date", "view_count", "daily_views", "daily_subscribers"
    )


def channel_view_trend(fact: DataFrame, origin: str = "2025-01-01") -> DataFrame:
    """Least-squares line of view_count against days since ``origin`` per channel."""
    f = fact.filter(F.col("view_count").isNotNull()).select(
        "channel_id",
        F.datediff(F.col("metric_date"), F.lit(origin).cast("date")).cast("double").alias("x"),
        F.col("view_count").cast("double").alias("y"),
    )
    g = f.groupBy("channel_id").agg(
        F.count(F.lit(1)).alias("points"),
        F.var_pop("x").alias("vx"),
        F.var_pop("y").alias("vy"),
        F.covar_pop("x", "y").alias("cxy"),
        F.avg("x").alias("mx"),
        F.avg("y").alias("my"),
    ).filter(F.col("vx") > 0)
    slope = F.col("cxy") / F.col("vx")
    return g.select(
        "channel_id",
        "points",
        slope.alias("slope_per_day"),
        (F.col("my") - slope * F.col("mx")).alias("intercept"),
        F.when(F.col("vy") > 0, F.col("cxy") * F.col("cxy") / (F.col("vx") * F.col("vy"))).alias("r2"),
    )


def views_forecast(fact: DataFrame, horizon: int = 7) -> DataFrame:
    """Next ``horizon`` days of each channel's view count from a linear trend.

    The trend is fitted by least squares on all of the channel's days with
    non-NULL totals (at least two distinct days) and extended from its
    last observed day; ``forecast_daily_views`` is the fitted daily gain.
    """
    f = fact.filter(F.col("view_count").isNotNull())
    last = f.groupBy("channel_id").agg(F.max("metric_date").alias("_last"))
    pts = f.join(last, "channel_id").select(
        "channel_id", "_last",
        F.datediff(F.col("metric_date"), F.col("_last")).cast("double").alias("x"),
        F.col("view_count").cast("double").alias("y"),
    )
    g = pts.groupBy("channel_id", "_last").agg(
        F.count(F.lit(1)).alias("points"), F.var_pop("x").alias("vx"), F.covar_pop("x", "y").alias("cxy"),
        F.avg("x").alias("mx"), F.avg("y").alias("my"),
    ).filter(F.col("vx") > 0)
    slope = F.col("cxy") / F.col("vx")
    fit = g.select("channel_id", "_last", "points", slope.alias("slope"),
                   (F.col("my") - slope * F.col("mx")).alias("level"))
    h = fit.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("horizon_days"))
    return h.select(
        "channel_id",
        F.date_add("_last", F.col("horizon_days")).alias("forecast_date"),
        F.col("horizon_days").cast("int").alias("horizon_days"),
        F.round(F.col("level") + F.col("slope") * F.col("horizon_days")).cast("bigint").alias("forecast_view_count"),
        F.col("slope").alias("forecast_daily_views"),
        F.col("points").alias("fit_points"),
    )


def approx_distinct_videos(video_fact: DataFrame, hierarchy: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct active videos per organization and day (HyperLogLog++)."""
    f = enrich_with_hierarchy(video_fact.select("video_id", "channel_id", "metric_date"), hierarchy)
    return f.groupBy("organization", "metric_date").agg(
        F.approx_count_distinct("video_id", rsd).alias("approx_videos")
    )


def approx_daily_views_quantiles(fact: DataFrame, hierarchy: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of daily views per studio and month."""
    f = enrich_with_hierarchy(
        fact.filter(F.col("daily_views").isNotNull()).select("channel_id", "metric_date", "daily_views"), hierarchy
    )
    g = f.groupBy("studio", month_start(F.col("metric_date")).alias("month_start")).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("daily_views", [0.5, 0.9], accuracy).alias("_q"),
    )
    return g.select("studio", "month_start", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))




def subscriber_milestones(fact: DataFrame, milestones: tuple[int, ...] = SUBSCRIBER_MILESTONES) -> DataFrame:
    """First day each channel's closing subscriber count stood at or above each milestone.

    ``days_to_reach`` counts days from the channel's first fact day; milestones
    already passed on that first day report 0.
    """
    first = fact.groupBy("channel_id").agg(F.min("metric_date").alias("_first"))
    hits = fact.filter(F.col("subscriber_count").isNotNull()).select(
        "channel_id", "metric_date", "subscriber_count",
        F.explode(F.filter(F.array(*[F.lit(m).cast("bigint") for m in milestones]),
                           lambda m: F.col("subscriber_count") >= m)).alias("milestone"),
    )
    reached = hits.groupBy("channel_id", "milestone").agg(F.min("metric_date").alias("reached_on"))
    return reached.join(first, "channel_id").select(
        "channel_id", "milestone", "reached_on",
        F.datediff("reached_on", "_first").cast("int").alias("days_to_reach"),
    )


def niche_monthly_views(fact: DataFrame, niche_history: DataFrame) -> DataFrame:
    """Views and subscribers gained per niche and month, by the niche each channel had on the day."""
    dated = point_in_time_join(
        fact.select("channel_id", "metric_date", "extracted_at", "daily_views", "daily_subscribers"),
        niche_history, "channel_id", "extracted_at", ["niche"],
    )
    sums = [F.sum("daily_views").alias("views_gained"), F.sum("daily_subscribers").alias("subscribers_gained")]
    keys = [F.coalesce("niche", F.lit("unknown")).alias("niche"), month_start(F.col("metric_date")).alias("month_start")]
    # Summed by channel first, so that a month's channels are counted as rows.
    by_channel = dated.groupBy(*keys, "channel_id").agg(*sums)
    return by_channel.groupBy("niche", "month_start").agg(
        F.count("*").alias("channels"), F.sum("views_gained").alias("views_gained"),
        F.sum("subscribers_gained").alias("subscribers_gained"),
    )
