"""Reporting jobs over the star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from creatorlake.operators import models, reports
from creatorlake.plans import inputs
from creatorlake.plans.mart_jobs import MARTS_CTE

# Organization of the tracked-scope report (compared after normalisation).
TRACKED_ORGANIZATION = "northwind creators"


def hierarchy_daily_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Daily gains per channel, studio, organization and overall."""
    return reports.hierarchy_daily_rollup(inputs.channel_fact(spark, folder), inputs.hierarchy(spark, folder))


def channel_report_wide(spark: SparkSession, folder: str) -> DataFrame:
    """Channel fact joined to its channel, hierarchy and date dimensions."""
    obs = inputs.staged(spark, folder, "channel_report_wide").channels
    h = inputs.hierarchy(spark, folder)
    dim = models.dim_channel(obs, h)
    fact = models.fct_channel_daily(obs, dim)
    return reports.channel_report_wide(fact, dim, h, models.dim_date(fact))


def hierarchy_enrichment(spark: SparkSession, folder: str) -> DataFrame:
    """Business names for every video's channel."""
    return reports.hierarchy_enrichment(inputs.dim_video(spark, folder), inputs.hierarchy(spark, folder))


def tracked_scope_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Channel fact restricted to one onboarded organization."""
    return reports.tracked_scope_filter(
        inputs.channel_fact(spark, folder), inputs.hierarchy(spark, folder), TRACKED_ORGANIZATION
    )


def channel_growth_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly gains, closing totals and growth rate per channel."""
    return reports.channel_growth_monthly(inputs.channel_fact(spark, folder))


def audience_engagement(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly likes, comments and engagement per channel."""
    return reports.audience_engagement(inputs.video_fact(spark, folder))


def organization_monthly_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly headline figures per organization."""
    st = inputs.staged(spark, folder, "organization_monthly_summary")
    h = inputs.hierarchy(spark, folder)
    fact = models.fct_channel_daily(st.channels, models.dim_channel(st.channels, h))
    return reports.organization_monthly_summary(
        fact, models.fct_video_daily(st.videos), models.dim_video(st.videos), h
    )


def studio_top_channels(spark: SparkSession, folder: str) -> DataFrame:
    """Top three channels by views gained per studio and ISO week."""
    return reports.studio_top_channels(inputs.channel_fact(spark, folder), inputs.hierarchy(spark, folder))


def video_launch_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Views, likes and comments reached in each video's first week."""
    obs = inputs.staged(spark, folder, "video_launch_performance").videos
    return reports.video_launch_performance(obs, models.dim_video(obs))


def duration_bucket_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly views and engagement of short, medium and long videos."""
    obs = inputs.staged(spark, folder, "duration_bucket_performance").videos
    return reports.duration_bucket_performance(models.fct_video_daily(obs), models.dim_video(obs))


def upload_cadence(spark: SparkSession, folder: str) -> DataFrame:
    """Uploads and mean days between uploads per channel."""
    return reports.upload_cadence(inputs.dim_video(spark, folder))


def dormant_channels(spark: SparkSession, folder: str) -> DataFrame:
    """Observed channels without a video in the last 30 days of history."""
    return reports.dormant_channels(inputs.channel_items(spark, folder), inputs.dim_video(spark, folder))


def country_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly gains by channel country."""
    obs = inputs.staged(spark, folder, "country_breakdown").channels
    fact = models.fct_channel_daily(obs, models.dim_channel(obs, inputs.hierarchy(spark, folder)))
    return reports.country_breakdown(fact, obs)


def daily_kpi_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Dashboard headline row per day."""
    vobs = inputs.staged(spark, folder, "daily_kpi_overview").videos
    return reports.daily_kpi_overview(
        inputs.channel_fact(spark, folder), models.fct_video_daily(vobs), models.dim_video(vobs)
    )


def title_change_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Views gained in the week before and after each title change."""
    obs = inputs.staged(spark, folder, "title_change_impact").channels
    dim = models.dim_channel(obs, inputs.hierarchy(spark, folder))
    return reports.title_change_impact(dim, models.fct_channel_daily(obs, dim))


def engagement_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly top ten videos by engagement rate."""
    return reports.engagement_leaderboard(inputs.video_fact(spark, folder))


def video_lifetime_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Views by whole days since publishing for every video."""
    return reports.video_lifetime_curve(inputs.video_items(spark, folder))


def approx_distinct_videos(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct active videos per organization and day."""
    return reports.approx_distinct_videos(inputs.video_fact(spark, folder), inputs.hierarchy(spark, folder))


def approx_daily_views_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th percentile of daily views per studio and month."""
    return reports.approx_daily_views_quantiles(inputs.channel_fact(spark, folder), inputs.hierarchy(spark, folder))


def channel_view_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Linear view-count trend of each channel."""
    return reports.channel_view_trend(inputs.channel_fact(spark, folder))


def views_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Seven-day view forecast of each channel from its recent linear trend."""
    return reports.views_forecast(inputs.channel_fact(spark, folder))


def subscriber_milestones(spark: SparkSession, folder: str) -> DataFrame:
    """First day each channel reached 1k, 10k, 100k, 1M and 10M subscribers."""
    return reports.subscriber_milestones(inputs.channel_fact(spark, folder))


# Expected-result SQL (DuckDB dialect) for the reporting jobs.
_M = MARTS_CTE

_ENRICHED_FACT = r""",
fact_h AS (
  SELECT f.*, CASE WHEN h.channel_id IS NULL THEN 'Unmapped' ELSE h.studio END AS studio, CASE WHEN h.channel_id IS NULL THEN 'Unmapped' ELSE h.organization END AS organization,
         h.channel_name, h.niche
  FROM channel_fact f LEFT JOIN hierarchy h USING (channel_id)
)"""

HIERARCHY_DAILY_ROLLUP_SQL = "WITH " + _M + _ENRICHED_FACT + """
SELECT metric_date,
  CASE grouping(organization, studio, channel_id) WHEN 0 THEN 'channel' WHEN 1 THEN 'studio'
       WHEN 3 THEN 'organization' ELSE 'total' END AS level,
  organization, studio, channel_id, count(*) AS channels, CAST(sum(daily_views) AS BIGINT) AS daily_views,
  CAST(sum(daily_subscribers) AS BIGINT) AS daily_subscribers, CAST(sum(view_count) AS BIGINT) AS view_count
FROM fact_h
GROUP BY GROUPING SETS ((metric_date, organization, studio, channel_id), (metric_date, organization, studio),
                        (metric_date, organization), (metric_date))"""

CHANNEL_REPORT_WIDE_SQL = "WITH " + _M + _ENRICHED_FACT + """
SELECT f.channel_id, f.metric_date, d.title, f.channel_name, f.studio, f.organization, f.niche,
  dd.iso_day_of_week, dd.month_start, f.daily_views, f.daily_subscribers, f.view_count
FROM fact_h f LEFT JOIN dim_channel d ON d.channel_key = f.channel_key
LEFT JOIN dim_date dd ON dd.date_day = f.metric_date"""

HIERARCHY_ENRICHMENT_SQL = "WITH " + _M + """
SELECT v.video_id, v.channel_id, h.channel_name, CASE WHEN h.channel_id IS NULL THEN 'Unmapped' ELSE h.studio END AS studio,
  CASE WHEN h.channel_id IS NULL THEN 'Unmapped' ELSE h.organization END AS organization, h.niche
FROM dim_video v LEFT JOIN hierarchy h ON h.channel_id = v.channel_id"""

TRACKED_SCOPE_FILTER_SQL = "WITH " + _M + """
SELECT channel_id, metric_date, view_count, daily_views, daily_subscribers
FROM channel_fact WHERE channel_id IN (SELECT channel_id FROM hierarchy WHERE organization = 'northwind creators')"""

CHANNEL_GROWTH_MONTHLY_SQL = "WITH " + _M + """,
g AS (
  SELECT channel_id, CAST(date_trunc('month', metric_date) AS DATE) AS month_start,
    CAST(sum(daily_views) AS BIGINT) AS views_gained, CAST(sum(daily_subscribers) AS BIGINT) AS subscribers_gained,
    arg_max(view_count, metric_date) AS closing_view_count,
    arg_max(subscriber_count, metric_date) AS closing_subscriber_count
  FROM channel_fact GROUP BY 1, 2
)
SELECT *, CASE WHEN closing_view_count - views_gained <> 0
               THEN CAST(views_gained AS DOUBLE) / (closing_view_count - views_gained) END AS growth_rate
FROM g"""

AUDIENCE_ENGAGEMENT_SQL = "WITH " + _M + """,
g AS (
  SELECT channel_id, CAST(date_trunc('month', metric_date) AS DATE) AS month_start,
    CAST(sum(daily_views) AS BIGINT) AS views_gained, CAST(sum(daily_likes) AS BIGINT) AS likes_gained,
    CAST(sum(daily_comments) AS BIGINT) AS comments_gained
  FROM video_fact GROUP BY 1, 2
)
SELECT *, CASE WHEN views_gained <> 0 THEN CAST(coalesce(likes_gained, 0) + coalesce(comments_gained, 0) AS DOUBLE)
                                           / views_gained END AS engagement_rate
FROM g"""

ORGANIZATION_MONTHLY_SUMMARY_SQL = "WITH " + _M + _ENRICHED_FACT + """,
ch AS (
  SELECT organization, CAST(date_trunc('month', metric_date) AS DATE) AS month_start,
    count(DISTINCT channel_id) AS channels, CAST(sum(daily_views) AS BIGINT) AS views_gained,
    CAST(sum(daily_subscribers) AS BIGINT) AS subscribers_gained
  FROM fact_h GROUP BY 1, 2
),
vd AS (
  SELECT CASE WHEN h.channel_id IS NULL THEN 'Unmapped' ELSE h.organization END AS organization, CAST(date_trunc('month', v.metric_date) AS DATE) AS month_start,
    CAST(sum(v.daily_likes) AS BIGINT) AS likes_gained, CAST(sum(v.daily_comments) AS BIGINT) AS comments_gained
  FROM video_fact v LEFT JOIN hierarchy h ON h.channel_id = v.channel_id GROUP BY 1, 2
),
pub AS (
  SELECT CASE WHEN h.channel_id IS NULL THEN 'Unmapped' ELSE h.organization END AS organization, CAST(date_trunc('month', v.published_at) AS DATE) AS month_start,
    count(*) AS videos_published
  FROM dim_video v LEFT JOIN hierarchy h ON h.channel_id = v.channel_id WHERE v.published_at IS NOT NULL GROUP BY 1, 2
)
SELECT ch.organization, ch.month_start, ch.channels, ch.views_gained, ch.subscribers_gained, vd.likes_gained,
  vd.comments_gained, coalesce(pub.videos_published, 0) AS videos_published
FROM ch
LEFT JOIN vd ON vd.organization IS NOT DISTINCT FROM ch.organization AND vd.month_start = ch.month_start
LEFT JOIN pub ON pub.organization IS NOT DISTINCT FROM ch.organization AND pub.month_start = ch.month_start"""

STUDIO_TOP_CHANNELS_SQL = "WITH " + _M + _ENRICHED_FACT + """,
g AS (
  SELECT studio, CAST(date_trunc('week', metric_date) AS DATE) AS week_start, channel_id,
    CAST(sum(daily_views) AS BIGINT) AS views_gained
  FROM fact_h GROUP BY 1, 2, 3 HAVING sum(daily_views) IS NOT NULL
)
SELECT * FROM (SELECT *, CAST(rank() OVER (PARTITION BY studio, week_start ORDER BY views_gained DESC) AS INTEGER) AS rank FROM g)
WHERE rank <= 3"""

VIDEO_LAUNCH_PERFORMANCE_SQL = "WITH " + _M + """,
o AS (
  SELECT v.video_id, v.channel_id, v.published_at, o.extracted_at, o.load_id, o.view_count, o.like_count, o.comment_count
  FROM video_obs o JOIN dim_video v USING (video_id)
  WHERE v.published_at >= TIMESTAMP '2025-01-01 00:00:00'
),
d7 AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY video_id ORDER BY extracted_at DESC, load_id DESC) AS rn
                 FROM o WHERE extracted_at < published_at + INTERVAL 7 DAY) WHERE rn = 1
)
SELECT f.video_id, f.channel_id, f.published_at, f.first_seen_at,
  epoch_us(f.first_seen_at - f.published_at) / 3.6e9 AS hours_to_first_seen,
  d7.view_count AS views_day_7, d7.like_count AS likes_day_7, d7.comment_count AS comments_day_7
FROM (SELECT video_id, channel_id, published_at, min(extracted_at) AS first_seen_at FROM o GROUP BY 1, 2, 3) f
LEFT JOIN d7 USING (video_id)"""

DURATION_BUCKET_PERFORMANCE_SQL = "WITH " + _M + """,
pv AS (
  SELECT f.video_id, CAST(date_trunc('month', f.metric_date) AS DATE) AS month_start,
    sum(f.daily_views) AS v, sum(f.daily_likes) AS l, sum(f.daily_comments) AS c
  FROM video_fact f GROUP BY 1, 2
),
b AS (
  SELECT pv.*, CASE WHEN d.duration_seconds IS NULL THEN 'unknown' WHEN d.duration_seconds <= 60 THEN 'short'
                    WHEN d.duration_seconds <= 1200 THEN 'medium' ELSE 'long' END AS bucket
  FROM pv LEFT JOIN dim_video d USING (video_id)
),
g AS (
  SELECT bucket, month_start, count(*) AS videos, CAST(sum(v) AS BIGINT) AS views_gained,
    CAST(sum(l) AS BIGINT) AS likes_gained, CAST(sum(c) AS BIGINT) AS comments_gained
  FROM b GROUP BY 1, 2
)
SELECT *, CASE WHEN views_gained <> 0 THEN CAST(coalesce(likes_gained, 0) + coalesce(comments_gained, 0) AS DOUBLE)
                                           / views_gained END AS engagement_rate
FROM g"""

UPLOAD_CADENCE_SQL = "WITH " + _M + """,
g AS (
  SELECT channel_id, count(*) AS uploads, min(published_at) AS first_upload, max(published_at) AS last_upload
  FROM dim_video WHERE channel_id IS NOT NULL AND published_at >= TIMESTAMP '2025-01-01 00:00:00' GROUP BY 1
)
SELECT *, CASE WHEN uploads > 1 THEN epoch_us(last_upload - first_upload) / 8.64e10 / (uploads - 1) END
  AS mean_days_between
FROM g"""

DORMANT_CHANNELS_SQL = "WITH " + _M + """,
a AS (SELECT max(extracted_at) AS as_of FROM channel_obs),
n AS (SELECT channel_id, max(published_at) AS last_published_at FROM dim_video GROUP BY 1),
j AS (SELECT c.channel_id, n.last_published_at FROM (SELECT DISTINCT channel_id FROM channel_obs) c
      LEFT JOIN n USING (channel_id))
SELECT j.channel_id, j.last_published_at,
  CAST(floor(epoch_us(a.as_of - j.last_published_at) / 8.64e10) AS INTEGER) AS days_since_upload
FROM j, a WHERE j.last_published_at IS NULL OR j.last_published_at < a.as_of - INTERVAL 30 DAY"""

COUNTRY_BREAKDOWN_SQL = "WITH " + _M + """,
cc AS (SELECT channel_id, coalesce(arg_max(country, (extracted_at, load_id)), 'unknown') AS country
       FROM channel_obs GROUP BY 1)
SELECT coalesce(cc.country, 'unknown') AS country, CAST(date_trunc('month', f.metric_date) AS DATE) AS month_start,
  count(DISTINCT f.channel_id) AS channels, CAST(sum(f.daily_views) AS BIGINT) AS views_gained,
  CAST(sum(f.daily_subscribers) AS BIGINT) AS subscribers_gained
FROM channel_fact f LEFT JOIN cc USING (channel_id) GROUP BY 1, 2"""

DAILY_KPI_OVERVIEW_SQL = "WITH " + _M + """,
ch AS (SELECT metric_date, count(*) AS channels, CAST(sum(daily_views) AS BIGINT) AS views_gained,
         CAST(sum(daily_subscribers) AS BIGINT) AS subscribers_gained FROM channel_fact GROUP BY 1),
vd AS (SELECT metric_date, CAST(sum(daily_likes) AS BIGINT) AS likes_gained,
         CAST(sum(daily_comments) AS BIGINT) AS comments_gained FROM video_fact GROUP BY 1),
pub AS (SELECT CAST(published_at AS DATE) AS metric_date, count(*) AS videos_published FROM dim_video
        WHERE published_at IS NOT NULL GROUP BY 1)
SELECT ch.metric_date, ch.channels, ch.views_gained, ch.subscribers_gained, vd.likes_gained, vd.comments_gained,
  coalesce(pub.videos_published, 0) AS videos_published
FROM ch LEFT JOIN vd USING (metric_date) LEFT JOIN pub USING (metric_date)"""

TITLE_CHANGE_IMPACT_SQL = "WITH " + _M + """,
c AS (
  SELECT * FROM (SELECT channel_id, valid_from AS change_at, lag(title) OVER w AS old_title, title AS new_title,
                   lag(valid_from) OVER w AS prev_from, CAST(valid_from AS DATE) AS cd
                 FROM dim_channel WINDOW w AS (PARTITION BY channel_id ORDER BY valid_from))
  WHERE prev_from IS NOT NULL
)
SELECT c.channel_id, c.change_at, c.old_title, c.new_title,
  CAST(sum(f.daily_views) FILTER (WHERE f.metric_date < c.cd) AS BIGINT) AS views_before,
  CAST(sum(f.daily_views) FILTER (WHERE f.metric_date > c.cd) AS BIGINT) AS views_after
FROM c LEFT JOIN channel_fact f ON f.channel_id = c.channel_id
  AND f.metric_date BETWEEN c.cd - INTERVAL 7 DAY AND c.cd + INTERVAL 7 DAY
GROUP BY 1, 2, 3, 4"""

ENGAGEMENT_LEADERBOARD_SQL = "WITH " + _M + """,
g AS (
  SELECT CAST(date_trunc('month', metric_date) AS DATE) AS month_start, video_id,
    arg_max(channel_id, metric_date) AS channel_id,
    CAST(coalesce(sum(daily_views), 0) AS BIGINT) AS views_gained,
    coalesce(sum(daily_likes), 0) + coalesce(sum(daily_comments), 0) AS lc
  FROM video_fact GROUP BY 1, 2
),
e AS (SELECT *, CAST(lc AS DOUBLE) / views_gained AS engagement_rate FROM g WHERE views_gained >= 1000)
SELECT month_start, video_id, channel_id, views_gained, engagement_rate, rank FROM (
  SELECT *, CAST(rank() OVER (PARTITION BY month_start ORDER BY engagement_rate DESC) AS INTEGER) AS rank FROM e)
WHERE rank <= 10"""

VIDEO_LIFETIME_CURVE_SQL = "WITH " + _M + """
SELECT video_id, age_days, view_count FROM (
  SELECT video_id, CAST(floor(epoch_us(extracted_at - published_at) / 8.64e10) AS INTEGER) AS age_days, view_count,
    row_number() OVER (PARTITION BY video_id, floor(epoch_us(extracted_at - published_at) / 8.64e10)
                       ORDER BY extracted_at DESC, load_id DESC) AS rn
  FROM video_obs WHERE view_count IS NOT NULL AND published_at IS NOT NULL)
WHERE rn = 1 AND age_days >= 0"""

CHANNEL_VIEW_TREND_SQL = "WITH " + _M + """,
p AS (SELECT channel_id, CAST(metric_date - DATE '2025-01-01' AS DOUBLE) AS x, CAST(view_count AS DOUBLE) AS y
      FROM channel_fact WHERE view_count IS NOT NULL),
g AS (SELECT channel_id, count(*) AS points, var_pop(x) AS vx, var_pop(y) AS vy, covar_pop(x, y) AS cxy,
        avg(x) AS mx, avg(y) AS my FROM p GROUP BY 1)
SELECT channel_id, points, cxy / vx AS slope_per_day, my - cxy / vx * mx AS intercept,
  CASE WHEN vy > 0 THEN cxy * cxy / (vx * vy) END AS r2
FROM g WHERE vx > 0"""

SUBSCRIBER_MILESTONES_SQL = "WITH " + _M + """,
m AS (SELECT unnest([1000, 10000, 100000, 1000000, 10000000]) AS milestone),
first AS (SELECT channel_id, min(metric_date) AS first_day FROM channel_fact GROUP BY 1)
SELECT f.channel_id, CAST(m.milestone AS BIGINT) AS milestone, min(f.metric_date) AS reached_on,
  CAST(min(f.metric_date) - any_value(fi.first_day) AS INTEGER) AS days_to_reach
FROM channel_fact f JOIN m ON f.subscriber_count >= m.milestone JOIN first fi USING (channel_id)
GROUP BY 1, 2"""
