"""Star-schema jobs: latest-per-day, facts, dimensions and point-in-time views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creatorlake.functions.timestamps import end_of_day, utc_to_local
from creatorlake.operators import deltas, history, models
from creatorlake.plans import inputs
from creatorlake.plans.staging_jobs import VIDEO_OBS_CTE
from creatorlake.warehouse import Warehouse

# Reporting time zone of the local-day collapse.
REPORTING_TZ = "Europe/Budapest"


def channel_latest_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Each channel's last pull of each UTC day."""
    return models.channel_latest_per_day(inputs.channel_items(spark, folder))


def local_reporting_day(spark: SparkSession, folder: str) -> DataFrame:
    """Each channel's last pull of each day in the reporting time zone."""
    latest = models.channel_latest_per_day(inputs.channel_items(spark, folder), tz=REPORTING_TZ)
    return latest.select(
        "channel_id",
        "metric_date",
        "load_id",
        "extracted_at",
        utc_to_local(F.col("extracted_at"), REPORTING_TZ).alias("local_extracted_at"),
        "view_count",
        "subscriber_count",
        "video_count",
    )


def channel_daily_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Channel x day fact, rebuilt completely and written partitioned by day."""
    wh = Warehouse.for_run(spark, "channel_daily_fact")
    fact = inputs.channel_fact(spark, folder)
    return wh.write(fact, "mart", "fct_channel_daily", partition_by=["metric_date"]).select(
        *models.CHANNEL_FACT_COLUMNS
    )


def video_daily_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Video x day fact, written partitioned by day."""
    wh = Warehouse.for_run(spark, "video_daily_fact")
    fact = inputs.video_fact(spark, folder)
    return wh.write(fact, "mart", "fct_video_daily", partition_by=["metric_date"]).select(
        *models.VIDEO_FACT_COLUMNS
    )


def strict_daily_deltas(spark: SparkSession, folder: str) -> DataFrame:
    """Channel deltas only where the previous observed day is yesterday."""
    fact = inputs.channel_fact(spark, folder)
    return deltas.strict_from_span(
        fact.select("channel_id", "metric_date", "gap_days", "daily_views", "daily_subscribers", "daily_videos"),
        ["daily_views", "daily_subscribers", "daily_videos"],
    )


def channel_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Versioned channel dimension rebuilt from all history, written as dim_channel."""
    wh = Warehouse.for_run(spark, "channel_dimension")
    return wh.write(inputs.dim_channel(spark, folder), "mart", "dim_channel")


def video_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """One row per video with its latest attributes, written as dim_video."""
    wh = Warehouse.for_run(spark, "video_dimension")
    return wh.write(inputs.dim_video(spark, folder), "mart", "dim_video")


def date_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Gapless calendar over the channel fact, written as dim_date."""
    wh = Warehouse.for_run(spark, "date_dimension")
    return wh.write(models.dim_date(inputs.channel_fact(spark, folder)), "mart", "dim_date")


def channel_dimension_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Channel metadata at the end of the day seven days before the history's last day."""
    dim = inputs.dim_channel(spark, folder)
    t = end_of_day(F.date_sub(inputs.last_extract_date(spark, folder), 7))
    return history.as_of(dim, t).select(
        "channel_key", "channel_id", "title", "niche", "channel_name", "studio", "organization",
        "valid_from", "valid_to",
    )


def point_in_time_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Every channel fact row with the metadata version valid when it was observed."""
    obs = inputs.staged(spark, folder, "point_in_time_facts").channels
    dim = models.dim_channel(obs, inputs.hierarchy(spark, folder))
    fact = models.fct_channel_daily(obs, dim)
    dim_cols = dim.select("channel_id", "valid_from", "valid_to", "title", "studio",
                          F.col("valid_from").alias("vf"))
    out = history.point_in_time_join(
        fact.select("channel_id", "metric_date", "extracted_at", "daily_views"),
        dim_cols, "channel_id", "extracted_at", ["title", "vf", "studio"], prefix="_v_",
    )
    return out.select(
        "channel_id", "metric_date", "extracted_at", "daily_views",
        F.col("_v_title").alias("title_at_time"),
        F.col("_v_vf").alias("version_valid_from"),
        F.col("_v_studio").alias("studio"),
    )


# Expected-result SQL (DuckDB dialect) for the mart jobs; the CTEs chain on the staging ones.

HIERARCHY_CTE = r""",
hier_rows AS (
  SELECT nullif(regexp_replace(channel_id, '^[ \t\n\r]+|[ \t\n\r]+$', '', 'g'), '') AS channel_id,
         nullif(regexp_replace(channel_name, '^[ \t\n\r]+|[ \t\n\r]+$', '', 'g'), '') AS channel_name,
         lower(nullif(regexp_replace(studio, '^[ \t\n\r]+|[ \t\n\r]+$', '', 'g'), '')) AS studio,
         lower(nullif(regexp_replace(organization, '^[ \t\n\r]+|[ \t\n\r]+$', '', 'g'), '')) AS organization,
         lower(nullif(regexp_replace(niche, '^[ \t\n\r]+|[ \t\n\r]+$', '', 'g'), '')) AS niche
  FROM channel_hierarchy
),
hierarchy AS (
  SELECT channel_id, channel_name, studio, organization, niche, is_duplicated FROM (
    SELECT *, count(*) OVER (PARTITION BY channel_id) > 1 AS is_duplicated,
      row_number() OVER (PARTITION BY channel_id ORDER BY organization ASC NULLS LAST, studio ASC NULLS LAST,
                                                     channel_name ASC NULLS LAST, niche ASC NULLS LAST) AS rn
    FROM hier_rows WHERE channel_id IS NOT NULL) WHERE rn = 1
)"""

MARTS_CTE = VIDEO_OBS_CTE + HIERARCHY_CTE + r""",
pulls AS (
  SELECT channel_id, CAST(extracted_at AS DATE) AS metric_date, count(DISTINCT load_id) AS pulls_in_day
  FROM channel_obs GROUP BY 1, 2
),
latest AS (
  SELECT l.channel_id, l.metric_date, l.load_id, l.extracted_at, l.title, l.view_count, l.subscriber_count,
         l.video_count, p.pulls_in_day
  FROM (SELECT *, CAST(extracted_at AS DATE) AS metric_date,
          row_number() OVER (PARTITION BY channel_id, CAST(extracted_at AS DATE)
                             ORDER BY extracted_at DESC, load_id DESC) AS rn
        FROM channel_obs) l JOIN pulls p USING (channel_id, metric_date)
  WHERE l.rn = 1
),
chan_versions AS (
  SELECT channel_id, title, extracted_at AS valid_from,
    lead(extracted_at) OVER (PARTITION BY channel_id ORDER BY extracted_at, load_id) AS valid_to
  FROM (SELECT *, lag(title) OVER w AS prev_title, row_number() OVER w AS rn
        FROM (SELECT * FROM channel_obs
              QUALIFY row_number() OVER (PARTITION BY channel_id, extracted_at ORDER BY load_id DESC, item_index) = 1)
        WINDOW w AS (PARTITION BY channel_id ORDER BY extracted_at, load_id))
  WHERE rn = 1 OR prev_title IS DISTINCT FROM title
),
dim_channel AS (
  SELECT sha256(concat_ws('|', v.channel_id, strftime(v.valid_from, '%Y-%m-%d %H:%M:%S.%f'))) AS channel_key,
    v.channel_id, v.title, h.niche, h.channel_name, CASE WHEN h.channel_id IS NULL THEN 'Unmapped' ELSE h.studio END AS studio,
    CASE WHEN h.channel_id IS NULL THEN 'Unmapped' ELSE h.organization END AS organization, v.valid_from, v.valid_to, v.valid_to IS NULL AS is_current
  FROM chan_versions v LEFT JOIN hierarchy h USING (channel_id)
),
chan_deltas AS (
  SELECT channel_id, metric_date, extracted_at, load_id,
    CAST(metric_date - lag(metric_date) OVER w AS INTEGER) AS gap_days,
    view_count, subscriber_count, video_count,
    view_count - lag(view_count) OVER w AS daily_views,
    subscriber_count - lag(subscriber_count) OVER w AS daily_subscribers,
    video_count - lag(video_count) OVER w AS daily_videos
  FROM latest WINDOW w AS (PARTITION BY channel_id ORDER BY metric_date)
),
channel_fact AS (
  SELECT f.channel_id, f.metric_date, d.channel_key, f.extracted_at, f.load_id, f.gap_days, f.view_count,
    f.subscriber_count, f.video_count, f.daily_views, f.daily_subscribers, f.daily_videos
  FROM chan_deltas f LEFT JOIN dim_channel d
    ON d.channel_id = f.channel_id AND d.valid_from <= f.extracted_at
   AND (d.valid_to IS NULL OR f.extracted_at < d.valid_to)
),
video_latest AS (
  SELECT * FROM (
    SELECT *, CAST(extracted_at AS DATE) AS metric_date,
      row_number() OVER (PARTITION BY video_id, CAST(extracted_at AS DATE) ORDER BY extracted_at DESC, load_id DESC) AS rn
    FROM video_obs) WHERE rn = 1
),
video_fact AS (
  SELECT video_id, metric_date, channel_id, extracted_at, load_id,
    CAST(metric_date - lag(metric_date) OVER w AS INTEGER) AS gap_days,
    view_count, like_count, comment_count,
    view_count - lag(view_count) OVER w AS daily_views,
    like_count - lag(like_count) OVER w AS daily_likes,
    comment_count - lag(comment_count) OVER w AS daily_comments
  FROM video_latest WINDOW w AS (PARTITION BY video_id ORDER BY metric_date)
),
dim_video AS (
  SELECT l.video_id, l.channel_id, l.title, l.published_at, l.duration_seconds, s.first_seen_at, s.last_seen_at,
         s.observations
  FROM (SELECT *, row_number() OVER (PARTITION BY video_id ORDER BY extracted_at DESC, load_id DESC) AS rn
        FROM video_obs) l
  JOIN (SELECT video_id, min(extracted_at) AS first_seen_at, max(extracted_at) AS last_seen_at,
               count(DISTINCT load_id) AS observations FROM video_obs GROUP BY video_id) s USING (video_id)
  WHERE l.rn = 1
),
date_bounds AS (SELECT min(metric_date) AS lo, max(metric_date) AS hi FROM channel_fact),
dim_date AS (
  SELECT CAST(d AS DATE) AS date_day, CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month,
    CAST(day(d) AS INTEGER) AS day_of_month, CAST(isodow(d) AS INTEGER) AS iso_day_of_week,
    CAST(weekofyear(d) AS INTEGER) AS iso_week, CAST(isoyear(d) AS INTEGER) AS iso_year,
    CAST(date_trunc('month', d) AS DATE) AS month_start, isodow(d) >= 6 AS is_weekend
  FROM date_bounds, LATERAL (SELECT unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS d)
)"""

FACT_COLUMNS_SQL = (
    "channel_id, metric_date, channel_key, extracted_at, load_id, gap_days, view_count, subscriber_count, "
    "video_count, daily_views, daily_subscribers, daily_videos"
)

CHANNEL_LATEST_PER_DAY_SQL = "WITH " + MARTS_CTE + """
SELECT channel_id, metric_date, load_id, extracted_at, title, view_count, subscriber_count, video_count, pulls_in_day
FROM latest"""

LOCAL_REPORTING_DAY_SQL = "WITH " + MARTS_CTE + r""",
local_obs AS (
  SELECT *, CAST(timezone('Europe/Budapest', timezone('UTC', extracted_at)) AS TIMESTAMP) AS local_extracted_at
  FROM channel_obs
)
SELECT channel_id, metric_date, load_id, extracted_at, local_extracted_at, view_count, subscriber_count, video_count
FROM (SELECT *, CAST(local_extracted_at AS DATE) AS metric_date,
        row_number() OVER (PARTITION BY channel_id, CAST(local_extracted_at AS DATE)
                           ORDER BY extracted_at DESC, load_id DESC) AS rn FROM local_obs)
WHERE rn = 1"""

CHANNEL_DAILY_FACT_SQL = "WITH " + MARTS_CTE + f"\nSELECT {FACT_COLUMNS_SQL} FROM channel_fact"

VIDEO_DAILY_FACT_SQL = "WITH " + MARTS_CTE + """
SELECT video_id, metric_date, channel_id, extracted_at, load_id, gap_days, view_count, like_count, comment_count,
  daily_views, daily_likes, daily_comments
FROM video_fact"""

STRICT_DAILY_DELTAS_SQL = "WITH " + MARTS_CTE + """
SELECT channel_id, metric_date, gap_days,
  CASE WHEN gap_days = 1 THEN daily_views END AS daily_views,
  CASE WHEN gap_days = 1 THEN daily_subscribers END AS daily_subscribers,
  CASE WHEN gap_days = 1 THEN daily_videos END AS daily_videos
FROM channel_fact"""

CHANNEL_DIMENSION_SQL = "WITH " + MARTS_CTE + """
SELECT channel_key, channel_id, title, niche, channel_name, studio, organization, valid_from, valid_to, is_current
FROM dim_channel"""

VIDEO_DIMENSION_SQL = "WITH " + MARTS_CTE + """
SELECT video_id, channel_id, title, published_at, duration_seconds, first_seen_at, last_seen_at, observations
FROM dim_video"""

DATE_DIMENSION_SQL = "WITH " + MARTS_CTE + """
SELECT date_day, year, month, day_of_month, iso_day_of_week, iso_week, iso_year, month_start, is_weekend
FROM dim_date"""

CHANNEL_DIMENSION_AS_OF_SQL = "WITH " + MARTS_CTE + """,
t AS (SELECT CAST(max(extract_date) - INTERVAL 7 DAY AS TIMESTAMP) + INTERVAL '86399999999 microseconds' AS t
      FROM api_responses)
SELECT channel_key, channel_id, title, niche, channel_name, studio, organization, valid_from, valid_to
FROM dim_channel, t WHERE valid_from <= t.t AND (valid_to IS NULL OR t.t < valid_to)"""

POINT_IN_TIME_FACTS_SQL = "WITH " + MARTS_CTE + """
SELECT f.channel_id, f.metric_date, f.extracted_at, f.daily_views, d.title AS title_at_time,
  d.valid_from AS version_valid_from, d.studio
FROM channel_fact f LEFT JOIN dim_channel d
  ON d.channel_id = f.channel_id AND d.valid_from <= f.extracted_at AND (d.valid_to IS NULL OR f.extracted_at < d.valid_to)"""
