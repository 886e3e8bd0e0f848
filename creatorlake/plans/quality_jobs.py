"""Data-quality jobs: single checks, anomaly reports and the publication gate."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creatorlake.operators import models, quality, staging
from creatorlake.operators.deltas import extraction_gaps
from creatorlake.plans import inputs
from creatorlake.plans.mart_jobs import MARTS_CTE
from creatorlake.plans.publish_jobs import publish_marts
from creatorlake.sources.seed import duplicate_key_check as seed_duplicates
from creatorlake.sources.tables import read_table
from creatorlake.warehouse import Warehouse


def duplicate_key_check(spark: SparkSession, folder: str) -> DataFrame:
    """Hierarchy channel ids listed more than once."""
    return seed_duplicates(read_table(spark, folder, "channel_hierarchy"))


def required_value_check(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted channel observations missing a required value."""
    return quality.required_value_check(staging.channel_observations(inputs.raw(spark, folder)))


def orphan_video_check(spark: SparkSession, folder: str) -> DataFrame:
    """Videos of channels never seen in a channel response."""
    return quality.orphan_video_check(inputs.dim_video(spark, folder), inputs.channel_items(spark, folder))


def negative_daily_views_check(spark: SparkSession, folder: str) -> DataFrame:
    """Channel days whose views fell."""
    return quality.negative_daily_views_check(inputs.channel_fact(spark, folder))


def expectation_set(spark: SparkSession, folder: str, st: inputs.Staged | None = None) -> dict[str, DataFrame]:
    """The named checks run before the marts are published; ``st`` are the folder's observations, if they are at hand."""
    raw = inputs.raw(spark, folder)
    st = st or inputs.staged(spark, folder, "quality_checks")
    cobs, vobs = st.channels, st.videos
    h = inputs.hierarchy(spark, folder)
    dim = models.dim_channel(cobs, h)
    fact = models.fct_channel_daily(cobs, dim)
    # Two checks read these few rows, which would otherwise be built from all observations for each.
    videos = st.wh.write(models.dim_video(vobs).select("video_id", "channel_id"), "staging", "checked_videos")
    vfact = models.fct_video_daily(vobs)
    return {
        "hierarchy_channel_id_unique": seed_duplicates(read_table(spark, folder, "channel_hierarchy")),
        "channel_required_values": quality.required_value_check(cobs.dropDuplicates(["load_id", "item_index"])),
        "video_channel_known": quality.orphan_video_check(videos, cobs),
        "channel_daily_views_non_negative": quality.negative_daily_views_check(fact),
        "video_daily_views_non_negative": vfact.filter(F.col("daily_views") < 0),
        "video_id_unique": quality.check_unique(videos, "video_id"),
        "staging_rejects_empty": staging.staging_rejects(raw),
    }


def data_quality_gate(spark: SparkSession, folder: str, env: str = "dev") -> DataFrame:
    """Failures per check, kept as a report table; marts publish only when all pass."""
    wh = Warehouse.for_run(spark, "data_quality_gate")
    st = inputs.staged(spark, folder, "quality_checks")
    report = wh.write(quality.quality_report(expectation_set(spark, folder, st)), "tech", "quality_report")
    if report.filter(~F.col("passed")).limit(1).count() == 0:
        # What was checked is published, without parsing it again.
        publish_marts(spark, wh, inputs.raw(spark, folder), inputs.hierarchy(spark, folder), env, (st.channels, st.videos))
    return report


def late_arrivals_report(spark: SparkSession, folder: str) -> DataFrame:
    """Responses loaded more than a day after extraction."""
    return quality.late_arrivals_report(inputs.raw(spark, folder))


def extraction_gap_report(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of unobserved days between observed days of a channel."""
    return extraction_gaps(models.channel_latest_per_day(inputs.channel_items(spark, folder)), "channel_id")


def counter_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Counter decreases and view spikes per channel day."""
    return quality.counter_anomalies(inputs.channel_fact(spark, folder))


def replayed_raw_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Load ids stored more than once and whether the copies disagree."""
    return quality.replayed_raw_rows(inputs.raw(spark, folder))


def channel_video_count_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reported video count against videos actually returned that day."""
    return quality.channel_video_count_reconciliation(
        inputs.channel_fact(spark, folder), inputs.video_items(spark, folder)
    )


def channel_views_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Channel daily views against the sum of its videos' daily views."""
    return quality.channel_views_reconciliation(inputs.channel_fact(spark, folder), inputs.video_fact(spark, folder))


# Expected-result SQL (DuckDB dialect) for the quality jobs.
_M = MARTS_CTE

DUPLICATE_KEY_CHECK_SQL = "WITH " + _M + """
SELECT channel_id, count(*) AS row_count,
  count(DISTINCT (channel_id, channel_name, studio, organization, niche)) AS distinct_rows
FROM hier_rows WHERE channel_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1"""

REQUIRED_VALUE_CHECK_SQL = "WITH " + _M + """
SELECT load_id, channel_id, missing_columns FROM (
  SELECT load_id, channel_id, list_filter([CASE WHEN title IS NULL THEN 'title' END,
    CASE WHEN published_at IS NULL THEN 'published_at' END, CASE WHEN view_count IS NULL THEN 'view_count' END,
    CASE WHEN video_count IS NULL THEN 'video_count' END], lambda x: x IS NOT NULL) AS missing_columns
  FROM channel_obs)
WHERE len(missing_columns) > 0"""

ORPHAN_VIDEO_CHECK_SQL = "WITH " + _M + """
SELECT video_id, channel_id FROM dim_video
WHERE channel_id IS NOT NULL AND channel_id NOT IN (SELECT channel_id FROM channel_obs)"""

NEGATIVE_DAILY_VIEWS_CHECK_SQL = "WITH " + _M + """
SELECT channel_id, metric_date, gap_days, view_count, daily_views FROM channel_fact WHERE daily_views < 0"""

LATE_ARRIVALS_REPORT_SQL = """
SELECT DISTINCT load_id, resource, request_key, extracted_at, loaded_at,
  epoch_us(loaded_at - extracted_at) / 3.6e9 AS delay_hours, CAST(extracted_at AS DATE) AS metric_date
FROM api_responses WHERE epoch_us(loaded_at - extracted_at) > CAST(86400000000 AS BIGINT)"""

EXTRACTION_GAP_REPORT_SQL = "WITH " + _M + """
SELECT channel_id, CAST(metric_date + INTERVAL 1 DAY AS DATE) AS gap_start, CAST(nxt - INTERVAL 1 DAY AS DATE) AS gap_end,
  CAST(nxt - metric_date - 1 AS INTEGER) AS missing_days
FROM (SELECT channel_id, metric_date, lead(metric_date) OVER (PARTITION BY channel_id ORDER BY metric_date) AS nxt
      FROM latest)
WHERE nxt - metric_date > 1"""

COUNTER_ANOMALIES_SQL = "WITH " + _M + """,
m AS (SELECT channel_id, avg(daily_views) AS mean_views FROM channel_fact GROUP BY 1)
SELECT channel_id, metric_date, 'views' AS counter, 'decrease' AS anomaly, daily_views AS delta
  FROM channel_fact WHERE daily_views < 0
UNION ALL SELECT channel_id, metric_date, 'subscribers', 'decrease', daily_subscribers
  FROM channel_fact WHERE daily_subscribers < 0
UNION ALL SELECT channel_id, metric_date, 'videos', 'decrease', daily_videos FROM channel_fact WHERE daily_videos < 0
UNION ALL SELECT f.channel_id, f.metric_date, 'views', 'spike', f.daily_views FROM channel_fact f JOIN m USING (channel_id)
  WHERE f.daily_views > 1000 AND f.daily_views > 10 * m.mean_views"""

REPLAYED_RAW_ROWS_SQL = """
SELECT load_id, count(*) AS copies,
  count(DISTINCT (resource, request_key, page_no, extracted_at, extract_date, loaded_at, source_file, payload)) > 1
    AS has_conflict
FROM api_responses GROUP BY 1 HAVING count(*) > 1"""

CHANNEL_VIDEO_COUNT_RECONCILIATION_SQL = "WITH " + _M + """,
seen AS (SELECT channel_id, CAST(extracted_at AS DATE) AS metric_date, count(DISTINCT video_id) AS observed_videos
         FROM video_obs GROUP BY 1, 2)
SELECT f.channel_id, f.metric_date, f.video_count, coalesce(s.observed_videos, 0) AS observed_videos,
  f.video_count - coalesce(s.observed_videos, 0) AS difference
FROM channel_fact f LEFT JOIN seen s USING (channel_id, metric_date)"""

CHANNEL_VIEWS_RECONCILIATION_SQL = "WITH " + _M + """,
v AS (SELECT channel_id, metric_date, CAST(sum(daily_views) AS BIGINT) AS video_daily_views FROM video_fact GROUP BY 1, 2)
SELECT f.channel_id, f.metric_date, f.daily_views, v.video_daily_views, f.daily_views - v.video_daily_views AS difference
FROM channel_fact f LEFT JOIN v USING (channel_id, metric_date)"""

DATA_QUALITY_GATE_SQL = "WITH " + _M + """,
checks AS (
  SELECT 'hierarchy_channel_id_unique' AS check_name, count(*) AS failures FROM (
    SELECT channel_id FROM hier_rows WHERE channel_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
  UNION ALL SELECT 'channel_required_values', count(*) FROM channel_obs
    WHERE title IS NULL OR published_at IS NULL OR view_count IS NULL OR video_count IS NULL
  UNION ALL SELECT 'video_channel_known', count(*) FROM dim_video
    WHERE channel_id IS NOT NULL AND channel_id NOT IN (SELECT channel_id FROM channel_obs)
  UNION ALL SELECT 'channel_daily_views_non_negative', count(*) FROM channel_fact WHERE daily_views < 0
  UNION ALL SELECT 'video_daily_views_non_negative', count(*) FROM video_fact WHERE daily_views < 0
  UNION ALL SELECT 'video_id_unique', count(*) FROM (SELECT video_id FROM dim_video GROUP BY 1 HAVING count(*) > 1)
  UNION ALL SELECT 'staging_rejects_empty',
    (SELECT count(*) FROM responses WHERE NOT is_valid)
    + (SELECT count(*) FROM checked WHERE reject_reason IS NOT NULL AND resource IN ('channels', 'videos'))
)
SELECT check_name, failures, failures = 0 AS passed FROM checks"""
