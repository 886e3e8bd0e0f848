"""Reporting jobs against their expected-result SQL on the sf0.01 tables."""

import pytest

from creatorlake.plans import report_jobs as R
from tests.compare import assert_same_rows

CASES = [
    (R.hierarchy_daily_rollup, R.HIERARCHY_DAILY_ROLLUP_SQL),
    (R.channel_report_wide, R.CHANNEL_REPORT_WIDE_SQL),
    (R.hierarchy_enrichment, R.HIERARCHY_ENRICHMENT_SQL),
    (R.tracked_scope_filter, R.TRACKED_SCOPE_FILTER_SQL),
    (R.channel_growth_monthly, R.CHANNEL_GROWTH_MONTHLY_SQL),
    (R.audience_engagement, R.AUDIENCE_ENGAGEMENT_SQL),
    (R.organization_monthly_summary, R.ORGANIZATION_MONTHLY_SUMMARY_SQL),
    (R.studio_top_channels, R.STUDIO_TOP_CHANNELS_SQL),
    (R.video_launch_performance, R.VIDEO_LAUNCH_PERFORMANCE_SQL),
    (R.duration_bucket_performance, R.DURATION_BUCKET_PERFORMANCE_SQL),
    (R.upload_cadence, R.UPLOAD_CADENCE_SQL),
    (R.dormant_channels, R.DORMANT_CHANNELS_SQL),
    (R.country_breakdown, R.COUNTRY_BREAKDOWN_SQL),
    (R.daily_kpi_overview, R.DAILY_KPI_OVERVIEW_SQL),
    (R.title_change_impact, R.TITLE_CHANGE_IMPACT_SQL),
    (R.engagement_leaderboard, R.ENGAGEMENT_LEADERBOARD_SQL),
    (R.video_lifetime_curve, R.VIDEO_LIFETIME_CURVE_SQL),
    (R.channel_view_trend, R.CHANNEL_VIEW_TREND_SQL),
    (R.subscriber_milestones, R.SUBSCRIBER_MILESTONES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_expected_sql(spark, sf001, duck_sf001, job, sql):
    assert assert_same_rows(job(spark, sf001), duck_sf001, sql) > 0
