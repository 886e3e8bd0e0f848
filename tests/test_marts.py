"""Mart jobs against their expected-result SQL on the sf0.01 tables."""

import pytest

from creatorlake.plans import mart_jobs as M
from tests.compare import assert_same_rows

CASES = [
    (M.channel_latest_per_day, M.CHANNEL_LATEST_PER_DAY_SQL),
    (M.local_reporting_day, M.LOCAL_REPORTING_DAY_SQL),
    (M.channel_daily_fact, M.CHANNEL_DAILY_FACT_SQL),
    (M.video_daily_fact, M.VIDEO_DAILY_FACT_SQL),
    (M.strict_daily_deltas, M.STRICT_DAILY_DELTAS_SQL),
    (M.channel_dimension, M.CHANNEL_DIMENSION_SQL),
    (M.video_dimension, M.VIDEO_DIMENSION_SQL),
    (M.date_dimension, M.DATE_DIMENSION_SQL),
    (M.channel_dimension_as_of, M.CHANNEL_DIMENSION_AS_OF_SQL),
    (M.point_in_time_facts, M.POINT_IN_TIME_FACTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_mart_matches_expected_sql(spark, sf001, duck_sf001, job, sql):
    assert assert_same_rows(job(spark, sf001), duck_sf001, sql) > 0
