"""Laws of the incremental, snapshot, replay and streaming jobs.

Each incremental path must end where a full rebuild ends; the full rebuild is
stated by expected-result SQL.
"""

from pyspark.sql import functions as F

from creatorlake.plans import mart_jobs as M
from creatorlake.plans import ops_jobs as O
from creatorlake.plans import quality_jobs as Q
from creatorlake.plans import stream_jobs as S
from tests.compare import assert_same_rows


def test_streaming_fact_equals_full_rebuild(spark, sf001, duck_sf001):
    assert_same_rows(S.streaming_channel_daily(spark, sf001), duck_sf001, M.CHANNEL_DAILY_FACT_SQL)


def test_streaming_alerts_equal_negative_check(spark, sf001, duck_sf001):
    assert_same_rows(S.streaming_quality_alerts(spark, sf001), duck_sf001, Q.NEGATIVE_DAILY_VIEWS_CHECK_SQL)


def test_change_feed_delivers_every_row_once(spark, sf001, duck_sf001):
    assert_same_rows(S.raw_change_feed(spark, sf001), duck_sf001, "SELECT * FROM api_responses")


def test_streaming_quota_status_is_last_monitor_row(spark, sf001, duck_sf001):
    sql = "WITH mon AS (" + O.CREDIT_QUOTA_MONITOR_SQL + """)
    SELECT warehouse_name, CAST(date_trunc('month', start_time) AS DATE) AS month_start,
      arg_max(month_to_date_credits, (start_time, usage_id)) AS credits, arg_max(status, (start_time, usage_id)) AS status
    FROM mon GROUP BY 1, 2"""
    assert_same_rows(S.streaming_quota_status(spark, sf001), duck_sf001, sql)


def test_raw_history_append_twice_adds_nothing(spark, sf001, duck_sf001):
    from creatorlake.operators import incremental
    from creatorlake.sources.tables import read_table

    once = O.raw_history_append(spark, sf001)
    n_base = duck_sf001.execute("SELECT count(*) FROM api_responses").fetchall()[0][0]
    added = once.count() - n_base
    assert added > 0
    run_time = F.lit(O.RUN_TIME).cast("timestamp_ntz")
    batch = incremental.history_rows_from_files(read_table(spark, sf001, "landing_files"), run_time)
    assert incremental.new_history_rows(once, batch).count() == 0
    assert once.filter(F.col("source_file").startswith("landing/manual/") & (F.col("loaded_at") == run_time)).count() == 0
