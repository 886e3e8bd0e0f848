"""Approximate queries within their stated error, change capture, publishing and loading laws."""

import numpy as np
from pyspark.sql import functions as F

from creatorlake.plans import mart_jobs as M
from creatorlake.plans import ops_jobs as O
from creatorlake.plans import publish_jobs as P
from creatorlake.plans import report_jobs as RP
from creatorlake.warehouse import Warehouse


def test_approx_distinct_within_five_percent(spark, sf001, duck_sf001):
    exact = dict(((r[0], r[1]), r[2]) for r in duck_sf001.execute(
        "WITH " + M.MARTS_CTE + """
        SELECT CASE WHEN h.channel_id IS NULL THEN 'Unmapped' ELSE h.organization END, v.metric_date, count(DISTINCT v.video_id)
        FROM video_fact v LEFT JOIN hierarchy h ON h.channel_id = v.channel_id GROUP BY 1, 2""").fetchall())
    got = {(r.organization, r.metric_date): r.approx_videos for r in RP.approx_distinct_videos(spark, sf001).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert abs(got[k] - n) <= 0.05 * n


def test_approx_quantiles_rank_bound(spark, sf001, duck_sf001):
    values = {}
    for studio, month, v in duck_sf001.execute("WITH " + M.MARTS_CTE + """,
        f AS (SELECT f.*, CASE WHEN h.channel_id IS NULL THEN 'Unmapped' ELSE h.studio END AS studio FROM channel_fact f LEFT JOIN hierarchy h USING (channel_id))
        SELECT studio, CAST(date_trunc('month', metric_date) AS DATE), daily_views FROM f
        WHERE daily_views IS NOT NULL""").fetchall():
        values.setdefault((studio, month), []).append(v)
    rows = RP.approx_daily_views_quantiles(spark, sf001).collect()
    assert {(r.studio, r.month_start) for r in rows} == set(values)
    for r in rows:
        vs = sorted(values[(r.studio, r.month_start)])
        n = len(vs)
        assert r.n == n
        for q, x in ((0.5, r.p50), (0.9, r.p90)):
            ranks = [i + 1 for i, v in enumerate(vs) if v == x]
            assert ranks and min(abs(rk - q * n) for rk in ranks) <= 0.01 * n + 1


def test_views_forecast_matches_least_squares(spark, sf001, duck_sf001):
    fact = duck_sf001.execute("WITH " + M.MARTS_CTE + """
        SELECT channel_id, metric_date, view_count FROM channel_fact WHERE view_count IS NOT NULL""").fetchall()
    by = {}
    for c, d, v in fact:
        by.setdefault(c, []).append((d, v))
    out = RP.views_forecast(spark, sf001).collect()
    assert out
    for r in out:
        pts = sorted(by[r.channel_id])
        last = pts[-1][0]
        recent = [(float((d - last).days), float(v)) for d, v in pts if (last - d).days < 28]
        b, a = np.polyfit([x for x, _ in recent], [y for _, y in recent], 1)
        assert abs(r.forecast_daily_views - b) <= 1e-6 * max(1.0, abs(b))
        assert abs(r.forecast_view_count - round(a + b * r.horizon_days)) <= 1


def test_mart_publish_counts(spark, sf001, duck_sf001):
    report = {r.object_name: (r.kind, r.row_count) for r in P.mart_publish(spark, sf001).collect()}
    n_fact = duck_sf001.execute("SELECT count(*) FROM (" + M.CHANNEL_DAILY_FACT_SQL + ")").fetchall()[0][0]
    assert report["dev_mart.fct_channel_daily"] == ("table", n_fact)
    assert report["dev_staging.stg_channels"][0] == "view"
    assert spark.table("dev_mart.fct_channel_daily").count() == n_fact


def test_ledger_file_load_second_run_is_empty(spark, sf001):
    wh = Warehouse.for_run(spark, "load_twice")
    first = [tuple(r) for r in O.ledger_file_load(spark, sf001, wh).collect()]
    assert {r[3] for r in first} == {"SUCCESS", "FAILED"}
    assert all(r[4] for r in first if r[3] == "FAILED")
    loaded = wh.read("raw", "api_responses").count()
    second = [tuple(r) for r in O.ledger_file_load(spark, sf001, wh).collect()]
    assert sorted(first, key=str) == sorted(second, key=str)
    assert wh.read("raw", "api_responses").count() == loaded > 0
    assert wh.read("tech", "load_runs").count() == 1


def test_staging_view_sql_matches_dataframe_staging(spark, sf001):
    from creatorlake.operators import staging
    from creatorlake.sources.tables import read_table

    raw = read_table(spark, sf001, "api_responses")
    raw.createOrReplaceTempView("raw_for_view_test")
    for view_sql, staged in ((staging.stg_channels_view_sql, staging.channel_observations),
                             (staging.stg_videos_view_sql, staging.video_observations)):
        v = sorted(tuple(map(str, r)) for r in spark.sql(view_sql("raw_for_view_test")).drop("item_index").collect())
        d = sorted(tuple(map(str, r)) for r in staged(raw).collect())
        assert v == d and len(v) > 0
