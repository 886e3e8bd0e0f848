"""Inputs that look right at first sight, on rows made up for the tests."""

import datetime

from pyspark.sql import functions as F

from creatorlake.functions.durations import duration_is_valid
from creatorlake.functions.json import counter_ok, is_json_object, parse_json
from creatorlake.operators import staging
from creatorlake.operators.reports import views_forecast
from creatorlake.plans.ops_jobs import table_backup
from creatorlake.sources.seed import enrich_with_hierarchy
from creatorlake.sources.tables import SCHEMAS


WHOLE = ['{"a":1}', ' {"a":1}\n']
BROKEN = [
    '{"a":1}{"b":2}', '{"a":1},{"b":2}', '{"a":1}]', '{"a":1} x', '{"a":1},5]', '{"a":1},5] and more', '{"a":1},"b":2}', '{"a":1}}',
    "[1]", "",
]


def values(spark, texts, check):
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    return [r[0] for r in rows.orderBy("i").select(check(F.col("t"))).collect()]


def test_one_json_object_only(spark):
    assert values(spark, [*WHOLE, *BROKEN, None], lambda t: is_json_object(t, parse_json(t))) == [True] * 2 + [False] * (len(BROKEN) + 1)


def test_view_and_table_accept_the_same_responses(spark):
    # Made-up responses: endings after the object, and counters of several JSON types.
    item = '{"id":"x%d","snippet":{"title":" T ","channelId":"c"},"statistics":{"viewCount":%s}}'
    counts = ['"12"', "12", "1.0", '"1.0"', "1e2", "true", "null", '"1234567890123456789"', '""']
    texts = ['{"items":[' + item % (k, count) + "]}" for k, count in enumerate(counts)]
    texts += ['{"items":[' + item % (90 + k, 5) + "]" + end for k, end in enumerate(x[6:] for x in BROKEN[:8])]
    rows = [(k, r, "q", 0, datetime.datetime(2025, 1, 1), datetime.date(2025, 1, 1), datetime.datetime(2025, 1, 2), None, t)
            for r in ("channels", "videos") for k, t in enumerate(texts)]
    raw = spark.createDataFrame(rows, SCHEMAS["api_responses"])
    raw.createOrReplaceTempView("made_up_responses")
    for table, sql in (
        (staging.channel_observations(raw), staging.stg_channels_view_sql("made_up_responses")),
        (staging.video_observations(raw), staging.stg_videos_view_sql("made_up_responses")),
    ):
        assert {r.load_id: r.view_count for r in table.collect()} == {0: 12, 1: 12, 6: None}
        view = spark.sql(sql)
        assert view.columns == table.columns and sorted(view.collect()) == sorted(table.collect())


def test_line_feed_after_a_value(spark):
    assert values(spark, ["12", "12\n", "x12", "1" * 19], counter_ok) == [True, False, False, False]
    assert values(spark, ["PT1S", "PT1S\n", "PT\n", "PT"], duration_is_valid) == [True, False, False, False]


def test_listed_channel_without_studio_keeps_null(spark):
    hierarchy = spark.createDataFrame([("a", "A", None, "O", None)], "channel_id string, channel_name string, studio string, organization string, niche string")
    rows = enrich_with_hierarchy(spark.createDataFrame([("a",), ("b",)], "channel_id string"), hierarchy).collect()
    assert {(r.channel_id, r.studio, r.organization) for r in rows} == {("a", None, "O"), ("b", "Unmapped", "Unmapped")}


def test_forecast_fits_the_whole_history(spark):
    days = [("c", datetime.date(2025, 1, 1) + datetime.timedelta(days=k), 10 * k) for k in range(60)]
    rows = views_forecast(spark.createDataFrame(days, "channel_id string, metric_date date, view_count long")).collect()
    assert len(rows) == 7 and {r.fit_points for r in rows} == {60}
    assert {r.forecast_view_count - 590 - 10 * r.horizon_days for r in rows} == {0}


def test_backup_of_a_missing_table_is_empty(spark, tmp_path):
    assert table_backup(spark, str(tmp_path)).collect() == []
