"""Comparison of releases, and channel history under dated editions of the seed."""

import datetime

from pyspark.sql import functions as F

from creatorlake.operators import staging
from creatorlake.operators.comparison import compare_tables
from creatorlake.operators.history import scd2_apply
from creatorlake.operators.models import channel_niche_history
from creatorlake.plans import publish_jobs
from creatorlake.sources.seed import load_seed_edition
from creatorlake.sources.tables import SCHEMAS
from creatorlake.warehouse import Warehouse
from tests.compare import assert_same_rows, normalized


def test_release_comparison(spark, sf001, duck_sf001):
    assert assert_same_rows(publish_jobs.release_comparison(spark, sf001), duck_sf001, publish_jobs.RELEASE_COMPARISON_SQL) == 5


def test_release_comparison_parses_each_response_once(spark, sf0001, duck_sf0001, monkeypatch):
    parsed = []
    parse = staging.parse_responses
    monkeypatch.setattr(staging, "parse_responses", lambda raw: parsed.append(raw) or parse(raw))
    found = publish_jobs.release_comparison(spark, sf0001)
    assert len(parsed) == 2  # channels and videos
    assert assert_same_rows(found, duck_sf0001, publish_jobs.RELEASE_COMPARISON_SQL) == 5


def test_snapshot_moves_rows_once(spark):
    at = datetime.datetime(2025, 1, 1)
    history = spark.createDataFrame([("a", "A", at, None), ("b", "B", at, None)], "k string, title string, valid_from timestamp_ntz, valid_to timestamp_ntz")
    later = at + datetime.timedelta(days=1)
    batch = spark.createDataFrame([("a", later, 1, "X"), ("a", later, 2, "Z"), ("c", later, 3, None)], "k string, extracted_at timestamp_ntz, load_id long, title string")
    merged = scd2_apply(history, batch, "k", ["title"])
    assert normalized(merged.collect()) == normalized([("a", "A", at, later), ("a", "Z", later, None), ("b", "B", at, None), ("c", None, later, None)])
    # New observations and open versions are put in order together, not joined.
    assert merged._jdf.queryExecution().sparkPlan().toString().count("Join") == 0


def test_published_staging_counts_a_copied_response_once(spark):
    # Made-up responses: the second is a copy of the first that was stored a day later.
    at = datetime.datetime(2025, 1, 1)
    rows = [
        (1, r, "k", 1, at, at.date(), at + datetime.timedelta(days=d), "f", '{"items": [{"id": "x"}, {"id": "x"}]}')
        for r in ("channels", "videos") for d in (0, 1)
    ]
    spark.createDataFrame(rows, SCHEMAS["api_responses"]).createOrReplaceTempView("copied_responses")
    for sql, rows_of in ((staging.stg_channels_view_sql, staging.channel_observations), (staging.stg_videos_view_sql, staging.video_observations)):
        view = spark.sql(sql("copied_responses"))
        assert view.columns == rows_of(spark.table("copied_responses")).columns and view.count() == 2


def test_publishing_reports_the_rows_of_each_object(spark):
    # Made-up responses: one is stored twice, some hold the same item twice, one item has no id, and one text is no JSON.
    at = datetime.datetime(2025, 1, 1)
    texts = ['{"items": [{"id": "x"}, {"id": "x"}, {"id": ""}]}', '{"items": [{"id": "y", "snippet": {"title": "Y"}}]}', '{"items": []}', "{"]
    rows = [
        (n + 10 * len(r), r, "k", 1, at + datetime.timedelta(days=n), at.date(), at + datetime.timedelta(days=n + copy), "f", text)
        for r in ("channels", "videos") for n, text in enumerate(texts) for copy in range(2 if n == 0 else 1)
    ]
    hierarchy = spark.createDataFrame([("x", "X", "s", "o", None, False)], SCHEMAS["channel_hierarchy"] + ", is_duplicated BOOLEAN")
    raw = spark.createDataFrame(rows, SCHEMAS["api_responses"])
    for responses, days in ((raw, 2), (raw.where("false"), 0)):
        report = publish_jobs.publish_marts(spark, Warehouse.for_run(spark, "report"), responses, hierarchy, "dev")
        # Nothing is parsed again for the report.
        assert "Generate" not in report._jdf.queryExecution().optimizedPlan().toString()
        found = {r.object_name: r.row_count for r in report.collect()}
        assert len(found) == 7 and found == {name: spark.table(name).count() for name in found}
        assert found["dev_mart.fct_video_daily"] == days and found["dev_staging.stg_videos"] == (3 if days else 0)


def test_differences_of_tables(spark):
    schema = "k int, a int, b int, note string"
    old = spark.createDataFrame([(k, k, None, "x") for k in range(100)], schema)
    new = spark.createDataFrame([(k, None if k == 7 else k, 7 if k == 7 else None, "y") for k in range(3, 104)], schema)
    for blocks in (2, 1000):
        assert tuple(compare_tables(old, new, ["k"], ["note"], blocks).first()) == (100, 101, 4, 3, 1)
    assert tuple(compare_tables(old.where("false"), new.where("false"), ["k"]).first()) == (0, 0, 0, 0, 0)


def test_differences_that_lie_together(spark):
    day = F.expr("date_add(DATE'2025-01-01', CAST(id % 10 AS INT))").alias("day")
    new = spark.range(1000).select("id", day, (F.col("id") * 2).alias("n"))
    old = new.where("day < '2025-01-09'").withColumn("n", F.when(F.col("id") != 7, F.col("n")))
    for blocks in (2, 1000):
        assert tuple(compare_tables(old, new, ["id", "day"], blocks=blocks, near=["day"]).first()) == (800, 1000, 200, 0, 1)


def test_comparison_reads_only_differing_days_again(spark):
    wh = Warehouse.for_run(spark, "compared")
    day = F.expr("date_add(DATE'2025-01-01', CAST(id % 10 AS INT))")
    rows = spark.range(1000).select("id", F.when(F.col("id") != 5, day).alias("day"), (F.col("id") * 2).alias("n"))
    old = wh.write(rows, "old", "fact", partition_by=["day"])
    # A key that is partly NULL equals no other key.
    new = wh.write(rows.withColumn("n", F.when(~F.col("id").isin(5, 7), F.col("n"))), "new", "fact", partition_by=["day"])
    compared = compare_tables(old, new, ["id", "day"], near=["day"])
    assert tuple(compared.first()) == (1000, 1000, 1, 1, 1)
    compared.collect()
    plan = compared._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==\n   HashAggregate")[0]
    assert "dynamicpruning" in plan and "ReusedExchange" in plan


def test_niches_follow_the_edition_of_their_time(spark, tmp_path):
    first, second = tmp_path / "first.csv", tmp_path / "second.csv"
    head = "channel_id,channel_name,studio,organization,niche\n"
    first.write_text(head + 'c1,"One, ""the first""\nof all",S,O,Gaming\nc2,Two,S,O,\n')
    second.write_text(head + "c1,One,S,O,music\n")
    wh = Warehouse.for_run(spark, "editions")
    load_seed_edition(wh, str(first), datetime.date(2025, 1, 5))
    load_seed_edition(wh, str(second), datetime.date(2025, 1, 10))
    editions = load_seed_edition(wh, str(second), datetime.date(2025, 1, 10))
    assert {r.channel_name for r in editions.where("applies_from = '2025-01-05'").collect()} == {'One, "the first"\nof all', "Two"}
    assert editions.count() == 3
    day = lambda d, hour=0: datetime.datetime(2025, 1, d, hour)
    obs = spark.createDataFrame([
        ("c1", day(1), 1, "A"), ("c1", day(9, 23), 2, "A"), ("c1", day(10), 3, "A"), ("c1", day(12), 4, "B"),
        ("c1", day(12), 9, "C"), ("c1", day(13), 5, "C"), ("c2", day(9), 6, None), ("c2", day(11), 7, None), ("c3", day(11), 8, "Z"),
    ], "channel_id string, extracted_at timestamp_ntz, load_id long, title string")
    found = channel_niche_history(obs, editions)
    assert normalized(found.collect()) == normalized([
        ("c1", "A", "gaming", day(1), day(10)), ("c1", "A", "music", day(10), day(12)), ("c1", "C", "music", day(12), None),
        ("c2", None, None, day(9), None), ("c3", "Z", None, day(11), None),
    ])
    assert channel_niche_history(obs.where("false"), editions).collect() == []
