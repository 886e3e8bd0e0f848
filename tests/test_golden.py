"""Hand-computed cases for the rules the jobs follow.

All rows here are made up for the tests.
"""

import datetime as dt
import json
from decimal import Decimal

from pyspark.sql import functions as F

from creatorlake.functions.durations import duration_is_valid, duration_seconds
from creatorlake.operators import credits, deltas, history, migration, models, quality, reports, staging
from creatorlake.plans.ops_jobs import CREDIT_USAGE_V2
from creatorlake.sources.seed import enrich_with_hierarchy, load_hierarchy
from creatorlake.sources.tables import SCHEMAS


def ts(s):
    return dt.datetime.fromisoformat(s)


def raw_rows(spark, payloads, resource="channels"):
    rows = []
    for i, (when, payload) in enumerate(payloads):
        text = payload if isinstance(payload, str) else json.dumps(payload)
        t = ts(when)
        rows.append((i + 1, resource, "UC1", 0, t, t.date(), t, None, text))
    return spark.createDataFrame(rows, SCHEMAS["api_responses"])


def channel_item(cid="UC1", title="A", views="100", **extra):
    item = {"kind": "c", "id": cid, "snippet": {"title": title, "publishedAt": "2020-01-01T00:00:00Z"},
            "statistics": {"viewCount": views, "videoCount": "1", "hiddenSubscriberCount": False,
                           "subscriberCount": "5"}}
    item.update(extra)
    return item


def test_durations(spark):
    texts = ["PT1H2M3S", "P1DT2H", "P1W", "P0D", "P", "PT", "P1DT", "P1M", "PT-5S", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "d string")
    got = df.select(duration_seconds(F.col("d")), duration_is_valid(F.col("d"))).collect()
    assert [tuple(r) for r in got] == [
        (3723, True), (93600, True), (604800, True), (0, True), (None, False), (None, False), (None, False),
        (None, False), (None, False), (None, False), (None, None),
    ]


def test_payload_rules(spark):
    raw = raw_rows(spark, [
        ("2024-03-01 08:00:00", {"items": [channel_item("UC1"), channel_item("UC2")]}),
        ("2024-03-01 09:00:00", {"items": []}),
        ("2024-03-01 10:00:00", {"kind": "x"}),
        ("2024-03-01 11:00:00", '{"items": [ {"id": "UC1"'),
        ("2024-03-01 12:00:00", {"items": [{"kind": "c", "statistics": {}}]}),
        ("2024-03-01 13:00:00", {"items": [channel_item(views="n/a"), channel_item(views="1.5")]}),
        ("2024-03-01 14:00:00", {"items": [channel_item(views="3000000000", topicDetails={"a": 1})]}),
        ("2024-03-01 15:00:00", {"items": [channel_item(statistics={"viewCount": "7", "hiddenSubscriberCount": True,
                                                                      "subscriberCount": "9"})]}),
    ])
    obs = {(r.load_id, r.channel_id): r for r in staging.channel_observations(raw).collect()}
    assert set(obs) == {(1, "UC1"), (1, "UC2"), (7, "UC1"), (8, "UC1")}
    assert obs[(7, "UC1")].view_count == 3_000_000_000
    assert obs[(8, "UC1")].subscriber_count is None and obs[(8, "UC1")].is_subscriber_count_hidden
    rejects = sorted((r.load_id, r.item_index, r.reject_reason) for r in staging.staging_rejects(raw).collect())
    assert rejects == [(4, None, "corrupt_json"), (5, 0, "missing_key"), (6, 0, "bad_counter"), (6, 1, "bad_counter")]
    env = {r.load_id: (r.item_count, r.is_corrupt) for r in staging.response_envelopes(raw).collect()}
    assert env[2] == (0, False) and env[3] == (0, False) and env[4] == (None, True)


def test_daily_deltas_golden(spark):
    rows = [("2024-03-01 08:00:00", 100), ("2024-03-01 20:00:00", 110), ("2024-03-02 20:00:00", 150),
            ("2024-03-05 20:00:00", 240), ("2024-03-06 20:00:00", 230), ("2024-03-07 20:00:00", None),
            ("2024-03-08 20:00:00", 260)]
    obs = spark.createDataFrame([("UC1", i, ts(t), v) for i, (t, v) in enumerate(rows)],
                                "channel_id string, load_id bigint, extracted_at timestamp_ntz, view_count bigint")
    daily = deltas.latest_per_day(obs, "channel_id", ["view_count"])
    span = deltas.daily_deltas(daily, "channel_id", {"view_count": "d"}).orderBy("metric_date").collect()
    assert [(r.gap_days, r.d) for r in span] == [(None, None), (1, 40), (3, 90), (1, -10), (1, None), (1, None)]
    strict = deltas.daily_deltas(daily, "channel_id", {"view_count": "d"}, gaps="strict").orderBy("metric_date")
    assert [r.d for r in strict.collect()] == [None, 40, None, -10, None, None]
    late = obs.unionByName(spark.createDataFrame([("UC1", 99, ts("2024-03-03 20:00:00"), 180)], obs.schema))
    d2 = deltas.daily_deltas(deltas.latest_per_day(late, "channel_id", ["view_count"]), "channel_id",
                             {"view_count": "d"}).orderBy("metric_date").collect()
    assert [(str(r.metric_date), r.gap_days, r.d) for r in d2][2:4] == [("2024-03-03", 1, 30), ("2024-03-05", 2, 60)]


def test_scd2_golden_and_snapshot_equals_backfill(spark):
    titles = ["A", "A", "B", None, "A"]
    obs = spark.createDataFrame(
        [("UC1", i, ts(f"2024-03-0{i + 1} 12:00:00"), t) for i, t in enumerate(titles)],
        "channel_id string, load_id bigint, extracted_at timestamp_ntz, title string")
    full = history.scd2_backfill(obs, "channel_id", ["title"]).orderBy("valid_from").collect()
    assert [(r.title, r.valid_from.day, r.valid_to.day if r.valid_to else None) for r in full] == [
        ("A", 1, 3), ("B", 3, 4), (None, 4, 5), ("A", 5, None)]
    current = spark.createDataFrame([], "channel_id string, title string, valid_from timestamp_ntz, "
                                        "valid_to timestamp_ntz")
    for day in range(1, 6):
        snap = obs.filter(F.dayofmonth("extracted_at") == day)
        current = spark.createDataFrame(
            history.scd2_apply(current, snap, "channel_id", ["title"]).collect(), current.schema)
        again = history.scd2_apply(current, snap, "channel_id", ["title"])
        assert sorted(map(tuple, again.collect()), key=str) == sorted(map(tuple, current.collect()), key=str)
    assert sorted(map(tuple, current.collect()), key=str) == sorted(
        (tuple(r) for r in history.scd2_backfill(obs, "channel_id", ["title"]).collect()), key=str)
    at = history.as_of(history.scd2_backfill(obs, "channel_id", ["title"]), F.lit(ts("2024-03-03 23:59:59")))
    assert [r.title for r in at.collect()] == ["B"]


def test_rollup_golden(spark):
    fact = spark.createDataFrame(
        [("c1", dt.date(2024, 3, 1), 10), ("c2", dt.date(2024, 3, 1), 20), ("c3", dt.date(2024, 3, 1), 5),
         ("c4", dt.date(2024, 3, 1), 7)],
        "channel_id string, metric_date date, daily_views bigint",
    ).withColumn("daily_subscribers", F.lit(None).cast("bigint")).withColumn("view_count", F.col("daily_views"))
    seed = spark.createDataFrame(
        [("c1", "n", "S1", "O", None), ("c2", "n", " s1 ", "o", None), ("c3", "n", "S2", "O ", None)],
        SCHEMAS["channel_hierarchy"])
    out = {(r.level, r.organization, r.studio, r.channel_id): r.daily_views
           for r in reports.hierarchy_daily_rollup(fact, load_hierarchy(seed)).collect()}
    assert out[("studio", "o", "s1", None)] == 30 and out[("studio", "o", "s2", None)] == 5
    assert out[("organization", "o", None, None)] == 35
    assert out[("organization", "Unmapped", None, None)] == 7
    assert out[("studio", "Unmapped", "Unmapped", None)] == 7 and out[("total", None, None, None)] == 42


def test_quota_golden(spark):
    usage = spark.createDataFrame(
        [(1, "W", None, ts("2024-03-01 00:00:00"), Decimal("7")), (2, "W", None, ts("2024-03-02 00:00:00"), Decimal("1")),
         (3, "W", None, ts("2024-03-03 00:00:00"), Decimal("2")), (3, "W", None, ts("2024-03-03 00:00:00"), Decimal("2")),
         (4, "W", None, ts("2024-04-01 00:00:00"), Decimal("1"))], SCHEMAS["credit_usage"])
    mon = spark.createDataFrame([("M", "W", Decimal("10"), "MONTHLY", 80, 100)], SCHEMAS["resource_monitors"])
    got = [r.status for r in credits.credit_quota_monitor(usage, mon).orderBy("usage_id").collect()]
    assert got == ["OK", "ALERT", "SUSPEND", "OK"]


def test_migration_golden(spark):
    from pyspark.sql.types import LongType, StructField, StructType

    df = spark.createDataFrame([(1, 10, "x"), (2, None, "y")], "id int, views int, old string")
    new = StructType([StructField("ID", LongType()), StructField("likes", LongType()), StructField("views", LongType())])
    out = migration.migrated(df, new)
    assert out.columns == ["ID", "likes", "views"]
    assert sorted(map(tuple, out.collect()), key=str) == [(1, None, 10), (2, None, None)]
    assert migration.column_changes(df, out) == (["likes"], ["old"], ["id", "views"])
    assert migration.shared_data_intact(df, out).collect()[0].intact
    assert migration.backup_name("raw", "credit_usage", dt.datetime(2025, 4, 1, 12, 30, 5)) == \
        "RAW_CREDIT_USAGE_20250401_123005"
    assert CREDIT_USAGE_V2.fieldNames()[0] == "USAGE_ID"


def test_point_in_time_join_keeps_rows(spark):
    versions = spark.createDataFrame(
        [("UC1", "A", ts("2024-03-01 12:00:00"), ts("2024-03-03 12:00:00")),
         ("UC1", "B", ts("2024-03-03 12:00:00"), None)],
        "channel_id string, title string, valid_from timestamp_ntz, valid_to timestamp_ntz")
    fact = spark.createDataFrame(
        [("UC1", ts("2024-02-28 12:00:00")), ("UC1", ts("2024-03-03 12:00:00")), ("UC1", ts("2024-03-02 00:00:00"))],
        "channel_id string, extracted_at timestamp_ntz")
    out = history.point_in_time_join(fact, versions, "channel_id", "extracted_at", ["title"])
    got = sorted((r.extracted_at.day, r.title) for r in out.collect())
    assert got == [(2, "A"), (3, "B"), (28, None)]
    assert models.CHANNEL_FACT_COLUMNS[2] == "channel_key"


def test_table_changes_golden(spark):
    before = spark.createDataFrame([(1, "a"), (2, "b"), (3, None)], "k int, v string")
    after = spark.createDataFrame([(2, "c"), (3, None), (4, "d")], "k int, v string")
    got = sorted((r.k, r.change_type) for r in quality.table_changes(before, after, "k", ["v"]).collect())
    assert got == [(1, "delete"), (2, "update"), (4, "insert")]


def test_generic_upsert(spark):
    from creatorlake.operators import incremental

    target = spark.createDataFrame([(1, 10, "old"), (2, 10, "keep")], "k int, t int, v string")
    batch = spark.createDataFrame([(1, 20, "new"), (3, 5, "ins"), (1, 15, "mid")], "k int, t int, v string")
    out = incremental.upsert(target, batch, ["k"], ["t"])
    assert sorted(map(tuple, out.collect())) == [(1, 20, "new"), (2, 10, "keep"), (3, 5, "ins")]
    again = incremental.upsert(out, batch, ["k"], ["t"])
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, out.collect()))


def test_scan_json_folder_reads_whole_files(spark, tmp_path):
    from creatorlake.sources.landing import scan_json_folder

    (tmp_path / "a.json").write_text('{\n  "items": []\n}\n')
    (tmp_path / "b.json").write_text('{"items": [')
    rows = {r.file_path.rsplit("/", 1)[-1]: r for r in scan_json_folder(spark, str(tmp_path)).collect()}
    assert rows["a.json"].payload == '{\n  "items": []\n}\n' and rows["a.json"].is_valid_json
    assert not rows["b.json"].is_valid_json


def test_seed_normalisation(spark):
    seed = spark.createDataFrame([
        (" UC1 ", "Name", "  Studio A ", "ORG X", "Music"),
        ("UC1", "Name", "studio a", "org x", "music"),
        ("UC2", "\tTwo\n", "B", "Org Y", ""),
        ("UC2", "Two", "B", "Org Y", "gaming"),
        ("UC3", None, None, None, None),
        ("", "blank id", "s", "o", "n"),
        (None, "null id", "s", "o", "n"),
    ], SCHEMAS["channel_hierarchy"])
    rows = {r.channel_id: r for r in load_hierarchy(seed).collect()}
    assert set(rows) == {"UC1", "UC2", "UC3"}
    assert (rows["UC1"].studio, rows["UC1"].organization, rows["UC1"].niche) == ("studio a", "org x", "music")
    assert rows["UC1"].is_duplicated and rows["UC2"].is_duplicated and not rows["UC3"].is_duplicated
    # Same organization, studio and name: the non-NULL niche sorts first (NULL last).
    assert rows["UC2"].channel_name == "Two" and rows["UC2"].niche == "gaming"
    fact = spark.createDataFrame([("UC9", 1)], "channel_id string, v int")
    enriched = enrich_with_hierarchy(fact, load_hierarchy(seed)).collect()[0]
    assert (enriched.studio, enriched.organization, enriched.channel_name) == ("Unmapped", "Unmapped", None)
