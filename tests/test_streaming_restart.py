"""Streams stopped and restarted from their checkpoints lose and repeat nothing."""

import os
import tempfile

from pyspark.sql import functions as F

from creatorlake.operators import credits
from creatorlake.plans import inputs
from creatorlake.plans import mart_jobs as M
from creatorlake.sources.tables import SCHEMAS, read_table
from creatorlake.streaming import feeds
from creatorlake.warehouse import Warehouse
from tests.compare import assert_same_rows


def _write_parts(raw, folder, days):
    for i, d in enumerate(days):
        part = raw.filter(F.to_date("loaded_at") == F.lit(d))
        part.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"part-{i:03d}"))


def test_channel_fact_stream_survives_restart(spark, sf0001, duck_sf0001):
    raw = read_table(spark, sf0001, "api_responses")
    days = [r[0] for r in raw.select(F.to_date("loaded_at")).distinct().orderBy(F.to_date("loaded_at")).collect()]
    src = tempfile.mkdtemp(prefix="stream-src-", dir=spark.conf.get("spark.checkpoint.dir"))
    wh = Warehouse.for_run(spark, "restart_test")
    job = feeds.ChannelFactStream(spark, wh, inputs.hierarchy(spark, sf0001))
    checkpoint = wh.path("checkpoints", "fact")
    half = len(days) // 2
    _write_parts(raw, src, days[:half])
    job.run(os.path.join(src, "*"), checkpoint)
    # A replayed micro-batch rewrites its own rows and changes nothing.
    first = spark.read.schema(SCHEMAS["api_responses"]).parquet(os.path.join(src, "part-000"))
    job.process(first, 0)
    # More files arrive; the restarted stream picks up only those.
    _write_parts(raw, src, days[half:])
    job.run(os.path.join(src, "*"), checkpoint)
    assert_same_rows(job.fact(), duck_sf0001, M.CHANNEL_DAILY_FACT_SQL)


def test_change_feed_survives_restart(spark, sf0001, duck_sf0001):
    raw = read_table(spark, sf0001, "api_responses")
    days = [r[0] for r in raw.select(F.to_date("loaded_at")).distinct().orderBy(F.to_date("loaded_at")).collect()]
    src = tempfile.mkdtemp(prefix="feed-src-", dir=spark.conf.get("spark.checkpoint.dir"))
    wh = Warehouse.for_run(spark, "feed_restart_test")
    checkpoint = wh.path("checkpoints", "feed")
    _write_parts(raw, src, days[:1])
    feeds.raw_change_feed(spark, os.path.join(src, "*"), wh, checkpoint)
    _write_parts(raw, src, days[1:])
    out = feeds.raw_change_feed(spark, os.path.join(src, "*"), wh, checkpoint)
    assert_same_rows(out, duck_sf0001, "SELECT * FROM api_responses")


def test_quota_status_counts_usage_once_across_restarts(spark, sf0001):
    usage = read_table(spark, sf0001, "credit_usage")
    monitors = read_table(spark, sf0001, "resource_monitors")
    src = tempfile.mkdtemp(prefix="usage-src-", dir=spark.conf.get("spark.checkpoint.dir"))
    wh = Warehouse.for_run(spark, "quota_restart_test")
    store = spark.conf.get("spark.sql.streaming.stateStore.providerClass")
    third = F.pmod(F.xxhash64("usage_id"), F.lit(3))
    # Later parts repeat usage that earlier runs and batches have counted.
    for part in range(3):
        usage.filter(third <= part).coalesce(1).write.parquet(os.path.join(src, f"part-{part}"))
        feeds.QuotaStatusStream(spark, wh, monitors).run(os.path.join(src, "*"), wh.path("checkpoints", "quota"), 1)
    job = feeds.QuotaStatusStream(spark, wh, monitors)
    rows = credits.credit_quota_monitor(usage, monitors).collect()
    last = {(r.warehouse_name, r.start_time.date().replace(day=1)): r for r in sorted(rows, key=lambda r: (r.start_time, r.usage_id))}
    found = {(r.warehouse_name, r.month_start): (r.credits, r.status) for r in job.status().collect()}
    assert found == {key: (r.month_to_date_credits, r.status) for key, r in last.items()}
    # A batch that is processed again rewrites its own rows.
    again = spark.read.parquet(job.credits_path).filter("batch_id = 2").drop("batch_id")
    job.process(wh.write(again, "scratch", "again"), 2)
    assert found == {(r.warehouse_name, r.month_start): (r.credits, r.status) for r in job.status().collect()}
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass") == store
