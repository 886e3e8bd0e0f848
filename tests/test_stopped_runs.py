"""Jobs stopped after one of their writes and repeated end where an undisturbed run ends."""

import datetime
import json

import pytest
from pyspark.sql import functions as F

from creatorlake.plans import ops_jobs
from creatorlake.sources.tables import SCHEMAS
from creatorlake.streaming.feeds import ChannelFactStream, QuotaStatusStream
from creatorlake.warehouse import Warehouse
from tests.compare import normalized


class Stopped(Exception):
    pass


class StoppingWarehouse(Warehouse):
    """A warehouse whose job stops right after it wrote the named table for the ``nth`` time."""

    def stop_after(self, table, nth=1):
        self.stop_table, self.left = table, nth
        return self

    def _count(self, table):
        if table.split("/")[0] == self.stop_table:
            self.left -= 1
            if self.left == 0:
                raise Stopped(table)

    def write(self, df, db, table, mode="overwrite", partition_by=None):
        out = super().write(df, db, table, mode, partition_by)
        self._count(table)
        return out

    def overwrite_partitions(self, df, db, table, partition_by):
        out = super().overwrite_partitions(df, db, table, partition_by)
        self._count(table)
        return out


@pytest.mark.parametrize("table", ["api_responses", "load_file_history"])
def test_stopped_file_load(spark, sf0001, table):
    whole = Warehouse.for_run(spark, "whole_load")
    expected = normalized(ops_jobs.ledger_file_load(spark, sf0001, whole).collect())
    stopping = StoppingWarehouse.for_run(spark, "stopped_load").stop_after(table)
    with pytest.raises(Stopped):
        ops_jobs.ledger_file_load(spark, sf0001, stopping)
    wh = Warehouse(spark, stopping.root)
    assert normalized(ops_jobs.ledger_file_load(spark, sf0001, wh).collect()) == expected
    for db, name in (("raw", "api_responses"), ("tech", "load_runs")):
        assert wh.read(db, name).count() == whole.read(db, name).count()


def responses(spark, views):
    """Made-up channel responses, one for each (day of March, views)."""
    rows = []
    for day, count in views:
        at = datetime.datetime(2025, 3, day, 6)
        item = {"id": "c", "snippet": {"title": "C"},
                "statistics": {"viewCount": str(count), "subscriberCount": "1", "videoCount": "1"}}
        rows.append({"load_id": day, "resource": "channels", "request_key": "c", "page_no": 1, "extracted_at": at,
                     "extract_date": at.date(), "loaded_at": at, "source_file": "f", "payload": json.dumps({"items": [item]})})
    return spark.createDataFrame(rows, SCHEMAS["api_responses"])


def test_usage_delivered_again_counts_once(spark):
    usage = spark.createDataFrame(
        [(1, "w", "q", datetime.datetime(2025, 3, 1), 2), (2, "w", "q", datetime.datetime(2025, 3, 2), 3)],
        "usage_id long, warehouse_name string, query_tag string, start_time timestamp_ntz, credits_used int",
    ).withColumn("credits_used", F.col("credits_used").cast("decimal(18,6)"))
    monitors = spark.createDataFrame([], SCHEMAS["resource_monitors"])
    wh = Warehouse.for_run(spark, "usage_again")
    job = QuotaStatusStream(spark, wh, monitors)

    def deliver(rows):
        wh.write(rows.coalesce(1), "source", "usage", mode="append")
        job.run(wh.path("source", "usage"), wh.path("checkpoints", "quota"), 1)
        return [int(r.credits) for r in job.status().collect()]

    assert deliver(usage.filter("usage_id = 1")) == [2]
    assert deliver(usage.filter("usage_id = 1")) == [2]
    assert deliver(usage) == [5]
    assert deliver(usage) == [5]
