"""Streaming jobs over the stored tables, each run to completion (availableNow)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from creatorlake.plans import inputs
from creatorlake.sources.tables import read_table, stream_path
from creatorlake.streaming import feeds
from creatorlake.warehouse import Warehouse


def raw_change_feed(spark: SparkSession, folder: str) -> DataFrame:
    """History rows delivered once each by a checkpointed stream into a sink table."""
    wh = Warehouse.for_run(spark, "raw_change_feed")
    return feeds.raw_change_feed(spark, stream_path(folder, "api_responses"), wh, wh.path("checkpoints", "feed"))


def streaming_channel_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Channel daily fact kept current by micro-batches of the history stream."""
    wh = Warehouse.for_run(spark, "streaming_channel_daily")
    job = feeds.ChannelFactStream(spark, wh, inputs.hierarchy(spark, folder))
    job.run(stream_path(folder, "api_responses"), wh.path("checkpoints", "fact"))
    return job.fact()


def streaming_quality_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts for channel days whose views fell, maintained from the history stream."""
    wh = Warehouse.for_run(spark, "streaming_quality_alerts")
    job = feeds.ChannelFactStream(spark, wh, inputs.hierarchy(spark, folder))
    job.run(stream_path(folder, "api_responses"), wh.path("checkpoints", "alerts"))
    return job.alerts()


def streaming_quota_status(spark: SparkSession, folder: str) -> DataFrame:
    """Current month-to-date quota status per warehouse from the usage stream."""
    wh = Warehouse.for_run(spark, "streaming_quota_status")
    job = feeds.QuotaStatusStream(spark, wh, read_table(spark, folder, "resource_monitors"))
    job.run(stream_path(folder, "credit_usage"), wh.path("checkpoints", "quota"))
    return job.status()
