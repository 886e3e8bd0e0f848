"""Input tables and shared building blocks of the jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creatorlake.operators import models, staging
from creatorlake.sources.seed import load_hierarchy
from creatorlake.sources.tables import read_table
from creatorlake.warehouse import Warehouse


def raw(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "api_responses")


def hierarchy(spark: SparkSession, folder: str) -> DataFrame:
    return load_hierarchy(read_table(spark, folder, "channel_hierarchy"))


def channel_items(spark: SparkSession, folder: str) -> DataFrame:
    return staging.channel_items(raw(spark, folder))


def video_items(spark: SparkSession, folder: str) -> DataFrame:
    return staging.video_items(raw(spark, folder))


def channel_obs_by_channel(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted channel observations hash-partitioned by channel (one shared shuffle)."""
    return models.by_entity(channel_items(spark, folder), "channel_id")


def dim_channel(spark: SparkSession, folder: str) -> DataFrame:
    return models.dim_channel(channel_obs_by_channel(spark, folder), hierarchy(spark, folder))


def channel_fact(spark: SparkSession, folder: str) -> DataFrame:
    obs = channel_obs_by_channel(spark, folder)
    return models.fct_channel_daily(obs, models.dim_channel(obs, hierarchy(spark, folder)))


def video_fact(spark: SparkSession, folder: str) -> DataFrame:
    return models.fct_video_daily(video_items(spark, folder))


def dim_video(spark: SparkSession, folder: str) -> DataFrame:
    return models.dim_video(video_items(spark, folder))


def last_extract_date(spark: SparkSession, folder: str) -> Column:
    """Scalar subquery: the largest extract_date in the history."""
    return raw(spark, folder).select(F.max("extract_date")).scalar()


def cut_time(spark: SparkSession, folder: str) -> Column:
    """Scalar: 00:00 of the day seven days before the history's last extract_date.

    Splits the history into what an earlier run loaded and what arrived since.
    """
    return F.to_timestamp_ntz(F.date_sub(last_extract_date(spark, folder), 7))


class Staged:
    """Accepted channel and video observations, materialised once for one job run.

    Jobs that read the observations in several branches (facts, dimensions,
    checks) would otherwise parse every payload once per branch; the typed rows
    are written to the run's folder and read back, which also cuts the lineage.
    """

    def __init__(self, spark: SparkSession, folder: str, wh: Warehouse):
        self.spark, self.folder, self.wh = spark, folder, wh
        self._channels: DataFrame | None = None
        self._videos: DataFrame | None = None

    @property
    def channels(self) -> DataFrame:
        if self._channels is None:
            obs = channel_items(self.spark, self.folder).drop("thumbnails")
            self._channels = self.wh.write(obs, "staging", "channel_items")
        return self._channels

    @property
    def videos(self) -> DataFrame:
        if self._videos is None:
            self._videos = self.wh.write(video_items(self.spark, self.folder), "staging", "video_items")
        return self._videos


def staged(spark: SparkSession, folder: str, job: str) -> Staged:
    """Observations of ``folder`` staged once for a run of ``job``."""
    return Staged(spark, folder, Warehouse.for_run(spark, job))
