"""Change feeds with exactly-once results across restarts.

Each job reads an append-only Parquet table as a file stream with a checkpoint
and runs ``availableNow``: it processes what is there and stops. Windowed
functions such as ``lag`` are not allowed on a streaming DataFrame, so the
stateful jobs run inside ``foreachBatch`` with warehouse tables as state. The
callback is at-least-once, so every write in it is keyed by the micro-batch id
or is an idempotent upsert: a replayed batch rewrites the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creatorlake.maintenance import CHANNEL_DAYS, refresh_channels, stored_dim_channel, stored_fact, with_channel_key
from creatorlake.operators import credits, quality
from creatorlake.sources.tables import SCHEMAS
from creatorlake.versions import VersionedTables
from creatorlake.warehouse import Warehouse


def _stream(spark: SparkSession, table: str, path: str, max_files: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def run_available(query_builder, settings: dict[str, str] | None = None) -> None:
    """Start a stream with ``availableNow`` and wait until it has consumed its input.

    A stream copies the session's settings when it starts; ``settings`` are in force only then.
    """
    conf = SparkSession.active().conf
    before = {name: conf.get(name, None) for name in settings or {}}
    try:
        for name, value in (settings or {}).items():
            conf.set(name, value)
        q = query_builder.trigger(availableNow=True).start()
    finally:
        for name, value in before.items():
            conf.unset(name) if value is None else conf.set(name, value)
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def raw_change_feed(spark: SparkSession, source: str, wh: Warehouse, checkpoint: str) -> DataFrame:
    """Deliver history rows appended since the last run into the sink table."""
    sink = wh.path("feed", "api_responses")
    stream = _stream(spark, "api_responses", source)
    run_available(
        stream.writeStream.format("parquet").option("path", sink).option("checkpointLocation", checkpoint)
    )
    return spark.read.schema(SCHEMAS["api_responses"]).parquet(sink)


def _write_batch(df: DataFrame, batch_id: int, path: str) -> None:
    """Store rows in the micro-batch's own partition; a replayed batch replaces it."""
    (df.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path))


def _newest(rows: DataFrame, key: list[str]) -> DataFrame:
    """The rows that the latest micro-batch wrote for each key."""
    last = rows.groupBy(*key).agg(F.max("batch_id").alias("batch_id"))
    return rows.join(last, [*key, "batch_id"], "left_semi").drop("batch_id")


class ChannelFactStream:
    """Keeps the channel fact and its alerts current from the history stream.

    A micro-batch changes the fact's days that its rows touch, and the alerts of those days; both
    become current together. A replayed batch finds its rows there and changes nothing.
    """

    ALERTS = "channel_id STRING, metric_date DATE, gap_days INT, view_count BIGINT, daily_views BIGINT"

    def __init__(self, spark: SparkSession, wh: Warehouse, hierarchy: DataFrame):
        self.spark = spark
        self.wh = wh
        self.hierarchy = hierarchy

    def process(self, batch: DataFrame, batch_id: int) -> None:
        tables = VersionedTables(self.wh)
        _, days = refresh_channels(tables, batch)
        alerts = quality.negative_daily_views_check(stored_fact(tables, CHANNEL_DAYS, days, staged=True))
        alerts = self.wh.write(alerts, "scratch", f"alerts_{tables.run}")
        falling = [r[0] for r in alerts.select("metric_date").distinct().collect()]
        tables.replace_days(alerts, "alerts", "metric_date", falling, [day for day in days if day not in falling])
        tables.commit()

    def run(self, source: str, checkpoint: str, max_files: int | None = None) -> None:
        stream = _stream(self.spark, "api_responses", source, max_files)
        run_available(stream.writeStream.foreachBatch(self.process).option("checkpointLocation", checkpoint))

    def fact(self) -> DataFrame:
        tables = VersionedTables(self.wh)
        return with_channel_key(stored_fact(tables, CHANNEL_DAYS), stored_dim_channel(tables, self.hierarchy))

    def alerts(self) -> DataFrame:
        names = [field.split()[0] for field in self.ALERTS.split(", ")]
        return VersionedTables(self.wh).read("alerts", self.ALERTS).select(*names)


class QuotaStatusStream:
    """Keeps each warehouse's month-to-date quota status current from the usage stream.

    Spark's streaming state holds the usage ids seen so far and the credits of each warehouse and
    month, so that a batch reads its own rows only, and a row delivered twice counts once, across
    restarts. As a row may come again at any time, ids are kept for good; the state store keeps
    them on the executors' disks, spread over as many partitions as the first run shuffles to.
    Each batch writes the months that it changed. Quotas apply when the status is read. Usage
    without a warehouse or a time counts nowhere.
    """

    STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    CREDITS = "warehouse_name STRING, month_start DATE, credits DECIMAL(28,6), batch_id BIGINT"

    def __init__(self, spark: SparkSession, wh: Warehouse, monitors: DataFrame):
        self.spark = spark
        self.wh = wh
        self.monitors = monitors
        self.credits_path = wh.path("state", "month_credits")

    def process(self, changed: DataFrame, batch_id: int) -> None:
        _write_batch(changed, batch_id, self.credits_path)

    def run(self, source: str, checkpoint: str, max_files: int | None = None) -> None:
        stream = _stream(self.spark, "credit_usage", source, max_files)
        usage = stream.filter("warehouse_name IS NOT NULL AND start_time IS NOT NULL").dropDuplicates(["usage_id"])
        run_available(
            credits.month_credits(usage).writeStream.outputMode("update").foreachBatch(self.process)
            .option("checkpointLocation", checkpoint),
            {"spark.sql.streaming.stateStore.providerClass": self.STORE},
        )

    def status(self) -> DataFrame:
        stored = self.spark.read.schema(self.CREDITS).parquet(self.credits_path)
        return credits.with_quota_status(_newest(stored, ["warehouse_name", "month_start"]), self.monitors)
