"""Compute-credit monitoring: month-to-date usage against a monthly quota.

Reports only; nothing is enforced. The running month-to-date sum is split by
day so no window partition grows with a warehouse's monthly volume: a small
per-day table carries the sum of earlier days of the month, and a window
partitioned by (warehouse, day) adds the day's running part. Statuses compare
exact decimals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MONITOR_COLUMNS = ("usage_id", "warehouse_name", "start_time", "month_to_date_credits", "pct_used", "status")


def quota_status(used: Column) -> Column:
    """OK, ALERT or SUSPEND by the thresholds of the warehouse's monitor; NULL without a quota."""
    return (
        F.when(F.col("credit_quota").isNull(), F.lit(None).cast("string"))
        .when(used * 100 >= F.col("suspend_at_pct") * F.col("credit_quota"), "SUSPEND")
        .when(used * 100 >= F.col("notify_at_pct") * F.col("credit_quota"), "ALERT")
        .otherwise("OK")
    )


def credit_quota_monitor(usage: DataFrame, monitors: DataFrame) -> DataFrame:
    """One row per usage_id: month-to-date credits, percent of quota and status."""
    u = usage.dropDuplicates(["usage_id"]).select(
        "usage_id",
        "warehouse_name",
        "start_time",
        F.coalesce(F.col("credits_used"), F.lit(0)).cast("decimal(28,6)").alias("_c"),
        F.to_date("start_time").alias("_day"),
    ).withColumn("_month", F.trunc("_day", "month"))
    daily = u.groupBy("warehouse_name", "_month", "_day").agg(F.sum("_c").alias("_day_total"))
    w_days = (
        Window.partitionBy("warehouse_name", "_month")
        .orderBy("_day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    earlier = daily.select(
        "warehouse_name", "_day", F.coalesce(F.sum("_day_total").over(w_days), F.lit(0)).alias("_before")
    )
    w_in_day = (
        Window.partitionBy("warehouse_name", "_day")
        .orderBy("start_time")
        .rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running = u.withColumn("_today", F.sum("_c").over(w_in_day)).join(earlier, ["warehouse_name", "_day"])
    mtd = (F.col("_before") + F.col("_today")).cast("decimal(28,6)")
    m = monitors.select("warehouse_name", "credit_quota", "notify_at_pct", "suspend_at_pct")
    j = running.withColumn("month_to_date_credits", mtd).join(m, "warehouse_name", "left")
    status = quota_status(F.col("month_to_date_credits"))
    pct = F.col("month_to_date_credits").cast("double") / F.col("credit_quota").cast("double") * 100
    return j.select(
        "usage_id", "warehouse_name", "start_time", "month_to_date_credits",
        F.when(F.col("credit_quota").isNotNull(), pct).alias("pct_used"), status.alias("status"),
    )


def warehouse_monthly_costs(monitor_rows: DataFrame, monitors: DataFrame, usage: DataFrame) -> DataFrame:
    """Monthly credits per warehouse against quota and when each threshold was first crossed."""
    u = usage.dropDuplicates(["usage_id"]).select("usage_id", "credits_used")
    r = monitor_rows.join(u, "usage_id").withColumn("month_start", F.trunc(F.to_date("start_time"), "month"))
    g = r.groupBy("warehouse_name", "month_start").agg(
        F.count(F.lit(1)).alias("queries"),
        F.sum(F.coalesce(F.col("credits_used"), F.lit(0))).cast("decimal(28,6)").alias("credits"),
        F.min(F.when(F.col("status").isin("ALERT", "SUSPEND"), F.col("start_time"))).alias("alert_at"),
        F.min(F.when(F.col("status") == "SUSPEND", F.col("start_time"))).alias("suspend_at"),
    )
    m = monitors.select("warehouse_name", "credit_quota")
    j = g.join(m, "warehouse_name", "left")
    return j.select(
        "warehouse_name", "month_start", "queries", "credits", "credit_quota",
        (F.col("credits").cast("double") / F.col("credit_quota").cast("double") * 100).alias("pct_used"),
        "alert_at", "suspend_at",
    )


def month_credits(usage: DataFrame) -> DataFrame:
    """Credits of each warehouse and month, from usage that holds each id once; streams may use it."""
    used = F.sum(F.coalesce(F.col("credits_used"), F.lit(0))).cast("decimal(28,6)")
    return usage.groupBy("warehouse_name", F.trunc(F.to_date("start_time"), "month").alias("month_start")).agg(
        used.alias("credits")
    )


def with_quota_status(months: DataFrame, monitors: DataFrame) -> DataFrame:
    """``months`` of credits with the status that each has reached."""
    m = monitors.select("warehouse_name", "credit_quota", "notify_at_pct", "suspend_at_pct")
    return months.join(m, "warehouse_name", "left").select(*months.columns, quota_status(F.col("credits")).alias("status"))
