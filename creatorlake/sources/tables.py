"""Explicit schemas of the warehouse's input tables and a reader for them.

Schemas are fixed, never inferred: a new upstream field stays inside the raw
payload text and cannot change a downstream table by surprise.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

SCHEMAS: dict[str, str] = {
    # Permanent history of raw API responses (RAW).
    "api_responses": (
        "load_id BIGINT, resource STRING, request_key STRING, page_no INT, "
        "extracted_at TIMESTAMP_NTZ, extract_date DATE, loaded_at TIMESTAMP_NTZ, "
        "source_file STRING, payload STRING"
    ),
    # Hand-kept channel hierarchy seed, every field a string.
    "channel_hierarchy": (
        "channel_id STRING, channel_name STRING, studio STRING, organization STRING, niche STRING"
    ),
    # Drop folder of landing files.
    "landing_files": (
        "file_path STRING, modified_at TIMESTAMP_NTZ, size_bytes BIGINT, content BINARY"
    ),
    # Ledgers of load runs and of files per run.
    "load_runs": (
        "run_id BIGINT, folder_name STRING, commit_sha STRING, run_status STRING, "
        "start_time TIMESTAMP_NTZ, branch_name STRING"
    ),
    "load_file_history": (
        "run_id BIGINT, file_path STRING, file_hash STRING, status STRING, "
        "error_message STRING, loaded_at TIMESTAMP_NTZ"
    ),
    # Compute credits per query and the monthly quota per warehouse.
    "credit_usage": (
        "usage_id BIGINT, warehouse_name STRING, query_tag STRING, "
        "start_time TIMESTAMP_NTZ, credits_used DECIMAL(18,6)"
    ),
    "resource_monitors": (
        "monitor_name STRING, warehouse_name STRING, credit_quota DECIMAL(18,2), "
        "frequency STRING, notify_at_pct INT, suspend_at_pct INT"
    ),
}


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` inside a data folder."""
    return os.path.join(folder, f"{name}.parquet")


# Session setting: spread a table scan over at least this many tasks. Parquet
# splits at row groups, so a table written as one large row group scans in a
# single task; setting this re-partitions such scans before parsing. Leave it
# unset when tables have many row groups (the scan is then already parallel).
MIN_SCAN_PARTITIONS = "spark.creatorlake.minScanPartitions"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one input table with its declared schema (column pruning and filter
    pushdown reach the Parquet scan)."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    df = reader.parquet(table_path(folder, name))
    spread = spark.conf.get(MIN_SCAN_PARTITIONS, None)
    if spread and int(spread) > 1:
        df = df.repartition(int(spread))
    return df


def stream_path(folder: str, name: str) -> str:
    """Path pattern for streaming a table that is one file or a folder of files.

    The file stream source needs a directory or a glob; a one-alternative brace
    pattern matches the table exactly in both layouts.
    """
    return os.path.join(folder, "{" + f"{name}.parquet" + "}")
