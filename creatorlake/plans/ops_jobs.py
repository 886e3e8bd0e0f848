"""Operational jobs: credit quotas, landing loads, ledgers, backups and migrations."""

from __future__ import annotations

from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, LongType, StringType, StructField, StructType, TimestampNTZType

from creatorlake import maintenance
from creatorlake.operators import credits, incremental, ledger, migration
from creatorlake.plans import inputs
from creatorlake.plans.mart_jobs import HIERARCHY_CTE
from creatorlake.sources.landing import LANDING_COLUMNS, landing_rows
from creatorlake.sources.tables import SCHEMAS, read_table
from creatorlake.versions import VersionedTables
from creatorlake.warehouse import Warehouse

# Fixed parameters of the operational jobs.
RUN_TIME = "2025-04-01 00:00:00"
SEED_RUN_ID = 999
LOAD_RUN_ID = 999
BACKUP_SCHEMA = "RAW"
BACKUP_TIME = datetime(2025, 4, 1, 12, 30, 5)
# Target schema of the credit_usage migration.
CREDIT_USAGE_V2 = StructType([
    StructField("USAGE_ID", LongType()),
    StructField("Warehouse_Name", StringType()),
    StructField("credits_used", DecimalType(20, 6)),
    StructField("start_time", TimestampNTZType()),
    StructField("role_name", StringType()),
])


def _run_time():
    return F.lit(RUN_TIME).cast("timestamp_ntz")


def seed_hierarchy_load(spark: SparkSession, folder: str) -> DataFrame:
    """Clean one-row-per-channel hierarchy from the hand-kept seed, written as a table."""
    wh = Warehouse.for_run(spark, "seed_hierarchy_load")
    return wh.write(inputs.hierarchy(spark, folder), "seed", "channel_hierarchy")


def credit_quota_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Month-to-date credits and quota status per usage row."""
    return credits.credit_quota_monitor(
        read_table(spark, folder, "credit_usage"), read_table(spark, folder, "resource_monitors")
    )


def warehouse_monthly_costs(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly credits per warehouse and when thresholds were first crossed."""
    usage = read_table(spark, folder, "credit_usage")
    monitors = read_table(spark, folder, "resource_monitors")
    return credits.warehouse_monthly_costs(credits.credit_quota_monitor(usage, monitors), monitors, usage)


def landing_file_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Drop-folder files as landing rows, replacing the transient landing table."""
    wh = Warehouse.for_run(spark, "landing_file_scan")
    rows = landing_rows(read_table(spark, folder, "landing_files")).select(*LANDING_COLUMNS)
    return wh.write(rows, "landing", "api_responses")


def file_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """SHA-256 fingerprint of every drop-folder file."""
    return ledger.file_fingerprints(read_table(spark, folder, "landing_files"))


def pending_file_loads(spark: SparkSession, folder: str) -> DataFrame:
    """Files new, changed or failed since their last successful load (the dry run)."""
    fp = ledger.file_fingerprints(read_table(spark, folder, "landing_files"))
    return ledger.pending_file_loads(fp, read_table(spark, folder, "load_file_history"))


def ledger_seed(spark: SparkSession, folder: str) -> DataFrame:
    """Mark every pending file as loaded without loading it; returns the file ledger."""
    wh = Warehouse.for_run(spark, "ledger_seed")
    history = read_table(spark, folder, "load_file_history")
    fp = ledger.file_fingerprints(read_table(spark, folder, "landing_files"))
    pending = wh.write(ledger.pending_file_loads(fp, history), "tech", "pending")
    rows = ledger.seed_rows(pending, SEED_RUN_ID, _run_time())
    wh.write(rows, "tech", "load_file_history_new")
    run = ledger.run_row(spark, rows, SEED_RUN_ID, "landing", "0" * 40, _run_time(), "main")
    wh.write(run, "tech", "load_runs_new")
    return history.unionByName(wh.read("tech", "load_file_history_new"))


def ledger_file_load(spark: SparkSession, folder: str, wh: Warehouse | None = None) -> DataFrame:
    """Load pending files into history and record the run; returns this run's file rows.

    ``wh`` keeps the ledgers and the appended history from run to run. Repeating
    a run, also one stopped at any step, loads no response twice and records
    each version of a file once.
    """
    wh = wh or Warehouse.for_run(spark, "ledger_file_load")
    files = read_table(spark, folder, "landing_files")
    file_history = read_table(spark, folder, "load_file_history").select(*ledger.FILE_LEDGER_COLUMNS)
    if wh.exists("tech", "load_file_history"):
        file_history = file_history.unionByName(
            wh.read("tech", "load_file_history").select(*ledger.FILE_LEDGER_COLUMNS)
        )
    pending = ledger.pending_file_loads(ledger.file_fingerprints(files), file_history)
    recorded = file_history.filter(F.col("run_id") == LOAD_RUN_ID).select("file_path", "file_hash")
    pending = wh.write(pending.join(recorded, ["file_path", "file_hash"], "left_anti"), "scratch", "pending")
    checked = wh.write(ledger.validate_pending(pending, files).drop("content"), "scratch", "checked")
    ok = files.join(checked.filter(F.col("status") == ledger.SUCCESS).select("file_path"), "file_path", "left_semi")
    history = inputs.raw(spark, folder).select(*incremental.HISTORY_COLUMNS)
    if wh.exists("raw", "api_responses"):
        history = history.unionByName(wh.read("raw", "api_responses").select(*incremental.HISTORY_COLUMNS))
    new_rows = incremental.new_history_rows(history, incremental.history_rows_from_files(ok, _run_time()))
    wh.write(new_rows, "raw", "api_responses", mode="append", partition_by=["extract_date"])
    rows = ledger.file_ledger_rows(checked.orderBy("load_order"), LOAD_RUN_ID, _run_time())
    loaded = wh.write(rows, "tech", "load_file_history", mode="append").select(*ledger.FILE_LEDGER_COLUMNS)
    loaded = loaded.filter(F.col("run_id") == LOAD_RUN_ID)
    # The run's row follows from all its file rows, so a repeated run writes the same one.
    run = ledger.run_row(spark, loaded, LOAD_RUN_ID, "landing", "0" * 40, _run_time(), "main")
    wh.overwrite_partitions(run, "tech", "load_runs", ["run_id"])
    return loaded


def load_run_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per run: commit, branch, files succeeded and failed, distinct errors."""
    return ledger.load_run_audit(read_table(spark, folder, "load_runs"), read_table(spark, folder, "load_file_history"))


def raw_history_append(spark: SparkSession, folder: str, wh: Warehouse | None = None) -> DataFrame:
    """Append unseen landing responses to history; returns the whole history after it.

    The given history stays read-only. ``wh`` keeps the appended rows, partitioned by extract_date,
    and an index of all responses from run to run; only its first run reads the given history to
    find out what is new.
    """
    tables = VersionedTables(wh or Warehouse.for_run(spark, "raw_history_append"))
    base = inputs.raw(spark, folder).select(*incremental.HISTORY_COLUMNS)
    if not tables.version:
        maintenance.index_responses(tables, base)
        tables.commit()
    files = read_table(spark, folder, "landing_files")
    maintenance.append_responses(tables, incremental.history_rows_from_files(files, _run_time()))
    tables.commit()
    return base.unionByName(maintenance.stored_responses(tables))


def raw_since_watermark(spark: SparkSession, folder: str) -> DataFrame:
    """History rows that arrived after the previous run's high-water mark."""
    raw = inputs.raw(spark, folder)
    watermark = raw.filter(F.col("loaded_at") < inputs.cut_time(spark, folder)).select(F.max("loaded_at")).scalar()
    return (
        incremental.since_watermark(raw, watermark)
        .select("load_id", "resource", "request_key", "extracted_at", "loaded_at")
        .dropDuplicates(["load_id"])
    )


def _exists(spark: SparkSession, folder: str, table: str) -> bool:
    try:
        read_table(spark, folder, table)
    except AnalysisException:
        return False
    return True


def _backup(spark: SparkSession, wh: Warehouse, folder: str) -> tuple[str, DataFrame]:
    name = migration.backup_name(BACKUP_SCHEMA, "credit_usage", BACKUP_TIME)
    source = read_table(spark, folder, "credit_usage")
    return name, wh.write(source, "tech_bkp", name)


def table_backup(spark: SparkSession, folder: str) -> DataFrame:
    """Copy credit_usage to a timestamped backup table and return the backup's rows.

    Without a source table, nothing is written and the result is empty.
    """
    if not _exists(spark, folder, "credit_usage"):
        return spark.createDataFrame([], SCHEMAS["credit_usage"])
    wh = Warehouse.for_run(spark, "table_backup")
    return _backup(spark, wh, folder)[1]


def _migrate(spark: SparkSession, wh: Warehouse, folder: str) -> tuple[str, DataFrame, DataFrame]:
    name, backup = _backup(spark, wh, folder)
    migration.validate_migration(backup, CREDIT_USAGE_V2)
    restored = wh.write(migration.migrated(backup, CREDIT_USAGE_V2), "raw", "credit_usage")
    return name, backup, restored


def schema_migrate_restore(spark: SparkSession, folder: str) -> DataFrame:
    """Back up, recreate credit_usage with the new schema and restore shared columns."""
    wh = Warehouse.for_run(spark, "schema_migrate_restore")
    return _migrate(spark, wh, folder)[2]


def migration_rollback(spark: SparkSession, folder: str) -> DataFrame:
    """Migrate credit_usage, then restore it from its backup."""
    wh = Warehouse.for_run(spark, "migration_rollback")
    _name, backup, _restored = _migrate(spark, wh, folder)
    return wh.write(backup, "raw", "credit_usage")


def migration_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Audit row of the credit_usage migration, appended to the migration log."""
    wh = Warehouse.for_run(spark, "migration_audit")
    name, backup, restored = _migrate(spark, wh, folder)
    return wh.write(migration.migration_audit(name, backup, restored), "tech", "migration_log", mode="append")


# Expected-result SQL (DuckDB dialect) for the operational jobs.

SEED_HIERARCHY_LOAD_SQL = "WITH " + HIERARCHY_CTE.lstrip(" ,\n") + """
SELECT channel_id, channel_name, studio, organization, niche, is_duplicated FROM hierarchy"""

CREDIT_QUOTA_MONITOR_SQL = """
WITH u AS (SELECT DISTINCT * FROM credit_usage),
r AS (
  SELECT u.usage_id, u.warehouse_name, u.start_time,
    CAST(sum(coalesce(u.credits_used, 0)) OVER (PARTITION BY u.warehouse_name, date_trunc('month', u.start_time)
         ORDER BY u.start_time RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(28, 6)) AS month_to_date_credits
  FROM u
)
SELECT r.usage_id, r.warehouse_name, r.start_time, r.month_to_date_credits,
  CAST(r.month_to_date_credits AS DOUBLE) / CAST(m.credit_quota AS DOUBLE) * 100 AS pct_used,
  CASE WHEN m.credit_quota IS NULL THEN NULL
       WHEN r.month_to_date_credits * 100 >= m.suspend_at_pct * m.credit_quota THEN 'SUSPEND'
       WHEN r.month_to_date_credits * 100 >= m.notify_at_pct * m.credit_quota THEN 'ALERT' ELSE 'OK' END AS status
FROM r LEFT JOIN resource_monitors m USING (warehouse_name)"""

WAREHOUSE_MONTHLY_COSTS_SQL = "WITH mon AS (" + CREDIT_QUOTA_MONITOR_SQL + """),
u AS (SELECT DISTINCT usage_id, credits_used FROM credit_usage)
SELECT mon.warehouse_name, CAST(date_trunc('month', mon.start_time) AS DATE) AS month_start, count(*) AS queries,
  CAST(sum(coalesce(u.credits_used, 0)) AS DECIMAL(28, 6)) AS credits, any_value(m.credit_quota) AS credit_quota,
  CAST(sum(coalesce(u.credits_used, 0)) AS DOUBLE) / CAST(any_value(m.credit_quota) AS DOUBLE) * 100 AS pct_used,
  min(mon.start_time) FILTER (WHERE mon.status IN ('ALERT', 'SUSPEND')) AS alert_at,
  min(mon.start_time) FILTER (WHERE mon.status = 'SUSPEND') AS suspend_at
FROM mon JOIN u USING (usage_id) LEFT JOIN resource_monitors m USING (warehouse_name)
GROUP BY 1, 2"""

LANDING_FILE_SCAN_SQL = r"""
SELECT file_path, split_part(file_path, '/', 2) AS resource, modified_at AS extracted_at,
  CAST(modified_at AS DATE) AS extract_date, decode(content) AS payload,
  coalesce(json_valid(decode(content)) AND regexp_matches(decode(content), '^[ \t\n\r]*\{'), false) AS is_valid_json,
  sha256(content) AS payload_sha256
FROM landing_files"""

FILE_FINGERPRINTS_SQL = """
SELECT file_path, sha256(content) AS file_hash, CAST(octet_length(content) AS BIGINT) AS size_bytes FROM landing_files"""

PENDING_FILE_LOADS_SQL = """
WITH fp AS (SELECT file_path, sha256(content) AS file_hash FROM landing_files),
ref AS (SELECT file_path, arg_max(file_hash, (loaded_at, run_id)) FILTER (WHERE status = 'SUCCESS') AS ref_hash,
          bool_or(status = 'SUCCESS') AS any_success
        FROM load_file_history GROUP BY 1),
p AS (
  SELECT fp.file_path, fp.file_hash,
    CASE WHEN ref.file_path IS NULL THEN 'new' WHEN NOT ref.any_success THEN 'failed'
         WHEN fp.file_hash <> ref.ref_hash THEN 'changed' END AS reason
  FROM fp LEFT JOIN ref USING (file_path)
)
SELECT file_path, file_hash, reason, CAST(row_number() OVER (ORDER BY file_path) AS INTEGER) AS load_order
FROM p WHERE reason IS NOT NULL"""

LEDGER_SEED_SQL = "WITH pend AS (" + PENDING_FILE_LOADS_SQL + """)
SELECT run_id, file_path, file_hash, status, error_message, loaded_at FROM load_file_history
UNION ALL
SELECT 999, file_path, file_hash, 'SUCCESS', NULL, TIMESTAMP '2025-04-01 00:00:00' FROM pend"""

LOAD_RUN_AUDIT_SQL = """
WITH r AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY start_time DESC, commit_sha ASC) AS rn
                 FROM load_runs) WHERE rn = 1
),
f AS (
  SELECT run_id, count(*) FILTER (WHERE status = 'SUCCESS') AS files_succeeded,
    count(*) FILTER (WHERE status = 'FAILED') AS files_failed,
    list_sort(list_distinct(list(error_message) FILTER (WHERE error_message IS NOT NULL))) AS error_messages
  FROM (SELECT DISTINCT * FROM load_file_history) GROUP BY 1
)
SELECT r.run_id, r.folder_name, r.commit_sha, r.branch_name, r.run_status, r.start_time,
  coalesce(f.files_succeeded, 0) AS files_succeeded, coalesce(f.files_failed, 0) AS files_failed,
  coalesce(f.error_messages, []) AS error_messages
FROM r LEFT JOIN f USING (run_id)"""

RAW_SINCE_WATERMARK_SQL = """
WITH cut AS (SELECT CAST(max(extract_date) - INTERVAL 7 DAY AS TIMESTAMP) AS cut FROM api_responses),
wm AS (SELECT max(loaded_at) AS wm FROM api_responses, cut WHERE loaded_at < cut.cut)
SELECT DISTINCT load_id, resource, request_key, extracted_at, loaded_at
FROM api_responses, wm WHERE wm.wm IS NULL OR loaded_at > wm.wm"""

TABLE_BACKUP_SQL = "SELECT usage_id, warehouse_name, query_tag, start_time, credits_used FROM credit_usage"

SCHEMA_MIGRATE_RESTORE_SQL = """
SELECT usage_id AS USAGE_ID, warehouse_name AS Warehouse_Name, CAST(credits_used AS DECIMAL(20, 6)) AS credits_used,
  start_time, CAST(NULL AS VARCHAR) AS role_name
FROM credit_usage"""

MIGRATION_ROLLBACK_SQL = TABLE_BACKUP_SQL

MIGRATION_AUDIT_SQL = """
SELECT 'RAW_CREDIT_USAGE_20250401_123005' AS backup_name, count(*) AS backup_rows, count(*) AS restored_rows,
  ['role_name'] AS added_columns, ['query_tag'] AS dropped_columns, ['credits_used'] AS retyped_columns,
  true AS shared_data_intact
FROM credit_usage"""
