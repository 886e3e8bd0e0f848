"""Quality and operational jobs against their expected-result SQL on the sf0.01 tables."""

import datetime
import json
import re

import pytest

from creatorlake.operators import quality, staging
from creatorlake.plans import ops_jobs as O
from creatorlake.plans import quality_jobs as Q
from creatorlake.sources.tables import SCHEMAS
from tests.compare import assert_same_rows

CASES = [
    (Q.duplicate_key_check, Q.DUPLICATE_KEY_CHECK_SQL, True),
    (Q.required_value_check, Q.REQUIRED_VALUE_CHECK_SQL, False),
    (Q.orphan_video_check, Q.ORPHAN_VIDEO_CHECK_SQL, True),
    (Q.negative_daily_views_check, Q.NEGATIVE_DAILY_VIEWS_CHECK_SQL, False),
    (Q.late_arrivals_report, Q.LATE_ARRIVALS_REPORT_SQL, True),
    (Q.extraction_gap_report, Q.EXTRACTION_GAP_REPORT_SQL, True),
    (Q.counter_anomalies, Q.COUNTER_ANOMALIES_SQL, True),
    (Q.replayed_raw_rows, Q.REPLAYED_RAW_ROWS_SQL, True),
    (Q.channel_video_count_reconciliation, Q.CHANNEL_VIDEO_COUNT_RECONCILIATION_SQL, True),
    (Q.channel_views_reconciliation, Q.CHANNEL_VIEWS_RECONCILIATION_SQL, True),
    (Q.data_quality_gate, Q.DATA_QUALITY_GATE_SQL, True),
    (O.seed_hierarchy_load, O.SEED_HIERARCHY_LOAD_SQL, True),
    (O.credit_quota_monitor, O.CREDIT_QUOTA_MONITOR_SQL, True),
    (O.warehouse_monthly_costs, O.WAREHOUSE_MONTHLY_COSTS_SQL, True),
    (O.landing_file_scan, O.LANDING_FILE_SCAN_SQL, True),
    (O.file_fingerprints, O.FILE_FINGERPRINTS_SQL, True),
    (O.pending_file_loads, O.PENDING_FILE_LOADS_SQL, True),
    (O.ledger_seed, O.LEDGER_SEED_SQL, True),
    (O.load_run_audit, O.LOAD_RUN_AUDIT_SQL, True),
    (O.raw_since_watermark, O.RAW_SINCE_WATERMARK_SQL, True),
    (O.table_backup, O.TABLE_BACKUP_SQL, True),
    (O.schema_migrate_restore, O.SCHEMA_MIGRATE_RESTORE_SQL, True),
    (O.migration_rollback, O.MIGRATION_ROLLBACK_SQL, True),
    (O.migration_audit, O.MIGRATION_AUDIT_SQL, True),
]


@pytest.mark.parametrize("job,sql,nonempty", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_expected_sql(spark, sf001, duck_sf001, job, sql, nonempty):
    n = assert_same_rows(job(spark, sf001), duck_sf001, sql)
    assert n > 0 or not nonempty


def test_checked_observations_are_published(spark, tmp_path, monkeypatch):
    # Made-up responses that pass every check; the one of the first day is stored twice.
    def item(resource, day):
        counters = {"viewCount": str(day), "videoCount": "1"} if resource == "channels" else {"viewCount": str(day)}
        snippet = {"title": "T", "publishedAt": "2024-12-01T00:00:00Z", "channelId": "c"}
        return {"id": resource[0], "snippet": snippet, "statistics": counters}

    rows = []
    for n, resource in enumerate(("channels", "videos")):
        for day in (1, 1, 2):
            at = datetime.datetime(2025, 1, day)
            rows.append((10 * n + day, resource, "k", 1, at, at.date(), at, "f", json.dumps({"items": [item(resource, day)]})))
    spark.createDataFrame(rows, SCHEMAS["api_responses"]).write.parquet(str(tmp_path / "api_responses.parquet"))
    seed = spark.createDataFrame([("c", "C", "s", "o", "n")], SCHEMAS["channel_hierarchy"])
    seed.write.parquet(str(tmp_path / "channel_hierarchy.parquet"))
    parsed, parse = [], staging.parse_responses
    monkeypatch.setattr(staging, "parse_responses", lambda raw: parsed.append(raw) or parse(raw))
    report = Q.data_quality_gate(spark, str(tmp_path), "prod")
    assert report.count() == 7 and all(r.passed for r in report.collect())
    assert len(parsed) == 3  # channels, videos and rejects
    assert spark.table("prod_mart.fct_video_daily").count() == 2 and spark.table("prod_staging.stg_videos").count() == 2


def test_checks_share_the_video_dimension(spark, sf0001):
    plan = quality.quality_report(Q.expectation_set(spark, sf0001))._jdf.queryExecution().optimizedPlan().toString()
    # Of all checks, only the one of daily views still reads every observation of a video.
    assert len(re.findall(r"Relation \[[^\]]*duration_text", plan)) == 1
