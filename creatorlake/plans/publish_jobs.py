"""Publishing the marts into one environment's databases."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from creatorlake.operators import models, staging
from creatorlake.operators.comparison import compare_tables
from creatorlake.plans import inputs
from creatorlake.plans.mart_jobs import MARTS_CTE
from creatorlake.warehouse import Warehouse, clustered

ENVIRONMENT = "dev"

# The published models and what identifies their rows.
MODEL_KEYS = {
    "dim_channel": ["channel_id", "valid_from"],
    "dim_video": ["video_id"],
    "dim_date": ["date_day"],
    "fct_channel_daily": ["channel_id", "metric_date"],
    "fct_video_daily": ["video_id", "metric_date"],
}


def layer_table(spark: SparkSession, env: str, layer: str, name: str) -> DataFrame:
    """A published source or model by logical name: ``<env>_<layer>.<name>``."""
    return spark.table(f"{env}_{layer}.{name}")


def publish_marts(
    spark: SparkSession, wh: Warehouse, raw: DataFrame, hierarchy: DataFrame, env: str,
    observed: tuple[DataFrame, DataFrame] | None = None,
) -> DataFrame:
    """Write every mart as a table of ``<env>_mart`` and staging as views of ``<env>_staging``.

    Tables replace earlier copies; facts are partitioned by metric_date. Views are
    evaluated on each access over the environment's raw history table, so they
    always show the current history. ``observed`` are the accepted channel and
    video items of ``raw``, if they are at hand; otherwise its payloads are parsed.
    Returns one row per published object with its row count.
    """
    if env not in ("dev", "prod"):
        raise ValueError("env must be 'dev' or 'prod'")
    mart, stg, raw_db = f"{env}_mart", f"{env}_staging", f"{env}_raw"
    for db in (mart, stg, raw_db):
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{wh.path(db, '')}'")
    # The views read all of it, so sorting payloads into a folder for each day would be of no use.
    raw.write.mode("overwrite").saveAsTable(f"{raw_db}.api_responses")
    if observed is None:
        raw_t = spark.table(f"{raw_db}.api_responses")
        # Typed once: every mart would otherwise parse the payloads again.
        observed = (
            wh.write(staging.channel_items(raw_t).drop("thumbnails"), f"{env}_typed", "channel_items"),
            wh.write(staging.video_items(raw_t), f"{env}_typed", "video_items"),
        )
    cobs, vobs = observed
    counts = {}

    def publish(name: str, df: DataFrame, part: str | None = None) -> DataFrame:
        # Rows are counted as they are written.
        written = Observation()
        w = clustered(df, part and [part]).observe(written, F.count(F.lit(1)).alias("row_count")).write.mode("overwrite")
        if part:
            w = w.partitionBy(part)
        w.saveAsTable(f"{mart}.{name}")
        counts[name] = written.get["row_count"]
        return spark.table(f"{mart}.{name}")

    # Facts take their version keys from the published dimension, which would otherwise be built again.
    dim = publish("dim_channel", models.dim_channel(cobs, hierarchy))
    publish("dim_video", models.dim_video(vobs))
    fact = publish("fct_channel_daily", models.fct_channel_daily(cobs, dim), "metric_date")
    publish("fct_video_daily", models.fct_video_daily(vobs), "metric_date")
    publish("dim_date", models.dim_date(fact))
    # Staging is published as persistent views over the environment's raw table,
    # evaluated on every access.
    spark.sql(f"CREATE OR REPLACE VIEW {stg}.stg_channels AS {staging.stg_channels_view_sql(f'{raw_db}.api_responses')}")
    spark.sql(f"CREATE OR REPLACE VIEW {stg}.stg_videos AS {staging.stg_videos_view_sql(f'{raw_db}.api_responses')}")
    out = spark.createDataFrame(
        [(f"{mart}.{name}", "table", n) for name, n in counts.items()], "object_name STRING, kind STRING, row_count BIGINT"
    )
    # A view has each accepted item of a response once; counting the typed items parses no payload.
    for name, items in (("stg_channels", cobs), ("stg_videos", vobs)):
        once = items.select("load_id", "item_index").distinct()
        out = out.unionByName(once.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(f"{stg}.{name}").alias("object_name"), F.lit("view").alias("kind"), "row_count"
        ))
    return out


def release_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """What a release would change: every mart in dev against its counterpart in prod.

    Prod was published from the history of seven days before its last day, dev from all of it.
    """
    wh = Warehouse.for_run(spark, "release_comparison")
    raw, hierarchy = inputs.raw(spark, folder), inputs.hierarchy(spark, folder)
    # Prod's history is a part of dev's, so the payloads are parsed once for both.
    staged = inputs.Staged(spark, folder, wh)
    history = (raw, staged.channels, staged.videos)
    released = [df.filter(F.col("loaded_at") < inputs.cut_time(spark, folder)) for df in history]
    for env, (responses, *observed) in (("prod", released), ("dev", history)):
        publish_marts(spark, wh, responses, hierarchy, env, tuple(observed))
    parts = [
        compare_tables(
            layer_table(spark, "prod", "mart", model), layer_table(spark, "dev", "mart", model), keys, ("channel_key",),
            near=[k for k in keys if k == "metric_date"],
        ).select(F.lit(model).alias("model"), "*")
        for model, keys in MODEL_KEYS.items()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return wh.write(out.select("model", "prod_rows", "dev_rows", "added", "removed", "changed"), "tech", "release_comparison")


def mart_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Publish all marts to the dev environment and report what was published."""
    wh = Warehouse.for_run(spark, "mart_publish")
    report = publish_marts(spark, wh, inputs.raw(spark, folder), inputs.hierarchy(spark, folder), ENVIRONMENT)
    return wh.write(report, "tech", "publish_report")


def _released_sql(model: str, condition: str) -> str:
    return f"""(WITH api_responses AS (SELECT * FROM main.api_responses WHERE {condition}), {MARTS_CTE.lstrip()}
  SELECT * FROM {model})"""


def _comparison_sql(model: str, relation: str, columns: str) -> str:
    cut = "loaded_at < (SELECT CAST(max(extract_date) - INTERVAL 7 DAY AS TIMESTAMP) FROM main.api_responses)"
    keys = MODEL_KEYS[model]
    same = " AND ".join(f"p.{k} = d.{k}" for k in keys)
    differs = " OR ".join(f"p.{c} IS DISTINCT FROM d.{c}" for c in columns.split(", "))
    return f"""
SELECT '{model}' AS model, count(p.{keys[0]}) AS prod_rows, count(d.{keys[0]}) AS dev_rows,
  count(*) FILTER (p.{keys[0]} IS NULL) AS added, count(*) FILTER (d.{keys[0]} IS NULL) AS removed,
  count(*) FILTER (p.{keys[0]} IS NOT NULL AND d.{keys[0]} IS NOT NULL AND ({differs})) AS changed
FROM {_released_sql(relation, cut)} p FULL OUTER JOIN {_released_sql(relation, 'true')} d ON {same}"""


# Expected-result SQL (DuckDB dialect) of the comparison.
RELEASE_COMPARISON_SQL = " UNION ALL ".join([
    _comparison_sql("dim_channel", "dim_channel", "title, niche, channel_name, studio, organization, valid_to, is_current"),
    _comparison_sql("dim_video", "dim_video", "channel_id, title, published_at, duration_seconds, first_seen_at, last_seen_at, observations"),
    _comparison_sql("dim_date", "dim_date", "year, iso_week, is_weekend"),
    _comparison_sql("fct_channel_daily", "channel_fact", "extracted_at, load_id, gap_days, view_count, subscriber_count, video_count, daily_views, daily_subscribers, daily_videos"),
    _comparison_sql("fct_video_daily", "video_fact", "channel_id, extracted_at, load_id, gap_days, view_count, like_count, comment_count, daily_views, daily_likes, daily_comments"),
])
