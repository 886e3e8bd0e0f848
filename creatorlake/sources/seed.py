"""The hand-kept channel hierarchy (organization > studio > channel).

The seed is kept as CSV by people, so it is read with an explicit all-string
schema and normalised: outer white space trimmed, empty strings to NULL,
studio/organization/niche lower-cased, one row per channel id.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creatorlake.functions.text import trim_seed
from creatorlake.sources.tables import SCHEMAS
from creatorlake.warehouse import Warehouse

# Studio and organization given to channels absent from the hierarchy.
UNMAPPED = "Unmapped"

HIERARCHY_COLUMNS = ("channel_id", "channel_name", "studio", "organization", "niche")


def read_seed_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the hierarchy CSV (with header) using the fixed all-string schema.

    Quoted fields may hold commas, line breaks, and quotes written twice.
    """
    return spark.read.csv(path, header=True, schema=SCHEMAS["channel_hierarchy"], multiLine=True, escape='"')


def load_seed_edition(wh: Warehouse, path: str, applies_from: datetime.date) -> DataFrame:
    """Store a dated edition of the seed beside the earlier ones; return all editions.

    Loading an edition again replaces it.
    """
    edition = load_hierarchy(read_seed_csv(wh.spark, path)).withColumn("applies_from", F.lit(applies_from))
    return wh.overwrite_partitions(edition, "seed", "hierarchy_editions", ["applies_from"])


def with_niche_at(df: DataFrame, editions: DataFrame, at: str, key: str = "channel_id") -> DataFrame:
    """Add the ``niche`` that a row's channel had at time ``at``, NULL for unlisted channels.

    An edition holds from the start of its day to that of the next one; the first also holds for
    all time before it.
    """
    # The seed is kept by hand, so its editions are few.
    dates = F.array(*(F.lit(r[0]) for r in editions.select("applies_from").distinct().collect())).cast("array<date>")
    begun = F.array_max(F.filter(dates, lambda d: F.to_timestamp_ntz(d) <= F.col(at)))
    niches = editions.select(F.col("channel_id").alias("_listed"), F.col("applies_from").alias("_edition"), "niche")
    dated = df.withColumn("_at_edition", F.coalesce(begun, F.array_min(dates)))
    same = (dated[key] == niches["_listed"]) & (dated["_at_edition"] == niches["_edition"])
    return dated.join(niches, same, "left").select(*df.columns, "niche")


def normalize_hierarchy_rows(seed: DataFrame) -> DataFrame:
    """Trim every field, empty to NULL, lower-case the grouping levels (row by row)."""
    return seed.select(
        trim_seed(F.col("channel_id")).alias("channel_id"),
        trim_seed(F.col("channel_name")).alias("channel_name"),
        F.lower(trim_seed(F.col("studio"))).alias("studio"),
        F.lower(trim_seed(F.col("organization"))).alias("organization"),
        F.lower(trim_seed(F.col("niche"))).alias("niche"),
    )


def _nulls_last(*names: str):
    parts = []
    for n in names:
        parts += [F.col(n).isNull(), F.col(n)]
    return F.struct(*parts)


def load_hierarchy(seed: DataFrame) -> DataFrame:
    """One clean row per channel_id; the smallest normalised row wins on conflicts.

    Ordering is by (organization, studio, channel_name, niche) in code-point
    order with NULL last. ``is_duplicated`` marks ids that had several input rows.
    """
    rows = normalize_hierarchy_rows(seed).filter(F.col("channel_id").isNotNull())
    picked = F.min_by(
        F.struct(*[F.col(c) for c in HIERARCHY_COLUMNS[1:]]),
        _nulls_last("organization", "studio", "channel_name", "niche"),
    )
    return rows.groupBy("channel_id").agg(
        picked.alias("_row"), (F.count(F.lit(1)) > 1).alias("is_duplicated")
    ).select("channel_id", *[F.col(f"_row.{c}").alias(c) for c in HIERARCHY_COLUMNS[1:]], "is_duplicated")


def enrich_with_hierarchy(df: DataFrame, hierarchy: DataFrame, key: str = "channel_id") -> DataFrame:
    """Left-join business names by channel id; channels without a row get 'Unmapped' levels.

    A listed channel with a blank studio or organization keeps NULL there.

    The hierarchy has one row per channel, so the join never multiplies rows. The
    join strategy is left to Spark: adaptive execution broadcasts it when its
    measured size is under the broadcast threshold and shuffles otherwise.
    """
    h = hierarchy.select(
        F.col("channel_id").alias("_h_channel_id"),
        F.col("channel_name").alias("_h_channel_name"),
        F.col("studio").alias("_h_studio"),
        F.col("organization").alias("_h_organization"),
        F.col("niche").alias("_h_niche"),
    )
    joined = df.join(h, df[key] == h["_h_channel_id"], "left")
    return joined.select(
        *[df[c] for c in df.columns if c not in ("channel_name", "studio", "organization", "niche")],
        F.col("_h_channel_name").alias("channel_name"),
        F.when(F.col("_h_channel_id").isNull(), UNMAPPED).otherwise(F.col("_h_studio")).alias("studio"),
        F.when(F.col("_h_channel_id").isNull(), UNMAPPED).otherwise(F.col("_h_organization")).alias("organization"),
        F.col("_h_niche").alias("niche"),
    )


def duplicate_key_check(seed: DataFrame) -> DataFrame:
    """Channel ids (trimmed, case-sensitive) occurring in more than one seed row."""
    rows = normalize_hierarchy_rows(seed).filter(F.col("channel_id").isNotNull())
    return (
        rows.groupBy("channel_id")
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count_distinct(F.struct(*[F.col(c) for c in HIERARCHY_COLUMNS])).alias("distinct_rows"),
        )
        .filter(F.col("row_count") > 1)
    )
