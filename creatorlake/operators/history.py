"""Type 2 history: versions with ``[valid_from, valid_to)`` intervals.

Two ways build the same history. ``scd2_backfill`` rebuilds it in one pass
from every observation (a window per key finds change points). ``scd2_apply``
applies one snapshot batch to a stored history: it closes changed open
versions, opens new ones and adds new keys; it accepts only observations later
than a key's open version, so re-applying a batch is a no-op. Comparisons are
NULL-safe, so A -> NULL -> A is three versions. Of a key's observations at one
instant, only the one with the largest tiebreak counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def version_key(key: Column, valid_from: Column) -> Column:
    """Deterministic surrogate key of a version: SHA-256 of key and start time."""
    return F.sha2(F.concat_ws("|", key, F.date_format(valid_from, "yyyy-MM-dd HH:mm:ss.SSSSSS")), 256)


def _changed(tracked: Sequence[str], w: Window) -> Column:
    first = F.row_number().over(w) == 1
    same = F.lit(True)
    for c in tracked:
        same = same & F.col(c).eqNullSafe(F.lag(c).over(w))
    return first | ~same


def scd2_backfill(
    obs: DataFrame,
    key: str,
    tracked: Sequence[str],
    ts: str = "extracted_at",
    tiebreak: str = "load_id",
) -> DataFrame:
    """All versions of every key from its full observation history."""
    w = Window.partitionBy(key).orderBy(ts, tiebreak)
    starts = (
        obs.select(key, ts, tiebreak, *tracked)
        .withColumn("_next", F.lead(ts).over(w))
        .filter(F.col("_next").isNull() | (F.col("_next") > F.col(ts)))
        .withColumn("_change", _changed(tracked, w))
        .filter("_change")
    )
    w2 = Window.partitionBy(key).orderBy(ts, tiebreak)
    return starts.select(
        key,
        *tracked,
        F.col(ts).alias("valid_from"),
        F.lead(ts).over(w2).alias("valid_to"),
    )


def scd2_apply(
    history: DataFrame,
    batch: DataFrame,
    key: str,
    tracked: Sequence[str],
    ts: str = "extracted_at",
    tiebreak: str = "load_id",
) -> DataFrame:
    """Apply one snapshot batch (observations in (ts, tiebreak) order) to a history.

    ``history`` has columns ``key, *tracked, valid_from, valid_to``. Only rows of
    keys touched by the batch change; everything else passes through untouched.
    """
    last = F.max_by(F.struct(tiebreak, *tracked), tiebreak).alias("_last")
    seen = batch.groupBy(key, ts).agg(last).select(key, *[F.col(f"_last.{c}").alias(c) for c in tracked], F.col(ts).alias("valid_from"))
    open_ = history.filter(F.col("valid_to").isNull()).select(key, *tracked, "valid_from", F.lit(True).alias("_open"))
    # Partitioned by key once, for all of the windows.
    rows = open_.unionByName(seen.withColumn("_open", F.lit(False))).repartition(key)
    of_key = Window.partitionBy(key)
    w = of_key.orderBy("valid_from")
    begun = rows.withColumn("_since", F.max(F.when(F.col("_open"), F.col("valid_from"))).over(of_key)).filter(
        F.col("_open") | F.col("_since").isNull() | (F.col("valid_from") > F.col("_since"))
    )
    starts = begun.withColumn("_start", F.col("_open") | _changed(tracked, w)).filter("_start")
    current = starts.select(key, *tracked, "valid_from", F.lead("valid_from").over(w).alias("valid_to"))
    return history.filter(F.col("valid_to").isNotNull()).select(*current.columns).unionByName(current)


def as_of(history: DataFrame, t: Column) -> DataFrame:
    """The version of each key valid at time ``t`` (keys born after ``t`` are absent)."""
    return history.filter((F.col("valid_from") <= t) & (F.col("valid_to").isNull() | (t < F.col("valid_to"))))


def point_in_time_join(
    fact: DataFrame,
    history: DataFrame,
    key: str,
    at: str,
    columns: Sequence[str],
    prefix: str = "",
) -> DataFrame:
    """Attach to each fact row the version valid at its ``at`` time (left join).

    The equi key keeps this a hash or sort-merge join with a residual range
    predicate; versions never overlap, so at most one matches and the fact's row
    count is preserved.
    """
    h = history.select(
        F.col(key).alias("_pit_key"),
        F.col("valid_from").alias("_pit_from"),
        F.col("valid_to").alias("_pit_to"),
        *[F.col(c).alias(f"{prefix}{c}") for c in columns],
    )
    cond = (
        (fact[key] == h["_pit_key"])
        & (h["_pit_from"] <= fact[at])
        & (h["_pit_to"].isNull() | (fact[at] < h["_pit_to"]))
    )
    return fact.join(h, cond, "left").drop("_pit_key", "_pit_from", "_pit_to")
