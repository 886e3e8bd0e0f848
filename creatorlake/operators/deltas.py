"""Daily collapse of pulls and day-over-day deltas of cumulative counters.

The API reports lifetime totals. A day's figure is the last pull of that day
(ties to the larger ``load_id``); the delta is today's total minus the previous
observed day's total, whatever the gap, with ``gap_days`` telling the span.
Decreases are kept; a NULL on either side gives a NULL delta.

``latest_per_day`` is a hash aggregation with ``max_by`` (map-side partial
aggregation, no sort). Deltas use one window partitioned by the entity; an
entity has one row per day, so the largest window partition is bounded by the
number of days, not by the data volume.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creatorlake.functions.timestamps import metric_day


def latest_per_day(
    obs: DataFrame,
    key: str,
    columns: Sequence[str],
    ts: str = "extracted_at",
    tiebreak: str = "load_id",
    tz: str | None = None,
    count_pulls: bool = True,
    within: Sequence[str] = (),
) -> DataFrame:
    """One row per (key, metric_date): the day's last observation, for each value of ``within``.

    ``metric_date`` is the UTC date of ``ts`` or its date in time zone ``tz``.
    ``pulls_in_day`` counts distinct ``tiebreak`` values (replayed copies count once).
    """
    keep = [c for c in dict.fromkeys([tiebreak, ts, *columns]) if c != key]
    by = F.struct(F.col(ts), F.col(tiebreak))
    aggs: list[Column] = [F.max_by(F.struct(*[F.col(c) for c in keep]), by).alias("_last")]
    if count_pulls:
        aggs.append(F.count_distinct(tiebreak).alias("pulls_in_day"))
    out = obs.withColumn("metric_date", metric_day(F.col(ts), tz)).groupBy(*within, key, "metric_date").agg(*aggs)
    cols = [*within, key, "metric_date", *[F.col(f"_last.{c}").alias(c) for c in keep]]
    if count_pulls:
        cols.append("pulls_in_day")
    return out.select(*cols)


def daily_deltas(
    daily: DataFrame,
    key: str,
    counters: dict[str, str],
    date: str = "metric_date",
    gaps: str = "span",
) -> DataFrame:
    """Add ``gap_days`` and one delta column per counter (``{counter: delta_name}``).

    ``gaps="span"`` takes the delta against the previous observed day;
    ``gaps="strict"`` keeps it only when that day is yesterday.
    """
    if gaps not in ("span", "strict"):
        raise ValueError("gaps must be 'span' or 'strict'")
    w = Window.partitionBy(key).orderBy(date)
    prev_date = F.lag(date).over(w)
    out = daily.withColumn("gap_days", F.datediff(F.col(date), prev_date).cast("int"))
    for counter, delta in counters.items():
        d = F.col(counter) - F.lag(counter).over(w)
        if gaps == "strict":
            d = F.when(F.col("gap_days") == 1, d)
        out = out.withColumn(delta, d.cast("bigint"))
    return out


def strict_from_span(fact: DataFrame, deltas: Sequence[str]) -> DataFrame:
    """Literal today-minus-yesterday deltas from a span fact (NULL unless gap_days = 1)."""
    return fact.select(
        *[c for c in fact.columns if c not in deltas],
        *[F.when(F.col("gap_days") == 1, F.col(d)).alias(d) for d in deltas],
    )


def extraction_gaps(daily: DataFrame, key: str, date: str = "metric_date") -> DataFrame:
    """Runs of unobserved days between two observed days of an entity."""
    w = Window.partitionBy(key).orderBy(date)
    nxt = F.lead(date).over(w)
    return (
        daily.select(key, F.col(date).alias("_d"), nxt.alias("_next"))
        .filter(F.datediff("_next", "_d") > 1)
        .select(
            key,
            F.date_add("_d", 1).alias("gap_start"),
            F.date_sub("_next", 1).alias("gap_end"),
            (F.datediff("_next", "_d") - 1).cast("int").alias("missing_days"),
        )
    )
