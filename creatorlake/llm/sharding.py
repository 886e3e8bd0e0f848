"""Even shards that keep linked documents together, by balanced label propagation.

Documents with equal texts are linked. All start in a shard given by their id. In each round,
every group of linked documents names the shard that holds most of it, and its other members
ask to move there; a shard admits as many as its quota leaves room for. At last, rows are laid
out by shard and group and cut into equal slices, so that row counts differ by one at most and
each cut parts one group at most. A group larger than a shard fills several shards in a row.

Only DataFrame functions are used. Null texts count as empty ones. Repeated rows are rows of
their own. An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creatorlake.sources.tables import table_path
from creatorlake.warehouse import Warehouse

ROW_BYTES = 16
# Requests to move into a shard are admitted by so many steps of their hash.
STEPS = 256
# Rows that are sorted together when positions are counted.
BAND_ROWS = 50_000


def propagate(rows: DataFrame, shards: int, total: int, number: int = 0, slack: float = 0.05) -> DataFrame:
    """One round: members follow the larger part of their group as far as quotas allow.

    ``rows`` has ``doc_id``, ``group`` and ``shard``. A group moves at once or not at all, unless
    it would take a large part of a shard; then its members queue one by one. Ties between shards
    fall differently in each round, so that a group refused by a full shard tries another.
    """
    quota = int(total / shards * (1 + slack)) + 1
    held = rows.groupBy("group", "shard").agg(F.count("*").alias("n"))
    wishes = held.groupBy("group").agg(
        F.max(F.struct("n", F.xxhash64("group", "shard", F.lit(number)).alias("tie"), "shard")).alias("most"), F.sum("n").alias("members")
    ).where("members > most.n").select("group", F.col("most.shard").alias("wish"), "members")
    queue_by = F.when(F.col("members") * 8 > quota, F.xxhash64("group", "doc_id")).otherwise(F.xxhash64("group"))
    asked = rows.join(wishes, "group", "left").select(
        *rows.columns, F.coalesce("wish", "shard").alias("wish"), F.pmod(queue_by, F.lit(STEPS)).alias("turn")
    )
    # At most shards * STEPS rows each from here on.
    sizes = asked.groupBy("wish", "turn").agg(
        F.count(F.expr("if(wish = shard, 1, null)")).alias("staying"), F.count(F.expr("if(wish != shard, 1, null)")).alias("moving")
    )
    of_shard = Window.partitionBy("wish")
    admitted = sizes.select(
        "wish", "turn",
        (F.sum("staying").over(of_shard) + F.sum("moving").over(of_shard.orderBy("turn")) <= quota).alias("admitted"),
    )
    return asked.join(F.broadcast(admitted), ["wish", "turn"]).withColumn(
        "shard", F.when(F.col("admitted"), F.col("wish")).otherwise(F.col("shard"))
    ).select(*rows.columns)


def number_rows(rows: DataFrame, total: int) -> DataFrame:
    """``position`` of each row from 0, by shard and group, without sorting all rows in one task.

    Rows are counted by bands of whole groups; a group larger than a band has bands of its own.
    """
    bands = max(1, total // BAND_ROWS)
    large = rows.groupBy("group").agg(F.count("*").alias("members")).where(F.col("members") > BAND_ROWS)
    placed = rows.join(large, "group", "left").select(
        *rows.columns,
        F.pmod("group", F.lit(bands)).alias("band"),
        F.when(F.col("members").isNotNull(), F.col("group")).alias("own"),
        F.coalesce(F.pmod(F.xxhash64("doc_id"), F.ceil(F.col("members") / BAND_ROWS)), F.lit(0)).alias("part"),
    )
    keys = ["shard", "band", "own", "part"]
    counts = placed.groupBy(keys).agg(F.count("*").alias("n"))
    # One row a shard is numbered in one task; the bands are numbered within their shards.
    sizes = counts.groupBy("shard").agg(F.sum("n").alias("size"))
    first = sizes.select("shard", (F.sum("size").over(Window.orderBy("shard")) - F.col("size")).alias("first"))
    of_shard = Window.partitionBy("shard").orderBy("band", "own", "part")
    before = counts.join(F.broadcast(first), "shard").select(
        *keys, (F.col("first") + F.sum("n").over(of_shard) - F.col("n")).alias("before")
    )
    inside = placed.withColumn("place", F.row_number().over(Window.partitionBy(*keys).orderBy("group", "doc_id", "text_crc32")))
    same = [inside[k].eqNullSafe(before[k]) for k in keys]
    return inside.join(before, same).select(
        *(inside[c] for c in rows.columns), (F.col("before") + F.col("place") - 1).alias("position")
    )


def shard_documents(docs: DataFrame, shards: int = 40, rounds: int = 6) -> DataFrame:
    """``doc_id, size, text_crc32, shard, slot`` of every row; slots of a shard run from 0."""
    tables = Warehouse.for_run(docs.sparkSession, "balanced_shards")
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = tables.write(
        docs.select(
            F.col("doc_id").cast("long"),
            (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
            F.crc32(text).alias("text_crc32"),
            F.xxhash64(text).alias("group"),
            F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(shards)).cast("int").alias("shard"),
        ),
        "scratch", "round_0",
    )
    total = rows.count()
    for k in range(rounds):
        rows = tables.write(propagate(rows, shards, total, k), "scratch", f"round_{k + 1}")
    n = max(total, 1)
    shard = F.expr(f"cast(position * {shards} div {n} as int)")
    return number_rows(rows, total).withColumn("shard", shard).select(
        "doc_id", "size", "text_crc32", "shard",
        F.expr(f"position - (shard * {n}L + {shards - 1}) div {shards}").alias("slot"),
    )


def balanced_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents in 40 shards of equal row counts."""
    placed = shard_documents(spark.read.parquet(table_path(sf_dir, "documents")))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
