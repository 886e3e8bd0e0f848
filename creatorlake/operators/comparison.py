"""Comparison of two versions of a table, row by row only where they differ.

Both tables are cut into the same blocks by a hash of the key. A block's digest is the sum of its
rows' hashes, which doesn't depend on their order. Only rows of blocks whose digests differ are
matched by key, so comparing two nearly equal tables shuffles little more than their differences.
Differences that lie close together, such as a fact's newest days, stay in few blocks if the columns
that they share are named.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Enough for blocks of some thousand rows in tables of hundreds of millions.
BLOCKS = 100_000


def _digest(columns: Sequence[str]) -> Column:
    # Hashing skips NULLs; which columns are NULL is hashed beside the values.
    return F.xxhash64(*columns, *(F.col(c).isNull() for c in columns))


def block_digests(df: DataFrame, columns: Sequence[str], blocks: Sequence[str]) -> DataFrame:
    """The digest and number of rows of each block; ``blocks`` are the columns that name it."""
    return df.groupBy(*blocks).agg(F.sum(_digest(columns).cast("decimal(20,0)")).alias("digest"), F.count("*").alias("rows"))


def _blocks(keys: Sequence[str], near: Sequence[str], blocks: int) -> dict[str, Column]:
    if not near:
        return {"_block": F.pmod(F.xxhash64(*keys), F.lit(blocks))}
    # Rows that are equal in these columns have a thousandth of the blocks for themselves.
    return {
        "_near": F.pmod(F.xxhash64(*near), F.lit(blocks)),
        "_block": F.pmod(F.xxhash64(*keys), F.lit(max(1, blocks // 1000))),
    }


def compare_tables(
    before: DataFrame, after: DataFrame, keys: Sequence[str], ignored: Sequence[str] = (), blocks: int = BLOCKS,
    near: Sequence[str] = (),
) -> DataFrame:
    """One row: ``prod_rows`` (before), ``dev_rows`` (after), and rows ``added``, ``removed`` and ``changed``.

    ``keys`` are unique and not NULL in both tables, which have the same columns. A row is changed if
    any other column but the ``ignored`` ones differs; NULL equals NULL. ``near`` are those of the keys
    by which differences lie together, such as the day of a fact; they change the cost, not the result.
    """
    columns = [c for c in before.columns if c not in ignored]
    values = [c for c in columns if c not in keys]
    block = _blocks(keys, near, blocks)
    old, new = (df.select(*columns, *(c.alias(name) for name, c in block.items())) for df in (before, after))
    old_blocks, new_blocks = (
        block_digests(df, columns, [*block]).withColumnsRenamed({"digest": f"{name}_digest", "rows": f"{name}_rows"})
        for df, name in ((old, "old"), (new, "new"))
    )
    digests = old_blocks.join(new_blocks, [*block], "full")
    same = F.col("old_digest").eqNullSafe(F.col("new_digest")) & F.col("old_rows").eqNullSafe(F.col("new_rows"))
    # Their number follows from the blocks and the values of the near columns, not from the rows. Of
    # a table partitioned by the near columns, only the partitions that differ are read again.
    differing = F.broadcast(digests.filter(~same).select(*block))

    def rows(df: DataFrame, name: str) -> DataFrame:
        row = F.struct(*[F.col(c) for c in values]) if values else F.lit(True)
        return df.join(differing, [*block], "left_semi").select(*keys, row.alias(name))

    matched = rows(old, "old").join(rows(new, "new"), list(keys), "full")
    both = F.col("old").isNotNull() & F.col("new").isNotNull()
    differences = matched.agg(
        F.count("old").alias("prod_rows"), F.count("new").alias("dev_rows"),
        F.count_if(F.col("old").isNull()).alias("added"), F.count_if(F.col("new").isNull()).alias("removed"),
        F.count_if(both & ~F.col("old").eqNullSafe(F.col("new"))).alias("changed"),
    )
    # The rows of equal blocks were counted with their digests.
    alike = digests.filter(same).agg(F.sum("old_rows").alias("prod_rows"), F.sum("new_rows").alias("dev_rows"))
    parts = differences.unionByName(alike, allowMissingColumns=True)
    return parts.agg(*(F.sum(name).alias(name) for name in differences.columns))
