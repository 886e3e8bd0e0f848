"""Backups and schema migrations of warehouse tables.

A migration backs the table up, recreates it with the new schema and restores
the columns both schemas share, matched by name case-insensitively and cast
to the new types. Every cast is validated before anything is replaced, so a
value that does not fit aborts the migration with the table untouched.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


class MigrationError(RuntimeError):
    """A value could not be cast to the new schema; nothing was replaced."""


def backup_name(schema: str, table: str, at: datetime) -> str:
    """``<SCHEMA>_<TABLE>_<yyyyMMdd_HHmmss>`` in upper case."""
    return f"{schema}_{table}_{at:%Y%m%d_%H%M%S}".upper()


def _lookup(df: DataFrame) -> dict[str, tuple[str, str]]:
    return {f.name.lower(): (f.name, f.dataType.simpleString()) for f in df.schema.fields}


def migrated(df: DataFrame, new_schema: StructType) -> DataFrame:
    """``df`` reshaped to ``new_schema``: shared columns cast, new ones NULL, others dropped."""
    old = _lookup(df)
    cols = []
    for f in new_schema.fields:
        src = old.get(f.name.lower())
        if src is None:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.col(src[0]).try_cast(f.dataType).alias(f.name))
    return df.select(*cols)


def cast_failures(df: DataFrame, new_schema: StructType) -> DataFrame:
    """Rows whose non-NULL shared value becomes NULL under the new type."""
    old = _lookup(df)
    bad = F.lit(False)
    for f in new_schema.fields:
        src = old.get(f.name.lower())
        if src is not None:
            c = F.col(src[0])
            bad = bad | (c.isNotNull() & c.try_cast(f.dataType).isNull())
    return df.filter(bad)


def validate_migration(df: DataFrame, new_schema: StructType) -> None:
    """Raise ``MigrationError`` when any shared value cannot be cast."""
    failures = cast_failures(df, new_schema).limit(1).count()
    if failures:
        raise MigrationError("a shared column holds a value that does not fit the new type")


def column_changes(old: DataFrame, new: DataFrame) -> tuple[list[str], list[str], list[str]]:
    """Lower-cased added, dropped and retyped column names, each sorted."""
    o, n = _lookup(old), _lookup(new)
    added = sorted(set(n) - set(o))
    dropped = sorted(set(o) - set(n))
    retyped = sorted(k for k in set(o) & set(n) if o[k][1] != n[k][1])
    return added, dropped, retyped


def shared_data_intact(backup: DataFrame, restored: DataFrame) -> DataFrame:
    """One row, one column ``intact``: shared columns hold the same multiset on both sides."""
    o, n = _lookup(backup), _lookup(restored)
    shared = sorted(set(o) & set(n))
    left = backup.select(
        *[F.col(o[k][0]).try_cast(restored.schema[n[k][0]].dataType).alias(k) for k in shared]
    )
    right = restored.select(*[F.col(n[k][0]).alias(k) for k in shared])
    diff = left.exceptAll(right).unionByName(right.exceptAll(left))
    return diff.agg((F.count(F.lit(1)) == 0).alias("intact"))


def migration_audit(name: str, backup: DataFrame, restored: DataFrame) -> DataFrame:
    """One audit row of a migration."""
    added, dropped, retyped = column_changes(backup, restored)
    b = backup.agg(F.count(F.lit(1)).alias("backup_rows"))
    r = restored.agg(F.count(F.lit(1)).alias("restored_rows"))
    intact = shared_data_intact(backup, restored)

    def arr(values: list[str]):
        return F.array(*[F.lit(v) for v in values]).cast("array<string>")

    return b.select(
        F.lit(name).alias("backup_name"),
        "backup_rows",
        r.select("restored_rows").scalar().alias("restored_rows"),
        arr(added).alias("added_columns"),
        arr(dropped).alias("dropped_columns"),
        arr(retyped).alias("retyped_columns"),
        intact.select("intact").scalar().alias("shared_data_intact"),
    )
