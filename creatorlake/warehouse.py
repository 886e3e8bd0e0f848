"""Where jobs write: a folder of Parquet tables under the cluster's shared folder.

The root is the session's ``spark.checkpoint.dir`` (a shared file system on a
cluster). A job gets its own sub-folder per run, so concurrent or repeated runs
never overwrite each other's state, and nothing a job did not create is ever
removed. When the setting is missing and Spark runs in local mode, a
temporary folder is used and registered as the checkpoint folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (required on a cluster)."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for this cluster")
        root = tempfile.mkdtemp(prefix="creatorlake-")
        spark.sparkContext.setCheckpointDir(root)
    return root


class Warehouse:
    """Path-based Parquet tables grouped in databases: ``<root>/<db>/<table>``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._schemas: dict[tuple[str, str], object] = {}

    @classmethod
    def for_run(cls, spark: SparkSession, name: str) -> "Warehouse":
        """A fresh warehouse folder for one run of job ``name``."""
        root = os.path.join(shared_root(spark), "creatorlake", f"{name}-{uuid.uuid4().hex[:12]}")
        return cls(spark, root)

    def path(self, db: str, table: str) -> str:
        return os.path.join(self.root, db, table)

    def exists(self, db: str, table: str) -> bool:
        """Whether the table folder holds a readable Parquet table (metadata only)."""
        try:
            self.spark.read.parquet(self.path(db, table)).schema
        except AnalysisException:
            return False
        return True

    def read(self, db: str, table: str) -> DataFrame:
        """Read a table; tables written by this object keep their schema even when empty."""
        reader = self.spark.read
        schema = self._schemas.get((db, table))
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(self.path(db, table))

    def write(
        self,
        df: DataFrame,
        db: str,
        table: str,
        mode: str = "overwrite",
        partition_by: list[str] | None = None,
    ) -> DataFrame:
        """Write ``df`` and return the table read back (lineage cut at the files).

        Partitioned writes are rebalanced by the partition columns first, so
        each task writes into few folders instead of a small file per folder,
        and one large folder can still be split over several tasks.
        """
        w = clustered(df, partition_by).write.mode(mode)
        if partition_by:
            w = w.partitionBy(*partition_by)
        w.parquet(self.path(db, table))
        if mode == "overwrite":
            self._schemas[(db, table)] = df.schema
        else:
            self._schemas.setdefault((db, table), df.schema)
        return self.read(db, table)

    def overwrite_partitions(self, df: DataFrame, db: str, table: str, partition_by: list[str]) -> DataFrame:
        """Replace only the partitions present in ``df`` (dynamic partition overwrite)."""
        (
            clustered(df, partition_by).write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*partition_by)
            .parquet(self.path(db, table))
        )
        self._schemas.setdefault((db, table), df.schema)
        return self.read(db, table)


def clustered(df: DataFrame, partition_by: list[str] | None) -> DataFrame:
    """``df`` with the rows of each partition in few tasks, so that a partitioned write makes few files."""
    if not partition_by:
        return df
    # Adaptive execution splits an oversized folder's rows over several tasks
    # and merges small ones, so files stay near the advisory size.
    return df.hint("rebalance", *partition_by)
