"""Session settings the jobs are designed around.

Adaptive execution re-plans at runtime: it coalesces small shuffle partitions,
broadcasts a join side only when its measured size is under the threshold, and
splits skewed partitions of sort-merge joins (a very large channel joined to
the hierarchy, for example). File splits and shuffle partitions are sized so a
task handles a few hundred megabytes.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

CLUSTER_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    "spark.sql.shuffle.partitions": "4000",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "creatorlake", master: str | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A session with the settings above (``extra`` overrides them).

    ``spark.checkpoint.dir`` must name a shared folder on a cluster; it is left
    to the cluster's configuration.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**CLUSTER_CONF, **(extra or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()
