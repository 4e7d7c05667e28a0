"""A SparkSession configured the way the operators expect.

On a cluster, pass the master and any overrides; the defaults keep adaptive
execution on (partition coalescing, skew-join splitting, runtime broadcast
choice by measured size), pin the session time zone to UTC and size shuffle
partitions for the cluster rather than Spark's fixed default.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    # Broadcast only sides measured below this size at run time; larger ones shuffle.
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
    # Streaming trips: merge each device's sessions inside a partition before the
    # shuffle, so one very busy device does not reach a single task whole.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}


def build_session(app_name: str = "fleetlens", master: str | None = None,
                  shuffle_partitions: int | None = None, **overrides: str) -> SparkSession:
    """Create (or get) a session with the defaults above plus ``overrides``
    (configuration keys with dots replaced by double underscores are accepted too)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULTS)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update({k.replace("__", "."): v for k, v in overrides.items()})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
