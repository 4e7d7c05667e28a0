"""Intermediate tables of one job in the cluster's shared checkpoint folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from fleetlens.sources.storage import checkpoint_location, remove_folder


class Scratch:
    """A new folder under ``spark.checkpoint.dir`` for the intermediate tables of one job.

    A saved table cuts the lineage and survives lost executors.  Tables that a
    returned DataFrame still reads stay until the owner of the checkpoint folder
    clears it; ``drop`` removes those that nothing reads any more.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.folder = f"{checkpoint_location(spark, job)}-{uuid.uuid4().hex}"

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def save(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` as Parquet and return the written table."""
        df.write.parquet(self.path(name))
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def drop(self, *names: str) -> None:
        """Remove tables of this job's own folder."""
        for name in names:
            remove_folder(self.spark, self.path(name))
