"""Where built tables live and how they are replaced.

* ``table_location`` -- default home of a built table: ``<spark.sql.warehouse.dir>/<name>``,
  the shared table folder of the cluster.
* ``checkpoint_location`` -- streaming checkpoints and lineage cuts go under the
  shared folder named by ``spark.checkpoint.dir``.
* ``publish`` / ``read_current`` -- replace a table as a whole without readers ever
  seeing a half-written state: every build is written to its own version folder,
  and only after its commit is the version appended to the table's log.  Readers
  take the newest logged version.  ``remove_replaced`` drops old versions.
"""

from __future__ import annotations

import hashlib
import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_LOG = "_versions"

# Version folders that this process wrote and may remove once they are replaced.
_own_versions: dict[str, list[str]] = {}


def _suffix(source: str | None) -> str:
    if not source:
        return ""
    return "_" + hashlib.sha1(source.rstrip("/").encode()).hexdigest()[:10]


def table_location(spark: SparkSession, name: str, target: str | None = None, source: str | None = None) -> str:
    """``target`` if given, else ``<warehouse dir>/<name>``; with ``source`` the
    default name also carries a digest of the source path, so that jobs fed from
    different source folders keep separate tables."""
    if target:
        return target.rstrip("/")
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    return f"{warehouse.rstrip('/')}/{name}{_suffix(source)}"


def checkpoint_location(spark: SparkSession, name: str, target: str | None = None,
                        source: str | None = None) -> str:
    """``target`` if given, else ``<spark.checkpoint.dir>/<name>`` (with a digest of
    ``source`` as for ``table_location``).

    Checkpoints must sit in shared storage to survive the loss of an executor or
    of the driver host.  When the session names no checkpoint folder, the shared
    table folder (``spark.sql.warehouse.dir``) holds them under ``_checkpoints``.
    """
    if target:
        return target.rstrip("/")
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        root = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_checkpoints"
    return f"{root.rstrip('/')}/{name}{_suffix(source)}"


def new_version() -> str:
    # Sortable by time; the suffix keeps two writers apart.
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def publish(df: DataFrame, root: str, partition_by: list[str] | None = None,
            write: Callable[[str], None] | None = None) -> str:
    """Write ``df`` as a new version of the table at ``root`` and make it current.

    Returns the version folder.  The data commit finishes before the version is
    logged, so ``read_current`` sees either the old or the new table, never a mix.
    Nothing is overwritten or deleted.  ``write(folder)`` replaces the plain
    Parquet write when a table needs its own layout.
    """
    spark = df.sparkSession
    version = new_version()
    folder = f"{root}/version={version}"
    if write is not None:
        write(folder)
    else:
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(folder)
    (spark.createDataFrame([(version, folder)], "version string, folder string")
     .coalesce(1).write.mode("append").json(f"{root}/{_LOG}"))
    _own_versions.setdefault(root, []).append(folder)
    return folder


def remove_replaced(spark: SparkSession, root: str, keep: int = 2) -> None:
    """Remove all but the newest ``keep`` versions of ``root`` that this process wrote.  A
    reader may still be on the one before the newest."""
    versions = _own_versions.get(root, [])
    while len(versions) > max(keep, 1):
        remove_folder(spark, versions.pop(0))


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked of the file system that holds it."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, asked of the file system that holds it."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    system = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return system.exists(hadoop_path) and system.getFileStatus(hadoop_path).isDirectory()


def subfolders(spark: SparkSession, path: str) -> list[str]:
    """Names of what lies in the folder ``path``."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    system = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [status.getPath().getName() for status in system.listStatus(hadoop_path)]


def current_folder(spark: SparkSession, root: str) -> str | None:
    """Folder of the newest published version of ``root``, or None if there is none."""
    log_path = f"{root}/{_LOG}"
    if not path_exists(spark, log_path):
        return None
    log = spark.read.schema("version string, folder string").json(log_path)
    row = log.agg(F.max_by("folder", "version").alias("folder")).first()
    return row["folder"] if row else None


def read_version(spark: SparkSession, folder: str, schema=None) -> DataFrame:
    """One published version folder as a DataFrame."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(folder)


def read_current(spark: SparkSession, root: str, schema=None) -> DataFrame:
    """The newest published version of the table at ``root``."""
    folder = current_folder(spark, root)
    if folder is None:
        raise FileNotFoundError(f"no published version under {root}")
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(folder)


def remove_folder(spark: SparkSession, folder: str) -> None:
    """Delete a folder this process wrote itself (superseded versions, staging)."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
