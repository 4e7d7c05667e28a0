"""The three input tables as one bundle, and the decorator that lets every query
run either on a bundle or straight on a folder of Parquet tables."""

from __future__ import annotations

import functools
from collections.abc import Callable
from typing import TypeVar, cast

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.sources.schemas import ANALYTIC_POINTS, DEVICE_BEHAVIOUR_PROFILE, DRIVER_DAILY_SCORES, GPS_POINTS
from fleetlens.sources.storage import read_current

GPS_POINTS_TABLE = "gps_points"
SCORES_TABLE = "driver_daily_scores"
PROFILES_TABLE = "device_behaviour_profile"


class Tables:
    """Lazy handles on ``gps_points``, ``driver_daily_scores`` and
    ``device_behaviour_profile``.

    Each table is resolved on first use only, with its declared schema (no footer
    sampling, no inference), so a query touching one table never lists the others.
    """

    def __init__(self, spark: SparkSession, loader: Callable[[str], DataFrame], source: str | None = None):
        self.spark = spark
        self.source = source
        self._loader = loader
        self._cache: dict[str, DataFrame] = {}
        # Built roll-ups of the points, where they are current (see ``with_rollups``).
        self.grid: DataFrame | None = None
        self.daily_counts: DataFrame | None = None

    def _get(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = self._loader(name)
        return self._cache[name]

    @property
    def gps_points(self) -> DataFrame:
        return self._get(GPS_POINTS_TABLE)

    @property
    def driver_daily_scores(self) -> DataFrame:
        return self._get(SCORES_TABLE)

    @property
    def device_behaviour_profile(self) -> DataFrame:
        return self._get(PROFILES_TABLE)

    def with_rollups(self, grid: DataFrame, daily_counts: DataFrame) -> "Tables":
        """The same tables; the density map and the daily panels read the built daily ``grid``
        and ``daily_counts`` instead of the points.

        Only if these are current: if they count fewer or more points than the table holds,
        everything is read from the points.  The table's count comes from its file footers."""
        bundle = Tables(self.spark, self._get, self.source)
        counted = daily_counts.agg(F.sum("points_received")).first()[0] or 0
        if counted == self.gps_points.count():
            bundle.grid, bundle.daily_counts = grid, daily_counts
        return bundle

    @classmethod
    def parquet(cls, spark: SparkSession, folder: str) -> "Tables":
        """Tables stored as ``<folder>/<name>.parquet`` (a file or a directory)."""
        schemas = {
            GPS_POINTS_TABLE: GPS_POINTS,
            SCORES_TABLE: DRIVER_DAILY_SCORES,
            PROFILES_TABLE: DEVICE_BEHAVIOUR_PROFILE,
        }
        base = folder.rstrip("/")

        def load(name: str) -> DataFrame:
            return spark.read.schema(schemas[name]).parquet(f"{base}/{name}.parquet")

        return cls(spark, load, source=base)

    @classmethod
    def jdbc(cls, spark: SparkSession, url: str, properties: dict[str, str],
             partitioning: dict[str, dict] | None = None) -> "Tables":
        """Tables read from a relational database over JDBC.

        ``partitioning`` maps a table name to ``spark.read.jdbc`` split options
        (``column``, ``lowerBound``, ``upperBound``, ``numPartitions``) so that a large
        table such as ``gps_points`` is read by many tasks in parallel.
        """
        partitioning = partitioning or {}

        def load(name: str) -> DataFrame:
            split = partitioning.get(name)
            if split:
                return spark.read.jdbc(url, name, properties=properties, **split)
            return spark.read.jdbc(url, name, properties=properties)

        return cls(spark, load, source=url)

    @classmethod
    def published(cls, spark: SparkSession, points_root: str, scores_root: str, profiles_root: str) -> "Tables":
        """The current versions of the loaded tables (see ``fleetlens.plans.ingest``):
        deduplicated points partitioned by day, current scores partitioned by day,
        and the checked profile dimension."""
        roots = {
            GPS_POINTS_TABLE: (points_root, ANALYTIC_POINTS),
            SCORES_TABLE: (scores_root, DRIVER_DAILY_SCORES),
            PROFILES_TABLE: (profiles_root, DEVICE_BEHAVIOUR_PROFILE),
        }

        def load(name: str) -> DataFrame:
            root, schema = roots[name]
            return read_current(spark, root, schema).select(*schema.fieldNames())

        return cls(spark, load, source=points_root)

    @classmethod
    def of(cls, spark: SparkSession, gps_points: DataFrame | None = None,
           driver_daily_scores: DataFrame | None = None,
           device_behaviour_profile: DataFrame | None = None) -> "Tables":
        """Bundle DataFrames built elsewhere (streams excluded)."""
        frames = {
            GPS_POINTS_TABLE: gps_points,
            SCORES_TABLE: driver_daily_scores,
            PROFILES_TABLE: device_behaviour_profile,
        }

        def load(name: str) -> DataFrame:
            if frames[name] is None:
                raise ValueError(f"table {name} was not given")
            return frames[name]

        return cls(spark, load)


Q = TypeVar("Q", bound=Callable[..., DataFrame])


def table_query(fn: Q) -> Q:
    """Make ``fn(tables, **params)`` also callable as ``fn(spark, folder, **params)``.

    The second form reads the Parquet tables under ``folder``.
    """

    @functools.wraps(fn)
    def run(source, *args, **kwargs):
        if isinstance(source, Tables):
            return fn(source, *args, **kwargs)
        if not args:
            raise TypeError(f"{fn.__name__}(spark, folder, ...) needs the table folder")
        folder, *rest = args
        return fn(Tables.parquet(source, folder), *rest, **kwargs)

    return cast(Q, run)
