"""Delivery export: any query result written with decimals as double and dates
and timestamps as ISO 8601 text, so every consumer reads the same values."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, DateType, DecimalType, StructType, TimestampNTZType, TimestampType

from fleetlens.sources.storage import publish, table_location

EXPORT_TABLE = "export"


def _iso_timestamp(c: Column) -> Column:
    """ISO 8601 text in UTC; the fraction is written only when it is not zero."""
    utc = F.to_utc_timestamp(c, F.current_timezone())
    whole = F.date_format(utc, "yyyy-MM-dd'T'HH:mm:ss")
    return F.when(c.isNull(), F.lit(None).cast("string")).when(
        F.unix_micros(c) % 1_000_000 == 0, whole).otherwise(F.date_format(utc, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"))


def _normalize(c: Column, dtype: DataType) -> Column:
    if isinstance(dtype, DecimalType):
        return c.cast("double")
    if isinstance(dtype, DateType):
        return F.date_format(c, "yyyy-MM-dd")
    if isinstance(dtype, TimestampType):
        return _iso_timestamp(c)
    if isinstance(dtype, TimestampNTZType):
        return F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
    if isinstance(dtype, StructType):
        return F.when(c.isNull(), F.lit(None)).otherwise(
            F.struct(*[_normalize(c[f.name], f.dataType).alias(f.name) for f in dtype.fields]))
    if isinstance(dtype, ArrayType):
        return F.transform(c, lambda x: _normalize(x, dtype.elementType))
    return c


def normalize_output(df: DataFrame) -> DataFrame:
    """Decimals to double, dates and timestamps to ISO 8601 text, also inside
    structs and arrays; other columns unchanged."""
    return df.select(*[_normalize(F.col(f"`{f.name}`"), f.dataType).alias(f.name) for f in df.schema.fields])


def normalized_export(spark: SparkSession, folder: str,
                      query: Callable[[SparkSession, str], DataFrame] | None = None,
                      target: str | None = None) -> DataFrame:
    """Run ``query`` (default: the driver risk map) over the tables in ``folder``,
    write its normalized rows as JSON lines as a new version under ``target``
    (default ``<warehouse>/export``) and return what was written."""
    if query is None:
        from fleetlens.operators.maps import driver_risk_map as query
    root = table_location(spark, EXPORT_TABLE, target, folder)
    out = normalize_output(query(spark, folder))
    folder_out = publish(out, root, write=lambda path: out.write.mode("errorifexists").json(path))
    return spark.read.schema(out.schema).json(folder_out)
