"""Row filters shared by the operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def for_device(df: DataFrame, device_id: str | None) -> DataFrame:
    """All rows when ``device_id`` is None, else the rows of that device (exact match).
    Catalyst pushes the equality into the Parquet scan, also through windows
    partitioned by ``device_id``."""
    return df if device_id is None else df.where(F.col("device_id") == device_id)
