"""Results worked out by hand on a few made-up rows."""

import os
from datetime import date, datetime, timezone

import pytest
from pyspark.sql import functions as F

from fleetlens.cli import _arguments
from fleetlens.functions.quality import alert_code
from fleetlens.operators import fleet, maps, search
from tests.test_boundaries import gps_rows, score_rows, tables

START = datetime(2025, 3, 1, 8, 0, 0)


def test_safe_drivers_takes_the_utc_day_of_an_instant_with_offset(spark):
    # 31 days back from 2 March, the UTC day, is 31 January; from 3 March it would be 1 February.
    scores = score_rows(spark, [{"score_date": date(2025, 1, 31), "current_score": 99}])
    found = fleet.safe_drivers(tables(spark, sc=scores), as_of="2025-03-03T01:00:00+05:30")
    assert [row.device_id for row in found.collect()] == ["dev-a"]


def test_alert_names_of_requests():
    names = ["harsh_braking", "harsh_acceleration", "harsh_cornering", "Rash Turning", "HB"]
    assert [alert_code(name) for name in names] == ["HB", "HA", "RT", "RT", "HB"]
    with pytest.raises(ValueError):
        alert_code("harsh")


def test_text_parameters_stay_text():
    assert _arguments(search.device_search, {"q": "0000"}) == {"q": "0000"}
    assert _arguments(fleet.safe_drivers, {"limit": "7", "as_of": "2025"}) == {"limit": 7, "as_of": "2025"}


def test_day_ranges_prune_day_partitions(spark, scratch_dir):
    path = os.path.join(scratch_dir, "points")
    gps_rows(spark, [{"gps_time": START}]).withColumn("gps_date", F.lit(date(2025, 3, 1))).write.partitionBy("gps_date").parquet(path)
    days = {"from_date": "2025-03-01", "to_date": "2025-03-02"}
    loaded = tables(spark, gps=spark.read.parquet(path))
    instants = {"from_ts": datetime(2025, 3, 1, tzinfo=timezone.utc), "to_ts": datetime(2025, 3, 2, tzinfo=timezone.utc)}
    for query, bounds in ((fleet.density_heatmap, days), (maps.points_analyzed_by_day, days), (maps.points_received_by_day, days),
                          (maps.driver_risk_map, instants)):
        plan = query(loaded, **bounds)._jdf.queryExecution().executedPlan().toString()
        assert "PartitionFilters: [isnotnull(gps_date" in plan, query.__name__
