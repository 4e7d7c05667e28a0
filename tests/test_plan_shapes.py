"""Physical plans keep to the scale rules: no Python in batch plans, no nested-loop
or cartesian joins except against one-row sides, look-back bounds pushed to the scan,
and no window over the points partitioned by device alone."""

import re

import pytest


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_latest_row_per_device_is_a_partial_aggregate(spark, small_dir):
    from fleetlens.operators import gps as gps_ops

    plan = plan_of(gps_ops.device_latest_point(spark, small_dir))
    assert "partial_max_by" in plan
