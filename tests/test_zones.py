"""Danger zones against a comparison of all pairs, on made-up alerts."""

import math
from datetime import datetime, timedelta, timezone

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetlens.functions.components import connected_components
from fleetlens.plans.zones import alert_zones
from fleetlens.sources.scratch import Scratch
from fleetlens.sources.schemas import GPS_POINTS
from fleetlens.sources.tables import Tables

START = datetime(2025, 2, 1, tzinfo=timezone.utc)
METRE = 180 / (math.pi * 6_371_000)  # degrees of latitude


def points(spark, rows):
    """Messages of ``(event_id, device_id, latitude, longitude, alert)``."""
    return spark.createDataFrame(
        [(e, d, START + timedelta(minutes=e % 997), lat, lon, 40.0, 0.0, "car", alert, START) for e, d, lat, lon, alert in rows], GPS_POINTS)


def metres(a, b):
    north, east = math.radians(b[2] - a[2]), math.radians(b[3] - a[3])
    bow = math.sin(north / 2) ** 2 + math.cos(math.radians(a[2])) * math.cos(math.radians(b[2])) * math.sin(east / 2) ** 2
    return 2 * 6_371_000 * math.asin(min(1, math.sqrt(bow)))


def zones_by_all_pairs(rows, distance):
    rows = sorted({r for r in rows if r[4] in ("HB", "HA", "RT") and r[2] is not None and r[3] is not None
                   and abs(r[2]) <= 90 and abs(r[3]) <= 180 and (r[2], r[3]) != (0, 0)})
    zone = {r[0]: r[0] for r in rows}

    def top(e):
        while zone[e] != e:
            e = zone[e]
        return e

    for k, a in enumerate(rows):
        for b in rows[:k]:
            if metres(a, b) <= distance:
                low, high = sorted((top(a[0]), top(b[0])))
                zone[high] = low
    out = {}
    for r in rows:
        out.setdefault(top(r[0]), []).append(r)
    return {z: (len(own), sum(r[4] == "HB" for r in own), len({r[1] for r in own}), min(r[2] for r in own), max(r[3] for r in own))
            for z, own in out.items()}


def found(spark, rows, **kwargs):
    out = alert_zones(Tables.of(spark, points(spark, rows)), **kwargs)
    return {r.zone_id: (r.alerts, r.harsh_braking, r.devices, r.min_lat, r.max_lon) for r in out.collect()}


def test_zones_match_all_pairs(spark):
    draw = np.random.default_rng(4)
    centres = [(17.1, 86.2), (17.1009, 86.2), (0.0, 179.9999), (89.9995, 10.0), (-33.0, -70.0)]
    rows = []
    for k in range(700):
        lat, lon = centres[k % 5]
        lat, lon = lat + draw.normal() * 150 * METRE * (1 + k % 3), lon + draw.normal() * 300 * METRE * (1 + k % 4)
        lon = lon - 360 if lon > 180 else lon
        rows.append((int(draw.permutation(10**6)[0]) * 1000 + k, f"d{k % 7}", min(lat, 90.0), lon, ("HB", "HA", "RT")[k % 3]))
    rows += rows[:50]  # replayed
    rows += [(1, "x", 0.0, 0.0, "HB"), (2, "x", None, 1.0, "HB"), (3, "x", 17.1, 86.2, "hb"), (4, "x", 17.1, 86.2, None),
             (5, "x", 95.0, 86.2, "HB"), (6, "x", 5.0, 180.0, "HB"), (7, "x", 5.0, -180.0, "HA")]
    want = zones_by_all_pairs(rows, 60.0)
    assert len(want) > 20
    assert found(spark, rows, distance_m=60.0) == want


def test_crowded_rows_are_linked_only_if_two_alerts_are(spark):
    # Two crowded streets whose nearest alerts are 101 m apart, but for one pair at 99 m in the third.
    def street(first, metres_north):
        return [(first + k, "d", 20 + metres_north * METRE, 70 + k * 2 * METRE, "HB") for k in range(150)]

    rows = street(1000, 0) + street(2000, 101) + street(3000, 202)
    assert {z: v[0] for z, v in found(spark, rows).items()} == {1000: 150, 2000: 150, 3000: 150}
    rows.append((5000, "d", 20 + 103 * METRE, 70 + 149 * METRE, "RT"))
    assert {z: v[0] for z, v in found(spark, rows).items()} == {1000: 150, 2000: 301}


def test_no_alerts_and_wrong_distances(spark):
    assert found(spark, [(1, "d", 1.0, 1.0, None)]) == {}
    assert len(found(spark, [(1, "d", 1.0, 1.0, "HB"), (2, "d", -60.0, 100.0, "HB")], distance_m=3e7)) == 1
    for wrong in (0, -1.0, float("nan")):
        with pytest.raises(ValueError):
            alert_zones(Tables.of(spark, points(spark, [(1, "d", 1.0, 1.0, "HB")])), distance_m=wrong)


def test_components_of_long_chains(spark):
    draw = np.random.default_rng(1)
    chain, ring = draw.permutation(3000).tolist(), list(range(5000, 5400))
    links = [*zip(chain, chain[1:]), *zip(ring, ring[1:]), (ring[-1], ring[0]), (9000, 9000)]
    table = spark.createDataFrame([(int(a), int(b)) for a, b in links], "a long, b long")
    out = connected_components(table, Scratch(spark, "chains")).groupBy("component").agg(F.count("*"), F.count_distinct("node"))
    assert sorted(map(tuple, out.collect())) == [(0, 3000, 3000), (5000, 400, 400), (9000, 1, 1)]
