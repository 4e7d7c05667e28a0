"""Hand-made rows at the edges of every rule (all rows here are made up for the tests)."""

from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from fleetlens.functions.rounding import round_half_even, round_half_up
from fleetlens.operators import display, fleet, gps, maps, scores, trips
from fleetlens.operators.density import nearby_density
from fleetlens.sources.schemas import DEVICE_BEHAVIOUR_PROFILE, DRIVER_DAILY_SCORES, GPS_POINTS
from fleetlens.sources.tables import Tables

AS_OF = datetime(2025, 3, 3)
T0 = datetime(2025, 3, 1, 8, 0, 0)


def gps_rows(spark, rows):
    """rows: dicts with any of the gps columns; the rest get harmless defaults."""
    out = []
    for i, r in enumerate(rows):
        base = {"event_id": i + 1, "device_id": "dev-a", "gps_time": T0, "latitude": 12.0, "longitude": 77.0,
                "device_speed": 30.0, "orientation": 0.0, "vehicle_type": "car", "alert": None,
                "received_at": T0}
        base.update(r)
        out.append(tuple(base[f.name] for f in GPS_POINTS.fields))
    return spark.createDataFrame(out, GPS_POINTS)


def score_rows(spark, rows):
    out = []
    for r in rows:
        base = {f.name: 0 for f in DRIVER_DAILY_SCORES.fields}
        base.update({"device_id": "dev-a", "score_date": date(2025, 3, 1), "current_score": 80,
                     "created_at": None, "updated_at": None})
        base.update(r)
        out.append(tuple(base[f.name] for f in DRIVER_DAILY_SCORES.fields))
    return spark.createDataFrame(out, DRIVER_DAILY_SCORES)


def profile_rows(spark, rows):
    out = []
    for r in rows:
        base = {f.name: None for f in DEVICE_BEHAVIOUR_PROFILE.fields}
        base.update({"total_alerts_7d": 0, "total_alerts_30d": 0})
        base.update(r)
        out.append(tuple(base[f.name] for f in DEVICE_BEHAVIOUR_PROFILE.fields))
    return spark.createDataFrame(out, DEVICE_BEHAVIOUR_PROFILE)


def tables(spark, gps=None, sc=None, prof=None):
    return Tables.of(spark, gps if gps is not None else gps_rows(spark, []),
                     sc if sc is not None else score_rows(spark, []),
                     prof if prof is not None else profile_rows(spark, []))


def test_trip_gap_of_exactly_30_minutes_continues(spark):
    t = [T0, T0 + timedelta(minutes=30), T0 + timedelta(minutes=60, microseconds=1)]
    got = trips.trip_candidates(tables(spark, gps_rows(spark, [{"gps_time": x} for x in t])), as_of=AS_OF)
    assert sorted((r["trip_id"], r["points"]) for r in got.collect()) == [(1, 2), (2, 1)]


def test_trip_speed_filter(spark):
    speeds = [None, -1.0, 0.0, 180.0, 180.01]
    rows = [{"gps_time": T0 + timedelta(seconds=10 * i), "device_speed": s} for i, s in enumerate(speeds)]
    got = trips.trip_candidates(tables(spark, gps_rows(spark, rows)), as_of=AS_OF).collect()
    assert [(r["points"], r["max_speed"]) for r in got] == [(2, 180.0)]


def test_speed_buckets_half_even(spark):
    speeds = [5, 15, 25, 35, 200, 200.01]
    rows = [{"gps_time": T0, "alert": "HB", "device_speed": float(s)} for s in speeds]
    got = fleet.speed_distribution(tables(spark, gps_rows(spark, rows)), as_of=AS_OF).collect()
    assert sorted((r["speed_bucket"], r["events"]) for r in got) == [(0, 1), (20, 2), (40, 1), (200, 1)]


def test_route_poisoned_first_point_and_jitter(spark):
    day = "2025-03-01"
    poisoned = [{"gps_time": T0, "latitude": 95.0}] + [
        {"gps_time": T0 + timedelta(seconds=10 * i), "latitude": 12.0 + 0.001 * i} for i in range(1, 5)]
    got = gps.device_route(tables(spark, gps_rows(spark, poisoned)), day=day).collect()
    assert [r["latitude"] for r in got] == [95.0]
    jitter = [{"gps_time": T0, "latitude": 12.0, "longitude": 77.0},
              {"gps_time": T0 + timedelta(seconds=10), "latitude": 12.00014, "longitude": 77.00014},
              {"gps_time": T0 + timedelta(seconds=20), "latitude": 12.00028, "longitude": 77.00028}]
    got = gps.device_route(tables(spark, gps_rows(spark, jitter)), day=day).orderBy("seq").collect()
    assert [(r["seq"], r["latitude"]) for r in got] == [(1, 12.0), (2, 12.00028)]


def test_score_bands(spark):
    values = [90, 89, 75, 50, 25, 24, None]
    sc = score_rows(spark, [{"current_score": v, "device_id": f"d{i}"} for i, v in enumerate(values)])
    got = dict((r["band"], r["rows"]) for r in fleet.score_bands(tables(spark, sc=sc)).collect())
    assert got == {"90-100": 1, "75-89": 2, "50-74": 1, "25-49": 1, "0-24": 2}


def test_latest_row_null_updated_at_ranks_first(spark):
    sc = score_rows(spark, [{"current_score": 10, "updated_at": datetime(2025, 3, 2)},
                            {"current_score": 20, "updated_at": None}])
    got = fleet.top_risky_devices(tables(spark, sc=sc)).first()
    assert got["current_score"] == 20


def test_rounding_rules(spark):
    df = spark.createDataFrame([(1.015,), (2.675,), (-0.005,), (2.5,), (3.5,)], "x double")
    up = [r[0] for r in df.select(round_half_up("x", 2)).collect()]
    even = [r[0] for r in df.select(round_half_even("x", 0)).collect()]
    assert up == [1.02, 2.68, -0.01, 2.5, 3.5]
    assert even == [1.0, 3.0, -0.0, 2.0, 4.0]


def test_fleet_percentile_counts_nulls_in_divisor(spark):
    sc = score_rows(spark, [{"device_id": f"d{i}", "current_score": v} for i, v in enumerate([10, 20, 20, None])])
    got = {r["device_id"]: r["percentile"] for r in scores.device_fleet_comparison(tables(spark, sc=sc)).collect()}
    assert got == {"d0": 0.0, "d1": 25.0, "d2": 25.0, "d3": 0.0}


def test_nearby_density_needs_more_than_five_points(spark):
    rows = [{"device_id": "a", "gps_time": T0 + timedelta(seconds=i), "latitude": 12.0, "longitude": 77.0}
            for i in range(5)]
    rows += [{"device_id": "a", "gps_time": T0 + timedelta(seconds=i), "latitude": 12.01, "longitude": 77.01}
             for i in range(6)]
    got = nearby_density(tables(spark, gps_rows(spark, rows)), as_of=AS_OF).collect()
    assert [(r["latitude"], r["points"]) for r in got] == [(12.01, 6)]


def test_hotspot_latitude_range(spark):
    rows = [{"latitude": 90.0, "alert": "HB"}, {"latitude": 90.01, "alert": "HB"}]
    got = maps.fleet_hotspots(tables(spark, gps_rows(spark, rows)), as_of=AS_OF).collect()
    assert [r["latitude"] for r in got] == [90.0]


def test_safe_drivers_rule(spark):
    sc = score_rows(spark, [
        {"device_id": "zero", "current_score": 10},
        {"device_id": "good", "current_score": 85, "total_hb": 5},
        {"device_id": "bad", "current_score": 84, "total_hb": 5}])
    got = {r["device_id"] for r in fleet.safe_drivers(tables(spark, sc=sc), as_of=AS_OF).collect()}
    assert got == {"zero", "good"}


def test_fleet_summary_without_points(spark):
    prof = profile_rows(spark, [{"device_id": "a", "risk_category": None}, {"device_id": "b", "risk_category": "HIGH"}])
    row = fleet.fleet_summary(tables(spark, prof=prof), as_of=AS_OF).first()
    assert row["alert_rate_per_1k"] == 0.0 and row["safe_drivers"] == 1 and row["risky_drivers"] == 1
    assert row["safe_driver_pct"] == 50.0


def test_calendar_and_top_devices_day_bounds(spark):
    sc = score_rows(spark, [{"device_id": "in", "score_date": date(2025, 2, 2), "total_hb": 1},
                            {"device_id": "out", "score_date": date(2025, 2, 1), "total_hb": 1}])
    t = tables(spark, sc=sc)
    assert {r["device_id"] for r in scores.device_activity_calendar(t).collect()} == {"in"}
    sc = score_rows(spark, [{"device_id": "in", "score_date": date(2025, 2, 1), "total_hb": 1},
                            {"device_id": "out", "score_date": date(2025, 1, 31), "total_hb": 1}])
    assert {r["device_id"] for r in fleet.top_devices(tables(spark, sc=sc)).collect()} == {"in"}


def test_hourly_distribution_without_alerts(spark):
    got = fleet.hourly_distribution(tables(spark, gps_rows(spark, [{}])), as_of=AS_OF).collect()
    assert len(got) == 24 and all(r["harsh_braking"] == 0 for r in got)


def test_device_filter_is_pushed_to_scan(spark, small_dir):
    df = trips.trip_candidates(spark, small_dir, device_id="000000000000000")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(device_id,000000000000000)" in plan


def test_day_safety_class(spark):
    sc = score_rows(spark, [{"score_date": date(2025, 3, d), "total_hb": n} for d, n in ((1, 0), (2, 3), (3, 4))])
    got = {r["alerts"]: r["day_class"] for r in display.day_safety_class(tables(spark, sc=sc)).collect()}
    assert got == {0: "safe", 3: "mild", 4: "bad"}


def test_nearby_cells_exact_against_brute_force(spark):
    """Random made-up points of four devices (one spread wide, one with points exactly
    on tile borders) against a direct count per box and cell."""
    import random
    from decimal import ROUND_HALF_UP, Decimal

    from fleetlens.operators.density import nearby_cells

    rnd = random.Random(7)
    rows, eid = [], 0
    centers = {"a": (12.3, 77.5), "b": (12.3002, 77.5003), "c": (12.29, 77.49), "d": (0.0, 0.0)}
    for dev, (clat, clon) in centers.items():
        for _ in range(150):
            eid += 1
            lat = round(clat + rnd.uniform(-0.002, 0.002), 6)
            lon = round(clon + rnd.uniform(-0.002, 0.002), 6)
            rows.append({"device_id": dev, "event_id": eid, "latitude": lat, "longitude": lon,
                         "gps_time": T0 + timedelta(minutes=rnd.randint(0, 3000))})
    for lat in (12.3, 12.2, 12.29995, 12.30005):  # on and around tile borders
        eid += 1
        rows.append({"device_id": "c", "event_id": eid, "latitude": lat, "longitude": 77.5, "gps_time": T0})
    # Device f's box starts at 12.5 - 0.08; device g's cell 12.42 straddles that edge.
    extra = [("f", 12.5), ("g", 12.41998), ("g", 12.42002), ("g", 12.42001), ("g", 12.41996)]
    for dev, lat in extra:
        eid += 1
        rows.append({"device_id": dev, "event_id": eid, "latitude": lat, "longitude": 77.5, "gps_time": T0})
    df = gps_rows(spark, rows)
    got = {(r["device_id"], r["latitude"], r["longitude"]): (r["devices"], r["points"], r["active_days"])
           for r in nearby_cells(df.select("device_id", "latitude", "longitude", "gps_time")).collect()}

    def r4(x):
        return float(Decimal(repr(x)).quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP))

    boxes = {}
    for r in rows:
        b = boxes.setdefault(r["device_id"], [90.0, -90.0, 180.0, -180.0])
        b[0], b[1] = min(b[0], r["latitude"]), max(b[1], r["latitude"])
        b[2], b[3] = min(b[2], r["longitude"]), max(b[3], r["longitude"])
    want = {}
    for dev, (a, b, c, d) in boxes.items():
        a, b, c, d = a - 0.08, b + 0.08, c - 0.08, d + 0.08
        acc = {}
        for r in rows:
            if a <= r["latitude"] <= b and c <= r["longitude"] <= d:
                key = (dev, r4(r["latitude"]), r4(r["longitude"]))
                devs, n, days = acc.get(key, (set(), 0, set()))
                devs.add(r["device_id"])
                days.add(r["gps_time"].date())
                acc[key] = (devs, n + 1, days)
        want.update({k: (len(v[0]), v[1], len(v[2])) for k, v in acc.items()})
    assert got == want
    assert ("f", 12.42, 77.5) in got and got[("f", 12.42, 77.5)][1] < 4


def test_device_search_rules(spark, odd_dir):
    from fleetlens.operators.search import device_search

    assert device_search(spark, odd_dir, q=" 00 ").count() == 0
    some_id = spark.read.parquet(f"{odd_dir}/driver_daily_scores.parquet").first()["device_id"].strip()
    rows = device_search(spark, odd_dir, q=f"  {some_id} ", limit=5).collect()
    assert rows[0]["device_id"] == some_id and rows[0]["exact_match"] is True
    assert all(not r["exact_match"] for r in rows[1:])
    # '_' is a one-character wildcard
    wild = device_search(spark, odd_dir, q=some_id[:-1] + "_", limit=100).collect()
    assert some_id in {r["device_id"] for r in wild}


def test_nearby_density_of_world_wide_boxes(spark):
    """Boxes from one street to the whole world against every pair of point and box."""
    import random
    from collections import Counter
    from datetime import datetime, timedelta

    draw = random.Random(8)
    places = [(draw.uniform(-60, 70), draw.uniform(-170, 170)) for _ in range(40)]
    wide = {"d0": [(-90.0, -180.0), (90.0, 180.0)], "d1": [(0.0, 0.0)], "d2": [(90.0, 10.0)], "d3": [(-33.1, 151.2), (48.1, 11.5)]}
    rows = []
    for k in range(12):
        spots = wide.get(f"d{k}", []) + draw.choices(places, k=12) + [places[k]] * 3
        for lat, lon in spots:
            for _ in range(draw.randrange(1, 5)):
                rows.append({"device_id": f"d{k}", "latitude": lat, "longitude": lon, "gps_time": datetime(2025, 3, 1) + timedelta(days=k % 2)})
    rows += [{"device_id": f"near{k}", "latitude": places[k][0], "longitude": places[k][1]} for k in range(40) for _ in range(3)]
    got = {}
    for r in nearby_density(tables(spark, gps_rows(spark, rows)), as_of=AS_OF, limit=10).collect():
        got.setdefault(r["device_id"], []).append((-r["devices"], -r["points"], r["latitude"], r["longitude"]))
    count = Counter((round(r["latitude"], 4), round(r["longitude"], 4)) for r in rows)
    owners = {}
    for r in rows:
        owners.setdefault((round(r["latitude"], 4), round(r["longitude"], 4)), set()).add(r["device_id"])
    for device in {r["device_id"] for r in rows}:
        lats, lons = zip(*[(r["latitude"], r["longitude"]) for r in rows if r["device_id"] == device])
        inside = [(-len(owners[c]), -n, *c) for c, n in count.items() if n > 5
                  and min(lats) - 0.08 <= c[0] <= max(lats) + 0.08 and min(lons) - 0.08 <= c[1] <= max(lons) + 0.08]
        assert sorted(got.get(device, [])) == sorted(inside)[:10], device


def test_wide_boxes_read_few_cells(spark):
    """What a box reads follows the limit, not the number of cells inside it or on its edge."""
    from fleetlens.operators.density import nearby_cells

    spots = spark.range(60 * 60).select(
        F.lit("van").alias("device_id"), (10 + F.floor(F.col("id") / 60) * 0.05).alias("latitude"),
        (70 + F.col("id") % 60 * 0.05).alias("longitude"), F.explode(F.sequence(F.lit(0), F.col("id") * 37 % 11)).alias("again"))
    corners = [(f"bus-{k}", lat, lon) for k in range(20) for lat, lon in ((1.0, 1.0), (11.5 + k * 0.05, 71.5 + k * 0.05))]
    points = spots.drop("again").unionByName(spark.createDataFrame(corners, "device_id string, latitude double, longitude double"))
    points = points.withColumn("gps_time", F.lit(T0))
    per_box = {r["device_id"]: r["count"] for r in nearby_cells(points, limit=10).groupBy("device_id").count().collect()}
    assert len(per_box) == 21 and 10 <= min(per_box.values()) and max(per_box.values()) <= 100
    everything = nearby_cells(points).groupBy("device_id").count().agg(F.min("count")).first()[0]
    assert everything > 900
