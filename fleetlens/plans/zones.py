"""Danger zones: places where alerts lie close together, however the map grid cuts them."""

from __future__ import annotations

import math
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.components import connected_components
from fleetlens.functions.quality import ALERT_CODES, known_alert, valid_coord
from fleetlens.sources.scratch import Scratch
from fleetlens.sources.tables import Tables, table_query

EARTH_METRES = 6_371_000.0
_AXES = ("x", "y", "z")
_SPLIT_BITS = 2
_COUNTS = dict(zip(("harsh_braking", "harsh_acceleration", "harsh_cornering"), ALERT_CODES))


def _in_space() -> dict[str, Column]:
    """Position in metres from the centre of the earth: no border at the 180th meridian, and
    no distortion near the poles."""
    lat, lon = F.radians("latitude"), F.radians("longitude")
    return {"x": F.cos(lat) * F.cos(lon) * EARTH_METRES, "y": F.cos(lat) * F.sin(lon) * EARTH_METRES, "z": F.sin(lat) * EARTH_METRES}


def _boxes(places: DataFrame, side: float) -> DataFrame:
    """Places by cubes of ``side`` metres: the smallest place id with its position, and the
    bounds of all."""
    cube = [F.floor(F.col(c) / side).alias(f"c{c}") for c in _AXES]
    return places.groupBy(*cube).agg(
        F.min("place").alias("place"), F.min_by(F.struct(*_AXES), "place").alias("at"),
        *(F.min(c).alias(f"low_{c}") for c in _AXES), *(F.max(c).alias(f"high_{c}") for c in _AXES))


def _side(boxes: DataFrame, end: str) -> DataFrame:
    return boxes.toDF(*(f"{c}_{end}" for c in boxes.columns))


def _near(pairs: DataFrame, reach: float) -> DataFrame:
    """Pairs of boxes whose bounds come within ``reach`` of each other; ``linked`` if two of
    their places surely do."""
    gap, apart = F.lit(0.0), F.lit(0.0)
    for c in _AXES:
        between = F.greatest(F.lit(0.0), F.col(f"low_{c}_b") - F.col(f"high_{c}_a"), F.col(f"low_{c}_a") - F.col(f"high_{c}_b"))
        gap = gap + between * between
        step = F.col(f"at_a.{c}") - F.col(f"at_b.{c}")
        apart = apart + step * step
    return pairs.where(gap <= reach * reach).withColumn("linked", apart <= reach * reach)


def _numbers(end: str, prefix: str = "c") -> list[str]:
    return [f"{prefix}{c}_{end}" for c in _AXES]


def linked_places(places: DataFrame, distance_m: float, scratch: Scratch) -> DataFrame:
    """``place, zone`` for every row of ``places(place, latitude, longitude)``: the smallest
    place reached by steps of at most ``distance_m``.

    Places in one cube whose diagonal is the distance are linked without a comparison, and
    neighbouring cubes by one place of each.  Only where that leaves two cubes apart are both
    cut into smaller ones, again and again until their bounds or their places decide.  So a
    crowded junction costs hardly more comparisons than a quiet one.
    """
    reach = 2 * EARTH_METRES * math.sin(min(distance_m / (2 * EARTH_METRES), math.pi / 2))
    side = reach / math.sqrt(3) * (1 - 1e-9)
    places = places.select("place", *(column.alias(c) for c, column in _in_space().items()))
    boxes = scratch.save(_boxes(places, side), "boxes")
    near = scratch.save(_neighbours(boxes, reach), "near")
    groups = connected_components(near.where("linked").select("a", "b"), scratch, "groups")
    merged = _groups_in_reach(places, near.where("not linked"), groups, side, reach, scratch)
    zones = boxes.select("place", *(f"c{c}" for c in _AXES))
    for step in (groups, merged):
        zones = zones.withColumnRenamed("place", "node").join(step, "node", "left").withColumn("place", F.coalesce("component", "node"))
        zones = zones.drop("node", "component")
    cube = [F.floor(F.col(c) / side).alias(f"c{c}") for c in _AXES]
    return places.select("place", *cube).join(zones.withColumnRenamed("place", "zone"), [f"c{c}" for c in _AXES]).select("place", "zone")


def _neighbours(boxes: DataFrame, reach: float) -> DataFrame:
    """``a, b, linked`` and the cubes' numbers for every two cubes within ``reach``, once."""
    steps = [step for step in product(range(-2, 3), repeat=3) if step > (0, 0, 0)]
    step = F.explode(F.array(*(F.struct(*(F.lit(n).alias(c) for n, c in zip(s, _AXES))) for s in steps)))
    around = _side(boxes, "a").withColumn("step", step).withColumns({f"c{c}_b": F.col(f"c{c}_a") + F.col(f"step.{c}") for c in _AXES})
    return _near(around.join(_side(boxes, "b"), _numbers("b")), reach).select(
        F.col("place_a").alias("a"), F.col("place_b").alias("b"), "linked", *_numbers("a"), *_numbers("b"))


def _groups_in_reach(places: DataFrame, near: DataFrame, groups: DataFrame, side: float, reach: float, scratch: Scratch) -> DataFrame:
    """``node, component`` for groups of cubes that some two places link after all."""
    cubes = [*_numbers("a"), *_numbers("b")]
    for end in "ab":
        near = near.join(groups.toDF(end, f"group_{end}"), end, "left").withColumn(end, F.coalesce(f"group_{end}", end))
    apart = scratch.save(near.where("a != b").select("a", "b", *cubes), "apart-0")
    links, level = apart.select("a", "b").limit(0), 0
    while not apart.isEmpty():
        level, side = level + 1, side / (1 << _SPLIT_BITS)
        parts, pairs = _boxes(places, side), apart
        for end in "ab":
            # Sides shrink by powers of two, so a part's numbers tell exactly which cube holds it.
            part = _side(parts, end).withColumnsRenamed(dict(zip(_numbers(end), _numbers(end, "part_"))))
            part = part.withColumns({c: F.shiftright(p, _SPLIT_BITS) for c, p in zip(_numbers(end), _numbers(end, "part_"))})
            pairs = pairs.join(part, _numbers(end))
        numbers = [F.col(f"part_{c[1:]}").alias(c) for c in cubes]
        judged = scratch.save(_near(pairs, reach).select("a", "b", "linked", *numbers), f"near-{level}")
        found = judged.where("linked").select("a", "b").distinct()
        links = links.union(found)
        apart = scratch.save(judged.where("not linked").drop("linked").join(found, ["a", "b"], "left_anti"), f"apart-{level}")
    return connected_components(links, scratch, "merged")


@table_query
def alert_zones(tables: Tables, distance_m: float = 100.0) -> DataFrame:
    """One row per zone: alerts at most ``distance_m`` apart, and all that a chain of such
    steps links.  An alert far from all others is a zone of its own.

    ``zone_id`` is the smallest event id of the zone.  Replayed messages count once."""
    if not distance_m > 0:
        raise ValueError(f"distance_m must be above 0, not {distance_m}")
    scratch = Scratch(tables.spark, "alert-zones")
    nowhere = (F.col("latitude") == 0) & (F.col("longitude") == 0)
    alerts = tables.gps_points.where(known_alert() & valid_coord() & ~nowhere).select(
        "event_id", "device_id", "gps_time", "latitude", "longitude", "alert").distinct()
    # One row per position and device, so that a spot with very many alerts stays small.
    where = ["latitude", "longitude"]
    spots = scratch.save(alerts.groupBy(*where, "device_id").agg(
        F.min("event_id").alias("zone_id"), F.count(F.lit(1)).alias("alerts"),
        *(F.count(F.when(F.col("alert") == code, 1)).alias(name) for name, code in _COUNTS.items()),
        F.min("gps_time").alias("first_seen"), F.max("gps_time").alias("last_seen")), "spots")
    places = scratch.save(spots.groupBy(*where).agg(F.min("zone_id").alias("place")), "places")
    zones = places.join(linked_places(places, distance_m, scratch), "place")
    sums = [F.sum(c).alias(c) for c in ("alerts", *_COUNTS)]
    span = [F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen")]
    by_device = spots.join(zones, where).groupBy("zone", "device_id").agg(
        F.min("zone_id").alias("zone_id"), *sums, *span, F.min("latitude").alias("min_lat"), F.max("latitude").alias("max_lat"),
        F.min("longitude").alias("min_lon"), F.max("longitude").alias("max_lon"))
    return by_device.groupBy("zone").agg(
        F.min("zone_id").alias("zone_id"), *sums, F.count(F.lit(1)).alias("devices"), *span, F.min("min_lat").alias("min_lat"),
        F.max("max_lat").alias("max_lat"), F.min("min_lon").alias("min_lon"), F.max("max_lon").alias("max_lon")).drop("zone")
