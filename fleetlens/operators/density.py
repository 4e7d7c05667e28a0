"""Fleet point density around each device: the busiest 0.0001-degree cells of all
devices' recent points inside a device's own 30-day bounding box.

Joining every point with every box it falls in is a range join whose size is
points x overlapping boxes.  Here the join runs on busy cells, and each box meets few of them:

1. Cells with enough points are counted first; only their points are looked at again, for
   the statistics (distinct devices, distinct days, latest day) and raw extent of each cell.
2. Boxes and cells meet on tiles of a pyramid, each size four times the one below.  A
   box takes the smallest size at which it covers at most ``MAX_TILES_PER_BOX`` tiles;
   the tiles on its edge are cut ``EDGE_CUTS`` times into those of the next size below.
3. The cells of a tile are ranked and lie in blocks of 1, 2, 4, ... cells.  The blocks of the
   tiles wholly inside a box tell a place in the ranking that at least ``limit`` of its cells
   reach; so the box reads only blocks that begin above it, on its edge too, however many
   cells the fleet has.
4. A cell whose raw extent lies inside the box contributes its statistics as they are.  Only
   cells whose points straddle a box edge are re-aggregated from their raw points, filtered
   by the box -- the result is exact.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.clock import clamp, recent, utc_date
from fleetlens.functions.geo import cell, tile
from fleetlens.functions.quality import valid_coord
from fleetlens.operators.gps import device_boxes
from fleetlens.sources.tables import Tables, table_query

# Powers of two, so that tile borders of all sizes coincide exactly.
# Even the smallest box, the margin around one position, has tiles wholly inside it.
TILE_SIZES_DEG = tuple(0.03125 * 4**k for k in range(8))
MAX_TILES_PER_BOX = 16
EDGE_CUTS = 3
# Tiles left on an edge after all cuts are of the sizes below this one; only these need all their cells.
EDGE_LEVELS = len(TILE_SIZES_DEG) - EDGE_CUTS
TILE_MARGIN_DEG = 0.0001
MIN_POINTS = 5
_TILE = ["level", "tile_lat", "tile_lon"]


def _busiest_first(*keys: str) -> Column:
    """Rank of a cell among those with the same ``keys``."""
    return F.row_number().over(Window.partitionBy(*keys).orderBy(
        F.col("devices").desc(), F.col("points").desc(), F.col("latitude").asc(), F.col("longitude").asc()))


def _tiles_of_cells(cells: DataFrame) -> DataFrame:
    """One row per cell and tile size: (level, tile_lat, tile_lon), in one pass."""
    tiles = F.array(*[
        F.struct(F.lit(i).alias("level"), tile("latitude", size).alias("tile_lat"), tile("longitude", size).alias("tile_lon"))
        for i, size in enumerate(TILE_SIZES_DEG)
    ])
    return cells.select("*", F.explode(tiles).alias("_t")).select("*", "_t.*").drop("_t")


def _ranked_cells(tiled: DataFrame, limit: int | None) -> DataFrame:
    """Cells with their ``block`` in the ranking of their tile: 1, 2, 4, ... cells.  Of tiles too
    large to lie on the edge of a box, with ``limit`` only the busiest cells."""
    ranked = tiled.withColumn("_rank", _busiest_first(*_TILE))
    if limit is not None:
        small = F.col("level") < EDGE_LEVELS
        ranked = ranked.where(small).unionByName(ranked.where(~small & (F.col("_rank") <= limit)))
    return ranked.withColumn("block", F.floor(F.log2("_rank")).cast("int")).drop("_rank")


def _tiles_of_boxes(boxes: DataFrame, filled: DataFrame) -> DataFrame:
    """The tiles among ``filled`` that make up each box, and whether each is ``inside`` it as a whole.

    The tiles cover the box widened by ``TILE_MARGIN_DEG`` (more than half a cell), so
    every cell with a point inside the box is found even when its rounded coordinate
    lies just outside, or falls on a tile border; tiles inside keep the same margin."""
    sizes = F.array(*map(F.lit, TILE_SIZES_DEG))

    def span(axis: str, size: float | Column) -> tuple[Column, Column]:
        return (F.floor((F.col(f"min_{axis}") - TILE_MARGIN_DEG) / size).cast("long"),
                F.floor((F.col(f"max_{axis}") + TILE_MARGIN_DEG) / size).cast("long"))

    def within(axis: str, last: float) -> Column:
        size = F.element_at(sizes, F.col("level") + 1)
        low, high = F.col(f"tile_{axis}") * size, (F.col(f"tile_{axis}") + 1) * size
        return (F.greatest(low, F.lit(-last)) - TILE_MARGIN_DEG >= F.col(f"min_{axis}")) & (
            F.least(high, F.lit(last)) + TILE_MARGIN_DEG <= F.col(f"max_{axis}"))

    level = F.lit(len(TILE_SIZES_DEG) - 1)
    for i in reversed(range(len(TILE_SIZES_DEG) - 1)):
        (south, north), (west, east) = (span(axis, TILE_SIZES_DEG[i]) for axis in ("lat", "lon"))
        level = F.when((north - south + 1) * (east - west + 1) <= MAX_TILES_PER_BOX, F.lit(i)).otherwise(level)
    inside = within("lat", 90.0) & within("lon", 180.0)
    size = F.element_at(sizes, F.col("level") + 1)
    tiles = (
        boxes.withColumnRenamed("device_id", "box_device").withColumn("level", level)
        .withColumn("tile_lat", F.explode(F.sequence(*span("lat", size))))
        .withColumn("tile_lon", F.explode(F.sequence(*span("lon", size))))
        .join(filled, _TILE, "left_semi").withColumn("inside", inside)
    )
    for _ in range(EDGE_CUTS):
        # A tile that is not cut stays as its own only part.
        cut = ~F.col("inside") & (F.col("level") > 0)
        for axis in ("lat", "lon"):
            tile_index = F.col(f"tile_{axis}")
            parts = F.when(cut, F.sequence(tile_index * 4, tile_index * 4 + 3)).otherwise(F.array(tile_index))
            tiles = tiles.withColumn(f"part_{axis}", F.explode(parts))
        tiles = (
            tiles.withColumn("level", F.when(cut, F.col("level") - 1).otherwise(F.col("level")))
            .drop("tile_lat", "tile_lon").withColumnsRenamed({"part_lat": "tile_lat", "part_lon": "tile_lon"})
            .where(F.col("tile_lat").between(*span("lat", size)) & F.col("tile_lon").between(*span("lon", size)))
            .join(filled, _TILE, "left_semi").withColumn("inside", inside)
        )
    return tiles


def _blocks_of_boxes(tiles: DataFrame, blocks: DataFrame, limit: int | None) -> DataFrame:
    """The blocks of cells that each box has to read: those with a cell that can be among its ``limit`` busiest."""
    near = tiles.join(blocks, _TILE)
    if limit is None:
        return near
    # Cells of whole blocks inside the box, the busiest blocks first: where they reach the limit, the box has enough.
    so_far = Window.partitionBy("box_device").orderBy("last").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = near.withColumn("_found", F.sum(F.when(F.col("inside"), F.col("cells")).otherwise(0)).over(so_far))
    enough = F.min(F.when(F.col("_found") >= limit, F.col("last"))).over(Window.partitionBy("box_device"))
    return found.withColumn("enough", enough).where(F.col("enough").isNull() | (F.col("first") <= F.col("enough")))


def nearby_cells(points: DataFrame, min_points: int = 0, device_id: str | None = None,
                 limit: int | None = None) -> DataFrame:
    """Per device box, every fleet cell with more than ``min_points`` points inside
    it: (device_id, latitude, longitude, devices, points, active_days, latest_date).
    With ``limit``, cells that cannot be among a box's ``limit`` busiest may be missing.

    ``points``: valid readings (device_id, latitude, longitude, gps_time).  A cell
    holding ``min_points`` or fewer points in all cannot pass inside any box, so
    such cells are dropped before anything else.
    """
    pts = points.select("device_id", F.col("latitude").alias("lat"), F.col("longitude").alias("lon"),
                        utc_date("gps_time").alias("day"), cell("latitude", 4).alias("latitude"),
                        cell("longitude", 4).alias("longitude"))
    boxes = device_boxes(points if device_id is None else points.where(F.col("device_id") == device_id))
    busy = pts.groupBy("latitude", "longitude").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > min_points)
    pts = pts.join(busy.drop("n"), ["latitude", "longitude"], "left_semi")
    cells = pts.groupBy("latitude", "longitude").agg(
        F.count(F.lit(1)).alias("points"), F.countDistinct("device_id").alias("devices"),
        F.countDistinct("day").alias("active_days"), F.max("day").alias("latest_date"),
        F.min("lat").alias("lo_lat"), F.max("lat").alias("hi_lat"), F.min("lon").alias("lo_lon"), F.max("lon").alias("hi_lon"))
    ranked = _ranked_cells(_tiles_of_cells(cells), limit)
    place = F.struct(-F.col("devices"), -F.col("points"), "latitude", "longitude")
    blocks = ranked.groupBy(*_TILE, "block").agg(
        F.min(place).alias("first"), F.max(place).alias("last"), F.count(F.lit(1)).alias("cells"))
    tiles = _tiles_of_boxes(boxes, blocks.where(F.col("block") == 0))
    wanted = _blocks_of_boxes(tiles, blocks, limit).select(
        "box_device", "min_lat", "max_lat", "min_lon", "max_lon", *_TILE, "block")
    near = wanted.join(ranked, [*_TILE, "block"]).where(
        (F.col("hi_lat") >= F.col("min_lat")) & (F.col("lo_lat") <= F.col("max_lat"))
        & (F.col("hi_lon") >= F.col("min_lon")) & (F.col("lo_lon") <= F.col("max_lon")))
    covered = ((F.col("lo_lat") >= F.col("min_lat")) & (F.col("hi_lat") <= F.col("max_lat"))
               & (F.col("lo_lon") >= F.col("min_lon")) & (F.col("hi_lon") <= F.col("max_lon")))
    result = [F.col("box_device").alias("device_id"), "latitude", "longitude", "devices", "points", "active_days", "latest_date"]
    straddling = near.where(~covered).select("box_device", "latitude", "longitude", "min_lat", "max_lat", "min_lon", "max_lon")
    partial = (
        pts.join(straddling, ["latitude", "longitude"])
        .where(F.col("lat").between(F.col("min_lat"), F.col("max_lat")) & F.col("lon").between(F.col("min_lon"), F.col("max_lon")))
        .groupBy("box_device", "latitude", "longitude")
        .agg(F.countDistinct("device_id").alias("devices"), F.count(F.lit(1)).alias("points"),
             F.countDistinct("day").alias("active_days"), F.max("day").alias("latest_date"))
        .where(F.col("points") > min_points).select(*result)
    )
    return near.where(covered).select(*result).unionByName(partial)


@table_query
def nearby_density(tables: Tables, as_of: datetime | str | None = None, limit: int = 200,
                   device_id: str | None = None) -> DataFrame:
    """Per device, the busiest fleet cells inside its 30-day bounding box (widened by
    0.08 degrees): cells with more than 5 points, ``limit`` (10-500) per device by
    distinct devices, then points.  ``device_id`` narrows the boxes to one device;
    the cells always count the whole fleet."""
    limit = clamp(limit, 10, 500)
    points = recent(tables.gps_points, as_of, days=30).where(valid_coord()).select(
        "device_id", "latitude", "longitude", "gps_time")
    cells = nearby_cells(points, MIN_POINTS, device_id, limit)
    return (cells.withColumn("_rank", _busiest_first("device_id")).where(F.col("_rank") <= limit)
            .select("device_id", "latitude", "longitude", "devices", "points", "active_days", "latest_date"))
