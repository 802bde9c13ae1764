"""Exact geospatial nearest-neighbour search, with no distance limit and no all-pairs comparison.

Sites are sorted along a Z-order curve and packed into a bounding-box tree, with one table per level. All query
locations traverse the tree together, pruning boxes that cannot improve on the best site found so far. The boxes
enclose unit vectors, so the antimeridian and the poles need no special handling. A billion sites need eight levels.
"""

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyworks.operators.joins import lookup_join
from tallyworks.operators.ordering import number_rows
from tallyworks.sources.workspace import IterationState, materialize

EARTH_RADIUS_KM = 6371.0
FAN_OUT = 16
Z_ORDER_BITS = 26

_LOCATION_KEYS = ["latitude", "longitude"]
_AXES = range(3)


def find_nearest_sites(
    locations: DataFrame, sites: DataFrame, site_key: Column
) -> DataFrame:
    """Return the nearest site per distinct location as `latitude, longitude, site, distance_km`; empty if there are no sites.

    Both inputs have `latitude` and `longitude` in degrees, and `site_key` uniquely identifies each site.
    Great-circle distances are rounded to whole metres for comparison, and ties are broken by the greatest `site_key`.
    """
    frontier = (
        locations.select(*_LOCATION_KEYS)
        .distinct()
        .withColumn("node", F.lit(0).cast("long"))
    )
    state, point = IterationState(), F.col("point")
    for level in _build_spatial_index(sites, site_key):
        # Each box stores its greatest site key, so ties among sites within one metre resolve without expanding the box.
        distance = _min_distance_to_box(point, F.col("position"), F.col("position"))
        site_rank = _site_rank_key(distance)
        rank_bound = _site_rank_key(
            _min_distance_to_box(point, F.col("low"), F.col("high"))
        )
        boxes = lookup_join(frontier, level, ["node"]).withColumn(
            "point", _unit_vector()
        )
        candidates = boxes.select(
            *_LOCATION_KEYS, "point", F.inline("children")
        ).select(
            *_LOCATION_KEYS,
            "node",
            "site",
            distance.alias("distance_km"),
            site_rank.alias("reached"),
            rank_bound.alias("hope"),
        )
        candidates = candidates.withColumn(
            "best", F.max("reached").over(Window.partitionBy(*_LOCATION_KEYS))
        )
        frontier = state.advance(
            candidates.filter("hope >= best").drop("reached", "hope", "best")
        )
    return frontier.drop("node")


def _build_spatial_index(sites: DataFrame, site_key: Column) -> list[DataFrame]:
    """Build the tree levels, root first. Each row holds a `node` and its `children`, bounding boxes from `low` to `high`."""
    points = materialize(
        sites.select(
            site_key.alias("site"),
            _unit_vector().alias("position"),
            _z_order_key().alias("key"),
        )
    )
    numbered = number_rows(points, [], ["key", "site"], "number")
    boxes = numbered.selectExpr(
        "number - 1 AS node", "position AS low", "position AS high", "site", "position"
    )
    levels, num_boxes = [], points.count()
    while not levels or num_boxes > 1:
        parents = boxes.groupBy(F.expr(f"node DIV {FAN_OUT}").alias("parent")).agg(
            F.array(*(F.min(F.col("low")[axis]) for axis in _AXES)).alias("low"),
            F.array(*(F.max(F.col("high")[axis]) for axis in _AXES)).alias("high"),
            F.max("site").alias("site"),
            F.max_by("position", "site").alias("position"),
            F.collect_list(F.struct(*boxes.columns)).alias("children"),
        )
        level = materialize(parents.withColumnRenamed("parent", "node"))
        levels.insert(0, level.select("node", "children"))
        boxes = level.drop("children")
        num_boxes = -(-num_boxes // FAN_OUT)
    return levels


def _unit_vector() -> Column:
    lat = F.radians("latitude")
    lon = F.radians("longitude")
    return F.array(F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))


def _z_order_key() -> Column:
    """Interleave the bits of both coordinates. Parsing a binary string as base 4 inserts a zero between its bits."""
    cells = (
        F.floor((F.col(name) + 180) / 360 * (2**Z_ORDER_BITS - 1))
        for name in _LOCATION_KEYS
    )
    lat_bits, lon_bits = (F.conv(F.bin(cell), 4, 10).cast("long") for cell in cells)
    return 2 * lat_bits + lon_bits


def _min_distance_to_box(point: Column, low: Column, high: Column) -> Column:
    """Return a lower bound in km on the distance to any unit vector in the box; exact at any angle for a single-point box."""

    def norm(components: list[Column]) -> Column:
        return F.sqrt(reduce(add, (component * component for component in components)))

    min_diff = [
        F.greatest(low[axis] - point[axis], point[axis] - high[axis], F.lit(0.0))
        for axis in _AXES
    ]
    max_sum = [
        F.greatest(F.abs(point[axis] + low[axis]), F.abs(point[axis] + high[axis]))
        for axis in _AXES
    ]
    return 2 * EARTH_RADIUS_KM * F.atan2(norm(min_diff), norm(max_sum))


def _site_rank_key(distance_km: Column) -> Column:
    return F.struct((-F.floor(1000 * distance_km + 0.5)).alias("nearness"), "site")
