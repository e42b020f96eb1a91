"""Nearest neighbours on the globe, exact and without comparing all pairs.

Places become points on the unit sphere, so neither the date line nor the
poles are special.  Nested cubes of halving size hold them.  The smallest
cube around a place that holds enough rows bounds how far its neighbours can
be, and only cubes within that bound are searched.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.sources.tables import stored

EARTH_RADIUS_M = 6_371_000
# Cubes halve this often; the smallest are about 24 m wide.
LEVELS = 20
# Two metres on the unit sphere: rounding to whole metres can't move a row past it.
MARGIN = 2 / EARTH_RADIUS_M
_AXES = ("x", "y", "z")


def great_circle_m(lat_1: str, lon_1: str, lat_2: str, lon_2: str) -> Column:
    """Metres between two places given in degrees, rounded to whole ones, halves up."""
    half = lambda a, b: F.pow(F.sin(F.radians(F.col(b) - F.col(a)) / 2), 2)
    h = half(lat_1, lat_2) + F.cos(F.radians(lat_1)) * F.cos(F.radians(lat_2)) * half(lon_1, lon_2)
    return F.round(2 * EARTH_RADIUS_M * F.asin(F.sqrt(F.least(h, F.lit(1.0))))).cast("long")


def _width(level: str) -> Column:
    return 4 / F.pow(F.lit(2.0), F.col(level))


def nearest_neighbours(df: DataFrame, groups: Sequence[str], k: int, id: str = "id",
                       latitude: str = "latitude", longitude: str = "longitude") -> DataFrame:
    """(id, rank, neighbour_id, distance_m): the ``k`` nearest other rows of the same group.

    Ties in whole metres go to the smaller id.  Ids are unique.  Rows without
    a valid place or with a null group column neither get neighbours nor are
    any.  However many rows share one place, only its ``k + 1`` smallest ids
    can be near others, and they search once.
    """
    keys = [f"g{i}" for i in range(len(groups))]
    lat, lon = F.radians("lat"), F.radians("lon")
    rows = df.select(F.col(id).alias("id"), F.col(latitude).cast("double").alias("lat"),
                     F.col(longitude).cast("double").alias("lon"),
                     *[F.col(g).alias(a) for g, a in zip(groups, keys)]) \
        .where("lat between -90 and 90 and lon between -180 and 180").dropna()
    place = [*keys, "lat", "lon"]
    first = F.row_number().over(Window.partitionBy(*place).orderBy("id"))
    spots = stored(rows.withColumn("n", first).where(F.col("n") <= k + 1)
                   .groupBy(*place).agg(F.sort_array(F.collect_list("id")).alias("ids"))
                   .withColumns({"spot": F.monotonically_increasing_id(),
                                 "x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon),
                                 "z": F.sin(lat)}), "places")

    cube = [f"c{a}" for a in _AXES]
    held = spots.withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(LEVELS)))) \
        .withColumns({c: F.floor((F.col(a) + 1) / _width("level")) for a, c in zip(_AXES, cube)})
    # Stored, so that Spark can split the join on a cube that holds very many places.
    full = stored(held.groupBy(*keys, "level", *cube).agg(
        F.sum(F.size("ids")).alias("rows"),
        *[f(a).alias(f"{n}_{a}") for a in _AXES for n, f in (("lo", F.min), ("hi", F.max))])
        .where((F.col("rows") > k) | (F.col("level") == 0)).drop("rows"), "cubes")

    # The farthest corner of what the smallest full cube holds is as far as one must look.
    corner = sum(F.pow(F.greatest(F.col(a) - F.col(f"lo_{a}"), F.col(f"hi_{a}") - F.col(a)), 2)
                 for a in _AXES)
    reach = held.join(full, [*keys, "level", *cube]).groupBy("spot").agg(
        F.max(F.struct("level", (F.sqrt(corner) + MARGIN).alias("reach"))).alias("best"))
    search = spots.drop("ids").join(reach, "spot").select(
        "*", F.greatest(F.col("best.level") - 1, F.lit(0)).alias("level"),
        F.col("best.reach").alias("reach")).drop("best")
    for a, c in zip(_AXES, cube):
        edge = lambda side: F.floor((F.col(a) + 1 + side * F.col("reach")) / _width("level"))
        search = search.withColumn(c, F.explode(F.sequence(edge(-1), edge(1))))
    search = search.select(*keys, "level", *cube, "spot", "reach", *[
        F.col(a).alias(f"from_{a}") for a in ("lat", "lon", *_AXES)])

    apart = sum(F.pow(F.col(a) - F.col(f"from_{a}"), 2) for a in _AXES)
    near = search.join(held.drop("spot"), [*keys, "level", *cube]) \
        .where(apart <= F.pow("reach", F.lit(2))) \
        .select("spot", great_circle_m("from_lat", "from_lon", "lat", "lon").alias("distance_m"),
                F.explode("ids").alias("id"))
    order = F.row_number().over(Window.partitionBy("spot").orderBy("distance_m", "id"))
    best = stored(near.withColumn("n", order).where(F.col("n") <= k + 1).groupBy("spot").agg(
        F.sort_array(F.collect_list(F.struct("distance_m", "id"))).alias("near"))
        .join(spots.select("spot", *place), "spot").drop("spot"), "neighbours")
    others = F.slice(F.filter("near", lambda other: other["id"] != F.col("id")), 1, k)
    return rows.join(best, place).select("id", F.posexplode(others).alias("n", "other")).select(
        "id", (F.col("n") + 1).alias("rank"), F.col("other.id").alias("neighbour_id"),
        F.col("other.distance_m").alias("distance_m"))
