"""Great-circle distances and the nearest of many places."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hangar.session import checkpoint_root

EARTH_RADIUS_KM = 6371.0088
#: How often each axis is halved down to the smallest cells, which are about 3 km wide.
HALVINGS = 12
#: Halvings from one level of cells to the next, so a cell has at most 4096 cells inside.
_STEP = 4
#: Slack when distances on the unit sphere are compared, far above rounding errors (6 mm).
_SLACK = 1e-9


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in kilometres between two points given in degrees."""
    rad = F.lit(3.141592653589793 / 180.0)
    dlat = (lat2 - lat1) * rad
    dlon = (lon2 - lon1) * rad
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(lat1 * rad) * F.cos(lat2 * rad) * F.pow(F.sin(dlon / 2), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.least(F.sqrt(a), F.lit(1.0)))


def _on_sphere(lat: Column, lon: Column) -> dict[str, Column]:
    """Coordinates on the unit sphere, which has neither a date line nor poles."""
    return {"x": F.cos(F.radians(lat)) * F.cos(F.radians(lon)),
            "y": F.cos(F.radians(lat)) * F.sin(F.radians(lon)),
            "z": F.sin(F.radians(lat))}


def _cell(level: int) -> Column:
    """Number of the cube of space around (x, y, z) after ``level`` halvings of each axis."""
    size = 1 << level
    x, y, z = [F.least(F.floor((F.col(axis) + 1) * (size / 2)), F.lit(size - 1)) for axis in "xyz"]
    return (x * size + y) * size + z


def _length(steps: list[Column]) -> Column:
    return F.sqrt(sum((step * step for step in steps[1:]), steps[0] * steps[0]))


def _apart() -> Column:
    """Straight distance between (x, y, z) and the place ``at``."""
    return _length([F.col(axis) - F.col(f"at.{axis}") for axis in "xyz"])


def _gap(level: int) -> Column:
    """Straight distance between (x, y, z) and the nearest part of the cell that holds the place ``at``."""
    width = 2 / (1 << level)
    corner = {a: F.least(F.floor((F.col(f"at.{a}") + 1) / width), F.lit((1 << level) - 1)) * width - 1 for a in "xyz"}
    return _length([F.greatest(corner[a] - F.col(a), F.col(a) - corner[a] - width, F.lit(0.0)) for a in "xyz"])


def nearest(points: DataFrame, places: DataFrame, key: str, others: list[str]) -> DataFrame:
    """``points`` (with lat, lon) with the nearest of ``places``: its ``key`` and ``others``, and distance_km.

    The search is exact and the same for any number of places. Space is cut into cells within
    cells. From the largest cells down, each point keeps those that may hold its nearest place:
    those no farther away than a place already known. Only places in the smallest cells left are
    measured. Ties go to the smaller key. Places without coordinates take no part; a point without
    coordinates, or any point if there are no places, gets nulls.
    """
    checkpoint_root(points.sparkSession)
    known = F.col("lat").isNotNull() & F.col("lon").isNotNull()
    spots = (places.where(known).groupBy("lat", "lon").agg(F.min(F.struct(key, *others)).alias("place"))
             .withColumns(_on_sphere(F.col("lat"), F.col("lon"))).checkpoint())
    held, one_of = spots, {}
    for level in range(HALVINGS, 0, -_STEP):  # the place that stands for a cell also stands for a cell inside
        held = held.groupBy(_cell(level).alias("inner")).agg(F.min(F.struct("x", "y", "z")).alias("at")).select("inner", "at.*").checkpoint()
        one_of[level] = held.select(_cell(level - _STEP).alias("cell"), "inner", F.struct("x", "y", "z").alias("at"))
    # Few bytes, but each point meets many cells: without this, all of that could be one task's work.
    tasks = int(points.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    search = (points.where(known).select("lat", "lon").distinct().withColumns(_on_sphere(F.col("lat"), F.col("lon")))
              .withColumn("cell", F.lit(0).cast("long")).repartition(tasks).checkpoint())
    for level in range(_STEP, HALVINGS + 1, _STEP):
        inside = F.broadcast(one_of[level]) if level == _STEP else one_of[level]  # at first, all of space is one cell
        bound = search.join(inside, "cell").groupBy("lat", "lon").agg(F.min(_apart()).alias("bound"))
        search = (search.join(bound, ["lat", "lon"]).join(inside, "cell").where(_gap(level) <= F.col("bound") + _SLACK)
                  .select("lat", "lon", "x", "y", "z", F.col("inner").alias("cell")).checkpoint())
    last = spots.select(_cell(HALVINGS).alias("cell"), F.col("lat").alias("p_lat"), F.col("lon").alias("p_lon"), "place")
    found = search.join(last, "cell").groupBy("lat", "lon").agg(F.min(F.struct(
        haversine_km(F.col("lat"), F.col("lon"), F.col("p_lat"), F.col("p_lon")).alias("distance_km"), "place")).alias("best"))
    return points.join(found, ["lat", "lon"], "left").select(
        *points.columns, *[F.col(f"best.place.{c}").alias(c) for c in (key, *others)], "best.distance_km")
