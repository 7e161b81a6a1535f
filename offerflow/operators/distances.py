"""Places near points on the globe, by great-circle distance.

Points are put into cubic cells of space as wide as the distance in question, so
all places within it lie in a point's cell or one next to it. That turns the
search into an equality join, also at the poles and where longitudes wrap."""

from __future__ import annotations

from itertools import product
from math import pi, sin

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerflow.config import shared_dir

EARTH_KM = 6371.0
_NUMBER = r"[-+]?[0-9]+(?:\.[0-9]+)?(?:[eE][-+]?[0-9]+)?"


def position(latitude: Column, longitude: Column) -> Column:
    """A point (lat, lon) from two texts; null unless both are numbers within
    ±90 and ±180."""
    lat, lon = (F.when(c.rlike(f"^{_NUMBER}$"), c.try_cast("double")) for c in (latitude, longitude))
    return F.when(lat.between(-90, 90) & lon.between(-180, 180), F.struct(lat.alias("lat"), lon.alias("lon")))


def written_position(text: Column) -> Column:
    """A point from one text that reads 'latitude, longitude'."""
    pattern = rf"^\s*({_NUMBER})\s*,\s*({_NUMBER})\s*$"
    return position(F.regexp_extract(text, pattern, 1), F.regexp_extract(text, pattern, 2))


def km_between(p: Column, q: Column) -> Column:
    """Great-circle distance of two points."""
    lat_p, lat_q = F.radians(p["lat"]), F.radians(q["lat"])
    half = lambda x: F.pow(F.sin(x / 2), 2)
    h = half(lat_q - lat_p) + F.cos(lat_p) * F.cos(lat_q) * half(F.radians(q["lon"] - p["lon"]))
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def pairs_within(points: DataFrame, places: DataFrame, km: float) -> DataFrame:
    """All pairs of a point (column ``at``) and a place (column ``place_at``) at
    most ``km`` apart, with their distance ``km``."""
    # The straight line through the globe, a little longer against rounding.
    width = 2 * sin(min(km / EARTH_KM, pi) / 2) * (1 + 1e-9)

    def cell(at: Column) -> list[Column]:
        lat, lon = F.radians(at["lat"]), F.radians(at["lon"])
        return [F.floor(x / width) for x in (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))]

    near = places.select("*", F.explode(F.array(*(
        F.struct(*((x + F.lit(step)).alias(name) for x, step, name in zip(cell(F.col("place_at")), steps, "xyz")))
        for steps in product((-1, 0, 1), repeat=3)))).alias("_cell"))
    own = points.select("*", F.struct(*(x.alias(name) for x, name in zip(cell(F.col("at")), "xyz"))).alias("_cell"))
    both = own.join(near, "_cell").drop("_cell").withColumn("km", km_between(F.col("at"), F.col("place_at")))
    return both.where(F.col("km") <= km)


def nearest_places(points: DataFrame, places: DataFrame, keys: list[str], first_km: float = 25.0) -> DataFrame:
    """The nearest place of every distinct point, however far: ``at``, ``km`` and
    the ``keys`` of the place, by which ties are broken. Points with no place
    nearby are searched again four times as far, until none is left. Without
    places there are no rows."""
    shared_dir(points.sparkSession)
    places = places.groupBy("place_at").agg(F.min(F.struct(*keys)).alias("place")).checkpoint()
    left, found, km = points.select("at").distinct().checkpoint(), None, first_km
    while True:
        best = pairs_within(left, places, km).groupBy("at").agg(F.min(F.struct("km", "place")).alias("best")).checkpoint()
        found = best if found is None else found.unionByName(best)
        left = left.join(best, "at", "left_anti").checkpoint()
        if km >= pi * EARTH_KM or left.isEmpty():
            return found.select("at", "best.km", "best.place.*")
        km *= 4


def places_in_reach(points: DataFrame, places: DataFrame, key: str, km: float) -> DataFrame:
    """Per ``key`` of ``places``, how many of ``points`` (one row each) lie within
    ``km`` of any of its positions: ``key`` and ``reached``, 0 included. Points at
    one position are counted before they are joined."""
    at_once = points.groupBy("at").agg(F.count(F.lit(1)).alias("n"))
    places = places.select(key, "place_at").distinct()
    reached = pairs_within(at_once, places, km).select(key, "at", "n").distinct().groupBy(key).agg(F.sum("n").alias("reached"))
    return places.select(key).distinct().join(reached, key, "left").select(key, F.coalesce("reached", F.lit(0)).alias("reached"))
