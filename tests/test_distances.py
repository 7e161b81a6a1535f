"""Places near points, against a comparison of all pairs."""

import random
from math import asin, cos, radians, sin, sqrt

import pytest
from pyspark.sql import functions as F

from offerflow.operators import distances, salaries


def km(p, q):
    a, b = map(radians, (p[0], q[0]))
    return 2 * 6371 * asin(sqrt(min(1, sin((b - a) / 2) ** 2 + cos(a) * cos(b) * sin(radians(q[1] - p[1]) / 2) ** 2)))


@pytest.fixture(scope="module")
def globe():
    """Points everywhere, at the poles, where longitudes wrap, and crowded ones."""
    rng = random.Random(7)
    anywhere = lambda: (rng.uniform(-90, 90), rng.uniform(-180, 180))
    crowded = [(48 + rng.random(), 2 + rng.random()) for _ in range(60)]
    points = [anywhere() for _ in range(60)] + crowded[:30] + [(90.0, 0.0), (-90.0, 5.0), (10.0, 180.0), (48.5, 2.5), (48.5, 2.5)]
    return points, crowded + [anywhere() for _ in range(20)] + [(89.9, 170.0), (10.0, -179.9)]


POINT = "at struct<lat: double, lon: double>"


def test_nearest_places(spark, globe):
    points, places = globe
    # Two codes share every place; the smaller one is named.
    codes = spark.createDataFrame([(f"{k:03}{end}", p) for k, p in enumerate(places) for end in "ba"], "code string, place_" + POINT)
    found = distances.nearest_places(spark.createDataFrame([(p,) for p in points], POINT), codes, ["code"]).collect()
    assert len(found) == len(set(points))
    for row in found:
        best = min(range(len(places)), key=lambda k: km(row["at"], places[k]))
        assert row["code"] == f"{best:03}a" and row["km"] == pytest.approx(km(row["at"], places[best]), abs=1e-6)
    assert distances.nearest_places(spark.createDataFrame([(points[0],)], POINT), codes.limit(0), ["code"]).count() == 0


@pytest.mark.parametrize("reach", [30.0, 3000.0])
def test_places_in_reach(spark, globe, reach):
    points, places = globe
    of_code = {f"c{k % 25}": [p for j, p in enumerate(places) if j % 25 == k % 25] for k in range(len(places))}
    table = spark.createDataFrame([(code, p) for code, found in of_code.items() for p in found + found[:1]], "code string, place_" + POINT)
    found = distances.places_in_reach(spark.createDataFrame([(p,) for p in points], POINT), table, "code", reach)
    assert {row.code: row.reached for row in found.collect()} == {
        code: sum(any(km(p, q) <= reach for q in found) for p in points) for code, found in of_code.items()}


def test_written_positions(spark):
    texts = ["48.5, 2.25", "48.5,-2", " 1e1 , 2 ", "91, 2", "48.5", "a, b", "", None, "1, 2, 3", "nan, 2"]
    found = spark.createDataFrame([(k, text) for k, text in enumerate(texts)], "k int, text string").select("k", distances.written_position(F.col("text")).alias("at"))
    assert [row["at"] and tuple(row["at"]) for row in found.orderBy("k").collect()] == [(48.5, 2.25), (48.5, -2.0), (10.0, 2.0)] + [None] * 7


@pytest.mark.parametrize("text, expected", [
    ("Mensuel de 2000.50 Euros à 2500 Euros sur 13 mois None", ("Mensuel", 2000.5, 2500, 26006.5, 32500)),
    ("Annuel de 24000 Euros sur 12.0 mois", ("Annuel", 2000, 2000, 24000, 24000)),
    ("Annuel de 24000 Euros à 12000 Euros sur 0 mois", ("Annuel", 2000, 1000, 24000, 12000)),
    ("Horaire de 12 Euros sur 13 mois", ("Horaire", 1820, 1820, 21840, 21840)),
    ("mensuel de 2000 Euros", (None,) * 5), ("Mensuel de 2000,5 Euros", (None,) * 5), (None, (None,) * 5)])
def test_salary_amounts(spark, text, expected):
    found = spark.createDataFrame([(text,)], "text string").select(salaries.salary_amounts(F.col("text")).alias("x")).first()["x"]
    assert tuple(found) == tuple(x if isinstance(x, str) or x is None else pytest.approx(x) for x in expected)
