"""Collecting pages through a fake transport: paging, retries, failures."""

from __future__ import annotations

import datetime as dt
import json

from offerflow.sources import fetch
from offerflow.sources import pages as P

DAY = dt.date(2026, 3, 2)


class FakeFT:
    """Made-up FT search responses: each occupation code has a fixed number
    of results; 'BAD00' always fails with 500, 'NONE0' has none, 'BIG00'
    never ends."""

    totals = {"A0001": 320, "NONE0": 0, "BIG00": 10_000}

    def __call__(self, req):
        rome = req["rome_code"]
        if rome == "BAD00":
            return 500, {}, None
        start, end = map(int, req["range"].split("-"))
        total = self.totals[rome]
        if total == 0:
            return 204, {}, None
        if start >= 3150:
            return 400, {}, None
        n = max(0, min(end, total - 1) - start + 1)
        body = json.dumps({"resultats": [{"id": f"{rome}-{start + i}"} for i in range(n)]})
        status = 206 if start + n < total else 200
        return status, {"Content-Range": f"offres {start}-{start + n - 1}/{total}"}, body


def test_ft_paging_stops_and_caps(spark):
    grid = spark.createDataFrame([(r, "CDI") for r in ["A0001", "NONE0", "BAD00", "BIG00"]],
                                 "rome_code string, contract_code string")
    landed = fetch.ft_fetch_pages(grid, FakeFT(), DAY, partitions=2, pause_s=0)
    flat = P.ft_flatten(landed)
    per = {r["rome_code"]: r["n"] for r in
           landed.join(flat.select("page_id", "offer_id"), "page_id").groupBy("rome_code").count()
           .withColumnRenamed("count", "n").collect()}
    assert per == {"A0001": 320, "BIG00": 3150}
    statuses = {r["rome_code"]: sorted(set(r["s"])) for r in
                landed.groupBy("rome_code").agg({"status": "collect_list"}).withColumnRenamed(
                    "collect_list(status)", "s").collect()}
    assert statuses["NONE0"] == [204]
    assert statuses["BAD00"] == [500]
    from offerflow.operators import reports
    outcome = {r["rome_code"]: r["outcome"] for r in reports.ft_search_outcome(landed).collect()}
    assert outcome == {"A0001": "complete", "NONE0": "empty", "BAD00": "failed", "BIG00": "capped"}


class FakeAZ:
    """Made-up AZ responses: 'flaky' fails twice on page 1 then works;
    'down' always fails; each category has two full pages then an empty one."""

    def __init__(self):
        self.calls = {}

    def __call__(self, req):
        tag, page = req["category"], req["page"]
        k = (tag, page)
        self.calls[k] = self.calls.get(k, 0) + 1
        if tag == "down" or (tag == "flaky" and page == 1 and self.calls[k] <= 2):
            return 503, {}, "<html>busy</html>"
        results = [] if page > 2 else [{"id": f"{tag}{page}{i}", "category": {"label": "Emplois X"}} for i in range(50)]
        return 200, {}, json.dumps({"count": 100, "results": results})


def test_az_retries_and_failed_category(spark):
    cats = spark.createDataFrame([("flaky",), ("down",), ("ok",)], "tag string")
    landed = fetch.az_fetch_pages(cats.coalesce(1), FakeAZ(), DAY, partitions=1, max_tries=11, pause_s=0).cache()
    flat = P.az_flatten(landed)
    assert flat.count() == 200 and flat.select("offer_id").distinct().count() == 200
    from offerflow.operators import reports
    out = {r["category_tag"]: (r["outcome"], r["failed_attempts"]) for r in reports.az_search_outcome(landed).collect()}
    assert out["down"] == ("failed", 11)
    assert out["flaky"] == ("complete", 2) and out["ok"] == ("complete", 0)


def test_request_grid_law(spark):
    rome = spark.createDataFrame([(0, "A1", "a"), (1, "B2", "b"), (2, None, "c")], "list_pos int, code string, libelle string")
    con = spark.createDataFrame([(0, "CDI", "x"), (1, "CDD", "y")], "list_pos int, code string, libelle string")
    assert fetch.request_grid(rome, con).count() == 4


def test_code_list_fetch(spark):
    def transport(req):
        return 200, {}, json.dumps([{"code": "01053", "libelle": "BOURG", "codePostal": "01000",
                                     "codeDepartement": "01"}, {"code": "2A004", "libelle": "AJACCIO"}])
    rows = fetch.fetch_code_list(spark, transport, "communes").orderBy("list_pos").collect()
    assert [(r["list_pos"], r["code"], r["code_postal"]) for r in rows] == [(0, "01053", "01000"), (1, "2A004", None)]


def test_category_list_fetch(spark):
    def transport(req):
        return 200, {}, json.dumps({"results": [{"tag": "it", "label": "Emplois Informatique"},
                                                {"tag": "unknown", "label": "Unknown"}]})
    assert sorted(tuple(r) for r in fetch.fetch_categories(spark, transport).collect()) == [
        ("it", "Emplois Informatique"), ("unknown", "Unknown")]


def test_gazetteer_csv_keeps_leading_zeros(spark, scratch):
    import os
    from offerflow.sources import files
    path = os.path.join(scratch, "gaz.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("Code_commune_INSEE;Nom_de_la_commune;Code_postal;Libellé_d_acheminement;Ligne_5;coordonnees_gps\n")
        fh.write("01053;BOURG EN BRESSE;01000;BOURG EN BRESSE;;46.2, 5.2\n")
    r = files.read_gazetteer_csv(spark, path).first()
    assert (r["nom_de_la_commune"], r["code_postal"], r["ligne_5"]) == ("BOURG EN BRESSE", "01000", None)


def test_ft_short_page_ends_the_search(spark):
    def transport(req):
        start, end = map(int, req["range"].split("-"))
        n = 150 if start == 0 else 20  # made-up server that stops early
        body = json.dumps({"resultats": [{"id": f"S-{start + i}"} for i in range(n)]})
        return 206, {"Content-Range": f"offres {start}-{start + n - 1}/1000"}, body
    grid = spark.createDataFrame([("S0001", "CDI")], "rome_code string, contract_code string")
    landed = fetch.ft_fetch_pages(grid, transport, DAY, partitions=1, pause_s=0)
    assert landed.count() == 2 and P.ft_flatten(landed).count() == 170
