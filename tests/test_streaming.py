"""Streaming ingestion: any batch split, restarts, late and redelivered pages."""

from __future__ import annotations

import datetime as dt
import os

from offerflow.sources import pages as P
from offerflow.streaming import ingest
from tests.pagegen import az_offer, az_page, az_pages, ft_offer, ft_page, ft_pages


def _land(df, folder, name):
    """Adds one landed file of pages to the landing folder."""
    df.coalesce(1).write.mode("append").parquet(folder)


def _sorted(rows):
    return sorted((tuple(r) for r in rows), key=repr)


def test_ft_stream_ingest_survives_restart_and_redelivery(spark, scratch):
    landing = os.path.join(scratch, "landing")
    p1 = ft_page(1, [ft_offer(i) for i in range(3)])
    p2 = ft_page(2, [ft_offer(10)], run_date="2026-03-01", fetched_at=dt.datetime(2026, 3, 5, 1))  # late page
    p3 = ft_page(3, None, body="{broken")  # unreadable body, made up for the test
    p4 = ft_page(4, [ft_offer(20), ft_offer(21)], run_date="2026-03-03")
    _land(ft_pages(spark, [p1]), landing, "a")
    _land(ft_pages(spark, [p2, p3]), landing, "b")
    out = os.path.join(scratch, "out")

    def run():
        s = ingest.page_stream(spark, landing, "ft", files_per_batch=1)
        ingest.run_until_idle(ingest.ingest_pages(s, "ft", f"{out}/bronze", f"{out}/q", f"{out}/ck"))

    run()
    _land(ft_pages(spark, [p1, p4]), landing, "c")  # page 1 delivered again
    run()
    got = ingest.read_bronze(spark, f"{out}/bronze", "ft").collect()
    want = P.ft_flatten(ft_pages(spark, [p1, p2, p3, p4])).collect()
    assert _sorted(got) == _sorted(want)
    assert [r["page_id"] for r in spark.read.parquet(f"{out}/q").collect()] == [3]


def test_az_running_counts_and_first_sightings(spark, scratch):
    landing = os.path.join(scratch, "landing")
    a = az_page(1, [az_offer(1), az_offer(2)], fetched_at=dt.datetime(2026, 3, 2, 8))
    b = az_page(2, [az_offer(1, title="later title")], fetched_at=dt.datetime(2026, 3, 2, 9))
    early = az_page(3, [az_offer(2, title="earliest")], run_date="2026-03-01", fetched_at=dt.datetime(2026, 3, 1, 5))
    _land(az_pages(spark, [a, b]), landing, "a")
    out = os.path.join(scratch, "out")

    def run():
        s = ingest.page_stream(spark, landing, "az", files_per_batch=1)
        ingest.run_until_idle([ingest.offers_per_category(s, f"{out}/cat", f"{out}/ck1"),
                               ingest.first_sightings(s, f"{out}/first", f"{out}/ck2")])

    run()
    _land(az_pages(spark, [early, a]), landing, "b")  # late first sighting and a redelivery
    run()
    counts = {(str(r["run_date"]), r["category"]): r["offers"]
              for r in ingest.read_offers_per_category(spark, f"{out}/cat").collect()}
    assert counts == {("2026-03-02", "Emplois Vente"): 2, ("2026-03-01", "Emplois Vente"): 1}
    first = {r["offer_id"]: (r["page_id"], r["title"]) for r in ingest.read_first_sightings(spark, f"{out}/first").collect()}
    assert first == {"4000000001": (1, "Annonce 1"), "4000000002": (3, "earliest")}
