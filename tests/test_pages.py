"""Flattening landed pages: statuses, unreadable bodies, absent keys, copies."""

from __future__ import annotations

from offerflow.sources import pages as P
from tests.pagegen import az_offer, az_page, az_pages, ft_offer, ft_page, ft_pages


def test_ft_flatten_statuses_copies_and_quarantine(spark):
    offers = [ft_offer(i) for i in range(3)]
    rows = [ft_page(1, offers), ft_page(1, offers), ft_page(2, None, status=204),
            ft_page(3, None, status=200, body='{"resultats": [{"id": "X'),  # truncated body, made up for the test
            ft_page(4, [ft_offer(9)], status=206), ft_page(5, [ft_offer(10)], status=500)]
    pages = ft_pages(spark, rows)
    flat = P.ft_flatten(pages).collect()
    assert sorted((r["page_id"], r["entry_pos"]) for r in flat) == [(1, 0), (1, 1), (1, 2), (4, 0)]
    assert [r["page_id"] for r in P.ft_quarantine(pages).collect()] == [3]


def test_ft_flatten_absent_and_null_objects(spark):
    o1 = ft_offer(1)
    for k in ("entreprise", "salaire", "codeNAF", "description"):
        o1.pop(k)
    o2 = ft_offer(2, entreprise=None, salaire=None, lieuTravail={"commune": None}, intitule=None)
    flat = {r["offer_id"]: r for r in P.ft_flatten(ft_pages(spark, [ft_page(1, [o1, o2])])).collect()}
    a, b = flat["T000001"], flat["T000002"]
    assert a["entreprise"] is None and a["codeNaf"] is None and a["salaire"] == "None None None None"
    assert a["description"] == ""
    assert b["lieuTravail"] is None and b["intitule"] is None and b["salaire"] == "None None None None"
    assert flat["T000001"]["entry_pos"] == 0


def test_ft_text_is_kept_verbatim(spark):
    o = ft_offer(1, intitule="  Chef | \"cuisine\", \\   ", description="a\r\nb\nc")
    r = P.ft_flatten(ft_pages(spark, [ft_page(1, [o])])).first()
    assert r["intitule"] == "  Chef | \"cuisine\", \\   "
    assert r["description"] == "a\r b c"


def test_az_flatten_numbers_and_absent_objects(spark):
    o1 = az_offer(1)
    o1.pop("company")
    o1.pop("contract_type")
    o2 = az_offer(2, salary_max=40000, salary_min=30000.0, company=None)
    rows = [az_page(1, [o1, o2]), az_page(2, [], page=2), az_page(3, None, status=502, body="<html>")]
    flat = {r["offer_id"]: r for r in P.az_flatten(az_pages(spark, rows)).collect()}
    assert set(flat) == {"4000000001", "4000000002"}
    assert flat["4000000001"]["company"] is None and flat["4000000001"]["contract_type"] is None
    assert flat["4000000002"]["salary_max"] == "40000.0" and flat["4000000002"]["salary_min"] == "30000.0"
    assert flat["4000000001"]["salary_max"] == "40000.5"
