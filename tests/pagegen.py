"""Builds landed page rows for tests. All offers here are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

from offerflow import schemas


def ft_offer(i: int, **kw) -> dict:
    o = {"id": f"T{i:06d}", "intitule": f"Poste {i}", "description": f"Texte {i}\nligne",
         "dateCreation": "2026-03-01T10:00:00.000Z", "lieuTravail": {"commune": f"{i % 7:05d}"},
         "romeCode": "M1811", "typeContrat": "CDI", "entreprise": {"nom": f"Ent {i % 3}"},
         "salaire": {"libelle": "Annuel", "commentaire": "c"}, "codeNAF": "62.02A"}
    o.update(kw)
    return o


def ft_page(page_id: int, offers: list[dict] | None, run_date="2026-03-02", status=200, start=0,
            body: str | None = None, rome="M1811", contract="CDI", fetched_at=None) -> tuple:
    if body is None and offers is not None:
        body = json.dumps({"resultats": offers, "filtresPossibles": []}, ensure_ascii=False)
    n = len(offers or [])
    return (page_id, dt.date.fromisoformat(run_date), rome, contract, start, start + 149, 1, status,
            f"offres {start}-{start + max(n, 1) - 1}/{start + n}", fetched_at or dt.datetime(2026, 3, 2, 6), body)


def az_offer(i: int, **kw) -> dict:
    o = {"id": str(4_000_000_000 + i), "title": f"Annonce {i}", "company": {"display_name": f"Soc {i % 4}"},
         "location": {"display_name": "Paris, Île-de-France"}, "category": {"label": "Emplois Vente"},
         "description": f"Desc {i}", "created": "2026-03-01T10:00:00Z", "salary_min": 30000,
         "salary_max": 40000.5, "contract_type": "permanent", "latitude": 48.85, "longitude": 2.35}
    o.update(kw)
    return o


def az_page(page_id: int, offers: list[dict] | None, run_date="2026-03-02", status=200, page=1, tag="vente",
            body: str | None = None, fetched_at=None) -> tuple:
    if body is None and offers is not None:
        body = json.dumps({"__CLASS__": "x", "count": len(offers), "results": offers}, ensure_ascii=False)
    return (page_id, dt.date.fromisoformat(run_date), tag, page, 1, status,
            fetched_at or dt.datetime(2026, 3, 2, 6), body)


def ft_pages(spark, rows):
    return spark.createDataFrame(rows, schemas.FT_SEARCH_PAGES)


def az_pages(spark, rows):
    return spark.createDataFrame(rows, schemas.AZ_SEARCH_PAGES)
