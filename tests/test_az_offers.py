"""AZ cleaning, postcode matching and AZ indicators on built rows."""

from __future__ import annotations

import datetime as dt

from offerflow import schemas
from offerflow.operators import az_offers, indicators, places


def _row(**kw):
    base = dict(title="Poste", company="ACME", location="Paris, Île-de-France", category="Emplois Vente",
                description="d", created="2026-01-09T23:30:00Z", salary_max="40000.0", salary_min="30000.0",
                contract_type="permanent", longitude="2.3", latitude="48.8")
    base.update(kw)
    return tuple(base[c] for c in schemas.AZ_OFFER_COLUMNS)


def _bronze(spark, rows):
    return spark.createDataFrame(rows, schemas.AZ_BRONZE)


def test_category_filter_and_label(spark):
    rows = [_row(category=c) for c in ["category", None, "emplois x", "Unknown"]]
    out = az_offers.clean(_bronze(spark, rows)).collect()
    assert [r["secteur"] for r in out] == ["Autres"]


def test_dedup_before_cleaning_keeps_coordinate_variants(spark):
    rows = [_row(), _row(), _row(longitude="2.31")]
    assert az_offers.clean(_bronze(spark, rows)).count() == 2


def test_contract_filter_and_types(spark):
    rows = [_row(contract_type=None, salary_max="n/a", created="n/a"), _row(contract_type="other"),
            _row(contract_type="contract", title="b")]
    out = sorted(az_offers.clean(_bronze(spark, rows)).collect(), key=lambda r: r["type_contrat"])
    assert [r["type_contrat"] for r in out] == ["CDD", "non communiqué"]
    assert out[1]["salaire_max"] is None and out[1]["date_creation"] is None
    assert out[0]["date_creation"] == dt.date(2026, 1, 9)


def _pairs(spark):
    gaz = spark.createDataFrame(
        [("ST ETIENNE", "42000"), ("ST ETIENNE", "42000"), ("ST ETIENNE", "42100"), ("L HAY LES ROSES", "94240"),
         ("BOURG EN BRESSE", "01000"), ("PARIS 01", "75001")],
        "nom_de_la_commune string, code_postal string")
    return places.gazetteer_pairs(gaz, spark)


def test_gazetteer_pairs(spark):
    got = sorted(tuple(r) for r in _pairs(spark).collect())
    assert got.count(("paris", "75000")) == 1 and ("st etienne", "42000") in got
    assert len(got) == 8


def test_postcode_join_repeats_and_drops(spark):
    rows = [_row(location="Saint-Étienne, Loire", title="a"), _row(location="France", title="b"),
            _row(location="Bourg-en-Bresse", title="c"), _row(location=None, title="d")]
    out = places.publish_rows(az_offers.clean(_bronze(spark, rows)), _pairs(spark)).collect()
    by_title = sorted((r["titre"], r["code_postal"]) for r in out)
    assert by_title == [("a", 42000), ("a", 42100), ("c", 1000)]
    lost = {r["commune"]: r["nombre_offres"] for r in
            places.unmatched_places(az_offers.clean(_bronze(spark, rows)), _pairs(spark)).collect()}
    assert lost == {"france": 1, None: 1}


def _offres(spark, rows):
    return spark.createDataFrame(
        [(f"t{i}", "d", s, "e", 75000, "CDI", None, m, None) for i, (s, m) in enumerate(rows)],
        "titre string, description string, secteur string, entreprise string, code_postal int, "
        "type_contrat string, salaire_min float, salaire_max float, date_creation date")


def test_sector_ids_follow_french_order(spark):
    offres = _offres(spark, [("Vente", 1.0), ("Éducation", 2.0), ("BTP", 3.0), ("Commercial", 1.0),
                             ("Hôtellerie", 1.0)])
    got = {r["secteur"]: r["secteur_id"] for r in indicators.sector_list(offres).collect()}
    assert got == {"BTP": 0, "Commercial": 1, "Éducation": 2, "Hôtellerie": 3, "Vente": 4}
    assert indicators.offers_by_sector_id(offres, 5).count() == 0
    assert indicators.offers_by_sector_id(offres, -1).count() == 0
    assert [r["secteur"] for r in indicators.offers_by_sector_id(offres, 2).collect()] == ["Éducation"]


def test_sector_with_apostrophe_is_literal(spark):
    offres = _offres(spark, [("Saisonniers et Emplois d'été", 1.0)])
    assert indicators.offers_by_sector_id(offres, 0).count() == 1


def test_max_salary_nulls_first(spark):
    offres = _offres(spark, [("A", 10.0), ("B", None), ("C", 30.0), ("A", 50.0)])
    out = [(r["rank"], r["secteur"], r["salaire_max"]) for r in indicators.max_salary_per_sector(offres).orderBy("rank").collect()]
    assert out == [(1, "B", None), (2, "A", 50.0), (3, "C", 30.0)]


def test_offer_count_zero_on_empty(spark):
    assert indicators.offer_count(_offres(spark, []).limit(0)).first()["nombre_offres"] == 0


def test_offers_per_sector_sums_to_count(spark):
    offres = _offres(spark, [("A", 1.0), ("B", 1.0), ("A", 2.0)])
    per = indicators.offers_per_sector(offres).collect()
    assert sum(r["nombre_offres"] for r in per) == indicators.offer_count(offres).first()[0]
    assert [(r["rank"], r["secteur"]) for r in sorted(per, key=lambda r: r["rank"])] == [(1, "A"), (2, "B")]
