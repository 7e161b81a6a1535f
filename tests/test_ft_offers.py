"""FT cleaning, validation, publication and indicators on built rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from offerflow import schemas
from offerflow.operators import dimensions, ft_offers, indicators

COLS = schemas.FT_OFFER_COLUMNS


def _bronze(spark, rows):
    return spark.createDataFrame(rows, schemas.FT_BRONZE)


def _row(**kw):
    base = dict(romeCode="M1811", codeNaf="62.02A", typeContrat="CDI", lieuTravail="75056",
                intitule="Data Engineer", entreprise="ACME", dateCreation="2026-01-02T10:00:00.000Z",
                salaire="Annuel None None None", description="texte")
    base.update(kw)
    return tuple(base[c] for c in COLS)


def test_defaults_come_after_dedup(spark):
    rows = [_row(entreprise=None), _row(entreprise="NoName"), _row(entreprise="NoName"), _row(entreprise="")]
    out = ft_offers.silver(_bronze(spark, rows)).collect()
    # null and '' are one value; 'NoName' another: two rows, identical after the default
    assert len(out) == 2
    assert {r["entreprise"] for r in out} == {"NoName"}


def test_defaults_fill_four_columns(spark):
    out = ft_offers.silver(_bronze(spark, [_row(salaire=None, lieuTravail=None, codeNaf=None, entreprise=None)])).first()
    assert (out["salaire"], out["lieuTravail"], out["codeNaf"], out["entreprise"]) == ("39800", "00000", "00.00X", "NoName")


def test_silver_keeps_odd_codes_as_text(spark):
    out = ft_offers.silver(_bronze(spark, [_row(lieuTravail="01053"), _row(lieuTravail="2A004", entreprise="NA")])).collect()
    assert sorted(r["lieuTravail"] for r in out) == ["01053", "2A004"]


def test_violations(spark):
    rows = [_row(intitule="x" * 501), _row(dateCreation="n/a"), _row(intitule="y" * 500 + "   "), _row()]
    staged = ft_offers.as_offre_columns(_bronze(spark, rows))
    rej = ft_offers.rejects(staged).collect()
    assert sorted(tuple(r["violations"]) for r in rej) == [("date_creation",), ("intitule",)]
    pub = ft_offers.to_offre(ft_offers.valid_rows(staged)).collect()
    assert len(pub) == 2 and max(len(r["intitule"]) for r in pub) == 500
    assert len({r["id_offre"] for r in pub}) == 2


def test_semi_join_and_orphans(spark):
    communes = spark.createDataFrame([("75056", 75000, "Paris", "75")],
                                     "code_commune string, code_postal int, libelle string, code_departement string")
    rows = [_row(lieuTravail="75056"), _row(lieuTravail="99999", intitule="a"), _row(lieuTravail="99999", intitule="b"),
            _row(lieuTravail=None, intitule="c")]
    staged = ft_offers.as_offre_columns(_bronze(spark, rows))
    valid = ft_offers.valid_rows(staged)
    assert ft_offers.known_commune_rows(valid, communes).count() == 1
    assert [r[0] for r in ft_offers.orphan_communes(valid, communes).collect()] == ["99999"]


def test_commune_dimension_first_insert_wins(spark):
    lst = spark.createDataFrame(
        [(0, "75056", "PARIS API", "75001", "75"), (1, "12345", "FIRST", "12000", "12"),
         (2, "12345", "SECOND", "12001", "12"), (3, None, "NULL CODE", "1", "00"), (4, "2A004", "AJACCIO", "x", "2A")],
        "list_pos int, code string, libelle string, code_postal string, code_departement string")
    dim = {r["code_commune"]: r for r in dimensions.commune_dimension(lst, dimensions.commune_seeds(spark)).collect()}
    assert dim["75056"]["libelle"] == "Paris" and dim["75056"]["code_postal"] == 75000
    assert dim["12345"]["libelle"] == "FIRST"
    assert dim["01039"]["code_postal"] == 1350
    assert dim["2A004"]["code_postal"] is None
    assert None not in dim and len(dim) == 12


def test_commune_export_numbers_rows(spark):
    lst = spark.createDataFrame([(5, "A", "a", "1", "1"), (2, "B", "b", "2", "2"), (9, "A", "c", "3", "3")],
                                "list_pos int, code string, libelle string, code_postal string, code_departement string")
    out = dimensions.commune_export(lst, dimensions.commune_seeds(spark), 10).orderBy("row_pos").collect()
    assert [r["row_pos"] for r in out] == list(range(13))
    assert [r["code_commune"] for r in out[10:]] == ["B", "A", "A"]
    assert out[8]["code_postal"] == "1350"


def _offre(spark, communes_counts):
    rows = []
    i = 0
    for code, n in communes_counts:
        for _ in range(n):
            rows.append((i, "M1811", "62.02A", "CDI", code, "t", "c", None, "s", "d"))
            i += 1
    return spark.createDataFrame(rows, schemas.OFFRE)


def test_top_cities_ties_by_code(spark):
    codes = [f"{c:05d}" for c in range(11, 0, -1)]
    offre = _offre(spark, [(c, 3) for c in codes])
    communes = spark.createDataFrame([(c, 0, f"V{c}", "00") for c in codes],
                                     "code_commune string, code_postal int, libelle string, code_departement string")
    out = indicators.top_cities(offre, communes).collect()
    assert [r["code_commune"] for r in out] == sorted(codes)[:10]
    assert [r["rank"] for r in out] == list(range(1, 11))


def test_top_cities_per_job_equals_single_job(spark):
    offre = _offre(spark, [("00001", 2), ("00002", 5)]).withColumn(
        "code_rome", F.when(F.col("id_offre") % 2 == 0, "A0001").otherwise("B0002"))
    communes = spark.createDataFrame([("00001", 0, "X", "00"), ("00002", 0, "Y", "00")],
                                     "code_commune string, code_postal int, libelle string, code_departement string")
    per = indicators.top_cities_per_job(offre, communes)
    for code in ("A0001", "B0002"):
        a = [tuple(r)[1:] for r in per.where(F.col("code_rome") == code).orderBy("rank").collect()]
        b = [tuple(r) for r in indicators.top_cities_for_job(offre, communes, code).orderBy("rank").collect()]
        assert a == b


def test_contract_mix_parts_sum_to_one(spark):
    offre = _offre(spark, [("00001", 7)]).withColumn(
        "code_contrat", F.when(F.col("id_offre") < 3, "CDD").otherwise(F.lit(None)))
    parts = indicators.contract_mix_per_sector(offre).collect()
    assert abs(sum(r["part"] for r in parts) - 1) < 1e-9 and len(parts) == 2


def test_keyword_selection_on_offre(spark):
    rows = [(1, "X0000", None, None, "1", "INGÉNIEUR DATA", None, None, None, None),
            (2, "X0000", None, None, "1", "ingenieur data", None, None, None, None),
            (3, "M1811", None, None, "1", None, None, None, None, None),
            (4, "X0000", None, None, "1", None, None, None, None, "Big data engineering team")]
    offre = spark.createDataFrame(rows, schemas.OFFRE)
    assert sorted(r["id_offre"] for r in indicators.keyword_offers(offre).collect()) == [1, 3, 4]


def test_job_filter_is_literal(spark):
    rows = [(1, "O'RE1", None, None, "00001", None, None, None, None, None)]
    offre = spark.createDataFrame(rows, schemas.OFFRE)
    communes = spark.createDataFrame([("00001", 0, "X", "00")],
                                     "code_commune string, code_postal int, libelle string, code_departement string")
    assert indicators.top_cities_for_job(offre, communes, "O'RE1").count() == 1
    assert indicators.top_cities_for_job(offre, communes, "o're1").count() == 0
