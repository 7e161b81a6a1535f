"""Column expressions on small built rows, odd values included."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql import types as T

from offerflow import functions as fx


def _one(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_place_key_rules(spark):
    got = _one(spark, ["Saint-Étienne, Loire", "Sainte-Maxime", "Toussaint", "Paris , France", None,
                       "L’Haÿ-les-Roses, Val-de-Marne", "Vandœuvre-lès-Nancy, Nancy", "L'Isle-Adam",
                       "Bourg-en-Bresse"], fx.place_key)
    assert got == ["st etienne", "ste maxime", "tousst", "paris ", None, "l'hay les roses",
                   "vandoeuvre les nancy", "l isle adam", "bourg en bresse"]


def test_accent_fold_keeps_other_scripts(spark):
    assert _one(spark, ["Ærø Straße", "Łódź", "Δ"], fx.accent_fold) == ["AEro Strasse", "Lodz", "Δ"]


def test_salary_text_writes_none_for_missing_parts(spark):
    schema = "s struct<libelle:string, commentaire:string, complement1:string, complement2:string>"
    df = spark.createDataFrame([(None,), (("Annuel", None, "x", None),)], schema)
    got = [r[0] for r in df.select(fx.salary_text(F.col("s"))).collect()]
    assert got == ["None None None None", "Annuel None x None"]


def test_description_clean(spark):
    assert _one(spark, [None, "a\nb\r\nc", "x\ry"], fx.description_clean) == ["", "a b\r c", "x\ry"]


def test_leading_date_has_no_time_zone_shift(spark):
    spark.conf.set("spark.sql.session.timeZone", "Europe/Paris")
    try:
        got = _one(spark, ["2025-01-09T23:30:00Z", "n/a", "2026-02-30", "2026-5-06", None, "2026-01-02"],
                   fx.leading_date)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == [dt.date(2025, 1, 9), None, None, None, None, dt.date(2026, 1, 2)]


def test_iso_date_text(spark):
    got = _one(spark, ["2026-01-02", "2026-01-02T10:00", "2026-01-02 10:00", "n/a"], fx.is_iso_date_text)
    assert got == [True, True, False, False]


def test_numeric_casts_give_null_on_bad_text(spark):
    spark.conf.set("spark.sql.ansi.enabled", "true")
    try:
        assert _one(spark, ["30000.5", "n/a", None], fx.to_float) == [30000.5, None, None]
        assert _one(spark, ["01000", "x"], fx.to_int) == [1000, None]
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")


def test_number_text_is_canonical(spark):
    assert _one(spark, ["30000", "30000.0", "3e4", "abc"], fx.number_text) == ["30000.0", "30000.0", "30000.0", "abc"]


def test_keyword_match_ignores_case_not_accents(spark):
    got = _one(spark, ["INGÉNIEUR DATA", "ingenieur data", "Senior Data Engineering", None],
               lambda c: fx.contains_any_ci(c, ["data engineer", "ingénieur data"]))
    assert got == [True, False, True, False]


def test_sector_label_and_contract_recode(spark):
    assert _one(spark, ["Emplois Vente", "Unknown", "Emplois Emplois IT"], fx.sector_label) == \
        ["Vente", "Autres", "IT"]
    assert _one(spark, ["permanent", "contract", None], lambda c: fx.contract_recode(c, "non communiqué")) == \
        ["CDI", "CDD", "non communiqué"]


def test_utc_date_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    try:
        df = spark.createDataFrame([(dt.datetime(2026, 1, 1, 23, 30),)], T.StructType([T.StructField("t", T.TimestampNTZType())]))
        got = df.select(fx.utc_date(F.col("t").cast("timestamp"))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert isinstance(got, dt.date)
