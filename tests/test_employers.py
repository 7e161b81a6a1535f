"""Employer resolution on built names (made up for the test)."""

from __future__ import annotations

from offerflow.operators import employers


def test_spellings_resolve_to_one_employer(spark):
    ft = spark.createDataFrame([("ACME SAS",), ("Acme",), ("ACME S.A.S.",), (None,), ("SAS",)], "entreprise string")
    az = spark.createDataFrame([("Acmé",), ("Acme",), ("Other Co",)], "company string")
    out = {(r["source"], r["company"]): (r["employer_key"], r["employer_name"], r["offers"], r["employer_offers"])
           for r in employers.resolve_employers(ft, az).collect()}
    assert out[("ft", "ACME SAS")][0] == out[("az", "Acmé")][0] == "acme"
    assert out[("ft", "Acme")][1] == "Acme" and out[("ft", "Acme")][3] == 5
    assert out[("ft", "SAS")][0] == "sas"
    assert out[("az", "Other Co")][0] == "other co"
