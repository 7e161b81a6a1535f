"""Employer names resolved across offers and sources.

Names are compared in a normal form: dots dropped (``S.A.S.`` is ``SAS``),
lower-cased, accents folded, punctuation turned into spaces, and French
legal-form words removed as whole words. Names with the same normal form
are one employer. Everything is an aggregation: names are first counted
per (source, name), combined map-side, so a very common employer costs one
partial count per task; the per-employer step only sees distinct names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerflow.functions import normal_form

# French legal-form words dropped from employer names, as whole words.
LEGAL_FORMS = ["sa", "sas", "sasu", "sarl", "eurl", "snc", "sci", "scop", "scp", "scic", "selarl", "sem", "gie",
               "ei", "eirl"]


def employer_key(name: F.Column) -> F.Column:
    """Normal form of an employer name used to resolve it."""
    n = normal_form(F.regexp_replace(name, r"\.", ""))
    pattern = r"\b(" + "|".join(LEGAL_FORMS) + r")\b"
    stripped = F.trim(F.regexp_replace(F.regexp_replace(n, pattern, " "), r"\s+", " "))
    return F.when(stripped != "", stripped).otherwise(n)


def resolve_employers(ft_flat_all: DataFrame, az_flat_all: DataFrame) -> DataFrame:
    """One row per (source, employer name as written) with the resolved
    employer: ``employer_key``, ``employer_name`` (the most frequent
    spelling, ties by code point), the entries carrying this spelling and
    the entries of the whole employer across both sources."""
    names = (ft_flat_all.select(F.lit("ft").alias("source"), F.col("entreprise").alias("company"))
             .unionByName(az_flat_all.select(F.lit("az").alias("source"), "company"))
             .where(F.col("company").isNotNull()))
    per_name = names.groupBy("source", "company").agg(F.count(F.lit(1)).alias("offers"))
    key = employer_key(F.col("company"))
    keyed = per_name.withColumn("employer_key", F.when(key == "", F.col("company")).otherwise(key))
    spelling = keyed.groupBy("employer_key", "company").agg(F.sum("offers").alias("n"))
    best = spelling.groupBy("employer_key").agg(
        F.min_by("company", F.struct((-F.col("n")).alias("neg"), F.col("company"))).alias("employer_name"),
        F.sum("n").cast("long").alias("employer_offers"))
    return keyed.join(best, "employer_key").select("source", "company", "employer_key", "employer_name",
                                                   "offers", "employer_offers")

