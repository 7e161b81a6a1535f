"""Labour-market indicators over the published offer tables.

Counting queries aggregate the fact table first, by its own key, and only
then join the (small, provider-bounded) dimension for the label: the join
sees one row per code instead of one per offer, and the shuffle carries only
partial counts. Top-k cuts run as ``orderBy().limit(k)`` on aggregated rows
(``TakeOrderedAndProject``); ranking windows only ever see aggregated rows.
Ties are broken by ascending code or label, in code-point order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offerflow.operators.ft_offers import is_data_engineering


def _top_k(counts: DataFrame, order: list[Column], k: int) -> DataFrame:
    """First ``k`` rows of aggregated ``counts`` in ``order``, with ``rank``
    1..k. The window runs over at most ``k`` rows."""
    top = counts.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def _count_by(offers: DataFrame, key: str) -> DataFrame:
    return offers.groupBy(key).agg(F.count(F.lit(1)).alias("nombre_offres"))


# ------------------------------------------------------------------ FT

def top_sectors(offre: DataFrame, secteur: DataFrame, k: int = 5) -> DataFrame:
    """Industries with the most offers: (rank, code_naf, secteur,
    nombre_offres). Offers whose code is not in the dimension drop; the
    sentinel industry counts like any other."""
    counts = _count_by(offre, "code_naf").join(secteur, "code_naf")
    ranked = _top_k(counts, [F.desc("nombre_offres"), F.asc("code_naf"), F.asc("libelle")], k)
    return ranked.select("rank", "code_naf", F.col("libelle").alias("secteur"), "nombre_offres")


def top_jobs(offre: DataFrame, metier: DataFrame, k: int = 10) -> DataFrame:
    """Occupations with the most offers: (rank, code_rome, metier,
    nombre_offres)."""
    counts = _count_by(offre, "code_rome").join(metier, "code_rome")
    ranked = _top_k(counts, [F.desc("nombre_offres"), F.asc("code_rome"), F.asc("libelle")], k)
    return ranked.select("rank", "code_rome", F.col("libelle").alias("metier"), "nombre_offres")


def top_cities(offre: DataFrame, commune: DataFrame, k: int = 10) -> DataFrame:
    """Communes with the most offers, grouped by code so that communes
    sharing a name stay apart: (rank, code_commune, ville, nombre_offres)."""
    counts = _count_by(offre, "code_commune").join(commune.select("code_commune", "libelle"), "code_commune")
    ranked = _top_k(counts, [F.desc("nombre_offres"), F.asc("code_commune")], k)
    return ranked.select("rank", "code_commune", F.col("libelle").alias("ville"), "nombre_offres")


def keyword_offers(offre: DataFrame, keywords: list[str] | None = None,
                   rome_codes: list[str] | None = None) -> DataFrame:
    """Offers of the data-engineering selection, all columns."""
    return offre.where(is_data_engineering(keywords, rome_codes))


def top_cities_for_keywords(offre: DataFrame, commune: DataFrame, k: int = 10,
                            keywords: list[str] | None = None,
                            rome_codes: list[str] | None = None) -> DataFrame:
    """``top_cities`` over the data-engineering offers."""
    return top_cities(keyword_offers(offre, keywords, rome_codes), commune, k)


def top_cities_for_job(offre: DataFrame, commune: DataFrame, code_rome: str, k: int = 10) -> DataFrame:
    """``top_cities`` over the offers of one occupation code, compared as a
    literal (no quoting issue, case and spaces significant)."""
    return top_cities(offre.where(F.col("code_rome") == F.lit(code_rome)), commune, k)


def top_cities_per_job(offre: DataFrame, commune: DataFrame, k: int = 10) -> DataFrame:
    """For every occupation, its ``k`` communes with the most offers:
    (code_rome, rank, code_commune, ville, nombre_offres).

    Counts per (occupation, commune) are aggregated first; the ranking
    window then sees at most one row per pair, so a hot occupation costs one
    row per commune, not one per offer."""
    pairs = (offre.groupBy("code_rome", "code_commune").agg(F.count(F.lit(1)).alias("nombre_offres"))
             .join(commune.select("code_commune", "libelle"), "code_commune"))
    w = Window.partitionBy("code_rome").orderBy(F.desc("nombre_offres"), F.asc("code_commune"))
    ranked = pairs.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
    return ranked.select("code_rome", "rank", "code_commune", F.col("libelle").alias("ville"), "nombre_offres")


def offers_per_department(offre: DataFrame, commune: DataFrame) -> DataFrame:
    """Offers per department of the matched commune."""
    per_code = _count_by(offre, "code_commune").join(commune.select("code_commune", "code_departement"),
                                                     "code_commune")
    return per_code.groupBy("code_departement").agg(F.sum("nombre_offres").cast("long").alias("nombre_offres"))


def contract_mix_per_sector(offre: DataFrame) -> DataFrame:
    """Share of each contract type within each industry; nulls are groups.
    Per industry the shares sum to 1."""
    pairs = offre.groupBy("code_naf", "code_contrat").agg(F.count(F.lit(1)).alias("nombre_offres"))
    total = F.sum("nombre_offres").over(Window.partitionBy("code_naf"))
    return pairs.withColumn("part", F.col("nombre_offres") / total)


def top_companies(offre: DataFrame, k: int = 10) -> DataFrame:
    """Employers with the most offers, exact names; the default ``NoName``
    is a group like any other."""
    counts = _count_by(offre, "nom_entreprise")
    ranked = _top_k(counts, [F.desc("nombre_offres"), F.asc("nom_entreprise")], k)
    return ranked.select("rank", "nom_entreprise", "nombre_offres")


# ------------------------------------------------------------------ AZ

def offer_count(offres: DataFrame) -> DataFrame:
    """Rows of the AZ offer table (an offer matched to several postcodes
    counts once per postcode); 0 for an empty table."""
    return offres.agg(F.count(F.lit(1)).alias("nombre_offres"))


def french_order(c: str) -> Column:
    """Order by French linguistic rules: letters first without regard to
    accents and case, then accents, then case."""
    return F.collate(F.col(c), "fr")


def sector_list(offres: DataFrame) -> DataFrame:
    """Distinct sectors in French alphabetical order with their 0-based
    position as ``secteur_id``. The window runs over the distinct sector
    labels only (the provider's category list)."""
    distinct = offres.select("secteur").distinct()
    w = Window.orderBy(french_order("secteur").asc_nulls_first(), F.col("secteur"))
    return distinct.select((F.row_number().over(w) - 1).cast("int").alias("secteur_id"), "secteur")


def offers_by_sector_id(offres: DataFrame, secteur_id: int) -> DataFrame:
    """All offers of the sector at position ``secteur_id`` of
    ``sector_list``; an unknown or negative id gives no rows."""
    chosen = sector_list(offres).where(F.col("secteur_id") == F.lit(secteur_id)).select("secteur")
    return offres.join(chosen, "secteur", "left_semi").select(*offres.columns)


def offers_per_sector(offres: DataFrame) -> DataFrame:
    """Offers per sector, largest first, no limit: (rank, secteur,
    nombre_offres)."""
    counts = _count_by(offres, "secteur")
    w = Window.orderBy(F.desc("nombre_offres"), F.asc("secteur"))
    return counts.select(F.row_number().over(w).cast("int").alias("rank"), "secteur", "nombre_offres")


def max_salary_per_sector(offres: DataFrame) -> DataFrame:
    """Highest maximum salary per sector; sectors without any salary come
    first, then by salary descending, then by sector."""
    m = offres.groupBy("secteur").agg(F.max("salaire_max").alias("salaire_max"))
    w = Window.orderBy(F.col("salaire_max").desc_nulls_first(), F.asc("secteur"))
    return m.select(F.row_number().over(w).cast("int").alias("rank"), "secteur", "salaire_max")


def salary_range_per_sector(offres: DataFrame) -> DataFrame:
    """Per sector: lowest minimum, highest maximum, mean midpoint over rows
    with both bounds, and the number of such rows. Amounts as stored."""
    both = F.col("salaire_min").isNotNull() & F.col("salaire_max").isNotNull()
    mid = (F.col("salaire_min").cast("double") + F.col("salaire_max").cast("double")) / 2
    return offres.groupBy("secteur").agg(
        F.min("salaire_min").alias("salaire_min_bas"),
        F.max("salaire_max").alias("salaire_max_haut"),
        F.avg(F.when(both, mid)).alias("milieu_moyen"),
        F.count(F.when(both, F.lit(1))).alias("avec_salaire"),
    )
