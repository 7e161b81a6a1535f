"""The daily indicator set of both sources, as one long table and as the
JSON records of the public endpoints.

The day's FT offer table and AZ offer table are each built once and
persisted, then every indicator reads them; the union of all indicators is
written in one job under ``run_date=D``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerflow.operators import indicators
from offerflow.plans.context import AZDay, FTDay
from offerflow.sources import files, tables
from offerflow.sources.pages import AZ_OK_STATUSES, FT_OK_STATUSES

SNAPSHOT_COLUMNS = "run_date date, indicator string, rank int, code string, label string, value double"


def common_day(spark: SparkSession, data_dir: str) -> dt.date | None:
    """Latest collection day on which both sources landed offers; the
    latest FT day when they share none."""
    ft = tables.ft_search_pages(spark, data_dir).where(F.col("status").isin(FT_OK_STATUSES)).select("run_date")
    az = tables.az_search_pages(spark, data_dir).where(F.col("status").isin(AZ_OK_STATUSES)).select("run_date")
    row = ft.distinct().join(az.distinct(), "run_date").agg(F.max("run_date").alias("d")).first()
    if row and row["d"]:
        return row["d"]
    return tables.latest_collection_day(tables.ft_search_pages(spark, data_dir), FT_OK_STATUSES)


def _rows(df: DataFrame, indicator: str, rank, code, label, value) -> DataFrame:
    return df.select(F.lit(indicator).alias("indicator"), rank.cast("int").alias("rank"),
                     code.cast("string").alias("code"), label.cast("string").alias("label"),
                     value.cast("double").alias("value"))


def indicator_rows(ft: FTDay, az: AZDay) -> DataFrame:
    """Every indicator row of the day in one long form."""
    offre, offres = ft.offre, az.offres
    c, n = F.col, F.col("nombre_offres")
    none = F.lit(None)
    parts = [
        _rows(indicators.top_sectors(offre, ft.secteur), "top_sectors", c("rank"), c("code_naf"), c("secteur"), n),
        _rows(indicators.top_jobs(offre, ft.metier), "top_jobs", c("rank"), c("code_rome"), c("metier"), n),
        _rows(indicators.top_cities(offre, ft.communes), "top_cities", c("rank"), c("code_commune"), c("ville"), n),
        _rows(indicators.top_cities_for_keywords(offre, ft.communes), "top_cities_for_keywords", c("rank"),
              c("code_commune"), c("ville"), n),
        _rows(indicators.offer_count(offres), "offer_count", F.lit(1), none, none, n),
        _rows(indicators.sector_list(offres), "sector_list", c("secteur_id") + 1, none, c("secteur"), none),
        _rows(indicators.offers_per_sector(offres), "offers_per_sector", c("rank"), none, c("secteur"), n),
        _rows(indicators.max_salary_per_sector(offres), "max_salary_per_sector", c("rank"), none, c("secteur"),
              c("salaire_max")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def indicator_snapshot(spark: SparkSession, data_dir: str, out_root: str, run_date=None) -> DataFrame:
    """Compute the day's indicators of both sources and keep them under
    ``out_root/indicator_snapshot/run_date=D``, replacing an earlier
    snapshot of D. Returns the day's snapshot rows."""
    if run_date is None:
        run_date = common_day(spark, data_dir)
    ft, az = FTDay(spark, data_dir, run_date), AZDay(spark, data_dir, run_date)
    ft.offre.persist()
    az.offres.persist()
    try:
        path = f"{out_root.rstrip('/')}/indicator_snapshot"
        files.write_day_table(indicator_rows(ft, az), path, run_date)
    finally:
        ft.offre.unpersist()
        az.offres.unpersist()
    snap = spark.read.schema(SNAPSHOT_COLUMNS).parquet(path)
    return snap.where(F.col("run_date") == F.lit(str(run_date)).cast("date")).select(
        "run_date", "indicator", "rank", "code", "label", "value")


def _record(df: DataFrame, indicator: str, rank, fields: dict) -> DataFrame:
    rec = F.to_json(F.struct(*[v.alias(k) for k, v in fields.items()]), {"ignoreNullFields": "false"})
    return df.select(F.lit(indicator).alias("indicator"), rank.cast("int").alias("rank"), rec.alias("record"))


def indicator_records(ft: FTDay, az: AZDay, code_rome: str) -> DataFrame:
    """Indicator rows shaped as the JSON records the endpoints return:
    labels and real codes under their published keys, counts as numbers."""
    offre, c = ft.offre, F.col
    parts = [
        _record(indicators.top_sectors(offre, ft.secteur), "top_sectors", c("rank"),
                {"secteur": c("secteur"), "Code Naf": c("code_naf")}),
        _record(indicators.top_jobs(offre, ft.metier), "top_jobs", c("rank"),
                {"Metier": c("metier"), "Code Rome": c("code_rome")}),
        _record(indicators.top_cities(offre, ft.communes), "top_cities", c("rank"),
                {"Ville": c("ville"), "Nombre_Offre": c("nombre_offres")}),
        _record(indicators.top_cities_for_job(offre, ft.communes, code_rome), "top_cities_for_job", c("rank"),
                {"Ville": c("ville"), "Nombre_Offre": c("nombre_offres")}),
        _record(indicators.offer_count(az.offres), "offer_count", F.lit(1),
                {"nombres d'offres": c("nombre_offres")}),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
