"""Reading the landed tables: search pages, code lists and the gazetteer.

Each table is one Parquet dataset ``<data_dir>/<name>.parquet``; filters
and column selections applied later reach the scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerflow import schemas


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def ft_search_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(schemas.FT_SEARCH_PAGES).parquet(f"{data_dir.rstrip('/')}/ft_search_pages.parquet")


def az_search_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(schemas.AZ_SEARCH_PAGES).parquet(f"{data_dir.rstrip('/')}/az_search_pages.parquet")


def latest_collection_day(pages: DataFrame, ok_statuses: list[int]) -> dt.date | None:
    """The latest run_date that has a page with one of ``ok_statuses``.

    Only ``run_date`` and ``status`` are read, and the answer is a single
    value, so this is cheap at any scale; the daily jobs use it as their
    default day and then push ``run_date = D`` down to the scan."""
    row = pages.where(F.col("status").isin(ok_statuses)).agg(F.max("run_date").alias("d")).first()
    return row["d"] if row else None
