"""The published offers of many days, kept in one dated table for each source.

Indicators read a day from there instead of parsing its pages again, and trends
read all days at once."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from offerflow import schemas
from offerflow.operators import az_offers, dimensions, ft_offers, places
from offerflow.sources import dated, files, tables
from offerflow.sources import pages as P

_DAY = T.StructField("run_date", T.DateType())
FT_SCHEMA = T.StructType([_DAY, *(field for field in schemas.OFFRE if field.name != "id_offre")])
AZ_SCHEMA = T.StructType([_DAY, *(T.StructField(name, kind) for name, kind in (
    ("titre", T.StringType()), ("description", T.StringType()), ("secteur", T.StringType()), ("entreprise", T.StringType()),
    ("code_postal", T.IntegerType()), ("type_contrat", T.StringType()), ("salaire_min", T.FloatType()),
    ("salaire_max", T.FloatType()), ("date_creation", T.DateType())))])


def ft_published(spark: SparkSession, data_dir: str, days: list | None = None) -> DataFrame:
    """What the FT offer table holds on each of the days (None: all), in one pass."""
    entries = P.ft_entries(P.for_day(tables.ft_search_pages(spark, data_dir), days)).select("run_date", *schemas.FT_OFFER_COLUMNS)
    staged = ft_offers.as_offre_columns(ft_offers.silver(entries, ("run_date",)), ("run_date",))
    communes = dimensions.commune_codes(tables.read_table(spark, data_dir, "ft_commune_list"), dimensions.commune_seeds(spark))
    return ft_offers.publish_rows(staged, communes, ("run_date",)).select(*FT_SCHEMA.names)


def az_published(spark: SparkSession, data_dir: str, days: list | None = None) -> DataFrame:
    """What the AZ offer table holds on each of the days (None: all), in one pass."""
    entries = P.az_entries(P.for_day(tables.az_search_pages(spark, data_dir), days)).select("run_date", *schemas.AZ_OFFER_COLUMNS)
    pairs = places.gazetteer_pairs(tables.read_table(spark, data_dir, "postcode_gazetteer"), spark)
    return places.publish_rows(az_offers.clean(entries, ("run_date",)), pairs, ("run_date",)).select(*AZ_SCHEMA.names)


def days_to_load(spark: SparkSession, pages: DataFrame, path: str, first: dt.date | None, last: dt.date | None) -> list[dt.date]:
    """Days of the range (open ends: all) with landed pages, and those that the
    archive holds already, whose pages may be gone."""
    first, last = first or dt.date.min, last or dt.date.max
    return sorted({*files.days_in(pages, first, last), *(day for day in dated.loaded_days(spark, path) if first <= day <= last)})


def add_ft_days(spark: SparkSession, data_dir: str, path: str, first: dt.date | None = None, last: dt.date | None = None) -> DataFrame:
    """Publish the days of a range into the FT archive; returns the whole archive."""
    days = days_to_load(spark, tables.ft_search_pages(spark, data_dir), path, first, last)
    dated.replace_days(ft_published(spark, data_dir, days), path, days)
    return dated.read_days(spark, path, FT_SCHEMA)


def add_az_days(spark: SparkSession, data_dir: str, path: str, first: dt.date | None = None, last: dt.date | None = None) -> DataFrame:
    """Publish the days of a range into the AZ archive; returns the whole archive."""
    days = days_to_load(spark, tables.az_search_pages(spark, data_dir), path, first, last)
    dated.replace_days(az_published(spark, data_dir, days), path, days)
    return dated.read_days(spark, path, AZ_SCHEMA)


def ft_day(spark: SparkSession, path: str, run_date: dt.date) -> DataFrame:
    """The FT offer table of an archived day."""
    rows = dated.read_days(spark, path, FT_SCHEMA, [run_date])
    return rows.select(F.monotonically_increasing_id().alias("id_offre"), *schemas.OFFRE_TEXT_COLUMNS)


def az_day(spark: SparkSession, path: str, run_date: dt.date) -> DataFrame:
    """The AZ offer table of an archived day."""
    return dated.read_days(spark, path, AZ_SCHEMA, [run_date]).drop("run_date")
