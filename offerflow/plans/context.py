"""Lazy daily plans: the chain of DataFrames from landed pages to the
published tables of one collection day, for each source.

No attribute executes anything; each is a DataFrame built on demand, so
the queries that use it pay only for what they read. The day defaults to
the latest collection day with landed offers.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from offerflow.operators import az_offers, dimensions, ft_offers, places
from offerflow.plans import archive
from offerflow.sources import pages as P
from offerflow.sources import tables


def _date(day: dt.date | str) -> dt.date:
    return day if isinstance(day, dt.date) else dt.date.fromisoformat(day)


class FTDay:
    """FT plans of one collection day. The offer table is read from ``archive``,
    a table of archived days, if given."""

    def __init__(self, spark: SparkSession, data_dir: str, run_date: dt.date | str | None = None, archive: str | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self.pages = tables.ft_search_pages(spark, data_dir)
        if run_date is None:
            run_date = tables.latest_collection_day(self.pages, P.FT_OK_STATUSES)
        self.run_date = run_date
        self.archive = archive

    def table(self, name: str) -> DataFrame:
        return tables.read_table(self.spark, self.data_dir, name)

    @cached_property
    def flat(self) -> DataFrame:
        return P.ft_flatten(self.pages, self.run_date)

    @cached_property
    def bronze(self) -> DataFrame:
        return P.ft_offer_fields(self.flat)

    @cached_property
    def silver(self) -> DataFrame:
        # The silver deduplication over all nine columns also removes the
        # entries of landed page copies, so it reads the entries directly and
        # saves the separate copy-removal shuffle.
        entries = P.ft_entries(P.for_day(self.pages, self.run_date))
        return ft_offers.silver(P.ft_offer_fields(entries))

    @cached_property
    def staged(self) -> DataFrame:
        return ft_offers.as_offre_columns(self.silver)

    @cached_property
    def communes(self) -> DataFrame:
        return dimensions.commune_dimension(self.table("ft_commune_list"),
                                            dimensions.commune_seeds(self.spark))

    @cached_property
    def commune_codes(self) -> DataFrame:
        return dimensions.commune_codes(self.table("ft_commune_list"), dimensions.commune_seeds(self.spark))

    @cached_property
    def secteur(self) -> DataFrame:
        return dimensions.secteur(self.table("ft_naf_list"), self.spark)

    @cached_property
    def metier(self) -> DataFrame:
        return dimensions.metier(self.table("ft_rome_list"))

    @cached_property
    def rejects(self) -> DataFrame:
        return ft_offers.rejects(self.staged)

    @cached_property
    def valid(self) -> DataFrame:
        return ft_offers.valid_rows(self.staged)

    @cached_property
    def orphans(self) -> DataFrame:
        return ft_offers.orphan_communes(self.valid, self.commune_codes)

    @cached_property
    def offre(self) -> DataFrame:
        if self.archive:
            return archive.ft_day(self.spark, self.archive, _date(self.run_date))
        return ft_offers.publish_rows(self.staged, self.commune_codes)

    def publish(self, folder: str) -> None:
        """Write the offer table to a new folder; later plans of this day read
        it from there instead of parsing the pages again."""
        path = f"{folder}/offre"
        self.offre.write.parquet(path)
        self.offre = self.spark.read.parquet(path)


class AZDay:
    """AZ plans of one collection day. The offer table is read from ``archive``,
    a table of archived days, if given."""

    def __init__(self, spark: SparkSession, data_dir: str, run_date: dt.date | str | None = None, archive: str | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self.pages = tables.az_search_pages(spark, data_dir)
        if run_date is None:
            run_date = tables.latest_collection_day(self.pages, P.AZ_OK_STATUSES)
        self.run_date = run_date
        self.archive = archive

    def table(self, name: str) -> DataFrame:
        return tables.read_table(self.spark, self.data_dir, name)

    @cached_property
    def flat(self) -> DataFrame:
        return P.az_flatten(self.pages, self.run_date)

    @cached_property
    def bronze(self) -> DataFrame:
        return P.az_offer_fields(self.flat)

    @cached_property
    def cleaned(self) -> DataFrame:
        # The first cleaning step deduplicates the eleven fields, which also
        # removes the entries of landed page copies.
        entries = P.az_entries(P.for_day(self.pages, self.run_date))
        return az_offers.clean(P.az_offer_fields(entries))

    @cached_property
    def pairs(self) -> DataFrame:
        return places.gazetteer_pairs(self.table("postcode_gazetteer"), self.spark)

    @cached_property
    def offres(self) -> DataFrame:
        if self.archive:
            return archive.az_day(self.spark, self.archive, _date(self.run_date))
        return places.publish_rows(self.cleaned, self.pairs)
