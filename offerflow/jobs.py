"""Named jobs: each takes a session and the folder holding the landed
tables, and returns its result as a DataFrame.

Daily jobs take ``run_date``; left out, it is the latest collection day with
landed offers of the source. Parameters with defaults (occupation code,
sector id, date range) can be overridden by callers.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerflow import schemas
from offerflow.config import run_folder, shared_dir
from offerflow.operators import (approx, az_offers, classify, dimensions, distances, employers, history, indicators,
                                 linking, market, places, reports, salaries)
from offerflow.plans import archive as archives
from offerflow.plans import collect, daily, snapshot
from offerflow.plans.context import AZDay, FTDay
from offerflow.sources import files, jdbc, tables
from offerflow.sources.fetch import Transport, request_grid
from offerflow.sources.pages import az_entries, ft_entries
from offerflow.streaming import ingest

Day = dt.date | str | None

# Occupation used when a job for one occupation is run without one.
DEFAULT_ROME_CODE = "K2204"


# ------------------------------------------------------------ collection

def collect_ft(spark: SparkSession, data_dir: str, transport: Transport, run_date: Day = None) -> DataFrame:
    """Fetch a day's FT search pages and missing code lists into the landed
    tables; returns the pages of this run."""
    return collect.collect_ft(spark, data_dir, transport, run_date)


def collect_az(spark: SparkSession, data_dir: str, transport: Transport, run_date: Day = None) -> DataFrame:
    """Fetch a day's AZ search pages and a missing category list into the
    landed tables; returns the pages of this run."""
    return collect.collect_az(spark, data_dir, transport, run_date)


def ft_collect_day(spark: SparkSession, data_dir: str, transport: Transport, run_date: Day = None, **limits) -> DataFrame:
    """A day's FT pages collected; returns where each of its offers was found."""
    pages = collect.collect_ft(spark, data_dir, transport, run_date, **limits)
    return collect.ft_collected_offers(_ft_pages(spark, data_dir), run_date or pages.agg(F.max("run_date")).first()[0])


def az_collect_day(spark: SparkSession, data_dir: str, transport: Transport, run_date: Day = None, **limits) -> DataFrame:
    """A day's AZ pages collected; returns where each of its offers was found."""
    pages = collect.collect_az(spark, data_dir, transport, run_date, **limits)
    return collect.az_collected_offers(_az_pages(spark, data_dir), run_date or pages.agg(F.max("run_date")).first()[0])


# ------------------------------------------------------------ FT stages

def ft_page_flatten(spark: SparkSession, data_dir: str, run_date: Day = None) -> DataFrame:
    """One day's landed FT pages as flat bronze offer rows."""
    return FTDay(spark, data_dir, run_date).flat


def ft_bronze_clean(spark: SparkSession, data_dir: str, run_date: Day = None) -> DataFrame:
    """One day's FT silver snapshot: deduplicated bronze with defaults."""
    return FTDay(spark, data_dir, run_date).silver


def ft_load_rejects(spark: SparkSession, data_dir: str, run_date: Day = None) -> DataFrame:
    """Silver rows of a day that the offer table's widths or date type refuse."""
    return FTDay(spark, data_dir, run_date).rejects


def ft_offer_publish(spark: SparkSession, data_dir: str, run_date: Day = None) -> DataFrame:
    """The offer table content for a day: valid silver rows with a known commune."""
    return FTDay(spark, data_dir, run_date).offre


def orphan_communes(spark: SparkSession, data_dir: str, run_date: Day = None) -> DataFrame:
    """Commune codes of a day's valid offers that the commune dimension lacks."""
    return FTDay(spark, data_dir, run_date).orphans


# ------------------------------------------------------------ dimensions

def commune_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commune dimension: seeds, then the fetched list, first code wins."""
    return dimensions.commune_dimension(tables.read_table(spark, data_dir, "ft_commune_list"),
                                        dimensions.commune_seeds(spark))


def commune_csv_export(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Seeds followed by every fetched commune row, numbered, repeats kept,
    written as standard CSV with a header; returns the rows read back."""
    return daily.export_communes(spark, data_dir, out_root or run_folder(spark, "commune_csv_export"))


def dimension_refresh(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """The four FT dimensions rebuilt, checked for key uniqueness, written as
    tables and CSV exports; returned as one (dimension, code, ...) result,
    empty when a code list repeats a key."""
    return daily.refresh_dimensions(spark, data_dir, out_root or run_folder(spark, "dimension_refresh"))


def ft_request_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every occupation code crossed with every contract type: the FT search
    plan. The contract list is the provider's short fixed list."""
    return request_grid(tables.read_table(spark, data_dir, "ft_rome_list"),
                        tables.read_table(spark, data_dir, "ft_contract_list"))


# ------------------------------------------------------------ FT indicators
#
# Each reads the day's offers from ``archive`` (the folder of
# ``ft_offer_archive``) if given, else from the landed pages.

def top_sectors(spark: SparkSession, data_dir: str, run_date: Day = None, archive: str | None = None) -> DataFrame:
    """The five industries with the most published offers of a day."""
    d = FTDay(spark, data_dir, run_date, archive)
    return indicators.top_sectors(d.offre, d.secteur)


def top_jobs(spark: SparkSession, data_dir: str, run_date: Day = None, archive: str | None = None) -> DataFrame:
    """The ten occupations with the most published offers of a day."""
    d = FTDay(spark, data_dir, run_date, archive)
    return indicators.top_jobs(d.offre, d.metier)


def top_cities(spark: SparkSession, data_dir: str, run_date: Day = None, archive: str | None = None) -> DataFrame:
    """The ten communes with the most published offers of a day."""
    d = FTDay(spark, data_dir, run_date, archive)
    return indicators.top_cities(d.offre, d.communes)


def top_cities_for_keywords(spark: SparkSession, data_dir: str, run_date: Day = None, archive: str | None = None) -> DataFrame:
    """The ten communes with the most data-engineering offers of a day."""
    d = FTDay(spark, data_dir, run_date, archive)
    return indicators.top_cities_for_keywords(d.offre, d.communes)


def top_cities_for_job(spark: SparkSession, data_dir: str, run_date: Day = None,
                       code_rome: str = DEFAULT_ROME_CODE, archive: str | None = None) -> DataFrame:
    """The ten communes with the most offers of a day for one occupation."""
    d = FTDay(spark, data_dir, run_date, archive)
    return indicators.top_cities_for_job(d.offre, d.communes, code_rome)


def top_cities_per_job(spark: SparkSession, data_dir: str, run_date: Day = None, archive: str | None = None) -> DataFrame:
    """For every occupation, its ten communes with the most offers of a day."""
    d = FTDay(spark, data_dir, run_date, archive)
    return indicators.top_cities_per_job(d.offre, d.communes)


def keyword_offers(spark: SparkSession, data_dir: str, run_date: Day = None, archive: str | None = None) -> DataFrame:
    """Published offers of a day in the data-engineering selection."""
    return indicators.keyword_offers(FTDay(spark, data_dir, run_date, archive).offre)


def offers_per_department(spark: SparkSession, data_dir: str, run_date: Day = None, archive: str | None = None) -> DataFrame:
    """Published offers of a day per department."""
    d = FTDay(spark, data_dir, run_date, archive)
    return indicators.offers_per_department(d.offre, d.communes)


def contract_mix_per_sector(spark: SparkSession, data_dir: str, run_date: Day = None, archive: str | None = None) -> DataFrame:
    """Share of each contract type within each industry for a day."""
    return indicators.contract_mix_per_sector(FTDay(spark, data_dir, run_date, archive).offre)


def top_companies(spark: SparkSession, data_dir: str, run_date: Day = None, archive: str | None = None) -> DataFrame:
    """The ten employers with the most published offers of a day."""
    return indicators.top_companies(FTDay(spark, data_dir, run_date, archive).offre)


# ------------------------------------------------------------ archives and trends

def _date(day: Day) -> dt.date | None:
    return dt.date.fromisoformat(day) if isinstance(day, str) else day


def ft_offer_archive(spark: SparkSession, data_dir: str, out_root: str | None = None, first: Day = None, last: Day = None) -> DataFrame:
    """The FT offers published on every day of a range (default: all landed days)
    put into the dated table at ``out_root``; returns that table."""
    return archives.add_ft_days(spark, data_dir, out_root or run_folder(spark, "ft_offer_archive"), _date(first), _date(last))


def az_offer_archive(spark: SparkSession, data_dir: str, out_root: str | None = None, first: Day = None, last: Day = None) -> DataFrame:
    """The AZ offers published on every day of a range (default: all landed days)
    put into the dated table at ``out_root``; returns that table."""
    return archives.add_az_days(spark, data_dir, out_root or run_folder(spark, "az_offer_archive"), _date(first), _date(last))


def commune_offer_trend(spark: SparkSession, data_dir: str, first: Day = None, last: Day = None) -> DataFrame:
    """Published FT offers per day and commune over a range of days (default: all)."""
    offers = archives.ft_published(spark, data_dir)
    for day, within in ((first, lambda x: F.col("run_date") >= x), (last, lambda x: F.col("run_date") <= x)):
        offers = offers if day is None else offers.where(within(F.lit(str(day)).cast("date")))
    return reports.commune_trend(offers, commune_dimension(spark, data_dir))


# ------------------------------------------------------------ AZ stages

def az_page_flatten(spark: SparkSession, data_dir: str, run_date: Day = None) -> DataFrame:
    """One day's landed AZ pages as flat bronze offer rows."""
    return AZDay(spark, data_dir, run_date).flat


def az_offer_clean(spark: SparkSession, data_dir: str, run_date: Day = None) -> DataFrame:
    """One day's cleaned AZ offers."""
    return AZDay(spark, data_dir, run_date).cleaned


def az_place_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place key of every distinct AZ location over all days."""
    return places.place_keys(az_entries(tables.az_search_pages(spark, data_dir)))


def gazetteer_prepare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Postcode lookup pairs: lower-cased names and postcodes, plus the
    three large cities by plain name."""
    return places.gazetteer_pairs(tables.read_table(spark, data_dir, "postcode_gazetteer"), spark)


def az_offer_publish(spark: SparkSession, data_dir: str, run_date: Day = None) -> DataFrame:
    """The AZ offer table content for a day."""
    return AZDay(spark, data_dir, run_date).offres


def az_unmatched_places(spark: SparkSession, data_dir: str, run_date: Day = None) -> DataFrame:
    """Place keys of a day that found no postcode, with the offers lost."""
    d = AZDay(spark, data_dir, run_date)
    return places.unmatched_places(d.cleaned, d.pairs)


# ------------------------------------------------------------ AZ indicators
#
# Each reads the day's offers from ``archive`` (the folder of
# ``az_offer_archive``) if given, else from the landed pages.

def offer_count(spark: SparkSession, data_dir: str, run_date: Day = None, archive: str | None = None) -> DataFrame:
    """Rows of the published AZ offer table of a day."""
    return indicators.offer_count(AZDay(spark, data_dir, run_date, archive).offres)


def sector_list(spark: SparkSession, data_dir: str, run_date: Day = None, archive: str | None = None) -> DataFrame:
    """Distinct sectors of a day in French order, with their ids."""
    return indicators.sector_list(AZDay(spark, data_dir, run_date, archive).offres)


def offers_by_sector_id(spark: SparkSession, data_dir: str, run_date: Day = None,
                        secteur_id: int = 0, archive: str | None = None) -> DataFrame:
    """Published AZ offers of a day for the sector with a given id."""
    return indicators.offers_by_sector_id(AZDay(spark, data_dir, run_date, archive).offres, secteur_id)


def offers_per_sector(spark: SparkSession, data_dir: str, run_date: Day = None, archive: str | None = None) -> DataFrame:
    """Published AZ offers per sector of a day, largest first."""
    return indicators.offers_per_sector(AZDay(spark, data_dir, run_date, archive).offres)


def max_salary_per_sector(spark: SparkSession, data_dir: str, run_date: Day = None, archive: str | None = None) -> DataFrame:
    """Highest maximum salary per sector of a day, sectors without salary first."""
    return indicators.max_salary_per_sector(AZDay(spark, data_dir, run_date, archive).offres)


def salary_range_per_sector(spark: SparkSession, data_dir: str, run_date: Day = None, archive: str | None = None) -> DataFrame:
    """Salary range and mean midpoint per sector of a day."""
    return indicators.salary_range_per_sector(AZDay(spark, data_dir, run_date, archive).offres)


# ------------------------------------------------------------ reports

def _ft_pages(spark, data_dir):
    return tables.ft_search_pages(spark, data_dir)


def _az_pages(spark, data_dir):
    return tables.az_search_pages(spark, data_dir)


def _counted(entries: DataFrame, *columns: str) -> DataFrame:
    """Entries without landed copies, reduced to the columns that a count
    needs before the shuffle that finds the copies."""
    return entries.select("page_id", "entry_pos", *columns).distinct()


def ft_search_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed FT search classified as complete, empty, capped or failed."""
    return reports.ft_search_outcome(_ft_pages(spark, data_dir))


def az_search_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed AZ category search summarised and classified."""
    return reports.az_search_outcome(_az_pages(spark, data_dir))


def ft_refetch_plan(spark: SparkSession, data_dir: str, run_date: Day = None) -> DataFrame:
    """FT searches of a day to fetch again (missing or failed)."""
    pages = _ft_pages(spark, data_dir)
    if run_date is None:
        run_date = pages.agg(F.max("run_date")).first()[0]
    day = pages.where(F.col("run_date") == F.lit(run_date).cast("date"))
    return reports.ft_refetch_plan(ft_request_grid(spark, data_dir), reports.ft_search_outcome(day))


def az_refetch_plan(spark: SparkSession, data_dir: str, run_date: Day = None) -> DataFrame:
    """AZ category pages of a day to fetch again (missing or failed)."""
    pages = _az_pages(spark, data_dir)
    if run_date is None:
        run_date = pages.agg(F.max("run_date")).first()[0]
    day = pages.where(F.col("run_date") == F.lit(run_date).cast("date"))
    return reports.az_refetch_plan(tables.read_table(spark, data_dir, "az_category_list"), day)


def ft_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily data-quality counts of the FT load, every day at once."""
    pages = _ft_pages(spark, data_dir)
    return reports.ft_quality_report(pages, ft_entries(pages), commune_dimension(spark, data_dir))


def az_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily counts along the AZ load, every day at once."""
    pages = _az_pages(spark, data_dir)
    return reports.az_quality_report(pages, az_entries(pages), gazetteer_prepare(spark, data_dir))


def unknown_code_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes used by FT offers but missing from the fetched code lists."""
    return reports.unknown_code_report(_counted(ft_entries(_ft_pages(spark, data_dir)), "run_date", "romeCode", "codeNaf", "typeContrat"),
                                       *(tables.read_table(spark, data_dir, n) for n in
                                         ("ft_rome_list", "ft_naf_list", "ft_contract_list")))


def page_schema_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """FT entries counted per set of non-null top-level keys."""
    return reports.page_schema_audit(_ft_pages(spark, data_dir))


def late_page_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source and day, pages landed after their collection day."""
    return reports.late_page_report(_ft_pages(spark, data_dir), _az_pages(spark, data_dir))


def daily_offer_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source and day, distinct offers seen and first seen."""
    return reports.daily_offer_trend(ft_entries(_ft_pages(spark, data_dir)), az_entries(_az_pages(spark, data_dir)))


# ------------------------------------------------------------ history
#
# Jobs whose result does not change when a landed page is counted twice
# (minima, maxima, arg-max, distinct values, links between equal texts) read
# the entries without removing landed copies, which saves a shuffle of every
# entry.

FT_HISTORY_FIELDS = list(schemas.FT_OFFER_COLUMNS)
AZ_HISTORY_FIELDS = ["title", "company", "location", "category", "description", "created", "contract_type"]


def _of_days(pages: DataFrame, days: list | None) -> DataFrame:
    return pages if days is None else pages.where(F.col("run_date").isin([F.lit(str(day)).cast("date") for day in days]))


def ft_offer_history_merge(spark: SparkSession, data_dir: str, out_root: str | None = None, days: list | None = None) -> DataFrame:
    """The given days (default: all landed ones) merged into the FT offer
    history stored under ``out_root``; returns the history."""
    root = out_root or run_folder(spark, "ft_offer_history_merge")
    return history.merge_day_into(spark, f"{root}/ft_offer_history", ft_entries(_of_days(_ft_pages(spark, data_dir), days)), FT_HISTORY_FIELDS)


def az_offer_history_merge(spark: SparkSession, data_dir: str, out_root: str | None = None, days: list | None = None) -> DataFrame:
    """The given days (default: all landed ones) merged into the AZ offer
    history stored under ``out_root``; returns the history."""
    root = out_root or run_folder(spark, "az_offer_history_merge")
    return history.merge_day_into(spark, f"{root}/az_offer_history", az_entries(_of_days(_az_pages(spark, data_dir), days)), AZ_HISTORY_FIELDS)


def ft_offer_versions(spark: SparkSession, data_dir: str, out_root: str | None = None, days: list | None = None) -> DataFrame:
    """Every version of every FT offer with its validity period, kept under
    ``out_root`` and renewed for the offers of the given days (default: all)."""
    root = out_root or run_folder(spark, "ft_offer_versions")
    return history.merge_versions_into(spark, f"{root}/ft_offer_versions", ft_entries(_ft_pages(spark, data_dir)), days, FT_HISTORY_FIELDS)


# ------------------------------------------------------------ labour market

def ft_open_offers(spark: SparkSession, data_dir: str, run_date: Day = None) -> DataFrame:
    """FT offers open on a day (default: the latest landed), by each search's
    latest answer."""
    pages = _ft_pages(spark, data_dir)
    return market.open_offers(pages, run_date or pages.agg(F.max("run_date")).first()[0] or dt.date.min)


def ft_vacancy_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closed and open FT offers and median days online per occupation."""
    return market.vacancy_durations(_ft_pages(spark, data_dir))


def job_key_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten words that most set each occupation's FT offers apart."""
    return market.key_terms(_ft_pages(spark, data_dir))


def rome_code_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occupation codes suggested from the titles of FT offers, beside the real
    ones, for offers that the model has not learned from."""
    offers = history.offer_history(ft_entries(_ft_pages(spark, data_dir)), ["romeCode", "intitule"])
    offers = offers.where("romeCode is not null and intitule is not null").select("offer_id", F.col("intitule").alias("text"), F.col("romeCode").alias("label"))
    held_out = F.col("offer_id").rlike("[0-6]$")
    return classify.suggest_labels(offers.where(~held_out), offers.where(held_out).withColumnRenamed("label", "actual"))


def ft_salary_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly and yearly amounts that the salary texts of all FT entries state."""
    entries = _counted(ft_entries(_ft_pages(spark, data_dir)), "run_date", "offer_id", "salaire")
    return entries.select("page_id", "entry_pos", "run_date", "offer_id", salaries.salary_amounts(F.col("salaire")).alias("stated")).select(
        "page_id", "entry_pos", "run_date", "offer_id", "stated.*")


def ft_salary_per_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Advertised yearly salaries per occupation over all FT offers."""
    return salaries.salaries_per_job(ft_entries(_ft_pages(spark, data_dir)), tables.read_table(spark, data_dir, "ft_rome_list"))


def department_monthly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """New FT offers of each department and month, with permanent contracts,
    median salary and the most wanted occupation."""
    return salaries.department_months(ft_entries(_ft_pages(spark, data_dir)), commune_dimension(spark, data_dir))


def az_nearest_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """The commune nearest to each AZ offer whose place name has no postcode."""
    gazetteer = tables.read_table(spark, data_dir, "postcode_gazetteer")
    lost = places.lost_points(az_entries(_az_pages(spark, data_dir)), places.gazetteer_pairs(gazetteer, spark))
    found = distances.nearest_places(lost, places.gazetteer_points(gazetteer), ["code_commune", "code_postal"])
    return lost.join(found, "at").select("offer_id", "code_commune", "code_postal", F.col("km").alias("distance_km"))


def reachable_open_offers(spark: SparkSession, data_dir: str, run_date: Day = None, radius_km: float = 30.0) -> DataFrame:
    """FT offers open on a day (default: the latest landed) near each commune."""
    pages = _ft_pages(spark, data_dir)
    offers = market.open_offer_points(pages, run_date or pages.agg(F.max("run_date")).first()[0] or dt.date.min)
    communes = places.gazetteer_points(tables.read_table(spark, data_dir, "postcode_gazetteer"))
    return distances.places_in_reach(offers, communes, "code_commune", radius_km).withColumnRenamed("reached", "open_offers")


# ------------------------------------------------------------ approximate

def approx_daily_distinct_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct FT offers per collection day (within 2%)."""
    return approx.daily_distinct_offers(ft_entries(_ft_pages(spark, data_dir)))


def approx_distinct_companies_per_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct employers per AZ category label (within 5%)."""
    return approx.distinct_companies_per_category(az_entries(_az_pages(spark, data_dir)))


def approx_salary_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles of the maximum salary per sector, all days."""
    entries = az_entries(_az_pages(spark, data_dir))
    cleaned = az_offers.clean(entries.select("run_date", *schemas.AZ_OFFER_COLUMNS), by=("run_date",))
    return approx.salary_quartiles(cleaned)


def approx_top_communes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Communes carrying at least one percent of all FT entries."""
    return approx.heavy_communes(_counted(ft_entries(_ft_pages(spark, data_dir)), "lieuTravail"))


# ------------------------------------------------------------ end-to-end jobs with outputs

def _span(pages: DataFrame) -> tuple:
    row = pages.agg(F.min("run_date").alias("a"), F.max("run_date").alias("b")).first()
    return row["a"], row["b"]


def ft_daily_load(spark: SparkSession, data_dir: str, run_date: Day = None, out_root: str | None = None,
                  strict: bool = False) -> DataFrame:
    """The FT daily job end to end for one day; returns the offer table.
    Outputs go under ``out_root`` (a new folder in the shared folder when
    not given)."""
    return daily.ft_daily_load(spark, data_dir, out_root or run_folder(spark, "ft_daily_load"), run_date, strict)


def az_daily_load(spark: SparkSession, data_dir: str, run_date: Day = None,
                  out_root: str | None = None) -> DataFrame:
    """The AZ daily job end to end for one day; returns the AZ offer table."""
    return daily.az_daily_load(spark, data_dir, out_root or run_folder(spark, "az_daily_load"), run_date)


def ft_backfill(spark: SparkSession, data_dir: str, first: Day = None, last: Day = None,
                out_root: str | None = None) -> DataFrame:
    """FT bronze and silver for every day of a range (default: every landed
    day), resumable; the offer table ends as the last day's."""
    pages = _ft_pages(spark, data_dir)
    a, b = _span(pages)
    return daily.ft_backfill(spark, data_dir, out_root or run_folder(spark, "ft_backfill"), first or a, last or b)


def az_backfill(spark: SparkSession, data_dir: str, first: Day = None, last: Day = None,
                out_root: str | None = None) -> DataFrame:
    """AZ bronze for every day of a range (default: every landed day),
    resumable; the AZ offer table ends as the last day's."""
    pages = _az_pages(spark, data_dir)
    a, b = _span(pages)
    return daily.az_backfill(spark, data_dir, out_root or run_folder(spark, "az_backfill"), first or a, last or b)


def ft_bronze_scan(spark: SparkSession, data_dir: str, run_date: Day = None, out_root: str | None = None) -> DataFrame:
    """A day's FT bronze written as header-less pipe-quoted CSV and read
    back with the declared schema: every row, every value unchanged."""
    d = FTDay(spark, data_dir, run_date)
    root = (out_root or run_folder(spark, "ft_bronze_scan")) + "/ft_bronze"
    files.write_ft_bronze(d.bronze, root, d.run_date)
    return files.read_ft_bronze(spark, root, d.run_date).drop("run_date")


def az_json_dump(spark: SparkSession, data_dir: str, run_date: Day = None, out_root: str | None = None) -> DataFrame:
    """A day's flat AZ offers dumped as JSON Lines with nulls written out;
    returns the dump read back with the eleven-field schema."""
    d = AZDay(spark, data_dir, run_date)
    root = (out_root or run_folder(spark, "az_json_dump")) + "/az_json"
    files.write_az_json(d.bronze, root, d.run_date)
    return files.read_az_json(spark, root, d.run_date)


def indicator_snapshot(spark: SparkSession, data_dir: str, run_date: Day = None,
                       out_root: str | None = None) -> DataFrame:
    """The day's indicator set of both sources, kept as dated history."""
    return snapshot.indicator_snapshot(spark, data_dir, out_root or run_folder(spark, "indicator_snapshot"), run_date)


def indicator_records(spark: SparkSession, data_dir: str, run_date: Day = None,
                      code_rome: str = DEFAULT_ROME_CODE) -> DataFrame:
    """Indicator rows shaped as the JSON records of the public endpoints. The
    day's FT offers are written once and every indicator reads that table."""
    if run_date is None:
        run_date = snapshot.common_day(spark, data_dir)
    ft = FTDay(spark, data_dir, run_date)
    ft.publish(run_folder(spark, "indicator_records"))
    return snapshot.indicator_records(ft, AZDay(spark, data_dir, run_date), code_rome)


# ------------------------------------------------------------ databases

def _dimensions(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return dimensions.all_dimensions(*(tables.read_table(spark, data_dir, name) for name in
                                       ("ft_rome_list", "ft_naf_list", "ft_commune_list", "ft_contract_list")), spark=spark)


def dimension_jdbc_sync(spark: SparkSession, data_dir: str, url: str, user: str | None = None,
                        password: str | None = None, driver: str | None = None) -> DataFrame:
    """The four FT dimensions loaded into their database tables, all or none;
    returns the tables read back as one (dimension, code, ...) result."""
    return dimensions.dimensions_long(jdbc.load_dimensions(spark, _dimensions(spark, data_dir), url, None, user, password, driver))


def az_offer_jdbc_sync(spark: SparkSession, data_dir: str, url: str, run_date: Day = None, user: str | None = None,
                       password: str | None = None, driver: str | None = None) -> DataFrame:
    """A day's AZ offers in place of all rows of the database table
    ``az_offres``; returns the table read back."""
    return jdbc.publish_az_offers(spark, AZDay(spark, data_dir, run_date).offres, url, user=user, password=password, driver=driver)


# ------------------------------------------------------------ streaming

def _stream_root(spark: SparkSession, name: str, out_root: str | None) -> str:
    return out_root or run_folder(spark, name)


def _page_stream(spark: SparkSession, data_dir: str, source: str) -> DataFrame:
    """Stream of a landed page table: its folder when the table is a
    folder of files, else the table's file among the data folder's files."""
    name = f"{source}_search_pages.parquet"
    table = f"{data_dir.rstrip('/')}/{name}"
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table)
    if path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(path).isDirectory():
        return ingest.page_stream(spark, table, source)
    return ingest.page_stream(spark, data_dir, source, glob=name)


def ft_page_stream_ingest(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """FT pages ingested as a stream into bronze, each entry once."""
    root = _stream_root(spark, "ft_page_stream_ingest", out_root)
    s = _page_stream(spark, data_dir, "ft")
    ingest.run_until_idle(ingest.ingest_pages(s, "ft", f"{root}/bronze", f"{root}/quarantine", f"{root}/_checkpoints"))
    return ingest.read_bronze(spark, f"{root}/bronze", "ft")


def az_page_stream_ingest(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """AZ pages ingested as a stream into bronze, each entry once."""
    root = _stream_root(spark, "az_page_stream_ingest", out_root)
    s = _page_stream(spark, data_dir, "az")
    ingest.run_until_idle(ingest.ingest_pages(s, "az", f"{root}/bronze", f"{root}/quarantine", f"{root}/_checkpoints"))
    return ingest.read_bronze(spark, f"{root}/bronze", "az")


def stream_offers_per_category(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Running distinct AZ offers per day and category label, from a stream."""
    root = _stream_root(spark, "stream_offers_per_category", out_root)
    s = _page_stream(spark, data_dir, "az")
    ingest.run_until_idle(ingest.offers_per_category(s, f"{root}/updates", f"{root}/_checkpoint"))
    return ingest.read_offers_per_category(spark, f"{root}/updates")


def stream_first_sightings(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Each AZ offer once, from its first sighting, from a stream."""
    root = _stream_root(spark, "stream_first_sightings", out_root)
    s = _page_stream(spark, data_dir, "az")
    ingest.run_until_idle(ingest.first_sightings(s, f"{root}/updates", f"{root}/_checkpoint"))
    return ingest.read_first_sightings(spark, f"{root}/updates")


# ------------------------------------------------------------ linking

def az_repost_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """AZ offer ids grouped into clusters of the same job posted again."""
    shared_dir(spark)
    return linking.repost_clusters(az_entries(_az_pages(spark, data_dir)))


def cross_source_offer_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """FT and AZ offers that advertise the same job, grouped."""
    shared_dir(spark)
    return linking.cross_source_matches(ft_entries(_ft_pages(spark, data_dir)), az_entries(_az_pages(spark, data_dir)))


def company_name_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employer names of both sources resolved into employers."""
    return employers.resolve_employers(_counted(ft_entries(_ft_pages(spark, data_dir)), "entreprise"),
                                       _counted(az_entries(_az_pages(spark, data_dir)), "company"))


def _histories(spark: SparkSession, data_dir: str, ft_fields: list[str], az_fields: list[str]) -> tuple[DataFrame, DataFrame]:
    return (history.offer_history(ft_entries(_ft_pages(spark, data_dir)), ft_fields),
            history.offer_history(az_entries(_az_pages(spark, data_dir)), az_fields))


def az_offer_rome_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """AZ offers with the occupation code of the FT offers that have their title."""
    return linking.codes_by_title(*_histories(spark, data_dir, ["romeCode", "intitule"], ["title"]))


def combined_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The offers of both sources in one table, each job once."""
    both = _histories(spark, data_dir, ["intitule", "entreprise", "typeContrat", "dateCreation"], ["title", "company", "contract_type", "created"])
    return linking.combined_offers(*both, cross_source_offer_match(spark, data_dir))
