"""Collecting a day's search pages into the landed tables.

Pages are appended, so a day can be collected again: each run takes a number
that no other has, which its page ids start with, and later steps remove offers
seen twice. Searches that a run could not finish are kept beside the pages. Code
lists are fetched where the data folder has none; to renew one, remove its
table first."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerflow import schemas
from offerflow.sources import fetch, tables
from offerflow.sources import pages as P
from offerflow.sources.fetch import Transport

FT_LISTS = {"ft_rome_list": "metiers", "ft_naf_list": "nafs", "ft_contract_list": "typesContrats", "ft_commune_list": "communes"}
_LIST_COLUMNS = ["list_pos", "code", "libelle"]


def _file(spark: SparkSession, path: str):
    """A path and its file system."""
    file = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return file, file.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _is_landed(spark: SparkSession, path: str) -> bool:
    """Whether a table is there in full: one file, or a finished folder."""
    table, fs = _file(spark, path)
    return fs.exists(table) and (fs.getFileStatus(table).isFile() or fs.exists(table.suffix("/_SUCCESS")))


def claim_run(spark: SparkSession, data_dir: str, table: str) -> int:
    """A run number above all that were used for the pages of ``table``. It is
    claimed by creating a file, which only one of several runs can do."""
    taken = 0
    if _is_landed(spark, _path(data_dir, table)):
        highest = tables.read_table(spark, data_dir, table).agg(F.max("page_id")).first()[0]
        taken = (highest or 0) // fetch.PAGES_PER_RUN
    folder, fs = _file(spark, f"{data_dir.rstrip('/')}/_runs/{table}")
    fs.mkdirs(folder)
    run = max([taken, *(int(found.getPath().getName()) for found in fs.listStatus(folder))]) + 1
    while not fs.createNewFile(_file(spark, f"{data_dir.rstrip('/')}/_runs/{table}/{run}")[0]):
        run += 1
    return run


def _path(data_dir: str, table: str) -> str:
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def _append(pages: DataFrame, data_dir: str, table: str, run_number: int) -> DataFrame:
    """Add a run's pages to their table and return them as they were landed."""
    pages.write.mode("append").parquet(_path(data_dir, table))
    landed = tables.read_table(pages.sparkSession, data_dir, table)
    first = F.lit(run_number).cast("long") * fetch.PAGES_PER_RUN
    return landed.where((F.col("page_id") >= first) & (F.col("page_id") < first + fetch.PAGES_PER_RUN))


def _unfinished(pages: DataFrame, search: list[str], step: str, outcome: F.Column) -> DataFrame:
    """Searches of a run's pages with an ``outcome`` by their last attempt, the
    ``step`` (range or page) that they reached, and its status."""
    last = F.max_by(F.struct(step, "status", "body"), F.struct(step, "attempt")).alias("last")
    found = pages.groupBy("run_date", *search).agg(F.min("page_id").alias("first_page_id"), last)
    found = found.select("run_date", F.floor(F.col("first_page_id") / fetch.PAGES_PER_RUN).alias("run"), *search, "last.*")
    return found.withColumn("outcome", outcome).where("outcome is not null").drop("body")


def collect_ft(spark: SparkSession, data_dir: str, transport: Transport, run_date: dt.date | str | None = None,
               run_number: int | None = None, **limits) -> DataFrame:
    """Land the day's FT pages of every occupation and contract type, and the
    code lists that are missing. Searches that failed or reached the provider's
    cap are added to ``ft_unfinished_searches``. `limits` are those of
    `ft_fetch_pages`."""
    for table, name in FT_LISTS.items():
        if not _is_landed(spark, _path(data_dir, table)):
            rows = fetch.fetch_code_list(spark, transport, name)
            rows = rows if name == "communes" else rows.select(_LIST_COLUMNS)
            rows.write.mode("append").parquet(_path(data_dir, table))
    grid = fetch.request_grid(*(tables.read_table(spark, data_dir, name) for name in ("ft_rome_list", "ft_contract_list")))
    run_number = claim_run(spark, data_dir, "ft_search_pages") if run_number is None else run_number
    pages = fetch.ft_fetch_pages(grid, transport, _day(run_date), run_number=run_number, **limits)
    landed = _append(pages, data_dir, "ft_search_pages", run_number)
    status, end = F.col("status"), F.col("range_start") + limits.get("page_size", schemas.FT_PAGE_SIZE) >= limits.get("cap", schemas.FT_RESULT_CAP)
    outcome = F.when(status.isin(206, 400) & end, "capped").when(~status.isin(200, 204, 206), "failed")
    _unfinished(landed, ["rome_code", "contract_code"], "range_start", outcome).write.mode("append").parquet(_path(data_dir, "ft_unfinished_searches"))
    return landed


def collect_az(spark: SparkSession, data_dir: str, transport: Transport, run_date: dt.date | str | None = None,
               run_number: int | None = None, **limits) -> DataFrame:
    """Land the day's AZ pages of every category, and the category list if it
    is missing. Categories that failed are added to ``az_unfinished_searches``
    with the page that they reached. `limits` are those of `az_fetch_pages`."""
    if not _is_landed(spark, _path(data_dir, "az_category_list")):
        fetch.fetch_categories(spark, transport).write.mode("append").parquet(_path(data_dir, "az_category_list"))
    run_number = claim_run(spark, data_dir, "az_search_pages") if run_number is None else run_number
    pages = fetch.az_fetch_pages(tables.read_table(spark, data_dir, "az_category_list"), transport, _day(run_date),
                                 run_number=run_number, **limits)
    landed = _append(pages, data_dir, "az_search_pages", run_number)
    read = (F.col("status") == 200) & F.get_json_object("body", "$.results").isNotNull()
    _unfinished(landed, ["category_tag"], "page", F.when(~read, "failed")).write.mode("append").parquet(_path(data_dir, "az_unfinished_searches"))
    return landed


def ft_collected_offers(pages: DataFrame, run_date: dt.date | str) -> DataFrame:
    """Where each FT offer of a day was found last: its search, the start of the
    page's range, and its 0-based position on the page."""
    found = P.entries_of(P.ft_landed(pages, run_date, P.FT_SEARCH_COLUMNS)).where("o.id is not null")
    place = F.struct("rome_code", "contract_code", "range_start", F.col("entry_pos").cast("int").alias("entry_pos"))
    return found.groupBy(F.col("o.id").alias("offer_id")).agg(F.max_by(place, F.struct("page_id", "entry_pos")).alias("at")).select("offer_id", "at.*")


def az_collected_offers(pages: DataFrame, run_date: dt.date | str) -> DataFrame:
    """Where each AZ offer of a day was found last in each category: the page, and
    its 0-based position there."""
    found = P.entries_of(P.az_landed(pages, run_date, P.AZ_SEARCH_COLUMNS)).where("o.id is not null")
    place = F.struct("page", F.col("entry_pos").cast("int").alias("entry_pos"))
    return found.groupBy("category_tag", F.col("o.id").alias("offer_id")).agg(F.max_by(place, F.struct("page_id", "entry_pos")).alias("at")).select("category_tag", "offer_id", "at.*")


def _day(run_date: dt.date | str | None) -> dt.date:
    """The given day, or today's by UTC."""
    if isinstance(run_date, str):
        return dt.date.fromisoformat(run_date)
    return run_date or dt.datetime.now(dt.timezone.utc).date()
