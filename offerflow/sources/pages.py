"""Landed API pages to flat offer rows.

A landed page is one HTTP response kept verbatim. Bodies are parsed once,
against a declared schema holding only the fields that are used, and the
result arrays are exploded with their positions. Everything here is narrow
(per row) except the removal of landed copies. Rows sharing a ``page_id``
are verbatim copies, so their entries are equal rows and a hash
``distinct`` over the already projected entries removes them (combined
map-side before the shuffle), with no sort-based aggregation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from offerflow import schemas
from offerflow.functions import description_clean, number_text, salary_text

FT_OK_STATUSES = [200, 206]
AZ_OK_STATUSES = [200]

_CORRUPT = "_corrupt"


def _with_corrupt(schema: T.StructType) -> T.StructType:
    return T.StructType(list(schema.fields) + [T.StructField(_CORRUPT, T.StringType())])


def parse_body(body: Column, schema: T.StructType) -> Column:
    """Parse a JSON body against ``schema``; the result carries a
    ``_corrupt`` field holding the text of a body that is not valid JSON."""
    return F.from_json(body, _with_corrupt(schema), {"columnNameOfCorruptRecord": _CORRUPT})


def body_parses(parsed: Column, array_field: str) -> Column:
    """True when the body was valid JSON. A field of an unexpected type also
    sets ``_corrupt`` but keeps the other fields, so such a body still counts
    as parsed when its result array was read."""
    return parsed.isNotNull() & (parsed.getField(_CORRUPT).isNull() | parsed.getField(array_field).isNotNull())


def for_day(pages: DataFrame, run_date) -> DataFrame:
    """Pages of one collection day, of a list of days, or of all days
    (None). The predicate holds literals, so it reaches the Parquet scan."""
    if run_date is None:
        return pages
    if isinstance(run_date, (list, tuple, set)):
        return pages.where(F.col("run_date").isin([F.lit(str(d)).cast("date") for d in run_date]))
    return pages.where(F.col("run_date") == F.lit(str(run_date)).cast("date"))


def parsed_pages(pages: DataFrame, schema: T.StructType, ok_statuses: list[int],
                 array_field: str) -> DataFrame:
    """Pages with an OK status, with their parsed body ``j`` and ``parses``."""
    j = parse_body(F.col("body"), schema)
    return (pages.where(F.col("status").isin(ok_statuses))
            .select("page_id", "run_date", "fetched_at", "status", j.alias("j"))
            .withColumn("parses", body_parses(F.col("j"), array_field)))


def _landed(pages: DataFrame, schema: T.StructType, ok_statuses: list[int], array_field: str,
            keep: tuple[str, ...] = (), body_fields: tuple[str, ...] = ()) -> DataFrame:
    """OK pages exploded into entries, each body parsed exactly once.

    One row per entry, plus one row with a null ``entry_pos`` for a page
    with no entry; ``parses`` tells whether the body was valid JSON. A body
    that is not valid JSON parses to all-null fields, so it yields no entry.
    The parsed body feeds both columns from one projection, and the outer
    explode keeps the optimizer from inferring a filter on the array below
    that projection (which would parse the body a second time)."""
    j = parse_body(F.col("body"), schema)
    extra = [j.getField(f).alias(f"body_{f}") for f in body_fields]
    p = (pages.where(F.col("status").isin(ok_statuses))
         .select("run_date", "page_id", "fetched_at", "status", *keep, j.getField(array_field).alias("arr"),
                 body_parses(j, array_field).alias("parses"), *extra))
    return p.select("run_date", "page_id", "fetched_at", "status", *keep, "parses",
                    *[f"body_{f}" for f in body_fields], F.posexplode_outer("arr").alias("entry_pos", "o"))


def _entries(pages: DataFrame, schema: T.StructType, ok_statuses: list[int],
             array_field: str) -> DataFrame:
    return entries_of(_landed(pages, schema, ok_statuses, array_field))


def entries_of(landed: DataFrame) -> DataFrame:
    """The entry rows of exploded landed pages."""
    return landed.where(F.col("entry_pos").isNotNull())


def quarantine_of(landed: DataFrame) -> DataFrame:
    """Pages of exploded landed pages whose body does not parse."""
    return landed.where(~F.col("parses")).select("page_id", "run_date", "status", "fetched_at").distinct()


FT_SEARCH_COLUMNS = ("rome_code", "contract_code", "range_start", "content_range")


def ft_landed(pages: DataFrame, run_date=None, keep: tuple[str, ...] = ()) -> DataFrame:
    """FT OK pages of a day, exploded, with their parse status (and the
    page columns in ``keep``)."""
    return _landed(for_day(pages, run_date), schemas.FT_PAGE_JSON, FT_OK_STATUSES, "resultats", keep)


AZ_SEARCH_COLUMNS = ("category_tag", "page")


def az_landed(pages: DataFrame, run_date=None, keep: tuple[str, ...] = (),
              body_fields: tuple[str, ...] = ()) -> DataFrame:
    """AZ OK pages of a day, exploded, with their parse status (and the page
    columns in ``keep`` and body fields in ``body_fields``)."""
    return _landed(for_day(pages, run_date), schemas.AZ_PAGE_JSON, AZ_OK_STATUSES, "results", keep, body_fields)


def ft_flatten(pages: DataFrame, run_date: dt.date | str | None = None) -> DataFrame:
    """FT search pages to one row per offer entry.

    Entries are the elements of ``resultats`` in bodies of 200/206 rows that
    parse; landed copies of a page (same ``page_id``) count once. Absent keys
    and null objects give null; the salary object becomes one text with
    ``None`` for missing parts; the description loses its line feeds."""
    return ft_entries(for_day(pages, run_date)).distinct()


def ft_entries(pages: DataFrame, landed: DataFrame | None = None) -> DataFrame:
    """Flat FT entries of every landed row, copies included (narrow: no
    shuffle, usable on streams). ``landed`` reuses an exploded frame."""
    e = entries_of(landed) if landed is not None else _entries(pages, schemas.FT_PAGE_JSON, FT_OK_STATUSES, "resultats")
    o = F.col("o")
    flat = e.select(
        "run_date", "page_id", F.col("entry_pos").cast("int").alias("entry_pos"), "fetched_at",
        o.getField("id").alias("offer_id"),
        o.getField("romeCode").alias("romeCode"),
        o.getField("codeNAF").alias("codeNaf"),
        o.getField("typeContrat").alias("typeContrat"),
        o.getField("lieuTravail").getField("commune").alias("lieuTravail"),
        o.getField("intitule").alias("intitule"),
        o.getField("entreprise").getField("nom").alias("entreprise"),
        o.getField("dateCreation").alias("dateCreation"),
        salary_text(o.getField("salaire")).alias("salaire"),
        description_clean(o.getField("description")).alias("description"),
    )
    return flat


def az_flatten(pages: DataFrame, run_date: dt.date | str | None = None) -> DataFrame:
    """AZ search pages to one row per offer entry with eleven text fields.

    Entries are the elements of ``results`` in bodies of 200 rows that
    parse; landed copies count once. Numbers become canonical text (equal
    numbers, equal text)."""
    return az_entries(for_day(pages, run_date)).distinct()


def az_entries(pages: DataFrame, landed: DataFrame | None = None) -> DataFrame:
    """Flat AZ entries of every landed row, copies included (narrow).
    ``landed`` reuses an exploded frame."""
    e = entries_of(landed) if landed is not None else _entries(pages, schemas.AZ_PAGE_JSON, AZ_OK_STATUSES, "results")
    o = F.col("o")
    flat = e.select(
        "run_date", "page_id", F.col("entry_pos").cast("int").alias("entry_pos"), "fetched_at",
        o.getField("id").alias("offer_id"),
        o.getField("title").alias("title"),
        o.getField("company").getField("display_name").alias("company"),
        o.getField("location").getField("display_name").alias("location"),
        o.getField("category").getField("label").alias("category"),
        o.getField("description").alias("description"),
        o.getField("created").alias("created"),
        number_text(o.getField("salary_max")).alias("salary_max"),
        number_text(o.getField("salary_min")).alias("salary_min"),
        o.getField("contract_type").alias("contract_type"),
        number_text(o.getField("longitude")).alias("longitude"),
        number_text(o.getField("latitude")).alias("latitude"),
    )
    return flat


def ft_quarantine(pages: DataFrame, run_date=None) -> DataFrame:
    """FT pages with an OK status whose body does not parse."""
    return quarantine_of(ft_landed(pages, run_date))


def az_quarantine(pages: DataFrame, run_date=None) -> DataFrame:
    """AZ pages with an OK status whose body does not parse."""
    return quarantine_of(az_landed(pages, run_date))


def ft_offer_fields(flat: DataFrame) -> DataFrame:
    """The nine bronze offer columns of flattened FT entries."""
    return flat.select(*schemas.FT_OFFER_COLUMNS)


def az_offer_fields(flat: DataFrame) -> DataFrame:
    """The eleven bronze text fields of flattened AZ entries."""
    return flat.select(*schemas.AZ_OFFER_COLUMNS)
