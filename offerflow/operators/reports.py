"""Collection and data-quality reports over the landed pages.

Bodies are reduced to a few numbers per landed row while the row is read
(parse status, entry count, announced total), so the later shuffles that
remove landed copies (equal rows, since copies share ``page_id`` and
content) and group by search or day carry small rows, never the bodies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from offerflow import schemas
from offerflow.functions import empty_to_null, utc_date
from offerflow.operators import az_offers, ft_offers, places
from offerflow.sources.pages import AZ_OK_STATUSES, FT_OK_STATUSES, body_parses, parse_body

_FT_COUNT_SCHEMA = T.StructType([T.StructField("resultats", T.ArrayType(
    T.StructType([T.StructField("id", T.StringType())])))])
_AZ_COUNT_SCHEMA = T.StructType([
    T.StructField("count", T.StringType()),
    T.StructField("results", T.ArrayType(T.StructType([T.StructField("id", T.StringType())]))),
])


def _n(cond) -> F.Column:
    return F.count(F.when(cond, F.lit(1)))


# ------------------------------------------------------------ searches

def ft_page_facts(pages: DataFrame) -> DataFrame:
    """One row per landed FT page (copies removed) with its search key,
    status, whether the body parses, its entry count and announced total."""
    j = parse_body(F.col("body"), _FT_COUNT_SCHEMA)
    ok = F.col("status").isin(FT_OK_STATUSES)
    facts = pages.select(
        "page_id", "run_date", "rome_code", "contract_code", "range_start", "status",
        F.when(ok, body_parses(j, "resultats")).otherwise(F.lit(False)).alias("parses"),
        F.when(ok, F.coalesce(F.size(j.getField("resultats")), F.lit(0))).alias("n_entries"),
        F.substring_index(F.col("content_range"), "/", -1).try_cast("bigint").alias("total"),
    )
    facts = facts.withColumn("n_entries", F.when(F.col("parses") & (F.col("n_entries") > 0),
                                                 F.col("n_entries")).otherwise(F.lit(0)))
    return facts.distinct()


def ft_page_facts_from_landed(pages: DataFrame, landed: DataFrame) -> DataFrame:
    """The page facts of ``ft_page_facts`` taken from already exploded OK
    pages (``landed``, carrying the search columns) plus the other pages,
    which need no parsing: the bodies are not parsed a second time."""
    total = F.substring_index(F.col("content_range"), "/", -1).try_cast("bigint")
    ok = landed.groupBy("page_id", "run_date", "rome_code", "contract_code", "range_start", "status",
                        "content_range", "parses").agg(
        F.coalesce(F.max("entry_pos") + 1, F.lit(0)).alias("n_entries"))
    ok = ok.select("page_id", "run_date", "rome_code", "contract_code", "range_start", "status", "parses",
                   F.col("n_entries").cast("int").alias("n_entries"), total.alias("total"))
    other = pages.where(~F.col("status").isin(FT_OK_STATUSES)).select(
        "page_id", "run_date", "rome_code", "contract_code", "range_start", "status",
        F.lit(False).alias("parses"), F.lit(0).alias("n_entries"), total.alias("total")).distinct()
    return ok.unionByName(other)


def ft_search_outcome(pages: DataFrame, facts: DataFrame | None = None) -> DataFrame:
    """Every landed FT search (day, occupation, contract) classified as
    failed, capped, empty or complete, with attempts, parsed pages, entries
    and the announced total. ``facts`` reuses page facts already derived."""
    f = facts if facts is not None else ft_page_facts(pages)
    st, rs = F.col("status"), F.col("range_start")
    ok_parsed = st.isin(FT_OK_STATUSES) & F.col("parses")
    cap = schemas.FT_RESULT_CAP
    g = f.groupBy("run_date", "rome_code", "contract_code").agg(
        F.count(F.lit(1)).alias("attempts"),
        _n(ok_parsed).alias("pages_ok"),
        F.sum(F.when(ok_parsed, F.col("n_entries")).otherwise(F.lit(0))).cast("long").alias("entries"),
        F.max(F.when(ok_parsed, F.col("total"))).alias("announced_total"),
        F.max((st == 500) | ((st == 400) & (rs < cap)) | (st.isin(FT_OK_STATUSES) & ~F.col("parses")))
        .alias("_failed"),
        F.max((st == 400) & (rs >= cap)).alias("_cap400"),
        F.max(st.isin(FT_OK_STATUSES)).alias("_any_ok"),
    )
    outcome = (F.when(F.col("_failed"), F.lit("failed"))
               .when(F.coalesce(F.col("announced_total") > cap, F.lit(False)) | F.col("_cap400"), F.lit("capped"))
               .when(~F.col("_any_ok"), F.lit("empty"))
               .otherwise(F.lit("complete")))
    return g.select("run_date", "rome_code", "contract_code", "attempts", "pages_ok", "entries",
                    "announced_total", outcome.alias("outcome"))


def az_page_facts(pages: DataFrame) -> DataFrame:
    """One row per landed AZ page (copies removed) with parse status, entry
    count and the announced count."""
    j = parse_body(F.col("body"), _AZ_COUNT_SCHEMA)
    ok = F.col("status").isin(AZ_OK_STATUSES)
    facts = pages.select(
        "page_id", "run_date", "category_tag", "page", "status",
        F.when(ok, body_parses(j, "results")).otherwise(F.lit(False)).alias("parses"),
        F.coalesce(F.size(j.getField("results")), F.lit(0)).alias("n_entries"),
        j.getField("count").try_cast("double").cast("bigint").alias("total"),
    )
    facts = facts.withColumn("n_entries", F.when(F.col("parses") & (F.col("n_entries") > 0),
                                                 F.col("n_entries")).otherwise(F.lit(0)))
    return facts.distinct()


def az_page_facts_from_landed(pages: DataFrame, landed: DataFrame) -> DataFrame:
    """The page facts of ``az_page_facts`` from already exploded OK pages
    (``landed``, carrying the search columns and the body's ``count``) plus
    the other pages, which need no parsing."""
    ok = landed.groupBy("page_id", "run_date", "category_tag", "page", "status", "parses").agg(
        F.coalesce(F.max("entry_pos") + 1, F.lit(0)).cast("int").alias("n_entries"),
        F.max(F.col("body_count").try_cast("double").cast("bigint")).alias("total"))
    other = pages.where(~F.col("status").isin(AZ_OK_STATUSES)).select(
        "page_id", "run_date", "category_tag", "page", "status", F.lit(False).alias("parses"),
        F.lit(0).alias("n_entries"), F.lit(None).cast("bigint").alias("total")).distinct()
    return ok.unionByName(other)


def az_search_outcome(pages: DataFrame, facts: DataFrame | None = None) -> DataFrame:
    """Every landed AZ category search of a day: attempts, failures, pages
    with and without results, entries, announced count, and whether some
    page never came back parsed. ``facts`` reuses page facts already
    derived."""
    f = facts if facts is not None else az_page_facts(pages)
    good = (F.col("status") == 200) & F.col("parses")
    per_page = f.groupBy("run_date", "category_tag", "page").agg(
        F.count(F.lit(1)).alias("attempts"),
        _n(F.col("status") != 200).alias("failed_attempts"),
        _n(good & (F.col("n_entries") > 0)).alias("pages_ok"),
        _n(good & (F.col("n_entries") == 0)).alias("empty_pages"),
        F.sum(F.when(good, F.col("n_entries")).otherwise(F.lit(0))).alias("entries"),
        F.max(F.when(good, F.col("total"))).alias("announced_total"),
        F.max(good).alias("page_ok"),
    )
    g = per_page.groupBy("run_date", "category_tag").agg(
        F.sum("attempts").cast("long").alias("attempts"),
        F.sum("failed_attempts").cast("long").alias("failed_attempts"),
        F.sum("pages_ok").cast("long").alias("pages_ok"),
        F.sum("empty_pages").cast("long").alias("empty_pages"),
        F.sum("entries").cast("long").alias("entries"),
        F.max("announced_total").alias("announced_total"),
        F.min(F.col("page_ok").cast("int")).alias("_all_ok"),
    )
    return g.select("run_date", "category_tag", "attempts", "failed_attempts", "pages_ok", "empty_pages",
                    "entries", "announced_total",
                    F.when(F.col("_all_ok") == 1, F.lit("complete")).otherwise(F.lit("failed")).alias("outcome"))


def ft_refetch_plan(grid: DataFrame, outcomes_of_day: DataFrame) -> DataFrame:
    """Grid requests of a day to fetch again: searches with no landed row
    ('missing') or whose outcome is 'failed'. Landed searches outside the
    grid are ignored."""
    o = outcomes_of_day.select("rome_code", "contract_code", "outcome")
    j = grid.join(o, ["rome_code", "contract_code"], "left")
    reason = F.when(F.col("outcome").isNull(), F.lit("missing")).when(F.col("outcome") == "failed", F.lit("failed"))
    return j.select("rome_code", "contract_code", reason.alias("reason")).where(F.col("reason").isNotNull())


def az_refetch_plan(categories: DataFrame, pages_of_day: DataFrame) -> DataFrame:
    """Category pages of a day to fetch again: page 1 of a listed tag with
    no landed row ('missing'), and every page that has rows but none with
    status 200 and a parsed body ('failed')."""
    f = az_page_facts(pages_of_day)
    per_page = f.groupBy("category_tag", "page").agg(F.max((F.col("status") == 200) & F.col("parses")).alias("ok"))
    tags = categories.select(F.col("tag").alias("category_tag")).where("category_tag is not null").distinct()
    failed = per_page.where(~F.col("ok")).join(tags, "category_tag", "left_semi").select(
        "category_tag", "page", F.lit("failed").alias("reason"))
    missing = tags.join(per_page.select("category_tag").distinct(), "category_tag", "left_anti").select(
        "category_tag", F.lit(1).alias("page"), F.lit("missing").alias("reason"))
    return failed.unionByName(missing)


# ------------------------------------------------------------ quality

def _row_key(columns: list[str]) -> F.Column:
    """Stands for a row's texts where rows are only counted, so that counting
    shuffles none of them. Nulls and empty texts differ."""
    return F.sha2(F.to_json(F.array(*columns)), 256).alias("row_key")


def _counted_rows(entries: DataFrame, facts: list[str]) -> DataFrame:
    """Distinct rows per day with their facts and `n`, the number of entries
    that each stands for. Landed copies of an entry count once."""
    once = entries.select("run_date", "page_id", "entry_pos", "fetched_at", "offer_id", "row_key", *facts).distinct()
    return once.groupBy("run_date", "row_key", *facts).agg(F.count(F.lit(1)).alias("n"))


def ft_quality_report(pages: DataFrame, entries: DataFrame, communes: DataFrame) -> DataFrame:
    """Daily counts along the FT load. published + unknown_commune +
    rejected = silver for every day.

    Every entry is reduced to a digest and the facts that are counted before
    it is shuffled; one aggregation by day and digest gives the silver rows
    and how many bronze rows each stands for."""
    cols = schemas.FT_OFFER_COLUMNS
    place = ["run_date", "page_id", "entry_pos", "fetched_at", "offer_id"]
    cleaned = entries.select(*place, *[empty_to_null(F.col(c)).alias(c) for c in cols])
    flagged = cleaned.select("*", _row_key(cols), F.col("entreprise").isNull().alias("no_company"),
                             F.col("lieuTravail").isNull().alias("no_commune"), F.col("codeNaf").isNull().alias("no_naf"))
    flags = ["no_company", "no_commune", "no_naf"]
    staged = ft_offers.with_violations(ft_offers.as_offre_columns(flagged.fillna(schemas.FT_DEFAULTS), (*place, "row_key", *flags)))
    staged = staged.withColumn("ok", F.size("violations") == 0).withColumn("no_salary", F.col("salaire") == "None None None None")
    staged = _counted_rows(staged, [*flags, "code_commune", "ok", "no_salary"])
    ok = F.col("ok")
    known = communes.select("code_commune", F.lit(True).alias("_known"))
    s = staged.join(known, "code_commune", "left").groupBy("run_date").agg(
        F.sum("n").alias("entries"),
        F.count(F.lit(1)).alias("silver"),
        F.sum(F.when(F.col("no_company"), F.col("n"))).alias("no_company"),
        F.sum(F.when(F.col("no_commune"), F.col("n"))).alias("no_commune"),
        F.sum(F.when(F.col("no_naf"), F.col("n"))).alias("no_naf"),
        F.sum(F.when(F.col("no_salary"), F.col("n"))).alias("no_salary_object"),
        _n(~ok).alias("rejected"),
        _n(ok & F.col("_known").isNull()).alias("unknown_commune"),
        _n(ok & F.col("_known")).alias("published"),
    )
    days = pages.select("run_date").distinct()
    out = days.join(s, "run_date", "left")
    cols_out = ["entries", "silver", "no_company", "no_commune", "no_naf", "no_salary_object", "rejected",
                "unknown_commune", "published"]
    return out.select("run_date", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in cols_out])


def az_quality_report(pages: DataFrame, entries: DataFrame, pairs: DataFrame) -> DataFrame:
    """Daily counts along the AZ load: entries >= distinct_rows >=
    category_ok >= cleaned >= matched, and published >= matched.

    As in the FT report, digests and facts are shuffled instead of texts."""
    cat_ok = az_offers.category_ok()
    keyed = entries.select("*", _row_key(schemas.AZ_OFFER_COLUMNS), cat_ok.alias("_cat"), (cat_ok & az_offers.contract_ok()).alias("_clean"),
                           F.col("salary_max").try_cast("float").isNull().alias("_no_salary"), F.col("location").alias("lieu"))
    keyed = _counted_rows(places.with_place_key(keyed), ["_cat", "_clean", "_no_salary", "commune"])
    counts_per_key = pairs.groupBy("commune").agg(F.count(F.lit(1)).alias("_pairs"))
    m = keyed.join(counts_per_key, "commune", "left")
    s = m.groupBy("run_date").agg(
        F.sum("n").alias("entries"),
        F.count(F.lit(1)).alias("distinct_rows"),
        _n(F.col("_cat")).alias("category_ok"),
        _n(F.col("_clean")).alias("cleaned"),
        _n(F.col("_clean") & F.col("_pairs").isNotNull()).alias("matched"),
        F.sum(F.when(F.col("_clean"), F.coalesce(F.col("_pairs"), F.lit(0))).otherwise(F.lit(0))).alias("published"),
        _n(F.col("_clean") & F.col("_no_salary")).alias("no_salary"),
    )
    days = pages.select("run_date").distinct()
    out = days.join(s, "run_date", "left")
    cols = ["entries", "distinct_rows", "category_ok", "cleaned", "matched", "published", "no_salary"]
    return out.select("run_date", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in cols])


def unknown_code_report(flat_all: DataFrame, rome_list: DataFrame, naf_list: DataFrame,
                        contract_list: DataFrame) -> DataFrame:
    """Occupation, industry and contract codes used by FT entries but absent
    from the fetched code lists, with occurrences and distinct days.

    One pass over the entries: each entry yields its three (kind, code)
    uses, which are anti-joined to the three code lists tagged by kind
    (bounded provider lists) and then counted."""
    uses = flat_all.select("run_date", F.explode(F.array(
        F.struct(F.lit("rome").alias("kind"), F.col("romeCode").alias("code")),
        F.struct(F.lit("naf").alias("kind"), F.col("codeNaf").alias("code")),
        F.struct(F.lit("contrat").alias("kind"), F.col("typeContrat").alias("code")),
    )).alias("u")).select("run_date", "u.kind", "u.code").where(F.col("code").isNotNull())
    listed = (rome_list.select(F.lit("rome").alias("kind"), "code")
              .unionByName(naf_list.select(F.lit("naf").alias("kind"), "code"))
              .unionByName(contract_list.select(F.lit("contrat").alias("kind"), "code"))
              .where(F.col("code").isNotNull()).distinct())
    unknown = uses.join(listed, ["kind", "code"], "left_anti")
    return unknown.groupBy("kind", "code").agg(F.count(F.lit(1)).alias("occurrences"),
                                              F.countDistinct("run_date").alias("days"))


def page_schema_audit(pages: DataFrame) -> DataFrame:
    """Entries of landed FT pages grouped by the sorted list of their
    top-level keys with a non-null value: count, first and last day.

    Entries are read as maps, so every key is seen whatever the declared
    offer schema; each body is parsed once (an unreadable body gives a null
    array and no entry)."""
    schema = T.StructType([T.StructField("resultats", T.ArrayType(T.MapType(T.StringType(), T.StringType())))])
    arr = F.from_json(F.col("body"), schema).getField("resultats")
    p = pages.where(F.col("status").isin(FT_OK_STATUSES)).select("page_id", "run_date", arr.alias("arr"))
    e = p.select("page_id", "run_date", F.posexplode_outer("arr").alias("entry_pos", "m")).where("entry_pos is not null")
    e = e.select("page_id", "entry_pos", "run_date",
                 F.array_sort(F.map_keys(F.map_filter("m", lambda k, v: v.isNotNull()))).alias("keys"))
    e = e.distinct()
    return e.groupBy("keys").agg(F.count(F.lit(1)).alias("entries"), F.min("run_date").alias("first_day"),
                                 F.max("run_date").alias("last_day"))


def late_page_report(ft_pages: DataFrame, az_pages: DataFrame) -> DataFrame:
    """Per source and day: landed pages, pages fetched after their day (UTC)
    and the longest delay in days."""
    def one(pages: DataFrame, source: str) -> DataFrame:
        p = pages.select("page_id", "run_date", "fetched_at").distinct()
        delay = F.datediff(utc_date(F.col("fetched_at")), F.col("run_date"))
        return p.groupBy("run_date").agg(
            F.count(F.lit(1)).alias("pages"),
            _n(delay > 0).alias("late_pages"),
            F.coalesce(F.max(F.when(delay > 0, delay)), F.lit(0)).cast("int").alias("max_delay_days"),
        ).select(F.lit(source).alias("source"), "run_date", "pages", "late_pages", "max_delay_days")
    return one(ft_pages, "ft").unionByName(one(az_pages, "az"))


def daily_offer_trend(ft_flat_all: DataFrame, az_flat_all: DataFrame) -> DataFrame:
    """Per source and day: distinct offers seen, and those seen for the first
    time. Per source the new offers add up to its distinct offers."""
    ids = (ft_flat_all.select(F.lit("ft").alias("source"), "offer_id", "run_date")
           .unionByName(az_flat_all.select(F.lit("az").alias("source"), "offer_id", "run_date"))
           .where(F.col("offer_id").isNotNull()).distinct())
    first = F.min("run_date").over(Window.partitionBy("source", "offer_id"))
    ids = ids.withColumn("_first", first)
    return ids.groupBy("source", "run_date").agg(
        F.count(F.lit(1)).alias("offers_seen"),
        _n(F.col("run_date") == F.col("_first")).alias("new_offers"),
    )


def commune_trend(published: DataFrame, communes: DataFrame) -> DataFrame:
    """Published offers per day and commune, counted before the join with the
    communes' names. ``published`` has run_date and code_commune."""
    counts = published.groupBy("run_date", "code_commune").agg(F.count(F.lit(1)).alias("nombre_offres"))
    names = communes.select("code_commune", F.col("libelle").alias("ville"))
    return counts.join(names, "code_commune").select("run_date", "code_commune", "ville", "nombre_offres")
