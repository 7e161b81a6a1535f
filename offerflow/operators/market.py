"""The stock of open FT offers, how long offers stay online, and the words that
set occupations apart."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offerflow import schemas
from offerflow.operators.distances import position
from offerflow.operators.history import SIGHTING_ORDER, offer_history
from offerflow.operators.reports import ft_search_outcome
from offerflow.sources import pages as P

SEARCH = ["rome_code", "contract_code"]


def _searched_days(pages: DataFrame, usable: Column) -> DataFrame:
    """The searches (run_date, rome_code, contract_code) whose ``outcome`` and
    landed ``statuses`` are ``usable``."""
    statuses = pages.groupBy("run_date", *SEARCH).agg(F.collect_set("status").alias("statuses"))
    return ft_search_outcome(pages).join(statuses, ["run_date", *SEARCH]).where(usable).select("run_date", *SEARCH)


def _latest_answers(pages: DataFrame, run_date: dt.date | str) -> DataFrame:
    """The pages with which each search was last answered by a day."""
    pages = pages.where(F.col("run_date") <= F.lit(str(run_date)).cast("date"))
    answered = (F.col("outcome") != "failed") & F.arrays_overlap("statuses", F.array(*map(F.lit, (200, 204, 206))))
    latest = _searched_days(pages, answered).groupBy(*SEARCH).agg(F.max("run_date").alias("run_date"))
    return pages.join(latest, ["run_date", *SEARCH], "left_semi")


def open_offers(pages: DataFrame, run_date: dt.date | str) -> DataFrame:
    """The FT offers open on a day. Each search counts as it was last answered
    by then, so one that failed since keeps its offers."""
    found = offer_history(P.ft_entries(_latest_answers(pages, run_date)), list(schemas.FT_OFFER_COLUMNS))
    return found.select("offer_id", F.col("last_seen").alias("collected_on"), *schemas.FT_OFFER_COLUMNS)


def open_offer_points(pages: DataFrame, run_date: dt.date | str) -> DataFrame:
    """offer_id and coordinates (``at``) of the same offers, where they have any."""
    place = F.col("o.lieuTravail")
    entries = P.entries_of(P.ft_landed(_latest_answers(pages, run_date))).select(
        F.col("o.id").alias("offer_id"), *SIGHTING_ORDER, position(place["latitude"], place["longitude"]).alias("at"))
    return offer_history(entries, ["at"]).select("offer_id", "at").where("at is not null")


def vacancy_durations(pages: DataFrame) -> DataFrame:
    """Per occupation the offers that closed, those still open, and the median
    number of days from an offer's first sighting to its closing.

    An offer closes on the first day after its last sighting on which its search
    was answered in full. Those days are kept as one sorted list for each
    search, at most one entry a day, so a search with many offers needs no
    window over them."""
    complete = (F.col("outcome") == "complete") | (F.col("outcome") == "empty") & F.array_contains("statuses", 204)
    days = _searched_days(pages, complete).groupBy(*SEARCH).agg(F.array_sort(F.collect_set("run_date")).alias("days"))
    entries = P.entries_of(P.ft_landed(pages, None, tuple(SEARCH))).where("o.id is not null")
    latest = F.max_by(F.struct(F.col("o.romeCode").alias("romeCode"), *SEARCH), F.struct(*SIGHTING_ORDER))
    offers = entries.groupBy(F.col("o.id").alias("offer_id")).agg(F.min("run_date").alias("first"), F.max("run_date").alias("last"), latest.alias("latest"))
    offers = offers.select("first", "last", "latest.*").join(days, SEARCH, "left")
    closed = F.array_min(F.filter("days", lambda day: day > F.col("last")))
    duration = F.date_diff(closed, F.col("first"))
    return offers.withColumn("duration", duration).groupBy("romeCode").agg(
        F.count("duration").alias("closed_offers"), F.count_if(F.col("duration").isNull()).alias("open_offers"),
        F.median("duration").cast("double").alias("median_days"))


def key_terms(pages: DataFrame, terms: int = 10) -> DataFrame:
    """The words most typical of each occupation's offers: those whose share of
    its offers exceeds their share of all offers most. An offer counts once for
    a word, however often it has it."""
    offers = offer_history(P.ft_entries(pages), ["romeCode", "intitule", "description"]).where("romeCode is not null")
    words = F.regexp_extract_all(F.concat_ws(" ", "intitule", "description"), F.lit(r"(\p{L}+)"))
    offers = offers.select("romeCode", F.array_distinct(F.transform(words, F.lower)).alias("words"))
    # One row per occupation and word leaves the shuffle; all later steps work on these.
    held = offers.select("romeCode", F.explode("words").alias("term")).groupBy("romeCode", "term").agg(F.count(F.lit(1)).alias("offers"))
    of_job = offers.groupBy("romeCode").agg(F.count(F.lit(1)).alias("in_job"))
    everywhere = held.groupBy("term").agg(F.sum("offers").alias("everywhere"))
    total = of_job.agg(F.sum("in_job").alias("total"))
    score = F.round(F.col("offers") / F.col("in_job") - F.col("everywhere") / F.col("total"), 9)
    scored = held.join(everywhere, "term").join(of_job, "romeCode").crossJoin(F.broadcast(total)).withColumn("score", score)
    rank = F.row_number().over(Window.partitionBy("romeCode").orderBy(F.desc("score"), "term"))
    return scored.withColumn("rank", rank).where(F.col("rank") <= terms).select("romeCode", "rank", "term", "offers", "score")
