"""Salaries of FT offers, read from their texts, per offer, occupation and
department."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerflow.operators.history import offer_history

_NUMBER = r"([0-9]+(?:\.[0-9]+)?)"
#: How a salary is stated: period, least amount, most, months a year.
_STATED = rf"^(Mensuel|Annuel|Horaire) de {_NUMBER} Euros(?: à {_NUMBER} Euros)?(?: sur {_NUMBER} mois)?"
HOURS_A_YEAR = 1820


def salary_amounts(text: Column) -> Column:
    """Period and monthly and yearly amounts that a salary text states, all null
    if it states none. A year has 12 months unless the text gives another number
    above 0; an hourly salary is taken for a full-time year of 12 months."""
    part = lambda k: F.regexp_extract(text, _STATED, k)
    period = F.nullif(part(1), F.lit(""))
    least = part(2).try_cast("double")
    most = F.coalesce(part(3).try_cast("double"), least)
    months = F.coalesce(F.nullif(part(4).try_cast("double"), F.lit(0.0)), F.lit(12.0))

    def yearly(x: Column) -> Column:
        return F.when(period == "Mensuel", x * months).when(period == "Annuel", x).when(period == "Horaire", x * HOURS_A_YEAR)

    def monthly(x: Column) -> Column:
        return F.when(period == "Mensuel", x).when(period == "Annuel", x / months).when(period == "Horaire", x * HOURS_A_YEAR / 12)

    return F.struct(period.alias("periode"), monthly(least).alias("mensuel_min"), monthly(most).alias("mensuel_max"),
                    yearly(least).alias("annuel_min"), yearly(most).alias("annuel_max"))


def yearly_salary(text: Column) -> Column:
    """The middle of the yearly salary that a text states."""
    amounts = salary_amounts(text)
    return (amounts["annuel_min"] + amounts["annuel_max"]) / 2


def salaries_per_job(entries: DataFrame, rome_list: DataFrame) -> DataFrame:
    """Offers of each occupation, how many state a salary, and the lowest, median
    and highest. An offer counts once, by its latest sighting."""
    offers = offer_history(entries, ["romeCode", "salaire"]).select("romeCode", yearly_salary(F.col("salaire")).alias("salary"))
    jobs = offers.groupBy("romeCode").agg(
        F.count(F.lit(1)).alias("offers"), F.count("salary").alias("with_salary"), F.min("salary").alias("lowest"),
        F.median("salary").alias("median"), F.max("salary").alias("highest"))
    labels = rome_list.groupBy(F.col("code").alias("romeCode")).agg(F.min_by("libelle", "list_pos").alias("metier"))
    return jobs.join(labels, "romeCode", "left").select("romeCode", "metier", "offers", "with_salary", "lowest", "median", "highest")


def department_months(entries: DataFrame, communes: DataFrame) -> DataFrame:
    """Per department and month, the offers first seen then, the share of
    permanent contracts among them, their median yearly salary and their most
    frequent occupation. Offers in no known commune are left out."""
    offers = offer_history(entries, ["romeCode", "typeContrat", "lieuTravail", "salaire"])
    offers = offers.join(communes.select(F.col("code_commune").alias("lieuTravail"), "code_departement"), "lieuTravail")
    permanent = F.coalesce(F.col("typeContrat") == "CDI", F.lit(False)).cast("int")
    return offers.groupBy(F.trunc("first_seen", "month").alias("month"), "code_departement").agg(
        F.count(F.lit(1)).alias("new_offers"), F.avg(permanent).alias("cdi_share"),
        F.median(yearly_salary(F.col("salaire"))).alias("median_salary"), F.mode("romeCode", True).alias("top_rome"))
