"""FT dimension tables built from the fetched code lists.

The code lists are the provider's own code lists (occupations, industries,
communes, contract types): their size is set by the provider and does not
grow with the offer volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from offerflow import schemas
from offerflow.functions import to_int
from offerflow.operators.ordering import dense_row_number

_SEED_SCHEMA = T.StructType([
    T.StructField("code", T.StringType()),
    T.StructField("code_postal", T.StringType()),
    T.StructField("libelle", T.StringType()),
    T.StructField("code_departement", T.StringType()),
    T.StructField("seed_pos", T.IntegerType()),
])


class DimensionCheckError(ValueError):
    """A dimension key occurs more than once."""


def commune_seeds(spark: SparkSession, seeds=None) -> DataFrame:
    rows = [(c, p, lab, dep, i) for i, (c, p, lab, dep) in enumerate(seeds or schemas.COMMUNE_SEEDS)]
    return schemas.literal_rows(spark, rows, _SEED_SCHEMA)


def commune_dimension(commune_list: DataFrame, seeds: DataFrame) -> DataFrame:
    """Seeds first, then list rows by ``list_pos``; a code is inserted only
    when not yet present, so a seed beats the list and an earlier list row a
    later one. Null codes are skipped. ``code_postal`` becomes an integer
    (leading zeros lost, non-numeric text null).

    One aggregation keyed by code picks the winning row (``min_by`` on the
    insertion order), with partial aggregation before the shuffle."""
    s = seeds.select("code", "code_postal", "libelle", "code_departement",
                     F.lit(0).alias("src"), F.col("seed_pos").cast("long").alias("pos"))
    lst = commune_list.select("code", "code_postal", "libelle", "code_departement",
                              F.lit(1).alias("src"), F.col("list_pos").cast("long").alias("pos"))
    allrows = s.unionByName(lst).where(F.col("code").isNotNull())
    best = allrows.groupBy("code").agg(
        F.min_by(F.struct("code_postal", "libelle", "code_departement"),
                 F.struct("src", "pos")).alias("r"))
    return best.select(
        F.col("code").alias("code_commune"),
        to_int(F.col("r.code_postal")).alias("code_postal"),
        F.col("r.libelle").alias("libelle"),
        F.col("r.code_departement").alias("code_departement"),
    )


def commune_codes(commune_list: DataFrame, seeds: DataFrame) -> DataFrame:
    """The codes of the commune dimension (seed and listed codes, not null),
    repeats possible: enough for existence tests such as semi and anti
    joins, without the aggregation that picks each code's row."""
    return (seeds.select(F.col("code").alias("code_commune"))
            .unionByName(commune_list.select(F.col("code").alias("code_commune")))
            .where(F.col("code_commune").isNotNull()))


def commune_export(commune_list: DataFrame, seeds: DataFrame, n_seeds: int) -> DataFrame:
    """The seeds followed by every list row, repeats kept, numbered from 0:
    seeds 0..n-1 in seed order, then list rows by ascending ``list_pos``."""
    s = seeds.select(F.col("seed_pos").cast("long").alias("row_pos"),
                     F.col("code").alias("code_commune"), "code_postal", "libelle", "code_departement")
    lst = dense_row_number(commune_list, [F.col("list_pos").asc()], "row_pos", start=n_seeds)
    return s.unionByName(lst.select("row_pos", F.col("code").alias("code_commune"), "code_postal",
                                    "libelle", "code_departement"))


def metier(rome_list: DataFrame) -> DataFrame:
    return rome_list.select(F.col("code").alias("code_rome"), "libelle")


def secteur(naf_list: DataFrame, spark: SparkSession) -> DataFrame:
    """Industry list plus the sentinel row for offers without a NAF code."""
    sentinel = schemas.literal_rows(spark, [schemas.SECTOR_SENTINEL], T.StructType(
        [T.StructField("code_naf", T.StringType()), T.StructField("libelle", T.StringType())]))
    return naf_list.select(F.col("code").alias("code_naf"), "libelle").unionByName(sentinel)


def type_contrat(contract_list: DataFrame) -> DataFrame:
    return contract_list.select(F.col("code").alias("code_contrat"), "libelle")


def duplicate_keys(dim: DataFrame, key: str) -> DataFrame:
    """Keys listed more than once."""
    return dim.groupBy(key).count().where(F.col("count") > 1).select(key)


def all_dimensions(rome_list: DataFrame, naf_list: DataFrame, commune_list: DataFrame,
                   contract_list: DataFrame, spark: SparkSession) -> dict[str, DataFrame]:
    """The four dimension tables, by name."""
    return {
        "metier": metier(rome_list),
        "secteur": secteur(naf_list, spark),
        "type_contrat": type_contrat(contract_list),
        "commune": commune_dimension(commune_list, commune_seeds(spark)),
    }


def check_unique(dims: dict[str, DataFrame]) -> list[str]:
    """Names of the dimensions (other than communes, whose repeats are
    resolved) that list a key twice. One small aggregation per list."""
    keys = {"metier": "code_rome", "secteur": "code_naf", "type_contrat": "code_contrat"}
    return [name for name, key in keys.items() if name in dims and duplicate_keys(dims[name], key).take(1)]


def dimensions_long(dims: dict[str, DataFrame]) -> DataFrame:
    """All four dimensions as one result of (dimension, code, libelle,
    code_postal, code_departement)."""
    def simple(name, key):
        return dims[name].select(F.lit(name).alias("dimension"), F.col(key).alias("code"), "libelle",
                                 F.lit(None).cast("int").alias("code_postal"),
                                 F.lit(None).cast("string").alias("code_departement"))
    c = dims["commune"].select(F.lit("commune").alias("dimension"), F.col("code_commune").alias("code"),
                               "libelle", "code_postal", "code_departement")
    return (simple("metier", "code_rome").unionByName(simple("secteur", "code_naf"))
            .unionByName(simple("type_contrat", "code_contrat")).unionByName(c))
