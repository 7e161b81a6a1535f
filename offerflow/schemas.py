"""Declared schemas, column widths, defaults and seed rows.

Every table the engine reads or writes has one declared ``StructType``;
nothing is inferred.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()

# ---------------------------------------------------------------- raw inputs

FT_SEARCH_PAGES = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("run_date", T.DateType()),
    T.StructField("rome_code", S),
    T.StructField("contract_code", S),
    T.StructField("range_start", T.IntegerType()),
    T.StructField("range_end", T.IntegerType()),
    T.StructField("attempt", T.IntegerType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("content_range", S),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("body", S),
])

AZ_SEARCH_PAGES = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("run_date", T.DateType()),
    T.StructField("category_tag", S),
    T.StructField("page", T.IntegerType()),
    T.StructField("attempt", T.IntegerType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("body", S),
])

# ------------------------------------------------------ JSON page bodies

_FT_SALARY = T.StructType([T.StructField(n, S) for n in ("libelle", "commentaire", "complement1", "complement2")])

FT_OFFER_JSON = T.StructType([
    T.StructField("id", S),
    T.StructField("romeCode", S),
    T.StructField("codeNAF", S),
    T.StructField("typeContrat", S),
    T.StructField("lieuTravail", T.StructType([T.StructField(n, S) for n in ("commune", "latitude", "longitude")])),
    T.StructField("intitule", S),
    T.StructField("entreprise", T.StructType([T.StructField("nom", S)])),
    T.StructField("dateCreation", S),
    T.StructField("salaire", _FT_SALARY),
    T.StructField("description", S),
])

FT_PAGE_JSON = T.StructType([T.StructField("resultats", T.ArrayType(FT_OFFER_JSON))])

AZ_OFFER_JSON = T.StructType([
    T.StructField("id", S),
    T.StructField("title", S),
    T.StructField("company", T.StructType([T.StructField("display_name", S)])),
    T.StructField("location", T.StructType([T.StructField("display_name", S)])),
    T.StructField("category", T.StructType([T.StructField("label", S)])),
    T.StructField("description", S),
    T.StructField("created", S),
    T.StructField("salary_max", S),
    T.StructField("salary_min", S),
    T.StructField("contract_type", S),
    T.StructField("longitude", S),
    T.StructField("latitude", S),
])

# Numbers are read as their JSON text and made canonical afterwards, so that
# a number written as a string never marks the whole body unreadable.
AZ_PAGE_JSON = T.StructType([
    T.StructField("count", S),
    T.StructField("results", T.ArrayType(AZ_OFFER_JSON)),
])

# ------------------------------------------------------------ flat offers

FT_OFFER_COLUMNS = ["romeCode", "codeNaf", "typeContrat", "lieuTravail", "intitule",
                    "entreprise", "dateCreation", "salaire", "description"]
FT_BRONZE = T.StructType([T.StructField(c, S) for c in FT_OFFER_COLUMNS])

AZ_OFFER_COLUMNS = ["title", "company", "location", "category", "description", "created",
                    "salary_max", "salary_min", "contract_type", "longitude", "latitude"]
AZ_BRONZE = T.StructType([T.StructField(c, S) for c in AZ_OFFER_COLUMNS])

# Names of the offer table columns, in the order of the silver file.
OFFRE_TEXT_COLUMNS = ["code_rome", "code_naf", "code_contrat", "code_commune", "intitule",
                      "nom_entreprise", "date_creation", "salaire", "description_"]

# Widths of the offer table's text columns (date_creation is a date).
OFFRE_WIDTHS = {
    "code_rome": 5,
    "code_naf": 6,
    "code_contrat": 3,
    "code_commune": 5,
    "intitule": 500,
    "nom_entreprise": 1000,
    "salaire": 1000,
    "description_": 10000,
}

OFFRE = T.StructType([
    T.StructField("id_offre", T.LongType(), False),
    T.StructField("code_rome", S),
    T.StructField("code_naf", S),
    T.StructField("code_contrat", S),
    T.StructField("code_commune", S),
    T.StructField("intitule", S),
    T.StructField("nom_entreprise", S),
    T.StructField("date_creation", T.DateType()),
    T.StructField("salaire", S),
    T.StructField("description_", S),
])

AZ_OFFRES_COLUMNS = ["titre", "description", "secteur", "entreprise", "code_postal",
                     "type_contrat", "salaire_min", "salaire_max", "date_creation"]

# ------------------------------------------------------------- defaults

# Values the silver step writes into missing FT fields (after deduplication).
FT_DEFAULTS = {
    "salaire": "39800",
    "entreprise": "NoName",
    "lieuTravail": "00000",
    "codeNaf": "00.00X",
}

# Sentinel industry row, so that offers with the default NAF code still join.
SECTOR_SENTINEL = ("00.00X", "NoName")

# Contract label given to AZ offers that state no contract type.
AZ_NO_CONTRACT = "non communiqué"

# Fixed commune rows inserted before the fetched list:
# (code, postcode, label, department), in insertion order.
COMMUNE_SEEDS = [
    ("00000", "0", "Noname", "000"),
    ("75056", "75000", "Paris", "75"),
    ("69152", "69310", "Paris", "75"),
    ("13055", "13000", "Marseille", "13"),
    ("69123", "69000", "Lyon", "69"),
    ("50602", "50110", "Tourlaville", "50"),
    ("50015", "50660", "Annoville", "50"),
    ("75007", "70107", "7eme Paris", "75"),
    ("01039", "1350", "Beon", "01"),
    ("85041", "64410", "CEZAIS", "85"),
]

# Large cities the gazetteer lists only by district: (place key, postcode).
CITY_POSTCODES = [("paris", "75000"), ("lyon", "69000"), ("marseille", "13000")]

# Data-engineering selection: title/description keywords and occupation codes.
DATA_ENGINEERING_KEYWORDS = ["data engineer", "ingénieur data"]
DATA_ENGINEERING_ROME_CODES = ["M1811"]

# Provider cap on the results of one FT search.
FT_RESULT_CAP = 3150
FT_PAGE_SIZE = 150


def literal_rows(spark, rows: list[tuple], schema: T.StructType):
    """A small fixed set of rows as a plan of literals, so the planner knows
    its size (and broadcasts it in joins) instead of treating it as an
    external dataset of unknown size."""
    from pyspark.sql import functions as F
    if not rows:
        return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])
    structs = [F.struct(*[F.lit(v).cast(f.dataType).alias(f.name) for v, f in zip(r, schema.fields)]) for r in rows]
    return spark.range(1).select(F.inline(F.array(*structs)))
