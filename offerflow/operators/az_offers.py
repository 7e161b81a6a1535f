"""AZ offer cleaning: deduplication, category and contract filters, French
labels and typed dates and salaries.

The order of steps matters and follows the daily job: deduplication comes
first, on the raw eleven text fields (rows that differ only in coordinates
both stay), then the filters and recodings. Only the deduplication
shuffles; everything else is a narrow projection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerflow import schemas
from offerflow.functions import contract_recode, leading_date, sector_label, to_float

AZ_CLEAN_COLUMNS = ["titre", "description", "secteur", "entreprise", "lieu", "type_contrat",
                    "salaire_min", "salaire_max", "date_creation", "longitude", "latitude"]


def category_ok() -> F.Column:
    """Category label starts with ``Emplois`` or equals ``Unknown``
    (case-sensitive); null labels and repeated header rows fail."""
    c = F.col("category")
    return F.coalesce(c.startswith("Emplois") | (c == "Unknown"), F.lit(False))


def contract_ok() -> F.Column:
    c = F.col("contract_type")
    return c.isNull() | c.isin("contract", "permanent")


def distinct_rows(bronze: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """One row per distinct eleven-field combination, null equal to null
    (within each value of the ``by`` columns)."""
    return bronze.select(*by, *schemas.AZ_OFFER_COLUMNS).dropDuplicates()


def clean(bronze: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Cleaned AZ offers from the eleven bronze text fields. Columns in
    ``by`` (such as ``run_date``) are kept, and deduplication happens within
    each of their values."""
    d = distinct_rows(bronze, by).where(category_ok()).where(contract_ok())
    return d.select(*by,
        F.col("title").alias("titre"),
        F.col("description"),
        sector_label(F.col("category")).alias("secteur"),
        F.col("company").alias("entreprise"),
        F.col("location").alias("lieu"),
        contract_recode(F.col("contract_type"), schemas.AZ_NO_CONTRACT).alias("type_contrat"),
        to_float(F.col("salary_min")).alias("salaire_min"),
        to_float(F.col("salary_max")).alias("salaire_max"),
        leading_date(F.col("created")).alias("date_creation"),
        F.col("longitude"),
        F.col("latitude"),
    )
