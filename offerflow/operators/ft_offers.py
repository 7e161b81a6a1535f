"""FT offer cleaning, validation and publication.

bronze (nine text columns) -> silver: empty strings to null, one row per
distinct row, then defaults. silver -> offer table: column names of the
table, width and date checks, a semi join to the commune dimension and a
surrogate key. The only shuffle is the deduplication; the commune
dimension is a bounded code list, joined by a broadcast hash join when its
measured size allows it (and a sort-merge join otherwise).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerflow import schemas
from offerflow.functions import empty_to_null, is_iso_date_text, leading_date


def silver(bronze: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Silver snapshot of FT bronze rows.

    Empty strings count as null; one row is kept per distinct combination
    of the nine columns (null equal to null, case and spaces significant);
    then the four defaults fill missing salary, company, commune and
    industry. Defaults come after deduplication, so rows that only become
    equal through a default stay separate. Columns in ``by`` (such as
    ``run_date``) are kept and deduplication happens within each of their
    values, so many days are cleaned in one pass."""
    cols = schemas.FT_OFFER_COLUMNS
    cleaned = bronze.select(*by, *[empty_to_null(F.col(c)).alias(c) for c in cols])
    return cleaned.dropDuplicates().fillna(schemas.FT_DEFAULTS)


def as_offre_columns(silver_rows: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Silver columns renamed, by position, to the offer table's names."""
    return silver_rows.select(*by, *[F.col(a).alias(b) for a, b in
                                     zip(schemas.FT_OFFER_COLUMNS, schemas.OFFRE_TEXT_COLUMNS)])


def _too_wide(c: str, width: int):
    col = F.col(c)
    beyond = F.substring(col, width + 1, 1 << 30)
    return (F.length(col) > width) & (F.rtrim(beyond) != "")


def with_violations(staged: DataFrame) -> DataFrame:
    """Adds ``violations``: the names, in column order, of the columns the
    offer table would refuse. A text is refused when longer than its width,
    unless everything beyond the width is spaces; a date when it is not a
    yyyy-MM-dd date optionally followed by a ``T`` part."""
    checks = []
    for c in schemas.OFFRE_TEXT_COLUMNS:
        if c == "date_creation":
            bad = F.col(c).isNotNull() & ~is_iso_date_text(F.col(c))
        else:
            bad = _too_wide(c, schemas.OFFRE_WIDTHS[c])
        checks.append(F.when(bad, F.lit(c)))
    return staged.withColumn("violations", F.array_compact(F.array(*checks)))


def rejects(staged: DataFrame) -> DataFrame:
    """Staged rows the offer table would refuse, with their violations."""
    return with_violations(staged).where(F.size("violations") > 0)


def valid_rows(staged: DataFrame) -> DataFrame:
    """Staged rows with no violation."""
    return with_violations(staged).where(F.size("violations") == 0).drop("violations")


def orphan_communes(valid: DataFrame, communes: DataFrame) -> DataFrame:
    """Distinct non-null commune codes of valid rows that the commune
    dimension lacks (exact text comparison). ``communes`` needs only a
    ``code_commune`` column; repeated codes are harmless."""
    dim = communes.select(F.col("code_commune"))
    return (valid.where(F.col("code_commune").isNotNull())
            .select("code_commune")
            .join(dim, "code_commune", "left_anti")
            .distinct())


def known_commune_rows(valid: DataFrame, communes: DataFrame) -> DataFrame:
    """Valid rows whose commune code is in the dimension; null and unknown
    codes drop. ``communes`` needs only a ``code_commune`` column; repeated
    codes are harmless in a semi join."""
    return valid.join(communes.select("code_commune"), "code_commune", "left_semi")


def to_offre(rows: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Typed offer table rows: values longer than their width only by
    trailing spaces are cut to the width, the creation date is the date of
    its first ten characters, and each row gets a unique ``id_offre``."""
    out = []
    for c in schemas.OFFRE_TEXT_COLUMNS:
        if c == "date_creation":
            out.append(leading_date(F.col(c)).alias(c))
        else:
            w = schemas.OFFRE_WIDTHS[c]
            out.append(F.when(F.length(c) > w, F.substring(c, 1, w)).otherwise(F.col(c)).alias(c))
    typed = rows.select(*by, *out)
    return typed.select(*by, F.monotonically_increasing_id().alias("id_offre"), *schemas.OFFRE_TEXT_COLUMNS)


def publish_rows(staged: DataFrame, communes: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """The offer table content for staged silver rows: valid rows with a
    known commune, typed and keyed."""
    return to_offre(known_commune_rows(valid_rows(staged), communes), by)


def is_data_engineering(keywords: list[str] | None = None, rome_codes: list[str] | None = None):
    """Data-engineering selection over offer table rows: title or
    description contains a keyword (case ignored, accents significant), or
    the occupation code is one of ``rome_codes``."""
    from offerflow.functions import contains_any_ci
    kw = keywords if keywords is not None else schemas.DATA_ENGINEERING_KEYWORDS
    codes = rome_codes if rome_codes is not None else schemas.DATA_ENGINEERING_ROME_CODES
    return (contains_any_ci(F.col("intitule"), kw) | contains_any_ci(F.col("description_"), kw)
            | F.coalesce(F.col("code_rome").isin(codes), F.lit(False)))
