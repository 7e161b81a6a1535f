"""File sinks and scans: bronze and silver CSV snapshots, JSON Lines dumps,
code-list exports and Parquet tables.

Daily outputs are directories partitioned by ``run_date`` and written with
partition overwrite, so a rerun of a day replaces exactly that day's
partition, even by nothing, and leaves the others alone; Spark's commit protocol only
publishes a partition's files when the job succeeds. All reads use a
declared schema.

CSV fidelity: values may hold the delimiter, quotes, CR, LF and outer
spaces. Writers quote every value, keep outer spaces and use LF line
endings; readers parse multi-line values with the same quote and escape
characters. An empty string reads back as null.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from offerflow import schemas
from offerflow.functions import empty_to_null

PIPE = "|"

_KEEP_SPACES = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def _day_literal(run_date) -> F.Column:
    return F.lit(str(run_date)).cast("date")


def _with_day(df: DataFrame, run_date) -> DataFrame:
    if "run_date" in df.columns and (run_date is None or isinstance(run_date, (list, tuple, set))):
        return df
    return df.withColumn("run_date", _day_literal(run_date))


def _days_filter(df: DataFrame, run_date) -> DataFrame:
    """Rows of one day, of a list of days, or all rows (None)."""
    if run_date is None:
        return df
    if isinstance(run_date, (list, tuple, set)):
        return df.where(F.col("run_date").isin([_day_literal(d) for d in run_date]))
    return df.where(F.col("run_date") == _day_literal(run_date))


def _overwrite_days(df: DataFrame, root: str, run_date) -> tuple[DataFrameWriter, str]:
    """Writer and path that replace the days of ``df``. A single day's folder is
    replaced even if the day has no rows now, so a rerun leaves no old ones.
    Several days are left to `_replace_days`."""
    if run_date is None:
        return df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run_date"), root
    return df.drop("run_date").write.mode("overwrite").option("partitionOverwriteMode", "static"), f"{root}/run_date={run_date}"


def _replace_days(df: DataFrame, root: str, run_date, save: Callable[[DataFrameWriter, str], None]) -> None:
    """Replace one day, or each of a list of days, by the rows of ``df``. Days of
    the list that have no rows now are emptied; all others are left alone."""
    if not isinstance(run_date, (list, tuple, set)):
        return save(*_overwrite_days(df, root, run_date))
    if len(run_date) == 1:
        return save(*_overwrite_days(df, root, *run_date))
    written = Observation()
    save(*_overwrite_days(df.observe(written, F.collect_set("run_date").alias("days")), root, None))
    filled = {str(day) for day in written.get["days"]}
    for day in sorted({str(day) for day in run_date} - filled):
        folder = df.sparkSession.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{root}/run_date={day}")
        if folder.getFileSystem(df.sparkSession.sparkContext._jsc.hadoopConfiguration()).exists(folder):
            save(*_overwrite_days(df.where(F.lit(False)), root, day))


def _nulls_for_empty(df: DataFrame, cols: list[str]) -> DataFrame:
    return df.select(*[empty_to_null(F.col(c)).alias(c) if c in cols else F.col(c) for c in df.columns])


# ------------------------------------------------------------ FT bronze

FT_BRONZE_OPTIONS = {"sep": ",", "quote": PIPE, "escape": PIPE, "lineSep": "\n", "quoteAll": "true",
                     "emptyValue": "", **_KEEP_SPACES}


def write_ft_bronze(rows: DataFrame, root: str, run_date) -> None:
    """Nine offer columns of one day as header-less, pipe-quoted CSV under
    ``root/run_date=D``, replacing that day's partition."""
    keep = ["run_date"] if "run_date" in rows.columns else []
    out = _with_day(rows.select(*keep, *schemas.FT_OFFER_COLUMNS), run_date)
    _replace_days(out, root, run_date, lambda writer, path: writer.options(header="false", **FT_BRONZE_OPTIONS).csv(path))


def read_ft_bronze(spark: SparkSession, root: str, run_date=None) -> DataFrame:
    """FT bronze rows (every row, the first included) with the nine text
    columns; codes with leading zeros and texts such as ``NA`` stay text."""
    schema = T.StructType(list(schemas.FT_BRONZE.fields) + [T.StructField("run_date", T.DateType())])
    df = (spark.read.schema(schema).options(header="false", multiLine="true", **FT_BRONZE_OPTIONS).csv(root))
    df = _days_filter(df, run_date)
    return _nulls_for_empty(df, schemas.FT_OFFER_COLUMNS)


def write_ft_silver(rows: DataFrame, root: str, run_date) -> None:
    """Silver snapshot of one day: CSV with a header, pipe as quote and
    escape character, replacing that day's partition."""
    keep = ["run_date"] if "run_date" in rows.columns else []
    out = _with_day(rows.select(*keep, *schemas.FT_OFFER_COLUMNS), run_date)
    _replace_days(out, root, run_date, lambda writer, path: writer.options(header="true", **FT_BRONZE_OPTIONS).csv(path))


def read_ft_silver(spark: SparkSession, root: str, run_date=None) -> DataFrame:
    schema = T.StructType(list(schemas.FT_BRONZE.fields) + [T.StructField("run_date", T.DateType())])
    df = spark.read.schema(schema).options(header="true", multiLine="true", **FT_BRONZE_OPTIONS).csv(root)
    df = _days_filter(df, run_date)
    return _nulls_for_empty(df, schemas.FT_OFFER_COLUMNS)


# ------------------------------------------------------------ AZ bronze

AZ_BRONZE_OPTIONS = {"sep": ",", "quote": '"', "escape": '"', "lineSep": "\n", "quoteAll": "true",
                     "emptyValue": "", **_KEEP_SPACES}


def write_az_bronze(rows: DataFrame, root: str, run_date) -> None:
    """Eleven AZ text fields of one day as standard CSV with one header
    (double quotes doubled inside values), replacing that day's partition."""
    keep = ["run_date"] if "run_date" in rows.columns else []
    out = _with_day(rows.select(*keep, *schemas.AZ_OFFER_COLUMNS), run_date)
    _replace_days(out, root, run_date, lambda writer, path: writer.options(header="true", **AZ_BRONZE_OPTIONS).csv(path))


def read_az_bronze(spark: SparkSession, path: str, header: bool = True) -> DataFrame:
    """AZ bronze CSV with the declared eleven-field schema and multi-line
    values. Header lines repeated inside a file come through as rows whose
    category is ``category``; the category filter of the cleaning drops
    them."""
    df = (spark.read.schema(schemas.AZ_BRONZE)
          .options(header=str(header).lower(), multiLine="true", **AZ_BRONZE_OPTIONS).csv(path))
    return _nulls_for_empty(df, schemas.AZ_OFFER_COLUMNS)


def read_az_bronze_days(spark: SparkSession, root: str, run_date=None) -> DataFrame:
    schema = T.StructType(list(schemas.AZ_BRONZE.fields) + [T.StructField("run_date", T.DateType())])
    df = spark.read.schema(schema).options(header="true", multiLine="true", **AZ_BRONZE_OPTIONS).csv(root)
    df = _days_filter(df, run_date)
    return _nulls_for_empty(df, schemas.AZ_OFFER_COLUMNS)


# ------------------------------------------------------------ JSON dump

def write_az_json(rows: DataFrame, root: str, run_date) -> None:
    """Eleven AZ text fields of one day as JSON Lines, every key present and
    nulls written as null, replacing that day's partition."""
    out = _with_day(rows.select(*schemas.AZ_OFFER_COLUMNS), run_date)
    writer, path = _overwrite_days(out, root, run_date)
    writer.option("ignoreNullFields", "false").json(path)


def read_az_json(spark: SparkSession, root: str, run_date=None) -> DataFrame:
    schema = T.StructType(list(schemas.AZ_BRONZE.fields) + [T.StructField("run_date", T.DateType())])
    df = spark.read.schema(schema).json(root)
    df = _days_filter(df, run_date)
    return df.select(*schemas.AZ_OFFER_COLUMNS)


# ------------------------------------------------------------ exports and tables

def write_standard_csv(df: DataFrame, path: str) -> None:
    """Standard CSV with a header, double quote as quote and escape."""
    df.write.mode("overwrite").options(header="true", **AZ_BRONZE_OPTIONS).csv(path)


def read_standard_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).options(header="true", multiLine="true", **AZ_BRONZE_OPTIONS).csv(path)


GAZETTEER_CSV = T.StructType([T.StructField(c, T.StringType()) for c in
                              ["code_commune_insee", "nom_de_la_commune", "code_postal", "libelle_acheminement",
                               "ligne_5", "coordonnees_gps"]])


def read_gazetteer_csv(spark: SparkSession, path: str, schema: T.StructType = GAZETTEER_CSV) -> DataFrame:
    """The postcode gazetteer as published: semicolon-separated CSV with a
    header. Postcodes stay text (leading zeros kept); column names are
    lower-cased to match the landed table."""
    df = spark.read.schema(schema).options(header="true", sep=";", **_KEEP_SPACES).csv(path)
    return df.toDF(*[c.lower() for c in df.columns])


def replace_table(df: DataFrame, path: str) -> None:
    """Replace a Parquet table in full."""
    df.write.mode("overwrite").parquet(path)


def write_day_table(df: DataFrame, root: str, run_date) -> None:
    """Replace a day's partition, or those of a list of days, of a Parquet table
    partitioned by day."""
    _replace_days(_with_day(df, run_date), root, run_date, lambda writer, path: writer.parquet(path))


def days_in(df: DataFrame, first: dt.date, last: dt.date) -> list[dt.date]:
    """Distinct run_date values between ``first`` and ``last`` (inclusive),
    ascending: at most one value per calendar day of the range."""
    rows = (df.where(F.col("run_date").between(_day_literal(first), _day_literal(last)))
            .select("run_date").distinct().orderBy("run_date").collect())
    return [r["run_date"] for r in rows]
