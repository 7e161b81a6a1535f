"""Tables kept by day, of which a load replaces whole days.

A load writes its days as a new version beside the earlier ones and then records
them; each day is read from its latest recorded version. So a load that stops
midway changes nothing, one that finds no rows for a day empties it, and all
other days stay as they are. Superseded versions are left for the table's owner
to remove."""

from __future__ import annotations

import datetime as dt
import time

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _loads(spark: SparkSession, path: str) -> dict[dt.date, tuple[int, bool]]:
    """Per day that was ever loaded, its latest version and whether that has rows."""
    try:
        loads = spark.read.schema("run_date date, version long, filled boolean").parquet(f"{path}/loads")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return {}
    latest = loads.groupBy("run_date").agg(F.max(F.struct("version", "filled")).alias("latest"))
    return {row.run_date: tuple(row.latest) for row in latest.collect()}


def loaded_days(spark: SparkSession, path: str) -> list[dt.date]:
    """Days that were ever loaded, those without rows included."""
    return sorted(_loads(spark, path))


def replace_days(rows: DataFrame, path: str, days: list[dt.date]) -> None:
    """Make ``rows`` (with ``run_date``, all within ``days``) all that the table
    holds of these days."""
    if not days:
        return
    spark = rows.sparkSession
    version = max(time.time_ns(), 1 + max((version for version, _ in _loads(spark, path).values()), default=0))
    # A day's rows go to few files, and those of a large day to several tasks.
    rows.hint("rebalance", "run_date").write.partitionBy("run_date").parquet(f"{path}/rows/version={version}")
    written = spark.read.schema(rows.schema).parquet(f"{path}/rows/version={version}").select("run_date").distinct()
    filled = {row.run_date for row in written.collect()}
    loads = spark.createDataFrame([(day, version, day in filled) for day in days], "run_date date, version long, filled boolean")
    loads.coalesce(1).write.mode("append").parquet(f"{path}/loads")


def read_days(spark: SparkSession, path: str, schema: T.StructType, days: list[dt.date] | None = None) -> DataFrame:
    """The rows of the given days (None: all), with the columns of ``schema``."""
    wanted = None if days is None else set(days)
    folders = [f"{path}/rows/version={version}/run_date={day}" for day, (version, filled) in sorted(_loads(spark, path).items())
               if filled and (wanted is None or day in wanted)]
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", f"{path}/rows").parquet(*folders).select(*schema.names)
