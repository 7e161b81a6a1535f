"""Tables kept by a key and updated in place of full rewrites.

Rows are spread over buckets by a hash of their key. An update writes the
buckets that its keys fall into, in full, as a new version beside the earlier
ones; each bucket is read from its latest complete version. So an update that
stops midway changes nothing, and buckets that it does not touch are not
written. Superseded versions are left for the table's owner to remove."""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Buckets of a new table. A table keeps the number that it was made with.
BUCKETS = 64


def _buckets(spark: SparkSession, path: str) -> dict[int, str]:
    """The folder of the latest complete version of each bucket."""
    done = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/version=*/_SUCCESS")
    fs = done.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = {}
    versions = [mark.getPath().getParent() for mark in fs.globStatus(done) or []]
    for version in sorted(versions, key=lambda folder: int(folder.getName().split("=")[1])):
        for folder in fs.listStatus(version):
            if (name := folder.getPath().getName()).startswith("bucket="):
                found[int(name.split("=")[1])] = folder.getPath().toString()
    return found


def read_keyed(spark: SparkSession, path: str) -> DataFrame | None:
    """The whole table, or None if nothing was written yet."""
    found = _buckets(spark, path)
    return spark.read.parquet(*found.values()) if found else None


def update_keyed(keys: DataFrame, path: str, renew: Callable[[DataFrame | None], DataFrame], buckets: int = BUCKETS) -> DataFrame:
    """Write anew the buckets that hold any of ``keys`` (one column). ``renew``
    gets their rows so far (None if there are none) and returns all rows that
    they hold from now on, with the key's column. Returns the whole table."""
    spark, (key,) = keys.sparkSession, keys.columns
    bucket = F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")
    stored = _buckets(spark, path)
    touched = [row[0] for row in keys.select(bucket.alias("bucket")).distinct().collect()] if stored else []
    old = [stored[k] for k in touched if k in stored]
    rows = renew(spark.read.parquet(*old) if old else None)
    version = max(time.time_ns(), 1 + max((int(folder.split("version=")[1].split("/")[0]) for folder in stored.values()), default=0))
    rows.withColumn("bucket", bucket).repartition("bucket").write.partitionBy("bucket").parquet(f"{path}/version={version}")
    found = read_keyed(spark, path)
    return found if found is not None else spark.createDataFrame([], rows.schema)
