"""Dense global numbering of rows in a sort order, without moving all rows
into one task.

The rows are range-partitioned and sorted by Spark (a distributed sort);
``monotonically_increasing_id`` then keeps the order within and across
partitions. Only one count per partition is aggregated to derive each
partition's offset, so the single-task step handles as many rows as there
are partitions, not as many as there are data rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offerflow.config import shared_dir


def dense_row_number(df: DataFrame, order: list[Column], name: str, start: int = 0) -> DataFrame:
    """Adds ``name``: the 0-based (plus ``start``) position of each row in
    ``order``. Ties get distinct, arbitrary positions."""
    shared_dir(df.sparkSession)
    # Offsets and rows must come from one copy: sorting again may cut the partitions elsewhere.
    tagged = df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id()).checkpoint()
    tagged = tagged.withColumn("_part", F.shiftright(F.col("_mid"), 33))
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    offsets = sizes.select(
        "_part", "_first",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"))
    out = tagged.join(F.broadcast(offsets), "_part")
    pos = F.coalesce(F.col("_off"), F.lit(0)) + (F.col("_mid") - F.col("_first")) + F.lit(start)
    return out.withColumn(name, pos.cast("long")).drop("_mid", "_part", "_first", "_off")
