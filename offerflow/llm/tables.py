"""Reading tables, and joins whose small side is measured before it is sent to
every executor."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerflow.config import shared_dir

#: A side of at most so many narrow rows (ids, flags, hashes: some tens of bytes each) is broadcast.
BROADCAST_ROWS = 1_000_000


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table of the folder. Python workers on this machine will import the
    library from where this process did; on a cluster it is installed or shipped."""
    spark.sparkContext.environment.setdefault("PYTHONPATH", str(Path(__file__).parents[2]))
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def broadcast_if_small(side: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """`side` with a broadcast hint if it has at most `rows` rows; otherwise
    Spark shuffles both sides. For narrow rows only."""
    return F.broadcast(side) if side.limit(rows + 1).count() <= rows else side


def materialize(frame: DataFrame) -> DataFrame:
    """Write the rows to the shared checkpoint folder and go on from there, so
    that later steps neither compute them twice nor lose them with an executor."""
    shared_dir(frame.sparkSession)
    return frame.checkpoint()
