"""Continuous ingestion of landed pages with Structured Streaming.

Pages arrive as Parquet files in a landing folder, in any order and
possibly more than once. Each query keeps its progress and state in a
checkpoint folder, so a restart resumes where it stopped without loss or
repeats:

- bronze ingest: streaming deduplication on ``page_id`` (state holds page
  ids only, no watermark, so late pages are never dropped), then the narrow
  flattening, appended to a Parquet file sink partitioned by ``run_date``
  (the file sink commits each micro-batch exactly once). A second sink
  keeps pages whose body does not parse.
- running counts and first sightings: streaming aggregations in update
  mode; each micro-batch's changed rows are written under their batch id
  (rewritten identically if the batch is retried), and readers take the
  latest value per key.

For large state, configure the RocksDB state store
(``spark.sql.streaming.stateStore.providerClass``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from offerflow import schemas
from offerflow.sources import pages as P


def page_stream(spark: SparkSession, landing: str, source: str, glob: str | None = None,
                files_per_batch: int | None = None) -> DataFrame:
    """Stream of landed pages of ``source`` ('ft' or 'az') from Parquet
    files under ``landing`` (optionally only files matching ``glob``)."""
    schema = schemas.FT_SEARCH_PAGES if source == "ft" else schemas.AZ_SEARCH_PAGES
    r = spark.readStream.schema(schema)
    if glob:
        r = r.option("pathGlobFilter", glob)
    if files_per_batch:
        r = r.option("maxFilesPerTrigger", str(files_per_batch))
    return r.parquet(landing)


def _start(df: DataFrame, path: str, checkpoint: str, partition: bool = True) -> StreamingQuery:
    w = df.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint)
    if partition:
        w = w.partitionBy("run_date")
    return w.outputMode("append").trigger(availableNow=True).start()


def ingest_pages(stream: DataFrame, source: str, bronze_path: str, quarantine_path: str,
                 checkpoint_root: str) -> list[StreamingQuery]:
    """Start the bronze and quarantine queries for a page stream; both run
    until the pages available now are processed."""
    entries = P.ft_entries if source == "ft" else P.az_entries
    ok = P.FT_OK_STATUSES if source == "ft" else P.AZ_OK_STATUSES
    page_schema = schemas.FT_PAGE_JSON if source == "ft" else schemas.AZ_PAGE_JSON
    field = "resultats" if source == "ft" else "results"
    unique_pages = stream.dropDuplicates(["page_id"])
    bronze = entries(unique_pages)
    bad = (P.parsed_pages(unique_pages, page_schema, ok, field).where(~F.col("parses"))
           .select("page_id", "run_date", "status", "fetched_at"))
    return [_start(bronze, bronze_path, f"{checkpoint_root}/bronze"),
            _start(bad, quarantine_path, f"{checkpoint_root}/quarantine")]


def read_bronze(spark: SparkSession, bronze_path: str, source: str) -> DataFrame:
    """The ingested bronze rows, in the columns of the flattening."""
    cols = ["run_date", "page_id", "entry_pos", "fetched_at", "offer_id"] + (
        schemas.FT_OFFER_COLUMNS if source == "ft" else schemas.AZ_OFFER_COLUMNS)
    return spark.read.parquet(bronze_path).select(*cols)


def _batch_writer(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")
    return write


def _start_updates(df: DataFrame, path: str, checkpoint: str) -> StreamingQuery:
    return (df.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
            .foreachBatch(_batch_writer(path)).trigger(availableNow=True).start())


def offers_per_category(stream: DataFrame, updates_path: str, checkpoint: str) -> StreamingQuery:
    """Running number of distinct offer ids per (run_date, category label);
    late pages count toward their own day, redelivered pages change
    nothing (the deduplication state holds each (day, label, id) once)."""
    e = P.az_entries(stream).select("run_date", "category", "offer_id")
    counts = e.dropDuplicates(["run_date", "category", "offer_id"]).groupBy("run_date", "category").agg(
        F.count("offer_id").alias("offers"))
    return _start_updates(counts, updates_path, checkpoint)


def read_offers_per_category(spark: SparkSession, updates_path: str) -> DataFrame:
    """Latest count per key (counts only grow)."""
    u = spark.read.parquet(updates_path)
    return u.groupBy("run_date", "category").agg(F.max("offers").alias("offers"))


def first_sightings(stream: DataFrame, updates_path: str, checkpoint: str) -> StreamingQuery:
    """Earliest sighting per offer id (smallest fetched_at, then page_id,
    then entry_pos), maintained as pages arrive in any order."""
    e = P.az_entries(stream).where(F.col("offer_id").isNotNull())
    first = e.groupBy("offer_id").agg(
        F.min(F.struct("fetched_at", "page_id", "entry_pos", "run_date", "title", "category")).alias("s"))
    return _start_updates(first, updates_path, checkpoint)


def read_first_sightings(spark: SparkSession, updates_path: str) -> DataFrame:
    """One row per offer id from its earliest sighting."""
    u = spark.read.parquet(updates_path)
    m = u.groupBy("offer_id").agg(F.min("s").alias("s"))
    return m.select("offer_id", "s.run_date", "s.fetched_at", "s.page_id", "s.entry_pos", "s.title", "s.category")


def run_until_idle(queries: list[StreamingQuery] | StreamingQuery) -> None:
    """Wait for available-now queries to finish; raise on failure."""
    for q in queries if isinstance(queries, list) else [queries]:
        q.awaitTermination()
        if q.exception():
            raise RuntimeError(str(q.exception()))
