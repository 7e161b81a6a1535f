"""Exact deduplication that no hot text can overload, on DataFrame functions only.

Rows of equal texts are merged where they are read, then within salted groups of
their digest, then across the salts. At every stage the texts themselves are
part of the grouping key, so two texts that share a digest stay apart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from offerflow.llm.tables import materialize, read

#: Tasks over which the rows of one digest are spread before they meet.
SALTS = 16


def exact_groups(docs: DataFrame, digest: Column | None = None, salts: int = SALTS) -> DataFrame:
    """One row per row of `docs`: doc_id, keep_id (largest doc_id among rows of
    the same text), group_size, kept and text_sha256. A null text counts as
    empty. `digest` may replace the grouping digest; it changes no result.

    Rows with a null doc_id form groups like others; one is kept only if its
    group has no other id. Rows that repeat a doc_id and text are all kept or
    all dropped."""
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", text.alias("text"), F.sha2(text, 256).alias("text_sha256"))
    rows = rows.withColumn("digest", F.col("text_sha256") if digest is None else digest)
    salted = (rows.groupBy("digest", F.pmod(F.xxhash64("doc_id"), F.lit(salts)).alias("salt"), "text")
              .agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")))
    groups = salted.groupBy("digest", "text").agg(F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))
    # From here on a digest stands for its text, but for digests that several texts share.
    by_digest = materialize(groups.groupBy("digest").agg(
        F.count(F.lit(1)).alias("texts"), F.max("keep_id").alias("keep_id"), F.max("group_size").alias("group_size"),
    ))
    found = rows.join(by_digest.where("texts = 1").drop("texts"), "digest").drop("text")
    shared = by_digest.where("texts > 1").select("digest")
    if not shared.isEmpty():
        found = found.unionByName(rows.join(shared, "digest", "left_semi").join(groups, ["digest", "text"]).drop("text"))
    kept = F.coalesce(F.col("doc_id") == F.col("keep_id"), F.col("keep_id").isNull())
    return found.select("doc_id", "keep_id", "group_size", kept.alias("kept"), "text_sha256")


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents with identical texts; the largest doc_id stays."""
    return exact_groups(read(spark, data_dir, "documents"))
