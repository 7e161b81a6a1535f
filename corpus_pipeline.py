"""Cleans a document table for training: language, toxicity, exact and near
copies, and packing into sequences.

Each stage is a function of (spark, docs, sf_dir). All but the last return the
columns of `docs` for the documents that they keep, and a key that tells rows
apart whatever their doc_id. It is fixed once a stage's output is written, so
each stage reads what the one before wrote. Later stages know it by its
metadata; a column of the table's own is never taken for it."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerflow.config import run_folder
from offerflow.llm.encoding import tokenizer_path
from offerflow.llm.exact_dedup import exact_groups
from offerflow.llm.language import in_known_language, learned_from
from offerflow.llm.near_dedup import near_duplicates
from offerflow.llm.packing import pack_documents
from offerflow.llm.tables import broadcast_if_small, materialize, read
from offerflow.llm.toxicity import toxicity_scores, trained_on


def _key(docs: DataFrame) -> str | None:
    """The name of the key that an earlier stage added."""
    return next((field.name for field in docs.schema if field.metadata.get("tells_rows_apart")), None)


def _with_key(docs: DataFrame) -> DataFrame:
    """`docs` with a new key in place of an earlier one."""
    name = _key(docs) or "row_key"
    while name in docs.columns and name != _key(docs):
        name += "_"
    return docs.withColumn(name, F.monotonically_increasing_id()).withMetadata(name, {"tells_rows_apart": True})


def _kept(spark: SparkSession, docs: DataFrame, rejected: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The rows of `docs` but those `rejected`, a function from texts under their
    keys (doc_id, text) to the doc_id of those that go."""
    if not _key(docs):
        folder = run_folder(spark, "keyed")
        _with_key(docs).write.parquet(f"{folder}/docs")
        docs = spark.read.parquet(f"{folder}/docs")
    key = F.col(_key(docs))
    ids = rejected(docs.select(key.alias("doc_id"), "text")).select(F.col("doc_id").alias("_rejected_id"))
    return docs.join(broadcast_if_small(materialize(ids)), key == F.col("_rejected_id"), "left_anti")


def language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with text in one of the languages that occur in `lang`."""
    return _with_key(in_known_language(docs, learned_from(docs)))


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are not predicted to be toxic."""
    model = trained_on(docs, read(spark, sf_dir, "labels"))
    return _kept(spark, docs, lambda texts: toxicity_scores(texts, model).where("predicted = 1"))


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text."""
    return _kept(spark, docs, lambda texts: exact_groups(texts).where("not kept"))


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return _kept(spark, docs, lambda texts: near_duplicates(texts).where("not kept"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of all documents in sequences of at most 1,024 tokens."""
    return pack_documents(docs, tokenizer_path())


STAGES = [("language", language), ("toxicity", toxicity), ("exact_dedup", exact_dedup), ("near_dedup", near_dedup), ("packing", packing)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages on the documents table; each reads what the one before wrote."""
    docs, folder = read(spark, sf_dir, "documents"), run_folder(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
