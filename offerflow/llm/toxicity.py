"""A linear toxicity classifier on character n-grams scaled by naive Bayes.

Every n-gram weighs as much as its log-count ratio: how much more common it is
in toxic than in other texts. A logistic regression on these scaled features is
fitted to labelled texts, and every text is scored by the n-grams present in it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from offerflow.llm.arrays import text_slices
from offerflow.llm.tables import materialize, read

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


@dataclass(frozen=True)
class Settings:
    #: Lengths of the n-grams in bytes.
    lengths: tuple[int, ...] = (4, 5)
    #: Labelled texts the classifier is fitted on at most, chosen by a hash of their id.
    sample: int = 4_000
    #: Hash values of n-grams, as a power of two.
    bits: int = 20
    #: Standard errors by which an n-gram's shares of toxic and other texts must differ.
    evidence: float = 5.0
    penalty: float = 1.0


@dataclass(frozen=True)
class Model:
    """Weights of the hash values of the chosen n-grams, and a bias."""

    chosen: np.ndarray
    weights: np.ndarray
    bias: float
    settings: Settings


def present(data: np.ndarray, offsets: np.ndarray, settings: Settings, wanted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Rows and hash values of the distinct n-grams of each text, by row; with
    `wanted`, only of values marked there."""
    data, rows, found = _LOWER[data].astype(np.uint64), [], []
    for n in settings.lengths:
        if len(data) < n:
            continue
        code = np.zeros(len(data) - n + 1, np.uint64)
        for k in range(n):
            code |= data[k : len(data) - n + 1 + k] << np.uint64(8 * k)
        code *= np.uint64(0x9E3779B97F4A7C15)
        value = (code >> np.uint64(64 - settings.bits)).astype(np.int64)
        at = np.arange(len(value)) if wanted is None else np.flatnonzero(wanted[value])
        row = np.searchsorted(offsets, at, "right") - 1
        whole = at + n <= offsets[row + 1]
        rows.append(row[whole])
        found.append(value[at[whole]])
    if not rows:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    keys = np.unique(np.concatenate(rows) << settings.bits | np.concatenate(found))
    return keys >> settings.bits, keys & (1 << settings.bits) - 1


def count_ratios(counts: np.ndarray, totals: np.ndarray, settings: Settings) -> np.ndarray:
    """Log-count ratio of every hash value, 0 where the evidence is weak.
    `counts` holds the texts of each kind (other, toxic) with the value."""
    counts, totals = counts + 0.5, totals + 1.0
    ratio = np.log(counts[1] / totals[1]) - np.log(counts[0] / totals[0])
    share = counts.sum(axis=0) / totals.sum()
    error = np.sqrt(share * np.maximum(1 - share, 1e-9) * (1 / totals).sum())
    ratio[np.abs(counts[1] / totals[1] - counts[0] / totals[0]) < settings.evidence * error] = 0
    return ratio


def logistic(lines: np.ndarray, columns: np.ndarray, values: np.ndarray, labels: np.ndarray, size: int, penalty: float) -> tuple[np.ndarray, float]:
    """Weights and bias of a logistic regression with squared penalty over sparse
    features, by accelerated gradient steps."""
    n = max(len(labels), 1)
    toxic = float(labels.sum())
    weights, bias = np.zeros(size), float(np.log((toxic + 0.5) / (len(labels) - toxic + 1)))
    ahead, ahead_bias = weights.copy(), bias
    # The largest eigenvalue of the features' products bounds the step.
    vector = np.ones(size + 1)
    norm = 1.0
    for _ in range(30):
        out = np.bincount(lines, values * vector[columns], n) + vector[-1]
        vector = np.append(np.bincount(columns, values * out[lines], size), out.sum())
        norm = np.linalg.norm(vector) or 1.0
        vector /= norm
    step = 1 / (norm / 4 * 1.05 + penalty)
    for k in range(200):
        p = 1 / (1 + np.exp(-np.clip(np.bincount(lines, values * ahead[columns], n) + ahead_bias, -30, 30)))
        slope = p[: len(labels)] - labels
        new = ahead - step * (np.bincount(columns, values * slope[lines], size) + penalty * ahead)
        new_bias = ahead_bias - step * slope.sum()
        pace = k / (k + 3)
        ahead, ahead_bias = new + pace * (new - weights), new_bias + pace * (new_bias - bias)
        weights, bias = new, new_bias
    return weights, float(bias)


def telling_ngrams(labelled: DataFrame, totals: np.ndarray, settings: Settings) -> DataFrame:
    """The hash values (`value`) with enough evidence and their log-count `ratio`.
    Tasks count n-grams in tables of fixed size, which Spark adds up."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, 1 << settings.bits), np.int64)
        for batch in batches:
            labels = batch.column(1).to_numpy()
            for row, _, data, offsets in text_slices(batch.column(0)):
                line, value = present(data, offsets, settings)
                for kind in (0, 1):
                    np.add.at(counts[kind], value[labels[row + line] == kind], 1)
        used = np.flatnonzero(counts.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (used, *counts[:, used])], ["value", "other", "toxic"])

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ratio = count_ratios(np.stack([batch.column(k).to_numpy() for k in (1, 2)]), totals, settings)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ratio)], ["value", "ratio"]).filter(pa.array(ratio != 0))

    counts = labelled.select("text", "toxic").mapInArrow(count, "value long, other long, toxic long")
    return counts.groupBy("value").agg(F.sum("other").alias("other"), F.sum("toxic").alias("toxic")).mapInArrow(choose, "value long, ratio double")


def train(labelled: DataFrame, settings: Settings = Settings()) -> Model:
    """Fit on `labelled` (doc_id, text, toxic 0 or 1), which `training_rows`
    bounds. Only the chosen n-grams of each text reach the driver, not the texts.
    Without texts of both kinds every text gets their common share."""
    labelled = materialize(labelled)
    totals = np.array(labelled.agg(F.count_if(F.col("toxic") == 0), F.count_if(F.col("toxic") == 1)).first(), np.int64)
    found = telling_ngrams(labelled, totals, settings).toArrow().sort_by("value")
    chosen, ratio = (found.column(name).to_numpy() for name in ("value", "ratio"))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = np.zeros(1 << settings.bits, bool)
        wanted[chosen] = True
        for batch in batches:
            for row, end, data, offsets in text_slices(batch.column(0)):
                line, value = present(data, offsets, settings, wanted)
                ends = np.searchsorted(line, np.arange(end - row + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays([batch.column(1)[row:end], pa.ListArray.from_arrays(pa.array(ends), pa.array(np.searchsorted(chosen, value).astype(np.int32)))], ["toxic", "columns"])

    rows = labelled.select("text", "toxic").mapInArrow(features, "toxic int, columns array<int>").toArrow()
    lists = rows.column("columns").combine_chunks()
    columns = lists.flatten().to_numpy()
    lines = np.repeat(np.arange(len(lists), dtype=np.int32), lists.value_lengths().to_numpy())
    weights, bias = logistic(lines, columns, ratio[columns], rows.column("toxic").to_numpy().astype(np.int64), len(chosen), settings.penalty)
    return Model(chosen, weights * ratio, bias, settings)


def training_rows(docs: DataFrame, labels: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """At most `settings.sample` labelled texts."""
    chosen = labels.where("toxic is not null").orderBy(F.xxhash64("doc_id"), "toxic").limit(settings.sample)
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(chosen.select("doc_id", "toxic")), "doc_id")


def toxicity_scores(docs: DataFrame, model: Model) -> DataFrame:
    """Per row of `docs`: doc_id, score (0 to 1, higher means more likely toxic)
    and predicted (1 from a score of 0.5 on). The whole text is read; a null or
    empty one has the score of a text without any telling n-gram."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = np.zeros(1 << model.settings.bits)
        weights[model.chosen] = model.weights
        wanted = weights != 0
        for batch in batches:
            for row, end, data, offsets in text_slices(batch.column(1)):
                line, value = present(data, offsets, model.settings, wanted)
                total = np.bincount(line, weights[value], end - row) + model.bias
                score = 1 / (1 + np.exp(-np.clip(total, -500, 500)))
                yield pa.RecordBatch.from_arrays([batch.column(0)[row:end], pa.array(score), pa.array((score >= 0.5).astype(np.int32))], ["doc_id", "score", "predicted"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, score double, predicted int")


def held_out(doc_id: str = "doc_id", folds: int = 5, fold: int = 0) -> Column:
    """Whether a document is kept from training, by the CRC-32 of its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % folds == fold, F.lit(False))


def trained_on(docs: DataFrame, labels: DataFrame) -> Model:
    return train(training_rows(docs, labels.where(~held_out())))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of the labels is held out."""
    docs = read(spark, data_dir, "documents")
    scores = toxicity_scores(docs, trained_on(docs, read(spark, data_dir, "labels")))
    return scores.select("doc_id", held_out().alias("held_out"), "score", "predicted")
