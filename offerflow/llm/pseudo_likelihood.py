"""Scores texts by masked pseudo-likelihood: a small network predicts every word
from the words on both sides, and the log-probabilities are summed.

A word's hash gives it a code of a few digits. The network predicts the digits one
after another, starting from how common each is after those before it, so that
every word has outputs of its own whatever the size of the vocabulary. Words of the
same code are told apart by their counts in the whole corpus. Each task trains a
copy of the network on all words of its texts, and the copies are averaged by the
number of words they have seen.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerflow.llm.arrays import text_slices
from offerflow.llm.shingles import word_hashes
from offerflow.llm.tables import materialize, read

#: Distinct words counted in a task before their counts are handed on.
_HELD_WORDS = 1_000_000
#: Digits of a code, and the bits of each.
DIGITS, BITS = 5, 3
BASE = 1 << BITS
#: Sums the outputs of each digit.
_OF_DIGIT = np.repeat(np.eye(DIGITS, dtype=np.float32), BASE, axis=0)
_SHIFTS, _FIRST = BITS * np.arange(DIGITS - 1, -1, -1), BASE * np.arange(DIGITS)


@dataclass(frozen=True)
class Settings:
    #: Words on each side that a word is predicted from.
    window: int = 2
    #: Hash values of words in the network's input.
    inputs: int = 2_048
    hidden: int = 32
    rate: float = 0.3
    batch: int = 256
    #: Words that make up at least this part of the corpus have their counts sent to every task; all others are joined.
    common: float = 2.5e-7
    #: Places for these counts, as a power of two. Of words that share one, all but one are joined.
    places: int = 20


def word_counts(docs: DataFrame) -> DataFrame:
    """How often each word, known by its hash, stands in all texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros((2, 0), np.int64)
        table = lambda: pa.RecordBatch.from_arrays([pa.array(held[0]), pa.array(held[1])], ["word", "n"])
        for batch in batches:
            for _, _, data, offsets in text_slices(batch.column(0)):
                word, n = np.unique(word_hashes(data, offsets)[0].view(np.int64), return_counts=True)
                both = np.concatenate([held, [word, n]], axis=1)
                word, place = np.unique(both[0], return_inverse=True)
                sums = np.zeros(len(word), np.int64)
                np.add.at(sums, place, both[1])
                held = np.array([word, sums])
                if held.shape[1] > _HELD_WORDS:
                    yield table()
                    held = held[:, :0]
        yield table()

    return docs.select("text").mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


class Vocabulary:
    """How common codes and words are in the corpus."""

    def __init__(self, counts: DataFrame, settings: Settings):
        code = F.shiftrightunsigned("word", 64 - DIGITS * BITS)
        by_code = counts.groupBy(code.alias("code")).agg(F.sum("n").alias("n")).toArrow()
        self.codes = np.full(BASE**DIGITS, 1e-9)
        self.codes[by_code.column(0).to_numpy()] = by_code.column(1).to_numpy()
        self.prior = prior(self.codes)
        self.shift = np.uint64(64 - settings.places)
        common = counts.where(F.col("n") >= settings.common * float(self.codes.sum())).toArrow()
        words, n = common.column(0).to_numpy().view(np.uint64), common.column(1).to_numpy()
        self.words, self.counts = np.zeros(1 << settings.places, np.uint64), np.zeros(1 << settings.places, np.float32)
        order = np.argsort(n, kind="stable")
        place = (words[order] >> self.shift).astype(np.int64)
        self.words[place], self.counts[place] = words[order], np.log(n[order])

    def within_codes(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Log-probability of each word given its code, and whether its count was
        at hand. Where it was not, the logarithm of the count is to be added."""
        place = (words >> self.shift).astype(np.int64)
        known = (self.words[place] == words) & (self.counts[place] > 0)
        return np.where(known, self.counts[place], 0) - np.log(self.codes)[code_of(words)], known


def prior(codes: np.ndarray) -> np.ndarray:
    """For each code, how common all values of each digit are after the digits
    before it, as logarithms of their shares."""
    found = np.zeros((len(codes), DIGITS, BASE), np.float32)
    for k in range(DIGITS):
        n = codes.reshape(BASE**k, BASE, -1).sum(axis=2)
        found[:, k] = np.repeat(np.log(n / n.sum(axis=1, keepdims=True)), BASE ** (DIGITS - k), axis=0)
    return found.reshape(len(codes), -1)


def code_of(words: np.ndarray) -> np.ndarray:
    return (words >> np.uint64(64 - DIGITS * BITS)).astype(np.int64)


class Windows:
    """The words around every word of some texts, as input of the network; 0 is
    what lies outside a text."""

    def __init__(self, words: np.ndarray, rows: np.ndarray, settings: Settings):
        text = np.repeat(np.arange(1, len(rows)), np.diff(rows))
        self.at = np.arange(len(words)) + settings.window * text
        self.padded = np.zeros(len(words) + settings.window * (len(rows) + 1), np.int64)
        self.padded[self.at] = (words >> np.uint64(8)) % np.uint64(settings.inputs) + np.uint64(1)
        sides = [k for k in range(-settings.window, settings.window + 1) if k]
        self.sides, self.first = np.array(sides), np.arange(len(sides)) * (settings.inputs + 1)

    def __getitem__(self, some: np.ndarray | slice) -> np.ndarray:
        return self.padded[self.at[some][:, None] + self.sides] + self.first


class Network:
    """One hidden layer over the words at each place of the window."""

    def __init__(self, settings: Settings, prior: np.ndarray):
        self.settings, self.prior = settings, prior
        random = np.random.default_rng(0)
        self.inputs = random.normal(0, 0.3, (2 * settings.window * (settings.inputs + 1), settings.hidden)).astype(np.float32)
        self.weights = np.zeros((settings.hidden, DIGITS * BASE), np.float32)

    def flat(self) -> np.ndarray:
        return np.concatenate([self.inputs.ravel(), self.weights.ravel()])

    def load(self, flat: np.ndarray) -> None:
        self.inputs, self.weights = (x.reshape(like.shape).astype(np.float32) for x, like in zip(np.split(flat, [self.inputs.size]), (self.inputs, self.weights), strict=True))

    def forward(self, context: np.ndarray, code: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Hidden values, probabilities of all values of each digit after the right
        ones before it, places of the right values and log-probability of the code."""
        hidden = self.inputs.take(context[:, 0], axis=0)
        for k in range(1, context.shape[1]):
            hidden += self.inputs.take(context[:, k], axis=0)
        np.maximum(hidden, 0, out=hidden)
        scores = hidden @ self.weights
        scores += self.prior.take(code, axis=0)
        np.clip(scores, -80, 80, out=scores)
        right = (code[:, None] >> _SHIFTS & BASE - 1) + _FIRST + np.arange(0, scores.size, scores.shape[1])[:, None]
        chosen = scores.ravel().take(right)
        np.exp(scores, out=scores)
        total = scores @ _OF_DIGIT
        scores *= (1 / total) @ _OF_DIGIT.T
        return hidden, scores, right, (chosen - np.log(total)) @ np.ones(DIGITS, np.float32)

    def step(self, context: np.ndarray, code: np.ndarray) -> None:
        hidden, slope, right, _ = self.forward(context, code)
        slope.ravel()[right] -= 1
        slope *= self.settings.rate / len(code)
        back = (slope @ self.weights.T) * (hidden > 0)
        self.weights -= hidden.T @ slope
        # Words of the window share few examples each, so their steps are larger.
        back *= 10
        # Single numbers are subtracted much faster than rows.
        places = (context * self.settings.hidden)[:, :, None] + np.arange(self.settings.hidden)
        np.subtract.at(self.inputs.reshape(-1), places.ravel(), np.repeat(back[:, None], context.shape[1], axis=1).ravel())


def train(docs: DataFrame, vocabulary: Vocabulary, settings: Settings) -> Network:
    """One pass over all words of all texts in all tasks, then the average of the copies."""
    prior = vocabulary.prior

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network, seen = Network(settings, prior), 0
        for batch in batches:
            for _, _, data, offsets in text_slices(batch.column(0)):
                words, rows = word_hashes(data, offsets)
                windows, codes = Windows(words, rows, settings), code_of(words)
                targets = np.random.default_rng(len(words)).permutation(len(words))
                for at in range(0, len(targets), settings.batch):
                    some = targets[at : at + settings.batch]
                    network.step(windows[some], codes[some])
                seen += len(words)
        if seen:
            yield pa.RecordBatch.from_arrays([pa.array([network.flat()], pa.list_(pa.float32())), pa.array([seen])], ["values", "seen"])

    copies = docs.select("text").mapInArrow(run, "values array<float>, seen long")
    values = copies.select("seen", F.posexplode("values").alias("place", "value")).groupBy("place").agg((F.sum(F.col("value") * F.col("seen")) / F.sum("seen")).cast("float").alias("value"))
    averaged, network = values.toArrow(), Network(settings, prior)
    if averaged.num_rows:
        flat = np.zeros(averaged.num_rows, np.float32)
        flat[averaged.column(0).to_numpy()] = averaged.column(1).to_numpy()
        network.load(flat)
    return network


def scores(docs: DataFrame, counts: DataFrame, vocabulary: Vocabulary, network: Network) -> DataFrame:
    """Per row of `docs`: doc_id, n_words, log_likelihood (the sum of all words'
    log-probabilities) and score (their mean). A null text or one without words has
    no words, a sum of 0 and a null score."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = TaskContext.get().partitionId() << 33
        for batch in batches:
            for row, end, data, offsets in text_slices(batch.column(1)):
                words, rows = word_hashes(data, offsets)
                found, known = vocabulary.within_codes(words)
                windows, codes = Windows(words, rows, network.settings), code_of(words)
                for at in range(0, len(words), 1024):
                    some = slice(at, at + 1024)
                    found[some] += network.forward(windows[some], codes[some])[3]
                total, n = np.diff(np.append(0, np.cumsum(found))[rows]), np.diff(rows)
                total[n == 0] = 0
                rare = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(~known))[rows].astype(np.int32)), pa.array(words[~known].view(np.int64)))
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(key, key + end - row)), batch.column(0)[row:end], pa.array(n), pa.array(total), rare], ["row", "doc_id", "n_words", "total", "rare"])
                key += end - row

    found = materialize(docs.select("doc_id", "text").mapInArrow(run, "row long, doc_id long, n_words long, total double, rare array<long>"))
    rare = found.select("row", F.explode("rare").alias("word")).join(counts, "word").groupBy("row").agg(F.sum(F.log("n")).alias("more"))
    total = F.col("total") + F.coalesce("more", F.lit(0.0))
    return found.drop("rare").join(rare, "row", "left").select("doc_id", "n_words", total.alias("log_likelihood"), F.when(F.col("n_words") > 0, total / F.col("n_words")).alias("score"))


def pseudo_likelihood(docs: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """Train on all texts of `docs` and score each of them."""
    counts = materialize(word_counts(docs))
    vocabulary = Vocabulary(counts, settings)
    return scores(docs, counts, vocabulary, train(docs, vocabulary, settings))


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """How predictable the words of every document are."""
    return pseudo_likelihood(read(spark, data_dir, "documents"))
