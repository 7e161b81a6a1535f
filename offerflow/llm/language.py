"""Language identification with bit-sliced Bloom filters of character n-grams.

For every n-gram the filters return a bit for each language it is typical of.
The bits of a text's n-grams are counted per language and corrected for the
false positives its filter is expected to give; the largest count decides.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from offerflow.llm.arrays import text_slices
from offerflow.llm.tables import materialize, read
from offerflow.llm.toxicity import held_out

UNDETERMINED = "und"
#: Bytes of an n-gram.
LENGTH = 3
#: Languages whose bits share one byte of a filter.
SLICE = 8

# Letters in lower case; all other ASCII characters separate words.
_FOLD = np.full(256, 32, np.uint8)
_FOLD[128:] = np.arange(128, 256)
_FOLD[97:123] = np.arange(97, 123)
_FOLD[65:91] = np.arange(97, 123)


@dataclass(frozen=True)
class Settings:
    #: Least part of a language's n-grams that one must make up to enter its filter. Rarer ones are mostly noise.
    share: float = 1e-6
    #: An n-gram is typical of a language if its share there is at least this part of its largest share anywhere.
    typical: float = 0.5
    #: Positions of each filter, as a power of two, unless its n-grams need more.
    bits: int = 17
    #: Positions for each n-gram of the fullest filter, and hash functions.
    room: int = 16
    hashes: int = 3


#: Part of a text's n-grams that the filter of its language holds at least, and n-grams from which on this can be told.
LEAST_HELD, LEAST_NGRAMS = 0.2, 10
_BLANKS = np.uint32(0x202020)


def ngrams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Codes of the n-grams of all texts and the offset of each text's first one."""
    data = _FOLD[data].astype(np.uint32)
    size = max(len(data) - LENGTH + 1, 0)
    code = np.zeros(size, np.uint32)
    for k in range(LENGTH):
        code |= data[k : k + size] << np.uint32(8 * k)
    keep = np.ones(size, bool)
    for k in range(1, LENGTH):
        at = offsets[1:-1] - k
        keep[at[(at >= 0) & (at < size)]] = False
    counts = np.maximum(np.diff(offsets) - LENGTH + 1, 0)
    return code[keep], np.append(0, np.cumsum(counts))


def ngram_counts(docs: DataFrame) -> DataFrame:
    """How often each n-gram stands in the texts of each language (lang, gram, n)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, np.ndarray] = defaultdict(lambda: np.zeros((2, 0), np.int64))
        for batch in batches:
            for row, end, data, offsets in text_slices(batch.column(1)):
                code, starts = ngrams(data, offsets)
                lang = batch.column(0)[row:end].dictionary_encode()
                of_code = np.repeat(lang.indices.to_numpy(), np.diff(starts))
                for k, name in enumerate(lang.dictionary.to_pylist()):
                    gram, n = np.unique(code[of_code == k], return_counts=True)
                    both = np.concatenate([found[name], [gram, n]], axis=1)
                    gram, place = np.unique(both[0], return_inverse=True)
                    found[name] = np.array([gram, np.bincount(place, both[1], len(gram))], np.int64)
        for name, (gram, n) in found.items():
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(gram), pa.string()), pa.array(gram), pa.array(n)], ["lang", "gram", "n"])

    parts = docs.where("lang is not null").select("lang", "text").mapInArrow(run, "lang string, gram long, n long")
    return parts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))


class Filters:
    """Bloom filters of all languages side by side: a position holds one bit for each."""

    def __init__(self, profiles: dict[str, np.ndarray], settings: Settings):
        self.languages = sorted(profiles)
        self.settings = settings
        largest = max(map(len, profiles.values()), default=0)
        self.bits = max(settings.bits, (settings.room * largest).bit_length())
        self.slices = np.zeros((-(-len(profiles) // SLICE), 1 << self.bits), np.uint8)
        for k, name in enumerate(self.languages):
            for at in self._positions(profiles[name].astype(np.uint32)):
                self.slices[k // SLICE, at] |= np.uint8(1 << k % SLICE)
        filled = np.array([(self.slices[k // SLICE] >> k % SLICE & 1).mean() for k in range(len(self.languages))])
        #: Chance that a filter returns a bit for an n-gram it does not hold.
        self.false_rate = filled**settings.hashes

    def _positions(self, code: np.ndarray) -> Iterator[np.ndarray]:
        for factor in (0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F, 0x165667B1)[: self.settings.hashes]:
            mixed = (code ^ code >> np.uint32(11)) * np.uint32(factor)
            yield (mixed ^ mixed >> np.uint32(15)) * np.uint32(0x2C1B3C6D) >> np.uint32(32 - self.bits)

    def counts(self, code: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Corrected number of n-grams of each text that each language's filter holds."""
        total = np.zeros((len(starts) - 1, len(self.languages)))
        positions = list(self._positions(code))
        for part, table in enumerate(self.slices):
            mask = table[positions[0]]
            for at in positions[1:]:
                mask &= table[at]
            for k in range(part * SLICE, min((part + 1) * SLICE, len(self.languages))):
                hits = np.append(0, np.cumsum(mask >> np.uint8(k % SLICE) & np.uint8(1), dtype=np.int64))[starts]
                total[:, k] = np.diff(hits)
        n = np.diff(starts)[:, None]
        return np.maximum((total - n * self.false_rate) / (1 - np.minimum(self.false_rate, 0.99)), 0)


def learn(docs: DataFrame, settings: Settings = Settings()) -> Filters:
    """Filters from all texts whose `lang` is known. What reaches the driver grows
    with the languages, not with the texts: at most 1 / `settings.share` numbers each."""
    counts = materialize(ngram_counts(docs))
    totals = F.broadcast(counts.groupBy("lang").agg(F.sum("n").alias("total")))
    shares = counts.join(totals, "lang").withColumn("share", F.col("n") / F.col("total"))
    shares = shares.withColumn("most", F.max("share").over(Window.partitionBy("gram")))
    typical = shares.where((F.col("share") >= settings.typical * F.col("most")) & (F.col("share") >= settings.share))
    found = typical.select("lang", F.col("gram").cast("int")).toArrow()
    lang = found.column("lang").combine_chunks().dictionary_encode()
    of_lang, gram = lang.indices.to_numpy(), found.column("gram").to_numpy()
    return Filters({name: gram[of_lang == k] for k, name in enumerate(lang.dictionary.to_pylist())}, settings)


def predicted_languages(docs: DataFrame, filters: Filters) -> DataFrame:
    """Per row of `docs`: doc_id, lang_pred and score, the winner's part of the
    counts of all languages. A null text or one without a letter is `und`, with
    score 0, as is every text if no language was learned. A text whose n-grams
    no filter holds, or a tie, goes to the first language in alphabetical order."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*filters.languages, UNDETERMINED], object)
        for batch in batches:
            for row, end, data, offsets in text_slices(batch.column(1)):
                counts = filters.counts(*ngrams(data, offsets))
                known = batch.column(2)[row:end].to_numpy(zero_copy_only=False) & bool(filters.languages)
                best = counts.argmax(axis=1) if filters.languages else np.zeros(end - row, int)
                score = counts.max(axis=1, initial=0) / np.maximum(counts.sum(axis=1), 1e-9)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0)[row:end], pa.array(names[np.where(known, best, len(names) - 1)], pa.string()), pa.array(np.where(known, np.minimum(score, 1), 0.0)),
                ], ["doc_id", "lang_pred", "score"])

    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return docs.select("doc_id", "text", letters.alias("letters")).mapInArrow(run, "doc_id long, lang_pred string, score double")


def in_known_language(docs: DataFrame, filters: Filters) -> DataFrame:
    """The rows of `docs` whose text has a letter and, unless it is very short, enough
    n-grams of one language. If no language was learned, a letter is enough."""

    @F.arrow_udf("boolean")
    def known(texts: pa.Array) -> pa.Array:
        found = [np.zeros(0, bool)]
        for _, _, data, offsets in text_slices(texts):
            code, starts = ngrams(data, offsets)
            telling = code != _BLANKS
            starts = np.append(0, np.cumsum(telling))[starts]
            n = np.diff(starts)
            held = filters.counts(code[telling], starts).max(axis=1)
            found.append((n < LEAST_NGRAMS) | (held >= LEAST_HELD * n))
        return pa.array(np.concatenate(found))

    docs = docs.where(docs["text"].rlike(r"\p{L}"))
    return docs.where(known(docs["text"])) if filters.languages else docs


def held_out_language() -> Column:
    return held_out(folds=3, fold=1)


def learned_from(docs: DataFrame) -> Filters:
    return learn(docs.where(~held_out_language()))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document; a third of the documents is held out."""
    docs = read(spark, data_dir, "documents")
    found = predicted_languages(docs, learned_from(docs))
    return found.select("doc_id", held_out_language().alias("held_out"), "lang_pred", "score")
