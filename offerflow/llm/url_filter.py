"""URL filtering: hand-written rules first, and for all other URLs the ratio of
two character language models, one of accepted and one of rejected URLs.

The models are Markov models of variable order: a character is predicted from
as many characters before it as were seen in training, each shorter context
smoothing the longer one. A URL is judged by the difference of its mean log
likelihood a character under both. The threshold is calibrated on labelled URLs
that the models have not seen."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from offerflow.llm.arrays import mix
from offerflow.llm.tables import read

#: Characters of the longest n-gram that is counted.
ORDER = 6
#: N-grams are counted under hashes, so a model has this size however many URLs it has seen.
BUCKETS = 1 << 20
#: Weight of the shorter context's prediction, in occurrences.
PRIOR = 2.0
#: One of so many labelled URLs serves to calibrate the threshold, not to train.
HELD_OUT = 5
#: Steps of the threshold for a difference of 1.
STEPS = 1000

#: Words that mark a host as unwanted; the URLs of such hosts train the model of rejected URLs.
UNWANTED = ("ads", "adult", "bet", "bets", "casino", "pills", "porn", "spam")


@dataclass(frozen=True)
class Rule:
    """Decides for `host`, its subdomains and all paths that start with `path`."""

    host: str
    path: str
    verdict: str


RULES = (Rule("net", "/", "block"), Rule("example.net", "/en/", "allow"), Rule("example.com", "/de/", "block"), Rule("org", "/fr/", "allow"))


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host in lower case and the path of a URL, without query and fragment.
    Both are empty for a null or a text without `://`."""
    part = lambda k: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", k), F.lit(""))
    return F.translate(part(1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), part(2)


def ruled(host: Column, path: Column, rules: Sequence[Rule]) -> tuple[Column, Column]:
    """The longest rule that fits, as text, and its verdict; null if none fits."""
    name = verdict = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r.host + r.path), len(r.host))):
        fits = ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(rule.path)
        name, verdict = F.when(fits, rule.host + rule.path).otherwise(name), F.when(fits, rule.verdict).otherwise(verdict)
    return name, verdict


def contexts(texts: list[str]) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """For each order from 0 the bucket of the n-gram that ends at each
    character, the place of each character in its text, and the texts' offsets.
    Digits count as one character, as page numbers say nothing. Every text
    starts with a mark of its own."""
    ends = np.cumsum([0, *(len(text) + 1 for text in texts)])
    joined = "".join(f"\n{text}" for text in texts)
    characters = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    characters[(characters >= ord("0")) & (characters <= ord("9"))] = ord("0")
    place = np.arange(len(characters)) - np.repeat(ends[:-1], np.diff(ends))
    hashes = [np.zeros(len(characters), np.uint64)]
    for order in range(ORDER):
        before = np.append(np.uint64(0), hashes[-1][:-1]) if order else hashes[0]
        hashes.append(mix((before << np.uint64(8)) + before + characters + np.uint64(order + 1)))
    return [(h % np.uint64(BUCKETS)).astype(np.int64) for h in hashes], place, ends


def gram_counts(labelled: DataFrame) -> np.ndarray:
    """Occurrences of the n-grams of `labelled` (address, rejected) by bucket: a
    row for accepted and one for rejected URLs. Tasks count all their URLs in
    tables of fixed size, which Spark adds up."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(2 * BUCKETS, np.int64)
        for batch in batches:
            buckets, place, ends = contexts(batch.column(0).to_pylist())
            side = np.repeat(batch.column(1).to_numpy(zero_copy_only=False).astype(np.int64) * BUCKETS, np.diff(ends))
            for order, bucket in enumerate(buckets):
                seen = place >= order - 1
                counts += np.bincount((side + bucket)[seen], minlength=2 * BUCKETS)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["bucket", "n"])

    counts = np.zeros(2 * BUCKETS)
    rows = labelled.select("address", "rejected").mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts[rows.column("bucket").to_numpy()] = rows.column("n").to_numpy()
    return counts.reshape(2, BUCKETS)


def likelihood_differences(texts: list[str], counts: np.ndarray) -> np.ndarray:
    """How much likelier each text is as an accepted than as a rejected URL:
    difference of the mean log likelihoods a character."""
    buckets, place, ends = contexts(texts)
    logs = []
    for side in counts:
        chance = np.full(len(place), 1 / 256)
        for order in range(1, ORDER + 1):
            context = side[np.append(0, buckets[order - 1][:-1])] if order > 1 else side[buckets[0]]
            longer = (np.minimum(side[buckets[order]], context) + PRIOR * chance) / (context + PRIOR)
            chance = np.where(place >= order - 1, longer, chance)
        logs.append(np.log(chance))
    total = np.append(0, np.cumsum(logs[0] - logs[1]))[ends]
    return np.diff(total) / np.diff(ends)


def with_difference(urls: DataFrame, counts: np.ndarray) -> DataFrame:
    """`urls` and the `difference` of each `address`."""
    model = urls.sparkSession.sparkContext.broadcast(counts)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = likelihood_differences(batch.column("address").to_pylist(), model.value)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found)], [*batch.schema.names, "difference"])

    return urls.mapInArrow(run, urls.withColumn("difference", F.lit(0.0)).schema)


def best_threshold(scored: DataFrame) -> float | None:
    """The difference below which URLs are best rejected: there the share of
    accepted URLs that would go and of rejected ones that would stay is least
    in sum. If several are equally good, their middle. None if either kind is missing."""
    step = F.floor(F.col("difference") * STEPS).cast("int")
    rows = scored.groupBy(step.alias("step")).agg(F.count_if(~F.col("rejected")).alias("accepted"), F.count_if("rejected").alias("rejected")).orderBy("step").collect()
    steps, accepted, rejected = np.array([tuple(r) for r in rows], np.int64).reshape(-1, 3).T
    if not accepted.sum() or not rejected.sum():
        return None
    lost = np.append(0, np.cumsum(accepted)) / accepted.sum() + 1 - np.append(0, np.cumsum(rejected)) / rejected.sum()
    # A threshold may lie anywhere from the end of one used step to the start of the next.
    best = np.flatnonzero(lost == lost.min())
    lower, upper = np.append(steps[0], steps + 1)[best[0]], np.append(steps, steps[-1] + 1)[best[0]]
    return float(lower + upper) / 2 / STEPS


@dataclass(frozen=True)
class UrlModel:
    """N-gram counts of accepted and rejected URLs, and the difference below
    which a URL is rejected (None: never)."""

    counts: np.ndarray
    threshold: float | None


def addresses(pages: DataFrame) -> DataFrame:
    """page_id, host, path and address (what follows `://`, or nothing) of `pages` (page_id, url)."""
    host, path = host_and_path(F.col("url"))
    address = F.coalesce(F.regexp_extract("url", r"(?s)^.*?://(.*)$", 1), F.lit(""))
    return pages.select("page_id", host.alias("host"), path.alias("path"), address.alias("address"))


def learn(labelled: DataFrame) -> UrlModel:
    """A model of all `labelled` (address, rejected) but empty addresses. If one
    of the two kinds is missing, it rejects nothing."""
    labelled = labelled.where("address != ''").select("address", "rejected")
    apart = F.crc32("address") % HELD_OUT == 0
    counts = gram_counts(labelled.where(~apart))
    return UrlModel(counts, best_threshold(with_difference(labelled.where(apart), counts)))


def judge(pages: DataFrame, model: UrlModel, rules: Sequence[Rule] = RULES) -> DataFrame:
    """page_id, host, path, rule and verdict (allow or block) of every row of
    `pages` (page_id, url), and the difference that the model sees. A rule
    decides before the model does. Where a URL has no characters after `://`,
    the model has nothing to say against it."""
    scored = with_difference(addresses(pages), model.counts)
    name, verdict = ruled(F.col("host"), F.col("path"), rules)
    unlikely = F.lit(False) if model.threshold is None else (F.col("address") != "") & (F.col("difference") < model.threshold)
    return scored.select("page_id", "host", "path", name.alias("rule"), F.coalesce(verdict, F.when(unlikely, "block").otherwise("allow")).alias("verdict"), "difference")


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict on every page's URL. The URLs of hosts with an unwanted word
    in their names are the rejected ones to learn from, all others the accepted."""
    pages = read(spark, data_dir, "pages")
    unwanted = F.arrays_overlap(F.split("host", "[^a-z]+"), F.array(*map(F.lit, UNWANTED)))
    return judge(pages, learn(addresses(pages).select("address", unwanted.alias("rejected"))))
