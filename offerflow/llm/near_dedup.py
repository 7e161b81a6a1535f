"""Near-duplicate documents by an LSH forest over MinHash signatures.

Every set of word shingles gets a label in each of several trees: minima of
different hash functions, one after another. Sorting a tree's labels puts sets
with long common prefixes side by side. The forest first follows the closest
neighbours at whatever depth they share, which joins dense regions with few
comparisons. In regions that hold more than one group after that, all members
of different groups are compared from the shallowest depth on. Candidates are
confirmed on the full shingle sets of the texts.

At the default size two sets with a similarity of 0.8 share a prefix in at
least one tree with a probability above 0.99999; closer sets more surely.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from math import sqrt
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from offerflow.llm.arrays import mix, text_slices
from offerflow.llm.shingles import MinHasher, shingle_sets
from offerflow.llm.tables import broadcast_if_small, materialize, read
from offerflow.operators.components import connected_components

#: Low bits of a label that only order the sets within a region.
_ORDER_BITS = 24


@dataclass(frozen=True)
class Forest:
    words: int = 5
    #: Similarity from which on documents are linked, in hundredths.
    percent: int = 80
    trees: int = 40
    #: Minima that sets must share to be in one region of a tree.
    depth: int = 6

    #: Bits of each long sketch for members of regions with several groups; a multiple of 64.
    fine_bits: int = 2048

    def most_different(self, bits: int) -> int:
        """Differing sketch bits up to which a pair is worth comparing: over
        five standard deviations beyond those of a pair just similar enough."""
        p = (1 - self.percent / 100) / 2
        return int(bits * p + 5.5 * sqrt(bits * p * (1 - p)))


def sketches(minima: np.ndarray) -> np.ndarray:
    """One bit of every minimum, packed into 64-bit numbers."""
    bits = np.packbits((minima >> np.uint32(7) & np.uint32(1)).astype(np.uint8), axis=1)
    return np.pad(bits, ((0, 0), (0, -bits.shape[1] % 8))).view(np.int64)


def parities(shingles: np.ndarray, bits: int) -> np.ndarray:
    """A bit per hash value that tells whether an odd number of shingles has it.
    Two sets differ in at least as many shingles as these bits differ."""
    odd = np.bincount((shingles % np.uint64(bits)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def fine_sketches(docs: DataFrame, forest: Forest) -> DataFrame:
    """Long sketches of each text: id, `fine` of its minima and `odd` of the
    parities of its shingles. The latter are exact for all but long texts."""
    hasher = MinHasher(forest.fine_bits)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, offsets in text_slices(batch.column(1)):
                sets = shingle_sets(data, offsets, forest.words)
                both = np.stack([hasher.signature(x) for x in sets]), np.stack([parities(x, forest.fine_bits) for x in sets])
                lists = [pa.ListArray.from_arrays(pa.array(np.arange(end - row + 1, dtype=np.int32) * x.shape[1]), pa.array(x.ravel()))
                         for x in (sketches(both[0]), both[1])]
                yield pa.RecordBatch.from_arrays([batch.column(0)[row:end], *lists], ["id", "fine", "odd"])

    return docs.select("doc_id", "text").mapInArrow(run, "id long, fine array<long>, odd array<long>")


def signatures(docs: DataFrame, forest: Forest) -> DataFrame:
    """Per row: doc_id, n_shingles, set_key (equal for equal sets), a sketch of
    one bit per minimum, and a label per tree. Texts without words have no
    labels."""
    hasher, trees, depth = MinHasher(forest.trees * forest.depth), forest.trees, forest.depth
    factors = mix(np.arange(1, depth + 1, dtype=np.uint64)) | np.uint64(1)

    def labels(minima: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        by_tree = minima.reshape(-1, trees, depth)
        region = mix((by_tree * factors).sum(axis=2, dtype=np.uint64)) >> np.uint64(_ORDER_BITS)
        # Deeper levels borrow the next tree's minima.
        deeper = np.roll(by_tree, 1, axis=1)[:, :, :3].astype(np.uint64) >> np.uint64(24)
        order = deeper[:, :, 0] << np.uint64(16) | deeper[:, :, 1] << np.uint64(8) | deeper[:, :, 2]
        return (region << np.uint64(_ORDER_BITS) | order).view(np.int64), sketches(minima)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, offsets in text_slices(batch.column(1)):
                sets = shingle_sets(data, offsets, forest.words)
                sizes = np.array([len(x) for x in sets])
                keys = [np.array([len(x), x.sum(), mix(x).sum()], np.uint64).tobytes() for x in sets]
                minima = np.stack([hasher.signature(x) for x in sets])
                label, sketch = labels(minima)
                filled = np.append(0, np.cumsum(np.where(sizes > 0, trees, 0))).astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0)[row:end], pa.array(sizes), pa.array(keys, pa.binary()),
                    pa.ListArray.from_arrays(pa.array(np.arange(len(sets) + 1, dtype=np.int32) * sketch.shape[1]), pa.array(sketch.ravel())),
                    pa.ListArray.from_arrays(pa.array(filled), pa.array(label[sizes > 0].ravel())),
                ], ["doc_id", "n_shingles", "set_key", "sketch", "labels"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_shingles long, set_key binary, sketch array<long>, labels array<long>")


def neighbours(labels: DataFrame) -> DataFrame:
    """For every set of a region (tree, region, id) the closest one before it in
    the sorted order (`near`) and the first one (`first`). The sorted rows are
    dealt out evenly, however many share a region. Where that cuts a region, its
    parts start anew; the sets at the cut then appear as their own neighbours,
    so that none is missing among the members of its region."""
    names = ["tree", "region", "id", "near", "first"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            if not batch.num_rows:
                continue
            tree, label, node = (batch.column(k).to_numpy() for k in range(3))
            region = label >> _ORDER_BITS
            new = np.append(True, (region[1:] != region[:-1]) | (tree[1:] != tree[:-1]))
            edge = last is None
            last = last or (tree[0], region[0], node[0], node[0])
            new[0] = (tree[0], region[0]) != last[:2]
            start = np.maximum.accumulate(np.where(new, np.arange(len(new)), -1))
            first = np.where(start >= 0, node[start], last[3])
            near = np.append(last[2], node[:-1])
            last = tree[-1], region[-1], node[-1], first[-1]
            new[0] &= not edge
            yield pa.RecordBatch.from_arrays([pa.array(x[~new]) for x in (tree, region, node, near, first)], names)
        if last:
            yield pa.RecordBatch.from_arrays([pa.array([x], kind) for x, kind in zip((*last[:3], last[2], last[2]), (pa.int32(), *[pa.int64()] * 4), strict=True)], names)

    ordered = labels.repartitionByRange("tree", "label", "id").sortWithinPartitions("tree", "label", "id")
    return ordered.select("tree", "label", "id").mapInArrow(run, "tree int, region long, id long, near long, first long")


def confirmed(pairs: DataFrame, docs: DataFrame, forest: Forest) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar enough."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = pa.concat_arrays([batch.column(2), batch.column(3)])
            sets = [x for _, _, data, offsets in text_slices(column) for x in shingle_sets(data, offsets, forest.words)]
            keep = []
            for x, y in zip(sets[: batch.num_rows], sets[batch.num_rows :], strict=True):
                both = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * both >= forest.percent * (len(x) + len(y) - both))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    ids = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    texts = materialize(with_texts(docs, materialize(ids)))
    both = (pairs.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
                  .join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b"))
    return both.select("a", "b", "text_a", "text_b").mapInArrow(run, "a long, b long")


def different_bits(x: Column, y: Column, bits: int) -> Column:
    """How many bits of two sketches differ."""
    return reduce(add, (F.bit_count(x[k].bitwiseXOR(y[k])) for k in range(-(-bits // 64))))


def comparable(x: Column, y: Column, forest: Forest) -> Column:
    """Whether sizes and sketches leave it possible that two sets are similar enough."""
    bits = forest.trees * forest.depth
    in_size = 100 * F.least(x["n_shingles"], y["n_shingles"]) >= forest.percent * F.greatest(x["n_shingles"], y["n_shingles"])
    return in_size & (different_bits(x["sketch"], y["sketch"], bits) <= forest.most_different(bits))


def finely_comparable(x: str, y: str, forest: Forest) -> Column:
    """The same by the long sketches of the rows `x` and `y`. Sets of m and n
    shingles are similar enough only if they differ in at most
    (m + n) * (100 - percent) / (100 + percent) of them."""
    sizes = F.col(f"{x}.facts.n_shingles") + F.col(f"{y}.facts.n_shingles")
    odd, fine = (different_bits(F.col(f"{x}.{name}"), F.col(f"{y}.{name}"), forest.fine_bits) for name in ("odd", "fine"))
    return (odd * (100 + forest.percent) <= sizes * (100 - forest.percent)) & (fine <= forest.most_different(forest.fine_bits))


def with_texts(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """doc_id and text of the documents in `ids` (doc_id, distinct)."""
    return docs.select("doc_id", "text").join(broadcast_if_small(ids), "doc_id", "left_semi")


def in_groups(members: DataFrame, groups: DataFrame) -> DataFrame:
    """`members` with the group that each belongs to so far."""
    return members.join(groups.withColumnRenamed("node", "id"), "id", "left").withColumn("group", F.coalesce("label", "id")).drop("label")


def joined_groups(groups: DataFrame, links: DataFrame) -> DataFrame:
    """The groups that result when further links join some of `groups`."""
    return connected_components(groups.toDF("a", "b").unionByName(links))


def near_duplicates(docs: DataFrame, forest: Forest = Forest()) -> DataFrame:
    """One row per row of `docs`: doc_id, n_shingles, component_id (smallest
    doc_id that links lead to) and kept (whether that is the row's own).

    Words are what stands between blanks, with A-Z lower-cased. A text with
    fewer words than a shingle is one shingle; a null text or one without words
    is linked with nothing. Rows that share a doc_id count as one document; a
    null doc_id is kept unless its text is linked with another."""
    signed = materialize(signatures(docs, forest))
    # Equal sets are one node from here on, so copies add no candidates.
    sets = materialize(signed.where("n_shingles > 0").groupBy("set_key").agg(F.min("doc_id").alias("id")))
    nodes = signed.join(sets.where("id is not null").withColumnRenamed("id", "doc_id"), ["set_key", "doc_id"])
    nodes = materialize(nodes.select(F.col("doc_id").alias("id"), "n_shingles", "sketch", "labels"))
    regions = materialize(neighbours(nodes.select("id", F.posexplode("labels").alias("tree", "label"))))

    facts = nodes.select("id", F.struct("n_shingles", "sketch").alias("facts"))
    pairs = regions.select("id", F.explode(F.array("near", "first")).alias("other"))
    pairs = pairs.select(F.greatest("id", "other").alias("b"), F.least("id", "other").alias("a")).distinct()
    pairs = (pairs.join(facts.select(F.col("id").alias("a"), F.col("facts").alias("x")), "a")
             .join(facts.select(F.col("id").alias("b"), F.col("facts").alias("y")), "b")
             .where(comparable(F.col("x"), F.col("y"), forest))
             .select("a", "b", different_bits(F.col("x")["sketch"], F.col("y")["sketch"], forest.trees * forest.depth).alias("different")))
    closest = materialize(pairs.groupBy("b").agg(F.min_by("a", F.struct("different", "a")).alias("a")).select("a", "b"))
    links = materialize(confirmed(closest, docs, forest))

    # Edited copies are often closer to their original than to each other, so
    # each region's best linked member is next compared with all outside its group.
    members = materialize(regions.select("tree", "region", F.explode(F.array("id", "first")).alias("id")).distinct().join(facts, "id"))
    degree = links.select(F.explode(F.array("a", "b")).alias("id")).groupBy("id").agg(F.count(F.lit(1)).alias("degree"))
    groups = connected_components(links)
    grouped = in_groups(members, groups)
    hubs = (grouped.join(degree, "id").groupBy("tree", "region")
            .agg(F.max_by(F.struct("id", "group", "facts"), F.struct("degree", -F.col("id"))).alias("hub")))
    p, q = grouped.alias("p"), hubs.alias("q")
    to_hubs = (p.join(q, ["tree", "region"]).where((F.col("group") != F.col("hub.group")) & comparable(F.col("facts"), F.col("hub.facts"), forest))
               .select(F.least("id", "hub.id").alias("a"), F.greatest("id", "hub.id").alias("b")).distinct().join(closest, ["a", "b"], "left_anti"))
    to_hubs = materialize(to_hubs)
    groups = joined_groups(groups, confirmed(to_hubs, docs, forest))

    # Members of one region in different groups are the candidates that are left.
    # Crowded regions would hold many that are nearly similar enough; long
    # sketches tell these apart before texts are compared.
    grouped = in_groups(members, groups)
    mixed = grouped.groupBy("tree", "region").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low < high")
    grouped = materialize(grouped.join(mixed.select("tree", "region"), ["tree", "region"], "left_semi"))
    fine = materialize(fine_sketches(with_texts(docs, materialize(grouped.select(F.col("id").alias("doc_id")).distinct())), forest))
    grouped = grouped.join(fine, "id")
    p, q = grouped.alias("p"), grouped.alias("q")
    left = (p.join(q, (F.col("p.tree") == F.col("q.tree")) & (F.col("p.region") == F.col("q.region")) & (F.col("p.id") < F.col("q.id"))
                   & (F.col("p.group") != F.col("q.group")) & comparable(F.col("p.facts"), F.col("q.facts"), forest)
                   & finely_comparable("p", "q", forest))
            .select(F.col("p.id").alias("a"), F.col("q.id").alias("b")).distinct().join(closest.unionByName(to_hubs), ["a", "b"], "left_anti"))
    groups = joined_groups(groups, confirmed(materialize(left), docs, forest)).withColumnRenamed("node", "id")

    component = sets.join(groups, "id", "left").select("set_key", F.coalesce("label", "id").alias("component_id"))
    found = signed.select("doc_id", "n_shingles", "set_key").join(component, "set_key", "left")
    component_id = F.coalesce("component_id", "doc_id")
    return found.select("doc_id", "n_shingles", component_id.alias("component_id"), component_id.eqNullSafe(F.col("doc_id")).alias("kept"))


def document_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents linked by at least 0.8 similar sets of four-word shingles."""
    return near_duplicates(read(spark, data_dir, "documents"), Forest(words=4))
