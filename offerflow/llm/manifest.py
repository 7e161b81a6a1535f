"""A Merkle manifest of a dataset, and proofs that rows belong to it.

Rows are leaves of one tree for each group; the groups' roots are leaves of a
last tree, whose root stands for the dataset. Trees are stored as records from
a digest to its children. A record spans several levels: its children are the
ends of a subtree with about a thousand of them, so few rounds cover any
number of rows.

All leaves are requested at once. The requests start at the root together and
part where their ranks do: at every record, a request takes the child that the
next digit of its rank names and collects the siblings that it leaves aside.
What was collected from the root down is then put in reverse order, from leaf to root."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerflow.llm.tables import broadcast_if_small, materialize
from offerflow.operators.ordering import dense_row_number

#: Most children of a record.
SPAN = 1024
#: Columns of a document that its leaf covers, in order.
COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
#: Marks a node's own place among its siblings.
HERE = "*"


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def record_digest(columns: list[Column]) -> Column:
    """SHA-256 of values that are written one after another, each as its number
    of bytes, a colon and itself, or as a dash if null."""
    texts = [column.cast("string") for column in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(text), F.lit(":"), text), F.lit("-")) for text in texts]), 256)


def levels(children: list[str], height: int, fanout: int) -> list[list[str]]:
    """The nodes of a subtree, from its children up to its root."""
    found = [children]
    for _ in range(height):
        nodes = found[-1]
        found.append([digest("".join(nodes[i : i + fanout])) for i in range(0, len(nodes), fanout)])
    return found


def steps(nodes: list[list[str]], child: int, fanout: int) -> list[str]:
    """For each level from a child up, its siblings in order around HERE."""
    found = []
    for level in nodes[:-1]:
        run = child - child % fanout
        found.append("".join([*level[run:child], HERE, *level[child + 1 : run + fanout]]))
        child //= fanout
    return found


def each_row(batch: pa.RecordBatch) -> Iterator[dict]:
    """The rows of a batch as Python values, one at a time, as each holds a whole record."""
    for k in range(batch.num_rows):
        yield batch.slice(k, 1).to_pylist()[0]


def heights(fanout: int) -> tuple[int, int]:
    """How many levels a full record spans, and its number of children."""
    height = 1
    while fanout ** (height + 1) <= SPAN:
        height += 1
    return height, fanout**height


def records_above(nodes: DataFrame, fanout: int, kept: str) -> DataFrame:
    """Records whose children are `nodes` (tree, size, rank, digest): tree, its
    size and the record's rank on the next level, digest, height, children, and
    the children's `kept`. A tree of one node is its own record of height 0."""
    full, span = heights(fanout)
    rows = nodes.groupBy("tree", "size", F.floor(F.col("rank") / span).alias("rank")).agg(F.sort_array(F.collect_list(F.struct("rank", "digest", F.col(kept).alias("kept")))).alias("nodes"))
    rows = rows.select("tree", F.ceil(F.col("size") / span).alias("size"), "rank", F.col("size").alias("below"), F.col("nodes.digest").alias("children"), "nodes.kept")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tall, digests = [], []
            for below, children in zip(batch.column("below").to_pylist(), batch.column("children").to_pylist(), strict=True):
                height = 0
                while fanout**height < below and height < full:
                    height += 1
                tall.append(height)
                digests.append(levels(children, height, fanout)[-1][0])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(tall, pa.int32()), pa.array(digests, pa.string())], [*batch.schema.names, "height", "digest"])

    return materialize(rows.mapInArrow(run, rows.select("*", F.lit(0).alias("height"), F.lit("").alias("digest")).schema).drop("below"))


def descend(requests: DataFrame, records: DataFrame, fanout: int) -> DataFrame:
    """Requests (tree, rank, digest, path) for the children of those given. A
    request stands for all leaves below its node."""
    span = heights(fanout)[1]
    found = requests.join(records.select("digest", "height", "children").dropDuplicates(["digest"]), "digest")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in each_row(batch):
                nodes = levels(row["children"], row["height"], fanout)
                yield pa.RecordBatch.from_arrays([
                    pa.array([row["tree"]] * len(row["children"]), pa.int64()),
                    pa.array([row["rank"] * span + child for child in range(len(row["children"]))], pa.int64()),
                    pa.array(row["children"], pa.string()),
                    pa.array([[*row["path"], steps(nodes, child, fanout)] for child in range(len(row["children"]))], pa.list_(pa.list_(pa.string()))),
                ], ["tree", "rank", "digest", "path"])

    return found.mapInArrow(run, "tree long, rank long, digest string, path array<array<string>>")


def grow(nodes: DataFrame, largest: int, fanout: int, kept: str = "rank") -> list[DataFrame]:
    """Records above `nodes`, level by level, until every tree has one node."""
    span = heights(fanout)[1]
    found = [records_above(nodes, fanout, kept)]
    while (largest := -(-largest // span)) > 1:
        found.append(records_above(found[-1].select("tree", "size", "rank", "digest"), fanout, "rank"))
    return found


def leaf_proofs(leaves: DataFrame, fanout: int = 2) -> DataFrame:
    """Proofs for all `leaves` (group, doc_id, leaf, received), with `received`
    the digest of the row as it arrived: doc_id, leaf, subroot, root,
    proof_sha256 (digest of all siblings from leaf to root), folded_root (the
    root that `received` leads to) and verified (whether that is the root).

    Leaves are in order of doc_id, then leaf; groups in order of their names.
    Nulls come first. Repeated rows are leaves like others. No leaves, no rows."""
    numbered = dense_row_number(materialize(leaves), [F.col(c).asc_nulls_first() for c in ("group", "doc_id", "leaf", "received")], "at")
    groups = numbered.groupBy("group").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("size"))
    groups = materialize(dense_row_number(groups, [F.col("first")], "tree").withColumnRenamed("group", "name"))
    trees, largest = groups.agg(F.count(F.lit(1)), F.max("size")).first()
    placed = numbered.join(broadcast_if_small(groups), F.col("group").eqNullSafe(F.col("name")))
    nodes = placed.select("tree", "size", (F.col("at") - F.col("first")).alias("rank"), F.col("leaf").alias("digest"), F.struct("doc_id", "received").alias("row"))
    below = grow(nodes, largest or 0, fanout, "row")
    above = grow(below[-1].select(F.lit(0).cast("long").alias("tree"), F.lit(trees).alias("size"), F.col("tree").alias("rank"), "digest"), trees, fanout)

    requests = above[-1].select("tree", "rank", "digest", F.array().cast("array<array<string>>").alias("path"))
    for records in reversed(above):
        requests = descend(requests, records, fanout)
    # Each request is now for the root of one group's tree.
    requests = requests.select(F.col("rank").alias("tree"), F.lit(0).cast("long").alias("rank"), "digest", "path")
    for records in reversed(below[1:]):
        requests = descend(requests, records, fanout)
    roots = below[-1].select(F.col("tree").alias("of"), F.col("digest").alias("subroot"))
    found = below[0].join(requests.select("tree", "rank", "path"), ["tree", "rank"])
    found = found.join(broadcast_if_small(roots), F.col("tree") == F.col("of"))
    found = found.crossJoin(F.broadcast(above[-1].select(F.col("digest").alias("root"))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in each_row(batch):
                nodes = levels(row["children"], row["height"], fanout)
                upper = [step for segment in reversed(row["path"]) for step in segment]
                proofs, folded = [], []
                for child, kept in enumerate(row["kept"]):
                    path = steps(nodes, child, fanout) + upper
                    node = kept["received"]
                    for step in path:
                        node = digest(step.replace(HERE, node))
                    folded.append(node)
                    proofs.append(digest("".join(path).replace(HERE, "")))
                same = lambda value: pa.array([value] * len(folded), pa.string())
                yield pa.RecordBatch.from_arrays([
                    pa.array([kept["doc_id"] for kept in row["kept"]], pa.int64()), pa.array(row["children"], pa.string()), same(row["subroot"]), same(row["root"]),
                    pa.array(proofs, pa.string()), pa.array(folded, pa.string()), pa.array([node == row["root"] for node in folded]),
                ], ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"])

    found = found.select("children", "kept", "height", "path", "subroot", "root")
    return found.mapInArrow(run, "doc_id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean")


def verify_documents(docs: DataFrame, received: Mapping[str, Column], fanout: int = 2) -> DataFrame:
    """`leaf_proofs` of documents, with a tree for each `lang`. `received` gives
    the values of columns that may have arrived otherwise than they were signed."""
    signed = [F.col(c) for c in COLUMNS]
    arrived = [received.get(c, F.col(c)) for c in COLUMNS]
    changed = F.lit(False)
    for name, value in received.items():
        changed = changed | ~value.eqNullSafe(F.col(name))
    leaf = record_digest(signed)
    return leaf_proofs(docs.select(F.col("lang").alias("group"), "doc_id", leaf.alias("leaf"), F.when(changed, record_digest(arrived)).otherwise(leaf).alias("received")), fanout)
