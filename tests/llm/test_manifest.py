"""Merkle proofs against a tree that is built node by node."""

import hashlib

import pytest
from pyspark.sql import functions as F

from offerflow.llm import manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, leaf string"


def sha(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def leaf(values):
    return sha(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def proofs(leaves, fanout):
    """The root of `leaves` and for each of them the siblings on its way there,
    as pairs of those before and after it."""
    nodes, paths = [(x, [k]) for k, x in enumerate(leaves)], [[] for _ in leaves]
    while len(nodes) > 1:
        upper = []
        for i in range(0, len(nodes), fanout):
            run = nodes[i : i + fanout]
            for k, (_, below) in enumerate(run):
                for at in below:
                    paths[at].append(("".join(x for x, _ in run[:k]), "".join(x for x, _ in run[k + 1 :])))
            upper.append((sha(*[x for x, _ in run]), [at for _, below in run for at in below]))
        nodes = upper
    return nodes[0][0], paths


def by_hand(rows, received, fanout):
    groups = {}
    for row in sorted(rows, key=lambda r: (r[2] is not None, (r[2] or "").encode(), r[0] is not None, r[0] or 0, leaf(r))):
        groups.setdefault(row[2], []).append(row)
    trees = [proofs([leaf(row) for row in group], fanout) for group in groups.values()]
    root, above = proofs([subroot for subroot, _ in trees], fanout)
    found = []
    for group, (subroot, paths), top in zip(groups.values(), trees, above, strict=True):
        for row, path in zip(group, paths, strict=True):
            node = leaf(received(row))
            for before, after in path + top:
                node = sha(before, node, after)
            found.append((row[0], leaf(row), subroot, root, sha(*[x for step in path + top for x in step]), node, node == root))
    return sorted(found, key=repr)


@pytest.mark.parametrize(("fanout", "span"), [(2, 1024), (2, 4), (3, 9), (5, 5)])
def test_proofs_equal_a_tree_built_by_hand(spark, monkeypatch, fanout, span):
    monkeypatch.setattr(manifest, "SPAN", span)
    rows = [(k, "web" if k % 3 else None, ["en", "fr", None, "é", "z"][k % 5 if k < 60 else 0], k if k % 4 else None, ["", None, "a" * 5000, "é中"][k % 4]) for k in range(131)]
    # A group of one leaf, repeated rows and rows without an id.
    rows += [(500, "x", "one", 1, "t"), rows[3], rows[3], (None, "x", "fr", 2, "t"), (None, "x", "fr", 2, "t")]
    docs = spark.createDataFrame([(*row, "clash") for row in rows], SCHEMA)
    found = manifest.verify_documents(docs, {"n_chars": F.when(F.col("doc_id") % 7 == 0, F.col("n_chars") + 1).otherwise(F.col("n_chars"))}, fanout)
    received = lambda r: (*r[:3], r[3] + 1 if r[0] is not None and r[0] % 7 == 0 and r[3] is not None else r[3], r[4])
    assert sorted(map(tuple, found.collect()), key=repr) == by_hand(rows, received, fanout)


def test_small_manifests(spark):
    one = manifest.verify_documents(spark.createDataFrame([(1, None, None, None, None, "")], SCHEMA), {}).collect()
    assert [tuple(row) for row in one] == [(1, leaf([1, None, None, None, None]),) * 1 + (leaf([1, None, None, None, None]),) * 2 + (sha(), leaf([1, None, None, None, None]), True)]
    assert manifest.verify_documents(spark.createDataFrame([], SCHEMA), {}).count() == 0
