"""Connected components of a graph given as a table of links.

Links are re-pointed at the smallest node known for each neighbourhood, once
from the larger neighbours and once from the smaller ones, until every
component is a star around its smallest node. The number of rounds grows with
the logarithm of a component's longest chain. Each round is an aggregation
that combines before the shuffle and a join that adaptive execution can split,
so a node with very many links overloads no task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerflow.config import shared_dir


def _ends(links: DataFrame, *pairs: tuple[str, str]) -> DataFrame:
    """A row `node`, `other` for each of the pairs of columns of every link."""
    ends = F.explode(F.array(*(F.struct(F.col(x).alias("node"), F.col(y).alias("other")) for x, y in pairs)))
    return links.select(ends.alias("end")).select("end.*").where("node <> other")


def _star(links: DataFrame) -> DataFrame:
    """Link every `node` and its `other`s to the smallest of them all."""
    centre = links.groupBy("node").agg(F.least("node", F.min("other")).alias("centre"))
    return links.join(centre, "node").select("node", "other", "centre")


def _all_stars(edges: DataFrame) -> bool:
    """Whether every node with a smaller neighbour has just that one link."""
    ends = edges.select(F.explode(F.array(F.struct(F.col("node").alias("id"), F.lit(1).alias("up")),
                                          F.struct(F.col("other").alias("id"), F.lit(0).alias("up")))).alias("end"))
    return ends.groupBy("end.id").agg(F.sum("end.up").alias("up"), F.count(F.lit(1)).alias("n")).where("up > 0 and n > 1").isEmpty()


def connected_components(links: DataFrame) -> DataFrame:
    """`links` has columns `a` and `b` of one comparable type. Returns one row
    for each node from which a smaller one can be reached: `node` and `label`,
    the smallest of them. Nulls link nothing; repeated links and links of a
    node with itself change nothing. Links that are stars already, such as an
    earlier result, need no round."""
    shared_dir(links.sparkSession)
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other")).distinct().checkpoint()
    while not _all_stars(edges):
        large = _star(_ends(edges, ("node", "other"), ("other", "node"))).where("other > node")
        small = _star(_ends(large, ("other", "centre")))
        edges = _ends(small, ("node", "centre"), ("other", "centre")).distinct().checkpoint()
    return edges.select("node", F.col("other").alias("label"))


def shared_key_links(members: DataFrame) -> DataFrame:
    """Links that join all nodes with an equal key: each to the smallest of
    them. `members` has `node` and `key`; returns `a` and `b`."""
    smallest = members.groupBy("key").agg(F.min("node").alias("b"))
    return members.join(smallest, "key").select(F.col("node").alias("a"), "b")
