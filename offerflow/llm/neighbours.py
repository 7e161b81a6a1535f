"""Nearest neighbours by largest inner product with an inverted multi-index.

Vectors are cut into halves, and each half is quantised by a codebook of its
own; a pair of centroids is a cell. A query walks the cells from the best pair
on, with a heap, until they hold a set part of all vectors, and the entries of
those cells are ranked by their exact inner products.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from offerflow.llm.tables import materialize, read


@dataclass(frozen=True)
class Settings:
    nearest: int = 20
    #: Centroids of each half.
    centroids: int = 32
    #: Vectors that the codebooks are fitted on at most; all are indexed.
    sample: int = 10_000
    #: Part of all vectors that the cells visited by a query hold at least.
    visited: float = 0.6
    #: Entries and queries that meet in one task.
    entries: int = 20_000
    queries: int = 4_000


def fit_codebook(points: np.ndarray, size: int, rounds: int = 12) -> np.ndarray:
    """Centroids by Lloyd's algorithm, started at evenly spaced points."""
    centres = points[np.linspace(0, len(points) - 1, min(size, len(points))).astype(int)].copy()
    for _ in range(rounds):
        nearest = assign(points, centres)
        counts = np.bincount(nearest, minlength=len(centres))
        for k in np.flatnonzero(counts):
            centres[k] = points[nearest == k].mean(axis=0)
    return centres


def assign(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres**2).sum(axis=1) - 2 * points @ centres.T).argmin(axis=1)


def matrix(column: pa.Array) -> np.ndarray:
    """Vectors of equal length as rows in double precision."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy().astype(np.float64).reshape(len(column), -1 if len(column) else 0)


def walk(first: np.ndarray, second: np.ndarray, sizes: np.ndarray, wanted: int) -> list[tuple[int, int]]:
    """Cells in falling order of summed products until they hold `wanted`
    entries. `first` and `second` are the query's products with each half's centroids."""
    rows, columns = np.argsort(-first), np.argsort(-second)
    heap, cells, found = [(-first[rows[0]] - second[columns[0]], 0, 0)], [], 0
    while heap and found < wanted:
        _, i, j = heapq.heappop(heap)
        cell = int(rows[i]), int(columns[j])
        if sizes[cell]:
            cells.append(cell)
            found += int(sizes[cell])
        # Each pair is reached from its left neighbour, or from above in the first column.
        if j + 1 < len(columns):
            heapq.heappush(heap, (-first[rows[i]] - second[columns[j + 1]], i, j + 1))
        if j == 0 and i + 1 < len(rows):
            heapq.heappush(heap, (-first[rows[i + 1]] - second[columns[0]], i + 1, 0))
    return cells


def usable(vectors: DataFrame) -> DataFrame:
    """Vectors that are neither null nor zero, hold only finite numbers, and
    have the most common length."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(F.col("embedding").isNotNull() & finite & F.exists("embedding", lambda x: x != 0)).select("vec_id", "embedding")
    common = rows.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("embedding") == (common.n if common else 0))


def nearest_neighbours(vectors: DataFrame, is_query: Column, settings: Settings = Settings()) -> DataFrame:
    """For every row of `vectors` (vec_id, embedding) with `is_query` its nearest
    other rows: query_id, rank (from 1), vec_id and score, the inner product in
    double precision. Ties go to the smaller vec_id. Unusable vectors take no
    part; rows with the query's own vec_id are no candidates."""
    good = usable(vectors)
    result = "query_id long, vec_id long, score double"
    sample = matrix(good.orderBy(F.xxhash64("vec_id"), "vec_id").limit(settings.sample).select("embedding").toArrow().column(0))
    if not len(sample):
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    half = max(1, sample.shape[1] // 2)
    books = fit_codebook(sample[:, :half], settings.centroids), fit_codebook(sample[:, half:], settings.centroids)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = matrix(batch.column(1))
            cells = [assign(x, book).astype(np.int32) for x, book in zip((points[:, :half], points[:, half:]), books, strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, cells)], ["vec_id", "embedding", "first", "second"])

    entries = materialize(good.mapInArrow(index, good.select("*", F.lit(0).alias("first"), F.lit(0).alias("second")).schema))
    sizes = np.zeros((len(books[0]), len(books[1])), np.int64)
    for i, j, n in entries.groupBy("first", "second").count().collect():
        sizes[i, j] = n
    wanted = int(np.ceil(settings.visited * sizes.sum())) + settings.nearest
    queries = entries.where(is_query).select("vec_id", "embedding")
    blocks = -(-queries.count() // settings.queries) or 1
    parts = np.maximum(1, -(-sizes.sum(axis=1) // settings.entries))

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row for each list of entries that a query visits, with its cells there."""
        for batch in batches:
            points = matrix(batch.column(1))
            products = points[:, :half] @ books[0].T, points[:, half:] @ books[1].T
            rows, lists, part, seconds = [], [], [], []
            for row in range(len(points)):
                visited: dict[int, list[int]] = {}
                for i, j in walk(products[0][row], products[1][row], sizes, wanted):
                    visited.setdefault(i, []).append(j)
                for i, cells in visited.items():
                    for k in range(parts[i]):
                        rows.append(row), lists.append(i), part.append(k), seconds.append(cells)
            taken = batch.take(pa.array(rows, pa.int64()))
            yield pa.RecordBatch.from_arrays([*taken.columns, pa.array(lists, pa.int32()), pa.array(part, pa.int32()), pa.array(seconds, pa.list_(pa.int32()))], ["query_id", "embedding", "first", "part", "cells"])

    def rank(found: pa.Table, asked: pa.Table) -> pa.Table:
        """The nearest entries of one part of a list for each query of a block."""
        rows: list[tuple[np.ndarray, ...]] = []
        if found.num_rows and asked.num_rows:
            ids, second, points = found.column("vec_id").to_numpy(), found.column("second").to_numpy(), matrix(found.column("embedding"))
            wants, query_ids = matrix(asked.column("embedding")), asked.column("query_id").to_numpy()
            visits = np.zeros((len(wants), len(books[1])), bool)
            cells = asked.column("cells").combine_chunks()
            visits[np.repeat(np.arange(len(wants)), cells.value_lengths().to_numpy()), cells.flatten().to_numpy()] = True
            for at in range(0, len(wants), 128):
                scores = wants[at : at + 128] @ points.T
                scores[~visits[at : at + 128][:, second] | (query_ids[at : at + 128, None] == ids)] = -np.inf
                keep = min(settings.nearest, len(ids))
                # Products of a matrix may differ in their last digits, so near ties are settled by the exact scores.
                least = np.partition(scores, -keep, axis=1)[:, -keep]
                row, place = np.nonzero((scores >= (least - 1e-9 * (1 + np.abs(least)))[:, None]) & (scores > -np.inf))
                exact = (wants[at + row] * points[place]).sum(axis=1)
                order = np.lexsort((ids[place], -exact, row))
                first = np.searchsorted(row, np.arange(len(least)))
                order = order[np.arange(len(order)) - first[row] < keep]
                rows.append((query_ids[at + row[order]], ids[place[order]], exact[order]))
        columns = [np.concatenate(x) for x in zip(*rows, strict=True)] or [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns, strict=True)))

    def block(column: str, count: int) -> Column:
        return F.pmod(F.xxhash64(column), F.lit(count)).cast("int")

    # The queries keep the precision that they came with.
    schema = queries.select(F.col("vec_id").alias("query_id"), "embedding", F.lit(0).alias("first"), F.lit(0).alias("part"), F.array().cast("array<int>").alias("cells")).schema
    routed = queries.mapInArrow(route, schema).withColumn("block", block("query_id", blocks))
    part_count = F.get(F.array(*[F.lit(int(n)) for n in parts]), F.col("first"))
    dealt = entries.withColumn("part", F.pmod(F.xxhash64("vec_id"), part_count).cast("int")).withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    keys = ["first", "part", "block"]
    near = dealt.groupBy(*keys).cogroup(routed.groupBy(*keys)).applyInArrow(rank, result)
    order = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return near.withColumn("rank", order).where(F.col("rank") <= settings.nearest).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest rows of every twentieth embedding among all embeddings."""
    return nearest_neighbours(read(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)
