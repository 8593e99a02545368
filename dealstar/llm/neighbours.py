"""Approximate nearest neighbours by a forest of random-projection trees.

The trees are grown on a bounded sample; every vector is then put into its
leaf of each tree. A query goes down all trees with one shared priority queue
that always follows the most promising branch, and collects leaves. Queries
and vectors meet by leaf, where exact cosines rank the candidates.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


class Forest:
    """Random-projection trees over unit vectors; nodes of all trees share one numbering.

    ``children[i]`` holds the nodes on the lower and upper side of plane i;
    numbers below zero are leaves.
    """

    def __init__(self, sample: np.ndarray, trees: int, leaf_size: int, seed: int):
        rng = np.random.default_rng(seed)
        planes, offsets, self.children, self.roots, self.leaves = [], [], [], [], 0
        self.held: list[np.ndarray] = []  # rows of the sample in each leaf

        def leaf(rows: np.ndarray) -> int:
            self.leaves += 1
            self.held.append(rows)
            return -self.leaves

        for _ in range(trees):
            todo = [(np.arange(len(sample)), None, 0)]
            while todo:
                rows, parent, side = todo.pop()
                node = len(planes)
                split = self._plane(sample[rows], rng) if len(rows) > leaf_size else None
                if split is None:
                    node = leaf(rows)
                else:
                    plane, offset, upper = split
                    planes.append(plane)
                    offsets.append(offset)
                    self.children.append([0, 0])
                    todo += [(rows[~upper], node, 0), (rows[upper], node, 1)]
                if parent is None:
                    self.roots.append(node)
                else:
                    self.children[parent][side] = node
        self.planes = np.array(planes).reshape(-1, sample.shape[1])
        self.offsets = np.array(offsets)

    @staticmethod
    def _plane(rows: np.ndarray, rng: np.random.Generator):
        """A plane across the line between two random rows that halves the rows; None if they don't part."""
        for _ in range(5):
            a, b = rows[rng.integers(len(rows), size=2)]
            along = rows @ (a - b)
            upper = along > np.median(along)
            if 0 < upper.sum() < len(rows):
                offset = (along[~upper].max() + along[upper].min()) / 2  # no row lies on the plane, where rounding would pick its side
                length = np.linalg.norm(a - b)
                return (a - b) / length, offset / length, upper
        return None

    def margins(self, vectors: np.ndarray) -> np.ndarray:
        return vectors @ self.planes.T - self.offsets

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector (row) in each tree (column)."""
        upper = self.margins(vectors) > 0
        children = np.array(self.children).reshape(-1, 2)
        at = np.tile(self.roots, (len(vectors), 1))
        rows = np.arange(len(vectors))[:, None]
        while (inner := at >= 0).any():
            node = np.where(inner, at, 0)
            at = np.where(inner, children[node, upper[rows, node].astype(int)], at)
        return at

    def nearest_leaves(self, margins: np.ndarray, visits: int, least: int) -> list[int]:
        """``visits`` leaves of all trees, the most promising first, and more until they hold ``least`` rows of the sample."""
        queue, found, held = [(-np.inf, root) for root in self.roots], [], set()
        while queue and (len(found) < visits or len(held) < least):
            worst, node = heapq.heappop(queue)
            if node < 0:
                found.append(node)
                if len(held) < least:
                    held.update(self.held[-node - 1].tolist())
            else:
                lower, upper = self.children[node]
                heapq.heappush(queue, (max(worst, margins[node]), lower))
                heapq.heappush(queue, (max(worst, -margins[node]), upper))
        return found


def usable(vector: Column, dimensions: int) -> Column:
    """Whether a vector has the right length, only finite components and isn't zero."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vector.isNotNull() & (F.size(vector) == dimensions) & ~bad & F.exists(vector, lambda x: x != 0)


def _matrix(column: pa.Array) -> np.ndarray:
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return values.reshape(len(column), -1)


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)  # so that squares stay finite
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _rank_block(k: int):
    def rank(queries: pd.DataFrame, members: pd.DataFrame) -> pd.DataFrame:
        out: list[tuple] = []
        if len(queries) and len(members):
            vectors = _unit(np.array(members["vector"].to_list(), np.float64))
            own = _unit(np.array(queries["vector"].to_list(), np.float64))
            ids = members["ids"].to_list()
            for lo in range(0, len(own), 512):
                near = own[lo:lo + 512] @ vectors.T
                # One more than asked for: the query itself may be among them.
                best = -np.partition(-near, min(k, near.shape[1] - 1), axis=1)[:, min(k, near.shape[1] - 1)]
                for q, row, least in zip(range(lo, lo + len(near)), near, best, strict=True):
                    query = queries["query_id"].iat[q]
                    for m in np.flatnonzero(row >= least - 1e-12):
                        score = float(np.dot(own[q], vectors[m]))
                        out += [(query, i, score) for i in ids[m] if i != query]
        return pd.DataFrame(out, columns=["query_id", "vec_id", "score"]).astype(
            {"query_id": "int64", "vec_id": "int64", "score": "float64"})

    return rank


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 5, trees: int = 8, leaves_per_tree: int = 64,
                       searched: float = 0.2, max_sample: int = 20_000, block_rows: int = 4096, seed: int = 5,
                       id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` nearest rows by cosine of each row for which ``is_query`` holds, itself excluded.

    The trees grow on at most ``max_sample`` vectors, chosen by a hash; every
    vector is indexed. ``searched`` is the share of all leaves that a query
    visits: more finds more, and small tables are searched until there are ``k``
    others. Equal vectors take part once, with as many of
    their smallest ids as can be asked for. Vectors that are null or zero,
    hold null or non-finite components or differ from the usual length take no
    part. Rows that repeat an id count once per vector. Ids are whole numbers; null ids take no part.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, nearest
    first and ties by smaller id.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"),
                          is_query.alias("is_query")).where("id is not null")
    usual = rows.where("vector is not null").groupBy(F.size("vector").alias("length")).count() \
        .orderBy(F.desc("count"), "length").first()
    rows = rows.where(usable(F.col("vector"), usual["length"] if usual else 0))
    smallest = Window.partitionBy("vector").orderBy("id")
    different = rows.select("id", "vector").withColumn("nth", F.row_number().over(smallest)).where(F.col("nth") <= k + 1) \
        .groupBy("vector").agg(F.collect_set("id").alias("ids"))
    sample = different.orderBy(F.xxhash64("vector"), "vector").limit(max_sample).select("vector").toPandas()
    if sample.empty:
        return rows.select(F.col("id").alias("query_id"), F.lit(0).alias("rank"), F.col("id").alias("vec_id"),
                           F.lit(0.0).alias("score")).limit(0)
    points = _unit(np.array(sample["vector"].to_list()))
    forest = Forest(points, trees, max(len(points) // leaves_per_tree, 1), seed)
    visits = max(trees, int(np.ceil(searched * forest.leaves)))
    blocks = 1 + different.count() // (leaves_per_tree * block_rows)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                leaves = forest.leaves_of(_unit(_matrix(batch.column("vector"))))
                for column in leaves.T:
                    yield pa.RecordBatch.from_arrays([pa.array(column), *batch.columns], ["leaf", *batch.schema.names])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 64):
                part = batch.slice(at, 64)
                found = [forest.nearest_leaves(m, visits, k + 1) for m in forest.margins(_unit(_matrix(part.column("vector"))))]
                who = pa.array(np.repeat(np.arange(len(found)), [len(x) for x in found]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(found).astype(np.int64)), *part.take(who).columns], ["leaf", *part.schema.names])

    members = different.mapInArrow(place, "leaf long, vector array<double>, ids array<long>") \
        .withColumn("block", F.pmod(F.xxhash64("vector"), F.lit(blocks)))
    queries = rows.where("is_query").select(F.col("id").alias("query_id"), "vector").distinct() \
        .mapInArrow(search, "leaf long, query_id long, vector array<double>") \
        .withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))
    ranked = queries.groupBy("leaf", "block").cogroup(members.groupBy("leaf", "block")) \
        .applyInPandas(_rank_block(k), "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return ranked.groupBy("query_id", "vec_id").agg(F.max("score").alias("score")) \
        .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
