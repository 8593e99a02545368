"""Cluster whole-number vectors around centroids, with distances read from lookup tables.

Vectors are stored once, in blocks that list, for each dimension, the values
that occur and each vector's place in that list. A round tabulates the squared
difference of every occurring value to every centroid; distances are then
table look-ups and sums. Blocks return only counts and sums for each centroid, so
a round moves a few numbers for each task. All arithmetic is exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealstar.llm.store import saved

BLOCK_ROWS = 4096


def _encoded(vectors: np.ndarray) -> tuple[bytes, bytes, bytes]:
    """The values that occur in each dimension, how many these are, and each component's place among them."""
    values, codes, sizes = [], np.empty(vectors.shape, "<u2"), []
    for d, column in enumerate(vectors.T):
        known, codes[:, d] = np.unique(column, return_inverse=True)
        values.append(known)
        sizes.append(len(known))
    return np.concatenate(values).astype("<i8").tobytes(), np.array(sizes, "<u2").tobytes(), codes.T.tobytes()


class Block:
    """A stored block of vectors."""

    def __init__(self, values: bytes, sizes: bytes, codes: bytes):
        self.values, self.sizes = np.frombuffer(values, "<i8"), np.frombuffer(sizes, "<u2").astype(np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.codes = np.frombuffer(codes, "<u2").reshape(len(self.sizes), -1)

    def nearest(self, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest centroid of each vector, the first of several, and its squared distance."""
        distances = np.zeros((self.codes.shape[1], len(centroids)), np.int64)
        for d, (start, size) in enumerate(zip(self.starts, self.sizes, strict=True)):
            table = (self.values[start:start + size, None] - centroids[:, d]) ** 2
            distances += table[self.codes[d]]
        cluster = distances.argmin(axis=1)
        return cluster, distances[np.arange(len(cluster)), cluster]

    def sums(self, cluster: np.ndarray, k: int) -> np.ndarray:
        """Each centroid's number of vectors, then the sum of each of their components."""
        out = np.zeros((k, 1 + len(self.sizes)), np.int64)
        out[:, 0] = np.bincount(cluster, minlength=k)
        for d, (start, size) in enumerate(zip(self.starts, self.sizes, strict=True)):
            times = np.bincount(cluster * size + self.codes[d], minlength=k * size).reshape(k, size)
            out[:, 1 + d] = times @ self.values[start:start + size]
        return out


def whole_vectors(vectors: DataFrame, dimensions: int, scale: int, id_col: str, vector_col: str) -> DataFrame:
    """``id`` and ``vector``: each component times ``scale``, rounded down, of vectors with only finite components."""
    x = F.col("vector")
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    bad = F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    return rows.where((F.size(x) == dimensions) & ~bad) \
        .withColumn("vector", F.transform(x, lambda v: F.floor(v * F.lit(float(scale))).cast("long")))


def cluster_vectors(vectors: DataFrame, k: int = 8, rounds: int = 10, dimensions: int = 64, scale: int = 1024, seed: int = 3,
                    id_col: str = "vec_id", vector_col: str = "embedding") -> tuple[DataFrame, np.ndarray]:
    """Assign every vector to one of ``k`` centroids after ``rounds`` rounds of Lloyd's algorithm.

    Components are multiplied by ``scale`` and rounded down. The first centroids
    are the vectors whose ids have the smallest SHA-256 of ``seed:id``, and of
    equal ids those with the smaller components. Ties go to the smaller number,
    means are rounded down, and a centroid without vectors stays. Vectors that are null, hold
    null or non-finite components or haven't ``dimensions`` of them take no part; repeated and null
    ids do, as rows of their own. Fewer than ``k`` vectors make fewer
    centroids, none an empty result. A squared distance must fit 64 bits; larger components raise an error.

    Returns the assignment (``id_col``, ``cluster``, ``distance``) and the final centroids.
    """
    id_type = vectors.schema[id_col].dataType.simpleString()
    whole = whole_vectors(vectors, dimensions, scale, id_col, vector_col)
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    first = whole.orderBy(order, "vector").limit(k).collect()
    centroids = np.array([row["vector"] for row in first], np.int64).reshape(-1, dimensions)
    largest = int((2**63 / dimensions) ** 0.5 / 2)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK_ROWS):
                part = batch.slice(at, BLOCK_ROWS)
                matrix = part.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(-1, dimensions)
                if max(matrix.max(), -matrix.min()) > largest:
                    raise ValueError(f"a vector component is larger than {largest / scale}")
                ids = pa.ListArray.from_arrays(pa.array([0, len(part)], pa.int32()), part.column("id"))
                yield pa.RecordBatch.from_arrays([ids, *(pa.array([x]) for x in _encoded(matrix))], ["ids", "vals", "sizes", "codes"])

    blocks = saved(whole.mapInArrow(encode, f"ids array<{id_type}>, vals binary, sizes binary, codes binary"), "vector-blocks")

    def stored(batch: pa.RecordBatch) -> Iterator[Block]:
        for row in zip(*(batch.column(name) for name in ("vals", "sizes", "codes")), strict=True):
            yield Block(*(x.as_py() for x in row))

    for _ in range(rounds if len(centroids) else 0):
        def add_up(batches: Iterator[pa.RecordBatch], centroids=centroids) -> Iterator[pa.RecordBatch]:
            total = np.zeros((len(centroids), 1 + dimensions), np.int64)
            for batch in batches:
                for block in stored(batch):
                    total += block.sums(block.nearest(centroids)[0], len(centroids))
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["place", "total"])

        # Decimals, since sums over all vectors may need more than 64 bits.
        sums = blocks.select("vals", "sizes", "codes").mapInArrow(add_up, "place long, total long") \
            .groupBy("place").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).orderBy("place").collect()
        table = np.array([int(row["total"]) for row in sums], object).reshape(len(centroids), 1 + dimensions)
        centroids = np.array([old if not row[0] else row[1:] // row[0] for old, row in zip(centroids, table, strict=True)], np.int64)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, block in zip(batch.column("ids"), stored(batch), strict=True):
                cluster, distance = block.nearest(centroids)
                yield pa.RecordBatch.from_arrays([ids.values, pa.array(cluster, pa.int32()), pa.array(distance)],
                                                 ["id", "cluster", "distance"])

    return blocks.mapInArrow(assign, f"id {id_type}, cluster int, distance long").withColumnRenamed("id", id_col), centroids
