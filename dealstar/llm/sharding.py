"""Contiguous shards of near-equal byte size from global prefix sums.

Rows are laid on one line ordered by a hash of their text and their id, so
that equal texts lie side by side. Every partition reports its byte and row
totals; their prefix sums place each partition on the line, and cuts at equal
distances make the shards. Only the totals, one small row per partition, reach
the Spark driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealstar.session import cut_lineage


def byte_balanced_shards(docs: DataFrame, shards: int = 24, overhead: int = 8, id_col: str = "doc_id",
                         text_col: str = "text", partitions: int | None = None) -> DataFrame:
    """Assign each row a shard, 0 to ``shards`` - 1, and its slot in that shard.

    A row's size is its text's UTF-8 bytes (null: none) plus ``overhead``. A
    row belongs to the shard in which its middle byte falls, so shards differ
    from the equal share by at most one row's size. Repeated and null ids are
    rows of their own; an empty table gives no rows. With fewer rows than
    shards, some shards stay empty.

    Returns ``id_col``, ``size`` (long), ``text_crc32`` (long), ``shard``
    (int) and ``slot`` (long, gapless from 0 in each shard).
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    n = partitions or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col(id_col).alias("id"), (F.octet_length(text) + overhead).cast("long").alias("size"),
                       F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("place"))
    line = cut_lineage(rows.repartitionByRange(n, "place", "id").sortWithinPartitions("place", "id")
                       .withColumn("part", F.spark_partition_id()))

    before, total, count = {}, 0, 0
    for part, size, n_rows in sorted(map(tuple, line.groupBy("part").agg(F.sum("size"), F.count("*")).collect())):
        before[part] = (total, count)
        total, count = total + size, count + n_rows

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at = None
        for batch in batches:
            if not batch.num_rows:
                continue
            at = at or before[batch.column("part")[0].as_py()]
            size = batch.column("size").to_numpy()
            end = at[0] + np.cumsum(size)
            shard = np.minimum((2 * end - size) * shards // (2 * total), shards - 1)
            number = at[1] + np.arange(len(size))
            at = int(end[-1]), at[1] + len(size)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("size"), batch.column("text_crc32"),
                 pa.array(shard.astype(np.int32)), pa.array(number)],
                ["id", "size", "text_crc32", "shard", "number"])

    id_type = docs.schema[id_col].dataType.simpleString()
    placed = line.mapInArrow(place, f"id {id_type}, size long, text_crc32 long, shard int, number long")
    first = placed.groupBy(F.col("shard").alias("in_shard")).agg(F.min("number").alias("first"))
    # One row per shard: safe to send to every executor.
    return placed.join(F.broadcast(first), F.col("shard") == F.col("in_shard")).select(
        F.col("id").alias(id_col), "size", "text_crc32", "shard", (F.col("number") - F.col("first")).alias("slot"))
