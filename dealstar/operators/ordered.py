"""Order-dependent per-group calculations that never gather a group in one task.

A window ``PARTITION BY key ORDER BY ...`` puts each key's rows in a single
task; a key holding a third of all rows would make that task the whole job.
:func:`ordered_scan` instead range-partitions the rows on (group, order), so a
large group is spread over many contiguous partitions, then:

1. numbers rows inside each partition (``monotonically_increasing_id`` is
   consecutive within a partition) and checkpoints the result, so the
   sampled range boundaries are fixed for both uses below;
2. aggregates one small row per (partition, group) - row count, first id,
   value total, last value;
3. turns those into per-group offsets with a window over the small table
   (a group has at most one row per partition there);
4. joins the offsets back and adds them to the partition-local figures.

The result has, per row, its 1-based position in the group, the group's row
count and, on request, a running sum and the previous row's value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dealstar.operators.joins import keyed_join
from dealstar.session import cut_lineage


def _cols(names: Sequence[str | Column]) -> list[Column]:
    return [F.col(n) if isinstance(n, str) else n for n in names]


def ordered_scan(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str | Column],
                 sum_col: str | None = None, lag_col: str | None = None,
                 partitions: int | None = None) -> DataFrame:
    """Add ``_pos``, ``_group_rows`` and optionally ``_running_sum`` / ``_prev``.

    ``_running_sum`` is the sum of ``sum_col`` (null as 0) over the group's
    rows up to and including this one; ``_prev`` is ``lag_col`` of the
    previous row in the group (null for the first). Group keys compare
    null-safely, so a null key is one group.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = list(group_cols)
    order = _cols(keys) + _cols(order_cols)
    sorted_rows = (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
                   .withColumn("_pid", F.spark_partition_id())
                   .withColumn("_seq", F.monotonically_increasing_id()))
    sorted_rows = cut_lineage(sorted_rows)

    aggs = [F.min("_seq").alias("_first_seq"), F.count(F.lit(1)).alias("_block_rows")]
    if sum_col:
        aggs.append(F.sum(F.coalesce(F.col(sum_col), F.lit(0))).alias("_block_sum"))
    if lag_col:
        aggs.append(F.max_by(lag_col, "_seq").alias("_block_last"))
    blocks = sorted_rows.groupBy("_pid", *keys).agg(*aggs)

    by_group = Window.partitionBy(*keys).orderBy("_pid")
    before = by_group.rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select(
        *[F.col(k).alias(f"_k_{k}") for k in keys], F.col("_pid").alias("_k_pid"),
        "_first_seq",
        F.coalesce(F.sum("_block_rows").over(before), F.lit(0)).alias("_rows_before"),
        F.sum("_block_rows").over(Window.partitionBy(*keys)).alias("_group_rows"),
        *([F.coalesce(F.sum("_block_sum").over(before), F.lit(0)).alias("_sum_before")]
          if sum_col else []),
        *([F.lag("_block_last").over(by_group).alias("_last_before")] if lag_col else []),
    )
    join_keys = [("_pid", "_k_pid")] + [(k, f"_k_{k}") for k in keys]
    joined = keyed_join(sorted_rows, offsets, join_keys, how="inner", null_safe=True)
    joined = joined.withColumn("_pos", F.col("_rows_before") + F.col("_seq") - F.col("_first_seq") + 1)

    if sum_col:
        local = Window.partitionBy("_pid", *keys).orderBy("_seq").rowsBetween(
            Window.unboundedPreceding, Window.currentRow)
        joined = joined.withColumn(
            "_running_sum",
            F.col("_sum_before") + F.sum(F.coalesce(F.col(sum_col), F.lit(0))).over(local))
    if lag_col:
        local_lag = F.lag(lag_col).over(Window.partitionBy("_pid", *keys).orderBy("_seq"))
        joined = joined.withColumn(
            "_prev", F.when(F.col("_seq") == F.col("_first_seq"), F.col("_last_before"))
            .otherwise(local_lag))
    drop = ["_pid", "_seq", "_first_seq", "_rows_before", "_k_pid"] + [f"_k_{k}" for k in keys]
    drop += ["_sum_before"] if sum_col else []
    drop += ["_last_before"] if lag_col else []
    return joined.drop(*drop)


def exact_group_median(df: DataFrame, group_cols: Sequence[str], value_col: str,
                       out_col: str = "median") -> DataFrame:
    """Exact median of ``value_col`` per group (mean of the two middle values).

    Rows with a null value are ignored. Built on :func:`ordered_scan`, so a
    group of any size is split across tasks.
    """
    scanned = ordered_scan(df.where(F.col(value_col).isNotNull()), group_cols, [value_col])
    lo = F.floor((F.col("_group_rows") + 1) / 2)
    hi = F.ceil((F.col("_group_rows") + 1) / 2)
    middle = scanned.where((F.col("_pos") == lo) | (F.col("_pos") == hi))
    return middle.groupBy(*group_cols).agg(F.avg(value_col).alias(out_col))
