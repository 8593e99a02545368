"""Connected components of a large graph by alternating stars.

Each round links every node's larger neighbours to its smallest one, then
every node and its smaller neighbours to the smallest of them. Paths shrink
by a constant factor each round, so the number of rounds grows with the
logarithm of the longest path, and there is no limit on it. Smallest
neighbours are map-side-combined minima; hub nodes of huge degree only meet in
shuffle joins whose large partitions adaptive execution splits. The edges are
checkpointed each round, so a lost executor never replays earlier ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealstar.session import cut_lineage


def _pairs(df: DataFrame, high: str, low: str) -> DataFrame:
    return df.select(F.col(high).alias("high"), F.col(low).alias("low"))


def _with_smallest(edges: DataFrame) -> DataFrame:
    """``edges`` with ``smallest``, the least ``low`` of all edges that share ``high``."""
    smallest = edges.groupBy(F.col("high").alias("of")).agg(F.min("low").alias("smallest"))
    return edges.join(smallest, F.col("high") == F.col("of")).drop("of")


def component_of(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is connected with.

    ``edges`` has ``src`` and ``dst`` of one orderable type and is treated as
    undirected; edges with a null end are left out. Nodes without an edge to
    another node aren't returned.
    """
    ends = edges.select(F.greatest("src", "dst").alias("high"), F.least("src", "dst").alias("low")) \
        .where("src is not null and dst is not null and src <> dst")
    stars, before = cut_lineage(ends.distinct()), None
    while True:
        state = stars.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first()
        if state == before or not state[0]:
            return _pairs(stars, "high", "low").union(stars.select("low", "low")).distinct().toDF("node", "component")
        before = state
        around = _with_smallest(_pairs(stars, "high", "low").union(_pairs(stars, "low", "high")))
        larger = around.where("low > high").select(F.col("low").alias("high"), F.least("high", "smallest").alias("low")).distinct()
        below = _with_smallest(larger)
        stars = cut_lineage(_pairs(below.where("low <> smallest"), "low", "smallest")
                            .union(_pairs(below, "high", "smallest")).distinct())


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Smallest label reachable from each node.

    ``nodes`` has ``node`` (string) and ``label`` (string, null for nodes
    that carry no label of their own); ``edges`` has ``src`` and ``dst`` and
    is treated as undirected. Returns ``node`` and ``label``.
    """
    found = component_of(edges)
    placed = nodes.join(found.withColumnRenamed("node", "_n"), F.col("node") == F.col("_n"), "left") \
        .select("node", "label", F.coalesce("component", "node").alias("component"))
    placed = cut_lineage(placed)
    least = placed.groupBy(F.col("component").alias("_c")).agg(F.min("label").alias("least"))
    return placed.join(least, F.col("component") == F.col("_c")).select("node", F.col("least").alias("label"))
