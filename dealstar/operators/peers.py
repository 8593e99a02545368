"""Firms whose investment activity is most alike, without comparing all pairs.

A firm's profile is its share of volume per sector and stage. Equal profiles
are compared once. Profiles are dealt into cells, each around one of a bounded
number of pivot profiles; a profile looks for its peers in the cells of the pivots
most like it. How many cells that takes is measured: a sample of profiles is
compared with all others first. Cells grow in number with the table, not in size, and one
that is large all the same is split over tasks on both sides.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dealstar.session import cut_lineage

# Functions of this module run inside Python workers, which need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _matrix(groups: pd.Series, weights: pd.Series, known: np.ndarray) -> np.ndarray:
    """Profiles as rows over the ``known`` groups (sorted); other groups are left out."""
    out = np.zeros((len(groups), len(known)))
    if len(groups) and len(known):
        row = np.repeat(np.arange(len(groups)), groups.map(len))
        group, weight = np.concatenate(groups.to_list()), np.concatenate(weights.to_list())
        at = np.minimum(np.searchsorted(known, group), len(known) - 1)
        there = known[at] == group
        out[row[there], at[there]] = weight[there]
    return out


def _known_groups(groups: pd.Series) -> np.ndarray:
    return np.unique(np.concatenate([np.zeros(0, np.int64), *groups]))


def firm_profiles(shares: DataFrame) -> DataFrame:
    """``firm_id``, sorted ``groups`` and their ``weights``, the shares divided by the profile's length.

    ``shares`` has ``firm_id``, ``sector``, ``stage`` and ``share``; a null sector or stage is a group like others.
    """
    group = F.xxhash64(F.col("sector").isNull(), "sector", F.col("stage").isNull(), "stage")
    rows = shares.groupBy("firm_id").agg(F.array_sort(F.collect_list(F.struct(group.alias("group"), "share"))).alias("parts"))
    length = F.sqrt(F.aggregate("parts", F.lit(0.0), lambda total, p: total + p.share * p.share))
    return rows.withColumn("length", length).select(
        "firm_id", F.col("parts.group").alias("groups"), F.transform("parts", lambda p: p.share / F.col("length")).alias("weights"))


def _enough_cells(profiles: DataFrame, known: np.ndarray, centres: np.ndarray, k: int, reach: float, sample: int) -> int:
    """In how many cells, a power of two or all, a profile must look to find peers that are nearly as good as the best.

    ``sample`` profiles are compared with all. For each, every task keeps the
    ``k`` best of the nearest cell, of the next one, the next two, four and so on.
    """
    if len(centres) < 2:
        return 1
    asking = profiles.orderBy(F.xxhash64("key", F.lit(1)), "key").limit(sample).select("key", "groups", "weights").toPandas()
    groups = _known_groups(asking["groups"])
    order = np.argsort(-(_matrix(asking["groups"], asking["weights"], known) @ centres.T), axis=1, kind="stable")
    steps = np.ceil(np.log2(np.argsort(order, axis=1) + 1)).astype(int)  # by profile and cell

    def best(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            cell = (_matrix(rows["groups"], rows["weights"], known) @ centres.T).argmax(axis=1)
            alike = _matrix(asking["groups"], asking["weights"], groups) @ _matrix(rows["groups"], rows["weights"], groups).T
            alike[asking["key"].to_numpy()[:, None] == rows["key"].to_numpy()] = 0
            for step in range(steps.max() + 1):
                there = np.where(steps[:, cell] == step, alike, 0)
                top = -np.partition(-there, min(k, there.shape[1]) - 1, axis=1)[:, :k]
                yield pd.DataFrame({"asking": np.repeat(np.arange(len(top)), top.shape[1]), "step": step, "similarity": top.ravel()})

    found = profiles.select("key", "groups", "weights").mapInPandas(best, "asking long, step long, similarity double").where("similarity > 0")
    within = found.withColumn("step", F.explode(F.sequence("step", F.lit(int(steps.max())).cast("long"))))
    nth = F.row_number().over(Window.partitionBy("asking", "step").orderBy(F.desc("similarity")))
    sums = within.withColumn("nth", nth).where(F.col("nth") <= k).groupBy("step").agg(F.sum("similarity").alias("total")).orderBy("step").collect()
    return next((min(2 ** row["step"], len(centres)) for row in sums if row["total"] >= reach * sums[-1]["total"]), len(centres))


def nearest_profiles(shares: DataFrame, k: int = 5, cell_rows: int = 2000, max_pivots: int = 2048, reach: float = 0.99,
                     sample: int = 512) -> DataFrame:
    """The ``k`` firms most like each firm by the cosine of their profiles, itself left out.

    Tables of up to ``cell_rows`` different profiles are searched exactly;
    beyond, each profile looks into as many cells as let ``sample`` profiles
    reach the share ``reach`` of their true peers' similarities, added up.
    Similarities are exact. Firms with no group in common are no peers.

    Returns ``firm_id``, ``rank`` (from 1), ``peer_id`` and ``similarity``.
    """
    firms = cut_lineage(firm_profiles(shares).withColumn("key", F.xxhash64("groups", "weights")))
    # One more than asked for, since a firm may find itself; the limit applies before the shuffle.
    nth = F.row_number().over(Window.partitionBy("key").orderBy("firm_id"))
    different = cut_lineage(firms.withColumn("nth", nth).where(F.col("nth") <= k + 1).groupBy("key")
                            .agg(F.any_value("groups").alias("groups"), F.any_value("weights").alias("weights"),
                                 F.array_sort(F.collect_list("firm_id")).alias("firms")))
    wanted = min(max(-(-different.count() // cell_rows), 1), max_pivots)
    pivots = different.orderBy(F.xxhash64("key"), "key").limit(wanted).select("groups", "weights").toPandas()
    known = _known_groups(pivots["groups"])
    centres = _matrix(pivots["groups"], pivots["weights"], known)
    splits = np.ones(len(centres), np.int64)  # into how many parts each cell is cut on either side

    def place(cells: int):
        def nearest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for rows in batches:
                n = min(cells, len(centres))
                near = np.argsort(-(_matrix(rows["groups"], rows["weights"], known) @ centres.T), axis=1, kind="stable")[:, :n]
                yield pd.DataFrame({"key": np.repeat(rows["key"].to_numpy(), n), "cell": near.ravel(), "n": splits[near.ravel()]})

        return different.select("key", "groups", "weights").mapInPandas(nearest, "key long, cell long, n long")

    for row in place(1).groupBy("cell").count().collect():  # at most max_pivots rows
        splits[row["cell"]] = -(-row["count"] // (4 * cell_rows))
    probes = _enough_cells(different, known, centres, k, reach, sample)
    part, every = F.pmod(F.xxhash64("key"), "n"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("n") - 1))
    members = place(1).withColumn("a", part).withColumn("b", every).join(different, "key")
    queries = place(probes).withColumn("b", part).withColumn("a", every).join(different.drop("firms"), "key")

    def compare(looking: pd.DataFrame, there: pd.DataFrame) -> pd.DataFrame:
        found: list[tuple] = []
        if len(looking) and len(there):
            groups = _known_groups(there["groups"])
            cell, names = _matrix(there["groups"], there["weights"], groups), there["firms"].to_list()
            for lo in range(0, len(looking), 512):
                some = looking.iloc[lo:lo + 512]
                alike = _matrix(some["groups"], some["weights"], groups) @ cell.T
                best = np.argsort(-alike, axis=1, kind="stable")[:, :k + 1]
                for key, row, order in zip(some["key"], alike, best, strict=True):
                    peers = [(key, firm, row[m]) for m in order if row[m] > 0 for firm in names[m]]
                    found += peers[:k + 1]
        return pd.DataFrame(found, columns=["key", "peer_id", "similarity"]).astype({"key": "int64", "similarity": "float64"})

    keys = ["cell", "a", "b"]
    found = queries.groupBy(*keys).cogroup(members.groupBy(*keys)).applyInPandas(compare, "key long, peer_id string, similarity double")
    order = [F.desc("similarity"), F.asc("peer_id")]
    best = found.withColumn("nth", F.row_number().over(Window.partitionBy("key").orderBy(*order))).where(F.col("nth") <= k + 1) \
        .groupBy("key").agg(F.array_sort(F.collect_list(F.struct("nth", "peer_id", "similarity"))).alias("peers"))
    others = F.slice(F.filter("peers", lambda p: p.peer_id != F.col("firm_id")), 1, k)
    return firms.select("firm_id", "key").join(best, "key").select("firm_id", F.posexplode(others).alias("at", "peer")) \
        .select("firm_id", (F.col("at") + 1).alias("rank"), "peer.peer_id", F.least("peer.similarity", F.lit(1.0)).alias("similarity"))
