"""Near-duplicate documents by HyperMinHash, confirmed on full shingle sets.

A document's set of word shingles is summed up in 128 registers. Each keeps
the smallest hash of its share of the shingles as leading-zero count and ten
mantissa bits. Registers are compared in bands of four; documents that agree
in a band are candidates. A Jaccard estimate from all registers, corrected for
chance collisions, drops the hopeless ones, and the full sets decide on the
rest.

Only connected groups are asked for, not all pairs. Equal sets are one node.
In a band shared by many, all are compared with the one that shares most bands
with others, as the original of a family of copies does. Members that are not
similar to it can only be similar to those that differ from it in the same
shingles, so an index of these differences finds the remaining pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealstar.llm.store import saved
from dealstar.llm.text_hashes import SpanHash, mixed, text_blocks
from dealstar.operators.graph import component_of

REGISTERS, BAND, MANTISSA_BITS = 128, 4, 10
#: Groups up to this size are compared pair by pair, larger ones by way of their centre.
SMALL_GROUP = 4
SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def shingle_sets(column: pa.Array, width: int) -> Iterator[np.ndarray]:
    """For each text the sorted distinct hashes of its ``width``-word shingles.

    Words lie between white space; A-Z and a-z are the same. A text of fewer
    words is one shingle, a text without words has none.
    """
    hashes = SpanHash(1, fold_case=True)
    factors = mixed(np.arange(1, width + 1, dtype=np.uint64)) | np.uint64(1)
    for _, data, bounds in text_blocks(column):
        letter = ~SPACE[data]
        edge = np.zeros(len(data) + 1, bool)
        edge[bounds] = True
        begins = np.flatnonzero(letter & (edge[:-1] | ~np.concatenate([[False], letter[:-1]])))
        ends = np.flatnonzero(letter & (edge[1:] | ~np.concatenate([letter[1:], [False]]))) + 1
        words = hashes.spans(hashes.sums(data), begins, ends)
        runs = np.zeros(max(len(words) - width + 1, 0), np.uint64)
        for i, factor in enumerate(factors):
            runs += words[i:i + len(runs)] * factor
        runs = mixed(runs)
        first = np.searchsorted(begins, bounds)
        for lo, hi in zip(first[:-1], first[1:], strict=True):
            if hi - lo >= width:
                yield np.unique(runs[lo:hi - width + 1])
            elif hi > lo:
                yield mixed(np.array([(words[lo:hi] * factors[:hi - lo]).sum() + np.uint64(hi - lo)], np.uint64))
            else:
                yield runs[:0]


_DONORS = np.random.default_rng(2).random((REGISTERS, REGISTERS))


def registers(shingles: np.ndarray) -> np.ndarray:
    """HyperMinHash registers of a sorted set: leading zeros and mantissa bits of each bucket's smallest hash.

    A bucket without shingles takes the register of another one, chosen by
    rank in a fixed random order.
    """
    bits = np.uint64(REGISTERS.bit_length() - 1)
    bucket = (shingles >> (np.uint64(64) - bits)).astype(np.int64)
    filled, at = np.unique(bucket, return_index=True)
    rest = (shingles[at] << bits) | np.uint64(1)
    zeros = 64 - np.frexp(rest.astype(np.float64))[1].clip(0, 64)
    mantissa = (rest << zeros.astype(np.uint64) << np.uint64(1)) >> np.uint64(64 - MANTISSA_BITS)
    out = np.zeros(REGISTERS, np.uint16)
    out[filled] = (zeros << MANTISSA_BITS) + mantissa.astype(np.int64)
    empty = np.setdiff1d(np.arange(REGISTERS), filled)
    if len(empty):
        out[empty] = out[filled[_DONORS[np.ix_(empty, filled)].argmin(axis=1)]]
    return out


def estimated_jaccard(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Share of equal registers (rows of ``a`` and ``b``), less what equal by chance."""
    chance = 2.0 ** -(MANTISSA_BITS + 1)
    return ((a == b).mean(axis=1) - chance) / (1 - chance)


def _signatures(docs: DataFrame, width: int) -> DataFrame:
    """Per document ``n``, the size of its set, ``a`` and ``b``, which tell sets apart, and its registers."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, a, b, own = [], [], [], []
            for s in shingle_sets(batch.column(1), width):
                n.append(len(s))
                a.append(mixed(s).sum().view(np.int64))
                b.append(mixed(s ^ np.uint64(0x9E3779B97F4A7C15)).sum().view(np.int64))
                own.append(registers(s).tobytes() if len(s) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n, pa.int64()), pa.array(a, pa.int64()), pa.array(b, pa.int64()),
                 pa.array(own, pa.binary())], ["id", "n", "a", "b", "registers"])

    return docs.mapInArrow(sign, "id long, n long, a long, b long, registers binary")


def _bands(nodes: DataFrame) -> DataFrame:
    """One row (``band``, ``id``) for each band of each node's registers."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                own = np.frombuffer(b"".join(batch.column("registers").to_pylist()), np.uint64).reshape(batch.num_rows, -1)
                band = mixed(own + mixed(np.arange(own.shape[1], dtype=np.uint64)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(band.ravel().view(np.int64)), pa.array(np.repeat(batch.column("id").to_numpy(), own.shape[1]))],
                    ["band", "id"])

    return nodes.select("id", "registers").mapInArrow(cut, "band long, id long")


def _likely(pairs: DataFrame, nodes: DataFrame, least: float) -> DataFrame:
    """``pairs`` whose sizes and estimate allow the wanted similarity, give or take six standard errors."""
    slack = 6 * (least * (1 - least) / REGISTERS) ** 0.5

    def estimate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                a, b = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint16).reshape(batch.num_rows, -1)
                        for c in ("registers_a", "registers_b"))
                yield batch.select(["src", "dst"]).filter(pa.array(estimated_jaccard(a, b) >= least - slack))

    def side(name: str, end: str) -> DataFrame:
        return nodes.select(F.col("id").alias(end), F.col("n").alias(f"n_{name}"), F.col("registers").alias(f"registers_{name}"))

    return (pairs.join(side("a", "src"), "src").join(side("b", "dst"), "dst")
            .where(F.least("n_a", "n_b") >= least * F.greatest("n_a", "n_b") - 1e-9)
            .select("src", "dst", "registers_a", "registers_b").mapInArrow(estimate, "src long, dst long"))


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``pairs`` whose full sets are similar enough."""
    both = pairs.join(sets.select(F.col("id").alias("src"), F.col("shingles").alias("a")), "src") \
        .join(sets.select(F.col("id").alias("dst"), F.col("shingles").alias("b")), "dst")
    shared = both.select("src", "dst", F.size(F.array_intersect("a", "b")).alias("shared"),
                         (F.size("a") + F.size("b")).alias("sizes"))
    return shared.where(100 * F.col("shared") >= percent * (F.col("sizes") - F.col("shared"))).select("src", "dst")


def _pairs_beside_centre(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs of members of one centre that may be similar though one of them is not similar to the centre.

    ``members`` has ``centre``, ``id`` and ``component``; pairs within a component are left out.

    Let D(x) be the shingles that only one of x and the centre has. Then a and b
    differ in |D(a)| + |D(b)| - 2 |D(a) & D(b)| shingles, and similar sets differ
    in at most ``share`` of their sizes' sum. If a is not similar to the centre,
    D(a) and D(b) must overlap, and by more than about half of D(b). So, with
    every D in one order, some common shingle lies among the first ones of both.
    Shingles that the centre lacks come first, as few members have the same.
    """
    share = (100 - percent) / (100 + percent)

    def own(end: str, name: str) -> DataFrame:
        return sets.select(F.col("id").alias(end), F.col("shingles").alias(name))

    held = members.join(own("centre", "p"), "centre").join(own("id", "x"), "id").select(
        "centre", "id", "component", F.size("p").alias("n_centre"), F.size("x").alias("n"),
        F.concat(F.array_sort(F.array_except("x", "p")), F.array_sort(F.array_except("p", "x"))).alias("differing"))
    d, n, n_centre = F.size("differing"), F.col("n"), F.col("n_centre")
    # Least overlap with a set that is not similar to the centre, and of such a set with any other.
    least = F.greatest(F.lit(1), F.floor((d + share * (n_centre - n)) / 2 - 1e-9) + 1)
    least_far = F.greatest(F.lit(1), F.ceil(d - n * (100 - percent) / percent - 1e-9))
    held = held.select("centre", "id", "component", "n", d.alias("d"), (d > share * (n + n_centre) - 1e-9).alias("far"),
                       (d - least + 1).cast("int").alias("first"), (d - least_far + 1).cast("int").alias("first_far"), "differing")
    reach = F.greatest(F.lit(0), F.when(F.col("far"), F.greatest("first", "first_far")).otherwise(F.col("first")))
    index = saved(held.select("centre", "id", "component", "n", "d", "far", "first", "first_far",
                              F.posexplode(F.slice("differing", F.lit(1), reach)).alias("at", "shingle")), "near-duplicate-differences")

    a = index.where("far and at < first_far").alias("a")
    b = index.where("at < first").alias("b")
    same = (F.col("a.centre") == F.col("b.centre")) & (F.col("a.shingle") == F.col("b.shingle"))
    apart = (F.col("a.component") != F.col("b.component")) & (~F.col("b.far") | ((F.col("a.id") < F.col("b.id")) & (F.col("a.at") < F.col("a.first"))))
    overlap = (F.col("a.d") + F.col("b.d") - share * (F.col("a.n") + F.col("b.n"))) / 2 - 1e-9
    enough = F.least(F.col("a.d") - F.col("a.at"), F.col("b.d") - F.col("b.at")) >= overlap
    return a.join(b, same & apart & enough).select(F.col("a.id").alias("src"), F.col("b.id").alias("dst"))


def group_near_duplicates(docs: DataFrame, percent: int = 80, width: int = 5, id_col: str = "doc_id",
                          text_col: str = "text") -> DataFrame:
    """Connect documents whose shingle sets have a Jaccard similarity of at least ``percent`` / 100.

    Ids are whole numbers. Null, empty and blank texts are linked with
    nothing. Rows that repeat an id stay, each with its own set, and share
    their groups; rows with a null id are left out. An empty table gives no rows.

    Returns ``id_col``, ``n_shingles`` and ``component_id``, the smallest id
    connected with it, itself included.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("id is not null")
    signed = saved(_signatures(texts, width), "near-duplicate-signatures")
    nodes = saved(signed.where("n > 0").groupBy("a", "b", "n").agg(F.min(F.struct("id", "registers")).alias("node"))
                  .select("a", "b", "n", "node.*"), "near-duplicate-nodes")

    bands = _bands(nodes)
    groups = bands.groupBy(F.col("band").alias("group")).agg(F.count("*").alias("size")).where("size > 1")
    shared = saved(bands.join(groups, F.col("band") == F.col("group")).select("group", "id", "size"), "near-duplicate-shared")
    common = shared.groupBy(F.col("id").alias("of")).agg(F.sum("size").alias("common"))
    ranked = shared.join(common, F.col("id") == F.col("of")).select("group", "id", "size", "common")
    centre = ranked.groupBy(F.col("group").alias("g")).agg(F.max(F.struct("common", (-F.col("id")).alias("minus_id"))).alias("top"))
    members = saved(ranked.join(centre, F.col("group") == F.col("g"))
                    .select("group", "id", "size", "top", (-F.col("top.minus_id")).alias("centre")), "near-duplicate-bands")
    involved = members.select(F.col("id").alias("node")).distinct()

    def full(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [s.view(np.int64) for s in shingle_sets(batch.column(1), width)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.list_(pa.int64()))], ["id", "shingles"])

    chosen = texts.join(involved, F.col("id") == F.col("node"), "left_semi")
    sets = saved(chosen.mapInArrow(full, "id long, shingles array<long>").dropDuplicates(["id"]), "near-duplicate-sets")

    def linked(pairs: DataFrame) -> DataFrame:
        each_once = pairs.select(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")).distinct()
        return saved(_linked(_likely(each_once, nodes, percent / 100), sets, percent), "near-duplicate-links")

    small = members.where(F.col("size") <= SMALL_GROUP)
    first = small.select("group", F.col("id").alias("src")).join(small.select("group", F.col("id").alias("dst")), "group") \
        .where("src < dst").select("src", "dst")
    large = members.where(F.col("size") > SMALL_GROUP)
    links = linked(first.union(large.where("id <> centre").select(F.col("id").alias("src"), F.col("centre").alias("dst"))))
    found = saved(component_of(links), "near-duplicate-components")
    placed = large.join(found, F.col("id") == F.col("node"), "left").withColumn("component", F.coalesce("component", "id"))
    split = placed.groupBy("group").agg(F.min("component").alias("least"), F.max("component").alias("most")) \
        .where("least <> most").select("group")
    # A family's centres differ by band; the foremost that each of them meets stands for it.
    # Stored, since Spark splits a hot centre's rows only if no aggregation lies between shuffle and join.
    foremost = saved(large.groupBy(F.col("id").alias("of")).agg((-F.max("top")["minus_id"]).alias("foremost")), "near-duplicate-foremost")
    apart = placed.join(split, "group", "left_semi").join(foremost, F.col("centre") == F.col("of")) \
        .where("id <> foremost").select(F.col("foremost").alias("centre"), "id", "component").distinct()
    apart = saved(apart, "near-duplicate-apart")
    to_centre = apart.select(F.col("id").alias("src"), F.col("centre").alias("dst"))
    links = links.union(linked(_pairs_beside_centre(apart, sets, percent).union(to_centre)))
    found = saved(component_of(links), "near-duplicate-components")

    of_node = nodes.join(found, F.col("id") == F.col("node"), "left") \
        .select(F.col("a").alias("x"), F.col("b").alias("y"), F.col("n").alias("z"), F.coalesce("component", "id").alias("component"))
    return signed.join(of_node, (F.col("a") == F.col("x")) & (F.col("b") == F.col("y")) & (F.col("n") == F.col("z")), "left") \
        .select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("component", "id").alias("component_id"))
