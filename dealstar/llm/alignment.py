"""Align the tokens of two tokenizers over the same text.

Both tokenizers cut a text into tokens whose byte ends form rising lists. The
shorter list is looked up in the longer one by galloping search. Ends that both
lists have cut the text into groups, the smallest stretches that are whole
tokens on both sides; the difference between neighbouring ranks tells which
tokens of the other side a token overlaps.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dealstar.llm.packing import ByteBpe
from dealstar.llm.pieces import lists, load_coder, runs
from dealstar.llm.store import ROW, saved
from dealstar.operators.joins import keyed_join

WITHIN, SIDE, GROUP = ",|;"  # written after a token: more of its side follow, the other side follows, a new group follows


def gallop(wanted: np.ndarray, among: np.ndarray, width: int = 128) -> np.ndarray:
    """How many values of the rising list ``among`` are smaller than each value of the rising list ``wanted``.

    The search for a value starts where that for the one before it ended: steps
    double until one would pass the value, then they halve again. Stretches of
    ``width`` values advance side by side; only their first values are looked up
    in the whole list.
    """
    if not len(wanted) or not len(among):
        return np.zeros(len(wanted), np.int64)
    lanes = -(-len(wanted) // width)
    values = np.append(wanted, np.full(lanes * width - len(wanted), wanted[-1])).reshape(lanes, width).T.copy()
    at, last = np.searchsorted(among, values[0]), len(among) - 1
    ranks = np.empty_like(values)
    for i, value in enumerate(values):
        def passes(step: int, lane, value=value) -> np.ndarray:
            ahead = at[lane] + step - 1
            return (ahead <= last) & (among[np.minimum(ahead, last)] < value[lane])

        step, going = 1, np.arange(lanes)
        while len(going := going[passes(step, going)]):
            at[going] += step
            step *= 2
        while step > 1:
            step //= 2
            at += step * passes(step, slice(None))
        ranks[i] = at
    return ranks.T.ravel()[:len(wanted)]


class Aligner:
    """Aligns the tokens of a byte-level BPE (side A) with those of a SentencePiece model (side B)."""

    def __init__(self, bpe_file: str, piece_file: str):
        self.a, self.b = ByteBpe(bpe_file), load_coder(piece_file)
        size = max(self.a.ranks.values()) + 1
        self.a_bytes = [b""] * size
        for token, i in self.a.ranks.items():
            self.a_bytes[i] = token
        self.a_size = np.array([len(t) for t in self.a_bytes])
        self.b_size = np.array([len(t) for t in self.b.bytes])
        self.written = [f"{i}{mark}" for i in range(max(size, len(self.b_size))) for mark in (WITHIN, SIDE, GROUP)]

    def tokens(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Ids of both sides, none where either side's tokens don't spell the text after a space."""
        none = np.zeros(0, np.int64)
        if not text:
            return none, none
        spelled = f" {text}".encode()
        a, b = self.a.encode(f" {text}", special=False).astype(np.int64), self.b.encode(text)[0].astype(np.int64)
        same = all(b"".join(map(known.__getitem__, ids.tolist())) == spelled for known, ids in ((self.a_bytes, a), (self.b.bytes, b)))
        return (a, b) if same else (none, none)

    def align(self, texts: list[str]) -> list[list]:
        """For each text: tokens of A, of B, overlapping pairs, the groups as text, and the linked ids of A and B."""
        pairs = [self.tokens(t) for t in texts]
        counts = np.array([[len(a), len(b)] for a, b in pairs])
        ids = [np.concatenate(side) for side in zip(*pairs, strict=True)]
        ends = [np.cumsum(size[i]) for size, i in zip((self.a_size, self.b_size), ids, strict=True)]
        short = int(len(ids[1]) < len(ids[0]))
        ranks = gallop(ends[short], ends[1 - short])
        shared = ends[1 - short][ranks] == ends[short] if len(ranks) else np.zeros(0, bool)
        common = [None, None]  # places, on either side, of tokens that end together
        common[short], common[1 - short] = np.flatnonzero(shared), ranks[shared]
        # A token overlaps the other side's tokens from the first that ends after its start to the one at its own rank.
        overlaps = np.concatenate([[0], np.cumsum(1 + np.diff(ranks + shared, prepend=0) - shared)])

        # Writing order: a group's tokens of A, then those of B.
        codes = np.empty(len(ids[0]) + len(ids[1]), np.int64)
        for side, (own, other) in enumerate([(0, 1), (1, 0)]):
            group = np.searchsorted(common[own], np.arange(len(ids[own])))
            before = np.concatenate([[0], common[other] + 1])[group + side]
            marks = np.zeros(len(ids[own]), np.int64)
            marks[common[own]] = 1 + side
            codes[np.arange(len(marks)) + before] = 3 * ids[own] + marks
        bounds = np.concatenate([[[0, 0]], np.cumsum(counts, axis=0)])
        cuts = np.searchsorted(common[0], bounds[:, 0])
        a_ends, b_ends = ids[0][common[0]], ids[1][common[1]]
        out = []
        for i, (a, b) in enumerate(counts):
            written = codes[bounds[i].sum():bounds[i + 1].sum()]
            links = slice(cuts[i], cuts[i + 1])
            out.append([a, b, overlaps[bounds[i + 1, short]] - overlaps[bounds[i, short]],
                        "".join(map(self.written.__getitem__, written.tolist()))[:-1], a_ends[links] << 32 | b_ends[links]])
        return out


def align_texts(docs: DataFrame, bpe_file: str, piece_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The tokens of both tokenizers in every whole text, in groups that cover the same bytes.

    Returns ``id_col``, ``n_a`` and ``n_b`` (tokens), ``n_overlaps`` (pairs of
    an A and a B token that share bytes), ``groups`` (ids of A and B as
    ``a1,a2|b1;a3|b2,b3``) and ``links``: for each group, whose last tokens end
    together, their ids as A * 2**32 + B. A space before the text counts as
    part of it. Names of special tokens are plain text. Null and empty texts,
    and those that a tokenizer does not keep byte for byte, have no tokens. Repeated
    and null ids are rows of their own, and an empty table gives none.
    Both files must be readable on every executor. A long text is one row and needs
    memory in proportion.
    """
    id_type = docs.schema[id_col].dataType.simpleString()

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(bpe_file, piece_file)
        for batch in batches:
            texts = batch.column(1).fill_null("")
            for first, until in runs(pc.binary_length(texts)):
                a, b, overlaps, groups, links = zip(*aligner.align(texts[first:until].to_pylist()), strict=True)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[first:until], *(pa.array(c, pa.int64()) for c in (a, b, overlaps)), pa.array(groups, pa.string()),
                     lists(list(links), pa.int64())], ["id", "n_a", "n_b", "n_overlaps", "groups", "links"])

    return docs.select(id_col, text_col) \
        .mapInArrow(align, f"id {id_type}, n_a long, n_b long, n_overlaps long, groups string, links array<long>") \
        .withColumnRenamed("id", id_col)


def rate_links(aligned: DataFrame) -> DataFrame:
    """``aligned`` without ``links``, but with what the whole corpus says about them.

    Adds ``n_links``, ``n_best`` (links whose pair of ids is the most frequent
    one of its B id, ties included) and ``count_sum`` (how often each link's
    pair is linked anywhere, added up).
    """
    aligned = saved(aligned.withColumn(ROW, F.monotonically_increasing_id()), "alignment")
    links = aligned.select(ROW, F.explode("links").alias("link"))
    counts = saved(links.groupBy("link").agg(F.count(F.lit(1)).alias("times")), "link-counts")
    target = F.col("link").bitwiseAND(F.lit(0xFFFFFFFF))
    best = F.max("times").over(Window.partitionBy(target))
    rated = saved(counts.select(F.col("link").alias("known"), "times", (F.col("times") == best).cast("long").alias("best")), "rated-links")
    sums = keyed_join(links, rated, [("link", "known")], how="inner").groupBy(ROW) \
        .agg(F.sum("best").alias("n_best"), F.sum("times").alias("count_sum"))
    return aligned.withColumn("n_links", F.size("links").cast("long")).drop("links") \
        .join(sums, ROW, "left").drop(ROW).fillna(0, ["n_best", "count_sum"])
