"""Turn raw documents into packed training sequences.

Each stage takes ``(spark, docs, tables_dir)`` and works on all documents its
predecessor kept; all but the last return documents with the same columns.
Rows that repeat an id, and rows without one, are documents of their own.
:func:`run` applies them one after another to the stored ``documents`` and
writes each result to the shared folder, from which the next stage reads it.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dealstar.llm import contamination, near_duplicates, packing, repeats, toxicity
from dealstar.llm.store import ROW, numbered, read_corpus, saved


def _set_apart(docs: DataFrame, job: str) -> DataFrame:
    """Each document's ``text``, a row number, and all its ``others`` columns in one, whose names then clash with nothing."""
    others = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"])
    return numbered(docs.select("text", others.alias("others")), job)


def _restored(rows: DataFrame, docs: DataFrame, changed: dict[str, Column] | None = None) -> DataFrame:
    """``rows`` with the columns of ``docs`` again, some of them ``changed``."""
    now = {c: F.col("text") if c == "text" else F.col(f"others.`{c}`") for c in docs.columns} | (changed or {})
    return rows.select(*[value.alias(name) for name, value in now.items()])


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the toxicity model, trained on the stored labels, scores below one half."""
    score = f"{max(docs.columns, key=len)}_toxicity"  # longer than any name there is
    scored = toxicity.score_toxicity(docs, read_corpus(spark, tables_dir, "labels"), carried=docs.columns, score_col=score)
    return scored.where(F.col(f"`{score}`") < 0.5).drop(score)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document, that with the smallest id, of each group of near-duplicates."""
    rows = _set_apart(docs, "near-duplicate-rows")
    groups = near_duplicates.group_near_duplicates(rows, percent=80, width=5, id_col=ROW)
    doc_id = F.col("others.doc_id")
    order = F.struct(doc_id.isNull().alias("last"), doc_id.alias("doc_id"), ROW)
    first = rows.select("others", ROW).join(groups, ROW).groupBy("component_id").agg(F.min(order).alias("first"))
    return _restored(rows.join(first.select(f"first.{ROW}"), ROW, "left_semi"), docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, without passages of 200 bytes or more that occur more than once."""
    rows = _set_apart(docs, "repeat-rows")
    kept = repeats.remove_spans(rows, repeats.find_repeats(rows, ROW), whole_characters=True, id_col=ROW)
    text = F.when(F.col("text").isNotNull(), F.col("kept").cast("string"))
    changed = {"text": text}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.when(F.col("n_removed") > 0, F.length(text).cast("long")).otherwise(F.col("others.n_chars"))
    return _restored(kept, docs, changed)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    rows = _set_apart(docs, "leak-rows")
    leaks = contamination.find_contained(rows, read_corpus(spark, tables_dir, "benchmark"), id_col=ROW)
    return _restored(rows.join(leaks.select(ROW).distinct(), ROW, "left_anti"), docs)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents' tokens in sequences of at most 1024, one row per piece.

    The tokenizer is ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names.
    """
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near-duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeats),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Packed sequences of the stored documents."""
    docs = read_corpus(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, tables_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
