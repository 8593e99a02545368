"""Bounded samples of labelled documents, as classifiers learn from them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_texts(docs: DataFrame, labels: DataFrame, max_labelled: int, id_col: str, text_col: str,
                   label_col: str) -> DataFrame:
    """``text`` and ``label`` (0 or 1) of at most ``max_labelled`` labelled documents, each text once.

    The documents are chosen by a hash of their id, so a rerun gets the same
    ones. Rows without id or label are left out.
    """
    chosen = (labels.select(F.col(id_col).alias("label_id"), F.col(label_col).cast("int").alias("label"))
              .dropna().orderBy(F.xxhash64("label_id"), "label_id", "label").limit(max_labelled))
    # At most max_labelled rows of two numbers.
    return (docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
            .join(F.broadcast(chosen), F.col("id") == F.col("label_id"))
            .groupBy("text").agg(F.max("label").alias("label")))
