"""Benchmark items that lie inside long documents, found by MinHash containment.

A short item inside a long document has a tiny Jaccard similarity to it, so
what counts is the share of the item's word shingles that the document holds.
Items are partitioned by size. Each size class has its own number of smallest
shingle hashes per item, its MinHash sketch, just large enough that a document
with the wanted share must hold one of them. Documents that hold none are done
after one look at their shingles; the others are counted exactly.

Everything runs as DataFrame expressions in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealstar.operators.joins import bounded_broadcast

NOT_A_WORD = r"[^\p{L}\p{N}]+"


def words_of(text: Column) -> Column:
    """The lower-cased text's runs of letters and digits."""
    return F.split(F.trim(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), NOT_A_WORD, " ")), " ")


def _shingles(texts: DataFrame, width: int) -> DataFrame:
    """One row (``id``, ``shingle`` hash) for each run of ``width`` words of ``text``."""
    words = texts.select("id", words_of(F.col("text")).alias("words")).where(F.size("words") >= width)
    at = words.select("id", "words", F.explode(F.sequence(F.lit(0), F.size("words") - width)).alias("at"))
    return at.select("id", F.xxhash64(*[F.col("words")[F.col("at") + i] for i in range(width)]).alias("shingle"))


def item_sketches(items: DataFrame, share: float) -> DataFrame:
    """The sketch of each item from its distinct (``item``, ``shingle``, ``size``).

    Size classes double. Of an item with n shingles, a document may lack
    n - ceil(share * n); one more of the smallest hashes can't all be lacking.
    A class uses the figure of its largest size.
    """
    largest = F.pow(F.lit(2.0), F.ceil(F.log2(F.col("size").cast("double"))))
    spare = largest - F.ceil(largest * share - 1e-9) + 1
    return (items.groupBy("item", "size").agg(F.sort_array(F.collect_list("shingle")).alias("hashes"))
            .select("item", F.explode(F.slice("hashes", F.lit(1), F.least(spare, F.col("size")).cast("int"))).alias("sketch")))


def find_contained(docs: DataFrame, items: DataFrame, share: float = 0.8, width: int = 5, id_col: str = "doc_id",
                   text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Documents that hold at least ``share`` of an item's distinct ``width``-word shingles.

    Case, punctuation and white space don't matter. Null texts, and texts or
    items of fewer than ``width`` words, match nothing; rows with a null id
    are left out, and rows that repeat an id count as one document or item. Empty tables give an empty
    result.

    Returns ``id_col``, ``item_col``, ``shared``, ``item_shingles`` (longs)
    and ``containment``, one row per document and item.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("id is not null")
    pieces = _shingles(items.select(F.col(item_col).alias("id"), F.col(item_text_col).alias("text"))
                       .where("id is not null"), width).distinct().withColumnRenamed("id", "item")
    sizes = pieces.groupBy(F.col("item").alias("sized")).agg(F.count("*").alias("size"))
    pieces = pieces.join(sizes, F.col("item") == F.col("sized")).select("item", "shingle", "size")

    sketch = bounded_broadcast(item_sketches(pieces, share).select("sketch").distinct())
    suspects = _shingles(texts, width).join(sketch, F.col("shingle") == F.col("sketch"), "left_semi") \
        .select(F.col("id").alias("suspect")).distinct()

    held = _shingles(texts.join(suspects, F.col("id") == F.col("suspect"), "left_semi"), width)
    found = held.join(bounded_broadcast(pieces), "shingle").select("id", "item", "size", "shingle").distinct() \
        .groupBy("id", "item", "size").agg(F.count("*").alias("shared"))
    return found.where(F.col("shared") >= F.ceil(F.col("size") * share - 1e-9)).select(
        F.col("id").alias(id_col), F.col("item").alias(item_col), "shared", F.col("size").alias("item_shingles"),
        (F.col("shared") / F.col("size")).alias("containment"))
