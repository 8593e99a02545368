"""Allow or block web addresses by rules and a character n-gram classifier.

Host and path rules decide first. What no rule covers is judged by a logistic
regression on hashed character n-grams of host and path, trained from a small
table of labelled addresses.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
HOST_AND_PATH = r"(?s)^.*?://([^/?#]*)([^?#]*)"

# (verdict, host, start of path). A rule also covers the host's subdomains.
Rule = tuple[str, str, str]


def url_host(url: Column) -> Column:
    """Text after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, HOST_AND_PATH, 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """Text between the host and ``?``, ``#`` or the end; empty without a host part."""
    return F.coalesce(F.regexp_extract(url, HOST_AND_PATH, 2), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule that covers host and path, as struct(rule, verdict); else null."""
    longest_first = sorted(rules, key=lambda r: -len(r[1] + r[2]))
    return F.coalesce(F.lit(None).cast("struct<rule:string,verdict:string>"), *[
        F.when(((host == r_host) | host.endswith(f".{r_host}")) & path.startswith(r_path),
               F.struct(F.lit(r_host + r_path).alias("rule"), F.lit(verdict).alias("verdict")))
        for verdict, r_host, r_path in longest_first])


def _ngrams(text: Column, sizes: Sequence[int]) -> Column:
    def of(size: int) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.length(text) - size + 1, F.lit(1)))
        return F.transform(starts, lambda i: F.substring(text, i, F.lit(size)))
    return reduce(F.concat, [of(size) for size in sizes])


def _with_ngrams(urls: DataFrame) -> DataFrame:
    return urls.withColumn("grams", _ngrams(F.concat(F.lit("^"), F.col("host"), F.lit("$"), F.col("path")), (3, 4, 5)))


def train_url_classifier(labelled: DataFrame, features: int = 1 << 14, ridge: float = 1e-3):
    """Fit on ``host``, ``path`` and ``label`` (1.0: block). None unless both labels occur."""
    if labelled.select("label").distinct().limit(2).count() < 2:
        return None
    rows = _with_ngrams(labelled.select("host", "path", "label")).persist()
    try:
        return Pipeline(stages=[
            HashingTF(inputCol="grams", outputCol="features", numFeatures=features, binary=True),
            LogisticRegression(regParam=ridge, maxIter=50)]).fit(rows)
    finally:
        rows.unpersist()


def judge_urls(pages: DataFrame, rules: Sequence[Rule], labelled: DataFrame | None = None,
               max_labelled: int = 20_000, id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """Verdict for every address: the longest matching rule's, else the classifier's.

    ``labelled`` has ``url`` and ``verdict``; without it the addresses that
    the rules decide are the labelled table. At most ``max_labelled`` labelled
    addresses are used, chosen by a hash. Where they hold a single verdict or
    none, undecided addresses are allowed. A null address, or one without
    ``://``, has an empty host and path and is judged like any other.

    Returns ``id_col``, ``host``, ``path``, ``rule`` (null: none matched),
    ``verdict`` and ``score``, the classifier's probability of block.
    """
    url = F.col(url_col)
    parts = pages.select(F.col(id_col).alias("id"), url_host(url).alias("host"), url_path(url).alias("path")) \
        .withColumn("decided", matching_rule(F.col("host"), F.col("path"), rules))
    if labelled is None:
        known = parts.where("decided is not null").select("host", "path", F.col("decided.verdict").alias("verdict"))
    else:
        known = labelled.select(url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"), "verdict")
    known = known.distinct().withColumn("label", (F.col("verdict") == "block").cast("double")).dropna(subset=["label"])
    model = train_url_classifier(known.orderBy(F.xxhash64("host", "path"), "host", "path", "label").limit(max_labelled))
    if model is None:
        scored = parts.withColumn("score", F.lit(0.0))
    else:
        scored = model.transform(_with_ngrams(parts)).withColumn("score", vector_to_array("probability")[1])
    return scored.select(
        F.col("id").alias(id_col), "host", "path", F.col("decided.rule").alias("rule"),
        F.coalesce("decided.verdict", F.when(F.col("score") > 0.5, "block").otherwise("allow")).alias("verdict"),
        "score")
