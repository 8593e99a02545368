"""Document quality by pairwise ranking.

Preference pairs put a document labelled good before one labelled bad. A
Bradley-Terry model learns a score per document, linear in features of its
text, by logistic loss on the pairs' feature differences. A quantile of the
scores separates good from bad.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealstar.llm.labelled import labelled_texts
from dealstar.llm.logistic import fit_logistic
from dealstar.llm.store import saved

_BYTES = np.arange(256)
BYTE_CLASSES = (
    (_BYTES >= 65) & (_BYTES <= 90),  # upper case
    (_BYTES >= 48) & (_BYTES <= 57),  # digits
    np.isin(_BYTES, list(b" \t\r\n\f\v")),
    np.isin(_BYTES, list(b".,;:'\"()-")),  # punctuation of prose
    np.isin(_BYTES, list(b"!?")),
    np.isin(_BYTES, list(b"#$%&*+/<=>@[\\]^_`{|}~")),  # symbols
    _BYTES < 9,  # control characters
)


def text_features(text: str) -> list[float]:
    """What sets prose apart from junk, each figure independent of the text's length but for the first."""
    words = text.split()
    lines = [x for x in text.split("\n") if x.strip()]
    n = max(len(words), 1)
    raw = np.bincount(np.frombuffer(text.encode("utf-8", "replace"), np.uint8), minlength=256)
    size = max(int(raw.sum()), 1)
    pairs = len(set(zip(words, words[1:], strict=False)))
    sentences = sum(w[-1] in ".!?" for w in words)
    return [
        np.log1p(len(words)),
        *(float(raw[c].sum()) / size for c in BYTE_CLASSES),
        pairs / max(len(words) - 1, 1),
        sum(a == b for a, b in zip(words, words[1:], strict=False)) / n,
        max(Counter(words).values(), default=0) / n,
        len(set(lines)) / max(len(lines), 1),
        min(size / n, 50.0) / 10,
        sentences / n,
        sum(not any(c.isalpha() for c in w) for w in words) / n,
        float(sentences == 0),
    ]


def _feature_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [text_features(t.as_py()) for t in batch.column("text")]
        yield pa.RecordBatch.from_arrays(
            [batch.column("label"), pa.array(rows, type=pa.list_(pa.float64()))], ["label", "features"])


def preference_pairs(label: np.ndarray, pairs_each: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of preferred and other rows: every row meets ``pairs_each`` random rows of the other label."""
    rng = np.random.default_rng(seed)
    good, bad = np.flatnonzero(label == 1), np.flatnonzero(label == 0)
    winners = np.concatenate([np.repeat(good, pairs_each), rng.choice(good, len(bad) * pairs_each)])
    losers = np.concatenate([rng.choice(bad, len(good) * pairs_each), np.repeat(bad, pairs_each)])
    return winners, losers


def _threshold(ranked: DataFrame, labels: DataFrame) -> float:
    """Where as many labelled rows of ``ranked`` (``id``, ``rank``) lie below as are labelled 0.

    ``labels`` has ``label_id`` and ``label``, each id once.
    """
    known = saved(ranked.join(labels, F.col("id") == F.col("label_id")).select("rank", "label"), "quality-labelled")
    n, n_good = known.agg(F.count("*"), F.sum("label")).first()
    # The rows on either side; exact up to half a million labels, then within a millionth of their number.
    sides = [(n - n_good + by) / n for by in (-0.5, 0.5)]
    return sum(known.agg(F.percentile_approx("rank", sides, 1_000_000)).first()[0]) / 2


def score_quality(docs: DataFrame, labels: DataFrame, cut: float = 0.7, max_labelled: int = 40_000,
                  pairs_each: int = 4, ridge: float = 1e-3, seed: int = 7, id_col: str = "doc_id",
                  text_col: str = "text", label_col: str = "quality") -> DataFrame:
    """Score every text's quality, 0 to 1, from labels 1 (good) and 0 (bad).

    The model learns from at most ``max_labelled`` labelled documents. The
    cut lies at the quantile of all labelled documents' scores that matches
    the share of bad labels, and scores are scaled so that it becomes ``cut``: documents from
    there on count as good. Null and empty texts are scored as empty. With
    one label value only there are no pairs, and every score is that value;
    without labels it is 0.5. Repeated and null ids are rows of their own.

    Returns ``id_col`` and ``score``.
    """
    sample = labelled_texts(docs, labels, max_labelled, id_col, text_col, label_col) \
        .mapInArrow(_feature_rows, "label int, features array<double>").toPandas()
    y = sample["label"].to_numpy()
    if len(set(y)) < 2:
        return docs.select(id_col, F.lit(float(y.mean()) if len(y) else 0.5).alias("score"))
    x = np.array(sample["features"].to_list())
    mean, spread = x.mean(axis=0), x.std(axis=0) + 1e-9
    x = (x - mean) / spread
    winners, losers = preference_pairs(y, pairs_each, seed)
    weights = fit_logistic(x[winners] - x[losers], np.ones(len(winners)), ridge)

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.array([text_features(t.as_py() or "") for t in batch.column(1)]).reshape(-1, len(weights))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(((rows - mean) / spread * weights).sum(axis=1))], ["id", "rank"])

    id_type = docs.schema[id_col].dataType.simpleString()
    ranked = saved(docs.select(id_col, text_col).mapInArrow(rank, f"id {id_type}, rank double"), "quality-ranks")
    known = labels.select(F.col(id_col).alias("label_id"), F.col(label_col).cast("int").alias("label")).dropna() \
        .groupBy("label_id").agg(F.max("label").alias("label"))
    shift = float(np.log(cut / (1 - cut))) - _threshold(ranked, known)
    return ranked.select(F.col("id").alias(id_col), (1 / (1 + F.exp(-(F.col("rank") + shift)))).alias("score"))
