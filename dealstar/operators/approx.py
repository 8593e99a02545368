"""Approximate and sampled views of large deal volumes.

Each uses a mergeable per-partition summary, so the work is one pass with a
small map-side state per group - never the group's rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealstar.functions.sql_text import CLEAN_CTES

# Relative standard deviation of the HyperLogLog++ distinct-count sketches.
DISTINCT_RSD = 0.01
# Accuracy of the quantile sketches (rank error about 1 / accuracy).
QUANTILE_ACCURACY = 10_000


def approx_distinct_firms_by_sector(deals: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct non-null firm ids per exact sector text (null is a group)."""
    return deals.groupBy("sector").agg(
        F.approx_count_distinct("firm_id", rsd).cast("double").alias("distinct_firms_est"))


def approx_deal_size_quantiles(current: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per sector: exact deal count and sketched p50, p90 and p99 of positive amounts."""
    positive = current.where(F.col("amount_usd") > 0).select(
        "sector", F.col("amount_usd").cast("double").alias("amount"))
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    return positive.groupBy("sector").agg(F.count(F.lit(1)).alias("deals"), q.alias("_q")).select(
        "sector", "deals", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"))


def sample_deals_for_review(current: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Each current deal drawn independently with probability ``fraction``.

    The draw is a hash of (seed, tx_id) mapped to [0, 1), so the same seed
    and input give the same sample however the data is partitioned, and a
    retried task redraws identically.
    """
    u = (F.xxhash64(F.lit(seed), F.col("tx_id")).bitwiseAND(F.lit((1 << 53) - 1))
         .cast("double") / F.lit(float(1 << 53)))
    return current.where(u < F.lit(fraction))


def heavy_hitter_firms(deals: DataFrame, share: float = 0.01) -> DataFrame:
    """Firms holding at least ``share`` of all deal rows, with their row counts.

    Counts are combined map-side per firm (a hot firm costs one counter per
    partition); the total row count enters as a scalar subquery.
    """
    total = deals.agg(F.count(F.lit(1))).scalar()
    counts = deals.where(F.col("firm_id").isNotNull()).groupBy("firm_id") \
        .agg(F.count(F.lit(1)).alias("est_rows"))
    return counts.where(F.col("est_rows") >= F.lit(share) * total)


# Reference SQL (DuckDB): the exact heavy hitters, which the query returns
# exactly (its counts are exact map-side-combined counts).

HEAVY_HITTER_FIRMS_SQL = CLEAN_CTES + """
SELECT firm_id, count(*) AS est_rows FROM deals WHERE firm_id IS NOT NULL GROUP BY firm_id
HAVING count(*) >= 0.01 * (SELECT count(*) FROM deals)"""
