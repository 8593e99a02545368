"""Approximate and sampled jobs over the deal feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dealstar.operators import approx
from dealstar.operators.current import current_deals
from dealstar.sources.tables import read_clean


def approx_distinct_firms_by_sector(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_distinct_firms_by_sector(read_clean(spark, tables_dir, "deal_feed"))


def approx_deal_size_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_deal_size_quantiles(current_deals(read_clean(spark, tables_dir, "deal_feed")))


def sample_deals_for_review(spark: SparkSession, tables_dir: str, fraction: float = 0.01,
                            seed: int = 42) -> DataFrame:
    return approx.sample_deals_for_review(current_deals(read_clean(spark, tables_dir, "deal_feed")),
                                          fraction, seed)


def heavy_hitter_firms(spark: SparkSession, tables_dir: str, share: float = 0.01) -> DataFrame:
    return approx.heavy_hitter_firms(read_clean(spark, tables_dir, "deal_feed"), share)
