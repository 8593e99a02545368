"""Jobs behind the dashboard: sector counts, monthly volume, outcomes, top firms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dealstar.operators import analytics
from dealstar.plans import star as star_jobs
from dealstar.sources.tables import read_clean


def deal_count_by_sector(spark: SparkSession, tables_dir: str) -> DataFrame:
    fact = star_jobs.fact_transaction(spark, tables_dir)
    return analytics.deal_count_by_sector(fact, star_jobs.dim_sector(spark, tables_dir))


def monthly_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.monthly_volume(star_jobs.fact_transaction(spark, tables_dir))


def outreach_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.outreach_outcomes(read_clean(spark, tables_dir, "outreach_feed"))


def top_firms_by_aum(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    return analytics.top_firms_by_aum(read_clean(spark, tables_dir, "firm_feed"), n)


def monthly_volume_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.monthly_volume_growth(monthly_volume(spark, tables_dir))
