"""Jobs that build the star's tables and its lookup enrichments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dealstar.operators import star
from dealstar.sources.tables import read_clean


def dim_firm(spark: SparkSession, tables_dir: str) -> DataFrame:
    return star.dim_firm(read_clean(spark, tables_dir, "firm_feed"))


def dim_fund(spark: SparkSession, tables_dir: str) -> DataFrame:
    return star.dim_fund(read_clean(spark, tables_dir, "fund_feed"))


def dim_geo(spark: SparkSession, tables_dir: str) -> DataFrame:
    return star.dim_geo(read_clean(spark, tables_dir, "country_lookup"))


def dim_sector(spark: SparkSession, tables_dir: str) -> DataFrame:
    return star.dim_sector(read_clean(spark, tables_dir, "sector_lookup"))


def fact_outreach(spark: SparkSession, tables_dir: str) -> DataFrame:
    return star.fact_outreach(read_clean(spark, tables_dir, "outreach_feed"))


def enrich_geo(spark: SparkSession, tables_dir: str) -> DataFrame:
    deals = read_clean(spark, tables_dir, "deal_feed").select("tx_id", "received_at", "country")
    return star.enrich_geo(deals, dim_geo(spark, tables_dir)).select(
        "tx_id", "received_at", "country", "geo_id")


def enrich_sector(spark: SparkSession, tables_dir: str) -> DataFrame:
    deals = read_clean(spark, tables_dir, "deal_feed").select(
        "tx_id", "received_at", "sector", "subsector")
    return star.enrich_sector(deals, dim_sector(spark, tables_dir)).select(
        "tx_id", "received_at", "sector", "subsector", "sector_id")


def fact_transaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    return star.fact_transaction(read_clean(spark, tables_dir, "deal_feed"),
                                 dim_geo(spark, tables_dir), dim_sector(spark, tables_dir))
