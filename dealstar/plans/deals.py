"""Jobs over current deals (each tx_id's latest landed version)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dealstar.operators import context, rollups
from dealstar.operators import deals as ops
from dealstar.operators.current import current_deals
from dealstar.operators.peers import nearest_profiles
from dealstar.session import new_run_dir
from dealstar.sources.tables import read_clean


def _current(spark, tables_dir):
    return current_deals(read_clean(spark, tables_dir, "deal_feed"))


def deal_volume_by_sector_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.deal_volume_by_sector_month(_current(spark, tables_dir),
                                           read_clean(spark, tables_dir, "sector_lookup"))


def deal_volume_by_region_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.deal_volume_by_region_year(_current(spark, tables_dir),
                                          read_clean(spark, tables_dir, "country_lookup"))


def firm_deal_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.firm_deal_summary(_current(spark, tables_dir))


def fund_deployment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.fund_deployment(read_clean(spark, tables_dir, "fund_feed"), _current(spark, tables_dir))


def vintage_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.vintage_summary(read_clean(spark, tables_dir, "fund_feed"))


def aum_rank_in_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.aum_rank_in_country(read_clean(spark, tables_dir, "firm_feed"))


def firm_cumulative_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.firm_cumulative_volume(_current(spark, tables_dir))


def sector_concentration(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.sector_concentration(_current(spark, tables_dir),
                                    read_clean(spark, tables_dir, "sector_lookup"))


def rolling_sector_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.rolling_sector_volume(_current(spark, tables_dir),
                                     read_clean(spark, tables_dir, "sector_lookup"))


def confidence_weighted_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.confidence_weighted_volume(_current(spark, tables_dir))


def implied_fx_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.implied_fx_rates(_current(spark, tables_dir))


def top_sectors_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.top_sectors_by_region(_current(spark, tables_dir),
                                     read_clean(spark, tables_dir, "country_lookup"),
                                     read_clean(spark, tables_dir, "sector_lookup"))


def deal_region_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.deal_region_conflicts(_current(spark, tables_dir),
                                     read_clean(spark, tables_dir, "country_lookup"))


def deal_fund_firm_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.deal_fund_firm_mismatch(_current(spark, tables_dir),
                                       read_clean(spark, tables_dir, "fund_feed"))


def deal_amount_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.deal_amount_outliers(_current(spark, tables_dir))


def deal_source_reliability(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.deal_source_reliability(read_clean(spark, tables_dir, "deal_feed"))


def fund_vintage_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.fund_vintage_performance(read_clean(spark, tables_dir, "fund_feed"), _current(spark, tables_dir))


def firm_strategy_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.firm_strategy_mix(_current(spark, tables_dir), read_clean(spark, tables_dir, "firm_feed"),
                                 read_clean(spark, tables_dir, "sector_lookup"))


def firm_peers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five firms whose current deals are spread most like each firm's own."""
    return nearest_profiles(ops.strategy_shares(_current(spark, tables_dir), read_clean(spark, tables_dir, "sector_lookup")))


def duplicate_deal_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.duplicate_deal_reports(_current(spark, tables_dir))


def deal_reporting_triangle(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.deal_reporting_triangle(read_clean(spark, tables_dir, "deal_feed"))


def deal_outreach_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each deal with the outreach its firm received in the 90 days before."""
    return context.deal_outreach_attribution(_current(spark, tables_dir), read_clean(spark, tables_dir, "outreach_feed"))


def deal_usd_asof(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each deal's dollar amount checked against the rate last seen before it."""
    return context.deal_usd_asof(_current(spark, tables_dir))


def deal_volume_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rollups.deal_volume_cube(_current(spark, tables_dir), read_clean(spark, tables_dir, "country_lookup"),
                                    read_clean(spark, tables_dir, "sector_lookup"))


def distinct_firms_any_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the monthly firm summaries, then answer every span of years from them alone."""
    folder = new_run_dir(spark, "firm-summaries")
    rollups.firm_summaries(read_clean(spark, tables_dir, "deal_feed")).write.parquet(folder)
    return rollups.firms_between_years(spark.read.parquet(folder))


def nowcast_monthly_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected final deals and volume of each month, late reports included."""
    return rollups.nowcast_monthly_volume(deal_reporting_triangle(spark, tables_dir))
