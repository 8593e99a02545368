"""Outreach jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dealstar.operators import outreach as ops
from dealstar.operators.current import current_deals
from dealstar.sources.tables import read_clean


def outreach_by_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.outreach_by_channel(read_clean(spark, tables_dir, "outreach_feed"))


def outreach_channel_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.outreach_channel_trend(read_clean(spark, tables_dir, "outreach_feed"))


def latest_outreach_per_firm(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.latest_outreach_per_firm(read_clean(spark, tables_dir, "outreach_feed"))


def outreach_contact_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.outreach_contact_gaps(read_clean(spark, tables_dir, "outreach_feed"))


def firm_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.firm_scorecard(read_clean(spark, tables_dir, "firm_feed"),
                              current_deals(read_clean(spark, tables_dir, "deal_feed")),
                              read_clean(spark, tables_dir, "outreach_feed"))
