"""Reading the delivered feed and lookup tables.

Each table is a Parquet file or folder named ``<table>.parquet`` inside a
tables folder. Readers select the declared columns by name, so extra
columns are pruned at the scan and a missing column fails early.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from dealstar import schemas
from dealstar.functions.nulls import nullify_tokens


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def spread_small_input(df: DataFrame) -> DataFrame:
    """Spread an input that scans as fewer tasks than the cluster has cores.

    Parquet splits only at row-group boundaries, so a feed delivered as one
    file with one row group is read by a single task, and every row-wise step
    before the first shuffle (null tokens, date parsing, lookup joins,
    partial aggregation) would run on one core. Such an input is re-spread
    round-robin over the default parallelism; an input that already scans
    as enough tasks - any large feed - is left untouched.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A delivered table read with its declared schema (no inference pass).

    Only the declared columns are read; extra stored columns are pruned at
    the scan.

    Feeds are spread over the cluster when they scan as too few tasks
    (:func:`spread_small_input`); the small fixed lookups are read as is.
    """
    schema = schemas.FEEDS[name][0] if name in schemas.FEEDS else schemas.LOOKUPS[name]
    df = spark.read.schema(schema).parquet(table_path(tables_dir, name))
    return spread_small_input(df) if name in schemas.FEEDS else df


def read_clean(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A delivered table with null tokens and NaN turned into nulls."""
    return nullify_tokens(read_table(spark, tables_dir, name))


@dataclass(frozen=True)
class Feeds:
    """The four feeds and two lookups, null tokens already nulled."""

    firms: DataFrame
    funds: DataFrame
    deals: DataFrame
    outreach: DataFrame
    countries: DataFrame
    sectors: DataFrame


def load_feeds(spark: SparkSession, tables_dir: str) -> Feeds:
    return Feeds(
        firms=read_clean(spark, tables_dir, "firm_feed"),
        funds=read_clean(spark, tables_dir, "fund_feed"),
        deals=read_clean(spark, tables_dir, "deal_feed"),
        outreach=read_clean(spark, tables_dir, "outreach_feed"),
        countries=read_clean(spark, tables_dir, "country_lookup"),
        sectors=read_clean(spark, tables_dir, "sector_lookup"),
    )
