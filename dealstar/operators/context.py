"""What came before each deal: its firm's outreach, and the exchange rate last seen."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dealstar.functions.dates import parse_deal_date, trim_text
from dealstar.operators.joins import keyed_join
from dealstar.operators.ordered import exact_group_median
from dealstar.session import cut_lineage


def deal_outreach_attribution(current: DataFrame, outreach: DataFrame, days: int = 90) -> DataFrame:
    """Each dated deal with the contacts its firm had 1 to ``days`` days before.

    Contacts are first summed per firm and day. The window over a firm's days
    then holds at most two rows per calendar day, however busy the firm is.
    Outreach rows that are equal in every column count once. Deals are needed
    several times, so they are found and their dates read once, and stored.
    """
    dated = current.where(F.col("firm_id").isNotNull()).select("tx_id", "firm_id", parse_deal_date("date").alias("deal_date"))
    deals = cut_lineage(dated).where(F.col("deal_date").isNotNull())
    contacted = outreach.distinct().select(
        "firm_id", parse_deal_date("date").alias("contact_date"), F.lower(trim_text(F.col("channel"))).alias("channel"),
        (F.lower(trim_text(F.col("outcome"))) == "confirmed").alias("confirmed"))
    per_day = contacted.where(F.col("firm_id").isNotNull() & F.col("contact_date").isNotNull()) \
        .groupBy("firm_id", "contact_date").agg(
            F.count(F.lit(1)).alias("contacts"), F.count_if("confirmed").alias("confirmed"), F.collect_set("channel").alias("channels"))
    line = per_day.unionByName(deals.select("firm_id", "deal_date").distinct(), allowMissingColumns=True) \
        .withColumn("_day", F.unix_date(F.coalesce("contact_date", "deal_date")))
    before = Window.partitionBy("firm_id").orderBy("_day").rangeBetween(-days, -1)
    seen = line.select(
        F.col("firm_id").alias("_firm"), F.col("deal_date").alias("_date"),
        F.coalesce(F.sum("contacts").over(before), F.lit(0)).alias("contacts"),
        F.coalesce(F.sum("confirmed").over(before), F.lit(0)).alias("confirmed"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("channels").over(before)))).alias("channels"),
        F.max("contact_date").over(before).alias("last_contact")).where(F.col("_date").isNotNull())
    return keyed_join(deals, cut_lineage(seen), [("firm_id", "_firm"), ("deal_date", "_date")], how="inner").drop("_firm", "_date")


def deal_usd_asof(current: DataFrame) -> DataFrame:
    """Each deal's dollar amount beside its original amount at the rate last seen before its date.

    A currency's rate on a day is the median of that day's deals. Rates are
    looked up per currency and day, not per deal, so a currency that most
    deals use costs no more than its number of days.
    """
    deals = cut_lineage(current.select(
        "tx_id", F.upper(trim_text(F.col("currency"))).alias("currency"), parse_deal_date("date").alias("deal_date"), "amount_usd", "amount_original")
        .where(F.col("deal_date").isNotNull() & F.col("currency").isNotNull() & (F.col("amount_original") > 0)))
    original = F.col("amount_original").cast("double")
    paid = deals.where(F.col("amount_usd") > 0).select("currency", "deal_date", (F.col("amount_usd").cast("double") / original).alias("_rate"))
    rates = exact_group_median(paid, ["currency", "deal_date"], "_rate", "rate")
    line = deals.select("currency", "deal_date").distinct().unionByName(
        rates.select("currency", F.col("deal_date").alias("rate_date"), "rate"), allowMissingColumns=True) \
        .withColumn("_day", F.unix_date(F.coalesce("rate_date", "deal_date")))
    before = Window.partitionBy("currency").orderBy("_day").rangeBetween(Window.unboundedPreceding, -1)
    last = F.max(F.when(F.col("rate_date").isNotNull(), F.struct("rate_date", "rate"))).over(before)
    known = line.select(F.col("currency").alias("_currency"), F.col("deal_date").alias("_date"), last.alias("_last")) \
        .where(F.col("_date").isNotNull()).select("_currency", "_date", "_last.rate_date", "_last.rate")
    joined = keyed_join(deals, cut_lineage(known), [("currency", "_currency"), ("deal_date", "_date")], how="inner")
    return joined.withColumn("asof_usd", original * F.col("rate")).select(
        "tx_id", "currency", "deal_date", "amount_usd", "rate_date", "rate", "asof_usd",
        (F.col("amount_usd").cast("double") / F.col("asof_usd")).alias("ratio"))
