"""Outreach analytics: channels, latest contacts, follow-up gaps, firm scorecard."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dealstar import schemas
from dealstar.functions.dates import parse_deal_date, trim_text
from dealstar.functions.sql_text import CLEAN_CTES, CURRENT_DEALS_CTE, deal_date_sql
from dealstar.operators.ordered import ordered_scan


def _confirmed(outcome: str = "outcome"):
    return F.lower(trim_text(F.col(outcome))) == F.lit("confirmed")


def _confirmations(outreach: DataFrame, *keys: Column) -> DataFrame:
    """Contacts, outcomes and confirmation rate per (trimmed, lower-cased) channel and ``keys``."""
    channel = F.lower(trim_text(F.col("channel")))
    grouped = outreach.groupBy(channel.alias("channel"), *keys).agg(
        F.count(F.lit(1)).alias("contacts"),
        F.count_if(F.col("outcome").isNotNull()).alias("with_outcome"),
        F.count_if(_confirmed()).alias("confirmed"))
    rate = F.when(F.col("with_outcome") == 0, F.lit(None)) \
        .otherwise(F.col("confirmed") / F.col("with_outcome"))
    return grouped.withColumn("confirm_rate", rate.cast("double"))


def outreach_by_channel(outreach: DataFrame) -> DataFrame:
    """Contacts, outcomes and confirmation rate per channel."""
    return _confirmations(outreach)


def outreach_channel_trend(outreach: DataFrame) -> DataFrame:
    """:func:`outreach_by_channel` per month (its last day) of the contact date; undated contacts are left out."""
    return _confirmations(outreach, F.last_day(parse_deal_date("date")).alias("month")).where(F.col("month").isNotNull())


def _dated_contacts(outreach: DataFrame) -> DataFrame:
    return (outreach.withColumn("contact_date", parse_deal_date("date"))
            .where(F.col("contact_date").isNotNull() & F.col("firm_id").isNotNull()
                   & F.col("outreach_id").isNotNull()))


def latest_outreach_per_firm(outreach: DataFrame) -> DataFrame:
    """Each firm's latest dated contact, ties to the greatest outreach_id.

    ``row_number() = 1`` keeps a per-partition top-1 before the shuffle, so a
    firm with many contacts sends one row per partition.
    """
    latest = Window.partitionBy("firm_id").orderBy(F.desc("contact_date"), F.desc("outreach_id"))
    return (_dated_contacts(outreach).withColumn("_r", F.row_number().over(latest))
            .where(F.col("_r") == 1)
            .select("firm_id", "outreach_id", "contact_date", "channel", "outcome"))


def outreach_contact_gaps(outreach: DataFrame) -> DataFrame:
    """Days since the firm's previous contact, in (contact_date, outreach_id) order."""
    contacts = _dated_contacts(outreach.dropDuplicates()).select("firm_id", "outreach_id", "contact_date")
    scanned = ordered_scan(contacts, ["firm_id"], ["contact_date", "outreach_id"], lag_col="contact_date")
    return scanned.select("firm_id", "outreach_id", "contact_date",
                          F.datediff("contact_date", "_prev").cast("int").alias("gap_days"))


def firm_scorecard(firms: DataFrame, current: DataFrame, outreach: DataFrame) -> DataFrame:
    """One line per firm id: AUM, current-deal activity and outreach results.

    Each side is aggregated to one row per firm before the joins.
    """
    size = firms.where(F.col("firm_id").isNotNull()).groupBy("firm_id") \
        .agg(F.max("aum_estimate_usd").alias("aum"))
    deals = current.where(F.col("firm_id").isNotNull()).groupBy(F.col("firm_id").alias("_d_firm")) \
        .agg(F.count(F.lit(1)).alias("_deals"), F.sum("amount_usd").alias("_total"))
    contacts = outreach.where(F.col("firm_id").isNotNull()).groupBy(F.col("firm_id").alias("_o_firm")) \
        .agg(F.count(F.lit(1)).alias("_contacts"), F.count_if(_confirmed()).alias("_confirmed"))
    joined = (size.join(deals, size["firm_id"] == deals["_d_firm"], "left")
              .join(contacts, size["firm_id"] == contacts["_o_firm"], "left"))
    return joined.select(
        "firm_id", "aum",
        F.coalesce("_deals", F.lit(0)).cast("long").alias("deals"),
        F.coalesce("_total", F.lit(0)).cast(schemas.TOTAL_MONEY).alias("total_usd"),
        F.coalesce("_contacts", F.lit(0)).cast("long").alias("contacts"),
        F.coalesce("_confirmed", F.lit(0)).cast("long").alias("confirmed"))


# Reference SQL (DuckDB, over the delivered tables) used to test the jobs above.

_TRIM = "regexp_replace({0}, '^[\\s\\p{{Z}}]+|[\\s\\p{{Z}}]+$', '', 'g')"
_CONFIRMED = "lower(" + _TRIM.format("outcome") + ") = 'confirmed'"
_CONTACTS = CLEAN_CTES + """,
contacts AS (SELECT *, """ + deal_date_sql("date") + """ AS contact_date FROM outreach)"""

OUTREACH_BY_CHANNEL_SQL = CLEAN_CTES + """
SELECT lower(""" + _TRIM.format("channel") + """) AS channel, count(*) AS contacts,
       count(outcome) AS with_outcome, count(*) FILTER (WHERE """ + _CONFIRMED + """) AS confirmed,
       CASE WHEN count(outcome) = 0 THEN NULL
            ELSE CAST(count(*) FILTER (WHERE """ + _CONFIRMED + """) AS DOUBLE) / count(outcome) END AS confirm_rate
FROM outreach GROUP BY 1"""

OUTREACH_CHANNEL_TREND_SQL = _CONTACTS + """
SELECT lower(""" + _TRIM.format("channel") + """) AS channel, last_day(contact_date) AS month, count(*) AS contacts,
       count(outcome) AS with_outcome, count(*) FILTER (WHERE """ + _CONFIRMED + """) AS confirmed,
       CASE WHEN count(outcome) = 0 THEN NULL
            ELSE CAST(count(*) FILTER (WHERE """ + _CONFIRMED + """) AS DOUBLE) / count(outcome) END AS confirm_rate
FROM contacts WHERE contact_date IS NOT NULL GROUP BY 1, 2"""

LATEST_OUTREACH_PER_FIRM_SQL = _CONTACTS + """
SELECT firm_id, outreach_id, contact_date, channel, outcome FROM (
  SELECT *, row_number() OVER (PARTITION BY firm_id ORDER BY contact_date DESC, outreach_id DESC) AS r
  FROM contacts WHERE contact_date IS NOT NULL AND firm_id IS NOT NULL AND outreach_id IS NOT NULL)
WHERE r = 1"""

OUTREACH_CONTACT_GAPS_SQL = CLEAN_CTES + """,
u AS (SELECT DISTINCT * FROM outreach),
c AS (SELECT firm_id, outreach_id, """ + deal_date_sql("date") + """ AS contact_date FROM u)
SELECT firm_id, outreach_id, contact_date,
       CAST(date_diff('day', lag(contact_date) OVER (PARTITION BY firm_id ORDER BY contact_date, outreach_id),
                      contact_date) AS INTEGER) AS gap_days
FROM c WHERE contact_date IS NOT NULL AND firm_id IS NOT NULL AND outreach_id IS NOT NULL"""

FIRM_SCORECARD_SQL = CLEAN_CTES + ", " + CURRENT_DEALS_CTE + """,
s AS (SELECT firm_id, max(aum_estimate_usd) AS aum FROM firms WHERE firm_id IS NOT NULL GROUP BY firm_id),
d AS (SELECT firm_id, count(*) AS deals, sum(amount_usd) AS total FROM current GROUP BY firm_id),
o AS (SELECT firm_id, count(*) AS contacts, count(*) FILTER (WHERE """ + _CONFIRMED + """) AS confirmed
      FROM outreach GROUP BY firm_id)
SELECT s.firm_id, s.aum, coalesce(d.deals, 0) AS deals,
       CAST(coalesce(d.total, 0) AS DECIMAL(38,2)) AS total_usd,
       coalesce(o.contacts, 0) AS contacts, coalesce(o.confirmed, 0) AS confirmed
FROM s LEFT JOIN d ON s.firm_id = d.firm_id LEFT JOIN o ON s.firm_id = o.firm_id"""
