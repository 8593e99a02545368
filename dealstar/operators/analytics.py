"""The dashboard questions asked of the star.

All aggregations run partial-then-final (map-side combine), so a hot sector
or month never ships its raw rows to a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dealstar import schemas
from dealstar.functions.dates import parse_deal_date
from dealstar.functions.sql_text import CLEAN_CTES, FACT_CTE, deal_date_sql
from dealstar.operators.star import label_sector


def deal_count_by_sector(fact: DataFrame, sector: DataFrame) -> DataFrame:
    """Fact rows per sector name, largest first; unmatched deals form a null group.

    Rows are counted (not distinct deals), so repeats and lookup fan-out count.
    """
    labelled = label_sector(fact.select("sector_id"), sector)
    return (labelled.groupBy("sector").agg(F.count(F.lit(1)).alias("deal_count"))
            .orderBy(F.desc("deal_count"), F.asc_nulls_last("sector")))


def fill_month_gaps(monthly: DataFrame, total_col: str, group_cols: tuple[str, ...] = ()) -> DataFrame:
    """Every month from each group's first to last month, missing ones at 0.

    ``monthly`` has one row per (group, month-end) - at most one per calendar
    month and group - plus possibly a null month, which is dropped. Each month
    emits itself and every month up to (not including) the next one present,
    found with ``lead`` over the group's months: one pass, no join. Steps go
    from month starts, so short months never shift the series.
    """
    by_group = Window.partitionBy(*group_cols).orderBy("month")
    with_next = monthly.withColumn("_next", F.trunc(F.lead("month").over(by_group), "month"))
    start = F.trunc("month", "month")
    upto = F.when(F.col("_next").isNull(), start).otherwise(F.add_months("_next", -1))
    starts = F.when(F.col("month").isNull(), F.array().cast("array<date>")) \
        .otherwise(F.sequence(start, upto, F.expr("interval 1 month")))
    exploded = with_next.select(*group_cols, "month", total_col, F.explode(starts).alias("_start"))
    return exploded.select(
        *group_cols, F.last_day("_start").alias("month"),
        F.when(F.col("_start") == F.trunc("month", "month"), F.coalesce(total_col, F.lit(0)))
        .otherwise(F.lit(0)).cast(schemas.TOTAL_MONEY).alias(total_col))


def monthly_volume(fact: DataFrame) -> DataFrame:
    """Total ``amount_usd`` per calendar month (labelled by month-end), gaps as 0.

    Rows with a bad date are dropped; null amounts are ignored; a month with
    no rows or only null amounts totals 0. The monthly aggregate has one row
    per calendar month, so its single ordered window is bounded by the
    calendar, not by the data.
    """
    # Grouping first (undated rows form a null group that the gap fill drops)
    # evaluates the date rule once per row.
    monthly = (fact.groupBy(F.last_day(parse_deal_date("date")).alias("month"))
               .agg(F.sum("amount_usd").alias("total_usd")))
    return fill_month_gaps(monthly, "total_usd").orderBy("month")


def outreach_outcomes(outreach: DataFrame) -> DataFrame:
    """Outreach rows per exact outcome text, largest first; null outcomes left out."""
    return (outreach.where(F.col("outcome").isNotNull())
            .groupBy("outcome").agg(F.count(F.lit(1)).alias("count"))
            .orderBy(F.desc("count"), F.asc("outcome")))


def top_firms_by_aum(firms: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` firm rows with the largest AUM, ranked 1..n.

    Ties break on firm_id, name, country and strategy; null AUM sorts last,
    so such rows appear only when fewer than ``n`` rows have an AUM. The
    limit after a sort plans as a top-k (no full sort of the table).
    """
    order = [F.desc_nulls_last("aum_estimate_usd"), F.asc_nulls_last("firm_id"),
             F.asc_nulls_last("name"), F.asc_nulls_last("hq_country"),
             F.asc_nulls_last("strategy")]
    top = firms.select(*schemas.DIM_FIRM.fieldNames()).orderBy(*order).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", *schemas.DIM_FIRM.fieldNames()).orderBy("rank")


def dashboard_panels(firms: DataFrame, sectors: DataFrame, deals: DataFrame, outreach: DataFrame) -> DataFrame:
    """The four dashboard panels in one table, one row per ``position`` with a ``label`` and a ``value``.

    Largest firms come by rank, months in order, sectors and outcomes by count
    and then by label. Positions are numbered over each panel's finished rows,
    not over its deals or contacts.
    """
    def panel(name: str, rows: DataFrame, label: str, value: str, *order) -> DataFrame:
        return rows.select(
            F.lit(name).alias("panel"), F.row_number().over(Window.orderBy(*order)).cast("long").alias("position"),
            F.col(label).cast("string").alias("label"), F.col(value).cast(schemas.TOTAL_MONEY).alias("value"))

    return panel("top_firms_by_aum", top_firms_by_aum(firms), "name", "aum_estimate_usd", "rank") \
        .union(panel("deal_count_by_sector", deal_count_by_sector(deals, sectors), "sector", "deal_count",
                     F.desc("deal_count"), F.asc_nulls_last("sector"))) \
        .union(panel("monthly_volume", monthly_volume(deals), "month", "total_usd", "month")) \
        .union(panel("outreach_outcomes", outreach_outcomes(outreach), "outcome", "count", F.desc("count"), "outcome"))


def monthly_volume_growth(monthly: DataFrame) -> DataFrame:
    """Month-over-month change on the gap-filled monthly series.

    The series has one row per calendar month of the dated span, so its
    single ordered window is bounded by the calendar, not by the data.
    """
    prev = F.lag("total_usd").over(Window.orderBy("month"))
    with_prev = monthly.select("month", "total_usd", prev.alias("prev_total_usd"))
    growth = F.when(F.col("prev_total_usd").isNull() | (F.col("prev_total_usd") == 0), F.lit(None)) \
        .otherwise(F.lit(100.0) * (F.col("total_usd") - F.col("prev_total_usd")).cast("double")
                   / F.abs(F.col("prev_total_usd")).cast("double"))
    return with_prev.withColumn("growth_pct", growth)


# Reference SQL (DuckDB, over the delivered tables) used to test the jobs above.

DEAL_COUNT_BY_SECTOR_SQL = CLEAN_CTES + ", " + FACT_CTE + """
SELECT s.sector, count(*) AS deal_count
FROM fact f LEFT JOIN sectors s ON f.sector_id IS NOT DISTINCT FROM s.sector_id
GROUP BY s.sector"""

_MONTHLY_CTE = ", " + FACT_CTE + """,
dated AS (SELECT *, """ + deal_date_sql("date") + """ AS deal_date FROM fact),
monthly AS (
  SELECT last_day(deal_date) AS month, sum(amount_usd) AS total
  FROM dated WHERE deal_date IS NOT NULL GROUP BY 1),
spine AS (
  SELECT last_day(CAST(m AS DATE)) AS month
  FROM (SELECT unnest(generate_series(date_trunc('month', min(month)),
                                      date_trunc('month', max(month)),
                                      INTERVAL 1 MONTH)) AS m FROM monthly)),
filled AS (
  SELECT s.month, CAST(coalesce(m.total, 0) AS DECIMAL(38,2)) AS total_usd
  FROM spine s LEFT JOIN monthly m ON s.month = m.month)"""

MONTHLY_VOLUME_SQL = CLEAN_CTES + _MONTHLY_CTE + """
SELECT month, total_usd FROM filled"""

MONTHLY_VOLUME_GROWTH_SQL = CLEAN_CTES + _MONTHLY_CTE + """
SELECT month, total_usd, prev AS prev_total_usd,
       CASE WHEN prev IS NULL OR prev = 0 THEN NULL
            ELSE 100.0 * CAST(total_usd - prev AS DOUBLE) / CAST(abs(prev) AS DOUBLE) END AS growth_pct
FROM (SELECT *, lag(total_usd) OVER (ORDER BY month) AS prev FROM filled)"""

OUTREACH_OUTCOMES_SQL = CLEAN_CTES + """
SELECT outcome, count(*) AS count FROM outreach WHERE outcome IS NOT NULL GROUP BY outcome"""

TOP_FIRMS_BY_AUM_SQL = CLEAN_CTES + """
SELECT CAST(row_number() OVER (ORDER BY aum_estimate_usd DESC NULLS LAST, firm_id NULLS LAST,
            name NULLS LAST, hq_country NULLS LAST, strategy NULLS LAST) AS INTEGER) AS rank,
       firm_id, name, hq_country, strategy, aum_estimate_usd
FROM firms
ORDER BY aum_estimate_usd DESC NULLS LAST, firm_id NULLS LAST, name NULLS LAST,
         hq_country NULLS LAST, strategy NULLS LAST
LIMIT 10"""
