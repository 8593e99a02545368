"""Analytics over current deals: volumes, firm and fund summaries, outliers.

Every group-by aggregates partial-then-final; order-dependent results
(running totals, medians) use :func:`~dealstar.operators.ordered.ordered_scan`
so a hot firm or sector is split over many tasks.
"""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dealstar import schemas
from dealstar.functions.dates import parse_deal_date, trim_text
from dealstar.functions.sql_text import (
    CLEAN_CTES, CURRENT_DEALS_CTE, FIRST_REGION_CTE, KNOWN_SECTOR_CTE, deal_date_sql)
from dealstar.functions.text import normalised
from dealstar.operators.analytics import fill_month_gaps
from dealstar.operators.current import lookup_region, lookup_sector, with_deal_date
from dealstar.operators.joins import keyed_join
from dealstar.operators.ordered import exact_group_median, ordered_scan
from dealstar.session import cut_lineage


def _total(col: str = "amount_usd"):
    """Exact decimal sum, nulls ignored, 0 when every value is null."""
    return F.coalesce(F.sum(col), F.lit(0)).cast(schemas.TOTAL_MONEY)


def deal_volume_by_sector_month(current: DataFrame, sectors: DataFrame) -> DataFrame:
    labelled = lookup_sector(current.select("sector", "subsector", "date", "amount_usd"), sectors)
    return (labelled.groupBy("sector", F.last_day(parse_deal_date("date")).alias("month"))
            .agg(F.count(F.lit(1)).alias("deals"), _total().alias("total_usd"))
            .where(F.col("month").isNotNull()))


def deal_volume_by_region_year(current: DataFrame, countries: DataFrame) -> DataFrame:
    regioned = lookup_region(current.select("country", "date", "amount_usd"), countries, "region")
    return (regioned.groupBy("region", F.year(parse_deal_date("date")).cast("int").alias("year"))
            .agg(F.count(F.lit(1)).alias("deals"), _total().alias("total_usd"))
            .where(F.col("year").isNotNull()))


def firm_deal_summary(current: DataFrame) -> DataFrame:
    dated = with_deal_date(current.select("firm_id", "fund_id", "date", "amount_usd")) \
        .where(F.col("firm_id").isNotNull())
    return dated.groupBy("firm_id").agg(
        F.count(F.lit(1)).alias("deals"), _total().alias("total_usd"),
        F.count_distinct("fund_id").alias("funds"),
        F.min("deal_date").alias("first_deal_date"), F.max("deal_date").alias("last_deal_date"))


def fund_deployment(funds: DataFrame, current: DataFrame) -> DataFrame:
    """Per fund: largest target, current deals, deployed volume and ratio."""
    targets = (funds.where(F.col("fund_id").isNotNull()).groupBy("fund_id")
               .agg(F.max("target_size_usd").alias("target_size_usd")))
    deployed = (current.where(F.col("fund_id").isNotNull()).groupBy(F.col("fund_id").alias("_d_fund"))
                .agg(F.count(F.lit(1)).alias("deals"), F.sum("amount_usd").alias("_deployed")))
    joined = targets.join(deployed, targets["fund_id"] == deployed["_d_fund"], "left")
    deployed_usd = F.coalesce(F.col("_deployed"), F.lit(0)).cast(schemas.TOTAL_MONEY)
    ratio = F.when(F.col("target_size_usd").isNull() | (F.col("target_size_usd") == 0), F.lit(None)) \
        .otherwise(deployed_usd.cast("double") / F.col("target_size_usd").cast("double"))
    return joined.select("fund_id", "target_size_usd",
                         F.coalesce(F.col("deals"), F.lit(0)).cast("long").alias("deals"),
                         deployed_usd.alias("deployed_usd"), ratio.alias("deployment_ratio"))


def vintage_summary(funds: DataFrame) -> DataFrame:
    per_fund = (funds.where(F.col("fund_id").isNotNull())
                .groupBy("vintage_year", "fund_type", "fund_id")
                .agg(F.max("target_size_usd").alias("_target")))
    return per_fund.groupBy("vintage_year", "fund_type").agg(
        F.count(F.lit(1)).alias("funds"), _total("_target").alias("target_usd"))


def aum_rank_in_country(firms: DataFrame) -> DataFrame:
    """Rank of each firm row's AUM within its country (ties share a rank).

    Rows are first counted per (country, AUM) value; ranks come from a
    running count over those values (an ordered scan that splits a large
    country across tasks), then join back to the rows.
    """
    rows = firms.where(F.col("aum_estimate_usd").isNotNull()) \
        .select("firm_id", "hq_country", "aum_estimate_usd")
    values = rows.groupBy(F.col("hq_country").alias("_c"), F.col("aum_estimate_usd").alias("_a")) \
        .agg(F.count(F.lit(1)).alias("_n"))
    # Rows with a larger AUM = running count over the country's values in
    # descending order, excluding this value's own rows.
    scanned = ordered_scan(values, ["_c"], [F.desc("_a")], sum_col="_n")
    ranks = scanned.select("_c", "_a", (F.col("_running_sum") - F.col("_n") + 1)
                           .cast("long").alias("country_rank"))
    joined = keyed_join(rows, ranks, [("hq_country", "_c"), ("aum_estimate_usd", "_a")],
                        how="inner", null_safe=True)
    return joined.select("firm_id", "hq_country", "aum_estimate_usd", "country_rank")


def firm_cumulative_volume(current: DataFrame) -> DataFrame:
    """Running total of each firm's volume in (deal_date, tx_id) order."""
    dated = with_deal_date(current.select("firm_id", "tx_id", "date", "amount_usd")) \
        .where(F.col("firm_id").isNotNull() & F.col("deal_date").isNotNull())
    scanned = ordered_scan(dated, ["firm_id"], ["deal_date", "tx_id"], sum_col="amount_usd")
    return scanned.select("firm_id", "tx_id", "deal_date", "amount_usd",
                          F.col("_running_sum").cast(schemas.TOTAL_MONEY).alias("cumulative_usd"))


def sector_concentration(current: DataFrame, sectors: DataFrame) -> DataFrame:
    """Per sector: firm count, total, Herfindahl index and the top firm's share."""
    deals = lookup_sector(current.select("sector", "subsector", "firm_id", "amount_usd"), sectors) \
        .where(F.col("sector").isNotNull() & F.col("firm_id").isNotNull() & (F.col("amount_usd") > 0))
    per_firm = deals.groupBy("sector", "firm_id").agg(F.sum("amount_usd").alias("_v"))
    per_sector = per_firm.groupBy("sector").agg(
        F.count(F.lit(1)).alias("firms"),
        F.sum("_v").cast(schemas.TOTAL_MONEY).alias("total_usd"),
        F.sum(F.col("_v").cast("double") * F.col("_v").cast("double")).alias("_sq"),
        F.max("_v").alias("_top_v"))
    # The top firm: largest volume, ties to the smallest firm_id.
    top = per_firm.groupBy(F.col("sector").alias("_t_sector")).agg(
        F.min_by("firm_id", F.struct(F.lit(0) - F.col("_v"), F.col("firm_id"))).alias("top_firm_id"))
    joined = per_sector.join(top, per_sector["sector"] == top["_t_sector"], "inner")
    total = F.col("total_usd").cast("double")
    return joined.select("sector", "firms", "total_usd",
                         (F.col("_sq") / (total * total)).alias("hhi"), "top_firm_id",
                         (F.col("_top_v").cast("double") / total).alias("top_share"))


def rolling_sector_volume(current: DataFrame, sectors: DataFrame) -> DataFrame:
    """Trailing twelve-month volume per sector, every month from first to last."""
    monthly = deal_volume_by_sector_month(current, sectors).select("sector", "month", "total_usd")
    filled = fill_month_gaps(monthly, "total_usd", ("sector",))
    trailing = Window.partitionBy("sector").orderBy("month").rowsBetween(-11, Window.currentRow)
    return filled.withColumn("rolling_12m_usd", F.sum("total_usd").over(trailing)
                             .cast(schemas.TOTAL_MONEY))


def confidence_weighted_volume(current: DataFrame) -> DataFrame:
    dated = current.select("date", "amount_usd", "confidence_score") \
        .where(F.col("amount_usd").isNotNull())
    score = F.col("confidence_score")
    scored = score.isNotNull() & ~F.isnan(score) & (score >= 0) & (score <= 1)
    return dated.groupBy(F.year(parse_deal_date("date")).cast("int").alias("year")).agg(
        F.count(F.lit(1)).alias("deals"), _total().alias("total_usd"),
        F.count_if(scored).alias("scored_deals"),
        F.coalesce(F.sum(F.when(scored, F.col("amount_usd").cast("double") * score)), F.lit(0.0))
        .alias("weighted_usd")).where(F.col("year").isNotNull())


def implied_fx_rates(current: DataFrame) -> DataFrame:
    usable = current.where(F.col("currency").isNotNull() & (F.col("amount_original") > 0)
                           & (F.col("amount_usd") > 0))
    cur = F.upper(trim_text(F.col("currency")))
    return usable.groupBy(cur.alias("currency"), F.last_day(parse_deal_date("date")).alias("month")).agg(
        F.count(F.lit(1)).alias("deals"),
        (F.sum("amount_usd").cast("double") / F.sum("amount_original").cast("double"))
        .alias("implied_rate")).where(F.col("month").isNotNull())


def top_sectors_by_region(current: DataFrame, countries: DataFrame, sectors: DataFrame,
                          n: int = 3) -> DataFrame:
    deals = lookup_region(lookup_sector(current.select("country", "sector", "subsector", "amount_usd"),
                                        sectors), countries, "region")
    totals = (deals.where(F.col("region").isNotNull() & F.col("sector").isNotNull())
              .groupBy("region", "sector").agg(_total().alias("total_usd")))
    ranked = totals.withColumn("rank", F.row_number().over(
        Window.partitionBy("region").orderBy(F.desc("total_usd"), F.asc("sector"))).cast("int"))
    return ranked.where(F.col("rank") <= n).select("region", "rank", "sector", "total_usd")


def deal_region_conflicts(current: DataFrame, countries: DataFrame) -> DataFrame:
    deals = lookup_region(current.select("country", "region"), countries, "lookup_region")
    conflicts = deals.where(F.col("region").isNotNull() & F.col("lookup_region").isNotNull()
                            & (F.col("region") != F.col("lookup_region")))
    return conflicts.groupBy("country", F.col("region").alias("reported_region"), "lookup_region") \
        .agg(F.count(F.lit(1)).alias("deals"))


def deal_fund_firm_mismatch(current: DataFrame, funds: DataFrame) -> DataFrame:
    """Deals whose fund is managed (per the fund feed) by none of the deal's firm."""
    managers = (funds.where(F.col("fund_id").isNotNull() & F.col("firm_id").isNotNull())
                .select("fund_id", "firm_id").distinct())
    fund_firms = managers.groupBy(F.col("fund_id").alias("_m_fund")).agg(
        F.sort_array(F.collect_list("firm_id")).alias("fund_firm_ids"))
    deals = current.where(F.col("fund_id").isNotNull() & F.col("firm_id").isNotNull()) \
        .select("tx_id", "fund_id", "firm_id")
    joined = keyed_join(deals, fund_firms, [("fund_id", "_m_fund")], how="inner")
    return (joined.where(~F.array_contains("fund_firm_ids", F.col("firm_id")))
            .select("tx_id", "fund_id", "firm_id", "fund_firm_ids"))


def strategy_shares(current: DataFrame, sectors: DataFrame) -> DataFrame:
    """Share of each firm's volume per known sector and stage.

    Only deals with a positive amount count. The window that adds up a firm
    runs over its sector and stage totals, not over its deals.
    """
    counted = current.where(F.col("firm_id").isNotNull() & (F.col("amount_usd") > 0)) \
        .select("firm_id", "sector", "subsector", "stage", "amount_usd")
    mix = lookup_sector(counted, sectors).groupBy("firm_id", "sector", "stage").agg(_total().alias("total_usd"))
    whole = F.sum("total_usd").over(Window.partitionBy("firm_id"))
    return mix.withColumn("share", F.col("total_usd").cast("double") / whole.cast("double"))


def firm_strategy_mix(current: DataFrame, firms: DataFrame, sectors: DataFrame) -> DataFrame:
    """:func:`strategy_shares` beside the strategies that each firm's rows state."""
    stated = firms.where(F.col("firm_id").isNotNull() & F.col("strategy").isNotNull()) \
        .groupBy(F.col("firm_id").alias("_firm")).agg(F.array_sort(F.collect_set("strategy")).alias("strategies"))
    return strategy_shares(current, sectors).join(stated, F.col("firm_id") == F.col("_firm"), "left").select(
        "firm_id", "sector", "stage", F.coalesce("strategies", F.array().cast("array<string>")).alias("strategies"),
        "total_usd", "share")


def duplicate_deal_reports(current: DataFrame, max_days: int = 7, max_gap: float = 0.05) -> DataFrame:
    """Pairs of deals under different ids that look like one deal reported twice.

    Both name the same firm and, as normalised text, sector and country. Their
    dates lie at most ``max_days`` apart, and their positive amounts differ by
    at most ``max_gap`` (below 1) of the larger one, bounds included.

    Deals meet in cells of date and logarithmic amount, twice as wide as the
    allowed differences. The later deal of a pair looks in every cell that its
    differences reach, so a busy firm's deals are not all compared. Both sides
    read the same stored deals, whose dates and texts are worked out once.
    """
    width = max(-math.log(1 - max_gap), 1e-6) * (1 + 1e-6)
    reported = cut_lineage(current.where(
        F.col("firm_id").isNotNull() & F.col("sector").isNotNull() & F.col("country").isNotNull() & (F.col("amount_usd") > 0)).select(
        F.struct("tx_id", parse_deal_date("date").alias("deal_date"), F.col("amount_usd").alias("amount")).alias("deal"), "firm_id",
        normalised(F.col("sector")).alias("sector"), normalised(F.col("country")).alias("country")))
    deals = reported.where(F.col("deal.deal_date").isNotNull())
    day, size = F.unix_date("deal.deal_date"), F.log(F.col("deal.amount").cast("double")) / width

    def days(number):
        return F.floor(number / (2 * (max_days + 1)))

    def sizes(number):
        return F.floor(number / 2)

    # The hash comes first, so that sorting seldom has to compare the texts.
    cell = ["cell", "firm_id", "sector", "country", "days", "size"]
    hashed = F.xxhash64(*cell[1:])
    earlier = deals.select(F.col("deal").alias("a"), *cell[1:4], days(day).alias("days"), sizes(size).alias("size")).withColumn("cell", hashed)
    later = deals.withColumn("size", F.explode(F.sequence(sizes(size - 1), sizes(size + 1)))) \
        .withColumn("days", F.explode(F.sequence(days(day - max_days), days(day)))) \
        .select(F.col("deal").alias("b"), *cell[1:]).withColumn("cell", hashed)
    in_order = (F.col("a.deal_date") < F.col("b.deal_date")) \
        | ((F.col("a.deal_date") == F.col("b.deal_date")) & (F.col("a.tx_id") < F.col("b.tx_id")))
    apart = F.datediff("b.deal_date", "a.deal_date")
    difference, larger = F.abs(F.col("a.amount") - F.col("b.amount")), F.greatest("a.amount", "b.amount")
    return earlier.join(later, cell).where(
        in_order & (apart <= max_days) & (difference <= larger * F.lit(Decimal(str(max_gap))))).select(
        F.least("a.tx_id", "b.tx_id").alias("tx_id_a"), F.greatest("a.tx_id", "b.tx_id").alias("tx_id_b"), "firm_id",
        apart.alias("days_apart"), (difference.cast("double") / larger.cast("double")).alias("amount_gap"))


def deal_reporting_triangle(deals: DataFrame) -> DataFrame:
    """Deals and volume of each month as known after 0, 1, 2 and more months, up to the last landing month.

    A version counts from the month it lands in until the month in which a
    later one does. So it adds to one cell of its deal month and is taken from
    a later one, and running sums over those changes give every cell.
    """
    def month_number(day):
        return F.year(day) * 12 + F.month(day) - 1

    landed = with_deal_date(deals.where(F.col("tx_id").isNotNull()).select("tx_id", "date", "received_at", "amount_usd")) \
        .select("tx_id", month_number("deal_date").alias("month"), month_number("received_at").alias("landing"),
                "received_at", "amount_usd")
    known = landed.groupBy("tx_id", "landing").agg(F.max_by(F.struct("month", "amount_usd"), "received_at").alias("deal"))
    until = F.lead("landing").over(Window.partitionBy("tx_id").orderBy("landing"))
    spans = known.withColumn("until", until).select("deal.*", "landing", "until") \
        .where("month is not null and (until is null or until > month)")
    usd = F.coalesce("amount_usd", F.lit(0)).cast(schemas.TOTAL_MONEY)
    changes = spans.select("month", F.greatest(F.lit(0), F.col("landing") - F.col("month")).alias("months_after"),
                           F.lit(1).alias("deals"), usd.alias("usd")) \
        .union(spans.where("until is not null").select("month", F.col("until") - F.col("month"), F.lit(-1), -usd))
    months = landed.groupBy("month").agg(F.max("landing").alias("landing"))
    last = months.agg(F.max("landing").alias("last"))  # one row
    cells = months.where("month is not null").crossJoin(F.broadcast(last)).where("month <= last").select(
        "month", F.explode(F.sequence(F.lit(0), F.col("last") - F.col("month"))).alias("months_after"),
        F.lit(0).alias("deals"), F.lit(0).cast(schemas.TOTAL_MONEY).alias("usd"), F.lit(True).alias("cell"))
    summed = changes.withColumn("cell", F.lit(False)).union(cells).groupBy("month", "months_after").agg(
        F.sum("deals").alias("deals"), F.sum("usd").alias("usd"), F.max("cell").alias("cell"))
    so_far = Window.partitionBy("month").orderBy("months_after")
    first_day = F.make_date(F.floor(F.col("month") / 12).cast("int"), F.col("month") % 12 + 1, F.lit(1))
    return summed.select(F.last_day(first_day).alias("month"), "months_after", F.sum("deals").over(so_far).alias("deals"),
                         F.sum("usd").over(so_far).cast(schemas.TOTAL_MONEY).alias("total_usd"), "cell") \
        .where("cell").drop("cell")


def deal_amount_outliers(current: DataFrame, threshold: float = 3.5) -> DataFrame:
    """Deals whose log10 amount lies more than ``threshold`` robust deviations
    (1.4826 x MAD) from their sector's median; exact medians, split by task."""
    x = current.where(F.col("amount_usd") > 0).select(
        "tx_id", "sector", "amount_usd", F.log10(F.col("amount_usd").cast("double")).alias("_x"))
    x = cut_lineage(x)  # read by both medians and the join
    medians = exact_group_median(x, ["sector"], "_x", "_m").withColumnRenamed("sector", "_g")
    with_m = keyed_join(x, medians, [("sector", "_g")], how="inner", null_safe=True).drop("_g")
    dev = with_m.withColumn("_dev", F.abs(F.col("_x") - F.col("_m")))
    mads = exact_group_median(dev, ["sector"], "_dev", "_mad").withColumnRenamed("sector", "_g")
    scored = keyed_join(dev, mads, [("sector", "_g")], how="inner", null_safe=True)
    score = F.when(F.col("_mad") == 0, F.lit(None)).otherwise(
        (F.col("_x") - F.col("_m")) / (F.lit(1.4826) * F.col("_mad")))
    return (scored.withColumn("score", score).where(F.abs(F.col("score")) > threshold)
            .select("tx_id", "sector", "amount_usd", "score"))


# Reference SQL (DuckDB, over the delivered tables) used to test the jobs above.

_CUR = CLEAN_CTES + ", " + CURRENT_DEALS_CTE
_DATED = _CUR + ", dated AS (SELECT *, " + deal_date_sql("date") + " AS deal_date FROM current)"

DEAL_VOLUME_BY_SECTOR_MONTH_SQL = _CUR + ", " + KNOWN_SECTOR_CTE + """
SELECT known_sector AS sector, last_day(deal_date) AS month, count(*) AS deals,
       CAST(coalesce(sum(amount_usd), 0) AS DECIMAL(38,2)) AS total_usd
FROM (SELECT *, """ + deal_date_sql("date") + """ AS deal_date FROM cur_sector)
WHERE deal_date IS NOT NULL GROUP BY 1, 2"""

DEAL_VOLUME_BY_REGION_YEAR_SQL = _DATED + ", " + FIRST_REGION_CTE + """
SELECT r.lookup_region AS region, CAST(year(d.deal_date) AS INTEGER) AS year, count(*) AS deals,
       CAST(coalesce(sum(d.amount_usd), 0) AS DECIMAL(38,2)) AS total_usd
FROM dated d LEFT JOIN first_region r ON d.country IS NOT DISTINCT FROM r.lc
WHERE d.deal_date IS NOT NULL GROUP BY 1, 2"""

FIRM_DEAL_SUMMARY_SQL = _DATED + """
SELECT firm_id, count(*) AS deals, CAST(coalesce(sum(amount_usd), 0) AS DECIMAL(38,2)) AS total_usd,
       count(DISTINCT fund_id) AS funds, min(deal_date) AS first_deal_date, max(deal_date) AS last_deal_date
FROM dated WHERE firm_id IS NOT NULL GROUP BY firm_id"""

FUND_DEPLOYMENT_SQL = _CUR + """,
t AS (SELECT fund_id, max(target_size_usd) AS target_size_usd FROM funds WHERE fund_id IS NOT NULL GROUP BY fund_id),
d AS (SELECT fund_id, count(*) AS deals, sum(amount_usd) AS dep FROM current GROUP BY fund_id)
SELECT t.fund_id, t.target_size_usd, coalesce(d.deals, 0) AS deals,
       CAST(coalesce(d.dep, 0) AS DECIMAL(38,2)) AS deployed_usd,
       CASE WHEN t.target_size_usd IS NULL OR t.target_size_usd = 0 THEN NULL
            ELSE CAST(coalesce(d.dep, 0) AS DOUBLE) / CAST(t.target_size_usd AS DOUBLE) END AS deployment_ratio
FROM t LEFT JOIN d ON t.fund_id = d.fund_id"""

VINTAGE_SUMMARY_SQL = CLEAN_CTES + """,
pf AS (SELECT vintage_year, fund_type, fund_id, max(target_size_usd) AS tgt FROM funds
       WHERE fund_id IS NOT NULL GROUP BY ALL)
SELECT vintage_year, fund_type, count(*) AS funds, CAST(coalesce(sum(tgt), 0) AS DECIMAL(38,2)) AS target_usd
FROM pf GROUP BY vintage_year, fund_type"""

AUM_RANK_IN_COUNTRY_SQL = CLEAN_CTES + """
SELECT firm_id, hq_country, aum_estimate_usd,
       rank() OVER (PARTITION BY hq_country ORDER BY aum_estimate_usd DESC) AS country_rank
FROM firms WHERE aum_estimate_usd IS NOT NULL"""

FIRM_CUMULATIVE_VOLUME_SQL = _DATED + """
SELECT firm_id, tx_id, deal_date, amount_usd,
       CAST(sum(coalesce(amount_usd, 0)) OVER (PARTITION BY firm_id ORDER BY deal_date, tx_id
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,2)) AS cumulative_usd
FROM dated WHERE firm_id IS NOT NULL AND deal_date IS NOT NULL"""

SECTOR_CONCENTRATION_SQL = _CUR + ", " + KNOWN_SECTOR_CTE + """,
pf AS (SELECT known_sector AS sector, firm_id, sum(amount_usd) AS v FROM cur_sector
       WHERE known_sector IS NOT NULL AND firm_id IS NOT NULL AND amount_usd > 0 GROUP BY 1, 2)
SELECT sector, count(*) AS firms, CAST(sum(v) AS DECIMAL(38,2)) AS total_usd,
       sum(CAST(v AS DOUBLE) * CAST(v AS DOUBLE)) / (CAST(sum(v) AS DOUBLE) * CAST(sum(v) AS DOUBLE)) AS hhi,
       arg_min(firm_id, (-v, firm_id)) AS top_firm_id,
       CAST(max(v) AS DOUBLE) / CAST(sum(v) AS DOUBLE) AS top_share
FROM pf GROUP BY sector"""

ROLLING_SECTOR_VOLUME_SQL = _CUR + ", " + KNOWN_SECTOR_CTE + """,
m AS (SELECT known_sector AS sector, last_day(deal_date) AS month, sum(amount_usd) AS total
      FROM (SELECT *, """ + deal_date_sql("date") + """ AS deal_date FROM cur_sector)
      WHERE deal_date IS NOT NULL GROUP BY 1, 2),
b AS (SELECT sector, min(month) AS lo, max(month) AS hi FROM m GROUP BY sector),
spine AS (SELECT sector, last_day(CAST(unnest(generate_series(date_trunc('month', lo), date_trunc('month', hi),
                 INTERVAL 1 MONTH)) AS DATE)) AS month FROM b),
f AS (SELECT s.sector, s.month, CAST(coalesce(m.total, 0) AS DECIMAL(38,2)) AS total_usd
      FROM spine s LEFT JOIN m ON s.sector IS NOT DISTINCT FROM m.sector AND s.month = m.month)
SELECT sector, month, total_usd,
       CAST(sum(total_usd) OVER (PARTITION BY sector ORDER BY month ROWS BETWEEN 11 PRECEDING AND CURRENT ROW)
            AS DECIMAL(38,2)) AS rolling_12m_usd
FROM f"""

CONFIDENCE_WEIGHTED_VOLUME_SQL = _DATED + """
SELECT CAST(year(deal_date) AS INTEGER) AS year, count(*) AS deals,
       CAST(sum(amount_usd) AS DECIMAL(38,2)) AS total_usd,
       count(*) FILTER (WHERE confidence_score BETWEEN 0 AND 1) AS scored_deals,
       coalesce(sum(CAST(amount_usd AS DOUBLE) * confidence_score)
                FILTER (WHERE confidence_score BETWEEN 0 AND 1), 0) AS weighted_usd
FROM dated WHERE deal_date IS NOT NULL AND amount_usd IS NOT NULL GROUP BY 1"""

IMPLIED_FX_RATES_SQL = _DATED + """
SELECT upper(trim(currency)) AS currency, last_day(deal_date) AS month, count(*) AS deals,
       CAST(sum(amount_usd) AS DOUBLE) / CAST(sum(amount_original) AS DOUBLE) AS implied_rate
FROM dated WHERE deal_date IS NOT NULL AND currency IS NOT NULL AND amount_original > 0 AND amount_usd > 0
GROUP BY 1, 2"""

TOP_SECTORS_BY_REGION_SQL = _CUR + ", " + KNOWN_SECTOR_CTE + ", " + FIRST_REGION_CTE + """,
t AS (SELECT r.lookup_region AS region, c.known_sector AS sector,
             CAST(coalesce(sum(c.amount_usd), 0) AS DECIMAL(38,2)) AS total_usd
      FROM cur_sector c LEFT JOIN first_region r ON c.country IS NOT DISTINCT FROM r.lc
      WHERE r.lookup_region IS NOT NULL AND c.known_sector IS NOT NULL GROUP BY 1, 2)
SELECT region, rank, sector, total_usd FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY region ORDER BY total_usd DESC, sector) AS INTEGER) AS rank
  FROM t) WHERE rank <= 3"""

DEAL_REGION_CONFLICTS_SQL = _CUR + ", " + FIRST_REGION_CTE + """
SELECT c.country, c.region AS reported_region, r.lookup_region, count(*) AS deals
FROM current c LEFT JOIN first_region r ON c.country IS NOT DISTINCT FROM r.lc
WHERE c.region IS NOT NULL AND r.lookup_region IS NOT NULL AND c.region <> r.lookup_region
GROUP BY 1, 2, 3"""

DEAL_FUND_FIRM_MISMATCH_SQL = _CUR + """,
m AS (SELECT fund_id, list_sort(list(DISTINCT firm_id)) AS fund_firm_ids FROM funds
      WHERE fund_id IS NOT NULL AND firm_id IS NOT NULL GROUP BY fund_id)
SELECT c.tx_id, c.fund_id, c.firm_id, m.fund_firm_ids
FROM current c JOIN m ON c.fund_id = m.fund_id
WHERE c.firm_id IS NOT NULL AND NOT list_contains(m.fund_firm_ids, c.firm_id)"""

DEAL_AMOUNT_OUTLIERS_SQL = _CUR + """,
x AS (SELECT tx_id, sector, amount_usd, log10(CAST(amount_usd AS DOUBLE)) AS x FROM current WHERE amount_usd > 0),
m AS (SELECT sector, median(x) AS m FROM x GROUP BY sector),
xm AS (SELECT x.*, m.m, abs(x.x - m.m) AS dev FROM x JOIN m ON x.sector IS NOT DISTINCT FROM m.sector),
mad AS (SELECT sector, median(dev) AS mad FROM xm GROUP BY sector)
SELECT tx_id, sector, amount_usd, score FROM (
  SELECT xm.tx_id, xm.sector, xm.amount_usd,
         CASE WHEN mad.mad = 0 THEN NULL ELSE (xm.x - xm.m) / (1.4826 * mad.mad) END AS score
  FROM xm JOIN mad ON xm.sector IS NOT DISTINCT FROM mad.sector) WHERE abs(score) > 3.5"""


def usd_reconversion(current: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Recompute USD amounts at one consistent rate per currency and month.

    The rate is the median (sketched) of the sources' own per-deal rates
    amount_usd / amount_original for that currency and deal month, which
    ignores the odd mis-converted deal; months without a usable rate fall
    back to the currency's overall median; USD converts at 1. Returns each
    current deal with a currency and a positive original amount, its
    recomputed amount and its deviation from the reported one.
    """
    cur = F.upper(trim_text(F.col("currency")))
    deals = with_deal_date(current.where(F.col("currency").isNotNull() & (F.col("amount_original") > 0))
                           .select("tx_id", "currency", "date", "amount_original", "amount_usd")) \
        .withColumn("currency", cur).withColumn("month", F.last_day("deal_date"))
    deals = cut_lineage(deals)  # read by both rates and the joins
    usable = deals.where(F.col("amount_usd") > 0).withColumn(
        "_rate", F.col("amount_usd").cast("double") / F.col("amount_original").cast("double"))
    monthly = usable.where(F.col("month").isNotNull()).groupBy(
        F.col("currency").alias("_mc"), F.col("month").alias("_mm")).agg(
        F.percentile_approx("_rate", 0.5, accuracy).alias("_month_rate"))
    overall = usable.groupBy(F.col("currency").alias("_oc")).agg(
        F.percentile_approx("_rate", 0.5, accuracy).alias("_overall_rate"))
    # Few currencies hold most deals, so the rates go to the deals wherever they are small enough.
    joined = keyed_join(keyed_join(deals, monthly, [("currency", "_mc"), ("month", "_mm")], how="left"),
                        overall, [("currency", "_oc")], how="left")
    rate = F.when(F.col("currency") == "USD", F.lit(1.0)) \
        .otherwise(F.coalesce("_month_rate", "_overall_rate"))
    recomputed = (F.col("amount_original").cast("double") * rate).cast(schemas.MONEY)
    deviation = F.when(recomputed > 0, F.lit(100.0) * (F.col("amount_usd").cast("double")
                                                        - recomputed.cast("double")) / recomputed.cast("double"))
    return joined.select("tx_id", "currency", "month", "amount_original", "amount_usd",
                         rate.alias("fx_rate"), recomputed.alias("amount_usd_reconverted"),
                         deviation.alias("deviation_pct"))


def deal_source_reliability(deals: DataFrame) -> DataFrame:
    """How often each reporting source's deal rows are later corrected, and by how much.

    Versions are the distinct (tx_id, received_at) rows with a non-null
    tx_id. Ordered by landing time within each deal, which has few
    versions, every version after the first is a correction of the one before.
    Per source of the *earlier* version: versions, corrected (versions that a
    later one replaced), correction_rate, and mean_abs_change_usd - the mean
    absolute change in amount_usd over its corrections where both amounts are
    known (null when there are none).
    """
    versions = deals.where(F.col("tx_id").isNotNull()) \
        .dropDuplicates(["tx_id", "received_at"]) \
        .select("tx_id", "received_at", "source", "amount_usd",
                F.struct("source", "amount_usd").alias("_v"))
    scanned = versions.withColumn("_prev", F.lag("_v").over(Window.partitionBy("tx_id").orderBy("received_at")))
    corrections = scanned.where(F.col("_prev").isNotNull()).select(
        F.col("_prev.source").alias("source"),
        F.abs(F.col("amount_usd") - F.col("_prev.amount_usd")).alias("_change"))
    per_source = versions.groupBy("source").agg(F.count(F.lit(1)).alias("versions"))
    corrected = corrections.groupBy(F.col("source").alias("_s")).agg(
        F.count(F.lit(1)).alias("corrected"), F.avg(F.col("_change").cast("double")).alias("mean_abs_change_usd"))
    joined = per_source.join(corrected, per_source["source"].eqNullSafe(corrected["_s"]), "left")
    corrected_n = F.coalesce(F.col("corrected"), F.lit(0)).cast("long")
    return joined.select("source", "versions", corrected_n.alias("corrected"),
                         (corrected_n / F.col("versions")).cast("double").alias("correction_rate"),
                         "mean_abs_change_usd")


def fund_vintage_performance(funds: DataFrame, current: DataFrame) -> DataFrame:
    """How much of their target size each vintage and fund type has deployed.

    Builds on :func:`fund_deployment` (one row per fund: largest target,
    current deals and deployed volume), with each fund placed in the
    (vintage_year, fund_type) of its rows - a fund whose rows disagree counts
    in each group it appears in. Per group: funds, funds_with_deals,
    target_usd, deployed_usd and deployment_ratio = deployed / target over
    funds with a positive target (null when there is none).
    """
    per_fund = fund_deployment(funds, current)
    groups = funds.where(F.col("fund_id").isNotNull()).select(
        F.col("fund_id").alias("_f"), "vintage_year", "fund_type").distinct()
    joined = keyed_join(groups, per_fund, [("_f", "fund_id")], how="inner")
    targeted = F.col("target_size_usd") > 0
    out = joined.groupBy("vintage_year", "fund_type").agg(
        F.count(F.lit(1)).alias("funds"),
        F.count_if(F.col("deals") > 0).alias("funds_with_deals"),
        _total("target_size_usd").alias("target_usd"),
        _total("deployed_usd").alias("deployed_usd"),
        F.sum(F.when(targeted, F.col("deployed_usd"))).alias("_dep_t"),
        F.sum(F.when(targeted, F.col("target_size_usd"))).alias("_tgt_t"))
    ratio = F.when(F.col("_tgt_t").isNull(), F.lit(None)).otherwise(
        F.col("_dep_t").cast("double") / F.col("_tgt_t").cast("double"))
    return out.select("vintage_year", "fund_type", "funds", "funds_with_deals", "target_usd",
                      "deployed_usd", ratio.alias("deployment_ratio"))


FIRM_STRATEGY_MIX_SQL = _CUR + ", " + KNOWN_SECTOR_CTE + """,
mix AS (SELECT firm_id, known_sector AS sector, stage, sum(amount_usd) AS total FROM cur_sector
        WHERE firm_id IS NOT NULL AND amount_usd > 0 GROUP BY ALL),
stated AS (SELECT firm_id, list(DISTINCT strategy ORDER BY strategy) AS strategies FROM firms
           WHERE strategy IS NOT NULL GROUP BY firm_id)
SELECT firm_id, sector, stage, coalesce(strategies, []::VARCHAR[]) AS strategies, CAST(total AS DECIMAL(38,2)) AS total_usd,
       CAST(total AS DOUBLE) / CAST(sum(total) OVER (PARTITION BY firm_id) AS DOUBLE) AS share
FROM mix LEFT JOIN stated USING (firm_id)"""

DEAL_REPORTING_TRIANGLE_SQL = CLEAN_CTES + """,
landed AS (SELECT tx_id, received_at, amount_usd, date_trunc('month', received_at) AS landing,
                  date_trunc('month', """ + deal_date_sql("date") + """) AS month FROM deals WHERE tx_id IS NOT NULL),
ends AS (SELECT min(landing) AS first, max(landing) AS last FROM landed),
states AS (SELECT unnest(generate_series(first, last, INTERVAL 1 MONTH)) AS state FROM ends),
known AS (SELECT * FROM (
  SELECT state, month, amount_usd, row_number() OVER (PARTITION BY state, tx_id ORDER BY received_at DESC) AS n
  FROM states JOIN landed ON landing <= state) WHERE n = 1),
cells AS (SELECT month, unnest(generate_series(CAST(month AS TIMESTAMP), last, INTERVAL 1 MONTH)) AS state
          FROM (SELECT DISTINCT month FROM landed), ends WHERE month <= last)
SELECT last_day(c.month) AS month, CAST(date_diff('month', c.month, c.state) AS INTEGER) AS months_after,
       count(k.state) AS deals, CAST(coalesce(sum(amount_usd), 0) AS DECIMAL(38,2)) AS total_usd
FROM cells c LEFT JOIN known k ON k.state = c.state AND k.month = c.month GROUP BY c.month, c.state"""
