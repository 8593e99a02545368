"""Summaries of deals: a volume cube, mergeable counts of investing firms, and estimates of months still filling up."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dealstar import schemas
from dealstar.functions.dates import parse_deal_date
from dealstar.operators.current import lookup_region, lookup_sector
from dealstar.session import cut_lineage

DIMENSIONS = ("region", "sector", "stage", "year")
#: Base-2 logarithm of a summary's registers: a standard error of 1.6 % in at most a few kilobytes.
SKETCH_SIZE = 12


def deal_volume_cube(current: DataFrame, countries: DataFrame, sectors: DataFrame) -> DataFrame:
    """Deals, volume and distinct firms for each combination of the dimensions, with every subtotal.

    ``grouped_by`` names the dimensions of a row, which tells a null value from
    a subtotal. Deals are summed per firm first, and each firm's sums are brought
    together. They are copied for the 16 groupings where they lie, so only
    finished counts leave a task, and distinct firms are plain counts.
    """
    deals = lookup_region(lookup_sector(current.select("country", "sector", "subsector", "stage", "date", "firm_id", "amount_usd"), sectors),
                          countries, "region").withColumn("year", F.year(parse_deal_date("date")).cast("int"))
    per_firm = deals.groupBy(*DIMENSIONS, "firm_id").agg(F.count(F.lit(1)).alias("_deals"), F.sum("amount_usd").alias("_usd")) \
        .repartition(int(current.sparkSession.conf.get("spark.sql.shuffle.partitions")), "firm_id")  # not merged again, as rows multiply
    kinds = dict(per_firm.dtypes)
    cells = [F.struct(F.lit(",".join(chosen) or "all").alias("grouped_by"),
                      *[(F.col(d) if d in chosen else F.lit(None).cast(kinds[d])).alias(d) for d in DIMENSIONS])
             for size in range(len(DIMENSIONS) + 1) for chosen in combinations(DIMENSIONS, size)]
    grouped = per_firm.select("firm_id", "_deals", "_usd", F.explode(F.array(*cells)).alias("_cell")) \
        .select("firm_id", "_deals", "_usd", "_cell.*").groupBy("firm_id", "grouped_by", *DIMENSIONS) \
        .agg(F.sum("_deals").alias("_deals"), F.sum("_usd").alias("_usd"))
    return grouped.groupBy("grouped_by", *DIMENSIONS).agg(
        F.sum("_deals").alias("deals"), F.coalesce(F.sum("_usd"), F.lit(0)).cast(schemas.TOTAL_MONEY).alias("total_usd"),
        F.count("firm_id").alias("firms"))


def firm_summaries(deals: DataFrame) -> DataFrame:
    """One small summary of the investing firms per ``sector`` and ``month`` (its first day)."""
    return deals.select("sector", F.trunc(parse_deal_date("date"), "month").alias("month"), "firm_id") \
        .where(F.col("month").isNotNull() & F.col("firm_id").isNotNull()) \
        .groupBy("sector", "month").agg(F.hll_sketch_agg("firm_id", SKETCH_SIZE).alias("firms"))


def merged_summaries(*summaries: DataFrame) -> DataFrame:
    """Summaries of several sets of deals as one; deals that are in more than one set change nothing."""
    together = summaries[0]
    for more in summaries[1:]:
        together = together.unionByName(more)
    return together.groupBy("sector", "month").agg(F.hll_union_agg("firms").alias("firms"))


def firms_in_spans(summaries: DataFrame, spans: DataFrame) -> DataFrame:
    """``spans`` (``sector``, ``first_month``, ``last_month``, ...) with ``firms_est``, from summaries alone.

    Spans in which the sector has no summary are left out.
    """
    own = summaries.select(F.col("sector").alias("_sector"), "month", "firms")
    inside = F.col("sector").eqNullSafe(F.col("_sector")) & F.col("month").between(F.col("first_month"), F.col("last_month"))
    return spans.join(own, inside).groupBy(*spans.columns) \
        .agg(F.hll_sketch_estimate(F.hll_union_agg("firms")).cast("double").alias("firms_est"))


def firms_between_years(summaries: DataFrame) -> DataFrame:
    """Estimated distinct firms per sector for each pair of years in which it has deals.

    Months are merged into years first, as every span here is made of whole years.
    """
    yearly = merged_summaries(summaries.withColumn("month", F.trunc("month", "year")))
    years = yearly.select("sector", F.col("month").alias("first_month"))
    ends = yearly.select(F.col("sector").alias("_sector"), F.col("month").alias("last_month"))
    spans = years.join(ends, F.col("sector").eqNullSafe(F.col("_sector")) & (F.col("first_month") <= F.col("last_month"))).drop("_sector")
    return firms_in_spans(yearly, spans).select(
        "sector", F.year("first_month").alias("from_year"), F.year("last_month").alias("to_year"), "firms_est")


def nowcast_monthly_volume(triangle: DataFrame) -> DataFrame:
    """Each month's latest known deals and volume, and what they should grow to once all late reports are in.

    ``triangle`` is that of :func:`~dealstar.operators.deals.deal_reporting_triangle`. A month
    grows, from its age to that of the oldest month, as the earlier months did at the same age.
    """
    triangle = cut_lineage(triangle)
    by_age = Window.partitionBy("month").orderBy("months_after")
    steps = triangle.select("months_after", "deals", "total_usd", F.lead("deals").over(by_age).alias("next_deals"),
                            F.lead("total_usd").over(by_age).alias("next_usd")).where("next_deals is not null")

    def growth(now: str, after: str):
        before, then = F.sum(now).cast("double"), F.sum(after).cast("double")
        return F.when((before > 0) & (then > 0), then / before).otherwise(1.0)

    # One row per month of age, so a single task may multiply them up.
    still_to_come = Window.orderBy(F.desc("months_after")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    factors = steps.groupBy("months_after").agg(growth("deals", "next_deals").alias("_deals"), growth("total_usd", "next_usd").alias("_usd")) \
        .select(F.col("months_after").alias("_age"), F.product("_deals").over(still_to_come).alias("_deals"),
                F.product("_usd").over(still_to_come).alias("_usd"))
    latest = triangle.groupBy("month").agg(F.max(F.struct("months_after", "deals", "total_usd")).alias("last")) \
        .select("month", F.col("last.months_after").cast("int").alias("age"), "last.deals", "last.total_usd")
    return latest.join(factors, F.col("age") == F.col("_age"), "left").select(
        "month", "age", "deals", "total_usd", (F.col("deals") * F.coalesce("_deals", F.lit(1.0))).alias("est_deals"),
        (F.col("total_usd").cast("double") * F.coalesce("_usd", F.lit(1.0))).alias("est_total_usd"))
