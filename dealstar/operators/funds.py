"""Fund lifecycle: the statuses each fund has been reported in."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealstar.functions.dates import trim_text

# Fund lifecycle stages in the order a fund passes through them.
LIFECYCLE = ("Fundraising", "Investing", "Harvesting", "Closed", "Liquidated")


def fund_status_history(funds: DataFrame) -> DataFrame:
    """One row per (fund, reported status), in lifecycle order.

    Feed rows carry no timestamps, so a fund's history is the set of
    statuses it was reported in, ordered by lifecycle stage (case and outer
    spaces ignored; unknown statuses sort after the known stages). Columns:
    fund_id, status, stage_order, rows (feed rows reporting it),
    is_latest_stage (the furthest stage reported) and stages_seen.
    """
    text = trim_text(F.col("status"))
    canonical = F.coalesce(*[F.when(F.lower(text) == s.lower(), F.lit(s)) for s in LIFECYCLE], text)
    order = F.coalesce(*[F.when(F.lower(text) == s.lower(), F.lit(i + 1)) for i, s in enumerate(LIFECYCLE)],
                       F.lit(len(LIFECYCLE) + 1))
    per_status = (funds.where(F.col("fund_id").isNotNull() & F.col("status").isNotNull())
                  .groupBy("fund_id", canonical.alias("status"), order.alias("stage_order"))
                  .agg(F.count(F.lit(1)).alias("rows")))
    per_fund = per_status.groupBy(F.col("fund_id").alias("_f")).agg(
        F.max("stage_order").alias("_last"), F.count(F.lit(1)).alias("stages_seen"))
    joined = per_status.join(per_fund, per_status["fund_id"] == per_fund["_f"])
    return joined.select("fund_id", "status", "stage_order", "rows",
                         (F.col("stage_order") == F.col("_last")).alias("is_latest_stage"),
                         "stages_seen")
