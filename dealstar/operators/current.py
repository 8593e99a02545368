"""Current deals: each deal's latest landed version, and ways to maintain it.

A correction lands as a new row with the same ``tx_id`` and a later
``received_at``; rows sharing both are identical copies. The current version
of a deal is its row with the greatest ``received_at``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dealstar import schemas
from dealstar.functions.dates import parse_deal_date
from dealstar.functions.sql_text import CLEAN_CTES, CURRENT_DEALS_CTE
from dealstar.functions.times import ntz_literal
from dealstar.operators.joins import bounded_broadcast


def current_deals(deals: DataFrame) -> DataFrame:
    """One row per non-null ``tx_id``: its latest landed version.

    ``row_number() ... = 1`` plans with a partial per-partition top-1 before
    the shuffle on ``tx_id``, so repeated versions are dropped map-side.
    """
    latest = Window.partitionBy("tx_id").orderBy(F.desc("received_at"))
    return (deals.where(F.col("tx_id").isNotNull())
            .withColumn("_version", F.row_number().over(latest))
            .where(F.col("_version") == 1).drop("_version"))


def lookup_sector(deals: DataFrame, sectors: DataFrame) -> DataFrame:
    """``sector`` kept only when the (sector, subsector) pair is in the lookup.

    Lookup pairs are deduplicated first, so each deal counts once.
    """
    pairs = bounded_broadcast(sectors.select(
        F.col("sector").alias("_l_sector"), F.col("subsector").alias("_l_subsector"))
        .distinct().withColumn("_l_known", F.lit(True)))
    cond = (deals["sector"].eqNullSafe(pairs["_l_sector"])
            & deals["subsector"].eqNullSafe(pairs["_l_subsector"]))
    joined = deals.join(pairs, cond, "left")
    return (joined.withColumn("sector", F.when(F.col("_l_known"), F.col("sector")))
            .drop("_l_sector", "_l_subsector", "_l_known"))


def lookup_region(deals: DataFrame, countries: DataFrame, out_col: str = "lookup_region") -> DataFrame:
    """Region of the first lookup row (smallest ``line_no``) for the deal's country.

    Exact, null-safe match; null when no row matches.
    """
    first_rows = countries.groupBy(F.col("country").alias("_l_country")).agg(
        F.min_by("region", "line_no").alias(out_col))
    first_rows = bounded_broadcast(first_rows)
    joined = deals.join(first_rows, deals["country"].eqNullSafe(first_rows["_l_country"]), "left")
    return joined.drop("_l_country")


def with_deal_date(df: DataFrame, source: str = "date", out_col: str = "deal_date") -> DataFrame:
    return df.withColumn(out_col, parse_deal_date(source))


def state_at(deals: DataFrame, cutoff) -> DataFrame:
    """Current deals as of ``cutoff``: only rows landed at or before it count."""
    return current_deals(deals.where(F.col("received_at") <= ntz_literal(cutoff)))


def snapshot_diff(deals: DataFrame, t1, t2) -> DataFrame:
    """Deals added or changed between landing-time cut-offs ``t1`` < ``t2``.

    ``changed`` means any column other than ``received_at`` differs, nulls
    equal. Each state is a latest-version-per-``tx_id`` pass over the rows
    landed by its cut-off; the two states then join on ``tx_id``.
    """
    cols = [c for c in schemas.DEAL_COLUMNS if c != "received_at"]
    old = state_at(deals, t1)
    new = state_at(deals, t2)
    o = old.select(F.col("tx_id").alias("_o_tx"),
                   F.struct(*[F.col(c) for c in cols]).alias("_o_row"),
                   F.col("amount_usd").alias("old_amount_usd"))
    n = new.select("tx_id", "received_at", F.struct(*[F.col(c) for c in cols]).alias("_n_row"),
                   F.col("amount_usd").alias("new_amount_usd"))
    joined = n.join(o, n["tx_id"] == o["_o_tx"], "left")
    change = (F.when(F.col("_o_tx").isNull(), F.lit("added"))
              .when(~F.col("_n_row").eqNullSafe(F.col("_o_row")), F.lit("changed")))
    return (joined.withColumn("change", change).where(F.col("change").isNotNull())
            .select("tx_id", "change", "received_at", "old_amount_usd", "new_amount_usd"))


def deal_history(deals: DataFrame) -> DataFrame:
    """Every version of each deal with the time span in which it was current.

    A version holds from ``valid_from``, when it landed, until ``valid_to``,
    when the next different one did (null: still current). A row that repeats
    the one before it, copies included, starts no version. Rows with a null
    ``tx_id`` are ignored.
    """
    cols = [c for c in schemas.DEAL_COLUMNS if c != "received_at"]
    by_landing = Window.partitionBy("tx_id").orderBy("received_at")
    content = F.struct(*cols)
    return (deals.where(F.col("tx_id").isNotNull())
            .withColumn("_repeats", content.eqNullSafe(F.lag(content).over(by_landing)))
            .where(~F.col("_repeats"))
            .select(*cols, F.col("received_at").alias("valid_from"),
                    F.lead("received_at").over(by_landing).alias("valid_to")))


# Reference SQL (DuckDB, over the delivered tables) used to test the jobs above.

CURRENT_DEALS_SQL = CLEAN_CTES + ", " + CURRENT_DEALS_CTE + """
SELECT * FROM current"""

SNAPSHOT_DIFF_SQL = CLEAN_CTES + """,
s1 AS (SELECT * EXCLUDE (_v) FROM (SELECT *, row_number() OVER (PARTITION BY tx_id ORDER BY received_at DESC) AS _v
       FROM deals WHERE tx_id IS NOT NULL AND received_at <= TIMESTAMP '2024-01-01 00:00:00') WHERE _v = 1),
s2 AS (SELECT * EXCLUDE (_v) FROM (SELECT *, row_number() OVER (PARTITION BY tx_id ORDER BY received_at DESC) AS _v
       FROM deals WHERE tx_id IS NOT NULL AND received_at <= TIMESTAMP '2025-01-01 00:00:00') WHERE _v = 1)
SELECT s2.tx_id, CASE WHEN s1.tx_id IS NULL THEN 'added' ELSE 'changed' END AS change, s2.received_at,
       s1.amount_usd AS old_amount_usd, s2.amount_usd AS new_amount_usd
FROM s2 LEFT JOIN s1 ON s1.tx_id = s2.tx_id
WHERE s1.tx_id IS NULL OR (s1.fund_id, s1.firm_id, s1.date, s1.sector, s1.subsector, s1.country, s1.region,
      s1.stage, s1.amount_original, s1.currency, s1.amount_usd, s1.source, s1.confidence_score)
      IS DISTINCT FROM (s2.fund_id, s2.firm_id, s2.date, s2.sector, s2.subsector, s2.country, s2.region,
      s2.stage, s2.amount_original, s2.currency, s2.amount_usd, s2.source, s2.confidence_score)"""


_CONTENT = ("(fund_id, firm_id, date, sector, subsector, country, region, stage, amount_original, currency, "
            "amount_usd, source, confidence_score)")
DEAL_HISTORY_SQL = CLEAN_CTES + """,
landed AS (SELECT DISTINCT * FROM deals WHERE tx_id IS NOT NULL),
marked AS (SELECT *, row_number() OVER w AS _n, lag(""" + _CONTENT + """) OVER w AS _before
           FROM landed WINDOW w AS (PARTITION BY tx_id ORDER BY received_at))
SELECT * EXCLUDE (received_at, _n, _before), received_at AS valid_from,
       lead(received_at) OVER (PARTITION BY tx_id ORDER BY received_at) AS valid_to
FROM marked WHERE _n = 1 OR _before IS DISTINCT FROM """ + _CONTENT + "\n"
