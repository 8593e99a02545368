"""The star schema: four dimensions and two facts built from the feeds.

Nothing is deduplicated, repaired or rejected: each dimension keeps one row
per feed or lookup row, and the deal fact keeps one row per deal and lookup
match (a country or sector pair listed twice doubles its deals). Lookups are
small, fixed-size files, so their joins are broadcast after a size check and
the deal feed is never shuffled to build the fact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dealstar import schemas
from dealstar.functions.sql_text import CLEAN_CTES, FACT_CTE, GEO_CTE
from dealstar.operators.joins import bounded_broadcast


def project(df: DataFrame, schema) -> DataFrame:
    """The columns of a star table, in its order and types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def dim_firm(firms: DataFrame) -> DataFrame:
    """One row per firm feed row; ``hq_country`` stays free text."""
    return project(firms, schemas.DIM_FIRM)


def dim_fund(funds: DataFrame) -> DataFrame:
    """One row per fund feed row, orphans and impossible vintages included."""
    return project(funds, schemas.DIM_FUND)


def dim_geo(countries: DataFrame) -> DataFrame:
    """Every country lookup row, numbered 1..n in file order (``line_no``).

    The numbering window has no partition key, which is acceptable only
    because the lookup is a fixed, small file.
    """
    numbered = countries.withColumn(
        "geo_id", F.row_number().over(Window.orderBy("line_no")).cast("int"))
    return project(numbered, schemas.DIM_GEO)


def dim_sector(sectors: DataFrame) -> DataFrame:
    """Every sector lookup row with the id the file assigns."""
    return project(sectors, schemas.DIM_SECTOR)


def fact_outreach(outreach: DataFrame) -> DataFrame:
    """One row per outreach feed row."""
    return project(outreach, schemas.FACT_OUTREACH)


def enrich_geo(deals: DataFrame, geo: DataFrame) -> DataFrame:
    """Deals with ``geo_id`` by exact, null-safe country match (left join).

    The deal's own region is ignored; an unmatched deal keeps a null id.
    """
    g = bounded_broadcast(geo.select(F.col("country").alias("__g_country"), "geo_id"))
    return (deals.join(g, deals["country"].eqNullSafe(g["__g_country"]), "left")
            .drop("__g_country"))


def enrich_sector(deals: DataFrame, sector: DataFrame) -> DataFrame:
    """Deals with ``sector_id`` by exact, null-safe (sector, subsector) match."""
    s = bounded_broadcast(sector.select(F.col("sector").alias("__s_sector"),
                                        F.col("subsector").alias("__s_subsector"),
                                        "sector_id"))
    cond = (deals["sector"].eqNullSafe(s["__s_sector"])
            & deals["subsector"].eqNullSafe(s["__s_subsector"]))
    return deals.join(s, cond, "left").drop("__s_sector", "__s_subsector")


def fact_transaction(deals: DataFrame, geo: DataFrame, sector: DataFrame) -> DataFrame:
    """The deal fact: deals with sector and geography ids, text attributes dropped."""
    return project(enrich_sector(enrich_geo(deals, geo), sector), schemas.FACT_TRANSACTION)


def build_star(feeds) -> dict[str, DataFrame]:
    """All six star tables from a :class:`~dealstar.sources.tables.Feeds`."""
    geo = dim_geo(feeds.countries)
    sector = dim_sector(feeds.sectors)
    return {
        "dim_firm": dim_firm(feeds.firms),
        "dim_fund": dim_fund(feeds.funds),
        "dim_geo": geo,
        "dim_sector": sector,
        "fact_transaction": fact_transaction(feeds.deals, geo, sector),
        "fact_outreach": fact_outreach(feeds.outreach),
    }


def label_sector(fact: DataFrame, sector: DataFrame) -> DataFrame:
    """Fact rows with the sector *name*, null-safe on ``sector_id``.

    A repeated ``sector_id`` in the dimension repeats the fact row once per
    matching dimension row; no match gives a null sector.
    """
    s = bounded_broadcast(sector.select(F.col("sector_id").alias("__s_id"), "sector"))
    return fact.join(s, fact["sector_id"].eqNullSafe(s["__s_id"]), "left").drop("__s_id")


# Reference SQL (DuckDB, over the delivered tables) used to test the jobs above.

DIM_FIRM_SQL = CLEAN_CTES + """
SELECT firm_id, name, hq_country, strategy, aum_estimate_usd FROM firms"""

DIM_FUND_SQL = CLEAN_CTES + """
SELECT fund_id, firm_id, fund_name, fund_type, vintage_year, target_size_usd, status FROM funds"""

DIM_GEO_SQL = CLEAN_CTES + ", " + GEO_CTE + """
SELECT geo_id, country, region FROM geo"""

DIM_SECTOR_SQL = CLEAN_CTES + """
SELECT sector_id, sector, subsector FROM sectors"""

FACT_OUTREACH_SQL = CLEAN_CTES + """
SELECT outreach_id, firm_id, contact_role, date, channel, outcome, notes FROM outreach"""

ENRICH_GEO_SQL = CLEAN_CTES + ", " + GEO_CTE + """
SELECT d.tx_id, d.received_at, d.country, g.geo_id
FROM deals d LEFT JOIN geo g ON d.country IS NOT DISTINCT FROM g.country"""

ENRICH_SECTOR_SQL = CLEAN_CTES + """
SELECT d.tx_id, d.received_at, d.sector, d.subsector, s.sector_id
FROM deals d LEFT JOIN sectors s ON d.sector IS NOT DISTINCT FROM s.sector
                                 AND d.subsector IS NOT DISTINCT FROM s.subsector"""

FACT_TRANSACTION_SQL = CLEAN_CTES + ", " + FACT_CTE + """
SELECT * FROM fact"""
