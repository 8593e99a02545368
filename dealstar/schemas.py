"""Declared schemas of the feeds, lookups, staging and star tables."""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(20, 2)
TOTAL_MONEY = T.DecimalType(38, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


S = T.StringType()

FIRM_FEED = _schema(("firm_id", S), ("name", S), ("hq_country", S), ("strategy", S),
                    ("aum_estimate_usd", MONEY))
FUND_FEED = _schema(("fund_id", S), ("firm_id", S), ("fund_name", S), ("fund_type", S),
                    ("vintage_year", T.IntegerType()), ("target_size_usd", MONEY),
                    ("status", S))
DEAL_FEED = _schema(("tx_id", S), ("fund_id", S), ("firm_id", S), ("date", S),
                    ("sector", S), ("subsector", S), ("country", S), ("region", S),
                    ("stage", S), ("amount_original", MONEY), ("currency", S),
                    ("amount_usd", MONEY), ("source", S),
                    ("confidence_score", T.DoubleType()),
                    ("received_at", T.TimestampNTZType()))
OUTREACH_FEED = _schema(("outreach_id", S), ("firm_id", S), ("contact_role", S),
                        ("date", S), ("channel", S), ("outcome", S), ("notes", S))
COUNTRY_LOOKUP = _schema(("line_no", T.LongType()), ("country", S), ("region", S))
SECTOR_LOOKUP = _schema(("line_no", T.LongType()), ("sector_id", T.IntegerType()),
                        ("sector", S), ("subsector", S))

DEAL_COLUMNS = DEAL_FEED.fieldNames()

# Feed table name -> (schema, staging table name).
FEEDS = {
    "firm_feed": (FIRM_FEED, "stg_firm"),
    "fund_feed": (FUND_FEED, "stg_fund"),
    "deal_feed": (DEAL_FEED, "stg_transaction"),
    "outreach_feed": (OUTREACH_FEED, "stg_outreach"),
}
LOOKUPS = {"country_lookup": COUNTRY_LOOKUP, "sector_lookup": SECTOR_LOOKUP}

# Star schema, columns in output order.
DIM_FIRM = FIRM_FEED
DIM_FUND = FUND_FEED
DIM_GEO = _schema(("geo_id", T.IntegerType()), ("country", S), ("region", S))
DIM_SECTOR = _schema(("sector_id", T.IntegerType()), ("sector", S), ("subsector", S))
FACT_TRANSACTION = _schema(("tx_id", S), ("fund_id", S), ("firm_id", S), ("date", S),
                           ("sector_id", T.IntegerType()), ("geo_id", T.IntegerType()),
                           ("stage", S), ("amount_usd", MONEY), ("source", S),
                           ("confidence_score", T.DoubleType()))
FACT_OUTREACH = OUTREACH_FEED

STAR = {
    "dim_firm": DIM_FIRM,
    "dim_fund": DIM_FUND,
    "dim_geo": DIM_GEO,
    "dim_sector": DIM_SECTOR,
    "fact_transaction": FACT_TRANSACTION,
    "fact_outreach": FACT_OUTREACH,
}

# Columns each feed must carry for a row to count as complete.
REQUIRED = {
    "firm_feed": ("firm_id", "name", "hq_country"),
    "fund_feed": ("fund_id", "firm_id", "fund_name"),
    "deal_feed": ("tx_id", "firm_id", "date", "amount_usd"),
}

# Declared rules of the star, audited rather than enforced.
PRIMARY_KEYS = (
    ("dim_firm", "firm_id"), ("dim_fund", "fund_id"), ("dim_geo", "geo_id"),
    ("dim_sector", "sector_id"), ("fact_transaction", "tx_id"),
    ("fact_outreach", "outreach_id"),
)
NOT_NULL = (
    ("dim_firm", "name"), ("dim_fund", "firm_id"), ("dim_fund", "fund_name"),
    ("fact_transaction", "firm_id"), ("fact_transaction", "date"),
    ("fact_outreach", "firm_id"),
)
FOREIGN_KEYS = (
    ("dim_fund", "firm_id", "dim_firm", "firm_id"),
    ("fact_transaction", "fund_id", "dim_fund", "fund_id"),
    ("fact_transaction", "firm_id", "dim_firm", "firm_id"),
    ("fact_transaction", "sector_id", "dim_sector", "sector_id"),
    ("fact_transaction", "geo_id", "dim_geo", "geo_id"),
    ("fact_outreach", "firm_id", "dim_firm", "firm_id"),
)
CHECKS = (("fact_transaction", "amount_usd", "amount_usd >= 0"),)
