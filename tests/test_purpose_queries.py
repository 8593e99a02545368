"""Queries defined by their purpose: fund lifecycle, USD reconversion, golden records."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from dealstar import schemas
from dealstar.operators.current import current_deals
from dealstar.operators.deals import usd_reconversion
from dealstar.operators.funds import fund_status_history
from dealstar.sources.tables import read_clean


def test_fund_status_history_orders_stages(spark):
    # Made-up fund rows for the test: case variants, padding, an unknown
    # status, a null status and a fund seen in three stages.
    rows = [("U1", "Investing"), ("U1", " FUNDRAISING "), ("U1", "harvesting"), ("U1", "Investing"),
            ("U2", "Closed"), ("U2", None), ("U3", "On Hold"), ("U3", "Liquidated"), (None, "Investing")]
    funds = spark.createDataFrame([(f, None, None, None, None, None, s) for f, s in rows], schemas.FUND_FEED)
    got = {(r.fund_id, r.status): (r.stage_order, r.rows, r.is_latest_stage, r.stages_seen)
           for r in fund_status_history(funds).collect()}
    assert got == {
        ("U1", "Fundraising"): (1, 1, False, 3), ("U1", "Investing"): (2, 2, False, 3),
        ("U1", "Harvesting"): (3, 1, True, 3), ("U2", "Closed"): (4, 1, True, 1),
        ("U3", "Liquidated"): (5, 1, False, 2), ("U3", "On Hold"): (6, 1, True, 2)}


def test_usd_reconversion(spark, sf001):
    cur = current_deals(read_clean(spark, sf001, "deal_feed"))
    out = usd_reconversion(cur)
    expected_rows = cur.where(F.col("currency").isNotNull() & (F.col("amount_original") > 0)).count()
    assert out.count() == expected_rows
    usd = out.where(F.col("currency") == "USD").collect()
    assert usd and all(r.fx_rate == 1.0 and r.amount_usd_reconverted == r.amount_original for r in usd)
    other = out.where(F.col("currency") != "USD").where(F.col("fx_rate").isNotNull())
    # Rates drift within a month, so typical deviations are small; a deal
    # converted about ten times too large stands far out.
    median_dev = other.select(F.percentile_approx(F.abs(F.col("deviation_pct")), 0.5)).first()[0]
    assert median_dev < 5
    assert other.where(F.col("deviation_pct") > 500).count() > 0
    assert all(isinstance(r.amount_usd_reconverted, Decimal) for r in other.limit(5).collect())


def test_fund_vintage_performance_matches_brute_force(spark, odd):
    from dealstar.operators.deals import fund_vintage_performance
    funds = read_clean(spark, odd, "fund_feed")
    cur = current_deals(read_clean(spark, odd, "deal_feed"))
    fpdf = funds.where(F.col("fund_id").isNotNull()).toPandas()
    dpdf = cur.where(F.col("fund_id").isNotNull()).select("fund_id", "amount_usd").toPandas()
    target = {f: max((t for t in g["target_size_usd"] if t is not None), default=None)
              for f, g in fpdf.groupby("fund_id")}
    deals = dpdf.groupby("fund_id").agg(n=("fund_id", "size")).n.to_dict()
    deployed = {f: sum((a for a in g["amount_usd"] if a is not None), Decimal(0))
                for f, g in dpdf.groupby("fund_id")}
    groups = {}
    for row in fpdf[["fund_id", "vintage_year", "fund_type"]].drop_duplicates().itertuples(index=False):
        key = (None if row.vintage_year != row.vintage_year else int(row.vintage_year), row.fund_type)
        groups.setdefault(key, []).append(row.fund_id)
    got = {(r.vintage_year, r.fund_type): r for r in fund_vintage_performance(funds, cur).collect()}
    assert set(got) == set(groups)
    for key, ids in groups.items():
        r = got[key]
        assert r.funds == len(ids)
        assert r.funds_with_deals == sum(1 for f in ids if deals.get(f, 0) > 0)
        assert r.target_usd == sum((target[f] for f in ids if target[f] is not None), Decimal(0))
        assert r.deployed_usd == sum((deployed.get(f, Decimal(0)) for f in ids), Decimal(0))
