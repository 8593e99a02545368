"""A small hand-built set of feeds with every known awkward case, read from CSV.

Expected values are worked out by hand from the rules each job implements.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest

from dealstar import schemas
from dealstar.operators import analytics, audits, star
from dealstar.sources.files import read_csv_by_header, read_lookup_csv
from dealstar.sources.tables import Feeds

# Made-up feeds for the test: a blank line, a null key and the NA token in
# the lookups; a padded duplicate, an AUM tie, null match keys and embedded
# quotes among firms; unknown, null and repeated fund keys; lookup misses,
# null keys, a gap month, bad dates and negative, zero and NaN amounts among
# deals; a quoted line break, a case variant and a null outcome in outreach.
FILES = {
    "countries": "country,region\nNorway,Europe\n\nBrazil,South America\n,Unassigned\nCanada,NA\n",
    "sectors": "sector_id,sector,subsector\n10,Transport,Rail\n20,Transport,Ports\n30,Media,\n"
               "40,Farming,Dairy\n41,Farming,Dairy\n",
    "firms": 'firm_id,name,hq_country,strategy,aum_estimate_usd\n'
             'm1,Alder Partners,Norway,Credit,5000000000\n'
             'm2,"  ALDER PARTNERS ",norway,Credit,5000000000\n'
             'm3,Alder Partners,Brazil,Credit,700\n'
             'm4,,Brazil,Infra,\n'
             'm5,Birch Holdings,N/A,Infra,900\n'
             'm6,"Cedar ""C"", Ltd",Canada,,100\n',
    "funds": "fund_id,firm_id,fund_name,fund_type,vintage_year,target_size_usd,status\n"
             "u1,m1,Alder I,Credit,2019,1000,Open\nu2,m9,Lost I,Credit,2020,1000,Open\n"
             "u3,,Blank I,Infra,,,Closed\nu3,m3,,Infra,2021,50,Open\n",
    "deals": "tx_id,fund_id,firm_id,date,sector,subsector,country,region,stage,amount_original,"
             "currency,amount_usd,source,confidence_score,received_at\n"
             "x1,u1,m1,2020-01-31,Transport,Rail,Norway,,,,,100,,0.5,2020-02-01T00:00:00\n"
             "x2,,m1,2020-01-01,Transport,Ports,norway,,,,,-30,,,2020-02-01T00:00:00\n"
             "x3,u1,m3,2020-03-15,Media,,,,,,,NaN,,,2020-04-01T00:00:00\n"
             "x4,u7,m3,2020-04-30,Farming,Dairy,Brazil,,,,,10.25,,,2020-05-01T00:00:00\n"
             "x5,u1,m5,2021-02-30,Mining,Ore,Canada,,,,,0,,,2021-03-01T00:00:00\n"
             "x6,u1,m6,,Transport,Rail,Peru,,,,,7,,,2021-03-01T00:00:00\n",
    "outreach": 'outreach_id,firm_id,contact_role,date,channel,outcome,notes\n'
                'o1,m1,CFO,2020-05-01,Email,Won,\n'
                'o2,m1,CFO,soon,Call,Won,"two\nlines"\n'
                'o3,m8,CFO,,Call,won,\no4,m3,,,,,\n',
}


@pytest.fixture(scope="module")
def feeds(spark):
    folder = tempfile.mkdtemp(prefix="edge-")
    paths = {}
    for name, text in FILES.items():
        paths[name] = os.path.join(folder, f"{name}.csv")
        with open(paths[name], "w") as fh:
            fh.write(text)
    return Feeds(
        firms=read_csv_by_header(spark, paths["firms"], schemas.FIRM_FEED),
        funds=read_csv_by_header(spark, paths["funds"], schemas.FUND_FEED),
        deals=read_csv_by_header(spark, paths["deals"], schemas.DEAL_FEED),
        outreach=read_csv_by_header(spark, paths["outreach"], schemas.OUTREACH_FEED, multiline=True),
        countries=read_lookup_csv(spark, paths["countries"], schemas.COUNTRY_LOOKUP),
        sectors=read_lookup_csv(spark, paths["sectors"], schemas.SECTOR_LOOKUP),
    )


@pytest.fixture(scope="module")
def built(feeds):
    return star.build_star(feeds)


def test_geo_ids_follow_file_order(built):
    rows = [(r.geo_id, r.country, r.region) for r in built["dim_geo"].orderBy("geo_id").collect()]
    assert rows == [(1, "Norway", "Europe"), (2, "Brazil", "South America"), (3, None, "Unassigned"),
                    (4, "Canada", None)]


def test_fact_ids(built):
    pairs = sorted(((r.tx_id, r.sector_id, r.geo_id) for r in built["fact_transaction"].collect()),
                   key=repr)
    assert pairs == sorted([("x1", 10, 1), ("x2", 20, None), ("x3", 30, 3), ("x4", 40, 2),
                            ("x4", 41, 2), ("x5", None, 4), ("x6", 10, None)], key=repr)


def test_deal_count_by_sector(built):
    rows = [tuple(r) for r in analytics.deal_count_by_sector(built["fact_transaction"],
                                                             built["dim_sector"]).collect()]
    assert rows == [("Transport", 3), ("Farming", 2), ("Media", 1), (None, 1)]


def test_monthly_volume_fills_gaps(built):
    rows = [tuple(r) for r in analytics.monthly_volume(built["fact_transaction"]).collect()]
    assert rows == [(dt.date(2020, 1, 31), Decimal("70.00")), (dt.date(2020, 2, 29), Decimal("0.00")),
                    (dt.date(2020, 3, 31), Decimal("0.00")), (dt.date(2020, 4, 30), Decimal("20.50"))]


def test_outreach_outcomes(feeds):
    assert [tuple(r) for r in analytics.outreach_outcomes(feeds.outreach).collect()] == [("Won", 2), ("won", 1)]


@pytest.mark.parametrize("n,expected", [(1, ["m1"]), (3, ["m1", "m2", "m5"]),
                                        (10, ["m1", "m2", "m5", "m3", "m6", "m4"])])
def test_top_firms(feeds, n, expected):
    rows = analytics.top_firms_by_aum(feeds.firms, n).collect()
    assert [r.firm_id for r in rows] == expected and [r.rank for r in rows] == list(range(1, len(expected) + 1))


def test_audits(built):
    def by_key(df):
        return {(r.table_name, r.column_name): r.violations for r in df.collect()}
    keys = by_key(audits.audit_primary_keys(built))
    assert keys[("dim_fund", "fund_id")] == 1 and keys[("fact_transaction", "tx_id")] == 1
    assert sum(keys.values()) == 2
    nulls = by_key(audits.audit_not_null(built))
    assert nulls == {("dim_firm", "name"): 1, ("dim_fund", "firm_id"): 1, ("dim_fund", "fund_name"): 1,
                     ("fact_transaction", "firm_id"): 0, ("fact_transaction", "date"): 1,
                     ("fact_outreach", "firm_id"): 0}
    refs = by_key(audits.audit_foreign_keys(built))
    assert refs[("dim_fund", "firm_id")] == 1 and refs[("fact_transaction", "fund_id")] == 2
    assert refs[("fact_outreach", "firm_id")] == 1 and sum(refs.values()) == 4
    assert by_key(audits.audit_checks(built)) == {("fact_transaction", "amount_usd"): 1}


def test_refresh_from_csv_feeds_and_lookups(spark):
    from dealstar.plans import warehouse
    folder = tempfile.mkdtemp(prefix="edge-refresh-")
    paths = {}
    for name, text in FILES.items():
        paths[name] = os.path.join(folder, f"{name}.csv")
        with open(paths[name], "w") as fh:
            fh.write(text)
    counts = dict(warehouse.refresh(
        spark, os.path.join(folder, "no-tables"), os.path.join(folder, "warehouse"),
        feed_files={"firm_feed": paths["firms"], "fund_feed": paths["funds"],
                    "deal_feed": paths["deals"], "outreach_feed": paths["outreach"]},
        lookup_files={"country_lookup": paths["countries"], "sector_lookup": paths["sectors"]}).collect())
    assert counts == {"stg_firm": 6, "stg_fund": 4, "stg_transaction": 6, "stg_outreach": 4,
                      "quality_summary": 7, "dim_firm": 6, "dim_fund": 4, "dim_geo": 4, "dim_sector": 5,
                      "fact_transaction": 7, "fact_outreach": 4}
