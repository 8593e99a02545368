"""Outreach before deals, as-of rates, the volume cube, firm summaries and month estimates, against brute force over made-up deals."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal
from itertools import combinations
from statistics import median

import pytest

from dealstar.operators import context, rollups

DEALS = ("tx_id string, firm_id string, date string, country string, sector string, subsector string, stage string, "
         "currency string, amount_original decimal(20,2), amount_usd decimal(20,2)")


@pytest.fixture(scope="module")
def deals():
    # Made-up deals: one firm has a third of them; dates, amounts and names are null now and then.
    rng = random.Random(3)
    days = [str(dt.date(2022, 11, 1) + dt.timedelta(i)) for i in range(120)]
    return [(f"t{i}", rng.choice(["hot", "hot", "f1", "f2", "f3", None]), rng.choice([*days, None, "unknown day"]),
             rng.choice(["France", "Peru", "Atlantis", None]), rng.choice(["Energy", "Health", None]), "Any",
             rng.choice(["seed", "late", None]), rng.choice([" eur", "EUR", "usd", None]),
             rng.choice([None, Decimal(0), Decimal(rng.randrange(1, 900))]), rng.choice([None, Decimal(-5), Decimal(rng.randrange(1, 900))]))
            for i in range(400)]


def _day(text):
    return dt.date.fromisoformat(text) if text and text[0] == "2" else None


def test_outreach_before_deals(spark, deals):
    rng = random.Random(4)
    contacts = [(f"o{i}", rng.choice(["hot", "f1", None]), str(dt.date(2022, 9, 1) + dt.timedelta(rng.randrange(170))),
                 rng.choice(["Email ", "email", "Call", None]), rng.choice(["Confirmed", "declined", None])) for i in range(120)]
    outreach = spark.createDataFrame(contacts + contacts[:20], "outreach_id string, firm_id string, date string, channel string, outcome string")
    found = {r[0]: tuple(r)[1:] for r in context.deal_outreach_attribution(spark.createDataFrame(deals, DEALS), outreach, 30).collect()}
    expected = {}
    for tx, firm, date, *_ in deals:
        if firm and _day(date):
            own = [c for c in contacts if c[1] == firm and 1 <= (_day(date) - _day(c[2])).days <= 30]
            expected[tx] = (firm, _day(date), len(own), sum(c[4] == "Confirmed" for c in own),
                            sorted({c[3].strip().lower() for c in own if c[3]}), max((_day(c[2]) for c in own), default=None))
    assert found == expected


def test_outreach_before_deals_reads_deals_once(spark, deals, monkeypatch):
    read = spark.sparkContext.accumulator(0)
    given = spark.createDataFrame(spark.sparkContext.parallelize(deals, 2).map(lambda row: (read.add(1), row)[1]), DEALS)
    outreach = spark.createDataFrame([("o", "hot", "2022-12-01", "Call", None)], "outreach_id string, firm_id string, date string, channel string, outcome string")
    monkeypatch.setattr("dealstar.operators.joins.is_small", lambda *_: False)  # as with many firms and days
    assert context.deal_outreach_attribution(given, outreach).where("contacts = 1").count() > 0
    assert read.value == len(deals)


def test_rate_last_seen_before(spark, deals):
    rows = [(d[0], d[7].strip().upper(), _day(d[2]), d[8], d[9]) for d in deals if d[7] and _day(d[2]) and d[8]]
    rates = {}
    for _, currency, day, original, usd in rows:
        if usd and usd > 0:
            rates.setdefault((currency, day), []).append(float(usd) / float(original))
    found = {r.tx_id: r for r in context.deal_usd_asof(spark.createDataFrame(deals, DEALS)).collect()}
    assert set(found) == {r[0] for r in rows}
    for tx, currency, day, original, usd in rows:
        last = max((d for c, d in rates if c == currency and d < day), default=None)
        assert found[tx].rate_date == last
        if last is None:
            assert found[tx].rate is None and found[tx].asof_usd is None and found[tx].ratio is None
        else:
            rate = median(rates[currency, last])
            assert found[tx].asof_usd == pytest.approx(float(original) * rate)
            assert found[tx].ratio == (None if usd is None else pytest.approx(float(usd) / float(original) / rate))


def test_cube_has_every_subtotal(spark, deals):
    countries = spark.createDataFrame([(1, "France", "Europe"), (2, "Peru", "Americas"), (3, "Peru", "Elsewhere")], "line_no int, country string, region string")
    sectors = spark.createDataFrame([("Energy", "Any")], "sector string, subsector string")
    cube = rollups.deal_volume_cube(spark.createDataFrame(deals, DEALS), countries, sectors)
    found = cube.collect()
    expected = {}
    for _, firm, date, country, sector, _, stage, _, _, usd in deals:
        values = {"region": {"France": "Europe", "Peru": "Americas"}.get(country), "sector": "Energy" if sector == "Energy" else None,
                  "stage": stage, "year": _day(date) and _day(date).year}
        for chosen in (c for n in range(5) for c in combinations(values, n)):
            cell = expected.setdefault((",".join(chosen) or "all", *(values[v] if v in chosen else None for v in values)), [0, Decimal(0), set()])
            cell[0] += 1
            cell[1] += usd or 0
            cell[2] |= {firm} - {None}
    assert len(found) == len(expected)
    assert {tuple(r)[:5]: tuple(r)[5:] for r in found} == {k: (n, usd, len(firms)) for k, (n, usd, firms) in expected.items()}
    # Only finished counts are shuffled once rows are copied for the groupings.
    plan = cube._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[-1]
    assert plan[:plan.index("Generate explode")].count("Exchange") == 1


def test_firm_summaries_merge(spark):
    # Made-up deals of 3,000 firms over three years, delivered in two parts that overlap.
    rng = random.Random(6)
    rows = [(rng.choice(["Energy", None]), f"{rng.choice([2020, 2021, 2023])}-0{rng.randrange(1, 10)}-05", f"f{rng.randrange(3000)}") for _ in range(9000)]
    parts = [spark.createDataFrame(part, "sector string, date string, firm_id string") for part in (rows[:5000], rows[4000:])]
    merged = rollups.merged_summaries(*map(rollups.firm_summaries, parts))
    found = {tuple(r)[:3]: r.firms_est for r in rollups.firms_between_years(merged).collect()}
    years = (2020, 2021, 2023)
    assert set(found) == {(s, a, b) for s in ("Energy", None) for a in years for b in years if a <= b}
    for (sector, first, last), estimate in found.items():
        exact = len({f for s, d, f in rows if s == sector and first <= int(d[:4]) <= last})
        assert abs(estimate - exact) <= 0.1 * exact


def test_months_grow_as_earlier_ones_did(spark):
    # Made-up months: January is complete; at age 0 deals doubled (from 10+20 to 20+40), at age 1 they grew from 20 to 30.
    known = {1: [(10, 0), (20, 50), (30, 100)], 2: [(20, 10), (40, 10)], 3: [(7, 4)]}
    rows = [(dt.date(2024, m, 28), k, n, Decimal(usd)) for m, cells in known.items() for k, (n, usd) in enumerate(cells)]
    triangle = spark.createDataFrame(rows, "month date, months_after int, deals bigint, total_usd decimal(38,2)")
    found = [tuple(r)[1:] for r in rollups.nowcast_monthly_volume(triangle).orderBy("month").collect()]
    # Volume grew from 0+10 to 50+10 at age 0 and from 50 to 100 at age 1.
    assert found == [(2, 30, 100, 30, 100), (1, 40, 10, 60, 20), (0, 7, 4, pytest.approx(21), pytest.approx(48))]
