"""Approximate queries within their error bounds; the outcome model's quality."""

from __future__ import annotations

import math
import statistics

import pytest
from pyspark.sql import functions as F

from dealstar.operators import approx, model
from dealstar.operators.current import current_deals
from dealstar.sources.tables import read_clean


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_distinct_firms_within_bounds(spark, request, which):
    deals = read_clean(spark, request.getfixturevalue(which), "deal_feed")
    exact = {r.sector: r.n for r in deals.groupBy("sector").agg(F.count_distinct("firm_id").alias("n")).collect()}
    est = {r.sector: r.distinct_firms_est for r in approx.approx_distinct_firms_by_sector(deals).collect()}
    assert set(est) == set(exact)
    errors = []
    for sector, n in exact.items():
        if n == 0:
            assert est[sector] == 0
            continue
        err = abs(est[sector] - n) / n
        assert err <= 0.10
        errors.append(err)
    assert statistics.median(errors) <= 0.03


def _exact_quantile(values, p):
    values = sorted(values)
    k = max(math.ceil(p * len(values)), 1)
    return values[k - 1]


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_quantiles_within_bounds(spark, request, which):
    cur = current_deals(read_clean(spark, request.getfixturevalue(which), "deal_feed"))
    amounts = {}
    for r in cur.where(F.col("amount_usd") > 0).select("sector", "amount_usd").collect():
        amounts.setdefault(r.sector, []).append(float(r.amount_usd))
    for r in approx.approx_deal_size_quantiles(cur).collect():
        vals = amounts[r.sector]
        assert r.deals == len(vals)
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo = _exact_quantile(vals, max(q - 0.01, 0))
            hi = _exact_quantile(vals, min(q + 0.01, 1))
            assert lo <= got <= hi


def test_sample_is_reproducible_and_stratified(spark, sf001):
    cur = current_deals(read_clean(spark, sf001, "deal_feed"))
    fraction = 0.05
    first = approx.sample_deals_for_review(cur, fraction, seed=7)
    again = approx.sample_deals_for_review(cur.repartition(3), fraction, seed=7)
    assert sorted(r.tx_id for r in first.collect()) == sorted(r.tx_id for r in again.collect())
    sizes = {r.source: r.n for r in cur.groupBy("source").agg(F.count(F.lit(1)).alias("n")).collect()}
    drawn = {r.source: r.n for r in first.groupBy("source").agg(F.count(F.lit(1)).alias("n")).collect()}
    for source, n in sizes.items():
        spread = 4 * math.sqrt(fraction * n * (1 - fraction)) + 1
        assert abs(drawn.get(source, 0) - fraction * n) <= spread


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_heavy_hitters_within_bounds(spark, request, which):
    deals = read_clean(spark, request.getfixturevalue(which), "deal_feed")
    total = deals.count()
    exact = {r.firm_id: r.n for r in deals.where(F.col("firm_id").isNotNull())
             .groupBy("firm_id").agg(F.count(F.lit(1)).alias("n")).collect()}
    got = {r.firm_id: r.est_rows for r in approx.heavy_hitter_firms(deals, 0.01).collect()}
    for firm, n in exact.items():
        if n >= 0.01 * total:
            assert firm in got
    for firm, est in got.items():
        assert exact[firm] >= (0.01 - 0.001) * total
        assert abs(est - exact[firm]) <= 0.001 * total


def _auc(labels, scores):
    pos = [s for s, y in zip(scores, labels) if y]
    neg = [s for s, y in zip(scores, labels) if not y]
    ranked = sorted([(s, 1) for s in pos] + [(s, 0) for s in neg])
    rank_sum, i = 0.0, 0
    while i < len(ranked):
        j = i
        while j < len(ranked) and ranked[j][0] == ranked[i][0]:
            j += 1
        avg_rank = (i + 1 + j) / 2
        rank_sum += avg_rank * sum(1 for k in range(i, j) if ranked[k][1])
        i = j
    return (rank_sum - len(pos) * (len(pos) + 1) / 2) / (len(pos) * len(neg))


def test_outcome_model_quality(spark, sf001):
    outreach = read_clean(spark, sf001, "outreach_feed")
    scored = model.outreach_outcome_model(outreach, read_clean(spark, sf001, "firm_feed"))
    labels = {}
    for r in outreach.where(F.col("outreach_id").isNotNull() & F.col("outcome").isNotNull()).collect():
        labels[r.outreach_id] = labels.get(r.outreach_id, False) or r.outcome.strip().lower() == "confirmed"
    rows = scored.collect()
    assert len(rows) == outreach.where(F.col("outreach_id").isNotNull()).select("outreach_id").distinct().count()
    assert all(0.0 <= r.p_confirmed <= 1.0 for r in rows)
    lab = [(labels[r.outreach_id], r.p_confirmed) for r in rows if r.labelled]
    assert _auc([y for y, _ in lab], [p for _, p in lab]) >= 0.66
    share = sum(y for y, _ in lab) / len(lab)
    assert abs(sum(p for _, p in lab) / len(lab) - share) <= 0.03
