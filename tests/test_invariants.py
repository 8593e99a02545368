"""Invariants across jobs, and the ordered scan against a brute-force version."""

from __future__ import annotations

import datetime as dt

import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from dealstar.functions.dates import parse_deal_date
from dealstar.operators import analytics, star
from dealstar.operators.ordered import exact_group_median, ordered_scan
from dealstar.plans import star as star_jobs
from dealstar.sources.tables import load_feeds


def test_sector_counts_sum_to_labelled_fact_rows(spark, odd):
    fact = star_jobs.fact_transaction(spark, odd)
    sectors = star_jobs.dim_sector(spark, odd)
    total = analytics.deal_count_by_sector(fact, sectors).agg(F.sum("deal_count")).first()[0]
    assert total == star.label_sector(fact, sectors).count()


def test_monthly_volume_has_no_gaps_and_sums_to_dated_total(spark, odd):
    fact = star_jobs.fact_transaction(spark, odd)
    months = [r.month for r in analytics.monthly_volume(fact).collect()]
    for a, b in zip(months, months[1:]):
        assert (b.year * 12 + b.month) - (a.year * 12 + a.month) == 1
    got = analytics.monthly_volume(fact).agg(F.sum("total_usd")).first()[0]
    want = fact.where(parse_deal_date("date").isNotNull()).agg(F.sum("amount_usd")).first()[0]
    assert got == want


def test_ordered_scan_ignores_partitioning(spark, odd):
    deals = load_feeds(spark, odd).deals.where(F.col("firm_id").isNotNull() & F.col("tx_id").isNotNull()) \
        .select("firm_id", "tx_id", "received_at", "amount_usd")
    results = []
    for partitions in (1, 3, 16):
        scanned = ordered_scan(deals, ["firm_id"], ["received_at", "tx_id"], sum_col="amount_usd",
                               lag_col="tx_id", partitions=partitions)
        results.append(sorted((r.firm_id, r.tx_id, str(r.received_at), r._pos, r._group_rows,
                               str(r._running_sum), r._prev) for r in scanned.collect()))
    assert results[0] == results[1] == results[2]


rows_strategy = st.lists(
    st.tuples(st.sampled_from(["hot", "hot", "hot", "a", "b", None]),
              st.integers(min_value=0, max_value=30),
              st.one_of(st.none(), st.integers(min_value=-50, max_value=50))),
    min_size=1, max_size=60)


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=rows_strategy, partitions=st.integers(min_value=1, max_value=6))
def test_ordered_scan_matches_brute_force(spark, rows, partitions):
    data = [(g, o, i, v) for i, (g, o, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "g string, o int, i int, v int")
    scanned = ordered_scan(df, ["g"], ["o", "i"], sum_col="v", lag_col="i", partitions=partitions)
    got = {r.i: (r._pos, r._group_rows, r._running_sum, r._prev) for r in scanned.collect()}
    pdf = pd.DataFrame(data, columns=["g", "o", "i", "v"]).fillna({"g": "\0null"})
    want = {}
    for _, grp in pdf.sort_values(["o", "i"]).groupby("g", sort=False):
        running, prev = 0, None
        for pos, row in enumerate(grp.itertuples(index=False), start=1):
            running += 0 if pd.isna(row.v) else int(row.v)
            want[row.i] = (pos, len(grp), running, prev)
            prev = row.i
    assert got == want


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(values=st.lists(st.tuples(st.sampled_from(["hot", "hot", "x", None]),
                                 st.floats(min_value=-100, max_value=100, allow_nan=False)),
                       min_size=1, max_size=50))
def test_exact_median_matches_brute_force(spark, values):
    df = spark.createDataFrame(values, "g string, x double")
    got = {r.g: r.median for r in exact_group_median(df, ["g"], "x").collect()}
    want = {}
    for g in {v[0] for v in values}:
        xs = sorted(x for k, x in values if k == g)
        n = len(xs)
        want[g] = (xs[(n - 1) // 2] + xs[n // 2]) / 2
    assert set(got) == set(want)
    for g in want:
        assert abs(got[g] - want[g]) < 1e-9


def test_dates_do_not_depend_on_session_time_zone(spark, odd):
    deals = load_feeds(spark, odd).deals.select("date")
    before = sorted(str(r[0]) for r in deals.select(parse_deal_date("date")).collect())
    original = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        after = sorted(str(r[0]) for r in deals.select(parse_deal_date("date")).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", original)
    assert before == after
    assert dt.date(2020, 3, 4) == spark.createDataFrame([("2020-03-04T23:30:00-05:00",)], "d string") \
        .select(parse_deal_date("d")).first()[0]
