"""Quarantine, windowed loads, upserts of corrections and snapshot diffs."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from dealstar import schemas
from dealstar.functions.times import ntz_literal
from dealstar.operators import current as current_ops
from dealstar.plans import maintenance
from dealstar.sources import versioned
from dealstar.sources.tables import read_clean
from tests.compare import assert_same_rows


def _same_multiset(a, b):
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_windows_load_every_row_once_and_reruns_add_nothing(spark, odd):
    deals = read_clean(spark, odd, "deal_feed")
    staging = tempfile.mkdtemp(prefix="windows-")
    windows = maintenance.yearly_windows(deals)
    for since, until in windows[:3]:
        assert maintenance.load_window(spark, deals, since, until, staging)
    # A rerun of a loaded window is skipped; the rest then load once each.
    assert not maintenance.load_window(spark, deals, *windows[1], staging)
    for since, until in windows:
        maintenance.load_window(spark, deals, since, until, staging)
    _same_multiset(maintenance.read_staged_deals(spark, staging), deals)
    with pytest.raises(ValueError):
        maintenance.load_window(spark, deals, windows[0][0], windows[1][1], staging)


def test_upsert_any_batch_order_and_repeats(spark, odd):
    deals = read_clean(spark, odd, "deal_feed")
    table = tempfile.mkdtemp(prefix="current-")
    windows = maintenance.yearly_windows(deals)
    # Newest batches first, and one batch merged twice: the latest landing still wins.
    for since, until in reversed(windows):
        batch = deals.where((F.col("received_at") > ntz_literal(since)) & (F.col("received_at") <= ntz_literal(until)))
        maintenance.merge_batch(spark, batch, table, f"{since:%Y}")
    since, until = windows[len(windows) // 2]
    batch = deals.where((F.col("received_at") > ntz_literal(since)) & (F.col("received_at") <= ntz_literal(until)))
    maintenance.merge_batch(spark, batch, table, f"{since:%Y}")
    assert_same_rows(maintenance.read_current(spark, table), current_ops.CURRENT_DEALS_SQL, odd)
    _same_multiset(maintenance.read_quarantine(spark, table).select(*schemas.DEAL_COLUMNS),
                   deals.where(F.col("tx_id").isNull()))


def test_snapshot_diff_matches_reference(spark, odd):
    diff = maintenance.deal_snapshot_diff(spark, odd, dt.datetime(2024, 1, 1), dt.datetime(2025, 1, 1))
    assert_same_rows(diff, current_ops.SNAPSHOT_DIFF_SQL, odd)


def test_current_deals_match_reference(spark, sf001):
    assert_same_rows(current_ops.current_deals(read_clean(spark, sf001, "deal_feed")),
                     current_ops.CURRENT_DEALS_SQL, sf001)


def test_source_reliability_matches_brute_force(spark, odd):
    from dealstar.operators.deals import deal_source_reliability
    deals = read_clean(spark, odd, "deal_feed")
    pdf = deals.where(F.col("tx_id").isNotNull()).select("tx_id", "received_at", "source", "amount_usd") \
        .dropDuplicates(["tx_id", "received_at"]).toPandas().sort_values(["tx_id", "received_at"])
    want = {}
    for _, group in pdf.groupby("tx_id", sort=False):
        rows = list(group.itertuples(index=False))
        for r in rows:
            w = want.setdefault(r.source, [0, 0, []])
            w[0] += 1
        for before, after in zip(rows, rows[1:]):
            w = want[before.source]
            w[1] += 1
            if before.amount_usd is not None and after.amount_usd is not None:
                w[2].append(abs(float(after.amount_usd) - float(before.amount_usd)))
    got = {r.source: r for r in deal_source_reliability(deals).collect()}
    assert set(got) == {k for k in want}
    for source, (versions, corrected, changes) in want.items():
        r = got[source]
        assert r.versions == versions and r.corrected == corrected
        if changes:
            assert abs(r.mean_abs_change_usd - sum(changes) / len(changes)) < 1e-6
        else:
            assert r.mean_abs_change_usd is None


def test_cutoffs_do_not_depend_on_session_time_zone(spark, odd):
    original = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        diff = maintenance.deal_snapshot_diff(spark, odd, dt.datetime(2024, 1, 1), dt.datetime(2025, 1, 1))
        assert_same_rows(diff, current_ops.SNAPSHOT_DIFF_SQL, odd)
        deals = read_clean(spark, odd, "deal_feed")
        staging = tempfile.mkdtemp(prefix="windows-tz-")
        for since, until in maintenance.yearly_windows(deals):
            maintenance.load_window(spark, deals, since, until, staging)
        _same_multiset(maintenance.read_staged_deals(spark, staging), deals)
    finally:
        spark.conf.set("spark.sql.session.timeZone", original)


def test_a_batch_rewrites_only_the_buckets_it_touches(spark, odd):
    table = tempfile.mkdtemp(prefix="buckets-")
    deals = read_clean(spark, odd, "deal_feed")
    assert maintenance.read_current(spark, table).count() == 0
    assert maintenance.merge_batch(spark, deals.limit(0), table, "none") == 0
    maintenance.merge_batch(spark, deals, table, "all")
    before = set(maintenance.read_current(spark, table).inputFiles())
    one = deals.where("tx_id is not null").limit(1)
    assert maintenance.merge_batch(spark, one, table, "one") == 2
    after = set(maintenance.read_current(spark, table).inputFiles())
    assert len(before - after) == len(after - before) == 1 and len(before) == 64
    assert_same_rows(maintenance.read_current(spark, table), current_ops.CURRENT_DEALS_SQL, odd)


def test_large_buckets_take_a_batch_without_being_rewritten(spark, odd, monkeypatch):
    monkeypatch.setattr(versioned, "SMALL_BUCKET_ROWS", 0)
    monkeypatch.setattr(versioned, "MAX_PARTS", 3)
    table = tempfile.mkdtemp(prefix="additions-")
    deals = read_clean(spark, odd, "deal_feed")
    year = F.year("received_at")
    first, second, third = deals.where(year >= 2022), deals.where(year < 2018), deals.where(year.between(2018, 2021))
    files = []
    for name, batch in (("a", first), ("b", second), ("b again", second), ("c", third)):
        maintenance.merge_batch(spark, batch, table, name)
        files.append(set(maintenance.read_current(spark, table).inputFiles()))
    assert files[0] < files[1] < files[2] and not files[2] & files[3] and len(files[3]) == 64
    assert_same_rows(maintenance.read_current(spark, table), current_ops.CURRENT_DEALS_SQL, odd)
    maintenance.merge_batch(spark, first, table, "a again")
    assert_same_rows(maintenance.read_current(spark, table), current_ops.CURRENT_DEALS_SQL, odd)
