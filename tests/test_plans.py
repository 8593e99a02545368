"""Physical plans keep the shape that holds at scale."""

from __future__ import annotations

import pytest

from dealstar.operators.current import current_deals
from dealstar.plans import dashboard, deals, star
from dealstar.sources.tables import read_clean


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_lookups_are_broadcast(spark, sf001):
    plan = _plan(star.fact_transaction(spark, sf001))
    assert plan.count("BroadcastHashJoin") == 2
    assert "SortMergeJoin" not in plan


def test_top_firms_is_a_top_k(spark, sf001):
    assert "TakeOrderedAndProject" in _plan(dashboard.top_firms_by_aum(spark, sf001))


def test_latest_version_is_limited_before_the_shuffle(spark, sf001):
    plan = _plan(current_deals(read_clean(spark, sf001, "deal_feed")))
    assert "WindowGroupLimit" in plan


@pytest.mark.parametrize("job", [dashboard.deal_count_by_sector, dashboard.monthly_volume,
                                 dashboard.outreach_outcomes,
                                 deals.firm_deal_summary, deals.deal_volume_by_sector_month])
def test_core_queries_stay_in_the_jvm(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert python_node not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(dashboard.outreach_outcomes(spark, sf001))
    assert "ReadSchema: struct<outcome:string>" in plan
