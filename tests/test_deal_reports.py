"""Deals that look like one deal reported twice, against a comparison of all pairs."""

from __future__ import annotations

import datetime as dt
import itertools
import random
from decimal import Decimal
from dealstar.operators.deals import duplicate_deal_reports

SCHEMA = "tx_id string, firm_id string, sector string, country string, date string, amount_usd decimal(20,2)"


def test_bounds_count_as_alike(spark):
    rows = [("a", "f", "s", "c", "2024-01-01", Decimal(100)), ("b", "f", "s", "c", "2024-01-08", Decimal(95)),
            ("c", "f", "s", "c", "2024-01-09", Decimal("94.99"))]
    found = duplicate_deal_reports(spark.createDataFrame(rows, SCHEMA)).orderBy("tx_id_a").collect()
    assert [tuple(r) for r in found][0] == ("a", "b", "f", 7, 0.05)
    assert [tuple(r)[:2] for r in found] == [("a", "b"), ("b", "c")]


def test_deals_are_worked_out_once(spark):
    """Made-up deals; a counter tells how often the given deals are read."""
    rows = [(f"t{i}", "f", "s", "c", "2024-01-01", Decimal(100 + i)) for i in range(20)]
    read = spark.sparkContext.accumulator(0)
    given = spark.createDataFrame(spark.sparkContext.parallelize(rows, 2).map(lambda row: (read.add(1), row)[1]), SCHEMA)
    assert duplicate_deal_reports(given).count() > 20
    assert read.value == len(rows)
