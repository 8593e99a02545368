"""The deal-date rule on every accepted form and the faults it must reject."""

from __future__ import annotations

import datetime as dt

import pytest

from dealstar.functions.dates import parse_deal_date

D = dt.date
CASES = [
    ("2020-03-04", D(2020, 3, 4)), ("2020-3-4", D(2020, 3, 4)),
    ("2020-03-04 10:00", D(2020, 3, 4)), ("2020-03-04T23:30:00-05:00", D(2020, 3, 4)),
    ("2019-07-23T00:00:00.000000", D(2019, 7, 23)), ("2020-3-04T10:00Z", D(2020, 3, 4)),
    ("2020/03/04", D(2020, 3, 4)), ("20200304", D(2020, 3, 4)), ("03/04/2020", D(2020, 3, 4)),
    ("13/04/2020", D(2020, 4, 13)), ("12/13/2020", D(2020, 12, 13)),
    ("Mar 4, 2020", D(2020, 3, 4)), ("March 4, 2020", D(2020, 3, 4)), ("May 4, 2020", D(2020, 5, 4)),
    ("4 March 2020", D(2020, 3, 4)), ("4 May 2020", D(2020, 5, 4)), ("31 AUGUST 2025", D(2025, 8, 31)),
    ("04-mar-2020", D(2020, 3, 4)), ("06-May-2022", D(2022, 5, 6)),
    ("March 2020", D(2020, 3, 1)), ("Sep 2020", D(2020, 9, 1)), ("2020-03", D(2020, 3, 1)),
    ("2020", D(2020, 1, 1)), (" 2021-02-19 ", D(2021, 2, 19)), ("\t2020-01-02\n", D(2020, 1, 2)),
    ("2020-02-29", D(2020, 2, 29)),
    ("2021-02-30", None), ("2019-02-29", None), ("2020-13-01", None), ("2020-00-10", None),
    ("02/30/2020", None), ("30/02/2020", None), ("20201301", None), ("2020-03-04 junk", None),
    ("2019-06-31 est.", None), ("2020-03-04T25:00:00", None), ("Sept 4, 2020", None),
    ("TBD", None), ("today", None), ("Q3", None), ("pending", None), ("n/a", None), ("", None),
    (None, None), ("Monday", None), ("10:30", None), ("12", None), ("200304", None),
]


@pytest.fixture(scope="module")
def parsed(spark):
    df = spark.createDataFrame([(i, c) for i, (c, _) in enumerate(CASES)], "i int, d string")
    return {r.i: r.p for r in df.select("i", parse_deal_date("d").alias("p")).collect()}


@pytest.mark.parametrize("i", range(len(CASES)), ids=[repr(c[0]) for c in CASES])
def test_date_rule(parsed, i):
    assert parsed[i] == CASES[i][1]


def test_rule_inside_a_filter_matches_projection(spark, odd):
    from pyspark.sql import functions as F
    from dealstar.sources.tables import read_clean
    deals = read_clean(spark, odd, "deal_feed")
    in_filter = deals.where(parse_deal_date("date").isNull()).count()
    in_projection = deals.select(parse_deal_date("date").alias("p")).where(F.col("p").isNull()).count()
    assert in_filter == in_projection
