"""Skew-safe joins give the same rows as a plain join, hot keys included."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from dealstar.operators.joins import keyed_join, salted_join


@pytest.fixture(scope="module")
def sides(spark):
    # A hot key holding about a third of the rows, a null key and a key the
    # small side lacks.
    big = spark.range(3000).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot"))
        .when(F.col("id") % 101 == 0, F.lit(None))
        .when(F.col("id") % 7 == 0, F.lit("missing"))
        .otherwise(F.concat(F.lit("k"), (F.col("id") % 50).cast("string"))).alias("k"),
        F.col("id").alias("v"))
    small = spark.createDataFrame([("hot", 1), (None, 2)] + [(f"k{i}", i) for i in range(50)],
                                  "sk string, w long")
    return big, small


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("null_safe", [False, True])
def test_salted_join_equals_plain_join(spark, sides, how, null_safe):
    big, small = sides
    cond = big["k"].eqNullSafe(small["sk"]) if null_safe else big["k"] == small["sk"]
    plain = big.join(small, cond, how)
    salted = salted_join(big, small, [("k", "sk")], how, null_safe, buckets=8, hot_key_rows=500)
    assert sorted(map(tuple, salted.collect()), key=repr) == sorted(map(tuple, plain.collect()), key=repr)


def test_every_key_salted_when_hot_keys_are_many(spark, sides):
    big, small = sides
    plain = big.join(small, big["k"] == small["sk"], "left")
    salted = salted_join(big, small, [("k", "sk")], "left", buckets=4, hot_key_rows=1)
    assert sorted(map(tuple, salted.collect()), key=repr) == sorted(map(tuple, plain.collect()), key=repr)


def test_keyed_join_falls_back_beyond_the_broadcast_bound(spark, sides):
    big, small = sides
    plain = big.join(small, big["k"] == small["sk"], "inner")
    joined = keyed_join(big, small, [("k", "sk")], "inner", max_rows=10)
    assert sorted(map(tuple, joined.collect()), key=repr) == sorted(map(tuple, plain.collect()), key=repr)
    assert "__salt" in joined._jdf.queryExecution().executedPlan().toString()
