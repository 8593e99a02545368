"""Streaming jobs: restarts and replayed batches give the batch answer."""

from __future__ import annotations

import datetime as dt
import glob
import os
import tempfile
import time

import pytest
from pyspark import TaskContext
from pyspark.sql import Window
from pyspark.sql import functions as F

from dealstar import schemas
from dealstar.functions.dates import parse_deal_date
from dealstar.operators.current import current_deals
from dealstar.sources.tables import read_clean, read_table
from dealstar.streaming import deals as streaming
from tests.compare import normalise


def _land_in_parts(spark, tables_dir, parts):
    """Write the deal feed as ``parts`` files in landing order; return folder and paths."""
    raw = read_table(spark, tables_dir, "deal_feed")
    ordered = raw.withColumn("_part", F.ntile(parts).over(Window.orderBy("received_at")))
    folder = tempfile.mkdtemp(prefix="landing-")
    paths = []
    for i in range(1, parts + 1):
        path = os.path.join(folder, f"deals-{i:03d}.parquet")
        written = os.path.join(folder, f"written-{i:03d}")
        ordered.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(written)
        os.link(glob.glob(os.path.join(written, "part-*.parquet"))[0], path)
        os.utime(path, (time.time() + i, time.time() + i))
        paths.append(path)
    return folder, paths


def _stage_landing(paths, upto):
    """A landing folder holding only the first ``upto`` files."""
    folder = tempfile.mkdtemp(prefix="arrived-")
    for i, path in enumerate(paths[:upto]):
        target = os.path.join(folder, os.path.basename(path))
        os.link(path, target)
        os.utime(target, (time.time() + i, time.time() + i))
    return folder


def _add_files(folder, paths, start):
    for i, path in enumerate(paths[start:], start=start):
        target = os.path.join(folder, os.path.basename(path))
        os.link(path, target)
        os.utime(target, (time.time() + 10 + i, time.time() + 10 + i))


def _finish(query):
    query.awaitTermination()
    assert query.exception() is None


def _drop_last_commit(checkpoint):
    commits = sorted(glob.glob(os.path.join(checkpoint, "commits", "[0-9]*")), key=lambda p: int(os.path.basename(p)))
    last = commits[-1]
    os.remove(last)
    crc = os.path.join(os.path.dirname(last), f".{os.path.basename(last)}.crc")
    if os.path.exists(crc):
        os.remove(crc)


def _same_multiset(a, b):
    got = normalise(tuple(r) for r in a.collect())
    want = normalise(tuple(r) for r in b.select(*a.columns).collect())
    assert got == want, (sum((want - got).values()), sum((got - want).values()))


@pytest.fixture(scope="module")
def landed(spark, odd):
    return _land_in_parts(spark, odd, 4)


def _restart_run(spark, paths, start, out_dir, checkpoint):
    landing = _stage_landing(paths, 2)
    _finish(start(spark, landing, out_dir, checkpoint, max_files_per_trigger=1))
    _add_files(landing, paths, 2)
    _finish(start(spark, landing, out_dir, checkpoint, max_files_per_trigger=1))
    # Pretend the last batch failed before committing: it is replayed on restart.
    _drop_last_commit(checkpoint)
    _finish(start(spark, landing, out_dir, checkpoint, max_files_per_trigger=1))


def test_ingest_each_version_once_across_restarts(spark, odd, landed):
    _, paths = landed
    run = tempfile.mkdtemp(prefix="ingest-")
    _restart_run(spark, paths, streaming.start_deal_ingest, f"{run}/out", f"{run}/ckpt")
    deals = read_clean(spark, odd, "deal_feed")
    expected = deals.where(F.col("tx_id").isNotNull()).dropDuplicates(["tx_id", "received_at"])
    _same_multiset(streaming.read_ingested(spark, f"{run}/out"), expected)
    _same_multiset(streaming.read_ingest_quarantine(spark, f"{run}/out"),
                   deals.where(F.col("tx_id").isNull()))


def test_monthly_volume_applies_corrections_across_restarts(spark, odd, landed):
    _, paths = landed
    run = tempfile.mkdtemp(prefix="monthly-")
    _restart_run(spark, paths, streaming.start_monthly_volume, f"{run}/out", f"{run}/ckpt")
    cur = current_deals(read_clean(spark, odd, "deal_feed"))
    expected = (cur.withColumn("month", F.last_day(parse_deal_date("date")))
                .where(F.col("month").isNotNull()).groupBy("month")
                .agg(F.count(F.lit(1)).alias("deals"),
                     F.coalesce(F.sum("amount_usd"), F.lit(0)).cast(schemas.TOTAL_MONEY).alias("total_usd")))
    _same_multiset(streaming.read_monthly_volume(spark, f"{run}/out"), expected)


def test_daily_counts_are_computed_by_many_tasks(spark):
    task = F.udf(lambda _: TaskContext.get().partitionId(), "long")
    counts = spark.range(0, 4, 1, 4).select(
        F.date_add(F.lit(dt.date(2024, 1, 1)), F.col("id").cast("int")).alias("landed_on"),
        *[task("id").alias(f.name) for f in streaming.DAILY_QUALITY_SCHEMA.fields[1:]])
    folder = tempfile.mkdtemp(prefix="daily-")
    streaming._daily_batch(f"{folder}/daily")(counts, 0)
    found = streaming.read_snapshot(spark, f"{folder}/daily", streaming.DAILY_QUALITY_SCHEMA).collect()
    assert len({r["rows"] for r in found}) == 4


def test_repeated_versions_are_dropped_after_one_shuffle(spark, smoke):
    from dealstar.sources.tables import read_clean
    from dealstar.streaming.deals import distinct_versions
    deals = read_clean(spark, smoke, "deal_feed").where("tx_id is not null")
    found = distinct_versions(deals.unionByName(deals))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "Aggregate" in plan and "Aggregate" not in plan[plan.index("Exchange"):]
    assert found.count() == deals.select("tx_id", "received_at").distinct().count()
