"""Loads, streams and joins on inputs that are easy to lose rows on: all rows here are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from dealstar import schemas
from dealstar.functions.dates import parse_deal_date
from dealstar.operators.graph import component_of
from dealstar.operators.joins import is_small, salted_join
from dealstar.plans import maintenance, streams
from dealstar.sources.files import read_csv_by_header, write_csv
from dealstar.streaming import deals as streaming


def deal(tx_id, received_at, **fields):
    row = dict.fromkeys(schemas.DEAL_COLUMNS) | {"tx_id": tx_id, "received_at": received_at, "date": "2020-01-02"} | fields
    return tuple(row[c] for c in schemas.DEAL_COLUMNS)


def stored(spark, folder, rows, parts=2):
    """A tables folder whose deal table is a folder of part files."""
    spark.createDataFrame(rows, schemas.DEAL_FEED).repartition(parts).write.parquet(f"{folder}/deal_feed.parquet")
    return str(folder)


LATE = [deal("T1", dt.datetime(2020, 12, 30)), deal("T2", dt.datetime(2020, 12, 31, 0, 0, 1)),
        deal("T3", dt.datetime(2020, 12, 31, 23, 59, 59, 999999)), deal("T3", dt.datetime(2021, 12, 31, 12))]


def test_rows_landing_late_on_the_last_day_are_loaded(spark, tmp_path):
    tables = stored(spark, tmp_path, LATE)
    assert maintenance.incremental_deal_load(spark, tables).count() == 4
    assert maintenance.upsert_deal_corrections(spark, tables).count() == 3


def test_empty_feed_loads_no_rows(spark, tmp_path):
    tables = stored(spark, tmp_path, [])
    assert maintenance.incremental_deal_load(spark, tables).count() == 0
    assert maintenance.upsert_deal_corrections(spark, tables).count() == 0


def test_streams_read_a_table_stored_as_a_folder(spark, tmp_path):
    tables = stored(spark, tmp_path, LATE)
    assert streams.stream_deal_ingest(spark, tables).count() == 4
    assert [r["deals"] for r in streams.stream_monthly_volume(spark, tables).collect()] == [3]
    assert sum(r["rows"] for r in streams.stream_quality_counts(spark, tables).collect()) == 4


START = {"staged": (streaming.start_deal_ingest, streaming.read_ingested), "monthly": (streaming.start_monthly_volume, streaming.read_monthly_volume),
         "daily": (streaming.start_quality_counts, streaming.read_quality_counts)}


@pytest.mark.parametrize("table", START)
def test_stream_restarts_after_a_stop_in_its_first_batch(spark, tmp_path, table):
    source = stored(spark, tmp_path / "in", LATE) + "/deal_feed.parquet"
    os.makedirs(tmp_path / "out" / table / "batch_id=0" / "_temporary" / "0")
    start, read = START[table]
    start(spark, source, str(tmp_path / "out"), str(tmp_path / "ckpt")).awaitTermination()
    assert read(spark, str(tmp_path / "out")).count() > 0


@pytest.mark.parametrize("table", START)
def test_stream_accepts_batches_without_deal_ids(spark, tmp_path, table):
    source = stored(spark, tmp_path / "in", [deal(None, dt.datetime(2020, 1, 1))]) + "/deal_feed.parquet"
    start, read = START[table]
    for _ in range(2):
        start(spark, source, str(tmp_path / "out"), str(tmp_path / "ckpt")).awaitTermination()
    assert read(spark, str(tmp_path / "out")).count() == (1 if table == "daily" else 0)


def test_line_breaks_survive_a_csv_round_trip(spark, tmp_path):
    firms = spark.createDataFrame([("F1", "Alder\nPartners", 'a "quoted", name', None, None)], schemas.FIRM_FEED)
    write_csv(firms.withColumn("rating", F.lit("A")), str(tmp_path / "firms"))
    assert read_csv_by_header(spark, str(tmp_path / "firms"), schemas.FIRM_FEED).collect() == firms.collect()
    kept = read_csv_by_header(spark, str(tmp_path / "firms"), schemas.FIRM_FEED, keep_extra=True)
    assert kept.columns == [*firms.columns, "rating"] and kept.first()["rating"] == "A"


def test_date_before_a_line_break_is_read(spark):
    texts = spark.createDataFrame([("2020-01-02\n",), ("2020-01-02 \n",), ("3 Jan 2020\n",)], "t string")
    assert [r[0] for r in texts.select(parse_deal_date("t")).collect()] == [dt.date(2020, 1, 2)] * 2 + [dt.date(2020, 1, 3)]


def test_long_chain_is_one_component(spark):
    chain = spark.range(400).select(F.format_string("n%04d", "id").alias("src"), F.format_string("n%04d", F.col("id") + 1).alias("dst"))
    found = component_of(chain.repartition(4)).collect()
    assert len(found) == 401 and {r["component"] for r in found} == {"n0000"}


def test_null_keys_are_spread_over_tasks(spark):
    big = spark.range(20_000).select(F.when(F.col("id") % 10 == 0, F.col("id")).alias("k"), F.col("id").alias("v"))
    small = spark.range(0, 20_000, 10).select(F.col("id").alias("sk"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        tasks = salted_join(big, small, [("k", "sk")], "left").where("k is null").groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert len(tasks) >= 4 and sum(r["count"] for r in tasks) == 18_000


def test_wide_rows_are_not_small(spark):
    wide = spark.range(100).select(F.repeat(F.lit("x"), 10_000).alias("t"))
    assert is_small(wide) and not is_small(wide, max_bytes=100_000) and not is_small(wide, max_rows=99)
