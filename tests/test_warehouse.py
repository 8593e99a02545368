"""Staging, quality report, star build, export and whole refresh."""

from __future__ import annotations

import glob
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from dealstar import schemas
from dealstar.plans import warehouse
from dealstar.sources.files import MissingInput, read_csv_by_header, write_csv
from dealstar.sources.tables import load_feeds, read_clean, read_table


def _same_multiset(a, b):
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0
    assert b.exceptAll(a).count() == 0


def _raw_csv_feeds(spark, tables_dir, folder):
    files = {}
    for name in schemas.FEEDS:
        raw = read_table(spark, tables_dir, name)
        path = os.path.join(folder, "raw", name)
        write_csv(raw.select(*reversed(raw.columns)), path, single_file=True)
        files[name] = path
    return files


def test_stage_csv_feeds_keeps_every_row(spark, odd):
    folder = tempfile.mkdtemp(prefix="stage-")
    files = _raw_csv_feeds(spark, odd, folder)
    counts = dict(warehouse.stage_csv_feeds(spark, files, os.path.join(folder, "staging")).collect())
    for name, (_, staged) in schemas.FEEDS.items():
        source = read_clean(spark, odd, name)
        assert counts[staged] == source.count()
        _same_multiset(spark.read.parquet(os.path.join(folder, "staging", staged)), source)


def test_notes_with_line_breaks_and_quotes_survive(spark):
    folder = tempfile.mkdtemp(prefix="notes-")
    path = os.path.join(folder, "outreach.csv")
    # Made-up contact rows for the test: a quoted line break, doubled quotes,
    # padding, a null token and a column order unlike the declared one.
    with open(path, "w") as fh:
        fh.write('notes,outreach_id,firm_id,contact_role,date,channel,outcome\n'
                 '"two\nlines, ""quoted""",O1,F1,CFO,2020-01-02,Email,Confirmed \n'
                 '  padded  ,O2,F2,,N/A,Call,\n')
    df = read_csv_by_header(spark, path, schemas.OUTREACH_FEED, multiline=True)
    rows = {r.outreach_id: r for r in df.collect()}
    assert rows["O1"].notes == 'two\nlines, "quoted"'
    assert rows["O1"].outcome == "Confirmed "
    assert rows["O2"].notes == "  padded  "
    assert rows["O2"].date is None and rows["O2"].contact_role is None


def test_missing_feed_fails_before_writing(spark, odd):
    folder = tempfile.mkdtemp(prefix="missing-")
    files = _raw_csv_feeds(spark, odd, folder)
    files["deal_feed"] = os.path.join(folder, "nowhere.csv")
    staging = os.path.join(folder, "staging")
    with pytest.raises(MissingInput):
        warehouse.stage_csv_feeds(spark, files, staging)
    assert not os.path.exists(staging)


def test_header_missing_a_column_fails(spark):
    folder = tempfile.mkdtemp(prefix="header-")
    path = os.path.join(folder, "firms.csv")
    with open(path, "w") as fh:
        fh.write("firm_id,name\nF1,Alder\n")
    with pytest.raises(ValueError):
        read_csv_by_header(spark, path, schemas.FIRM_FEED)


def test_export_round_trip(spark, odd):
    folder = tempfile.mkdtemp(prefix="export-")
    star_dir = os.path.join(folder, "star")
    warehouse.write_star(spark, load_feeds(spark, odd), star_dir)
    counts = dict(warehouse.export_star(spark, star_dir, os.path.join(folder, "exports")).collect())
    for name, table in warehouse.read_star(spark, star_dir).items():
        back = read_csv_by_header(spark, os.path.join(folder, "exports", name), schemas.STAR[name],
                                  multiline=name == "fact_outreach")
        assert counts[name] == table.count()
        _same_multiset(back, table)


def test_export_money_is_plain_decimal(spark):
    folder = tempfile.mkdtemp(prefix="money-")
    df = spark.createDataFrame([("F1", 3500000000.0)], "firm_id string, aum double") \
        .select("firm_id", F.col("aum").cast(schemas.MONEY).alias("aum"))
    write_csv(df, folder, single_file=True)
    text = open(glob.glob(os.path.join(folder, "part-*"))[0]).read()
    assert "3500000000.00" in text and "E" not in text


def test_refresh_twice_equals_once(spark, odd):
    folder = tempfile.mkdtemp(prefix="refresh-")
    first = dict(warehouse.refresh(spark, odd, folder).collect())
    tables_once = {n: df.collect() for n, df in warehouse.read_star(spark, os.path.join(folder, "star")).items()}
    second = dict(warehouse.refresh(spark, odd, folder).collect())
    assert first == second
    assert first["quality_summary"] == 7
    assert first["stg_transaction"] == read_table(spark, odd, "deal_feed").count()
    for name, df in warehouse.read_star(spark, os.path.join(folder, "star")).items():
        assert sorted(map(tuple, df.collect()), key=repr) == sorted(map(tuple, tables_once[name]), key=repr)


def test_refresh_with_missing_lookup_replaces_nothing(spark, odd):
    folder = tempfile.mkdtemp(prefix="refresh-missing-")
    empty = tempfile.mkdtemp(prefix="no-tables-")
    with pytest.raises(MissingInput):
        warehouse.refresh(spark, empty, folder)
    assert os.listdir(folder) == []
