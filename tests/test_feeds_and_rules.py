"""Parallel CSV records, inferred column types, enforced star rules and the dashboard panels, on small made-up rows."""

from __future__ import annotations

import os
import random
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from dealstar import schemas
from dealstar.functions.nulls import nullify_tokens
from dealstar.operators import audits
from dealstar.operators.inference import column_types, typed
from dealstar.operators.rules import enforce_rules
from dealstar.operators.star import build_star
from dealstar.plans import warehouse
from dealstar.sources.files import MissingInput, read_csv_text, write_csv
from dealstar.sources.records import find_stretches, read_lines
from dealstar.sources.tables import load_feeds

BITS = ["a", ",", '"', "\n", "\r\n", " ", "é", "漢", "NA", "\\", "xxxxx", "'", "\t", ";", "\n\n"]


def rows_of(df) -> list[str]:
    return sorted(map(repr, map(tuple, df.collect())))


@pytest.mark.parametrize("split", ["128m", "2000", "200"])
def test_records_survive_any_split(spark, split):
    """Files cut at every kind of place give the source rows, line breaks in fields included."""
    rng = random.Random(1)
    rows = [(str(i), "".join(rng.choices(BITS, k=rng.randint(0, 12))), "".join(rng.choices(BITS, k=rng.randint(0, 40)))) for i in range(400)]
    source = spark.createDataFrame(rows, "id string, `a b` string, notes string").repartition(2)
    path = os.path.join(tempfile.mkdtemp(prefix="records-"), "feed")
    write_csv(source, path)
    before = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", split)
        spark.conf.set("spark.sql.files.openCostInBytes", "1")
        found = read_csv_text(spark, path)
        if split == "200":
            assert found.rdd.getNumPartitions() > 50
        assert rows_of(found) == rows_of(nullify_tokens(source))
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def test_records_with_windows_line_ends_and_blank_lines(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="records-"), "feed.csv")
    with open(path, "w", newline="") as f:
        f.write('id,notes\r\n1,"two\r\nlines"\r\n\r\n2,last')
    assert sorted(map(tuple, read_csv_text(spark, path).collect())) == [("1", "two\r\nlines"), ("2", "last")]


def test_files_without_line_breaks_in_fields_are_read_line_by_line(spark):
    folder = tempfile.mkdtemp(prefix="records-")
    for name, notes in (("plain", 'a ""b"", c'), ("broken", "a\nb")):
        with open(f"{folder}/{name}.csv", "w") as f:
            f.write(f'id,notes\n1,"{notes}"\n\n2,NA\n')
    plain, broken = (read_csv_text(spark, f"{folder}/{name}.csv") for name in ("plain", "broken"))
    assert sorted(map(tuple, plain.collect())) == [("1", 'a "b", c'), ("2", None)]
    assert sorted(map(tuple, broken.collect())) == [("1", "a\nb"), ("2", None)]
    assert "MapInArrow" not in plain._jdf.queryExecution().toString()
    assert "MapInArrow" in broken._jdf.queryExecution().toString()


def test_only_cut_stretches_are_read_again(spark):
    """Made-up firms, one with a line break in its name, in a file that many tasks read."""
    folder = tempfile.mkdtemp(prefix="stretches-")
    names = ['"two\nlines"' if i == 500 else f"firm {i}" for i in range(1000)]
    with open(f"{folder}/firms.csv", "w") as f:
        f.write("firm_id,name\n" + "".join(f"{i},{name}\n" for i, name in enumerate(names)))
    before = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
        spark.conf.set("spark.sql.files.openCostInBytes", "1")
        stretches = find_stretches(read_lines(spark, f"{folder}/firms.csv"))
        assert len(stretches.inside) > 10 and len(stretches.cut) <= 2 and not stretches.plain
        found = warehouse.infer_feeds(spark, {"stg_firm": f"{folder}/firms.csv"}, f"{folder}/staging")
        assert sorted(map(tuple, found.collect())) == [("stg_firm", 1, "firm_id", "bigint", 1000), ("stg_firm", 2, "name", "string", 1000)]
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def test_column_types_follow_all_rows(spark):
    cases = {
        "bigint": ["1", " -7 ", "+0012", None], "double": ["1", "2.50", "-.5e3", " inf "], "boolean": ["true", "FALSE", None, "True"],
        "string": ["1", "2", "3", "2020-01-02"]}
    more = {"too long": ["9223372036854775808", "1", None, None], "empty": [None] * 4, "mixed": ["true", "1", None, None], "spaced `x`": [" true"] * 4}
    columns = cases | more
    table = spark.createDataFrame(list(zip(*columns.values(), strict=True)), ", ".join(f"`{c.replace('`', '``')}` string" for c in columns))
    found = column_types(table)
    assert [(name, kind) for name, kind, _ in found] == [(k, k) for k in cases] + \
        [("too long", "double"), ("empty", "double"), ("mixed", "string"), ("spaced `x`", "string")]
    assert [n for *_, n in found] == [3, 4, 3, 4, 2, 0, 2, 4]
    values = typed(table, found).collect()
    assert [r[0] for r in values] == [1, -7, 12, None] and [r[1] for r in values] == [1.0, 2.5, -500.0, float("inf")]
    assert [r["boolean"] for r in values] == [True, False, None, True] and values[0]["spaced `x`"] == " true"


def test_feeds_without_schema_keep_further_columns(spark):
    folder = tempfile.mkdtemp(prefix="inferred-")
    with open(f"{folder}/firms.csv", "w") as f:
        f.write("firm_id,aum,founded\nF1,12.50,1999\nF1,12.50,1999\nN/A,,2001\n")
    found = warehouse.infer_feeds(spark, {"stg_firm": f"{folder}/firms.csv"}, f"{folder}/staging")
    assert sorted(map(tuple, found.collect())) == [
        ("stg_firm", 1, "firm_id", "string", 2), ("stg_firm", 2, "aum", "double", 2), ("stg_firm", 3, "founded", "bigint", 3)]
    staged = spark.read.parquet(f"{folder}/staging/stg_firm")
    assert sorted(map(tuple, staged.collect()), key=str) == [("F1", 12.5, 1999), ("F1", 12.5, 1999), (None, None, 2001)]
    with pytest.raises(MissingInput):
        warehouse.infer_feeds(spark, {"stg_firm": f"{folder}/nothing.csv"}, f"{folder}/staging")


@pytest.mark.parametrize("which", ["smoke", "odd"])
def test_valid_star_breaks_no_rule_and_loses_no_row(spark, request, which):
    feeds = load_feeds(spark, request.getfixturevalue(which))
    folder = tempfile.mkdtemp(prefix="rules-")
    counts = {r["table_name"]: r for r in warehouse.write_valid_star(spark, feeds, f"{folder}/star", f"{folder}/aside").collect()}
    star = warehouse.read_star(spark, f"{folder}/star")
    for audit in (audits.audit_primary_keys, audits.audit_not_null, audits.audit_foreign_keys, audits.audit_checks):
        assert all(r["violations"] == 0 for r in audit(star).collect())
    sources = dict(zip(("dim_firm", "dim_fund", "fact_transaction", "fact_outreach", "dim_geo", "dim_sector"),
                       (feeds.firms, feeds.funds, feeds.deals, feeds.outreach, feeds.countries, feeds.sectors), strict=True))
    for table, source in sources.items():
        aside = spark.read.parquet(f"{folder}/aside/{table}")
        assert counts[table]["kept"] == star[table].count() and counts[table]["set_aside"] == aside.count()
        assert counts[table]["kept"] + counts[table]["set_aside"] == source.count()
        assert aside.exceptAll(source).count() == 0
        shared = [c for c in star[table].columns if c in source.columns]
        assert source.select(shared).exceptAll(aside.select(shared)).exceptAll(star[table].select(shared)).count() == 0


def test_deals_are_settled_without_comparing_whole_rows(spark, smoke):
    kept, aside = enforce_rules(load_feeds(spark, smoke))["fact_transaction"]
    for rows in (kept, aside):
        assert "Aggregate" not in rows._jdf.queryExecution().optimizedPlan().toString()


def test_latest_version_is_never_replaced_by_an_older_one(spark, smoke):
    """Made-up deals: a correction to a negative amount takes its deal out; funds whose firm is gone go too."""
    feeds = load_feeds(spark, smoke)

    def rows(schema, *values):
        return spark.createDataFrame([tuple(v.get(f.name) for f in schema.fields) for v in values], schema)

    import datetime as dt
    day = dt.datetime(2024, 1, 1)
    deal = {"firm_id": "F1", "date": "TBD", "amount_usd": Decimal(5), "received_at": day}
    made = type(feeds)(
        firms=rows(schemas.FIRM_FEED, {"firm_id": "F1", "name": "One"}, {"firm_id": "F1"}, {"firm_id": "F2"}),
        funds=rows(schemas.FUND_FEED, {"fund_id": "U1", "firm_id": "F2", "fund_name": "x"}, {"fund_id": "U2", "firm_id": "F1", "fund_name": "y"}),
        deals=rows(schemas.DEAL_FEED, deal | {"tx_id": "T1"}, deal | {"tx_id": "T1", "amount_usd": Decimal(-5), "received_at": day.replace(day=2)},
                   deal | {"tx_id": "T2", "fund_id": "U1"}, deal | {"tx_id": "T3", "fund_id": "U2", "amount_usd": None}, deal),
        outreach=rows(schemas.OUTREACH_FEED, {"outreach_id": "O1", "firm_id": "F1"}, {"outreach_id": "O2"}),
        countries=feeds.countries, sectors=feeds.sectors)
    folder = tempfile.mkdtemp(prefix="rules-")
    warehouse.write_valid_star(spark, made, f"{folder}/star", f"{folder}/aside")
    star = warehouse.read_star(spark, f"{folder}/star")
    keys = {t: [r[0] for r in star[t].collect()] for t in ("dim_firm", "dim_fund", "fact_transaction", "fact_outreach")}
    assert keys == {"dim_firm": ["F1"], "dim_fund": ["U2"], "fact_transaction": ["T3"], "fact_outreach": ["O1"]}


def test_panels_from_exports(spark, odd):
    folder = tempfile.mkdtemp(prefix="panels-")
    feeds = load_feeds(spark, odd)
    for name, table in build_star(feeds).items():
        write_csv(table, f"{folder}/{name}")
    found = warehouse.load_panels(spark, folder).cache()
    for panel, label, value in [("outreach_outcomes", "outcome", feeds.outreach.where("outcome is not null")),
                                ("top_firms_by_aum", "name", None)]:
        rows = found.where(F.col("panel") == panel).orderBy("position").collect()
        assert [r["position"] for r in rows] == list(range(1, len(rows) + 1))
        assert [r["value"] for r in rows] == sorted((r["value"] for r in rows), reverse=True)
        if value is not None:
            want = {r[0]: r[1] for r in value.groupBy(label).count().collect()}
            assert {r["label"]: r["value"] for r in rows} == want
    months = [r["label"] for r in found.where("panel = 'monthly_volume'").orderBy("position").collect()]
    assert months == sorted(months) and months[0].endswith("-01-31")
    assert found.where("panel = 'deal_count_by_sector' and label is null").count() == 1


def test_feeds_without_schema_are_written_once_unless_later_rows_change_a_type(spark, monkeypatch):
    """Made-up firms; in one file the last row's amount and year are no numbers, in another there is no row."""
    folder = tempfile.mkdtemp(prefix="inferred-")
    rows = "".join(f"F{i},{i}.50,{i},\n" for i in range(warehouse.FIRST_ROWS + 500))
    for name, last in (("steady", rows + "F,1,2,\n"), ("turning", rows + "F,unknown,2.5,true\n"), ("empty", "")):
        with open(f"{folder}/{name}.csv", "w") as f:
            f.write("firm_id,aum,founded,active\n" + last)
    written = []
    write = warehouse.write_parquet
    monkeypatch.setattr(warehouse, "write_parquet", lambda df, path: (written.append(os.path.basename(path)), write(df, path)))
    found = warehouse.infer_feeds(spark, {n: f"{folder}/{n}.csv" for n in ("steady", "turning", "empty")}, f"{folder}/staging")
    n = warehouse.FIRST_ROWS + 501
    assert [tuple(r) for r in found.orderBy("table_name", "position").select("type", "filled").collect()] == [
        *[("double", 0)] * 4, ("string", n), ("double", n), ("bigint", n), ("double", 0),
        ("string", n), ("string", n), ("double", n), ("boolean", 1)]
    assert sorted(written) == ["empty", "steady", "turning", "turning"]
    staged = spark.read.parquet(f"{folder}/staging/turning")
    assert tuple(staged.where("firm_id = 'F'").first()) == ("F", "unknown", 2.5, True)
    assert staged.count() == n and [kind for _, kind in staged.dtypes] == ["string", "string", "double", "boolean"]
