"""The warehouse refresh: stage feeds, report quality, build and export the star.

Every job writes under a warehouse folder and replaces what it writes, so
rerunning it - also after a stop midway - leaves the same tables as one
clean run. Inputs are checked before anything is replaced. Row counts are
taken from the written Parquet tables (footer metadata, no data scan).
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import types as T

from dealstar import schemas
from dealstar.functions.dates import parse_deal_date
from dealstar.functions.nulls import nullify_tokens
from dealstar.functions.sql_text import CLEAN_CTES, FACT_CTE
from dealstar.operators import analytics, quality, star
from dealstar.operators.inference import column_types, measured_types, type_measures, typed, with_kinds
from dealstar.operators.rules import enforce_rules
from dealstar.operators.star import label_sector
from dealstar.session import new_run_dir
from dealstar.sources.files import (
    read_csv_by_header, read_csv_text, read_lookup_csv, require_paths, write_csv, write_parquet)
from dealstar.sources.tables import Feeds, load_feeds, read_table, table_path

REPORT_SCHEMA = T.StructType([T.StructField("metric", T.StringType()),
                              T.StructField("value", T.DoubleType())])
COUNTS_SCHEMA = T.StructType([T.StructField("table_name", T.StringType()),
                              T.StructField("row_count", T.LongType())])


def _counts(spark: SparkSession, counts: list[tuple[str, int]]) -> DataFrame:
    return spark.createDataFrame(counts, COUNTS_SCHEMA)


# Independent table writes submitted at once; Spark schedules their jobs side
# by side, so small tables do not leave cores idle while a large one runs.
CONCURRENT_WRITES = 4
# Rows from which the types of a feed without a schema are expected, before all rows settle them.
FIRST_ROWS = 1000


def _write_all(jobs: list[tuple[str, Callable[[], int]]]) -> list[tuple[str, int]]:
    """Run ``(name, write-and-count)`` jobs concurrently; keep their order.

    The first failure is raised once every job has finished.
    """
    with ThreadPoolExecutor(max_workers=CONCURRENT_WRITES) as pool:
        futures = [(name, pool.submit(job)) for name, job in jobs]
        return [(name, future.result()) for name, future in futures]


def _folder(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}"


def stage_csv_feeds(spark: SparkSession, feed_files: Mapping[str, str], staging_dir: str) -> DataFrame:
    """Load the four CSV feeds by header name into Parquet staging tables.

    ``feed_files`` maps ``firm_feed``, ``fund_feed``, ``deal_feed`` and
    ``outreach_feed`` to CSV paths. All four must exist before any staging
    table is replaced. Returns ``(table_name, row_count)`` per staging table.
    """
    require_paths(spark, [feed_files[name] for name in schemas.FEEDS])

    def stage(name, schema, staged_name):
        df = read_csv_by_header(spark, feed_files[name], schema)
        target = _folder(staging_dir, staged_name)
        write_parquet(df, target)
        return spark.read.parquet(target).count()

    return _counts(spark, _write_all([
        (staged_name, lambda n=name, s=schema, t=staged_name: stage(n, s, t))
        for name, (schema, staged_name) in schemas.FEEDS.items()]))


def stage_tables(spark: SparkSession, tables_dir: str, staging_dir: str) -> DataFrame:
    """Stage the delivered Parquet feeds (null tokens nulled) - same tables as from CSV."""
    require_paths(spark, [table_path(tables_dir, n) for n in schemas.FEEDS])

    def stage(name, staged_name):
        target = _folder(staging_dir, staged_name)
        write_parquet(nullify_tokens(read_table(spark, tables_dir, name)), target)
        return spark.read.parquet(target).count()

    return _counts(spark, _write_all([
        (staged_name, lambda n=name, t=staged_name: stage(n, t))
        for name, (_, staged_name) in schemas.FEEDS.items()]))


def read_staged(spark: SparkSession, staging_dir: str, tables_dir: str,
                lookup_files: Mapping[str, str] | None = None) -> Feeds:
    """Staged feeds plus the two lookups (CSV files when given, else delivered tables)."""
    def staged(name):
        return spark.read.parquet(_folder(staging_dir, schemas.FEEDS[name][1]))
    if lookup_files:
        lookups = {n: read_lookup_csv(spark, lookup_files[n], schema)
                   for n, schema in schemas.LOOKUPS.items()}
    else:
        lookups = {n: nullify_tokens(read_table(spark, tables_dir, n)) for n in schemas.LOOKUPS}
    return Feeds(firms=staged("firm_feed"), funds=staged("fund_feed"), deals=staged("deal_feed"),
                 outreach=staged("outreach_feed"), countries=lookups["country_lookup"],
                 sectors=lookups["sector_lookup"])


def write_quality_report(spark: SparkSession, feeds: Feeds, report_path: str) -> DataFrame:
    """Compute the seven metrics and write them as one CSV file, in fixed order.

    Metrics gate nothing. Returns the report as read back from the file.
    """
    report = quality.quality_report(feeds.firms, feeds.funds, feeds.deals)
    write_csv(report.orderBy("position").drop("position"), report_path, single_file=True)
    return (spark.read.options(header=True).schema(REPORT_SCHEMA).csv(report_path))


def star_database(star_dir: str) -> str:
    """Catalog database holding the star stored at ``star_dir``."""
    return "star_" + hashlib.sha1(star_dir.rstrip("/").encode()).hexdigest()[:12]


def declare_star(spark: SparkSession, star_dir: str) -> str:
    """Declare the six star tables (if absent) at their folders under ``star_dir``.

    The tables live in a catalog database of their own, located at
    ``star_dir``, so two warehouses never share a table name. Returns the
    database name.
    """
    database = star_database(star_dir)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{star_dir.rstrip('/')}'")
    for name, schema in schemas.STAR.items():
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        spark.sql(f"CREATE TABLE IF NOT EXISTS {database}.{name} ({columns}) USING parquet "
                  f"LOCATION '{_folder(star_dir, name)}'")
    return database


def replace_star(spark: SparkSession, tables: Mapping[str, DataFrame], star_dir: str) -> DataFrame:
    """Replace the contents of the six star tables; ``(table_name, row_count)`` per table."""
    database = declare_star(spark, star_dir)

    def replace(name, df):
        target = _folder(star_dir, name)
        write_parquet(df, target)
        spark.catalog.refreshTable(f"{database}.{name}")
        return spark.read.parquet(target).count()

    return _counts(spark, _write_all([(name, lambda n=name, d=df: replace(n, d)) for name, df in tables.items()]))


def write_star(spark: SparkSession, feeds: Feeds, star_dir: str) -> DataFrame:
    """Build all six star tables from the feeds and replace their contents."""
    return replace_star(spark, star.build_star(feeds), star_dir)


def write_valid_star(spark: SparkSession, feeds: Feeds, star_dir: str, aside_dir: str) -> DataFrame:
    """Like :func:`write_star`, but only with rows that keep every declared rule.

    The source rows set aside are written to ``aside_dir``, a folder per star
    table, with all their columns. Returns ``(table_name, kept, set_aside)``.
    """
    settled = enforce_rules(feeds)
    kept = replace_star(spark, {name: star.project(rows, schemas.STAR[name]) for name, (rows, _) in settled.items()}, star_dir)

    def put_aside(name, rows):
        write_parquet(rows, _folder(aside_dir, name))
        return spark.read.parquet(_folder(aside_dir, name)).count()

    aside = _counts(spark, _write_all([(name, lambda n=name, r=rows: put_aside(n, r)) for name, (_, rows) in settled.items()]))
    return kept.withColumnRenamed("row_count", "kept").join(aside.withColumnRenamed("row_count", "set_aside"), "table_name")


def read_star(spark: SparkSession, star_dir: str) -> dict[str, DataFrame]:
    return {name: spark.read.schema(schema).parquet(_folder(star_dir, name))
            for name, schema in schemas.STAR.items()}


def export_star(spark: SparkSession, star_dir: str, export_dir: str) -> DataFrame:
    """Write each star table as a headered CSV folder; ``(table_name, row_count)``."""
    def export(name, df):
        write_csv(df, _folder(export_dir, name))
        return df.count()

    return _counts(spark, _write_all([
        (name, lambda n=name, d=df: export(n, d)) for name, df in read_star(spark, star_dir).items()]))


def load_dashboard(spark: SparkSession, fact_csv: str, sector_csv: str) -> DataFrame:
    """Read exported deal facts and sectors back by header; parse dates, label sectors."""
    fact = read_csv_by_header(spark, fact_csv, schemas.FACT_TRANSACTION)
    sectors = read_csv_by_header(spark, sector_csv, schemas.DIM_SECTOR)
    labelled = label_sector(fact, sectors)
    return labelled.select("tx_id", "firm_id", parse_deal_date("date").alias("deal_date"),
                           "sector", "amount_usd")


def load_panels(spark: SparkSession, export_dir: str) -> DataFrame:
    """All dashboard panels from the exported firm, sector, deal and outreach tables in ``export_dir``."""
    firms, sectors, deals, outreach = (
        read_csv_by_header(spark, _folder(export_dir, name), schemas.STAR[name])
        for name in ("dim_firm", "dim_sector", "fact_transaction", "fact_outreach"))
    return analytics.dashboard_panels(firms, sectors, deals, outreach)


def infer_feeds(spark: SparkSession, feed_files: Mapping[str, str], staging_dir: str) -> DataFrame:
    """Stage CSV files without a declared schema, with every column they have.

    ``feed_files`` maps staging table names to files. Types follow from all
    rows (:func:`~dealstar.operators.inference.measured_types`). All files must exist before any
    table is replaced. Returns ``table_name``, ``position``, ``column_name``, ``type`` and ``filled`` per column.

    A table is written in the types that its first rows suggest, while all
    rows are measured. Only if these then call for other types is it written again.
    """
    require_paths(spark, feed_files.values())
    found = []

    def stage(name, path):
        text = read_csv_text(spark, path)
        expected = column_types(text.limit(FIRST_ROWS))
        strings = {column for column, kind, _ in expected if kind == "string"}  # no further row can change that
        measured = Observation()
        rows = with_kinds(text, strings).observe(measured, *type_measures(text.columns, strings))
        write_parquet(typed(rows, expected), _folder(staging_dir, name))
        columns = measured_types(text.columns, measured.get, strings)
        if [kind for _, kind, _ in columns] != [kind for _, kind, _ in expected]:
            write_parquet(typed(text, columns), _folder(staging_dir, name))
        found.extend((name, i, *column) for i, column in enumerate(columns, 1))
        return len(columns)

    _write_all([(name, lambda n=name, p=path: stage(n, p)) for name, path in feed_files.items()])
    return spark.createDataFrame(sorted(found), "table_name string, position int, column_name string, type string, filled long")


def refresh(spark: SparkSession, tables_dir: str, warehouse_dir: str,
            feed_files: Mapping[str, str] | None = None,
            lookup_files: Mapping[str, str] | None = None) -> DataFrame:
    """Whole refresh: stage, report quality, build the star, export it.

    Feeds come from ``feed_files`` (CSV) when given, else from the delivered
    Parquet tables in ``tables_dir``; lookups likewise from ``lookup_files``
    (CSV, numbered in file order) or from ``tables_dir``.
    Every input is checked before anything is replaced; poor quality never
    stops or changes the run. Returns ``(table_name, row_count)`` for each
    staging table, the quality report and each star table.
    """
    inputs = list(lookup_files.values()) if lookup_files else \
        [table_path(tables_dir, n) for n in schemas.LOOKUPS]
    inputs += list(feed_files.values()) if feed_files else \
        [table_path(tables_dir, n) for n in schemas.FEEDS]
    require_paths(spark, inputs)
    staging_dir = _folder(warehouse_dir, "staging")
    staged = (stage_csv_feeds(spark, feed_files, staging_dir) if feed_files
              else stage_tables(spark, tables_dir, staging_dir))
    feeds = read_staged(spark, staging_dir, tables_dir, lookup_files)
    report = write_quality_report(spark, feeds, _folder(warehouse_dir, "reports/quality_summary"))
    report_count = spark.createDataFrame([("quality_summary", report.count())], COUNTS_SCHEMA)
    star_dir = _folder(warehouse_dir, "star")
    built = write_star(spark, feeds, star_dir)
    export_star(spark, star_dir, _folder(warehouse_dir, "exports"))
    return staged.unionByName(report_count).unionByName(built)


# Jobs over the delivered tables, writing under a fresh folder of the shared
# checkpoint location.

def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = new_run_dir(spark, "quality-report")
    return write_quality_report(spark, load_feeds(spark, tables_dir), _folder(run, "quality_summary"))


def build_star(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = new_run_dir(spark, "build-star")
    return write_star(spark, load_feeds(spark, tables_dir), _folder(run, "star"))


def enforce_star_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = new_run_dir(spark, "enforce-rules")
    return write_valid_star(spark, load_feeds(spark, tables_dir), _folder(run, "star"), _folder(run, "set_aside"))


def export_star_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = new_run_dir(spark, "export-star")
    write_star(spark, load_feeds(spark, tables_dir), _folder(run, "star"))
    return export_star(spark, _folder(run, "star"), _folder(run, "exports"))


def refresh_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    return refresh(spark, tables_dir, new_run_dir(spark, "refresh"))


# Reference SQL (DuckDB, over the delivered tables) for the row counts above.

_STAGED_COUNTS = """
SELECT 'stg_firm' AS table_name, count(*) AS row_count FROM firm_feed
UNION ALL SELECT 'stg_fund', count(*) FROM fund_feed
UNION ALL SELECT 'stg_transaction', count(*) FROM deal_feed
UNION ALL SELECT 'stg_outreach', count(*) FROM outreach_feed"""

_STAR_COUNTS = """
SELECT 'dim_firm' AS table_name, count(*) AS row_count FROM firms
UNION ALL SELECT 'dim_fund', count(*) FROM funds
UNION ALL SELECT 'dim_geo', count(*) FROM geo
UNION ALL SELECT 'dim_sector', count(*) FROM sectors
UNION ALL SELECT 'fact_transaction', count(*) FROM fact
UNION ALL SELECT 'fact_outreach', count(*) FROM outreach"""

STAGE_FEEDS_SQL = _STAGED_COUNTS.strip()

BUILD_STAR_SQL = CLEAN_CTES + ", " + FACT_CTE + _STAR_COUNTS

EXPORT_STAR_CSV_SQL = BUILD_STAR_SQL

REFRESH_WAREHOUSE_SQL = CLEAN_CTES + ", " + FACT_CTE + _STAGED_COUNTS + """
UNION ALL SELECT 'quality_summary', 7""" + "\nUNION ALL" + _STAR_COUNTS
