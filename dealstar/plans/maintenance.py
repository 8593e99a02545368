"""Keeping staged and current deals up to date: windows, upserts, quarantine.

Writes are idempotent per unit of work - a landing window, a merge version
or a validation run - so a rerun, or a run resumed after a stop, neither
loses nor repeats rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dealstar import schemas
from dealstar.functions.sql_text import CLEAN_CTES
from dealstar.functions.times import ntz_literal
from dealstar.operators import current as current_ops
from dealstar.operators.current import CURRENT_DEALS_SQL, SNAPSHOT_DIFF_SQL, snapshot_diff
from dealstar.operators.quality import flag_deals
from dealstar.session import new_run_dir, path_exists
from dealstar.sources.files import write_parquet
from dealstar.sources.tables import read_clean
from dealstar.sources.versioned import merge_rows, read_latest

WINDOW_LOG_SCHEMA = T.StructType([
    T.StructField("window_since", T.TimestampNTZType()),
    T.StructField("window_until", T.TimestampNTZType()),
    T.StructField("rows", T.LongType()),
])


def _ts(value) -> dt.datetime:
    return value if isinstance(value, dt.datetime) else dt.datetime.fromisoformat(str(value))


def _window_label(since: dt.datetime, until: dt.datetime) -> str:
    return f"{since:%Y%m%dT%H%M%S%f}-{until:%Y%m%dT%H%M%S%f}"


def load_window(spark: SparkSession, deals: DataFrame, since, until, staging_dir: str) -> bool:
    """Append deal rows with ``since < received_at <= until`` to staged deals.

    The window's rows go to their own folder, replaced whole on a rerun, and
    the window is then recorded in a log. A logged window is skipped; a
    window overlapping a logged one is refused. Returns whether it loaded.
    """
    since, until = _ts(since), _ts(until)
    if not since < until:
        raise ValueError("since must be earlier than until")
    log_path = f"{staging_dir.rstrip('/')}/_loaded_windows"
    if path_exists(spark, log_path):
        log = spark.read.schema(WINDOW_LOG_SCHEMA).parquet(log_path)
        done = log.where((F.col("window_since") == ntz_literal(since)) & (F.col("window_until") == ntz_literal(until)))
        if done.limit(1).count():
            return False
        overlap = log.where((F.col("window_since") < ntz_literal(until)) & (F.col("window_until") > ntz_literal(since)))
        if overlap.limit(1).count():
            raise ValueError(f"window ({since}, {until}] overlaps a loaded window")
    rows = deals.where((F.col("received_at") > ntz_literal(since)) & (F.col("received_at") <= ntz_literal(until)))
    target = f"{staging_dir.rstrip('/')}/deals/load_window={_window_label(since, until)}"
    write_parquet(rows.select(*schemas.DEAL_COLUMNS), target)
    loaded = spark.read.parquet(target).count()
    entry = spark.createDataFrame([(since, until, loaded)], WINDOW_LOG_SCHEMA)
    entry.write.mode("append").parquet(log_path)
    return True


def read_staged_deals(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Every staged deal row (the window folder name is not a column); none before the first load."""
    if not path_exists(spark, f"{staging_dir.rstrip('/')}/deals"):
        return spark.createDataFrame([], schemas.DEAL_FEED)
    return (spark.read.parquet(f"{staging_dir.rstrip('/')}/deals")
            .select(*[F.col(f.name).cast(f.dataType) for f in schemas.DEAL_FEED.fields]))


def yearly_windows(deals: DataFrame) -> list[tuple[dt.datetime, dt.datetime]]:
    """Consecutive one-year landing windows covering every row of ``deals``."""
    lo, hi = deals.agg(F.min("received_at"), F.max("received_at")).first()
    if lo is None:
        return []
    edges = [dt.datetime(year, 12, 31, 23, 59, 59, 999_999) for year in range(lo.year - 1, hi.year + 1)]
    return list(zip(edges[:-1], edges[1:]))


def incremental_deal_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the deal feed in consecutive yearly landing windows; return staged deals."""
    deals = read_clean(spark, tables_dir, "deal_feed")
    staging = new_run_dir(spark, "incremental-load")
    for since, until in yearly_windows(deals):
        load_window(spark, deals, since, until, staging)
    return read_staged_deals(spark, staging)


def merge_batch(spark: SparkSession, batch: DataFrame, table_dir: str, batch_name: str) -> int:
    """Upsert ``batch`` into the current-deals table kept under ``table_dir``.

    Only the buckets that the batch's deals fall into are written to
    (:mod:`dealstar.sources.versioned`). Null-tx_id rows go to
    ``quarantine/batch=<batch_name>``, replaced on a rerun of the same batch.
    Returns the table's version number.
    """
    version, _ = merge_rows(spark, batch, table_dir, schemas.DEAL_FEED)
    write_parquet(batch.where(F.col("tx_id").isNull()).select(*schemas.DEAL_COLUMNS),
                  f"{table_dir.rstrip('/')}/quarantine/batch={batch_name}")
    return version


def read_current(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current deals; none before the first batch."""
    return read_latest(spark, table_dir, schemas.DEAL_FEED)


def read_quarantine(spark: SparkSession, table_dir: str) -> DataFrame:
    return (spark.read.parquet(f"{table_dir.rstrip('/')}/quarantine")
            .select(*[F.col(f.name).cast(f.dataType) for f in schemas.DEAL_FEED.fields]))


def upsert_deal_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the deal feed into a current-deals table in yearly landing batches."""
    deals = read_clean(spark, tables_dir, "deal_feed")
    table_dir = new_run_dir(spark, "current-deals")
    for since, until in yearly_windows(deals):
        batch = deals.where((F.col("received_at") > ntz_literal(since)) & (F.col("received_at") <= ntz_literal(until)))
        merge_batch(spark, batch, table_dir, _window_label(since, until))
    return read_current(spark, table_dir)


SNAPSHOT_T1 = dt.datetime(2024, 1, 1)
SNAPSHOT_T2 = dt.datetime(2025, 1, 1)


def deal_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the table of all deal versions with their time spans, and read it back."""
    path = f"{new_run_dir(spark, 'deal-history')}/deal_history"
    history = current_ops.deal_history(read_clean(spark, tables_dir, "deal_feed"))
    write_parquet(history, path)
    return spark.read.schema(history.schema).parquet(path)


def deal_snapshot_diff(spark: SparkSession, tables_dir: str,
                       t1: dt.datetime = SNAPSHOT_T1, t2: dt.datetime = SNAPSHOT_T2) -> DataFrame:
    """Deals added or changed between two landing cut-offs (2024 by default)."""
    return snapshot_diff(read_clean(spark, tables_dir, "deal_feed"), t1, t2)


def validate_deals(spark: SparkSession, deals: DataFrame, funds: DataFrame, firms: DataFrame,
                   out_dir: str) -> DataFrame:
    """Split deals into accepted and quarantined rows, each whole and with its reasons.

    One pass writes both, in a folder each (``accepted=true`` and
    ``accepted=false``) that a rerun replaces. Quarantined rows keep every
    column, so they can be repaired and loaded again. Returns them.
    """
    checked = f"{out_dir.rstrip('/')}/checked_deals"
    flagged = flag_deals(deals, funds, firms).select(*schemas.DEAL_COLUMNS, "reasons", (F.size("reasons") == 0).alias("accepted"))
    flagged.write.mode("overwrite").partitionBy("accepted").parquet(checked)
    return read_checked_deals(spark, out_dir, accepted=False)


def read_checked_deals(spark: SparkSession, out_dir: str, accepted: bool) -> DataFrame:
    """Deals that :func:`validate_deals` accepted, or those it quarantined, with ``reasons``."""
    schema = T.StructType([*schemas.DEAL_FEED.fields, T.StructField("reasons", T.ArrayType(T.StringType())),
                           T.StructField("accepted", T.BooleanType())])
    rows = spark.read.schema(schema).parquet(f"{out_dir.rstrip('/')}/checked_deals")
    return rows.where(F.col("accepted") == accepted).drop("accepted")


def quarantine_bad_deals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validate_deals(spark, read_clean(spark, tables_dir, "deal_feed"),
                          read_clean(spark, tables_dir, "fund_feed"),
                          read_clean(spark, tables_dir, "firm_feed"),
                          new_run_dir(spark, "validate-deals")).select("tx_id", "received_at", "reasons")


# Reference SQL (DuckDB, over the delivered tables) used to test the jobs above.

INCREMENTAL_DEAL_LOAD_SQL = CLEAN_CTES + """
SELECT * FROM deals"""

UPSERT_DEAL_CORRECTIONS_SQL = CURRENT_DEALS_SQL

DEAL_SNAPSHOT_DIFF_SQL = SNAPSHOT_DIFF_SQL
