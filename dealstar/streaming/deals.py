"""Streaming jobs over landed deal files.

Deal files land in a folder; each job reads them as a stream in landing
order and keeps its output current. Every job is restart-safe:

* progress (offsets, commits, operator state) lives in a checkpoint folder;
* each micro-batch writes only under its own ``batch_id=N`` folder and
  replaces it whole, so a batch replayed after a failure rewrites exactly
  what it wrote before - nothing is lost or written twice.

Small results (one row per month or landing day) are kept as versioned
snapshots: batch ``N`` writes the full table from snapshot ``N-1`` plus its
own changes, and readers take the newest snapshot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from dealstar import schemas
from dealstar.functions.dates import parse_deal_date
from dealstar.functions.nulls import nullify_tokens
from dealstar.functions.sql_text import CLEAN_CTES, CURRENT_DEALS_CTE, deal_date_sql
from dealstar.session import path_exists
from dealstar.sources.versioned import merge_latest


def deal_stream(spark: SparkSession, source_dir: str, file_glob: str = "*.parquet",
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed deal files under ``source_dir`` as a stream, null tokens nulled."""
    reader = spark.readStream.schema(schemas.DEAL_FEED).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return nullify_tokens(reader.parquet(source_dir))


def _batch_folder(base: str, batch_id: int) -> str:
    return f"{base.rstrip('/')}/batch_id={batch_id}"


def _read_batches(spark: SparkSession, base: str, schema: T.StructType) -> DataFrame:
    """Rows of all batch folders under ``base`` with ``batch_id``.

    The schema is given, not inferred: a batch without rows, or one that was
    stopped while it wrote, leaves folders without data files.
    """
    with_batch = T.StructType([*schema.fields, T.StructField("batch_id", T.LongType())])
    if not path_exists(spark, base):
        return spark.createDataFrame([], with_batch)
    return spark.read.schema(with_batch).parquet(base)


def _run(query_writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = query_writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


# Ingest: each landed row version exactly once ---------------------------------

STAGED_SCHEMA = T.StructType([*schemas.DEAL_FEED.fields, T.StructField("landed_month", T.DateType())])


def _once(handle):
    """``handle`` on a batch that is computed once, however often it is used."""
    def run(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            handle(batch, batch_id)
        finally:
            batch.unpersist()
    return run


def distinct_versions(rows: DataFrame) -> DataFrame:
    """One row per (tx_id, received_at). Few repeat, so whole rows are sorted only once, after the shuffle."""
    return rows.repartition("tx_id", "received_at").dropDuplicates(["tx_id", "received_at"])


def _ingest_batch(staged_dir: str, quarantine_dir: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn("landed_month", F.trunc(F.to_date("received_at"), "month"))
        rows.where(F.col("tx_id").isNull()).select(*schemas.DEAL_COLUMNS) \
            .write.mode("overwrite").parquet(_batch_folder(quarantine_dir, batch_id))
        fresh = distinct_versions(rows.where(F.col("tx_id").isNotNull()))
        first, last = rows.agg(F.min("landed_month"), F.max("landed_month")).first()
        if batch_id > 0 and first is not None:
            seen = _read_batches(batch.sparkSession, staged_dir, STAGED_SCHEMA) \
                .where((F.col("batch_id") < batch_id) & F.col("landed_month").between(first, last))
            fresh = fresh.join(seen.select("tx_id", "received_at"), ["tx_id", "received_at"], "left_anti")
        fresh.select(*schemas.DEAL_COLUMNS, "landed_month").write.mode("overwrite") \
            .partitionBy("landed_month").parquet(_batch_folder(staged_dir, batch_id))
    return _once(handle)


def start_deal_ingest(spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str,
                      file_glob: str = "*.parquet", max_files_per_trigger: int | None = None,
                      available_now: bool = True) -> StreamingQuery:
    """Stage each distinct (tx_id, received_at) once; null tx_id rows to quarantine.

    Staged rows are partitioned by landing month. Copies share
    ``received_at``, so a new row is checked only against rows staged in the
    same landing month - the check stays small as the table grows.
    """
    base = out_dir.rstrip("/")
    stream = deal_stream(spark, source_dir, file_glob, max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(_ingest_batch(f"{base}/staged", f"{base}/quarantine"))
    return _run(writer, checkpoint, available_now)


def read_ingested(spark: SparkSession, out_dir: str) -> DataFrame:
    return _read_batches(spark, f"{out_dir.rstrip('/')}/staged", STAGED_SCHEMA).select(*schemas.DEAL_COLUMNS)


def read_ingest_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    return _read_batches(spark, f"{out_dir.rstrip('/')}/quarantine", schemas.DEAL_FEED).select(*schemas.DEAL_COLUMNS)


# Snapshots ------------------------------------------------------------------

def read_snapshot(spark: SparkSession, base: str, schema: T.StructType,
                  before: int | None = None) -> DataFrame:
    """The newest snapshot under ``base`` (older than batch ``before`` if given)."""
    all_batches = _read_batches(spark, base, schema)
    if before is not None:
        all_batches = all_batches.where(F.col("batch_id") < before)
    newest = all_batches.agg(F.max("batch_id"))
    return (all_batches.where(F.col("batch_id") == newest.scalar())
            .select(*schema.fieldNames()))


# Monthly volume with corrections ---------------------------------------------

MONTHLY_SCHEMA = T.StructType([
    T.StructField("month", T.DateType()), T.StructField("deals", T.LongType()),
    T.StructField("total_usd", schemas.TOTAL_MONEY)])
# What the monthly figures need of each deal's latest version.
_DATED_SCHEMA = T.StructType([
    T.StructField("tx_id", T.StringType()), T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("month", T.DateType()), T.StructField("amount_usd", schemas.MONEY)])


def _monthly_batch(out_dir: str):
    def handle(rows: DataFrame, batch_id: int) -> None:
        spark, snapshots = rows.sparkSession, f"{out_dir}/monthly"
        before, after = merge_latest(spark, rows, f"{out_dir}/latest", _DATED_SCHEMA, version=batch_id + 1)

        def figures(deals: DataFrame, sign: int) -> DataFrame:
            return deals.where(F.col("month").isNotNull()).select(
                "month", F.lit(sign).cast("long").alias("deals"), (F.coalesce("amount_usd", F.lit(0)) * sign).cast(schemas.TOTAL_MONEY).alias("total_usd"))

        merged = read_snapshot(spark, snapshots, MONTHLY_SCHEMA, before=batch_id) \
            .unionByName(figures(before, -1)).unionByName(figures(after, 1)) \
            .groupBy("month").agg(F.sum("deals").alias("deals"), F.sum("total_usd").cast(schemas.TOTAL_MONEY).alias("total_usd"))
        merged.where(F.col("deals") > 0).repartition(1).write.mode("overwrite") \
            .parquet(_batch_folder(snapshots, batch_id))
    return _once(handle)


def start_monthly_volume(spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str,
                         file_glob: str = "*.parquet", max_files_per_trigger: int | None = None,
                         available_now: bool = True) -> StreamingQuery:
    """Keep (month, deals, total_usd) of current deals as deal versions land.

    The latest version of each deal is kept in a bucketed table. A batch takes the
    old figures of the buckets it touches out of the monthly totals and adds the new ones,
    so a correction replaces its earlier contribution.
    """
    stream = deal_stream(spark, source_dir, file_glob, max_files_per_trigger)
    versions = stream.where(F.col("tx_id").isNotNull()).select(
        "tx_id", "received_at", F.last_day(parse_deal_date("date")).alias("month"), "amount_usd")
    return _run(versions.writeStream.foreachBatch(_monthly_batch(out_dir.rstrip("/"))), checkpoint, available_now)


def read_monthly_volume(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_snapshot(spark, f"{out_dir.rstrip('/')}/monthly", MONTHLY_SCHEMA)


# Quality counts per landing day ------------------------------------------------

DAILY_QUALITY_SCHEMA = T.StructType([
    T.StructField("landed_on", T.DateType()), T.StructField("rows", T.LongType()),
    T.StructField("missing_required", T.LongType()), T.StructField("bad_dates", T.LongType()),
    T.StructField("negative_amounts", T.LongType()), T.StructField("null_amounts", T.LongType())])


def _daily_batch(snapshot_dir: str):
    def handle(updated: DataFrame, batch_id: int) -> None:
        spark = updated.sparkSession
        previous = read_snapshot(spark, snapshot_dir, DAILY_QUALITY_SCHEMA, before=batch_id)
        kept = previous.join(updated.select(F.col("landed_on").alias("_u")),
                             previous["landed_on"] == F.col("_u"), "left_anti")
        kept.unionByName(updated.select(*DAILY_QUALITY_SCHEMA.fieldNames())).repartition(1) \
            .write.mode("overwrite").parquet(_batch_folder(snapshot_dir, batch_id))
    return _once(handle)


def start_quality_counts(spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str,
                         file_glob: str = "*.parquet", max_files_per_trigger: int | None = None,
                         available_now: bool = True) -> StreamingQuery:
    """Keep per-landing-day row and quality-failure counts as rows land."""
    stream = deal_stream(spark, source_dir, file_glob, max_files_per_trigger)
    missing = (F.col("tx_id").isNull() | F.col("firm_id").isNull() | F.col("date").isNull()
               | F.col("amount_usd").isNull())
    counts = stream.groupBy(F.to_date("received_at").alias("landed_on")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(missing).alias("missing_required"),
        F.count_if(parse_deal_date("date").isNull()).alias("bad_dates"),
        F.count_if(F.col("amount_usd") < 0).alias("negative_amounts"),
        F.count_if(F.col("amount_usd").isNull()).alias("null_amounts"))
    writer = counts.writeStream.outputMode("update").foreachBatch(
        _daily_batch(f"{out_dir.rstrip('/')}/daily"))
    return _run(writer, checkpoint, available_now)


def read_quality_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_snapshot(spark, f"{out_dir.rstrip('/')}/daily", DAILY_QUALITY_SCHEMA)


# Reference SQL (DuckDB, over the delivered tables): the final state each
# stream converges to once every landed row is processed.

STREAM_DEAL_INGEST_SQL = CLEAN_CTES + """
SELECT DISTINCT ON (tx_id, received_at) * FROM deals WHERE tx_id IS NOT NULL"""

STREAM_MONTHLY_VOLUME_SQL = CLEAN_CTES + ", " + CURRENT_DEALS_CTE + """
SELECT last_day(""" + deal_date_sql("date") + """) AS month, count(*) AS deals,
       CAST(coalesce(sum(amount_usd), 0) AS DECIMAL(38,2)) AS total_usd
FROM current WHERE """ + deal_date_sql("date") + """ IS NOT NULL GROUP BY 1"""

STREAM_QUALITY_COUNTS_SQL = CLEAN_CTES + """
SELECT CAST(received_at AS DATE) AS landed_on, count(*) AS rows,
       count(*) FILTER (WHERE tx_id IS NULL OR firm_id IS NULL OR date IS NULL OR amount_usd IS NULL)
           AS missing_required,
       count(*) FILTER (WHERE """ + deal_date_sql("date") + """ IS NULL) AS bad_dates,
       count(*) FILTER (WHERE amount_usd < 0) AS negative_amounts,
       count(*) FILTER (WHERE amount_usd IS NULL) AS null_amounts
FROM deals GROUP BY 1"""
