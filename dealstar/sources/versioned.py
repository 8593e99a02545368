"""Tables that hold each key's latest row, kept up to date batch by batch.

Rows lie in buckets by a hash of their ``tx_id``. A batch's rows go to a folder of
their own, split into those buckets that its keys fall into. Small buckets are then
merged and written anew. Large ones keep the batch's rows as an addition, which
readers merge, and are written anew after ``MAX_PARTS`` batches. So a batch costs
what its own rows cost, however large the table has become. A small log records
each batch last. Readers see recorded versions only, so they never see
half a batch, and a batch that was stopped can run again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dealstar.session import path_exists

LOG = "version long, bucket int, buckets int, rows long, whole boolean"
# Up to this many rows a bucket is written anew with every batch that touches it.
SMALL_BUCKET_ROWS = 10_000
# Most versions that a reader has to merge for one bucket.
MAX_PARTS = 32


def _log(spark: SparkSession, table_dir: str, before: int | None) -> tuple[dict[int, dict[str, int]], int | None, int]:
    """For each bucket the folders that make it up, with the most rows they can hold; the number of buckets; the last version.

    Only versions older than ``before`` count, if given.
    """
    path = f"{table_dir.rstrip('/')}/_versions"
    if not path_exists(spark, path):
        return {}, None, 0
    log = spark.read.schema(LOG).parquet(path)
    known = log.where(F.lit(before is None) | (F.col("version") < F.lit(before))).collect()
    parts: dict[int, dict[str, int]] = {}
    buckets, version = None, 0
    for r in sorted(known, key=lambda r: r["version"]):
        buckets, version = r["buckets"], r["version"]
        if r["whole"] is not False:  # tables from before there were additions have no such column
            parts[r["bucket"]] = {}
        folder = f"{_folder(table_dir, version, merged=bool(r['whole']))}/bucket={r['bucket']}"
        parts.setdefault(r["bucket"], {})[folder] = r["rows"] or 0
    return parts, buckets, version


def _folder(table_dir: str, version: int, merged: bool = False) -> str:
    """Where a batch's own rows lie, or the buckets that were ``merged`` with it."""
    return f"{table_dir.rstrip('/')}/{'merged' if merged else 'versions'}/v={version:08d}"


def latest_version(spark: SparkSession, table_dir: str) -> int:
    """Number of the last merged version, 0 before the first."""
    return _log(spark, table_dir, None)[2]


def _latest(rows: DataFrame, *within: str) -> DataFrame:
    """Of each ``tx_id`` the row that landed last. Few keys repeat, so rows are sorted once, after the shuffle."""
    order = Window.partitionBy(*within, "tx_id").orderBy(F.desc("received_at"))
    return rows.repartition(*(within or ["tx_id"])).withColumn("_version", F.row_number().over(order)) \
        .where(F.col("_version") == 1).drop("_version")


def _write(rows: DataFrame, buckets: int, folder: str) -> DataFrame:
    """Write the latest of ``rows`` in buckets, and return them as they are stored, with their ``bucket``."""
    placed = rows.withColumn("bucket", F.pmod(F.xxhash64("tx_id"), F.lit(buckets)).cast("int"))
    _latest(placed, "bucket").write.mode("overwrite").partitionBy("bucket").parquet(folder)
    return rows.sparkSession.read.schema(placed.schema).parquet(folder)


def read_latest(spark: SparkSession, table_dir: str, schema: T.StructType, before: int | None = None,
                only: set[int] | None = None) -> DataFrame:
    """The latest row of each key; ``before`` a version, and of ``only`` some buckets, if given."""
    return _read(spark, _log(spark, table_dir, before)[0], schema, only)


def _read(spark: SparkSession, parts: dict[int, dict[str, int]], schema: T.StructType, only: set[int] | None) -> DataFrame:
    chosen = [folders for b, folders in sorted(parts.items()) if only is None or b in only]

    def stored(merged: bool) -> DataFrame | None:
        paths = [folder for folders in chosen if (len(folders) == 1) == merged for folder in folders]
        return spark.read.schema(schema).parquet(*paths) if paths else None

    merged, added = stored(True), stored(False)
    if added is None:
        return spark.createDataFrame([], schema) if merged is None else merged
    latest = _latest(added)
    return latest if merged is None else merged.unionByName(latest)


def merge_latest(spark: SparkSession, rows: DataFrame, table_dir: str, schema: T.StructType, version: int | None = None,
                 buckets: int = 64) -> tuple[DataFrame, DataFrame]:
    """Like :func:`merge_rows`; returns the buckets that the batch touched, as they were and as they are."""
    version = version or latest_version(spark, table_dir) + 1
    touched = merge_rows(spark, rows, table_dir, schema, version, buckets)[1]
    return read_latest(spark, table_dir, schema, version, touched), read_latest(spark, table_dir, schema, version + 1, touched)


def merge_rows(spark: SparkSession, rows: DataFrame, table_dir: str, schema: T.StructType, version: int | None = None,
               buckets: int = 64) -> tuple[int, set[int]]:
    """Merge ``rows`` into the table: of each ``tx_id`` the row with the greatest ``received_at`` stays.

    Merging rows twice, or an old version after its correction, changes
    nothing. Rows without a key are left out. ``version`` numbers the batch, so that a
    repeated one replaces its first try; by default it follows the last one.
    ``buckets`` counts for a new table only; choose it so that a batch's share of a bucket fits one task.

    Returns the table's version and the buckets that the batch touched.
    """
    parts, known, last = _log(spark, table_dir, version)
    version, buckets = version or last + 1, known or buckets
    batch = _write(rows.where(F.col("tx_id").isNotNull()).select(*schema.fieldNames()), buckets, _folder(table_dir, version))
    added = {r["bucket"]: r["count"] for r in batch.groupBy("bucket").count().collect()}
    if not added:
        return last, set()
    held = {b: sum(parts[b].values()) for b in added if b in parts}
    due = {b for b, n in held.items() if n <= SMALL_BUCKET_ROWS or len(parts[b]) >= MAX_PARTS}
    if due:
        both = _read(spark, parts, schema, due).unionByName(batch.where(F.col("bucket").isin(*due)).drop("bucket"))
        _write(both, buckets, _folder(table_dir, version, merged=True))
    spark.createDataFrame([(version, b, buckets, n + (held[b] if b in due else 0), b in due) for b, n in sorted(added.items())], LOG) \
        .coalesce(1).write.mode("append").parquet(f"{table_dir.rstrip('/')}/_versions")
    return version, set(added)
