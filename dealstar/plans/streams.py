"""Streaming jobs run over the delivered deal table until it is fully processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dealstar.session import is_folder, new_run_dir
from dealstar.streaming import deals as streaming

DEAL_FILE = "deal_feed.parquet"


def deal_files(spark: SparkSession, tables_dir: str) -> tuple[str, str]:
    """Folder and file pattern of the deal table, stored as one file or as a folder of part files."""
    table = f"{tables_dir.rstrip('/')}/{DEAL_FILE}"
    return (table, "*.parquet") if is_folder(spark, table) else (tables_dir, DEAL_FILE)


def _finish(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_deal_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = new_run_dir(spark, "stream-ingest")
    source, files = deal_files(spark, tables_dir)
    _finish(streaming.start_deal_ingest(spark, source, f"{run}/out", f"{run}/checkpoint", file_glob=files))
    return streaming.read_ingested(spark, f"{run}/out")


def stream_monthly_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = new_run_dir(spark, "stream-monthly")
    source, files = deal_files(spark, tables_dir)
    _finish(streaming.start_monthly_volume(spark, source, f"{run}/out", f"{run}/checkpoint", file_glob=files))
    return streaming.read_monthly_volume(spark, f"{run}/out")


def stream_quality_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = new_run_dir(spark, "stream-quality")
    source, files = deal_files(spark, tables_dir)
    _finish(streaming.start_quality_counts(spark, source, f"{run}/out", f"{run}/checkpoint", file_glob=files))
    return streaming.read_quality_counts(spark, f"{run}/out")
