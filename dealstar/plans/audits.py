"""Audits of the star built from the delivered feeds and lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dealstar.operators import audits
from dealstar.operators.star import build_star
from dealstar.sources.tables import load_feeds


def _star(spark, tables_dir):
    return build_star(load_feeds(spark, tables_dir))


def audit_primary_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.audit_primary_keys(_star(spark, tables_dir))


def audit_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.audit_not_null(_star(spark, tables_dir))


def audit_foreign_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.audit_foreign_keys(_star(spark, tables_dir))


def audit_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.audit_checks(_star(spark, tables_dir))
