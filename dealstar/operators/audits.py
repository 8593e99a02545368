"""Audits of the star's declared rules.

Keys, mandatory columns, references and checks are declared on the star but
never enforced (plain files cannot), so each rule is reported as
``(table_name, column_name, violations)``; no row is ever rejected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealstar import schemas
from dealstar.functions.sql_text import CLEAN_CTES, FACT_CTE
from dealstar.operators.joins import keyed_join


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _row(df: DataFrame, table: str, column: str, violations) -> DataFrame:
    return df.agg(violations.cast("long").alias("violations")).select(
        F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "violations")


def audit_primary_keys(star: dict[str, DataFrame]) -> DataFrame:
    """Rows minus distinct non-null keys: null keys and repeated keys both count."""
    return _union([
        _row(star[t], t, c, F.count(F.lit(1)) - F.count_distinct(F.col(c)))
        for t, c in schemas.PRIMARY_KEYS])


def audit_not_null(star: dict[str, DataFrame]) -> DataFrame:
    """Nulls in each mandatory column."""
    return _union([_row(star[t], t, c, F.count_if(F.col(c).isNull()))
                   for t, c in schemas.NOT_NULL])


def audit_foreign_keys(star: dict[str, DataFrame]) -> DataFrame:
    """Non-null references equal to no parent key (exact match); nulls pass.

    The child column is first reduced to (value, rows) pairs, so the
    anti-join only ever sees distinct values.
    """
    parts = []
    for child, column, parent, key in schemas.FOREIGN_KEYS:
        values = (star[child].where(F.col(column).isNotNull())
                  .groupBy(F.col(column).alias("__v")).agg(F.count(F.lit(1)).alias("__n")))
        parents = star[parent].select(F.col(key).alias("__p")).distinct()
        missing = keyed_join(values, parents, [("__v", "__p")], how="left_anti")
        parts.append(_row(missing, child, column, F.coalesce(F.sum("__n"), F.lit(0))))
    return _union(parts)


def audit_checks(star: dict[str, DataFrame]) -> DataFrame:
    """Rows where a check is false (null passes): amounts must not be negative."""
    return _union([_row(star[t], t, c, F.count_if(~F.expr(rule)))
                   for t, c, rule in schemas.CHECKS])


# Reference SQL (DuckDB, over the delivered tables) used to test the jobs above.

_STAR_CTES = CLEAN_CTES + ", " + FACT_CTE + """,
dim_firm AS (SELECT * FROM firms), dim_fund AS (SELECT * FROM funds), dim_geo AS (SELECT * FROM geo),
dim_sector AS (SELECT * FROM sectors), fact_transaction AS (SELECT * FROM fact),
fact_outreach AS (SELECT * FROM outreach)"""

AUDIT_PRIMARY_KEYS_SQL = _STAR_CTES + "\n" + "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) - count(DISTINCT {c}) AS violations FROM {t}"
    for t, c in schemas.PRIMARY_KEYS)

AUDIT_NOT_NULL_SQL = _STAR_CTES + "\n" + "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS violations FROM {t}"
    for t, c in schemas.NOT_NULL)

AUDIT_FOREIGN_KEYS_SQL = _STAR_CTES + "\n" + "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) AS violations FROM {t} x "
    f"WHERE x.{c} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {p} y WHERE y.{k} = x.{c})"
    for t, c, p, k in schemas.FOREIGN_KEYS)

AUDIT_CHECKS_SQL = _STAR_CTES + """
SELECT 'fact_transaction' AS table_name, 'amount_usd' AS column_name,
       count(*) FILTER (WHERE amount_usd < 0) AS violations FROM fact_transaction"""
