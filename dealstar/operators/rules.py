"""Star tables in which every declared rule holds.

The rules - keys, mandatory columns, references and checks - are those that
:mod:`dealstar.operators.audits` counts the violations of. Here rows that break
one are set aside instead. Tables are settled in order of dependency, since a
row whose parent was set aside has no parent any more.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dealstar import schemas
from dealstar.operators.joins import bounded_broadcast, keyed_join
from dealstar.session import cut_lineage

KEYS = dict(schemas.PRIMARY_KEYS)
# Most parent ids sent to every task; they hold nothing else, and the limit on bytes holds too.
MAX_PARENTS = 4_000_000


def check_rules(rows: DataFrame, table: str, parents: dict[str, DataFrame]) -> DataFrame:
    """``rows`` with ``_meets``: whether a row may enter ``table``, whose keys may still repeat.

    ``parents`` holds the settled tables that ``table`` refers to. Null
    references and checks of null values pass.
    """
    meets = F.col(KEYS[table]).isNotNull()
    for of, column in schemas.NOT_NULL:
        if of == table:
            meets = meets & F.col(column).isNotNull()
    for of, _, rule in schemas.CHECKS:
        if of == table:
            meets = meets & F.coalesce(F.expr(rule), F.lit(True))
    rows = rows.withColumn("_meets", meets)
    for child, column, parent, key in schemas.FOREIGN_KEYS:
        if child == table:
            known = parents[parent].select(F.col(key).alias("_parent"))
            rows = keyed_join(rows, known, [(column, "_parent")], how="left", max_rows=MAX_PARENTS) \
                .withColumn("_meets", F.col("_meets") & (F.col(column).isNull() | F.col("_parent").isNotNull())).drop("_parent")
    return rows


def mark_latest(deals: DataFrame) -> DataFrame:
    """``deals`` with ``_latest``: whether a row is its deal's current version. Of equal copies one is."""
    order = Window.partitionBy("tx_id").orderBy(F.desc("received_at"))
    keyed = deals.where(F.col("tx_id").isNotNull()).withColumn("_latest", F.row_number().over(order) == 1)
    return keyed.unionByName(deals.where(F.col("tx_id").isNull()).withColumn("_latest", F.lit(False)))


def one_per_key(rows: DataFrame, key: str) -> DataFrame:
    """The smallest row of each key, compared column by column; repeats are combined before the shuffle."""
    least = rows.groupBy(F.col(key).alias("_key")).agg(F.min(F.struct(*rows.columns)).alias("_row"))
    return least.select("_row.*")


def _first_match(deals: DataFrame, lookup: DataFrame, keys: list[str], target: str) -> DataFrame:
    """``deals`` with ``target`` of the lookup row with the smallest ``line_no`` among those with equal ``keys``."""
    first = bounded_broadcast(lookup.groupBy(*[F.col(k).alias(f"_{k}") for k in keys]).agg(F.min_by(target, "line_no").alias(target)))
    same = F.lit(True)
    for key in keys:
        same = same & deals[key].eqNullSafe(first[f"_{key}"])
    return deals.join(first, same, "left").drop(*[f"_{k}" for k in keys])


def enforce_rules(feeds) -> dict[str, tuple[DataFrame, DataFrame]]:
    """For each star table the rows that enter it and the source rows set aside.

    Rows that enter carry all columns of their source plus the ids that
    the star adds. Of rows with the same key that meet the rules, one stays.
    Only a deal's latest version can enter. Every source row, repeats
    included, is in exactly one of the two results.
    """
    # One window over all rows: the lookup is a small, fixed file.
    countries = feeds.countries.withColumn("geo_id", F.row_number().over(Window.orderBy("line_no")).cast("int"))
    deals = _first_match(mark_latest(feeds.deals), countries, ["country"], "geo_id")
    deals = _first_match(deals, feeds.sectors, ["sector", "subsector"], "sector_id")
    candidates = {
        "dim_geo": (feeds.countries, countries),
        "dim_sector": (feeds.sectors, feeds.sectors),
        "dim_firm": (feeds.firms, feeds.firms),
        "dim_fund": (feeds.funds, feeds.funds),
        "fact_transaction": (feeds.deals, deals),
        "fact_outreach": (feeds.outreach, feeds.outreach),
    }
    kept: dict[str, DataFrame] = {}
    result = {}
    for table, (source, rows) in candidates.items():
        checked = check_rules(rows, table, kept)
        if rows is deals:  # current deals differ in their keys, so each row is settled where it lies
            settled = cut_lineage(checked.withColumn("_enters", F.col("_latest") & F.col("_meets")).drop("_latest", "_meets"))
            kept[table] = settled.where("_enters").drop("_enters")
            result[table] = kept[table], settled.where("not _enters").select(*source.columns)
        else:
            kept[table] = cut_lineage(one_per_key(checked.where("_meets").drop("_meets"), KEYS[table]))
            result[table] = kept[table], source.exceptAll(kept[table].select(*source.columns))
    return result
