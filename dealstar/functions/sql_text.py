"""SQL fragments (DuckDB dialect) for the reference SQL that tests queries.

Each reference query runs over the delivered tables registered as views
under their own names. These fragments restate the shared rules in SQL:
null tokens become null (:data:`CLEAN_CTES` defines cleaned ``firms``,
``funds``, ``deals``, ``outreach``, ``countries`` and ``sectors``), the
deal-date rule (:func:`deal_date_sql`), current deals and lookup matches.
"""

from __future__ import annotations

from dealstar import schemas
from dealstar.functions.dates import DATE_FORMS
from dealstar.functions.nulls import NULL_TOKENS
from pyspark.sql import types as T

_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in NULL_TOKENS)

_SOURCES = (
    ("firms", "firm_feed", schemas.FIRM_FEED),
    ("funds", "fund_feed", schemas.FUND_FEED),
    ("deals", "deal_feed", schemas.DEAL_FEED),
    ("outreach", "outreach_feed", schemas.OUTREACH_FEED),
    ("countries", "country_lookup", schemas.COUNTRY_LOOKUP),
    ("sectors", "sector_lookup", schemas.SECTOR_LOOKUP),
)


def _clean_column(field: T.StructField) -> str:
    name = field.name
    if isinstance(field.dataType, T.StringType):
        return f"CASE WHEN {name} IN ({_TOKENS}) THEN NULL ELSE {name} END AS {name}"
    if isinstance(field.dataType, T.DoubleType):
        return f"CASE WHEN isnan({name}) THEN NULL ELSE {name} END AS {name}"
    return name


CLEAN_CTES = "WITH " + ",\n".join(
    f"{alias} AS (SELECT {', '.join(_clean_column(f) for f in schema.fields)} FROM {table})"
    for alias, table, schema in _SOURCES)

# strftime-style patterns matching the datetime patterns of the deal-date rule.
_STRPTIME = {
    "yyyy-M-d": "%Y-%m-%d", "yyyy/M/d": "%Y/%m/%d", "yyyyMMdd": "%Y%m%d",
    "M/d/yyyy": "%m/%d/%Y", "d/M/yyyy": "%d/%m/%Y", "d MMM yyyy": "%d %b %Y",
    "d MMMM yyyy": "%d %B %Y", "MMM d, yyyy": "%b %d, %Y", "MMMM d, yyyy": "%B %d, %Y",
    "d-MMM-yyyy": "%d-%b-%Y", "yyyy-M": "%Y-%m", "MMM yyyy": "%b %Y", "MMMM yyyy": "%B %Y",
    "yyyy": "%Y",
}
_TIME_SUFFIX = (r"\d{4}-\d{1,2}-\d{1,2}[T ](?:[01]?\d|2[0-3]):[0-5]\d"
                r"(?::[0-5]\d(?:[.,]\d{1,9})?)? ?(?:Z|UTC|[+-]\d{2}(?::?\d{2})?)?")


def deal_date_sql(column: str) -> str:
    """The deal-date rule as a DuckDB expression over text ``column``."""
    t = (f"regexp_replace({column}, '^[\\s\\p{{Z}}\\x{{1c}}-\\x{{1f}}\\x{{85}}\\x{{0b}}]+"
         f"|[\\s\\p{{Z}}\\x{{1c}}-\\x{{1f}}\\x{{85}}\\x{{0b}}]+$', '', 'g')")
    tries = []
    for shape, pattern in DATE_FORMS:
        body = shape.removeprefix("^").removesuffix(r"\z")
        tries.append(f"CASE WHEN regexp_full_match({t}, '{body}') "
                     f"THEN try_strptime({t}, '{_STRPTIME[pattern]}') END")
    tries.insert(1, f"CASE WHEN regexp_full_match({t}, '{_TIME_SUFFIX}') "
                    f"THEN try_strptime(regexp_extract({t}, '^[^T ]+'), '%Y-%m-%d') END")
    return "CAST(coalesce(" + ", ".join(tries) + ") AS DATE)"


CURRENT_DEALS_CTE = """current AS (
  SELECT * EXCLUDE (_v) FROM (
    SELECT *, row_number() OVER (PARTITION BY tx_id ORDER BY received_at DESC) AS _v
    FROM deals WHERE tx_id IS NOT NULL) WHERE _v = 1)"""

GEO_CTE = """geo AS (
  SELECT CAST(row_number() OVER (ORDER BY line_no) AS INTEGER) AS geo_id, country, region
  FROM countries)"""

FACT_CTE = GEO_CTE + """,
fact AS (
  SELECT d.tx_id, d.fund_id, d.firm_id, d.date, s.sector_id, g.geo_id, d.stage,
         d.amount_usd, d.source, d.confidence_score
  FROM deals d
  LEFT JOIN geo g ON d.country IS NOT DISTINCT FROM g.country
  LEFT JOIN sectors s ON d.sector IS NOT DISTINCT FROM s.sector
                     AND d.subsector IS NOT DISTINCT FROM s.subsector)"""

# A deal's sector when its (sector, subsector) pair is in the lookup, else null.
KNOWN_SECTOR_CTE = """pairs AS (SELECT DISTINCT sector AS ps, subsector AS pss FROM sectors),
cur_sector AS (
  SELECT c.*, CASE WHEN EXISTS (SELECT 1 FROM pairs p WHERE c.sector IS NOT DISTINCT FROM p.ps
                                 AND c.subsector IS NOT DISTINCT FROM p.pss)
              THEN c.sector END AS known_sector
  FROM current c)"""

# Region of the first lookup row for each country value.
FIRST_REGION_CTE = """first_region AS (
  SELECT country AS lc, arg_min_null(region, line_no) AS lookup_region FROM countries GROUP BY country)"""
