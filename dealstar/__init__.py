"""Spark-native warehouse and analytics for private-capital feeds.

The package turns raw feeds of investment firms, funds, deals and investor
outreach into a star schema, measures their quality, and answers the
analytic questions a deal team asks of them. Every job is a composition of
Spark DataFrame operations, so it runs unchanged on a laptop or a cluster.

Layout:

* ``functions`` - column expressions: null tokens, the deal-date rule,
  firm-name normalisation and rounding.
* ``sources``   - readers and writers for feed tables and CSV exports.
* ``operators`` - DataFrame -> DataFrame operators (star, quality,
  audits, analytics, current deals, firm matching, approximations, model).
* ``plans``     - runnable jobs that take ``(spark, tables_dir)``.
* ``streaming`` - Structured Streaming jobs over the deal feed.
"""

__version__ = "0.1.0"
