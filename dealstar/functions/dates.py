"""The deal-date rule: free-text dates as typed in the feeds -> calendar dates.

Accepted forms (after trimming outer white space; years have four digits,
month names are English, any case):

* ``y-M-d``, alone or followed by a time and optional offset; the written
  day is kept whatever the offset
* ``y/M/d`` and ``yyyyMMdd``
* ``M/d/y``; read as ``d/M/y`` only when the first number exceeds 12
* ``d MMM y``, ``d MMMM y``, ``MMM d, y``, ``MMMM d, y`` and ``d-MMM-y``
* ``y-M``, ``MMM y`` and ``MMMM y`` (first of the month); ``y`` (1 January)

Anything else - impossible days, extra text, null tokens - gives null.

Each form is a shape test (a regular expression) guarding one strict
``try_to_date`` with the matching pattern; the strict parser rejects days
that do not exist. The whole rule is one compact JVM expression, so it stays
inside whole-stage code generation and never raises on bad input.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_OUTER_SPACE = r"(?U)^[\s\x{1c}-\x{1f}]+|[\s\x{1c}-\x{1f}]+$"

# (shape of the trimmed text, datetime pattern that reads it), tried in order.
DATE_FORMS: tuple[tuple[str, str], ...] = (
    (r"^\d{4}-\d{1,2}-\d{1,2}\z", "yyyy-M-d"),
    (r"^\d{4}/\d{1,2}/\d{1,2}\z", "yyyy/M/d"),
    (r"^\d{8}\z", "yyyyMMdd"),
    (r"^\d{1,2}/\d{1,2}/\d{4}\z", "M/d/yyyy"),
    (r"^\d{1,2}/\d{1,2}/\d{4}\z", "d/M/yyyy"),
    (r"^\d{1,2} [A-Za-z]{3} \d{4}\z", "d MMM yyyy"),
    (r"^\d{1,2} [A-Za-z]{3,} \d{4}\z", "d MMMM yyyy"),
    (r"^[A-Za-z]{3} \d{1,2}, \d{4}\z", "MMM d, yyyy"),
    (r"^[A-Za-z]{3,} \d{1,2}, \d{4}\z", "MMMM d, yyyy"),
    (r"^\d{1,2}-[A-Za-z]{3}-\d{4}\z", "d-MMM-yyyy"),
    (r"^\d{4}-\d{1,2}\z", "yyyy-M"),
    (r"^[A-Za-z]{3} \d{4}\z", "MMM yyyy"),
    (r"^[A-Za-z]{3,} \d{4}\z", "MMMM yyyy"),
    (r"^\d{4}\z", "yyyy"),
)

# y-M-d followed by a time of day (hours 0-23, minutes and seconds 0-59,
# optional fraction) and an optional offset; only the date part is read.
_DATE_WITH_TIME = (r"^\d{4}-\d{1,2}-\d{1,2}[T ](?:[01]?\d|2[0-3]):[0-5]\d"
                   r"(?::[0-5]\d(?:[.,]\d{1,9})?)? ?(?:Z|UTC|[+-]\d{2}(?::?\d{2})?)?\z")


def trim_text(column: Column) -> Column:
    """Text with Unicode white space removed at both ends."""
    return F.regexp_replace(column, _OUTER_SPACE, "")


def parse_trimmed_date(t: Column) -> Column:
    """The deal-date rule applied to already-trimmed text ``t``."""
    attempts = [F.when(t.rlike(shape), F.try_to_date(t, pattern))
                for shape, pattern in DATE_FORMS]
    date_part = F.regexp_extract(t, r"^[^T ]+", 0)
    attempts.insert(1, F.when(t.rlike(_DATE_WITH_TIME),
                              F.try_to_date(date_part, "yyyy-M-d")))
    return F.coalesce(*attempts)


def parse_deal_date(column: Column | str) -> Column:
    """Calendar date named by free-text ``column`` under the deal-date rule.

    Text already in plain ``y-M-d`` form (most rows) is read directly; only
    other text is trimmed and tried against every form. This keeps the rule
    cheap also where Spark does not share the trimmed text between branches
    (filter predicates get no common-subexpression elimination).
    """
    raw = F.col(column) if isinstance(column, str) else column
    plain_iso = DATE_FORMS[0]
    return (F.when(raw.rlike(plain_iso[0]), F.try_to_date(raw, plain_iso[1]))
            .otherwise(parse_trimmed_date(trim_text(raw))))
