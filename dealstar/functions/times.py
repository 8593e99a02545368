"""Zone-less timestamp literals for comparing with landing times."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def ntz_literal(value: dt.datetime | str) -> Column:
    """``value`` as a zone-less timestamp literal.

    Landing times are zone-less; a Python ``datetime`` literal would be a
    zoned timestamp, and comparing the two would shift with the session time
    zone. Going through text keeps the wall-clock value exactly.
    """
    text = value.isoformat(sep=" ") if isinstance(value, dt.datetime) else str(value)
    return F.lit(text).cast("timestamp_ntz")
