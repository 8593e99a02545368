"""Null tokens: feed text that means "no value"."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Text a CSV reader of the feeds treats as missing: the empty field and these
# exact spellings (case and spacing matter; whitespace-only text is a value).
NULL_TOKENS: tuple[str, ...] = (
    "", "NA", "N/A", "n/a", "NULL", "null", "None", "NaN", "nan", "-NaN", "-nan",
    "<NA>", "#NA", "#N/A", "#N/A N/A", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
)


def null_token_free(column: Column | str, tokens: Iterable[str] = NULL_TOKENS) -> Column:
    """The text value, or null when it is one of ``tokens``."""
    c = F.col(column) if isinstance(column, str) else column
    return F.when(c.isin(list(tokens)), F.lit(None).cast("string")).otherwise(c)


def nullify_tokens(df: DataFrame, tokens: Iterable[str] = NULL_TOKENS) -> DataFrame:
    """Null every token in string columns and every NaN in floating columns.

    Column names, order and types are kept; nothing else changes.
    """
    tokens = list(tokens)
    cols = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name.replace('`', '``')}`")
        if isinstance(field.dataType, T.StringType):
            c = null_token_free(c, tokens)
        elif isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            c = F.when(F.isnan(c), F.lit(None).cast(field.dataType)).otherwise(c)
        cols.append(c.alias(field.name))
    return df.select(*cols)
