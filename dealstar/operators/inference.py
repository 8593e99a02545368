"""Column types of text tables that come without a schema."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Possessive (++), so that a text like a date is turned down at its first wrong character.
_WHOLE = r"^\s*+[+-]?+[0-9]++\s*+$"
_NUMBER = r"(?i)^\s*+[+-]?+(?:(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:e[+-]?+[0-9]++)?+|inf|infinity)\s*$"
_TRUTH = "(?i)^(true|false)$"


def _column(name: str) -> Column:
    return F.col(f"`{name.replace('`', '``')}`")


def _whole(text: Column) -> Column:
    """The whole number that ``text`` spells, null if it is none or needs more than 64 bits."""
    return F.when(text.rlike(_WHOLE), F.trim(F.translate(text, "\t\r\n\f\v", " ")).try_cast("bigint"))


def _kind(text: Column) -> Column:
    """0 for a whole number of at most 64 bits, 1 for another number, 2 for a truth value, 3 for other text, null for null.

    Most text starts with a letter. There a few bytes tell that it is no number, without a regular expression.
    """
    lettered = (text >= ":") & ~F.substring(text, 1, 1).isin("i", "I")  # ":" follows all digits, signs and spaces
    return F.when(text.isNull(), F.lit(None)) \
        .when(lettered, F.when((F.octet_length(text) <= 6) & text.rlike(_TRUTH), 2).otherwise(3)) \
        .when(~text.rlike(_NUMBER), 3).when(_whole(text).isNotNull(), 0).otherwise(1)


def _type(filled: int, least: int | None, most: int | None) -> str:
    """The first type that fits a column's values, given the least and greatest :func:`_kind` among them."""
    if not filled:
        return "double"
    if most <= 1:
        return ("bigint", "double")[most]
    return "boolean" if least == most == 2 else "string"


def _kinds_name(names: list[str]) -> str:
    return max(names, key=len) + " kinds"  # longer than every name, so none of them


def with_kinds(table: DataFrame, strings: Collection[str] = ()) -> DataFrame:
    """``table`` with one further column, from which the types of its text columns follow.

    It is an array of small numbers, made by one short function of all values:
    the same tests spelled out for each column make code too long to be compiled well.
    ``strings`` are columns already known to hold other text than numbers or truth
    values; whatever else they hold, they stay strings, so their values need no test.
    """
    tested = [_column(name) for name in table.columns if name not in strings]
    return table.withColumn(_kinds_name(table.columns), F.transform(F.array(*tested), _kind)) if tested else table


def type_measures(names: list[str], strings: Collection[str] = ()) -> list[Column]:
    """Small aggregates of :func:`with_kinds` for each of the text columns ``names``."""
    kinds, tested, measures = _column(_kinds_name(names)), 0, []
    for i, name in enumerate(names):
        measures.append(F.count(_column(name)).alias(f"{i} filled"))
        if name not in strings:
            measures += [F.min(kinds[tested]).alias(f"{i} least"), F.max(kinds[tested]).alias(f"{i} most")]
            tested += 1
    return measures


def measured_types(names: list[str], found: dict[str, int | None], strings: Collection[str] = ()) -> list[tuple[str, str, int]]:
    """Name, type and number of non-null values of each column, from the values of its :func:`type_measures`.

    The type is the first that fits every value: bigint, double (infinity
    included), boolean, string. Spaces around numbers are allowed. A column without
    values is double.
    """
    def kind(i: int, name: str) -> str:
        return "string" if name in strings else _type(*(found[f"{i} {part}"] for part in ("filled", "least", "most")))

    return [(name, kind(i, name), found[f"{i} filled"]) for i, name in enumerate(names)]


def column_types(table: DataFrame) -> list[tuple[str, str, int]]:
    """:func:`measured_types` of all columns of a text table, from all its rows in one pass."""
    return measured_types(table.columns, with_kinds(table).agg(*type_measures(table.columns)).first().asDict())


def typed(table: DataFrame, types: list[tuple[str, str, int]]) -> DataFrame:
    """``table`` with each column in its inferred type; text columns stay as they are, and values that don't fit become null."""
    def value(name: str, kind: str) -> Column:
        text = _column(name)
        if kind == "string":
            return text
        return _whole(text) if kind == "bigint" else F.trim(F.translate(text, "\t\r\n\f\v", " ")).try_cast(kind)

    return table.select(*[value(name, kind).alias(name) for name, kind, _ in types])
