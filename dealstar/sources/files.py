"""CSV feeds and exports, and Parquet tables, with explicit options.

Spark's CSV defaults differ from what business tools expect: it trims
padding, escapes quotes with a backslash and binds a given schema by column
position. These helpers bind columns by header name, double inner quotes,
keep padding, write nulls as empty fields and keep timestamps to the
microsecond.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dealstar.functions.nulls import nullify_tokens
from dealstar.session import path_exists
from dealstar.sources.records import find_stretches, read_lines, read_records

_TIMESTAMP_NTZ = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": _TIMESTAMP_NTZ,
}

CSV_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "inferSchema": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
}


class MissingInput(FileNotFoundError):
    """An input file or table the job needs is not there."""


def require_paths(spark: SparkSession, paths: Iterable[str]) -> None:
    """Fail before any write when an input path is missing."""
    missing = [p for p in paths if not path_exists(spark, p)]
    if missing:
        raise MissingInput(f"missing input: {', '.join(missing)}")


def read_csv_text(spark: SparkSession, path: str, multiline: bool = True) -> DataFrame:
    """Every column of a headered CSV file or folder as text, named by the header; null tokens become null.

    ``multiline`` lets quoted fields hold line breaks; large files are read by many tasks either way.
    Files in which no field holds one are found by a light pass, and read line by line.
    All files of a folder must have the same header.
    """
    require_paths(spark, [path])
    reader = spark.read.options(**CSV_READ_OPTIONS)
    if not multiline:
        return nullify_tokens(reader.csv(path))
    names = reader.option("multiLine", "true").csv(path).columns  # reads one record
    lines = read_lines(spark, path)
    stretches = find_stretches(lines)
    if stretches.plain and len(names) > 1:  # of a single column, a line of spaces would be lost
        return nullify_tokens(spark.read.options(**CSV_READ_OPTIONS).csv(path))
    ddl = ", ".join(f"`{name.replace('`', '``')}` string" for name in names)
    options = CSV_READ_OPTIONS | {"header": "false", "multiLine": "true"}
    parsed = read_records(lines, stretches).select("first", F.from_csv("record", ddl, options).alias("row"))
    return nullify_tokens(parsed.where(~F.col("first")).select("row.*"))


def read_csv_by_header(spark: SparkSession, path: str, schema: T.StructType,
                       multiline: bool = True, keep_extra: bool = False) -> DataFrame:
    """Read a headered CSV, binding columns by header name to ``schema``.

    Every field is read as text; null tokens become null; each declared
    column is then cast to its type (a malformed number fails the read).
    A missing column raises; extra ones are dropped, or with ``keep_extra``
    follow as text. ``multiline`` lets quoted fields hold line breaks.
    """
    text = read_csv_text(spark, path, multiline)
    missing = [f.name for f in schema.fields if f.name not in text.columns]
    if missing:
        raise ValueError(f"{path}: columns missing from header: {', '.join(missing)}")
    declared = [f.name for f in schema.fields]
    extra = [c for c in text.columns if c not in declared] if keep_extra else []
    return text.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields], *[F.col(f"`{c}`") for c in extra])


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write ``df`` as headered CSV, replacing what is at ``path``.

    ``single_file`` gathers the rows into one part file; use it only for
    small outputs such as a report.
    """
    out = df.coalesce(1) if single_file else df
    out.write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(path)


def write_parquet(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)


def read_lookup_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a lookup CSV by header and number its rows 1..n in file order as ``line_no``.

    File order is recovered from each row's file, its split's start offset
    and its position within the split; lookups are small fixed files, so the
    single ordered window that numbers them is bounded.
    """
    require_paths(spark, [path])
    fields = [f for f in schema.fields if f.name != "line_no"]
    raw = spark.read.options(**CSV_READ_OPTIONS).csv(path)
    missing = [f.name for f in fields if f.name not in raw.columns]
    if missing:
        raise ValueError(f"{path}: columns missing from header: {', '.join(missing)}")
    located = raw.select(*[f.name for f in fields],
                         F.col("_metadata.file_path").alias("_file"),
                         F.col("_metadata.file_block_start").alias("_start"),
                         F.monotonically_increasing_id().alias("_row"))
    order = Window.orderBy("_file", "_start", "_row")
    numbered = located.select(F.row_number().over(order).cast("long").alias("line_no"),
                              *[f.name for f in fields])
    text = nullify_tokens(numbered)
    return text.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
