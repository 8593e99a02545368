"""Whole CSV records from text files that many tasks read at once.

A quoted field may hold line breaks, so a line need not be a record. Where
records start follows from the number of quotes before: it is even outside
quoted fields. One light pass counts the quotes of each stretch that a task
reads; from then on every task knows whether its stretch starts inside a field.
Records that reach from one stretch into the next are put together apart.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

_RECORD = pa.schema([("file", pa.string()), ("start", pa.int64()), ("begins", pa.bool_()), ("whole", pa.bool_()),
                     ("first", pa.bool_()), ("record", pa.string())])


class Stretches(NamedTuple):
    """What one pass over the lines of some files found out, a stretch being what a task reads of a file."""

    inside: dict[tuple[str, int], bool]  # whether a stretch starts inside a quoted field
    cut: list[tuple[str, int]]           # stretches that start or end inside a record
    plain: bool                          # every line is a record


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines of the files at ``path``, with the ``file`` and ``start`` of the stretch they lie in."""
    return spark.read.option("lineSep", "\n").text(path) \
        .select("value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"))


def find_stretches(lines: DataFrame) -> Stretches:
    """Count the quotes of each stretch. One small row per stretch is collected."""
    quotes = F.octet_length("value") - F.octet_length(F.replace("value", F.lit('"'), F.lit("")))
    counted = lines.groupBy("file", "start").agg(
        (F.sum(quotes) % 2).alias("odd"), F.max((quotes % 2 == 1) | F.contains("value", F.lit("\r"))).alias("broken")) \
        .orderBy("file", "start").collect()
    inside, cut, file, odd = {}, [], None, 0
    for row in counted:
        odd = odd if row["file"] == file else 0
        file = row["file"]
        after = (odd + row["odd"]) % 2
        inside[file, row["start"]] = bool(odd)
        if odd or after:
            cut.append((file, row["start"]))
        odd = after
    return Stretches(inside, cut, not any(row["broken"] for row in counted))


def _cut(inside: dict[tuple[str, int], bool], whole: bool):
    """A function that turns lines into records: the whole ones, or the parts of those that stretches cut."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, held, continues, at_top = None, pa.array([], pa.string()), False, False

        def rows(records: pa.Array, begins: np.ndarray, complete: np.ndarray, first: np.ndarray) -> Iterator[pa.RecordBatch]:
            wanted = np.flatnonzero(complete == whole)
            if len(wanted):
                columns = [pa.array([key[0]] * len(wanted)), pa.array([key[1]] * len(wanted)), pa.array(begins[wanted]),
                           pa.array(complete[wanted]), pa.array(first[wanted]), records.take(pa.array(wanted))]
                yield pa.RecordBatch.from_arrays(columns, schema=_RECORD)

        def left_over() -> Iterator[pa.RecordBatch]:
            if len(held):
                text = pc.binary_join(pa.ListArray.from_arrays([0, len(held)], held), "\n")
                yield from rows(text, np.array([not continues]), np.array([False]), np.array([at_top]))

        for batch in batches:
            if not batch.num_rows:
                continue
            file, start = batch.column("file"), batch.column("start").to_numpy()
            new = (start[1:] != start[:-1]) | ~pc.equal(file[1:], file[:-1]).to_numpy(zero_copy_only=False)
            bounds = [0, *(np.flatnonzero(new) + 1).tolist(), batch.num_rows]
            for a, b in zip(bounds[:-1], bounds[1:], strict=True):
                if key != (here := (file[a].as_py(), int(start[a]))):
                    yield from left_over()
                    key, held, continues, at_top = here, held[:0], inside[here], not here[1]
                lines = pa.concat_arrays([held, batch.column("value")[a:b].cast(pa.string())])
                open_after = (np.cumsum(pc.count_substring(lines, '"').to_numpy()) + continues) % 2
                ends = np.flatnonzero(open_after == 0) + 1
                if not len(ends):
                    held = lines
                    continue
                offsets = pa.array(np.concatenate([[0], ends]), pa.int32())
                records = pc.binary_join(pa.ListArray.from_arrays(offsets, lines[:ends[-1]]), "\n")
                top = np.arange(len(ends)) == 0
                yield from rows(records, ~(top & continues), ~(top & continues), top & at_top)
                held, continues, at_top = lines[ends[-1]:], False, False
        yield from left_over()

    return cut


def read_records(lines: DataFrame, stretches: Stretches) -> DataFrame:
    """The CSV records that ``lines`` make up, line breaks in quoted fields included.

    Fields that hold quotes must be quoted and double them. Blank lines
    between records are left out. Returns ``record`` and ``first``, whether it
    is its file's first one.
    """
    schema = "file string, start long, begins boolean, whole boolean, first boolean, record string"
    records = lines.mapInArrow(_cut(stretches.inside, whole=True), schema).select("record", "first")
    if stretches.cut:  # at most two parts for each of them; no other stretch is cut up again
        cut = lines.sparkSession.createDataFrame(stretches.cut, "file string, start long")
        parts = lines.join(F.broadcast(cut), ["file", "start"], "left_semi").mapInArrow(_cut(stretches.inside, whole=False), schema)
        in_file = Window.partitionBy("file").orderBy("start", "begins")
        joined = parts.withColumn("nth", F.sum(F.col("begins").cast("int")).over(in_file)).groupBy("file", "nth") \
            .agg(F.array_sort(F.collect_list(F.struct("start", "begins", "record"))).alias("parts"), F.max("first").alias("first"))
        records = records.union(joined.select(F.array_join("parts.record", "\n"), "first"))
    return records.withColumn("record", F.regexp_replace("record", "\r+\\z", "")).where("record <> ''")
