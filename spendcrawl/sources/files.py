"""Readers of the raw text files the warehouse loads."""

from __future__ import annotations

import sys

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql import Window as W

# Tasks carry this module's functions, so executors need no installed package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A value no real field holds; keeps an empty unquoted field (NULL) apart from "" ('').
_NULL_SENTINEL = "\u0000\u0001null\u0001\u0000"


def _joined_lines(inside: set):
    """Join the lines of each record; ``inside`` names the splits that begin within a quoted field.

    A record that reaches over a split's edge comes out in parts, each saying whether the
    record begins and whether it ends there.
    """

    def run(batches):
        import pyarrow as pa

        names = ["record", "file", "split", "begins", "ends", "header"]
        split, begins, is_open, first, lines = None, True, False, False, []
        for batch in batches:
            rows = []

            def part(ends):
                rows.append(("\n".join(lines), *split, begins, ends, begins and first))

            for line, *at in zip(*(column.to_pylist() for column in batch.columns)):
                if at != split:
                    if lines:
                        part(False)
                    split, lines, first = at, [], at[1] == 0
                    is_open = tuple(at) in inside
                    begins = not is_open
                lines.append(line)
                is_open ^= line.count('"') % 2 == 1
                if not is_open:
                    part(True)
                    begins, first, lines = True, False, []
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names)
        if lines:
            last = ("\n".join(lines), *split, begins, False, begins and first)
            yield pa.RecordBatch.from_arrays([pa.array([value]) for value in last], names)

    return run


def _csv_records(spark: SparkSession, path: str) -> DataFrame:
    """``record``: the text of every record after each file's header, multi-line fields included."""
    lines = spark.read.option("lineSep", "\n").text(path)
    lines = lines.select("value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("split"))
    quotes = F.char_length("value") - F.char_length(F.replace("value", F.lit('"'), F.lit("")))
    # One number for each split of the files, which Spark's driver has planned one by one itself.
    inside, file, count = set(), None, 0
    for row in sorted(lines.groupBy("file", "split").agg(F.sum(quotes).alias("quotes")).collect()) + [None]:
        if row is None or row.file != file:
            if count % 2:
                raise ValueError(f"{file} has a quote that is never closed")
            file, count = row and row.file, 0
        if row and count % 2:
            inside.add((row.file, row.split))
        count += row.quotes if row else 0
    parts = lines.mapInArrow(
        _joined_lines(inside), "record string, file string, split long, begins boolean, ends boolean, header boolean"
    )
    whole = parts.where("begins and ends and not header").select("record")
    if not inside:
        return whole
    in_file = W.partitionBy("file").orderBy("split", "begins")
    across = parts.where("not (begins and ends)").withColumn("number", F.count_if("begins").over(in_file))
    across = across.groupBy("file", "number").agg(
        F.array_sort(F.collect_list(F.struct("split", "record"))).alias("parts"), F.max("header").alias("header")
    )
    return whole.unionByName(across.where("not header").select(F.array_join("parts.record", "\n").alias("record")))


def read_quoted_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a CSV with a header record in each file and quoted, possibly multi-line fields.

    Columns bind by position to the given schema (the header is skipped, never
    used for names or types). An empty unquoted field is NULL and ``""`` is the
    empty string; line feeds and CR LF inside quotes are kept as they are; blank
    records are skipped. A record with another number of fields, or with a quote that
    neither encloses a field nor is doubled inside one, fails the read.

    Large files are read by many tasks. How many quotes come before a split tells whether
    it begins inside a field; only records that cross the edge of a split are shuffled.
    """
    record = F.regexp_replace("record", "\r$", "")  # the line end of files written with CR LF
    # With every quoted text written as one quote, a field is that quote or has none.
    outline = F.regexp_replace(F.regexp_replace(record, '"[^"]*+"', '"'), '"+', '"')
    field = '(?:"|[^",]*+)'
    sound = outline.rlike(f"\\A{field}(?:,{field}){{{len(schema) - 1}}}\\z")
    options = {"quote": '"', "escape": '"', "nullValue": _NULL_SENTINEL, "mode": "FAILFAST", "multiLine": "true"}
    checked = F.when(sound, record).otherwise(
        F.raise_error(F.concat(F.lit("Malformed CSV record: "), F.substring(record, 1, 200)))
    )
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
    records = _csv_records(spark, path).where(record != "")
    return records.select(F.from_csv(checked, columns, options).alias("row")).select("row.*")


def read_headerless_csv(spark: SparkSession, path: str, column: str = "city") -> DataFrame:
    """Read a one-column CSV without a header, one row per line.

    Line 1 is data; an empty line becomes NULL instead of being skipped, and a
    quoted field is unquoted (``""`` is the empty string). Lines are split with
    Spark's text reader, so the file is read in parallel.
    """
    lines = spark.read.text(path)
    parsed = F.from_csv(
        F.col("value"),
        f"`{column}` STRING",
        {"quote": '"', "escape": '"', "nullValue": _NULL_SENTINEL, "mode": "FAILFAST"},
    )
    return lines.select(
        F.when(F.col("value") == "", F.lit(None).cast("string"))
        .otherwise(parsed[column])
        .alias(column)
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a UTF-8 text file, one row per line: ``line_no`` and ``line``.

    Lines end at a line feed, a carriage return or both. ``line_no`` starts at 1 and grows
    with the lines' order; it skips numbers where a large file is split between tasks. A
    missing file is an error.
    """
    return spark.read.text(path).select(
        (F.monotonically_increasing_id() + 1).alias("line_no"), F.col("value").alias("line")
    )
