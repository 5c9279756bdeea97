"""Readers of the named input tables of a data folder.

A data folder holds one Parquet table per name (``<folder>/<name>.parquet``).
The raw tables are:

* ``raw_cities(city)``: the city list, one row per line;
* ``raw_addresses(company_id, address, total_spend)``: company addresses, all text;
* ``agent_lines(line_no, line)``: the browser user-agent file;
* ``search_specs(search_id, title, location, distance, time_posted, remote_mode, submitted_at)``;
* ``page_captures(capture_id, crawl_id, url, attempt, fetched_at, status, error, html, user_agent)``:
  the crawl log, one row per HTTP attempt.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RAW_CITIES = T.StructType([T.StructField("city", T.StringType())])

RAW_ADDRESSES = T.StructType(
    [
        T.StructField("company_id", T.StringType()),
        T.StructField("address", T.StringType()),
        T.StructField("total_spend", T.StringType()),
    ]
)

AGENT_LINES = T.StructType(
    [T.StructField("line_no", T.LongType()), T.StructField("line", T.StringType())]
)

SEARCH_SPECS = T.StructType(
    [
        T.StructField("search_id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("distance", T.IntegerType()),
        T.StructField("time_posted", T.StringType()),
        T.StructField("remote_mode", T.StringType()),
        T.StructField("submitted_at", T.TimestampType()),
    ]
)

PAGE_CAPTURES = T.StructType(
    [
        T.StructField("capture_id", T.LongType()),
        T.StructField("crawl_id", T.LongType()),
        T.StructField("url", T.StringType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("error", T.StringType()),
        T.StructField("html", T.StringType()),
        T.StructField("user_agent", T.StringType()),
    ]
)

SCHEMAS = {
    "raw_cities": RAW_CITIES,
    "raw_addresses": RAW_ADDRESSES,
    "agent_lines": AGENT_LINES,
    "search_specs": SEARCH_SPECS,
    "page_captures": PAGE_CAPTURES,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


SOURCE_ROW = "source_row"


def read_table(spark: SparkSession, folder: str, name: str, source_row: bool = False) -> DataFrame:
    """Read one named table of a data folder with its fixed schema.

    Columns are selected by name, so later projections prune the Parquet scan.
    With ``source_row``, a ``source_row`` column (file path and row index in the
    file) identifies each stored row, whatever the partitioning of the read.
    """
    schema = SCHEMAS[name]
    df = spark.read.schema(schema).parquet(table_path(folder, name))
    columns = [F.col(c) for c in schema.fieldNames()]
    if source_row:
        columns.append(
            F.struct(
                F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row")
            ).alias(SOURCE_ROW)
        )
    return df.select(*columns)


def read_table_stream(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one named table as a stream of the files that land in it.

    The table may be a folder of part files, as Spark writes it, or files of the data folder
    whose names start with the table's (``<name>.parquet``, ``<name>.parquet.1``, ...).
    """
    schema = SCHEMAS[name]
    return (
        spark.readStream.schema(schema)
        .parquet(table_path(folder, name) + "*")
        .select(*schema.fieldNames())
    )
