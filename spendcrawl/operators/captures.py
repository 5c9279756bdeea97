"""Operators over the crawl log: one row per HTTP attempt of the scraper."""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendcrawl.functions.text import utc_date
from spendcrawl.storage import cut_folder, saved
from spendcrawl.tables import SOURCE_ROW


OPEN_DAYS = 200  # days whose files a task keeps open while it lands captures


def distinct_captures(captures: DataFrame) -> DataFrame:
    """Drop repeated deliveries: rows with the same ``capture_id`` are identical copies."""
    return captures.dropDuplicates(["capture_id"])


def drop_repeated_deliveries(captures: DataFrame) -> DataFrame:
    """Keep one row per ``capture_id`` without shuffling the pages.

    Needs the ``source_row`` identity of each stored row (see
    ``spendcrawl.tables.read_table``). The ids delivered more than once are
    found by a key-only aggregation, each with its first stored row as the one to keep.
    Their list is written first, so Spark knows its size when it plans the join that
    filters the other copies: broadcast while it is small. Without ``source_row``
    the rows are deduplicated by a shuffle instead.
    """
    if SOURCE_ROW not in captures.columns:
        return distinct_captures(captures)
    repeated = (
        captures.select("capture_id", SOURCE_ROW)
        .groupBy("capture_id")
        .agg(F.count(F.lit(1)).alias("copies"), F.min(SOURCE_ROW).alias("keep"))
        .where(F.col("copies") > 1)
        .select("capture_id", "keep")
    )
    spark = captures.sparkSession
    path = cut_folder(spark, "repeated_captures")
    repeated.write.parquet(path)
    marked = captures.join(spark.read.schema(repeated.schema).parquet(path), "capture_id", "left")
    kept = marked.where(F.col("keep").isNull() | (F.col(SOURCE_ROW) == F.col("keep")))
    return kept.drop("keep", SOURCE_ROW)


def successful(captures: DataFrame) -> DataFrame:
    """Attempts answered with HTTP 200."""
    return captures.where(F.col("status") == 200)


def latest_capture_per_url(captures: DataFrame, extra: tuple = ()) -> DataFrame:
    """Latest successful capture of each URL by ``fetched_at``, ties by greatest ``capture_id``.

    Order is by fetch time, not landing order, so late rows count by when they
    were fetched. ``max`` over a struct keeps only one row per URL in each map
    task before the shuffle, so a URL polled thousands of times costs no more
    than any other.
    """
    latest = F.max(
        F.struct(
            F.col("fetched_at"), F.col("capture_id"), F.col("crawl_id"), *[F.col(c) for c in extra]
        )
    ).alias("latest")
    return (
        successful(captures)
        .groupBy("url")
        .agg(latest)
        .select("url", "latest.capture_id", "latest.crawl_id", "latest.fetched_at", *[f"latest.{c}" for c in extra])
    )


def saved_latest(captures: DataFrame) -> DataFrame:
    """``latest_capture_per_url``, written once to checkpoint storage.

    Spark then knows the list's size when it plans a join that picks these pages out of
    the log: while the list is small it is broadcast and pages are filtered where they lie.
    """
    spark = captures.sparkSession
    latest = latest_capture_per_url(captures.drop("html"))
    path = cut_folder(spark, "latest_captures")
    latest.write.parquet(path)
    return spark.read.schema(latest.schema).parquet(path)


def fetch_health_by_day(captures: DataFrame) -> DataFrame:
    """Daily counts of attempts by outcome; the outcome columns add up to ``attempts``."""
    status = F.col("status")
    one = F.lit(1)
    return (
        distinct_captures(captures.select("capture_id", "fetched_at", "status"))
        .groupBy(utc_date("fetched_at").alias("day"))
        .agg(
            F.count(one).alias("attempts"),
            F.count_if(status == 200).alias("ok"),
            F.count_if(status == 429).alias("throttled"),
            F.count_if(status.between(500, 599)).alias("server_errors"),
            F.count_if(status.between(400, 499) & (status != 429)).alias("client_errors"),
            F.count_if(status.isNull()).alias("network_errors"),
            F.count_if(
                status.isNotNull() & (status != 200) & ~status.between(400, 599)
            ).alias("other"),
        )
    )


@contextmanager
def open_writers(spark, most: int):
    """Let a task write up to ``most`` partitions of a table side by side, so that it need not sort its rows."""
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(setting)
    spark.conf.set(setting, most)
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def land_capture_log(captures: DataFrame, location: str) -> DataFrame:
    """Append new captures to the landed log at ``location``, partitioned by ``fetch_day``.

    Repeated deliveries collapse to one row and captures that have landed before are skipped,
    so running the job again over the same input leaves the table unchanged. Which rows to
    skip is found from keys alone, and of the landed table only the days of the batch are
    read. When nothing is new, no page is read; else pages are filtered where they lie while the
    list of skipped rows is small. Late rows land in the day they were fetched.
    """
    spark = captures.sparkSession
    existing = read_if_exists(spark, location)
    day = utc_date("fetched_at").alias("fetch_day")
    if existing is not None:
        keys = captures.select("capture_id", day)
        days = [row.fetch_day for row in keys.select("fetch_day").distinct().collect()]
        landed = existing.where(F.col("fetch_day").isin(days)).select("fetch_day", "capture_id")
        skip = keys.distinct().join(landed, ["fetch_day", "capture_id"], "left_semi").select("capture_id")
        skip = saved(skip, "landed_captures")
        if captures.select("capture_id").join(skip, "capture_id", "left_anti").isEmpty():
            return existing
        captures = captures.join(skip, "capture_id", "left_anti")
    batch = drop_repeated_deliveries(captures).withColumn("fetch_day", day)
    with open_writers(spark, OPEN_DAYS):
        batch.write.mode("append").partitionBy("fetch_day").parquet(location)
    return spark.read.parquet(location)


def read_if_exists(spark, location: str):
    """The Parquet table at ``location``, or None when nothing has been written there yet."""
    try:
        return spark.read.parquet(location)
    except AnalysisException as error:
        if "PATH_NOT_FOUND" in str(error) or "UNABLE_TO_INFER_SCHEMA" in str(error):
            return None
        raise
