"""Helpers shared by the corpus operators."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendcrawl.storage import checkpoint_root

# A word is a run of characters other than ASCII white space.
WORD = "[^\\x20\\x09-\\x0D]+"


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to shared checkpoint storage and continue from the copy.

    Cuts the lineage: a lost executor costs a read of the copy, not a second run of
    all that led to it. Every call writes a new folder, so runs never meet.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/spendcrawl/llm/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def scratch(spark: SparkSession) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """Like ``saved``, for tables that nothing needs after the block; they are removed at its end."""
    root = f"{checkpoint_root(spark)}/spendcrawl/llm/scratch-{uuid.uuid4().hex}"

    def save(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{root}/{name}")
        return spark.read.schema(df.schema).parquet(f"{root}/{name}")

    try:
        yield save
    finally:
        folder = spark._jvm.org.apache.hadoop.fs.Path(root)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def cut(df: DataFrame) -> DataFrame:
    """Checkpoint a small intermediate table; Spark removes the files when it is no longer used."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def few_rows(batches: Iterator, most: int = 256) -> Iterator:
    """Arrow batches in slices of at most ``most`` rows, so that a task holds little beside its input."""
    for batch in batches:
        for at in range(0, len(batch), most):
            yield batch.slice(at, most)


def partitions(df: DataFrame) -> int:
    """The session's number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def word_count(text: Column | str) -> Column:
    """Number of words of a text; 0 for null."""
    text = F.col(text) if isinstance(text, str) else text
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def numbered(df: DataFrame, name: str, *order: Column) -> DataFrame:
    """Add ``name``, the row's number from 0 in the given order over all partitions.

    Partitions hold ranges of the order, so a row's number is its place in its own
    partition plus the sizes of the partitions before it; only those sizes, one number
    per partition, pass through Spark's driver.
    """
    spark = df.sparkSession
    ranged = cut(df.repartitionByRange(partitions(df), *order).sortWithinPartitions(*order))
    placed = ranged.withColumns(
        {name: F.monotonically_increasing_id(), "_part": F.spark_partition_id().cast("int")}
    )
    before, starts = 0, []
    for part, rows in sorted(placed.groupBy("_part").count().collect()):
        starts.append((part, before - (part << 33)))
        before += rows
    starts = spark.createDataFrame(starts, "_part int, _start long")
    return placed.join(F.broadcast(starts), "_part").withColumn(name, F.col(name) + F.col("_start")).drop("_part", "_start")
