"""Raw, staged and mart tables in the session catalog."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def _register(df: DataFrame, name: str, location: str, comments: dict | None = None) -> None:
    """Point catalog table ``name`` at the Parquet data in ``location``."""
    spark = df.sparkSession
    fields = []
    for field in df.schema.fields:
        metadata = dict(field.metadata)
        if comments and field.name in comments:
            metadata["comment"] = comments[field.name]
        fields.append(T.StructField(field.name, field.dataType, field.nullable, metadata))
    spark.catalog.createTable(name, path=location, source="parquet", schema=T.StructType(fields))


def _create_schema(spark: SparkSession, name: str) -> None:
    schema, _, _ = name.rpartition(".")
    if schema:
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {_quote(schema)}")


def append_raw(df: DataFrame, name: str, location: str) -> DataFrame:
    """Append rows to raw table ``name``, creating it at ``location``, and its schema, when absent.

    An existing table keeps its rows and its place, wherever it is stored. A second load
    of the same rows duplicates them, like a repeated bulk copy.
    """
    spark = df.sparkSession
    _create_schema(spark, name)
    if spark.catalog.tableExists(name):
        df.write.insertInto(name)
    else:
        df.write.mode("append").parquet(location)
        _register(df, name, location)
    return spark.table(name)


def files_of(spark: SparkSession, name: str) -> str:
    """A Parquet table's files as a relation for SQL.

    Sessions remember the files of a table they have read; a view over the files themselves
    also follows what other sessions append.
    """
    details = spark.sql(f"DESCRIBE TABLE EXTENDED {_quote(name)}")
    location = details.where("col_name = 'Location'").first().data_type
    return f"parquet.`{location}`"


def publish_view(spark: SparkSession, name: str, query: str) -> DataFrame:
    """Publish a model as a view of the catalog, and its schema when absent.

    Every session that shares the catalog can read it, and every read recomputes it.
    """
    _create_schema(spark, name)
    spark.sql(f"CREATE OR REPLACE VIEW {_quote(name)} AS {query}")
    return spark.table(name)


def write_build(df: DataFrame, location: str) -> str:
    """Write one build of a table to a new folder under ``location`` and return that folder."""
    path = f"{location.rstrip('/')}/build-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return path


def materialize_table(
    df: DataFrame, name: str, location: str, comments: dict | None = None
) -> DataFrame:
    """Rebuild table ``name`` in full from ``df``, storing column descriptions as comments.

    The rows are written to a new folder under ``location``; only then does the table's entry
    in the catalog change to it, in one step. A rebuild that dies at any point leaves the
    old table, and whoever reads during the switch sees the old rows or the new ones. Folders
    of earlier builds stay, as readers may still use them. An existing table keeps its column
    types and gets the descriptions it lacks.
    """
    spark = df.sparkSession
    _create_schema(spark, name)
    if not spark.catalog.tableExists(name):
        _register(df, name, write_build(df, location), comments)
        return spark.table(name)
    fields = spark.table(name).schema.fields
    rows = df.select(*(F.col(f"`{c}`").cast(f.dataType).alias(f.name) for c, f in zip(df.columns, fields, strict=True)))
    path = write_build(rows, location)
    for field in fields:
        comment = (comments or {}).get(field.name)
        if comment and field.metadata.get("comment") != comment:
            text = comment.replace("\\", "\\\\").replace("'", "\\'")
            spark.sql(f"ALTER TABLE {_quote(name)} ALTER COLUMN `{field.name}` COMMENT '{text}'")
    spark.sql(f"ALTER TABLE {_quote(name)} SET LOCATION '{path}'")
    return spark.table(name)
