"""Tables that are rebuilt in full: readers find the old rows or the new ones, never a part."""

import pytest
from pyspark.sql import functions as F

from spendcrawl.sources.catalog import materialize_table

COMMENTS = {"city": "The city's name", "sum": "What was spent there"}


def comments(spark, name):
    return {r.col_name: r.comment for r in spark.sql(f"DESCRIBE TABLE {name}").collect()}


def rows(session, name):
    return sorted(map(tuple, session.table(name).collect()))


def test_a_failed_rebuild_leaves_the_old_table(spark, tmp_path):
    name, location = "marts.failing", str(tmp_path / "mart")
    old = materialize_table(spark.createDataFrame([("BATH", 1)], "city string, sum long"), name, location, COMMENTS)
    reader, other = old.select("*"), spark.newSession()
    assert rows(other, name) == [("BATH", 1)]
    new = spark.range(100).select(F.col("id").cast("string").alias("city"), F.col("id").alias("sum")).repartition(8)
    broken = new.withColumn("sum", F.when(F.col("sum") == 77, F.raise_error(F.lit("stopped"))).otherwise(F.col("sum")))
    with pytest.raises(Exception, match="stopped"):
        materialize_table(broken, name, location, COMMENTS)
    assert rows(spark, name) == rows(other, name) == [("BATH", 1)]
    materialize_table(new, name, location, COMMENTS)
    assert [tuple(r) for r in reader.collect()] == [("BATH", 1)]  # planned before the switch
    assert len(rows(spark, name)) == len(rows(spark.newSession(), name)) == 100
    assert comments(spark, name) == COMMENTS


def test_existing_tables_get_their_descriptions(spark, tmp_path):
    spark.sql("CREATE SCHEMA IF NOT EXISTS marts")
    spark.createDataFrame([("YORK", 2)], "city string, sum long").write.mode("overwrite").saveAsTable("marts.plain")
    table = materialize_table(spark.createDataFrame([("BATH", 3)], "city string, sum int"), "marts.plain", str(tmp_path), COMMENTS)
    assert table.dtypes == [("city", "string"), ("sum", "bigint")] and rows(spark, "marts.plain") == [("BATH", 3)]
    assert comments(spark, "marts.plain") == COMMENTS
    with pytest.raises(ValueError):
        materialize_table(table.select("city"), "marts.plain", str(tmp_path))
