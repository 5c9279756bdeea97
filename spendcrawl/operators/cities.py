"""Staging of the raw city list into the city dictionary."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendcrawl.config import CITY_HEADINGS
from spendcrawl.functions.text import normalize_city


def drop_nulls(df: DataFrame, column: str) -> DataFrame:
    """Drop rows whose column is NULL; empty strings stay."""
    return df.where(F.col(column).isNotNull())


def exclude_values(df: DataFrame, column: str, values) -> DataFrame:
    """Drop rows whose raw value is exactly one of the values (case- and space-sensitive)."""
    return df.where(~F.col(column).isin(list(values)))


def stage_cities(raw: DataFrame, column: str = "city", headings=CITY_HEADINGS) -> DataFrame:
    """Clean the raw city list into the staged dictionary, one row per surviving line.

    NULL lines and the exact country headings are dropped before any cleaning, so
    ``Wales*`` or `` England`` survive; then stars are removed, the name is
    upper-cased and U+0020 spaces are trimmed. Repeated names and ``''`` stay.
    """
    kept = exclude_values(drop_nulls(raw, column), column, headings)
    return kept.select(normalize_city(column).alias("city"))


def duplicate_names(cities: DataFrame, column: str = "city") -> DataFrame:
    """Staged names held by two or more rows, with their row count ``n``."""
    return (
        cities.groupBy(column)
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
    )
