"""Staging of company addresses and the spend marts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from spendcrawl.config import AMOUNT_PRECISION, AMOUNT_SCALE, UNMATCHED_CITY
from spendcrawl.functions.text import strip_whitespace
from spendcrawl.operators.lookup import lookup_delimited
from spendcrawl.storage import saved


def amount_type(precision: int = AMOUNT_PRECISION, scale: int = AMOUNT_SCALE) -> T.DecimalType:
    return T.DecimalType(precision, scale)


def cast_amount(c, precision: int = AMOUNT_PRECISION, scale: int = AMOUNT_SCALE) -> Column:
    """Text amount as an exact decimal, rounded half away from zero to ``scale`` places.

    Surrounding white space is ignored and exponent form is accepted. Text that
    is not a number fails the job whatever the session's ANSI setting, rather
    than turning silently into NULL.
    """
    text = F.col(c) if isinstance(c, str) else c
    parsed = text.try_cast(amount_type(precision, scale))
    bad = F.raise_error(F.concat(F.lit("invalid amount: "), text))
    return F.when(text.isNotNull() & parsed.isNull(), bad.cast(amount_type(precision, scale))).otherwise(parsed)


def stage_addresses(raw: DataFrame, cities: DataFrame, default_city: str = UNMATCHED_CITY) -> DataFrame:
    """Staged addresses: ``company_id, address, total_spend, city``.

    Rows with a NULL address are dropped; every other row is kept, repeats
    included. The city is looked up on the raw address (before upper-casing,
    so a city written in lower case is not found), then the address is
    upper-cased and the amount becomes an exact decimal.
    """
    kept = raw.where(F.col("address").isNotNull())
    matched = lookup_delimited(kept, "address", cities, "city", "city", default_city)
    return matched.select(
        F.col("company_id"),
        F.upper(F.col("address")).alias("address"),
        cast_amount("total_spend").alias("total_spend"),
        F.col("city"),
    )


def spend_by_city_and_amount(staged: DataFrame) -> DataFrame:
    """The mart as written: one row per (city, amount) with ``amount x rows`` as ``sum``.

    Keeps ``total_spend`` so that callers can order by it; NULL amounts form
    their own group per city, with a NULL sum.
    """
    return staged.groupBy("city", "total_spend").agg(F.sum("total_spend").alias("sum"))


def order_by_amount(groups: DataFrame) -> DataFrame:
    """Mart rows ordered by amount descending, NULL amounts first; the amount is dropped."""
    return groups.orderBy(F.col("total_spend").desc_nulls_first()).select("city", "sum")


def spend_by_city(staged: DataFrame) -> DataFrame:
    """Total spend per city label (``OTHER`` included); NULL when every amount is NULL."""
    return staged.groupBy("city").agg(F.sum("total_spend").alias("sum"))


def top_by_sum(totals: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` cities with the largest non-NULL sum, ranked 1..k, ties by city name."""
    ranked = (
        totals.where(F.col("sum").isNotNull())
        .orderBy(F.col("sum").desc(), F.col("city").asc())
        .limit(k)
    )
    window = Window.orderBy(F.col("sum").desc(), F.col("city").asc())
    return ranked.select(
        F.row_number().over(window).cast("int").alias("rank"), "city", "sum"
    )


def rows_per_city(staged: DataFrame) -> DataFrame:
    """Number of staged rows per city label."""
    return staged.groupBy("city").agg(F.count(F.lit(1)).alias("addresses"))


def address_place(address: Column) -> Column:
    """The text before the first comma of the last line that holds one, the first line left out."""
    lines = F.split(address, "\n")
    closed = F.filter(lines, lambda line, n: (n > 0) & F.contains(line, F.lit(",")))
    return strip_whitespace(F.substring_index(F.try_element_at(closed, F.lit(-1)), ",", 1))


def spend_by_place(staged: DataFrame, cities: DataFrame) -> DataFrame:
    """``place, addresses, spend, in_dictionary``: rows and amounts by the place each address names."""
    places = staged.groupBy(address_place(F.col("address")).alias("place")).agg(
        F.count(F.lit(1)).alias("addresses"), F.sum("total_spend").cast(amount_type()).alias("spend")
    )
    known = cities.select(F.col("city").alias("__city")).distinct()
    return places.join(known, F.col("place") == F.col("__city"), "left").select(
        "place", "addresses", "spend", F.col("__city").isNotNull().alias("in_dictionary")
    )


def line_names(address: Column) -> Column:
    """The names that an address's lines may stand for: a whole line, or what comes before a postcode.

    Lines are stripped and lose one final comma. A text with a digit after a space, such as a
    postcode, may follow the name.
    """
    def names(line: Column) -> Column:
        words = F.split(line, " ")
        ends = F.filter(
            F.sequence(F.lit(1), F.size(words)),
            lambda n: (n == F.size(words)) | F.array_join(F.slice(words, n + 1, F.size(words)), " ").rlike("[0-9]"),
        )
        return F.transform(ends, lambda n: F.array_join(F.slice(words, 1, n), " "))

    bare = F.transform(
        F.split(address, "\n"), lambda line: strip_whitespace(F.regexp_replace(strip_whitespace(line), ",\\z", ""))
    )
    return F.array_sort(F.array_distinct(F.flatten(F.transform(bare, names))))


def recovered_spend_by_city(staged: DataFrame, cities: DataFrame) -> DataFrame:
    """``city, addresses, recovered, sum`` after a second, looser look at the rows without a city.

    Those rows are totalled by the names on their lines first, so addresses are never
    moved and a shared address counts once in the search. Of the cities that a row names, the
    greatest in code-point order gets it.
    """
    lost = F.col("city") == UNMATCHED_CITY
    figures = [F.count(F.lit(1)).alias("addresses"), F.sum("total_spend").alias("sum")]
    kept = staged.where(~lost).groupBy("city").agg(*figures).withColumn("recovered", F.lit(0).cast("long"))
    totals = saved(
        staged.where(lost).groupBy(line_names(F.col("address")).alias("names")).agg(*figures), "names_without_city"
    )
    known = cities.where("city <> ''").select(F.col("city").alias("name")).distinct()
    found = totals.select("names", F.explode("names").alias("name")).join(known, "name")
    found = found.groupBy("names").agg(F.max("name").alias("found"))
    others = totals.join(found, "names", "left").select(
        F.coalesce("found", F.lit(UNMATCHED_CITY)).alias("city"),
        "addresses",
        "sum",
        F.when(F.col("found").isNull(), 0).otherwise(F.col("addresses")).alias("recovered"),
    )
    return kept.unionByName(others).groupBy("city").agg(
        F.sum("addresses").alias("addresses"),
        F.sum("recovered").alias("recovered"),
        F.sum("sum").cast(amount_type()).alias("sum"),
    )


def tested_companies(staged: DataFrame) -> DataFrame:
    """Distinct staged rows with ``failed``, the first data test of the company table that each fails, or NULL.

    Ids held by several distinct rows are listed first; Spark broadcasts the list while it is
    small. Rows without an id take no part in it, however many there are.
    """
    rows = saved(staged.distinct(), "companies")
    repeated = rows.where("company_id IS NOT NULL").groupBy("company_id").count().where("count > 1")
    repeated = saved(repeated.select(F.col("company_id").alias("__repeated")), "repeated_companies")
    joined = rows.join(repeated, F.col("company_id") == F.col("__repeated"), "left")
    failed = (
        F.when(F.col("company_id").isNull(), "company_id not_null")
        .when(F.col("total_spend").isNull(), "total_spend not_null")
        .when(F.col("__repeated").isNotNull(), "company_id unique")
    )
    return joined.select(*staged.columns, failed.alias("failed"))


def approx_distinct(value: Column) -> Column:
    """Estimated number of distinct non-NULL texts, within 5% for small groups too.

    Sketches count small sets exactly but skip empty texts, hence the prefix.
    """
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("="), value), 14))


def companies_per_city(staged: DataFrame, approximate: bool = False) -> DataFrame:
    """Distinct non-NULL company ids per city, exact or estimated with a HyperLogLog sketch."""
    if approximate:
        agg = approx_distinct(F.col("company_id"))
    else:
        agg = F.count_distinct("company_id")
    return staged.groupBy("city").agg(agg.cast("long").alias("companies"))


def mart_rows_per_city(groups: DataFrame) -> DataFrame:
    """Cities holding more than one mart row, with their row count ``mart_rows``."""
    return (
        groups.groupBy("city")
        .agg(F.count(F.lit(1)).alias("mart_rows"))
        .where(F.col("mart_rows") > 1)
    )
