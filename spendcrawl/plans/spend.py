"""Spend warehouse jobs: staging, marts, coverage reports and data tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendcrawl import storage
from spendcrawl.config import MART_COLUMN_COMMENTS, UNMATCHED_CITY
from spendcrawl.operators import cities as city_ops
from spendcrawl.operators import quality
from spendcrawl.operators import spend as spend_ops
from spendcrawl.operators.lookup import candidate_pairs
from spendcrawl.sources.catalog import files_of, materialize_table, publish_view
from spendcrawl.tables import read_table, table_path

STAGED_CITIES_VIEW = "stg__cities"
STAGED_ADDRESSES_VIEW = "stg__addresses"
MART_TABLE = "fct_spend_by_city"
COMPANIES_TABLE = "dim_companies"
FAILED_COMPANIES_TABLE = "dim_companies_failed"

# Schema of the published staging views.
STAGING_SCHEMA = "stg"

# The staging models as Spark SQL, for views that follow their raw tables. They give the rows of
# ``stage_cities`` and ``stage_addresses``.
STAGED_CITIES_SQL = """
SELECT trim(BOTH ' ' FROM upper(replace(city, '*', ''))) AS city
FROM {raw_cities}
WHERE city IS NOT NULL AND city NOT IN ('England', 'Scotland', 'Wales', 'Northern Ireland')
"""
STAGED_ADDRESSES_SQL = r"""
WITH lined AS (
  SELECT *, array_distinct(regexp_extract_all(address, r'\n([^\n,]*),', 1)) AS lines
  FROM {raw_addresses}
  WHERE address IS NOT NULL
), terms AS (
  SELECT DISTINCT city, substring_index(substring_index(city, ',', 1), '\n', -1) AS line FROM {cities}
), named AS (
  SELECT lines, collect_set(city) AS cities
  FROM (SELECT lines, explode(lines) AS line FROM (SELECT DISTINCT lines FROM lined)) JOIN terms USING (line)
  GROUP BY lines
)
SELECT
  company_id,
  upper(address) AS address,
  CASE WHEN total_spend IS NOT NULL THEN
    coalesce(try_cast(total_spend AS DECIMAL(38, 9)), raise_error(concat('invalid amount: ', total_spend)))
  END AS total_spend,
  coalesce(array_max(filter(cities, c -> contains(address, concat('\n', c, ',')))), 'OTHER') AS city
FROM lined LEFT JOIN named USING (lines)
"""

# The six declared data tests of the warehouse.
SPEND_RULES = [
    quality.Rule(STAGED_ADDRESSES_VIEW, "company_id", "unique"),
    quality.Rule(STAGED_ADDRESSES_VIEW, "company_id", "not_null"),
    quality.Rule(STAGED_ADDRESSES_VIEW, "address", "not_null"),
    quality.Rule(STAGED_ADDRESSES_VIEW, "total_spend", "not_null"),
    quality.Rule(MART_TABLE, "city", "not_null"),
    quality.Rule(MART_TABLE, "sum", "not_null"),
]


def _cities(spark: SparkSession, folder: str) -> DataFrame:
    return city_ops.stage_cities(read_table(spark, folder, "raw_cities"))


def _staged(spark: SparkSession, folder: str) -> DataFrame:
    raw = read_table(spark, folder, "raw_addresses")
    return spend_ops.stage_addresses(raw, _cities(spark, folder))


def publish_staging(
    spark: SparkSession, raw_addresses: str, raw_cities: str, schema: str = STAGING_SCHEMA
) -> tuple[DataFrame, DataFrame]:
    """Publish staged cities and staged addresses as views over two relations, given as in SQL.

    Every session reads them, and each read covers all that the raw relations then hold.
    """
    cities, addresses = f"{schema}.{STAGED_CITIES_VIEW}", f"{schema}.{STAGED_ADDRESSES_VIEW}"
    return (
        publish_view(spark, cities, STAGED_CITIES_SQL.format(raw_cities=raw_cities)),
        publish_view(spark, addresses, STAGED_ADDRESSES_SQL.format(raw_addresses=raw_addresses, cities=cities)),
    )


def _publish_folder(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return publish_staging(
        spark, *(f"parquet.`{table_path(folder, name)}`" for name in ("raw_addresses", "raw_cities"))
    )


def staged_cities(spark: SparkSession, folder: str) -> DataFrame:
    """The city dictionary, published as view ``stg.stg__cities``."""
    return _publish_folder(spark, folder)[0]


def staged_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """Staged addresses with their city, published as view ``stg.stg__addresses``.

    Returns the same rows by way of the operator, which joins cities without moving addresses.
    """
    _publish_folder(spark, folder)
    return _staged(spark, folder)


def build_mart(staged: DataFrame, location: str, name: str = MART_TABLE) -> DataFrame:
    """Rebuild the mart table from staged addresses and return its rows in amount order.

    The (city, amount) groups are written once to checkpoint storage; the table
    holds ``city, sum`` with the declared column comments, and the returned
    rows are read back from the groups, ordered by amount descending with
    NULL amounts first.
    """
    spark = staged.sparkSession
    groups_path = storage.cut_folder(spark, "mart_groups", location)
    spend_ops.spend_by_city_and_amount(staged).write.mode("overwrite").parquet(groups_path)
    groups = spark.read.parquet(groups_path)
    materialize_table(
        groups.select("city", "sum"), name, location.rstrip("/") + "/table", MART_COLUMN_COMMENTS
    )
    return spend_ops.order_by_amount(groups)


def spend_mart_as_written(spark: SparkSession, folder: str) -> DataFrame:
    """Spend per (city, amount), stored as table ``fct_spend_by_city``, in amount order."""
    location = storage.job_folder(spark, "spend_mart", folder)
    return build_mart(_staged(spark, folder), location)


def spend_by_city(spark: SparkSession, folder: str) -> DataFrame:
    """Total spend per staged city label, ``OTHER`` included."""
    return spend_ops.spend_by_city(_staged(spark, folder))


def spend_checks(staged: DataFrame, mart: DataFrame) -> DataFrame:
    """The six data tests over staged addresses and the mart, as a pass/fail report."""
    models = {STAGED_ADDRESSES_VIEW: staged, MART_TABLE: mart}
    return quality.run_checks(models, SPEND_RULES)


def spend_checks_in_one_pass(staged: DataFrame) -> DataFrame:
    """The six data tests computed from one read of the staged addresses.

    Grouping sets group the narrow staged rows by company id and, in the same
    shuffle, by (city, amount), the mart's own groups; the failure counts of
    all six tests are then read off those groups in one small aggregation.
    """
    narrow = staged.select(
        "company_id",
        "city",
        "total_spend",
        F.col("address").isNull().alias("address_missing"),
    )
    groups = narrow.groupingSets(
        [["company_id"], ["city", "total_spend"]], "company_id", "city", "total_spend"
    ).agg(
        F.grouping_id().alias("gid"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if("address_missing").alias("address_missing"),
        F.count_if(F.col("total_spend").isNull()).alias("amount_missing"),
        F.sum("total_spend").alias("sum"),
    )
    # grouping_id is 3 for the company grouping (city and amount aggregated away), 4 for the mart's.
    by_company, in_mart = F.col("gid") == 3, F.col("gid") == 4
    counts = groups.agg(
        F.count_if(by_company & F.col("company_id").isNotNull() & (F.col("rows") > 1)).alias("c0"),
        F.sum(F.when(by_company & F.col("company_id").isNull(), F.col("rows"))).alias("c1"),
        F.sum(F.when(by_company, F.col("address_missing"))).alias("c2"),
        F.sum(F.when(by_company, F.col("amount_missing"))).alias("c3"),
        F.count_if(in_mart & F.col("city").isNull()).alias("c4"),
        F.count_if(in_mart & F.col("sum").isNull()).alias("c5"),
    ).na.fill(0)
    return quality.stack_counts(counts, SPEND_RULES).withColumn("passed", F.col("failures") == 0)


def spend_checks_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report of the six data tests on staged addresses and the mart."""
    return spend_checks_in_one_pass(_staged(spark, folder))


def duplicate_company_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Company ids held by more than one staged row (failures of the unique test)."""
    failures = quality.check_unique(_staged(spark, folder), "company_id")
    return failures.select("company_id", F.col("n").cast("long"))


def null_company_id_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Staged rows whose company id is NULL."""
    return quality.check_not_null(_staged(spark, folder), "company_id")


def null_spend_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Staged rows whose amount is NULL."""
    return quality.check_not_null(_staged(spark, folder), "total_spend")


def null_mart_sums(spark: SparkSession, folder: str) -> DataFrame:
    """Mart rows whose sum is NULL: one per city with a NULL amount."""
    groups = spend_ops.spend_by_city_and_amount(_staged(spark, folder))
    return quality.check_not_null(groups.select("city", "sum"), "sum")


def duplicate_mart_cities(spark: SparkSession, folder: str) -> DataFrame:
    """Cities holding more than one mart row, showing that the mart groups by amount too."""
    groups = spend_ops.spend_by_city_and_amount(_staged(spark, folder))
    return spend_ops.mart_rows_per_city(groups)


def unmatched_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """Staged rows whose city was not found, for fixing the dictionary or the data."""
    staged = _staged(spark, folder)
    return staged.where(F.col("city") == UNMATCHED_CITY).select("company_id", "address")


def places_behind_other(spark: SparkSession, folder: str) -> DataFrame:
    """The places named by addresses without a city, with their rows and spend.

    ``in_dictionary`` tells addresses that are only written differently from cities that the
    dictionary lacks.
    """
    staged = _staged(spark, folder).where(F.col("city") == UNMATCHED_CITY)
    return spend_ops.spend_by_place(staged, _cities(spark, folder))


def recovered_spend_by_city(spark: SparkSession, folder: str) -> DataFrame:
    """Spend per city after recovering cities missed for letter case, spacing or a missing comma."""
    return spend_ops.recovered_spend_by_city(_staged(spark, folder), _cities(spark, folder))


def publish_companies(spark: SparkSession, folder: str) -> DataFrame:
    """Store the companies that pass all data tests as a table, and the failing rows as another.

    Every row is tested before either table changes. Returns the rows of both.
    """
    location = storage.job_folder(spark, "companies", folder)
    tested = storage.saved(spend_ops.tested_companies(_staged(spark, folder)), "tested_companies")
    aside = materialize_table(tested.where("failed IS NOT NULL"), FAILED_COMPANIES_TABLE, location + "/failed")
    companies = materialize_table(tested.where("failed IS NULL").drop("failed"), COMPANIES_TABLE, location + "/passed")
    return companies.withColumn("failed", F.lit(None).cast("string")).unionByName(aside)


def address_city_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Every (raw address, staged city) pair where the address names the city."""
    raw = read_table(spark, folder, "raw_addresses")
    return candidate_pairs(raw, "address", _cities(spark, folder), "city")


def addresses_per_city(spark: SparkSession, folder: str) -> DataFrame:
    """Staged rows per city label, to see how the dictionary covers the data."""
    return spend_ops.rows_per_city(_staged(spark, folder))


def duplicate_city_names(spark: SparkSession, folder: str) -> DataFrame:
    """Staged city names that occur more than once after cleaning."""
    return city_ops.duplicate_names(_cities(spark, folder)).select("city", F.col("n").cast("long"))


def top_cities_by_spend(spark: SparkSession, folder: str) -> DataFrame:
    """The ten cities with the largest total spend, ranked."""
    return spend_ops.top_by_sum(spend_ops.spend_by_city(_staged(spark, folder)), 10)


def distinct_companies_per_city(spark: SparkSession, folder: str) -> DataFrame:
    """Exact number of distinct company ids per city."""
    return spend_ops.companies_per_city(_staged(spark, folder))


def approx_companies_per_city(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated number of distinct company ids per city (HyperLogLog sketch)."""
    return spend_ops.companies_per_city(_staged(spark, folder), approximate=True)


RAW_ADDRESSES_TABLE = "raw_addresses"
RAW_CITIES_TABLE = "raw_cities"
CHECKS_TABLE = "spend_checks_report"


def load_addresses(spark: SparkSession, path: str, location: str, name: str = RAW_ADDRESSES_TABLE) -> DataFrame:
    """Append the quoted address CSV at ``path`` to raw table ``name`` stored at ``location``.

    Three text columns bound by position; the table is created when absent and
    every load appends, so loading the same file twice doubles its rows. A
    malformed record fails the load before anything is appended.
    """
    from spendcrawl.sources.catalog import append_raw
    from spendcrawl.sources.files import read_quoted_csv
    from spendcrawl.tables import RAW_ADDRESSES

    return append_raw(read_quoted_csv(spark, path, RAW_ADDRESSES), name, location)


def load_cities(spark: SparkSession, path: str, location: str, name: str = RAW_CITIES_TABLE) -> DataFrame:
    """Append the headerless city file at ``path`` to raw table ``name``; blank lines load as NULL."""
    from spendcrawl.sources.catalog import append_raw
    from spendcrawl.sources.files import read_headerless_csv

    return append_raw(read_headerless_csv(spark, path, "city"), name, location)


def run_spend_warehouse(
    spark: SparkSession, addresses_path: str, cities_path: str, location: str, schema: str = "default"
) -> DataFrame:
    """Load both raw files, publish the staging views, rebuild the mart and test it.

    The raw tables are in ``schema``; both are created when absent, and loads append to them.

    A failed load stops the run before any model is built. The data tests never
    stop the run or change the mart; their report is stored as table
    ``spend_checks_report``. Returns the mart rows in amount order.
    """
    root = location.rstrip("/")
    raw_addresses = load_addresses(spark, addresses_path, root + "/raw_addresses", f"{schema}.{RAW_ADDRESSES_TABLE}")
    raw_cities = load_cities(spark, cities_path, root + "/raw_cities", f"{schema}.{RAW_CITIES_TABLE}")
    publish_staging(
        spark, *(files_of(spark, f"{schema}.{name}") for name in (RAW_ADDRESSES_TABLE, RAW_CITIES_TABLE))
    )
    staged = spend_ops.stage_addresses(raw_addresses, city_ops.stage_cities(raw_cities))
    mart = build_mart(staged, root + "/mart")
    report = spend_checks(staged, spark.table(MART_TABLE))
    materialize_table(report, CHECKS_TABLE, root + "/checks")
    return mart
