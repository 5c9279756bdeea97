"""Library jobs against independent DuckDB SQL over the same raw tables."""

import pytest

from _support import  folder
from spendcrawl.plans import crawl, search, spend
from spendcrawl.streaming import jobs as streams

CASES = {
    "staged_cities": spend.staged_cities,
    "staged_addresses": spend.staged_addresses,
    "spend_by_city_and_amount": spend.spend_mart_as_written,
    "spend_by_city": spend.spend_by_city,
    "spend_checks_report": spend.spend_checks_report,
    "duplicate_company_ids": spend.duplicate_company_ids,
    "null_company_id_rows": spend.null_company_id_rows,
    "null_spend_rows": spend.null_spend_rows,
    "null_mart_sums": spend.null_mart_sums,
    "duplicate_mart_cities": spend.duplicate_mart_cities,
    "unmatched_addresses": spend.unmatched_addresses,
    "address_city_candidates": spend.address_city_candidates,
    "addresses_per_city": spend.addresses_per_city,
    "duplicate_city_names": spend.duplicate_city_names,
    "top_cities_by_spend": spend.top_cities_by_spend,
    "distinct_companies_per_city": spend.distinct_companies_per_city,
    "recovered_spend_by_city": spend.recovered_spend_by_city,
    "publish_companies": spend.publish_companies,
    "valid_searches": search.valid_searches,
    "rejected_searches": search.rejected_searches,
    "rejection_reason_counts": search.rejection_reason_counts,
    "search_urls": search.search_urls,
    "search_urls_notebook": search.search_urls_notebook,
    "distinct_search_urls": search.distinct_search_urls,
    "user_agent_pool": search.user_agent_pool,
    "latest_capture_per_url": crawl.latest_capture_per_url,
    "fetch_health_by_day": crawl.fetch_health_by_day,
    "land_capture_log": crawl.land_capture_log,
}

STREAM_CASES = {
    "staged_addresses": streams.stream_stage_addresses,
    "spend_by_city": streams.stream_spend_by_city,
    "valid_searches": streams.stream_validate_searches,
}


def test_mart_table_is_stored_with_comments(spark):
    rows = spend.spend_mart_as_written(spark, folder("sf0.01")).collect()
    assert spark.table("fct_spend_by_city").count() == len(rows)
    comments = {
        r.col_name: r.comment for r in spark.sql("DESCRIBE TABLE fct_spend_by_city").collect()
    }
    assert comments["city"] and comments["sum"]
