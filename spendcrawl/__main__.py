"""Run one job over a data folder and write its rows as Parquet.

    python -m spendcrawl JOB FOLDER OUTPUT
    spark-submit --py-files spendcrawl.zip -m spendcrawl JOB FOLDER OUTPUT

``python -m spendcrawl --list`` prints the job names.
"""

from __future__ import annotations

import argparse
import sys

from spendcrawl.plans import crawl, search, spend
from spendcrawl.streaming import jobs as streams

JOBS = {
    name: getattr(module, name)
    for module, names in [
        (spend, [
            "staged_cities", "staged_addresses", "spend_mart_as_written", "spend_by_city",
            "spend_checks_report", "duplicate_company_ids", "null_company_id_rows", "null_spend_rows",
            "null_mart_sums", "duplicate_mart_cities", "unmatched_addresses", "address_city_candidates",
            "addresses_per_city", "duplicate_city_names", "top_cities_by_spend",
            "distinct_companies_per_city", "approx_companies_per_city", "places_behind_other",
        ]),
        (search, [
            "valid_searches", "rejected_searches", "rejection_reason_counts", "search_urls",
            "search_urls_notebook", "distinct_search_urls", "user_agent_pool", "assign_user_agents",
            "search_offer_counts", "empty_search_report", "offers_by_location", "page_offset_urls",
            "pages_to_refetch", "search_job_cards", "agent_rotation_balance",
            "search_url_overrides",
        ]),
        (crawl, [
            "offer_counts", "latest_capture_per_url", "job_cards", "list_items", "cards_per_page",
            "card_field_gaps", "detail_urls", "detail_page_captures", "distinct_postings",
            "new_postings_per_day", "postings_by_company", "approx_distinct_postings_by_location",
            "fetch_health_by_day", "land_capture_log", "upsert_postings_table", "offer_count_history",
            "posting_details", "first_page_changes", "crawl_coverage", "redundant_searches",
            "posting_role_groups",
        ]),
        (streams, [
            "stream_job_cards", "stream_offer_counts", "stream_stage_addresses",
            "stream_spend_by_city", "stream_validate_searches",
        ]),
    ]
    for name in names
}


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="spendcrawl", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name")
    parser.add_argument("folder", nargs="?", help="folder holding the raw tables as <name>.parquet")
    parser.add_argument("output", nargs="?", help="where to write the job's rows as Parquet")
    parser.add_argument("--list", action="store_true", help="print the job names and exit")
    args = parser.parse_args(argv)
    if args.list:
        for name in sorted(JOBS):
            summary = (JOBS[name].__doc__ or "").strip().splitlines()[0]
            print(f"{name:40s} {summary}")
        return 0
    if not (args.job and args.folder and args.output) or args.job not in JOBS:
        parser.print_help()
        return 2
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"spendcrawl-{args.job}").getOrCreate()
    JOBS[args.job](spark, args.folder).write.mode("overwrite").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
