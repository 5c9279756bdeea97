"""Streaming jobs over tables landing in several files, with a restart in between."""

import shutil
from pathlib import Path

import pyarrow.parquet as pq

from _support import assert_same_rows, folder, spark_rows
from spendcrawl.plans import crawl, search, spend
from spendcrawl.streaming import jobs


def _land(source: str, landing: Path, table: str, parts: int, upto: int) -> None:
    """Write the first ``upto`` of ``parts`` slices of a table as separate landing files."""
    data = pq.read_table(Path(source) / f"{table}.parquet")
    step = -(-data.num_rows // parts)
    for i in range(upto):
        target = landing / f"{table}.parquet.{i}"
        if not target.exists():
            pq.write_table(data.slice(i * step, step), target)


def _landing(tmp_path, tables):
    source = folder("odd")
    landing = tmp_path / "landing"
    landing.mkdir()
    for static in ("raw_cities",):
        shutil.copy(Path(source) / f"{static}.parquet", landing / f"{static}.parquet")
    return source, landing


def _run_with_restart(spark, tmp_path, table, job):
    source, landing = _landing(tmp_path, [table])
    _land(source, landing, table, 3, 2)
    job(spark, str(landing)).count()
    _land(source, landing, table, 3, 3)
    return source, job(spark, str(landing))


def test_stream_cards_restart(spark, tmp_path):
    source, result = _run_with_restart(spark, tmp_path, "page_captures", jobs.stream_job_cards)
    assert_same_rows(spark_rows(result), spark_rows(crawl.job_cards(spark, source)))


def test_stream_offer_counts_restart(spark, tmp_path):
    source, result = _run_with_restart(spark, tmp_path, "page_captures", jobs.stream_offer_counts)
    latest = crawl.latest_offer_counts(crawl.capture_log(spark, source)).select(
        "url", "capture_id", "fetched_at", "offer_count"
    )
    assert_same_rows(spark_rows(result), spark_rows(latest))


def test_stream_staging_restart(spark, tmp_path):
    source, result = _run_with_restart(spark, tmp_path, "raw_addresses", jobs.stream_stage_addresses)
    assert_same_rows(spark_rows(result), spark_rows(spend.staged_addresses(spark, source)))


def test_stream_spend_restart(spark, tmp_path):
    source, result = _run_with_restart(spark, tmp_path, "raw_addresses", jobs.stream_spend_by_city)
    assert_same_rows(spark_rows(result), spark_rows(spend.spend_by_city(spark, source)))


def test_stream_validation_restart(spark, tmp_path):
    source, result = _run_with_restart(spark, tmp_path, "search_specs", jobs.stream_validate_searches)
    assert_same_rows(spark_rows(result), spark_rows(search.valid_searches(spark, source)))


def test_rerun_without_new_files_changes_nothing(spark, tmp_path):
    source, landing = _landing(tmp_path, ["raw_addresses"])
    _land(source, landing, "raw_addresses", 2, 2)
    first = spark_rows(jobs.stream_stage_addresses(spark, str(landing)))
    assert_same_rows(spark_rows(jobs.stream_stage_addresses(spark, str(landing))), first)


def test_streams_read_tables_of_part_files(spark, tmp_path):
    source = folder("odd")
    rows = spark.read.parquet(f"{source}/raw_addresses.parquet").repartition(4)
    landing = tmp_path / "tables"
    landing.mkdir()
    shutil.copyfile(f"{source}/raw_cities.parquet", landing / "raw_cities.parquet")
    first, second = rows.randomSplit([0.5, 0.5], 3)
    for part in (first, second):
        part.write.mode("append").parquet(str(landing / "raw_addresses.parquet"))
        totals = spark_rows(jobs.stream_spend_by_city(spark, str(landing)))
        assert_same_rows(totals, spark_rows(spend.spend_by_city(spark, str(landing))))
